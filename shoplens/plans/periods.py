"""Devices active over days, weeks and months, which daily counts cannot be added up to.

Activity is stored as one row per device and block of 32 days, with one bit
per day. Rows only ever gain bits, so newly arrived starts, late ones included,
are added without reading earlier ones, and adding starts again changes
nothing. Counts for periods of any length come from that table alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import MS_PER_DAY, epoch_ms_day, epoch_ms_day_number
from ..sources.storage import new_run_dir, path_exists
from .activity import _STARTS
from .inputs import usable_starts

PERIODS = {"dau": 1, "wau": 7, "mau": 30}
BLOCK_DAYS = 32
ACTIVITY_SCHEMA = "mid string, block bigint, days bigint"


def active_days(starts: DataFrame) -> DataFrame:
    """Days with a start per device (``mid``), as bits of blocks of 32 days."""
    day = epoch_ms_day_number(F.col("ts"))
    bit = F.pmod(day, F.lit(BLOCK_DAYS))
    block = ((day - bit) / BLOCK_DAYS).cast("long")
    masks = starts.select("mid", block.alias("block"), bit.cast("int").alias("bit")).withColumn("days", F.expr("shiftleft(1L, bit)"))
    return masks.groupBy("mid", "block").agg(F.bit_or("days").alias("days"))


def add_activity(starts: DataFrame, path: str) -> None:
    """Add ``starts`` to the activity stored at ``path``."""
    active_days(starts).write.mode("append").parquet(path)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The stored activity: one row per device and block."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(path).groupBy("mid", "block").agg(F.bit_or("days").alias("days"))


def count_periods(activity: DataFrame, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """Per day with a start: devices active in the periods (name to length in days) that end with it.

    An active day makes its device count from that day until the period is
    over or the device's next active day takes its place. So each active day
    adds one device on one day and takes it away on another, and running sums
    over the calendar give the counts.
    """
    bits = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)), lambda b: F.getbit("days", b) == 1)
    days = activity.select("mid", F.explode(F.transform(bits, lambda b: F.col("block") * BLOCK_DAYS + b)).alias("day"))
    following = F.lead("day").over(Window.partitionBy("mid").orderBy("day"))

    def change(day: Column, name: str | None, by: int) -> Column:
        """A row that changes the count of one period, or (``None``) the number of all starts' days, on ``day``."""
        return F.struct(day.alias("day"), *[F.lit(by if name in (None, p) else 0).alias(p) for p in periods])

    ends = [change(F.least(F.col("day") + length, F.coalesce("following", F.col("day") + length)), p, -1) for p, length in periods.items()]
    changes = days.withColumn("following", following).select(F.explode(F.array(change(F.col("day"), None, 1), *ends)).alias("c"))
    per_day = changes.groupBy("c.day").agg(*[F.sum(f"c.{p}").alias(p) for p in periods], F.max("c." + next(iter(periods))).alias("top"))
    # One row per calendar day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = per_day.select("day", *[F.sum(p).over(so_far).alias(p) for p in periods], "top")
    return counts.where("top > 0").select(epoch_ms_day(F.col("day") * MS_PER_DAY).alias("logDate"), *periods)


def active_devices_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Devices active in the day, the 7 days and the 30 days up to each day with starts."""
    path = f"{new_run_dir(spark, 'active_days')}/activity"
    add_activity(usable_starts(spark, root), path)
    return count_periods(read_activity(spark, path))


# ---------------------------------------------------------------- the same result in SQL

ACTIVE_DEVICES_BY_PERIOD_SQL = f"""WITH {_STARTS},
days AS (SELECT DISTINCT mid, logDate, CAST(logDate AS DATE) AS d FROM starts),
ends AS (SELECT DISTINCT logDate, d FROM days)
SELECT e.logDate, count(DISTINCT mid) FILTER (WHERE x.d = e.d) AS dau,
       count(DISTINCT mid) FILTER (WHERE x.d > e.d - INTERVAL 7 DAY) AS wau, count(DISTINCT mid) AS mau
FROM ends e JOIN days x ON x.d <= e.d AND x.d > e.d - INTERVAL 30 DAY GROUP BY e.logDate"""
