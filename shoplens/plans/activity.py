"""Daily active devices (DAU) and the device activity reports built on it.

A device is active on a UTC day when it has an app start that day. The
active device table keeps, per (mid, logDate), the start with the lowest ts
(ties: earliest ingest_time, then the remaining columns). Counts per day and
per hour of first start, new devices, retention, arrival profiles and the
dashboard's hourly comparison all derive from usable starts (non-null mid and
ts). Aggregations keep the grouping keys narrow and let Spark combine partial
results before each shuffle, so a device or day holding a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ..functions.clock import MS_PER_DAY, epoch_ms_day, epoch_ms_day_number, epoch_ms_hour, truncate_to_minute
from ..operators.ranking import first_per_key
from ..operators.series import compare_days
from ..sources import decode
from ..sources.sinks import KeyedTable, append_quarantine
from ..sources.storage import materialize, new_run_dir
from ..sources.tables import read_table
from .inputs import usable_starts

ACTIVE_DEVICE_COLUMNS = [
    "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts", "ingest_time", "logDate", "logHour",
]


# ---------------------------------------------------------------- transforms


def earliest_start_per_device_day(starts: DataFrame) -> DataFrame:
    """The active device table: per (mid, logDate) the start with the lowest ts.

    Ties go to the earliest ingest_time, then to the smallest remaining
    columns in schema order with nulls first. Exact repeats cannot change the
    winner.
    """
    rows = starts.select(*ACTIVE_DEVICE_COLUMNS)
    return first_per_key(rows, ["mid", "logDate"], ["ts", "ingest_time"])


def device_day_first_ts(starts: DataFrame) -> DataFrame:
    """(mid, logDate, first_ts): the lowest ts of each device-day, as a hash aggregate."""
    return starts.groupBy("mid", "logDate").agg(F.min("ts").alias("first_ts"))


def count_dau_by_day(starts: DataFrame) -> DataFrame:
    return starts.groupBy("logDate").agg(F.count_distinct("mid").alias("dau"))


def count_dau_by_hour(starts: DataFrame) -> DataFrame:
    firsts = device_day_first_ts(starts)
    return (
        firsts.groupBy("logDate", epoch_ms_hour(F.col("first_ts")).alias("logHour"))
        .agg(F.count(F.lit(1)).alias("dau"))
    )


def count_new_devices(starts: DataFrame) -> DataFrame:
    """Per day: devices whose earliest start falls on it, next to the day's active devices."""
    first_day = starts.groupBy("mid").agg(epoch_ms_day(F.min("ts")).alias("logDate"))
    new = first_day.groupBy("logDate").agg(F.count(F.lit(1)).alias("new_devices"))
    active = count_dau_by_day(starts).withColumnRenamed("dau", "active_devices")
    # Both sides hold one row per day: a small join.
    return active.join(new, "logDate", "left").select(
        "logDate", F.coalesce("new_devices", F.lit(0)).alias("new_devices"), "active_devices"
    )


def device_day_spans(starts: DataFrame) -> DataFrame:
    """(mid, logDate, lo, hi): the lowest and highest ts of each device-day."""
    return starts.groupBy("mid", "logDate").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))


def first_seen_per_device(spans: DataFrame) -> DataFrame:
    """Per device: first ts, its day and hour, the day of the last start, and active days.

    A device-day may have several spans, from starts that arrived apart.
    """
    per_day = spans.groupBy("mid", "logDate").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    per_mid = per_day.groupBy("mid").agg(
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"), F.count(F.lit(1)).alias("active_days")
    )
    return per_mid.select(
        "mid",
        "first_ts",
        epoch_ms_day(F.col("first_ts")).alias("first_date"),
        epoch_ms_hour(F.col("first_ts")).alias("first_hour"),
        epoch_ms_day(F.col("last_ts")).alias("last_date"),
        "active_days",
    )


def first_start_times(starts: DataFrame) -> DataFrame:
    """Per device-day: hour, ts and arrival of its first start."""
    firsts = starts.groupBy("mid", "logDate").agg(F.min(F.struct("ts", "ingest_time")).alias("w"))
    return firsts.select(
        "mid", "logDate", epoch_ms_hour(F.col("w.ts")).alias("logHour"), F.col("w.ts").alias("ts"),
        F.col("w.ingest_time").alias("ingest_time"),
    )


def new_device_days_after(starts: DataFrame, seen: DataFrame) -> DataFrame:
    """Device-days among ``starts`` that are not in ``seen`` (mid, logDate), with their first start.

    The starts are reduced to one row per key first, so the anti join shuffles
    device-days, not raw starts.
    """
    return first_start_times(starts).join(seen.select("mid", "logDate"), ["mid", "logDate"], "left_anti")


def device_days_by_arrival_minute(starts: DataFrame) -> DataFrame:
    known = starts.groupBy("mid", "logDate").agg(F.min("ingest_time").alias("known_at"))
    return known.groupBy(truncate_to_minute(F.col("known_at")).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("new_device_days")
    )


def hourly_activity(starts: DataFrame) -> DataFrame:
    """Per day and hour (all 24 hours of every active day): launches, active and cumulative devices,
    and the same hour of the previous day.

    The two scans reduce the log to at most 24 rows per day (launches and
    active devices per hour from distinct rows; first starts per hour from
    device-days); everything after works on that small table. The previous
    day comes from a lag over each hour's days, not from a self-join.
    """
    per_hour = starts.dropDuplicates().groupBy("logDate", "logHour").agg(
        F.count(F.lit(1)).alias("launches"), F.count_distinct("mid").alias("active_devices"),
        F.max(epoch_ms_day_number(F.col("ts"))).alias("day"),
    )
    first_hours = count_dau_by_hour(starts).withColumnRenamed("dau", "first_starts")
    sparse = per_hour.join(first_hours, ["logDate", "logHour"], "full")
    # One row per day holding its (at most 24) hours.
    per_day = sparse.groupBy("logDate").agg(
        F.map_from_entries(
            F.collect_list(F.struct("logHour", F.struct("launches", "active_devices", "first_starts")))
        ).alias("hours"),
        F.max("day").alias("day"),
    )
    hour = F.lpad(F.col("h").cast("string"), 2, "0")
    dense = per_day.select("logDate", "day", "hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
        "logDate",
        "day",
        hour.alias("logHour"),
        F.coalesce(F.col("hours")[hour]["launches"], F.lit(0)).alias("launches"),
        F.coalesce(F.col("hours")[hour]["active_devices"], F.lit(0)).alias("active_devices"),
        F.coalesce(F.col("hours")[hour]["first_starts"], F.lit(0)).alias("first_starts"),
    )
    running = Window.partitionBy("logDate").orderBy("logHour").rowsBetween(Window.unboundedPreceding, 0)
    tiles = dense.withColumn("cumulative_dau", F.sum("first_starts").over(running).cast("long"))
    same_hour = Window.partitionBy("logHour").orderBy("day")
    is_previous_day = F.lag("day").over(same_hour) == F.col("day") - 1
    return tiles.select(
        "logDate",
        "logHour",
        "launches",
        "active_devices",
        "cumulative_dau",
        F.when(is_previous_day, F.lag("launches").over(same_hour)).otherwise(F.lit(0)).alias("prev_launches"),
        F.when(is_previous_day, F.lag("cumulative_dau").over(same_hour)).otherwise(F.lit(0)).cast("long")
        .alias("prev_cumulative_dau"),
    )


def retention_next_day(starts: DataFrame) -> DataFrame:
    """Per day: active devices and how many of them start again the next day.

    Each device-day contributes a mark to its own day and a "seen next day"
    mark to the day before; one aggregation by (mid, day) joins the two
    without a self-join.
    """
    day = epoch_ms_day_number(F.col("ts"))
    marks = starts.select(
        "mid",
        F.explode(
            F.array(
                F.struct(day.alias("d"), F.lit(1).alias("a"), F.lit(0).alias("n")),
                F.struct((day - 1).alias("d"), F.lit(0).alias("a"), F.lit(1).alias("n")),
            )
        ).alias("m"),
    )
    per_device_day = marks.groupBy("mid", F.col("m.d").alias("d")).agg(
        F.max("m.a").alias("a"), F.max("m.n").alias("n")
    )
    per_day = per_device_day.where(F.col("a") == 1).groupBy("d").agg(
        F.count(F.lit(1)).alias("active"), F.sum("n").cast("long").alias("retained")
    )
    return per_day.select(
        epoch_ms_day(F.col("d") * MS_PER_DAY).alias("logDate"), "active", "retained",
        (F.col("retained") / F.col("active")).alias("rate"),
    )


def approx_daily_devices(starts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (mergeable sketches, one pass)."""
    return starts.groupBy("logDate").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("approx_dau")
    )


def day_ts_range(day_from: str, day_to_inclusive: str):
    """Epoch-ms bounds [lo, hi) of a span of UTC days, for a filter Parquet can push down."""
    lo = datetime.combine(date.fromisoformat(day_from), datetime.min.time(), timezone.utc)
    hi = datetime.combine(date.fromisoformat(day_to_inclusive) + timedelta(days=1), datetime.min.time(), timezone.utc)
    return int(lo.timestamp() * 1000), int(hi.timestamp() * 1000)


# ---------------------------------------------------------------- jobs over tables


def device_table(path: str, schema: StructType) -> KeyedTable:
    """The active device table: the earliest start per device and day, partitioned by day."""
    return KeyedTable(path, schema, ["mid", "logDate"], ["ts", "ingest_time"], ["logDate"], keep="first")


def active_devices_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the active device table from ``<root>/startup_log``.

    Rejected starts go to a quarantine with their reason; the table is written
    partitioned by logDate through a keyed upsert that keeps the lowest ts, so
    rerunning the load or replaying starts changes nothing. Returns the table.
    """
    decoded = decode.decode_startup_log(read_table(spark, root, "startup_log"))
    run = new_run_dir(spark, "active_devices")
    append_quarantine(decode.rejected(decoded), f"{run}/quarantine")
    starts = decode.good(decoded).select(*ACTIVE_DEVICE_COLUMNS)
    stored = device_table(f"{run}/table", starts.schema)
    stored.write(starts)
    return stored.read(spark)


def dau_by_day(spark: SparkSession, root: str) -> DataFrame:
    return count_dau_by_day(usable_starts(spark, root))


def dau_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return count_dau_by_hour(usable_starts(spark, root))


def new_devices_by_day(spark: SparkSession, root: str) -> DataFrame:
    return count_new_devices(usable_starts(spark, root))


def update_first_seen(starts: DataFrame, path: str) -> DataFrame:
    """Add ``starts`` to the first-seen state at ``path`` and return each device's first appearance.

    The state is a log of device-day spans that merge when read: a device
    keeps its lowest ts whatever the order of updates, and adding the same
    starts again changes nothing.
    """
    spans = device_day_spans(starts)
    spans.write.mode("append").parquet(path)
    return first_seen_per_device(starts.sparkSession.read.schema(spans.schema).parquet(path))


def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return update_first_seen(usable_starts(spark, root), f"{new_run_dir(spark, 'first_seen')}/device_days")


INCREMENTAL_CUTOFF = "2024-03-07 00:00:00"


def incremental_dau_update(spark: SparkSession, root: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Device-days first seen among starts arriving at or after ``cutoff`` (UTC).

    Earlier arrivals fill a table of device-days; see ``add_new_device_days``.
    """
    starts = usable_starts(spark, root)
    cut = F.lit(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc))
    earlier = first_start_times(starts.where(F.col("ingest_time") < cut))
    stored = device_table(f"{new_run_dir(spark, 'dau_update')}/device_days", earlier.schema)
    stored.write(earlier)
    return add_new_device_days(starts.where(F.col("ingest_time") >= cut), stored)


def add_new_device_days(starts: DataFrame, stored: KeyedTable) -> DataFrame:
    """Write the device-days of ``starts`` that ``stored`` lacks to it, and return them."""
    # Settled before the write, after which the table lacks none of them.
    fresh = materialize(new_device_days_after(starts, stored.read(starts.sparkSession)))
    stored.write(fresh)
    return fresh


def newly_active_per_arrival_minute(spark: SparkSession, root: str) -> DataFrame:
    return device_days_by_arrival_minute(usable_starts(spark, root))


COMPARISON_DAY = "2024-03-07"


def hourly_dau_comparison(spark: SparkSession, root: str, day: str = COMPARISON_DAY) -> DataFrame:
    """24 rows (hour, today, yesterday) of device-days by hour of first start."""
    previous = (date.fromisoformat(day) - timedelta(days=1)).isoformat()
    lo, hi = day_ts_range(previous, day)
    # The ts range prunes row groups at the scan; logDate is derived from ts.
    starts = usable_starts(spark, root).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    hourly = count_dau_by_hour(starts)
    return compare_days(spark, hourly, "logDate", "logHour", "dau", day, 0)


def activity_trends(spark: SparkSession, root: str) -> DataFrame:
    return hourly_activity(usable_starts(spark, root))


def next_day_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention_next_day(usable_starts(spark, root))


def approx_dau_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_devices(usable_starts(spark, root))


LIVE_LATENESS_MS = 86_400_000


def live_starts(starts: DataFrame, lateness_ms: int = LIVE_LATENESS_MS) -> DataFrame:
    """Starts that the live job uses: their ts lies within ``lateness_ms`` of ingest_time, either way."""
    ingest_ms = F.unix_millis(F.col("ingest_time"))
    return starts.where(F.col("ts").between(ingest_ms - F.lit(lateness_ms), ingest_ms + F.lit(lateness_ms)))


def late_backfill_rows(full: DataFrame, live: DataFrame) -> DataFrame:
    """Rows of the ``full`` device table that the ``live`` one lacks or holds differently, with ``change``.

    ``change`` is insert for a device-day that is missing and update for one
    with another first start, be it only another start of the same time.
    """
    there = live.select("mid", "logDate", F.struct(*live.columns).alias("row"))
    both = full.join(there, ["mid", "logDate"], "left")
    same = F.struct(*[F.col(c) for c in live.columns]).eqNullSafe(F.col("row"))
    change = F.when(F.col("row").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return both.where(~same).withColumn("change", change).drop("row")


def dau_late_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill for starts the live job dropped as late: upserts the rows into the device table and returns them.

    The table that the live job builds is made here from the same rule. With
    the rows written to it, it equals the full load.
    """
    starts = usable_starts(spark, root)
    live = earliest_start_per_device_day(live_starts(starts))
    table = device_table(f"{new_run_dir(spark, 'dau_backfill')}/active_devices", live.schema)
    table.write(live)
    rows = materialize(late_backfill_rows(earliest_start_per_device_day(starts), table.read(spark)))
    table.write(rows.drop("change"))
    return rows.select("mid", "logDate", "logHour", "ts", "ingest_time", "change")


# ---------------------------------------------------------------- the same results in SQL
# The same results stated in plain SQL (DuckDB dialect) over the raw tables;
# tests run both and compare.

_STARTS = """
starts AS (
  SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS logDate, strftime(epoch_ms(ts), '%H') AS logHour
  FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL)"""

DAU_BY_DAY_SQL = f"""WITH {_STARTS}
SELECT logDate, count(DISTINCT mid) AS dau FROM starts GROUP BY logDate"""

DAU_BY_HOUR_SQL = f"""WITH {_STARTS},
firsts AS (SELECT mid, logDate, min(ts) AS t FROM starts GROUP BY mid, logDate)
SELECT logDate, strftime(epoch_ms(t), '%H') AS logHour, count(*) AS dau FROM firsts GROUP BY 1, 2"""

NEW_DEVICES_BY_DAY_SQL = f"""WITH {_STARTS},
first_day AS (SELECT mid, strftime(epoch_ms(min(ts)), '%Y-%m-%d') AS d FROM starts GROUP BY mid),
new AS (SELECT d, count(*) AS c FROM first_day GROUP BY d),
active AS (SELECT logDate, count(DISTINCT mid) AS active_devices FROM starts GROUP BY logDate)
SELECT a.logDate, coalesce(n.c, 0) AS new_devices, a.active_devices
FROM active a LEFT JOIN new n ON n.d = a.logDate"""

DEVICE_FIRST_SEEN_SQL = f"""WITH {_STARTS}
SELECT mid, min(ts) AS first_ts, strftime(epoch_ms(min(ts)), '%Y-%m-%d') AS first_date,
       strftime(epoch_ms(min(ts)), '%H') AS first_hour, strftime(epoch_ms(max(ts)), '%Y-%m-%d') AS last_date,
       count(DISTINCT logDate) AS active_days
FROM starts GROUP BY mid"""

ACTIVE_DEVICES_LOAD_SQL = f"""WITH {_STARTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid, logDate ORDER BY ts, ingest_time, uid NULLS FIRST,
      appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST, ch NULLS FIRST, type NULLS FIRST, vs NULLS FIRST) AS rn
  FROM starts)
SELECT mid, uid, appid, area, os, ch, type, vs, ts, ingest_time, logDate, logHour FROM ranked WHERE rn = 1"""

INCREMENTAL_DAU_UPDATE_SQL = f"""WITH {_STARTS},
seen AS (SELECT DISTINCT mid, logDate FROM starts WHERE ingest_time < TIMESTAMPTZ '2024-03-07 00:00:00+00'),
fresh AS (SELECT s.* FROM starts s ANTI JOIN seen USING (mid, logDate)
          WHERE s.ingest_time >= TIMESTAMPTZ '2024-03-07 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mid, logDate ORDER BY ts, ingest_time) AS rn FROM fresh)
SELECT mid, logDate, logHour, ts, ingest_time FROM ranked WHERE rn = 1"""

NEWLY_ACTIVE_PER_ARRIVAL_MINUTE_SQL = f"""WITH {_STARTS},
known AS (SELECT mid, logDate, min(ingest_time) AS k FROM starts GROUP BY mid, logDate)
SELECT date_trunc('minute', k) AS arrival_minute, count(*) AS new_device_days FROM known GROUP BY 1"""

HOURLY_DAU_COMPARISON_SQL = f"""WITH {_STARTS},
firsts AS (SELECT logDate, strftime(epoch_ms(min(ts)), '%H') AS hr FROM starts GROUP BY mid, logDate),
hours AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24))
SELECT h.hour,
       count(f.hr) FILTER (WHERE f.logDate = '2024-03-07') AS today,
       count(f.hr) FILTER (WHERE f.logDate = '2024-03-06') AS yesterday
FROM hours h LEFT JOIN firsts f ON f.hr = h.hour GROUP BY h.hour"""

ACTIVITY_TRENDS_SQL = f"""WITH {_STARTS},
rows_once AS (SELECT DISTINCT * FROM starts),
per_hour AS (SELECT logDate, logHour, count(*) AS launches, count(DISTINCT mid) AS active_devices
             FROM rows_once GROUP BY 1, 2),
first_hour AS (SELECT logDate, strftime(epoch_ms(min(ts)), '%H') AS logHour FROM starts GROUP BY mid, logDate),
first_count AS (SELECT logDate, logHour, count(*) AS c FROM first_hour GROUP BY 1, 2),
grid AS (SELECT d.logDate, lpad(CAST(r.range AS VARCHAR), 2, '0') AS logHour
         FROM (SELECT DISTINCT logDate FROM starts) d, range(24) r),
tiles AS (
  SELECT g.logDate, g.logHour, coalesce(p.launches, 0) AS launches, coalesce(p.active_devices, 0) AS active_devices,
         sum(coalesce(c.c, 0)) OVER (PARTITION BY g.logDate ORDER BY g.logHour ROWS UNBOUNDED PRECEDING) AS cumulative_dau
  FROM grid g LEFT JOIN per_hour p USING (logDate, logHour) LEFT JOIN first_count c USING (logDate, logHour))
SELECT t.logDate, t.logHour, t.launches, t.active_devices, CAST(t.cumulative_dau AS BIGINT) AS cumulative_dau,
       coalesce(p.launches, 0) AS prev_launches, CAST(coalesce(p.cumulative_dau, 0) AS BIGINT) AS prev_cumulative_dau
FROM tiles t LEFT JOIN tiles p
  ON p.logHour = t.logHour AND CAST(p.logDate AS DATE) + INTERVAL 1 DAY = CAST(t.logDate AS DATE)"""

NEXT_DAY_RETENTION_SQL = f"""WITH {_STARTS},
device_days AS (SELECT DISTINCT mid, CAST(logDate AS DATE) AS d FROM starts)
SELECT strftime(a.d, '%Y-%m-%d') AS logDate, count(*) AS active, count(b.mid) AS retained,
       count(b.mid) / count(*) AS rate
FROM device_days a LEFT JOIN device_days b ON b.mid = a.mid AND b.d = a.d + INTERVAL 1 DAY
GROUP BY a.d"""

DAU_LATE_BACKFILL_SQL = f"""WITH full_table AS ({ACTIVE_DEVICES_LOAD_SQL}),
live AS ({ACTIVE_DEVICES_LOAD_SQL.replace("ts IS NOT NULL)", """ts IS NOT NULL
    AND ts BETWEEN epoch_ms(ingest_time) - 86400000 AND epoch_ms(ingest_time) + 86400000)""")}),
changed AS (SELECT * FROM full_table EXCEPT SELECT * FROM live)
SELECT mid, logDate, logHour, ts, ingest_time,
       CASE WHEN (mid, logDate) IN (SELECT (mid, logDate) FROM live) THEN 'update' ELSE 'insert' END AS change
FROM changed"""
