"""Hourly series for dashboard charts: fill the 24 hours and compare two days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import hour_label


def day_hours(spark: SparkSession) -> DataFrame:
    """The 24 hour labels 00..23 (a fixed 24-row table, safe to broadcast)."""
    return spark.range(24).select(hour_label(F.col("id")).alias("hour"))


def fill_hours(spark: SparkSession, series: DataFrame, hour_col: str, value_cols: Sequence[str], zero) -> DataFrame:
    """Expand a sparse (hour, values...) series to all 24 hours with ``zero`` for gaps."""
    # Both sides hold at most 24 rows per call, so the join plans as a broadcast.
    filled = day_hours(spark).join(series.withColumnRenamed(hour_col, "hour"), "hour", "left")
    return filled.select(
        "hour", *[F.coalesce(F.col(c), F.lit(zero).cast(series.schema[c].dataType)).alias(c) for c in value_cols]
    ).orderBy("hour")


def compare_days(
    spark: SparkSession,
    hourly: DataFrame,
    day_col: str,
    hour_col: str,
    value_col: str,
    day: str,
    zero,
) -> DataFrame:
    """24 rows (hour, today, yesterday) for ``day`` and the calendar day before.

    One pass over the hourly series with two conditional sums; partition
    pruning applies when the series is stored by day.
    """
    previous = F.date_sub(F.lit(day).cast("date"), 1).cast("string")
    both = hourly.where(F.col(day_col).isin(F.lit(day), previous))
    per_hour = both.groupBy(F.col(hour_col).alias("hour")).agg(
        F.sum(F.when(F.col(day_col) == F.lit(day), F.col(value_col))).alias("today"),
        F.sum(F.when(F.col(day_col) == previous, F.col(value_col))).alias("yesterday"),
    )
    return fill_hours(spark, per_hour, "hour", ["today", "yesterday"], zero)


def comparison_as_json(comparison: DataFrame) -> DataFrame:
    """One row, one column ``json``: {"today": {"00": v, ...}, "yesterday": {...}} for the dashboard.

    The 24 rows of a day-over-day comparison become two hour-to-value maps in
    a single JSON document, the shape the dashboard's chart reads.
    """
    series = comparison.agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "today")))).alias("today"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "yesterday")))).alias("yesterday"),
    )
    return series.select(F.to_json(F.struct("today", "yesterday")).alias("json"))
