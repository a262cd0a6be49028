"""Number the rows of each group in order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize


def number_rows(rows: DataFrame, group: str, order: list[Column], into: str) -> DataFrame:
    """Add ``into``: each row's place, from 0 and without gaps, among the rows of its ``group``.

    The rows are dealt out by ranges of (group, order), so a group with a
    third of all rows spreads over a third of the tasks; a row's place in its
    task plus the number of its group's rows in earlier tasks is its place in
    the group. The dealt rows are stored once, so a lost executor cannot
    change the numbers. Rows that tie in ``order`` take neighbouring places.
    """
    ties = F.monotonically_increasing_id()
    dealt = rows.withColumn("_tie", ties).repartitionByRange(F.col(group), *order, F.col("_tie"))
    dealt = dealt.sortWithinPartitions(F.col(group), *order, F.col("_tie")).drop("_tie")
    dealt = materialize(dealt.withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    pieces = dealt.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # Stored first, so that Spark knows how small it is and need not shuffle the rows again to join it.
    shifts = materialize(pieces.select(
        F.col(group).alias("_group"),
        F.col("_task").alias("_piece"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    ))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_piece"))
    return dealt.join(shifts, same).withColumn(into, F.col("_at") + F.col("_shift")).drop(
        "_group", "_piece", "_shift", "_task", "_at"
    )
