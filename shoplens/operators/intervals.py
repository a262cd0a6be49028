"""Joins bounded in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within_seconds(a: Column, b: Column, seconds: int) -> Column:
    """|a - b| <= seconds for two TIMESTAMPs, bound included, to the microsecond."""
    return F.abs(F.unix_micros(a) - F.unix_micros(b)) <= F.lit(seconds * 1_000_000)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    seconds: int | None,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on a key with the two times at most ``seconds`` apart (None: no time bound).

    The time condition rides on the equi-join, so Spark plans a hash or
    sort-merge join on the key and checks the bound per matched pair.
    """
    cond = F.col(left_key) == F.col(right_key)
    if seconds is not None:
        cond = cond & within_seconds(F.col(left_time), F.col(right_time), seconds)
    return left.join(right, cond, how)
