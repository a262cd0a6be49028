"""Keep one row per key: the first or the last by an ordering.

Both are a single grouped aggregate of ``min``/``max`` over a struct whose
leading fields are the ordering and whose remaining fields are the rest of the
row. Spark aggregates this partially before the shuffle, so a key holding a
third of all rows collapses to one row per input partition on the map side
instead of being sorted whole in one task (as a window over the key would).
Struct comparison is field by field with nulls lowest, which gives the tie
rule "then the remaining columns in schema order, nulls first".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by]
    picked = df.groupBy(*keys).agg(agg(F.struct(*ordered)).alias(_WINNER))
    return picked.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The whole row with the smallest (order_by, remaining columns) per key."""
    return _pick(df, keys, order_by, F.min)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The whole row with the greatest (order_by, remaining columns) per key: last write wins."""
    return _pick(df, keys, order_by, F.max)
