"""Typed inputs shared by the jobs: decoded, filtered to usable rows, columns pruned late.

Each function reads one table with its explicit schema and applies the
decoder's rules, so every job uses the same definition of a usable start,
event, order, line or user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import first_per_key, latest_per_key
from ..sources import decode
from ..functions.parsing import MONEY
from ..sources.tables import read_table


def _present(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_starts(spark: SparkSession, root: str) -> DataFrame:
    """App starts with non-null mid and ts, plus UTC logDate and logHour.

    The rule is stated as plain null checks before decoding so that the
    Parquet scan receives them as pushed filters.
    """
    starts = read_table(spark, root, "startup_log").where(_present("mid", "ts"))
    return decode.good(decode.decode_startup_log(starts))


def usable_events(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events with non-null mid and ts, plus UTC logDate and logHour."""
    events = read_table(spark, root, "event_log").where(_present("mid", "ts"))
    return decode.good(decode.decode_event_log(events))


def valid_orders(orders: DataFrame) -> DataFrame:
    """Decoded orders that pass every rule; total_amount is still text, ``amount`` its double."""
    present = _present("id", "create_time", "total_amount")
    return decode.good(decode.decode_order_info(orders.where(present)))


def as_facts(rows: DataFrame, with_money: bool = False) -> DataFrame:
    """Order facts from one decoded row per order."""
    cols = list(ORDER_FACT_COLUMNS)
    if with_money:
        # The exact decimal of the winning row's text, for sums of money.
        rows = rows.withColumn("money", F.col("total_amount").try_cast(MONEY))
        cols.append("money")
    return rows.withColumn("total_amount", F.col("amount")).select(*cols)


ORDER_FACT_COLUMNS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body", "create_date", "create_hour", "ingest_time",
]


def order_facts(orders: DataFrame, with_money: bool = False) -> DataFrame:
    """One row per valid order id: the latest-arriving valid row (ties: greatest remaining columns).

    ``with_money`` adds ``money``, the amount as an exact decimal.
    """
    # Ties compare the received columns (amount as text), in schema order.
    return as_facts(latest_per_key(valid_orders(orders), ["id"], ["ingest_time"]), with_money)


def first_orders(orders: DataFrame) -> DataFrame:
    """One row per valid order id: the earliest-arriving valid row (ties: smallest remaining columns)."""
    return as_facts(first_per_key(valid_orders(orders), ["id"], ["ingest_time"]))


def usable_lines(lines: DataFrame) -> DataFrame:
    """Order lines with non-null id and order_id."""
    return lines.where(_present("id", "order_id"))


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per usable line id: the earliest-arriving row."""
    return first_per_key(usable_lines(lines), ["id"], ["ingest_time"])


def latest_users(users: DataFrame) -> DataFrame:
    """Type-1 user dimension: the latest received row per id (ties: greatest remaining columns)."""
    return latest_per_key(users.where(F.col("id").isNotNull()), ["id"], ["ingest_time"])
