"""Decoders: type each incoming message and give unusable rows a rejection reason.

Every decoder keeps one output row per input row (repeats included) and adds
a ``reason`` column: null for a good row, else the first rule the row breaks.
Typed fields are null on rejected rows. ``good`` and ``rejected`` split the
result, so a job reads the good rows and a quarantine keeps the rest with
their reasons. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import epoch_ms_day, epoch_ms_hour
from ..functions.parsing import (
    date_text,
    decimal_text_double,
    digits_int,
    is_datetime_text,
    is_decimal_text,
)

REASON = "reason"

MISSING_MID = "missing_mid"
MISSING_TS = "missing_ts"
MISSING_ID = "missing_id"
MISSING_ORDER_ID = "missing_order_id"
BAD_CREATE_TIME = "bad_create_time"
BAD_AMOUNT = "bad_amount"
BAD_PRICE = "bad_price"


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def good(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNull()).drop(REASON)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(REASON).isNotNull())


def _device_log(df: DataFrame) -> DataFrame:
    reason = _first_reason((F.col("mid").isNull(), MISSING_MID), (F.col("ts").isNull(), MISSING_TS))
    ok = reason.isNull()
    return df.withColumns(
        {
            "logDate": F.when(ok, epoch_ms_day(F.col("ts"))),
            "logHour": F.when(ok, epoch_ms_hour(F.col("ts"))),
            REASON: reason,
        }
    )


def decode_startup_log(starts: DataFrame) -> DataFrame:
    """App starts with UTC logDate/logHour; missing_mid, then missing_ts, reject a start."""
    return _device_log(starts)


def decode_event_log(events: DataFrame) -> DataFrame:
    """Behaviour events with UTC logDate/logHour; missing_mid, then missing_ts, reject an event."""
    return _device_log(events)


def decode_order_info(orders: DataFrame) -> DataFrame:
    """Orders with amount, create_date and create_hour cut from the wall-clock text (no zone conversion)."""
    reason = _first_reason(
        (F.col("id").isNull(), MISSING_ID),
        (~is_datetime_text(F.col("create_time")), BAD_CREATE_TIME),
        (~is_decimal_text(F.col("total_amount")), BAD_AMOUNT),
    )
    ok = reason.isNull()
    return orders.withColumns(
        {
            "amount": F.when(ok, decimal_text_double(F.col("total_amount"))),
            "create_date": F.when(ok, F.substring("create_time", 1, 10)),
            "create_hour": F.when(ok, F.substring("create_time", 12, 2)),
            REASON: reason,
        }
    )


def decode_order_detail(lines: DataFrame) -> DataFrame:
    """Order lines with price and quantity; a bad quantity is null but does not reject the line."""
    reason = _first_reason(
        (F.col("id").isNull(), MISSING_ID),
        (F.col("order_id").isNull(), MISSING_ORDER_ID),
        (~is_decimal_text(F.col("order_price")), BAD_PRICE),
    )
    return lines.withColumns(
        {
            "price": F.when(reason.isNull(), decimal_text_double(F.col("order_price"))),
            "quantity": digits_int(F.col("sku_num")),
            REASON: reason,
        }
    )


def decode_user_info(users: DataFrame) -> DataFrame:
    """Users with birth_date (null unless a real yyyy-MM-dd date); only a missing id rejects."""
    return users.withColumns(
        {
            "birth_date": date_text(F.col("birthday")),
            REASON: _first_reason((F.col("id").isNull(), MISSING_ID)),
        }
    )
