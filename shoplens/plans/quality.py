"""Input quality: decoded message sets with their quarantines, rejection counts and arrival delays.

The decode jobs type each input table with its explicit schema and keep every
row, good or rejected; rejected rows are also written to a quarantine folder
with their reason. The summaries tell operators how much of each stream is
unusable, and how late rows arrive relative to their event time, which sizes
the lateness allowances of the live jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.parsing import utc_wallclock_ms
from ..sources import decode
from ..sources.sinks import append_quarantine
from ..sources.storage import new_run_dir
from ..sources.tables import read_table

DECODERS = {
    "startup_log": (decode.decode_startup_log, ["mid", "uid", "ts", "ingest_time", "logDate", "logHour", "reason"]),
    "event_log": (
        decode.decode_event_log,
        ["mid", "uid", "evid", "itemid", "ts", "ingest_time", "logDate", "logHour", "reason"],
    ),
    "order_info": (
        decode.decode_order_info,
        ["id", "create_time", "total_amount", "ingest_time", "amount", "create_date", "create_hour", "reason"],
    ),
    "order_detail": (
        decode.decode_order_detail,
        ["id", "order_id", "order_price", "sku_num", "ingest_time", "price", "quantity", "reason"],
    ),
    "user_info": (
        decode.decode_user_info,
        ["id", "birthday", "birth_date", "gender", "user_level", "ingest_time", "reason"],
    ),
}


def decoded_with_quarantine(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Decode one input table; rejected rows are written to a fresh quarantine folder with their reason."""
    fn, columns = DECODERS[table]
    decoded = fn(read_table(spark, root, table))
    append_quarantine(decode.rejected(decoded), f"{new_run_dir(spark, 'quarantine')}/{table}")
    return decoded.select(*columns)


def decode_startup_log(spark: SparkSession, root: str) -> DataFrame:
    return decoded_with_quarantine(spark, root, "startup_log")


def decode_event_log(spark: SparkSession, root: str) -> DataFrame:
    return decoded_with_quarantine(spark, root, "event_log")


def decode_order_info(spark: SparkSession, root: str) -> DataFrame:
    return decoded_with_quarantine(spark, root, "order_info")


def decode_order_detail(spark: SparkSession, root: str) -> DataFrame:
    return decoded_with_quarantine(spark, root, "order_detail")


def decode_user_info(spark: SparkSession, root: str) -> DataFrame:
    return decoded_with_quarantine(spark, root, "user_info")


def rejection_counts(decoded_by_source: dict[str, DataFrame]) -> DataFrame:
    """Per source and non-null reason: rejected rows and their share of the source's rows."""
    parts = None
    for source, decoded in decoded_by_source.items():
        per = decoded.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "reason", "rows"
        )
        parts = per if parts is None else parts.unionByName(per)
    # A handful of rows per source: the window only spans those.
    total = F.sum("rows").over(Window.partitionBy("source"))
    return (
        parts.withColumn("share", F.col("rows") / total)
        .where(F.col("reason").isNotNull())
        .select("source", "reason", "rows", "share")
    )


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return rejection_counts({t: fn(read_table(spark, root, t)) for t, (fn, _) in DECODERS.items()})


BANDS = [("early", None, -60.0), ("on_time", -60.0, 60.0), ("minutes", 60.0, 3600.0),
         ("hours", 3600.0, 86400.0), ("days", 86400.0, None)]


def delay_band(delay_s):
    return (
        F.when(delay_s.isNull(), F.lit("unknown"))
        .when(delay_s < -60.0, F.lit("early"))
        .when(delay_s <= 60.0, F.lit("on_time"))
        .when(delay_s <= 3600.0, F.lit("minutes"))
        .when(delay_s <= 86400.0, F.lit("hours"))
        .otherwise(F.lit("days"))
    )


def arrival_delays(source: str, event_ms, df: DataFrame) -> DataFrame:
    """(source, delay_s): ingest_time minus event time in seconds, null when the event time is unknown."""
    ingest_us = F.unix_micros(F.col("ingest_time"))
    # As decimals: the clock may be off by more than 64 bits of microseconds hold.
    delay = (ingest_us.cast("decimal(20,0)") - event_ms.cast("decimal(20,0)") * F.lit(1000)).cast("double") / 1_000_000.0
    return df.select(F.lit(source).alias("source"), delay.alias("delay_s"))


def delay_profile(delays: DataFrame) -> DataFrame:
    return delays.groupBy("source", delay_band(F.col("delay_s")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("delay_s").alias("max_delay_seconds")
    )


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    starts = read_table(spark, root, "startup_log")
    events = read_table(spark, root, "event_log")
    orders = read_table(spark, root, "order_info")
    delays = (
        arrival_delays("startup_log", F.col("ts"), starts)
        .unionByName(arrival_delays("event_log", F.col("ts"), events))
        .unionByName(arrival_delays("order_info", utc_wallclock_ms(F.col("create_time")), orders))
    )
    return delay_profile(delays)


# ---------------------------------------------------------------- the same results in SQL

_DEVICE_DECODE = """
SELECT {cols}, ingest_time,
  CASE WHEN mid IS NOT NULL AND ts IS NOT NULL THEN strftime(epoch_ms(ts), '%Y-%m-%d') END AS logDate,
  CASE WHEN mid IS NOT NULL AND ts IS NOT NULL THEN strftime(epoch_ms(ts), '%H') END AS logHour,
  CASE WHEN mid IS NULL THEN 'missing_mid' WHEN ts IS NULL THEN 'missing_ts' END AS reason
FROM {table}"""

DECODE_STARTUP_LOG_SQL = _DEVICE_DECODE.format(cols="mid, uid, ts", table="startup_log")
DECODE_EVENT_LOG_SQL = _DEVICE_DECODE.format(cols="mid, uid, evid, itemid, ts", table="event_log")

_ORDER_REASON = r"""CASE WHEN id IS NULL THEN 'missing_id'
    WHEN NOT coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_create_time'
    WHEN NOT coalesce(regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]{1,2})?'), false) THEN 'bad_amount' END"""

DECODE_ORDER_INFO_SQL = f"""
SELECT id, create_time, total_amount, ingest_time,
  CASE WHEN r IS NULL THEN CAST(total_amount AS DOUBLE) END AS amount,
  CASE WHEN r IS NULL THEN substr(create_time, 1, 10) END AS create_date,
  CASE WHEN r IS NULL THEN substr(create_time, 12, 2) END AS create_hour,
  r AS reason
FROM (SELECT *, {_ORDER_REASON} AS r FROM order_info)"""

DECODE_ORDER_DETAIL_SQL = r"""
SELECT id, order_id, order_price, sku_num, ingest_time,
  CASE WHEN r IS NULL THEN CAST(order_price AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(sku_num, '[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS quantity,
  r AS reason
FROM (SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN order_id IS NULL THEN 'missing_order_id'
                     WHEN NOT coalesce(regexp_full_match(order_price, '-?[0-9]+(\.[0-9]{1,2})?'), false)
                     THEN 'bad_price' END AS r
      FROM order_detail)"""

DECODE_USER_INFO_SQL = """
SELECT id, birthday,
  CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthday AS DATE) END AS birth_date,
  gender, user_level, ingest_time, CASE WHEN id IS NULL THEN 'missing_id' END AS reason
FROM user_info"""

QUARANTINE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT 'startup_log' AS source, reason FROM ({DECODE_STARTUP_LOG_SQL})
  UNION ALL SELECT 'event_log', reason FROM ({DECODE_EVENT_LOG_SQL})
  UNION ALL SELECT 'order_info', reason FROM ({DECODE_ORDER_INFO_SQL})
  UNION ALL SELECT 'order_detail', reason FROM ({DECODE_ORDER_DETAIL_SQL})
  UNION ALL SELECT 'user_info', reason FROM ({DECODE_USER_INFO_SQL})),
c AS (SELECT source, reason, count(*) AS rows FROM r GROUP BY source, reason)
SELECT source, reason, rows, rows / sum(rows) OVER (PARTITION BY source) AS share FROM c
QUALIFY reason IS NOT NULL"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT 'startup_log' AS source, (epoch_us(ingest_time) - ts * 1000) / 1e6 AS delay FROM startup_log
  UNION ALL SELECT 'event_log', (epoch_us(ingest_time) - ts * 1000) / 1e6 FROM event_log
  UNION ALL SELECT 'order_info',
    CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN (epoch_us(ingest_time) - epoch_us(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'))) / 1e6 END
  FROM order_info)
SELECT source,
  CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < -60 THEN 'early' WHEN delay <= 60 THEN 'on_time'
       WHEN delay <= 3600 THEN 'minutes' WHEN delay <= 86400 THEN 'hours' ELSE 'days' END AS band,
  count(*) AS rows, CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY 1, 2"""
