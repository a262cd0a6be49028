"""Live sale details: first arrivals, a stream-stream interval join, and enrichment from the user dimension.

Three kinds of streaming query run side by side:

* the user dimension adds received profiles to a table that shows the latest
  one per user id;
* first arrivals: a streaming aggregation keeps the earliest valid order per
  id and the earliest line per line id in Spark's state store, for good. A
  copy delivered any time later finds the first arrival there, and only makes
  it come out again unchanged;
* the sale job joins the two first-arrival streams on the order id with the
  arrival times at most 300 s apart in either order. Spark keeps both join
  sides in its state store and drops them once the watermark passes their
  bound. Each micro-batch of pairs looks up the batch's users in the
  dimension and adds the wide rows to the sale-detail table, which shows one
  row per doc_id.

A micro-batch only adds rows to the tables it writes; looking up its users reads
the whole user dimension. Orders and lines are expected in order of arrival, as brokers deliver
them. With many ids, keep the state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import first_per_key
from ..plans.inputs import usable_lines, valid_orders
from ..plans.profiles import bucketed_users
from ..plans.sales import (
    PAIR_SECONDS,
    PROFILE,
    SALE_DETAIL_COLUMNS,
    USER_COLUMNS,
    sale_detail_rows,
    sale_table,
    user_table,
)
from ..sources.storage import new_run_dir, path_exists
from ..sources.tables import read_stream
from .runner import run_batches

# How far the two first-arrival streams may run apart.
JOIN_DELAY = "1 day"

ORDER_ARRIVAL_SCHEMA = (
    "o_id string, order_status string, create_time string, user_id string, dt string, order_ingest_time timestamp"
)
LINE_ARRIVAL_SCHEMA = (
    "order_detail_id string, order_id string, sku_id string, sku_name string, order_price string, "
    "line_ingest_time timestamp"
)


class SaleTables:
    def __init__(self, run_dir: str):
        self.users = user_table(f"{run_dir}/user_dimension")
        self.sales = sale_table(f"{run_dir}/sale_detail")
        self.orders = f"{run_dir}/first_orders"
        self.lines = f"{run_dir}/first_lines"
        self.user_checkpoint = f"{run_dir}/_checkpoints/users"
        self.order_checkpoint = f"{run_dir}/_checkpoints/first_orders"
        self.line_checkpoint = f"{run_dir}/_checkpoints/first_lines"
        self.sale_checkpoint = f"{run_dir}/_checkpoints/sales"


def run_user_dimension(users: DataFrame, tables: SaleTables, trigger: dict | None = None):
    return run_batches(
        users,
        lambda df, batch_id: tables.users.write_batch(bucketed_users(df), batch_id),
        tables.user_checkpoint,
        trigger,
    )


def read_users(spark: SparkSession, tables: SaleTables, wanted: DataFrame | None = None) -> DataFrame:
    return tables.users.read(spark, wanted).select(*USER_COLUMNS)


def order_arrivals(orders: DataFrame, order_by: list[str]) -> DataFrame:
    """First arrivals of valid orders, shaped for pairing (key o_id, time order_ingest_time)."""
    return first_per_key(valid_orders(orders), ["id"], order_by).select(
        F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
        F.col("create_date").alias("dt"), F.col("ingest_time").alias("order_ingest_time"),
    )


def line_arrivals(lines: DataFrame, order_by: list[str]) -> DataFrame:
    """First arrivals of usable lines, shaped for pairing (key order_detail_id, time line_ingest_time)."""
    return first_per_key(usable_lines(lines), ["id"], order_by).select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", "order_price",
        F.col("ingest_time").alias("line_ingest_time"),
    )


def run_first_arrivals(
    orders: DataFrame, lines: DataFrame, tables: SaleTables, trigger: dict | None = None, order_by=("ingest_time",)
) -> None:
    """Stage one: emit the first arrival of every order and line that a batch touches.

    A batch that runs again emits its rows again, like a repeated delivery.
    """
    stages = [
        (order_arrivals(orders, list(order_by)), tables.orders, tables.order_checkpoint),
        (line_arrivals(lines, list(order_by)), tables.lines, tables.line_checkpoint),
    ]
    for firsts, out, checkpoint in stages:
        run_batches(
            firsts, lambda df, _, out=out: df.write.mode("append").parquet(out), checkpoint, trigger, output_mode="update"
        )


def _arrival_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).parquet(path)


def paired_stream(spark: SparkSession, tables: SaleTables, delay: str = JOIN_DELAY) -> DataFrame:
    """Stage two: first-arrival orders and lines paired on order id with arrivals at most 300 s apart.

    Spark's stream-stream join keeps both sides in its state store until the
    watermark passes their time bound, so either side may come first.
    """
    orders = _arrival_stream(spark, tables.orders, ORDER_ARRIVAL_SCHEMA).withWatermark("order_ingest_time", delay)
    lines = _arrival_stream(spark, tables.lines, LINE_ARRIVAL_SCHEMA).withWatermark("line_ingest_time", delay)
    bound = F.expr(f"INTERVAL {PAIR_SECONDS} SECONDS")
    cond = (
        (F.col("order_id") == F.col("o_id"))
        & (F.col("line_ingest_time") >= F.col("order_ingest_time") - bound)
        & (F.col("line_ingest_time") <= F.col("order_ingest_time") + bound)
    )
    return lines.join(orders, cond, "inner")


def apply_pairs(spark: SparkSession, tables: SaleTables, pairs: DataFrame, batch_id: int) -> None:
    pairs = pairs.persist()
    try:
        # Only the batch's users are looked up, before the latest profile of each is picked.
        wanted = pairs.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
        dim = read_users(spark, tables, wanted).select(F.col("id").alias("u_id"), F.struct(*PROFILE).alias("u"))
        enriched = pairs.join(dim, F.col("user_id") == F.col("u_id"), "left").drop("u_id")
        tables.sales.write_batch(sale_detail_rows(enriched), batch_id)
    finally:
        pairs.unpersist()


def run_sale_job(
    orders: DataFrame,
    lines: DataFrame,
    users: DataFrame,
    run_dir: str,
    trigger: dict | None = None,
    order_by=("ingest_time",),
) -> SaleTables:
    """Maintain the user dimension, the first arrivals, then the sale-detail table, under ``run_dir``.

    The inputs are streams of rows, from files or decoded messages; the first
    arrival is the least by ``order_by``, then by the other columns.
    """
    spark, tables = orders.sparkSession, SaleTables(run_dir)
    run_user_dimension(users, tables, trigger)
    run_first_arrivals(orders, lines, tables, trigger, order_by)
    run_batches(
        paired_stream(spark, tables),
        lambda df, batch_id: apply_pairs(spark, tables, df, batch_id),
        tables.sale_checkpoint,
        trigger,
    )
    return tables


def read_sales(spark: SparkSession, tables: SaleTables) -> DataFrame:
    return tables.sales.read(spark).select(*SALE_DETAIL_COLUMNS)


def sale_detail_stream(spark: SparkSession, root: str) -> DataFrame:
    streams = [read_stream(spark, root, t) for t in ("order_info", "order_detail", "user_info")]
    return read_sales(spark, run_sale_job(*streams, new_run_dir(spark, "sale_detail_stream")))
