"""Live order facts and hourly revenue.

Orders are read as a stream with no lateness cut-off: every valid order is
applied whenever it arrives. Each micro-batch quarantines rejected rows and
adds its valid rows to the order fact table, both under its batch id, so a
batch that runs again replaces its own rows. A batch costs what it holds,
however long the history. The latest arrival per id wins when the table is
read, as in the batch load, so an order that moves to another day leaves its
old one.

Hourly revenue is current after every batch: an order's newer version takes
the old one's amount out of its hour and adds its own (see ``totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import MONEY
from ..plans import revenue
from ..plans.inputs import as_facts, valid_orders
from ..plans.revenue import order_table
from ..sources import decode
from ..sources.schemas import SCHEMAS
from ..sources.storage import new_run_dir
from ..sources.tables import read_stream
from .runner import run_batches
from .shop_tables import CURRENT_SHOP_TABLES_SQL, DELETE, row_changes
from .totals import Totals, signed_changes, sort_text

HOURLY_SCHEMA = f"create_date string, create_hour string, money {MONEY}, orders bigint"


class OrderTables:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.facts = order_table(spark, f"{run_dir}/order_facts")
        self.hourly = Totals(f"{run_dir}/revenue_by_hour", HOURLY_SCHEMA, ["create_date", "create_hour"], "orders")
        self.quarantine = f"{run_dir}/quarantine"
        self.checkpoint = f"{run_dir}/_checkpoint"
        self.hourly_checkpoint = f"{run_dir}/_checkpoint_hourly"


def apply_orders(tables: OrderTables, batch: DataFrame, batch_id: int) -> None:
    batch = batch.persist()
    try:
        rejects = decode.rejected(decode.decode_order_info(batch))
        rejects.write.mode("overwrite").parquet(f"{tables.quarantine}/batch_id={batch_id}")
        tables.facts.write_batch(valid_orders(batch), batch_id)
    finally:
        batch.unpersist()


def keep_facts(orders: DataFrame, tables: OrderTables, trigger: dict | None = None):
    """Add a stream of ``orders`` to the fact table."""
    return run_batches(orders, lambda df, batch_id: apply_orders(tables, df, batch_id), tables.checkpoint, trigger)


def order_changes(orders: DataFrame) -> DataFrame:
    """Signed changes to hourly revenue from a stream of ``orders``."""
    others = [F.col(c) for c in SCHEMAS["order_info"].names if c not in ("id", "ingest_time")]
    versions = valid_orders(orders).withColumns(
        {"key": F.col("id"), "version": sort_text(F.col("ingest_time"), others), "live": F.lit(True)}
    )
    changes = signed_changes(versions, ["create_date", "create_hour", "total_amount"])
    money = F.col("total_amount").try_cast(MONEY) * F.col("sign")
    return changes.select("create_date", "create_hour", money.alias("money"), F.col("sign").alias("orders"))


def keep_hourly(orders: DataFrame, tables: OrderTables, trigger: dict | None = None):
    """Keep hourly revenue current from a stream of ``orders``."""
    return run_batches(order_changes(orders), tables.hourly.add, tables.hourly_checkpoint, trigger, output_mode="update")


def run_order_job(orders: DataFrame, run_dir: str, trigger: dict | None = None) -> OrderTables:
    """Maintain the order facts and hourly revenue under ``run_dir`` from a stream of ``orders`` (files or decoded messages)."""
    tables = OrderTables(orders.sparkSession, run_dir)
    keep_facts(orders, tables, trigger)
    keep_hourly(orders, tables, trigger)
    return tables


def read_facts(spark: SparkSession, tables: OrderTables, with_money: bool = False) -> DataFrame:
    return as_facts(tables.facts.read(spark), with_money)


def read_hourly(spark: SparkSession, tables: OrderTables) -> DataFrame:
    revenue_ = F.col("money").cast("double").alias("revenue")
    return tables.hourly.read(spark).select("create_date", "create_hour", revenue_, "orders")


def order_facts_stream(spark: SparkSession, root: str) -> DataFrame:
    tables = OrderTables(spark, new_run_dir(spark, "order_facts_stream"))
    keep_facts(read_stream(spark, root, "order_info"), tables)
    return read_facts(spark, tables)


def revenue_by_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    tables = OrderTables(spark, new_run_dir(spark, "revenue_by_hour_stream"))
    keep_hourly(read_stream(spark, root, "order_info"), tables)
    return read_hourly(spark, tables)


STATUS_SCHEMA = f"create_date string, create_hour string, order_status string, money {MONEY}, orders bigint"
COUNTED = ["create_date", "create_hour", "order_status", "total_amount"]


class StatusTables:
    """Folders of the live revenue by order status: the totals, and entries and orders that count nowhere."""

    def __init__(self, run_dir: str):
        self.totals = Totals(f"{run_dir}/revenue_by_status", STATUS_SCHEMA, COUNTED[:3], "orders")
        self.quarantine = f"{run_dir}/quarantine"
        self.checkpoint = f"{run_dir}/_checkpoint"
        self.quarantine_checkpoint = f"{run_dir}/_checkpoint_quarantine"


def logged_orders(entries: DataFrame) -> DataFrame:
    """Row images of orders in change-log ``entries``, decoded, with ``reason`` where one cannot be used."""
    images = row_changes(entries.where(F.col("table_name") == "order_info"))
    fields = {c: F.get_json_object("value", f"$.{c}") for c in ("create_time", "total_amount", "order_status")}
    decoded = decode.decode_order_info(images.withColumnsRenamed({"row_id": "id", "reason": "broken"}).withColumns(fields))
    return decoded.withColumn("reason", F.coalesce("broken", "reason")).drop("broken")


def run_status_job(entries: DataFrame, run_dir: str, trigger: dict | None = None) -> StatusTables:
    """Keep hourly revenue by current order status from a stream of change-log ``entries``.

    An order's latest version in the log counts. A deleted order, or one whose
    latest version is invalid, counts nowhere.
    """
    tables, orders = StatusTables(run_dir), logged_orders(entries)
    usable = orders.where(F.col("id").isNotNull())
    place = F.concat(F.lpad(F.col("log_offset").cast("string"), 20, "0"), F.lpad(F.col("row_index").cast("string"), 10, "0"))
    live = (F.col("op") != DELETE) & F.col("reason").isNull()
    changes = signed_changes(usable.withColumns({"key": F.col("id"), "version": place, "live": live}), COUNTED)
    money = F.col("total_amount").try_cast(MONEY) * F.col("sign")
    changes = changes.select(*COUNTED[:3], money.alias("money"), F.col("sign").alias("orders"))
    run_batches(changes, tables.totals.add, tables.checkpoint, trigger, output_mode="update")
    run_batches(
        orders.where(F.col("reason").isNotNull() & (F.col("op") != DELETE)),
        lambda df, batch_id: df.write.mode("overwrite").parquet(f"{tables.quarantine}/batch_id={batch_id}"),
        tables.quarantine_checkpoint,
        trigger,
    )
    return tables


def read_status_revenue(spark: SparkSession, tables: StatusTables) -> DataFrame:
    return tables.totals.read(spark).select(*COUNTED[:3], F.col("money").cast("double").alias("revenue"), "orders")


def live_revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Hourly revenue by current order status after the stream of the change log has caught up."""
    tables = run_status_job(read_stream(spark, root, "shop_changes"), new_run_dir(spark, "live_revenue_by_status"))
    return read_status_revenue(spark, tables)


# ---------------------------------------------------------------- the same results in SQL
# The live tables equal the batch load and report: every valid order applies, latest arrival wins.

ORDER_FACTS_STREAM_SQL = revenue.ORDER_FACTS_LOAD_SQL
REVENUE_BY_HOUR_STREAM_SQL = revenue.REVENUE_BY_HOUR_SQL

LIVE_REVENUE_BY_STATUS_SQL = rf"""WITH orders AS (
  SELECT json_extract_string(value, '$.create_time') AS create_time, json_extract_string(value, '$.total_amount') AS amount,
         json_extract_string(value, '$.order_status') AS order_status
  FROM ({CURRENT_SHOP_TABLES_SQL}) WHERE table_name = 'order_info')
SELECT substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour, order_status,
       CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS revenue, count(*) AS orders
FROM orders
WHERE regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_full_match(amount, '-?[0-9]+(\.[0-9]{{1,2}})?')
GROUP BY ALL"""
