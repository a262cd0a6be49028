"""The live order, user and sale-detail tables, fed by the shop database's change log.

The router publishes every inserted row as a JSON message of its topic. The
live jobs read those topics as they would read a broker's, with the change's
commit time as the time of arrival. Each part keeps its own checkpoint under
the run folder, so a stopped run goes on where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.changes import MESSAGE_SCHEMA, ROUTES, run_router
from ..plans.sales import SALE_DETAIL_LOAD_SQL
from ..sources.messages import decode_messages
from ..sources.schemas import SCHEMAS
from ..sources.storage import new_run_dir
from .orders import OrderTables, run_order_job
from .sales import SaleTables, read_sales, run_sale_job

LOG_ORDER = ("log_offset", "row_index")


def table_messages(spark: SparkSession, routed: str, table: str) -> DataFrame:
    """Messages of one shop table as a stream of its rows, each with its place in the log."""
    sent = spark.readStream.schema(f"execute_time timestamp, {MESSAGE_SCHEMA}").parquet(f"{routed}/topics")
    sent = sent.where(F.col("topic") == ROUTES[table]).withColumnRenamed("execute_time", "ingest_time")
    rows = decode_messages(sent, SCHEMAS[table], keep=LOG_ORDER)
    return rows.where(F.col("reason").isNull()).select(*SCHEMAS[table].names, *LOG_ORDER)


def run_change_job(
    spark: SparkSession, root: str, run_dir: str, max_files_per_trigger: int | None = None
) -> tuple[OrderTables, SaleTables]:
    """Bring the live tables under ``run_dir`` up to date with ``<root>/shop_changes``."""
    routed = f"{run_dir}/messages"
    run_router(
        spark, root, routed, max_files_per_trigger=max_files_per_trigger, table="shop_changes", keep=["execute_time"]
    )
    orders, lines, users = (table_messages(spark, routed, t) for t in ("order_info", "order_detail", "user_info"))
    facts = run_order_job(orders.drop(*LOG_ORDER), f"{run_dir}/orders")
    # Rows that arrive at the same time go by their place in the log.
    sales = run_sale_job(orders, lines, users, f"{run_dir}/sales", order_by=("ingest_time", *LOG_ORDER))
    return facts, sales


def live_tables_from_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Sale details built live from the change log, next to the order facts and the user dimension."""
    _, sales = run_change_job(spark, root, new_run_dir(spark, "live_tables_from_change_log"))
    return read_sales(spark, sales)


# ---------------------------------------------------------------- the same results in SQL


def _inserted(table: str) -> str:
    names = [n for n in SCHEMAS[table].names if n != "ingest_time"]
    fields = ", ".join(f"json_extract_string(r, '$.{n}') AS {n}" for n in names)
    return f"""{table} AS (
  SELECT {fields}, execute_time AS ingest_time
  FROM (SELECT execute_time, unnest(CAST(json_extract(rows_json, '$[*]') AS JSON[])) AS r FROM shop_changes
        WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db' AND event_type = 'INSERT' AND table_name = '{table}'
          AND json_valid(rows_json)))"""


# User columns can differ: the live job shows the profile known when it wrote the row.
LIVE_SALE_DETAILS_SQL = SALE_DETAIL_LOAD_SQL.replace(
    "WITH ", "WITH " + ", ".join(_inserted(t) for t in ("order_info", "order_detail", "user_info")) + ",", 1
)
