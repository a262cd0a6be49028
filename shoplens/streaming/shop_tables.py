"""Current tables of the shop database, rebuilt from its change log.

Inserts and updates write a whole row, deletes leave a marker in its place,
and the latest change of a row wins by its place in the log. So it does not
matter how the log is cut into runs: each run reads what was logged since the
last one and adds it. Every shop table has a folder of its own in the store.
What cannot be applied is kept with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.changes import BAD_ROWS, DATABASE, ROW_DATA, parse_entries
from ..sources.sinks import KeyedTable
from ..sources.storage import new_run_dir
from ..sources.tables import read_stream
from .runner import run_batches

DELETE = "DELETE"
WRITES = ("INSERT", "UPDATE", DELETE)
NO_ID = "row_without_id"
CHANGE_SCHEMA = "log_offset bigint, row_index int, op string, row_id string, value string, table_name string"


class ShopTables:
    def __init__(self, run_dir: str):
        self.changes = KeyedTable(
            f"{run_dir}/tables", StructType.fromDDL(CHANGE_SCHEMA), ["table_name", "row_id"], ["log_offset", "row_index"], ["table_name"]
        )
        self.quarantine = f"{run_dir}/quarantine"
        self.checkpoint = f"{run_dir}/_checkpoint"


def row_changes(entries: DataFrame) -> DataFrame:
    """Each row image that ``entries`` write or delete in the shop's tables, with ``reason`` if it cannot be applied.

    An entry that does not parse gives one row, with its text as the value.
    """
    shop = (F.col("entry_type") == ROW_DATA) & (F.col("db_name") == DATABASE) & F.col("table_name").isNotNull()
    parsed = parse_entries(entries.where(shop & F.col("event_type").isin(*WRITES)))
    images = F.when(F.col("parse_ok"), F.coalesce("rows", F.array().cast("array<string>"))).otherwise(F.array("rows_json"))
    rows = parsed.select("log_offset", F.col("event_type").alias("op"), "table_name", "parse_ok",
                         F.posexplode(images).alias("row_index", "value"))
    rows = rows.withColumn("row_id", F.when(F.col("parse_ok"), F.get_json_object("value", "$.id")))
    reason = F.when(~F.col("parse_ok"), BAD_ROWS).when(F.col("row_id").isNull(), NO_ID)
    return rows.select("log_offset", "row_index", "op", "row_id", "value", "table_name", reason.alias("reason"))


def apply_changes(tables: ShopTables, batch: DataFrame, batch_id: int) -> None:
    changes = row_changes(batch).persist()
    try:
        rejects = changes.where(F.col("reason").isNotNull())
        rejects.write.mode("overwrite").parquet(f"{tables.quarantine}/batch_id={batch_id}")
        tables.changes.write_batch(changes.where(F.col("reason").isNull()), batch_id)
    finally:
        changes.unpersist()


def run_table_job(entries: DataFrame, run_dir: str, trigger: dict | None = None) -> ShopTables:
    """Apply a stream of change-log ``entries`` to the tables under ``run_dir``, from where the last run stopped."""
    tables = ShopTables(run_dir)
    run_batches(entries, lambda df, batch_id: apply_changes(tables, df, batch_id), tables.checkpoint, trigger)
    return tables


def current_rows(spark: SparkSession, tables: ShopTables) -> DataFrame:
    """Rows that exist now; a filter on ``table_name`` reads that table only."""
    rows = tables.changes.read(spark).where(F.col("op") != DELETE)
    return rows.select("table_name", "row_id", "log_offset", "value")


def current_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the shop database after all changes in ``<root>/shop_changes``."""
    tables = run_table_job(read_stream(spark, root, "shop_changes"), new_run_dir(spark, "current_shop_tables"))
    return current_rows(spark, tables)


# ---------------------------------------------------------------- the same result in SQL

CURRENT_SHOP_TABLES_SQL = """
WITH entries AS (
  SELECT DISTINCT log_offset, table_name, event_type, rows_json FROM shop_changes
  WHERE entry_type = 'ROWDATA' AND db_name = 'shop_db' AND table_name IS NOT NULL
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
    AND CASE WHEN json_valid(rows_json) THEN json_type(rows_json) = 'ARRAY' END),
places AS (SELECT *, unnest(range(CAST(json_array_length(rows_json) AS BIGINT))) AS i FROM entries),
images AS (
  SELECT *, json_extract_string(rows_json, '$[' || i || '].id') AS row_id,
    CAST(json_extract(rows_json, '$[' || i || ']') AS VARCHAR) AS value FROM places),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_id ORDER BY log_offset DESC, i DESC) AS n
  FROM images WHERE row_id IS NOT NULL)
SELECT table_name, row_id, log_offset, value FROM latest WHERE n = 1 AND event_type <> 'DELETE'"""
