"""Current shop tables from the change log: against SQL, in pieces, and with changes that cannot be applied."""

import json
import os

import pytest

from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import read_stream
from shoplens.streaming import shop_tables

from .conftest import data_dir, scale_dir
from .sqlcheck import duckdb_rows


def _rows(found):
    return sorted((t, i, at, json.dumps(json.loads(v), sort_keys=True)) for t, i, at, v in found)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_matches_sql(spark, sf):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    got = shop_tables.current_shop_tables(spark, folder).collect()
    assert got
    assert _rows(got) == _rows(duckdb_rows(shop_tables.CURRENT_SHOP_TABLES_SQL, folder)[1])


def test_runs_continue_and_quarantine(spark, scratch_dir):
    # A made-up log in two pieces: row 1 is deleted and comes back, row 2 is deleted later.
    pieces = [
        [(1, "INSERT", '[{"id":"1","a":"x"},{"id":"2"},{"a":"no id"}]'), (2, "DELETE", '[{"id":"1"}]'), (3, "UPDATE", '[{"id":')],
        [(4, "UPDATE", '[{"id":"1","a":"y"},{"id":"1","a":"z"}]'), (5, "DELETE", '[{"id":"2"}]'), (6, "TRUNCATE", '[{"id":"1"}]')],
    ]
    log, run_dir = os.path.join(scratch_dir, "shop_changes.parquet"), os.path.join(scratch_dir, "run")
    for piece in pieces:
        told = [{"log_offset": n, "event_type": op, "rows_json": rows, "db_name": "shop_db", "table_name": "user_info",
                 "entry_type": "ROWDATA"} for n, op, rows in piece]
        rows = [tuple(x.get(c) for c in SCHEMAS["shop_changes"].names) for x in told]
        spark.createDataFrame(rows, SCHEMAS["shop_changes"]).coalesce(1).write.mode("append").parquet(log)
        tables = shop_tables.run_table_job(read_stream(spark, scratch_dir, "shop_changes"), run_dir)
    assert [tuple(r) for r in shop_tables.current_rows(spark, tables).collect()] == [("user_info", "1", 4, '{"id":"1","a":"z"}')]
    kept = spark.read.parquet(tables.quarantine).select("log_offset", "reason").collect()
    assert {tuple(r) for r in kept} == {(1, shop_tables.NO_ID), (3, shop_tables.BAD_ROWS)}
