"""Live jobs: final tables equal the batch definitions, across batch cuts, restarts and re-deliveries."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import read_stream
from shoplens.streaming import orders

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows


def _folder(sf):
    return scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")


def split_arrivals(spark, folder, table, target, parts, replay_first=False):
    """Write ``table`` as ``parts`` files in ingest order under ``target``/<table>.parquet; optionally
    re-deliver the first part again at the end."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    rows = df.orderBy("ingest_time").collect()
    size = (len(rows) + parts - 1) // parts
    out = os.path.join(target, f"{table}.parquet")
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        # One file per arrival, so the file source replays them in ingest order.
        paths.append((os.path.join(out, f"part={i:03d}"), spark.createDataFrame(chunk, df.schema).coalesce(1)))
    if replay_first:
        paths.append((os.path.join(out, f"part={parts:03d}"), paths[0][1]))
    return paths


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_sale_stream_pairs_like_the_load(spark, sf):
    from shoplens.plans import sales
    from shoplens.streaming import sales as live_sales

    folder = _folder(sf)
    cols = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
            "sku_name", "dt", "doc_id"]
    live = live_sales.sale_detail_stream(spark, folder).select(*cols)
    load = sales.sale_detail_load(spark, folder).select(*cols)
    assert live.count() == load.count()
    assert live.exceptAll(load).count() == 0 and load.exceptAll(live).count() == 0


def _sale_job(spark, src, run):
    from shoplens.streaming import sales as live_sales

    streams = [read_stream(spark, src, t, 1) for t in ("order_info", "order_detail", "user_info")]
    return live_sales.run_sale_job(*streams, run)


def test_sale_stream_across_batches_and_restart(spark, scratch_dir):
    from shoplens.plans import sales
    from shoplens.streaming import sales as live_sales

    folder = scale_dir("0.01")
    src = os.path.join(scratch_dir, "src")
    orders = split_arrivals(spark, folder, "order_info", src, parts=4)
    lines = split_arrivals(spark, folder, "order_detail", src, parts=4)
    users = split_arrivals(spark, folder, "user_info", src, parts=1)
    for path, df in users + orders[:2] + lines[:2]:
        df.write.parquet(path)
    run = os.path.join(scratch_dir, "run")
    _sale_job(spark, src, run)
    for path, df in orders[2:] + lines[2:]:
        df.write.parquet(path)
    tables = _sale_job(spark, src, run)
    cols = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
            "sku_name", "dt", "doc_id"]
    live = live_sales.read_sales(spark, tables).select(*cols)
    load = sales.sale_detail_load(spark, folder).select(*cols)
    assert live.count() == load.count()
    assert live.exceptAll(load).count() == 0 and load.exceptAll(live).count() == 0


def test_user_dimension_stream_survives_restart(spark, scratch_dir):
    from shoplens.plans.inputs import latest_users
    from shoplens.plans.sales import USER_COLUMNS
    from shoplens.streaming import sales as live_sales

    folder = scale_dir("0.01")
    src = os.path.join(scratch_dir, "src")
    parts = split_arrivals(spark, folder, "user_info", src, parts=3, replay_first=True)
    tables = live_sales.SaleTables(os.path.join(scratch_dir, "run"))
    parts[0][1].write.parquet(parts[0][0])
    live_sales.run_user_dimension(read_stream(spark, src, "user_info", 1), tables)
    for path, df in parts[1:]:
        df.write.parquet(path)
    live_sales.run_user_dimension(read_stream(spark, src, "user_info", 1), tables)
    live = live_sales.read_users(spark, tables)
    batch = latest_users(spark.read.parquet(os.path.join(folder, "user_info.parquet"))).select(*USER_COLUMNS)
    assert live.count() == batch.count()
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


# Made-up orders, lines and users, as messages would carry them.
def _arrival(spark, src, table, name, **fields):
    import datetime

    schema = SCHEMAS[table]
    at = datetime.datetime.fromisoformat(fields.pop("at", "2024-03-05 12:00:00") + "+00:00")
    row = tuple(at if f.name in ("ingest_time", "execute_time") else fields.get(f.name) for f in schema.fields)
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(os.path.join(src, f"{table}.parquet", f"part={name}"))


def test_an_order_that_moves_leaves_its_old_day(spark, scratch_dir):
    src, run = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")
    order = {"id": "o1", "total_amount": "10.00"}
    _arrival(spark, src, "order_info", "a", **order, create_time="2024-03-05 10:00:00", at="2024-03-05 10:00:01")
    orders.run_order_job(read_stream(spark, src, "order_info"), run)
    _arrival(spark, src, "order_info", "b", **order, create_time="2024-03-06 11:00:00", at="2024-03-06 11:00:01")
    # Equal arrival times: the text received settles the tie, as in the load, whichever came in first.
    _arrival(spark, src, "order_info", "c", id="o2", total_amount="9.00", create_time="2024-03-06 11:30:00", at="2024-03-06 12:00:00")
    tables = orders.run_order_job(read_stream(spark, src, "order_info", 1), run)
    _arrival(spark, src, "order_info", "d", id="o2", total_amount="10.00", create_time="2024-03-06 11:30:00", at="2024-03-06 12:00:00")
    tables = orders.run_order_job(read_stream(spark, src, "order_info", 1), run)
    facts = {(r["id"], r["create_date"], r["total_amount"]) for r in orders.read_facts(spark, tables).collect()}
    assert facts == {("o1", "2024-03-06", 10.0), ("o2", "2024-03-06", 9.0)}
    assert [tuple(r) for r in orders.read_hourly(spark, tables).collect()] == [("2024-03-06", "11", 19.0, 2)]


def test_an_order_delivered_again_days_later_pairs_with_nothing_new(spark, scratch_dir):
    from shoplens.streaming import sales as live_sales

    src, run = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")
    order = {"id": "o1", "user_id": "u1", "total_amount": "10.00", "create_time": "2024-03-05 10:00:00"}
    _arrival(spark, src, "user_info", "a", id="u1", gender="F", birthday="2000-01-01", at="2024-01-01 00:00:00")
    _arrival(spark, src, "order_info", "a", **order, at="2024-03-05 10:00:00")
    _arrival(spark, src, "order_detail", "a", id="l1", order_id="o1", order_price="5.00", at="2024-03-05 10:05:00")
    _sale_job(spark, src, run)
    # Three days later the order comes again, next to a line that the first arrival was too early for.
    _arrival(spark, src, "order_info", "b", **order, at="2024-03-08 10:00:00")
    _arrival(spark, src, "order_detail", "b", id="l2", order_id="o1", order_price="5.00", at="2024-03-08 10:01:00")
    tables = _sale_job(spark, src, run)
    assert [(r["order_detail_id"], r["user_gender"]) for r in live_sales.read_sales(spark, tables).collect()] == [("l1", "F")]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_live_tables_follow_the_change_log(spark, scratch_dir, sf):
    from shoplens.streaming import changes
    from shoplens.streaming import sales as live_sales

    folder = _folder(sf)
    cols = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price",
            "sku_name", "dt", "doc_id"]
    changes.run_change_job(spark, folder, os.path.join(scratch_dir, "run"))
    # Nothing new has arrived: a second run leaves the tables as they are.
    facts, sales = changes.run_change_job(spark, folder, os.path.join(scratch_dir, "run"))
    live = live_sales.read_sales(spark, sales)
    assert live.count() > 0
    assert_same_rows(live.select(*cols), f"SELECT {', '.join(cols)} FROM ({changes.LIVE_SALE_DETAILS_SQL})", folder)
    ids = live.select("order_id").distinct()
    assert orders.read_facts(spark, facts).join(ids, F.col("id") == ids.order_id).count() == ids.count()


def test_revenue_by_status_is_current_after_every_batch(spark, scratch_dir):
    src, run = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "run")

    def after(offset, event, **order):
        """Totals once the log has one more made-up entry about order o1."""
        rows = json.dumps([{"id": "o1", "create_time": "2024-03-05 10:00:00", "total_amount": "10.00"} | order])
        _arrival(spark, src, "shop_changes", str(offset), log_offset=offset, db_name="shop_db", table_name="order_info",
                 entry_type="ROWDATA", event_type=event, rows_json=rows)
        tables = orders.run_status_job(read_stream(spark, src, "shop_changes"), run)
        return [(r.create_hour, r.order_status, r.revenue, r.orders) for r in orders.read_status_revenue(spark, tables).collect()]

    assert after(5, "INSERT", order_status="1001") == [("10", "1001", 10.0, 1)]
    assert after(7, "UPDATE", order_status="1002", total_amount="12.50") == [("10", "1002", 12.5, 1)]
    assert after(6, "UPDATE", order_status="1003") == [("10", "1002", 12.5, 1)]  # comes late: an older version
    assert after(8, "UPDATE", order_status="1002", total_amount="abc") == []
    assert after(9, "UPDATE", create_time="2024-03-05 11:00:00") == [("11", None, 10.0, 1)]
    assert after(12, "DELETE") == []
