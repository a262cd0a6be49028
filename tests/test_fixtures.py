"""Hand-made cases for the decisions behind each job: ties, bounds, half-open windows, rejects."""

from __future__ import annotations

import datetime as dt
import math
import os

from shoplens.plans import activity, revenue, sales, search
from shoplens.sources.schemas import SCHEMAS

# Made-up shop data: times are seconds after T0 = 2022-06-27 00:00:00 UTC.
T0 = 1656288000
UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 + seconds, UTC)


def write_table(spark, root, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_earliest_start_wins_and_days_are_utc(spark, scratch_dir):
    starts = [
        {"mid": "a", "uid": "1", "ts": (T0 + 7300) * 1000, "ingest_time": at(7300)},
        {"mid": "a", "uid": "1", "ts": (T0 + 3700) * 1000, "ingest_time": at(7301)},
        {"mid": "a", "uid": "1", "ts": (T0 + 50) * 1000, "ingest_time": at(9000)},
        {"mid": "b", "uid": "2", "ts": (T0 + 86399) * 1000, "ingest_time": at(86399)},
        {"mid": "a", "uid": "1", "ts": (T0 + 86400) * 1000, "ingest_time": at(86400)},
        {"mid": None, "uid": "3", "ts": (T0 + 10) * 1000, "ingest_time": at(10)},
        {"mid": "c", "uid": "3", "ts": None, "ingest_time": at(10)},
    ]
    write_table(spark, scratch_dir, "startup_log", starts)
    table = {(r["mid"], r["logDate"]): (r["ts"], r["logHour"]) for r in activity.active_devices_load(spark, scratch_dir).collect()}
    assert table == {
        ("a", "2022-06-27"): ((T0 + 50) * 1000, "00"),
        ("b", "2022-06-27"): ((T0 + 86399) * 1000, "23"),
        ("a", "2022-06-28"): ((T0 + 86400) * 1000, "00"),
    }
    days = {r["logDate"]: (r["new_devices"], r["active_devices"]) for r in activity.new_devices_by_day(spark, scratch_dir).collect()}
    assert days == {"2022-06-27": (2, 2), "2022-06-28": (0, 1)}
    hours = {(r["logDate"], r["logHour"]): r["dau"] for r in activity.dau_by_hour(spark, scratch_dir).collect()}
    assert hours == {("2022-06-27", "00"): 1, ("2022-06-27", "23"): 1, ("2022-06-28", "00"): 1}


def test_revenue_sums_exact_decimals_and_rejects_bad_rows(spark, scratch_dir):
    orders = [
        {"id": "1", "create_time": "2022-06-26 23:59:59", "total_amount": "10.00", "ingest_time": at(0)},
        {"id": "2", "create_time": "2022-06-27 09:00:00", "total_amount": "0.10", "ingest_time": at(1)},
        {"id": "3", "create_time": "2022-06-27 09:59:59", "total_amount": "0.20", "ingest_time": at(2)},
        {"id": "3", "create_time": "2022-06-27 09:59:59", "total_amount": "0.20", "ingest_time": at(3)},
        {"id": "4", "create_time": "2022-06-27", "total_amount": "5.00", "ingest_time": at(4)},
        {"id": "5", "create_time": "2022-06-27 10:00:00", "total_amount": "abc", "ingest_time": at(5)},
        {"id": "6", "create_time": "2022-02-30 10:00:00", "total_amount": "1.00", "ingest_time": at(6)},
    ]
    write_table(spark, scratch_dir, "order_info", orders)
    by_day = {r["create_date"]: (r["revenue"], r["orders"]) for r in revenue.revenue_by_day(spark, scratch_dir).collect()}
    assert by_day == {"2022-06-26": (10.0, 1), "2022-06-27": (0.3, 2)}
    chart = {r["hour"]: (r["today"], r["yesterday"]) for r in revenue.hourly_revenue_comparison(spark, scratch_dir, "2022-06-27").collect()}
    assert len(chart) == 24
    assert chart["09"] == (0.3, 0.0) and chart["23"] == (0.0, 10.0)
    assert all(v == (0.0, 0.0) for h, v in chart.items() if h not in ("09", "23"))
    reasons = {r["id"]: r["reason"] for r in
               revenue.decode.decode_order_info(spark.read.parquet(f"{scratch_dir}/order_info.parquet")).collect()}
    assert reasons["4"] == "bad_create_time" and reasons["5"] == "bad_amount" and reasons["6"] == "bad_create_time"


def test_lines_pair_within_bound_either_side_first(spark, scratch_dir):
    orders = [
        {"id": "1", "user_id": "u1", "create_time": "2022-06-27 00:00:00", "total_amount": "1.00", "ingest_time": at(0)},
        {"id": "3", "user_id": "u2", "create_time": "2022-06-27 00:00:00", "total_amount": "1.00", "ingest_time": at(0)},
        {"id": "2", "user_id": "u9", "create_time": "2022-06-27 00:01:40", "total_amount": "1.00", "ingest_time": at(100)},
    ]
    lines = [
        {"id": "d1", "order_id": "1", "order_price": "5.00", "sku_num": "1", "ingest_time": at(0)},
        {"id": "d2", "order_id": "2", "order_price": "N/A", "sku_num": "2", "ingest_time": at(0)},
        {"id": "d3", "order_id": "1", "order_price": "1.5", "sku_num": "x", "ingest_time": at(300)},
        {"id": "d4", "order_id": "1", "order_price": "1.00", "sku_num": "1", "ingest_time": at(300.000001)},
        {"id": "d5", "order_id": "9", "order_price": "1.00", "sku_num": "1", "ingest_time": at(1)},
    ]
    users = [
        {"id": "u1", "birthday": "2005-01-01", "gender": "M", "user_level": "1", "ingest_time": at(-10)},
        {"id": "u2", "birthday": "1992-06-27", "gender": "F", "user_level": "2", "ingest_time": at(-10)},
        {"id": "u1", "birthday": "2002-07-01", "gender": "M", "user_level": "3", "ingest_time": at(1000)},
    ]
    write_table(spark, scratch_dir, "order_info", orders)
    write_table(spark, scratch_dir, "order_detail", lines)
    write_table(spark, scratch_dir, "user_info", users)
    joined = {r["order_detail_id"]: r for r in sales.sale_detail_load(spark, scratch_dir).collect()}
    assert sorted(joined) == ["d1", "d2", "d3"]
    assert joined["d1"]["user_age"] == 17 and joined["d1"]["user_level"] == "1"  # the profile known then
    assert joined["d2"]["user_matched"] is False and joined["d2"]["user_age"] == 0
    assert joined["d2"]["sku_price"] is None and joined["d3"]["sku_price"] == 1.5
    assert joined["d1"]["doc_id"] == "u1:1:d1"
    report = {(r["order_id"], r["order_detail_id"]): r["match_state"]
              for r in sales.order_line_match_report(spark, scratch_dir).collect()}
    assert report == {("1", "d1"): "matched", ("2", "d2"): "matched", ("1", "d3"): "matched",
                      ("1", "d4"): "matched", ("3", None): "order_only", ("9", "d5"): "line_only"}
    recovered = {r["order_detail_id"]: r for r in sales.recover_unjoined_lines(spark, scratch_dir).collect()}
    assert sorted(recovered) == ["d4"] and recovered["d4"]["user_level"] == "3"
    ages = {r["id"]: (r["user_age"], r["age_band"]) for r in sales.user_age_on_day(spark, scratch_dir, "2022-06-27").collect()}
    # The 365-day year makes the 2002-07-01 birthday 20 a few days early.
    assert ages == {"u1": (20, "20-29"), "u2": (30, ">=30")}


def test_student_search_scores_page_and_buckets(spark, scratch_dir):
    # Made-up student documents.
    docs = [("1", "c1", "s1", "男", "9", "篮球", 0), ("2", "c1", "s2", "男", "21", "足球 篮球", 1),
            ("3", "c2", "s3", "男", "19", "乒乓球", 2), ("4", "c2", "s4", "女", "30", "排球", 3),
            ("5", "c3", "s5", "男", "25", "游泳", 4)]
    write_table(spark, scratch_dir, "student", [
        {"doc_id": d, "class_id": c, "stu_id": s, "name": s, "sex": x, "age": a, "favo": f, "write_seq": w}
        for d, c, s, x, a, f, w in docs])
    scores = {r["write_seq"]: r["score"] for r in search.student_match_scores(spark, scratch_dir).collect()}
    expected = {0: 0.317672, 1: 0.343537, 2: 0.270648}
    assert set(scores) == {0, 1, 2, 3}
    for k, v in expected.items():
        assert math.isclose(scores[k], v, abs_tol=5e-7)
    assert [r["stu_id"] for r in search.student_search_hits(spark, scratch_dir).collect()] == ["s2", "s1"]
    assert search.student_search_total(spark, scratch_dir).first()["total"] == 3
    buckets = [tuple(r) for r in search.student_class_buckets(spark, scratch_dir).collect()]
    assert buckets == [("c1", 2, 21.0), ("c2", 1, 19.0)]


def test_student_index_replaces_by_id_and_adds_without(spark, scratch_dir):
    # Made-up index writes: id k2 written twice, two writes without an id.
    writes = [("k1", "a", 0), ("k2", "b", 1), ("k3", "c", 2), ("k4", "d", 3), ("k2", "b2", 4),
              (None, "e", 5), (None, "f", 6)]
    write_table(spark, scratch_dir, "student", [{"doc_id": d, "stu_id": n, "name": n, "write_seq": w}
                                                for d, n, w in writes])
    index = {r["write_seq"]: (r["doc_id"], r["name"]) for r in search.load_student_index(spark, scratch_dir).collect()}
    assert index == {0: ("k1", "a"), 2: ("k3", "c"), 3: ("k4", "d"), 4: ("k2", "b2"),
                     5: (None, "e"), 6: (None, "f")}
