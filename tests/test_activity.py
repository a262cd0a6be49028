"""Daily active devices and activity reports against SQL statements of the same results."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplens.plans import activity, periods, quality
from shoplens.sources.schemas import SCHEMAS

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows

CASES = [
    ("dau_by_day", activity.dau_by_day, activity.DAU_BY_DAY_SQL),
    ("dau_by_hour", activity.dau_by_hour, activity.DAU_BY_HOUR_SQL),
    ("new_devices_by_day", activity.new_devices_by_day, activity.NEW_DEVICES_BY_DAY_SQL),
    ("device_first_seen", activity.device_first_seen, activity.DEVICE_FIRST_SEEN_SQL),
    ("active_devices_load", activity.active_devices_load, activity.ACTIVE_DEVICES_LOAD_SQL),
    ("incremental_dau_update", activity.incremental_dau_update, activity.INCREMENTAL_DAU_UPDATE_SQL),
    ("newly_active_per_arrival_minute", activity.newly_active_per_arrival_minute,
     activity.NEWLY_ACTIVE_PER_ARRIVAL_MINUTE_SQL),
    ("hourly_dau_comparison", activity.hourly_dau_comparison, activity.HOURLY_DAU_COMPARISON_SQL),
    ("activity_trends", activity.activity_trends, activity.ACTIVITY_TRENDS_SQL),
    ("next_day_retention", activity.next_day_retention, activity.NEXT_DAY_RETENTION_SQL),
    ("dau_late_backfill", activity.dau_late_backfill, activity.DAU_LATE_BACKFILL_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, job, sql):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_hours_sum_to_day(spark):
    folder = scale_dir("0.01")
    by_hour = activity.dau_by_hour(spark, folder).groupBy("logDate").agg(F.sum("dau").alias("s"))
    by_day = activity.dau_by_day(spark, folder)
    assert by_hour.join(by_day, "logDate").where("s != dau").count() == 0


def test_approx_dau_within_bound(spark):
    folder = scale_dir("0.01")
    approx = activity.approx_dau_by_day(spark, folder)
    exact = activity.dau_by_day(spark, folder)
    joined = approx.join(exact, "logDate", "full")
    assert joined.count() == exact.count()
    bad = joined.where((F.abs(F.col("approx_dau") - F.col("dau")) > 0.05 * F.col("dau")) | (F.col("approx_dau") < 1))
    assert bad.count() == 0


def test_backfill_makes_live_table_equal_the_load(spark, scratch_dir):
    folder = scale_dir("0.01")
    starts = activity.usable_starts(spark, folder)
    live = activity.earliest_start_per_device_day(activity.live_starts(starts))
    full = activity.earliest_start_per_device_day(starts)
    table = activity.device_table(os.path.join(scratch_dir, "live"), live.schema)
    table.write(live)
    table.write(activity.late_backfill_rows(full, live).drop("change"))
    merged = table.read(spark)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def _made_up_starts(spark, folder, rows):
    """A start-up log of made-up rows: device, ts in ms, ingest_time, account."""
    schema = SCHEMAS["startup_log"]
    full = [tuple({"mid": m, "ts": t, "ingest_time": i, "uid": u}.get(c) for c in schema.names) for m, t, i, u in rows]
    spark.createDataFrame(full, schema).write.parquet(os.path.join(folder, "startup_log.parquet"))


def test_backfill_replaces_a_start_that_only_wins_the_tie(spark, scratch_dir):
    ts = 1_709_640_000_000  # 2024-03-05 12:00 UTC
    soon, days_later, before = (datetime.fromtimestamp(ts / 1000 + s, timezone.utc) for s in (60, 3 * 86_400, -3 * 86_400))
    # m1: a late arrival ties and loses. m2: it ties and wins. m3: only a late arrival.
    rows = [("m1", ts, soon, "a"), ("m1", ts, days_later, "b"), ("m2", ts, soon, "a"), ("m2", ts, before, "b"), ("m3", ts, days_later, "a")]
    _made_up_starts(spark, scratch_dir, rows)
    found = activity.dau_late_backfill(spark, scratch_dir)
    assert sorted((r.mid, r.change, r.ingest_time.timestamp()) for r in found.collect()) == [
        ("m2", "update", before.timestamp()), ("m3", "insert", days_later.timestamp())
    ]


def test_reports_survive_clocks_in_nanoseconds(spark, scratch_dir):
    ms, now = 1_709_640_000_000, datetime(2024, 3, 5, 12, tzinfo=timezone.utc)
    far = ms * 1_000_000
    days = [ms, ms + 86_400_000, far, far + 86_400_000]
    _made_up_starts(spark, scratch_dir, [("m1", t, now, "a") for t in days])
    spark.createDataFrame([], SCHEMAS["event_log"]).write.parquet(os.path.join(scratch_dir, "event_log.parquet"))
    spark.createDataFrame([], SCHEMAS["order_info"]).write.parquet(os.path.join(scratch_dir, "order_info.parquet"))
    kept = {r.logDate: r.retained for r in activity.next_day_retention(spark, scratch_dir).collect()}
    assert len(kept) == 4 and sorted(kept.values()) == [0, 0, 1, 1]
    tiles = activity.activity_trends(spark, scratch_dir).where("launches > 0").collect()
    assert sorted(r.prev_cumulative_dau for r in tiles) == [0, 0, 1, 1]
    bands = {r.band: r.rows for r in quality.late_arrival_profile(spark, scratch_dir).collect()}
    assert bands == {"on_time": 1, "early": 3}
    counts = {(r.dau, r.wau, r.mau) for r in periods.active_devices_by_period(spark, scratch_dir).collect()}
    assert counts == {(1, 1, 1)}


def test_first_seen_state_merges_updates_in_any_order(spark, scratch_dir):
    folder = scale_dir("0.001")
    starts = activity.usable_starts(spark, folder)
    path = os.path.join(scratch_dir, "first_seen")
    for part in ("ts % 3 = 2", "ts % 3 = 0", "ts % 3 = 2", "false", "ts % 3 = 1"):
        merged = activity.update_first_seen(starts.where(part), path)
    assert_same_rows(merged, activity.DEVICE_FIRST_SEEN_SQL, folder)


def test_known_device_days_are_added_once(spark, scratch_dir):
    starts = activity.usable_starts(spark, scale_dir("0.001"))
    stored = activity.device_table(os.path.join(scratch_dir, "device_days"), activity.first_start_times(starts).schema)
    days = starts.select("mid", "logDate").distinct().count()
    first = activity.add_new_device_days(starts.where("ts % 2 = 0"), stored).count()
    assert first + activity.add_new_device_days(starts, stored).count() == days == stored.read(spark).count()
    assert activity.add_new_device_days(starts, stored).count() == 0


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "America/Los_Angeles"])
def test_days_do_not_depend_on_the_session_zone(spark, zone):
    from shoplens.plans import revenue

    folder = scale_dir("0.01")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(activity.dau_by_hour(spark, folder), activity.DAU_BY_HOUR_SQL, folder)
        assert_same_rows(revenue.revenue_by_hour(spark, folder), revenue.REVENUE_BY_HOUR_SQL, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_comparison_exports_as_dashboard_json(spark):
    import json

    from shoplens.operators.series import comparison_as_json

    folder = scale_dir("0.01")
    chart = activity.hourly_dau_comparison(spark, folder)
    doc = json.loads(comparison_as_json(chart).first()["json"])
    assert sorted(doc["today"]) == [f"{h:02d}" for h in range(24)]
    assert sum(doc["today"].values()) == sum(r["today"] for r in chart.collect())
