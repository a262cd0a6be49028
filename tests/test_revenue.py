"""Order facts and revenue reports against SQL statements of the same results, plus quantile bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import revenue

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows, duckdb_rows

CASES = [
    ("order_facts_load", revenue.order_facts_load, revenue.ORDER_FACTS_LOAD_SQL),
    ("revenue_by_day", revenue.revenue_by_day, revenue.REVENUE_BY_DAY_SQL),
    ("revenue_by_hour", revenue.revenue_by_hour, revenue.REVENUE_BY_HOUR_SQL),
    ("hourly_revenue_comparison", revenue.hourly_revenue_comparison, revenue.HOURLY_REVENUE_COMPARISON_SQL),
    ("revenue_by_province_day", revenue.revenue_by_province_day, revenue.REVENUE_BY_PROVINCE_DAY_SQL),
    ("replayed_order_report", revenue.replayed_order_report, revenue.REPLAYED_ORDER_REPORT_SQL),
    ("daily_summary", revenue.daily_summary, revenue.DAILY_SUMMARY_SQL),
]


def _folder(sf):
    return scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, job, sql):
    folder = _folder(sf)
    assert_same_rows(job(spark, folder), sql, folder)


def test_quantiles_within_rank_bound(spark):
    folder = scale_dir("0.01")
    got = {r["create_date"]: r for r in revenue.approx_order_amount_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(
        revenue.ORDER_FACTS_LOAD_SQL.replace("SELECT id, province_id", "SELECT create_date, amount AS amt, id, province_id"),
        folder,
    )
    per_day = {}
    for r in rows:
        per_day.setdefault(r[0], []).append(r[1])
    assert set(got) == set(per_day)
    for day, amounts in per_day.items():
        amounts.sort()
        n = len(amounts)
        assert got[day]["orders"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = got[day][col]
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (day, col, value)
            assert min(abs(r - target) for r in ranks) <= slack


def test_replay_counts_once(spark):
    folder = scale_dir("0.01")
    total = revenue.revenue_by_day(spark, folder).agg(F.sum("orders")).first()[0]
    facts = revenue.order_facts_load(spark, folder)
    assert facts.count() == total == facts.select("id").distinct().count()
