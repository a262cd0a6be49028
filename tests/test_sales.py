"""Sale details, their repairs and the province reports against SQL statements of the same results."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import sales

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows

CASES = [
    ("sale_detail_load", sales.sale_detail_load, sales.SALE_DETAIL_LOAD_SQL),
    ("recover_unjoined_lines", sales.recover_unjoined_lines, sales.RECOVER_UNJOINED_LINES_SQL),
    ("repair_unmatched_users", sales.repair_unmatched_users, sales.REPAIR_UNMATCHED_USERS_SQL),
    ("sale_detail_user_refresh", sales.sale_detail_user_refresh, sales.SALE_DETAIL_USER_REFRESH_SQL),
    ("sale_detail_reconciled", sales.sale_detail_reconciled, sales.SALE_DETAIL_RECONCILED_SQL),
    ("order_line_interval_join", sales.order_line_interval_join, sales.ORDER_LINE_INTERVAL_JOIN_SQL),
    ("order_line_match_report", sales.order_line_match_report, sales.ORDER_LINE_MATCH_REPORT_SQL),
    ("user_age_on_day", sales.user_age_on_day, sales.USER_AGE_ON_DAY_SQL),
    ("units_by_province", sales.units_by_province, sales.UNITS_BY_PROVINCE_SQL),
    ("sku_funnel_by_day", sales.sku_funnel_by_day, sales.SKU_FUNNEL_BY_DAY_SQL),
    ("top_skus_by_province", sales.top_skus_by_province, sales.TOP_SKUS_BY_PROVINCE_SQL),
    ("approx_top_skus", sales.approx_top_skus, sales.APPROX_TOP_SKUS_SQL),
]


def _folder(sf):
    return scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, job, sql):
    folder = _folder(sf)
    assert_same_rows(job(spark, folder), sql, folder)


def test_recovered_and_joined_lines_partition_the_lines_of_valid_orders(spark):
    folder = scale_dir("0.01")
    joined = sales.sale_detail_load(spark, folder).select("order_detail_id")
    recovered = sales.recover_unjoined_lines(spark, folder).select("order_detail_id")
    assert joined.join(recovered, "order_detail_id").count() == 0
    everything = sales.pair_lines(
        sales.first_orders(spark.read.parquet(f"{folder}/order_info.parquet")),
        sales.first_lines(spark.read.parquet(f"{folder}/order_detail.parquet")),
        seconds=None,
    )
    assert joined.count() + recovered.count() == everything.count()


def test_approx_top_skus_bounds(spark):
    folder = scale_dir("0.01")
    got = sales.approx_top_skus(spark, folder).collect()
    lines = sales.first_lines(spark.read.parquet(f"{folder}/order_detail.parquet")).where("sku_id IS NOT NULL")
    exact = {r["sku_id"]: r["n"] for r in lines.groupBy("sku_id").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r["approx_lines"] - exact[r["sku_id"]]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {k for k, v in exact.items() if v > twentieth + 0.002 * total}
    assert must <= {r["sku_id"] for r in got}


def test_reconciling_a_stored_table_again_changes_nothing(spark, scratch_dir):
    folder = scale_dir("0.001")
    table = sales.sale_table(os.path.join(scratch_dir, "sales"))
    table.write(sales.sale_details(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("order_info", "order_detail", "user_info")]))
    stored = table.read(spark).count()
    once = sales.sale_detail_reconciled(spark, folder, table).collect()
    again = sales.sale_detail_reconciled(spark, folder, table).collect()
    assert len(once) > stored and sorted(map(repr, once)) == sorted(map(repr, again))
    assert len({r["order_detail_id"] for r in once}) == len(once)
