"""The search page against SQL, and what a search reads of the index."""

import os

import pytest

from shoplens.plans import sale_index
from shoplens.plans.sale_index import SaleIndex
from shoplens.plans.sales import sale_details
from shoplens.plans.search import SALE_DAY, SALE_KEYWORD
from shoplens.sources.tables import read_table

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_matches_sql(spark, sf):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    assert_same_rows(sale_index.sale_search_page(spark, folder), sale_index.SALE_SEARCH_PAGE_SQL, folder)


def test_an_index_filled_day_by_day_answers_alike_and_reads_one_day(spark, scratch_dir):
    folder = scale_dir("0.01")
    details = sale_details(*(read_table(spark, folder, t) for t in ("order_info", "order_detail", "user_info")))
    index = SaleIndex(os.path.join(scratch_dir, "index"))
    for part in (f"dt >= '{SALE_DAY}'", f"dt < '{SALE_DAY}'", f"dt = '{SALE_DAY}'"):
        index.add(details.where(part))
    assert_same_rows(index.search(spark, SALE_DAY, SALE_KEYWORD), sale_index.SALE_SEARCH_PAGE_SQL, folder)
    read = index.hits(spark, SALE_DAY, SALE_KEYWORD)._jdf.queryExecution().executedPlan().toString()
    assert f"(dt#" in read and f"= {SALE_DAY})]" in read
    second = index.search(spark, SALE_DAY, SALE_KEYWORD, offset=5, size=3).where("section = 'hit'")
    assert sorted(r.position for r in second.collect()) == [6, 7, 8]


def test_no_hits_leave_only_the_total(spark, scratch_dir):
    details = sale_details(*(read_table(spark, scale_dir("0.001"), t) for t in ("order_info", "order_detail", "user_info")))
    index = SaleIndex(os.path.join(scratch_dir, "index"))
    index.add(details)
    rows = index.search(spark, "1999-01-01", SALE_KEYWORD).collect()
    assert [(r.section, r.item, r.lines) for r in rows] == [("total", "all", 0)]
    everything = index.search(spark, SALE_DAY, " ").collect()
    lines = {s: sum(r.lines for r in everything if r.section == s) for s in ("total", "gender", "age_band")}
    assert lines["total"] == lines["gender"] == lines["age_band"] == details.where(f"dt = '{SALE_DAY}'").count() > 0
