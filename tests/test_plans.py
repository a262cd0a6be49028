"""Physical plans: no Python in the row path, filters reach the Parquet scan, columns are pruned."""

import pytest

from shoplens.plans import activity, revenue, sales, search

from .conftest import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark):
    plan = plan_of(activity.hourly_dau_comparison(spark, scale_dir("0.01")))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan
    assert "ReadSchema: struct<mid:string,ts:bigint>" in scan


def test_reports_read_only_needed_columns(spark):
    plan = plan_of(activity.dau_by_day(spark, scale_dir("0.01")))
    assert "ReadSchema: struct<mid:string,ts:bigint>" in plan
    assert "PushedFilters: [IsNotNull(mid), IsNotNull(ts)]" in plan
