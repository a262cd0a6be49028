"""Devices active over days, weeks and months."""

import os

import pytest

from shoplens.plans import periods
from shoplens.plans.inputs import usable_starts

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_matches_sql(spark, sf):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    assert_same_rows(periods.active_devices_by_period(spark, folder), periods.ACTIVE_DEVICES_BY_PERIOD_SQL, folder)


def test_late_and_repeated_starts_are_added_to_what_is_stored(spark, scratch_dir):
    folder, path = scale_dir("0.001"), os.path.join(scratch_dir, "activity")
    starts = usable_starts(spark, folder)
    assert periods.count_periods(periods.read_activity(spark, path)).collect() == []
    for part in ("ts % 3 = 2", "ts % 3 = 0", "ts % 3 = 2", "false", "ts % 3 = 1"):
        periods.add_activity(starts.where(part), path)
    assert_same_rows(periods.count_periods(periods.read_activity(spark, path)), periods.ACTIVE_DEVICES_BY_PERIOD_SQL, folder)


def test_a_device_counts_until_the_period_is_over(spark):
    day = 86_400_000
    rows = [("a", 0), ("a", 6 * day), ("b", 7 * day), ("b", 7 * day + 5), ("a", 36 * day), ("c", -day)]
    found = periods.count_periods(periods.active_days(spark.createDataFrame(rows, "mid string, ts long"))).collect()
    assert {(r.logDate, r.dau, r.wau, r.mau) for r in found} == {
        ("1969-12-31", 1, 1, 1), ("1970-01-01", 1, 2, 2), ("1970-01-07", 1, 1, 2), ("1970-01-08", 1, 2, 3), ("1970-02-06", 1, 1, 2)
    }
