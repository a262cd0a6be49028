"""Visits that begin with an app start, against SQL and hand-made cases."""

import os

import pytest

from shoplens.plans import visits

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_matches_sql(spark, sf):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    assert_same_rows(visits.visits_after_launch(spark, folder), visits.VISITS_AFTER_LAUNCH_SQL, folder)


def test_events_go_to_the_last_start_even_slots_later(spark):
    # Made-up times in ms; 5,000,000,000 lies thousands of slots after the start it belongs to.
    starts = spark.createDataFrame([("a", 100), ("a", 100), ("a", 200), ("b", 50)], "mid string, ts long")
    told = [("a", "coupon", 99), ("a", "addCart", 100), ("a", "clickItem", 199), ("a", "clickItem", 200),
            ("a", " coupon", 5_000_000_000), ("c", "coupon", 1)]
    rows = [tuple({"mid": m, "evid": e, "ts": t}.get(c) for c in visits.EVENT_COLUMNS) for m, e, t in [*told, told[2]]]
    events = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'ts' else 'string'}" for c in visits.EVENT_COLUMNS))
    assert {tuple(r) for r in visits.visits(starts, events).collect()} == {
        ("a", 100, 2, 1, 1, 0, 199), ("a", 200, 2, 1, 0, 0, 5_000_000_000), ("b", 50, 0, 0, 0, 0, None),
    }
    assert visits.visits(starts.limit(0), events).isEmpty()
