"""Decoders, rejection summary and arrival-delay profile against SQL statements of the same results."""

import os

import pytest

from shoplens.plans import quality

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows

CASES = [
    ("decode_startup_log", quality.decode_startup_log, quality.DECODE_STARTUP_LOG_SQL),
    ("decode_event_log", quality.decode_event_log, quality.DECODE_EVENT_LOG_SQL),
    ("decode_order_info", quality.decode_order_info, quality.DECODE_ORDER_INFO_SQL),
    ("decode_order_detail", quality.decode_order_detail, quality.DECODE_ORDER_DETAIL_SQL),
    ("decode_user_info", quality.decode_user_info, quality.DECODE_USER_INFO_SQL),
    ("quarantine_summary", quality.quarantine_summary, quality.QUARANTINE_SUMMARY_SQL),
    ("late_arrival_profile", quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, job, sql):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_decoded_rows_are_the_input_rows(spark):
    folder = scale_dir("0.01")
    decoded = quality.decode_order_info(spark, folder)
    raw = spark.read.parquet(f"{folder}/order_info.parquet")
    assert decoded.count() == raw.count()
    good = decoded.where("reason IS NULL").count()
    bad = decoded.where("reason IS NOT NULL").count()
    assert good + bad == raw.count()
