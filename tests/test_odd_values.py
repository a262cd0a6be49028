"""Values at the edge of what the shop's inputs hold; all rows are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.functions.clock import epoch_ms_date, epoch_ms_day
from shoplens.functions.parsing import decimal_text, digits_long, is_datetime_text


def test_a_final_newline_makes_another_value(spark):
    rows = spark.createDataFrame([("12.50\n", "2024-03-04 10:00:00\n", "5\n"), ("12.50", "2024-03-04 10:00:00", "9999999999")], "a string, t string, n string")
    found = rows.select(decimal_text(F.col("a")).cast("string"), is_datetime_text(F.col("t")), digits_long(F.col("n"))).collect()
    assert [tuple(r) for r in found] == [(None, False, None), ("12.50", True, 9_999_999_999)]


def test_clocks_in_other_units_keep_their_day(spark):
    ns, ms = 1_709_546_400_000_000_000, 1_709_546_400_000
    days = spark.createDataFrame([(ms,), (-1,), (ns,), (None,)], "ts long")
    found = [tuple(r) for r in days.select(epoch_ms_day(F.col("ts")), epoch_ms_date(F.col("ts")).cast("string")).collect()]
    assert found[0] == ("2024-03-04",) * 2 and found[1] == ("1969-12-31",) * 2 and found[3] == (None, None)
    assert found[2][0].startswith("+5417") and found[2][1] is None
