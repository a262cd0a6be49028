"""Calendar parts of event times, computed the same way in every session.

Event times arrive as epoch milliseconds (device logs) or as wall-clock text
(orders). Days and hours are UTC by definition, so they are computed with
integer arithmetic on the epoch value instead of through the session time
zone: a job gives the same day on any cluster, and the expressions stay inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
DAYS_PER_CYCLE = 146_097


def _floor_div(c: Column, unit: int) -> Column:
    # Exact floor division for negative epochs too (clocks before 1970).
    return F.round((c - F.pmod(c, F.lit(unit))) / F.lit(unit)).cast("long")


def epoch_ms_day_number(ts: Column) -> Column:
    """Whole UTC days since 1970-01-01; unlike a DATE, it holds the day of any clock."""
    return _floor_div(ts, MS_PER_DAY)


def epoch_ms_day(ts: Column) -> Column:
    """UTC day of an epoch-millisecond value as yyyy-MM-dd text.

    A clock in other units can name a day that no DATE holds; its text is
    worked out from the day of its 400-year cycle, which repeats exactly.
    """
    days = _floor_div(ts, MS_PER_DAY)
    near = F.date_from_unix_date(days.try_cast("int")).cast("string")
    cycle = F.date_from_unix_date(F.pmod(days, F.lit(DAYS_PER_CYCLE)).cast("int"))
    year = F.year(cycle) + _floor_div(days, DAYS_PER_CYCLE) * 400
    far = F.concat(F.when(year > 9999, F.lit("+")).otherwise(F.lit("")), year.cast("string"), F.date_format(cycle, "-MM-dd"))
    return F.coalesce(near, far)


def epoch_ms_date(ts: Column) -> Column:
    """UTC day of an epoch-millisecond value as a DATE; null for days that no DATE holds."""
    return F.date_from_unix_date(_floor_div(ts, MS_PER_DAY).try_cast("int"))


def epoch_ms_hour(ts: Column) -> Column:
    """UTC hour 00..23 of an epoch-millisecond value as two-digit text."""
    return F.lpad(F.pmod(_floor_div(ts, MS_PER_HOUR), F.lit(24)).cast("string"), 2, "0")


def epoch_ms_minute(ts: Column) -> Column:
    """Whole minutes since the epoch (the throttling bucket of alerts)."""
    return _floor_div(ts, MS_PER_MINUTE)


def timestamp_epoch_ms(t: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (instant; independent of the session zone)."""
    return F.unix_millis(t)


def truncate_to_minute(t: Column) -> Column:
    """Cut a TIMESTAMP down to its UTC minute."""
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1_000_000.0


def hour_label(h: Column) -> Column:
    """Two-digit text of an hour number."""
    return F.lpad(h.cast("string"), 2, "0")
