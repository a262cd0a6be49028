"""Strict readers for values that the shop database emits as text.

Each returns null for text that is not of the exact form, so callers can
turn "null" into a rejection reason. No trimming or case folding happens: a
value with a blank or a final newline is a different value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional minus, ASCII digits, optional point with one or two digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Wall-clock text yyyy-MM-dd HH:mm:ss with the time of day in range (00:00:00 to 23:59:59).
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Calendar date text yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Quantity text: ASCII digits only.
DIGITS_TEXT = r"^[0-9]+\z"

# Exact sums of money: wide enough for any amount with two decimals.
MONEY = "decimal(38,2)"


def matches(c: Column, pattern: str) -> Column:
    """True when the text has the form, false for other text and for null."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    return matches(c, DECIMAL_TEXT)


def decimal_text(c: Column) -> Column:
    """The exact decimal of decimal text, else null."""
    return F.when(is_decimal_text(c), c.try_cast(MONEY))


def decimal_text_double(c: Column) -> Column:
    """The double of decimal text, else null."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def is_datetime_text(c: Column) -> Column:
    """True for yyyy-MM-dd HH:mm:ss text naming a real date and time.

    The time of day is checked by the pattern and the date by the strict date
    parser, so no session time zone (and no daylight-saving gap) plays a part.
    """
    return matches(c, DATETIME_TEXT) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()


def utc_wallclock_ms(c: Column) -> Column:
    """Epoch milliseconds of valid yyyy-MM-dd HH:mm:ss text read as UTC wall clock, else null.

    Computed from the text's fields, so the session time zone plays no part.
    """
    days = F.datediff(F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"), F.lit("1970-01-01").cast("date"))
    secs = (
        days.cast("long") * 86400
        + F.substring(c, 12, 2).cast("long") * 3600
        + F.substring(c, 15, 2).cast("long") * 60
        + F.substring(c, 18, 2).cast("long")
    )
    return F.when(is_datetime_text(c), secs * 1000)


def date_text(c: Column) -> Column:
    """The DATE of yyyy-MM-dd text naming a real calendar date, else null."""
    return F.when(matches(c, DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def digits_int(c: Column) -> Column:
    """A 32-bit integer from text of plain ASCII digits, else null."""
    return F.when(matches(c, DIGITS_TEXT), c.try_cast("int"))


def digits_long(c: Column) -> Column:
    """A 64-bit integer from text of plain ASCII digits, else null."""
    return F.when(matches(c, DIGITS_TEXT), c.try_cast("bigint"))
