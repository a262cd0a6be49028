"""User profile expressions: age by the shop's 365-day-year rule and age bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import date_text

# Age bands shown on the sales dashboard, by whole years of age.
BAND_YOUNG = "<20"
BAND_MIDDLE = "20-29"
BAND_OLDER = ">=30"
BAND_UNKNOWN = "unknown"


def age_on(birthday_text: Column, as_of: Column) -> Column:
    """floor(days from birthday to as_of / 365) as int; null unless birthday is a real yyyy-MM-dd date.

    Years are 365 days long by rule, so a user near a birthday can be one year
    older than by the calendar.
    """
    days = F.datediff(as_of, date_text(birthday_text))
    return F.floor(days / F.lit(365)).cast("int")


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit(BAND_UNKNOWN))
        .when(age < 20, F.lit(BAND_YOUNG))
        .when(age < 30, F.lit(BAND_MIDDLE))
        .otherwise(F.lit(BAND_OLDER))
    )
