"""Calendar helpers. Names are full English names without padding ('Monday', 'January')."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(c: Column) -> Column:
    return F.date_format(c, "EEEE")


def month_name(c: Column) -> Column:
    return F.date_format(c, "MMMM")


def week_start_monday(c: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", c).cast("date")
