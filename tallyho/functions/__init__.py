"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from tallyho.functions.dates import month_name, week_start_monday, weekday_name
from tallyho.functions.numbers import money, pct, ratio, round_half_up
from tallyho.functions.text import blank_to_null, first_digits, id_array, unit_number

__all__ = [
    "blank_to_null", "first_digits", "id_array", "money", "month_name", "pct", "ratio",
    "round_half_up", "unit_number", "week_start_monday", "weekday_name",
]
