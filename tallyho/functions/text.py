"""Cleaning of free-text columns written by hand-fed systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(c: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL, empty or white-space text and for the word 'null' in any case."""
    trimmed = strip(c)
    return F.when(c.isNull() | (trimmed == "") | (F.lower(trimmed) == "null"), F.lit(None).cast("string")).otherwise(c)


def id_array(c: Column) -> Column:
    """Comma-separated integer ids -> array<int> in written order, repeats kept.

    Missing spellings (see ``blank_to_null``) give NULL; so does a list with any piece
    that is not an integer, rather than a silently shortened list.
    """
    cleaned = blank_to_null(c)
    pieces = F.transform(F.split(cleaned, ","), strip)
    as_ints = F.transform(pieces, lambda p: F.when(p.rlike(r"^[+-]?[0-9]+$"), p.try_cast("int")))
    all_ok = F.forall(as_ints, lambda x: x.isNotNull())
    return F.when(cleaned.isNull(), F.lit(None).cast("array<int>")).when(all_ok, as_ints)


def unit_number(c: Column, unit: str, scale_type: str = "decimal(18,4)") -> Column:
    """Numbers written with an optional unit suffix, e.g. '20km', '13.4 km', '13.4'.

    All white space and a trailing ``unit`` (any case) are removed and the rest is read as
    a number; NULL when nothing numeric is left.
    """
    squeezed = F.regexp_replace(c, r"\s+", "")
    bare = F.regexp_replace(squeezed, f"(?i){unit}$", "")
    return F.when(bare.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), bare.try_cast(scale_type))


def first_digits(c: Column) -> Column:
    """The first run of digits in the text as an int ('32 minutes' -> 32), else NULL."""
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int")
