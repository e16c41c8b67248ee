"""Column helpers of the operators that work inside arrays."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(**fields: Column) -> Column:
    """A struct with the given field names, which also hold inside lambda functions."""
    return F.named_struct(*chain.from_iterable((F.lit(name), value) for name, value in fields.items()))
