"""Embedding columns as whole numbers, which add up the same in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def is_finite(embedding: Column) -> Column:
    """Whether a vector is there and all of its components are; true for an empty one."""
    return F.coalesce(F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def scaled(embedding: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down to a bigint."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * scale).cast("bigint"))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list array, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list array."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
