"""Exact positions in an order without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_before(rows: DataFrame, by: list[str], value: str, width: float, descending: bool = False) -> DataFrame:
    """(by..., value, before, total) per distinct ``value`` of each group of ``by``.

    ``before`` counts the group's rows with a strictly smaller (``descending``: larger) value and ``total``
    all of its rows. Values are dealt to cells of ``width``: a window orders one cell, and another the few
    totals of a group's cells, so even a group with most of the rows is ordered by many tasks. NaN is
    larger than any number.
    """
    v = F.col(value).cast("double")
    cell = F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(F.floor(v / width))
    values = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n")).withColumn("__cell", cell)
    way = lambda c: F.col(c).desc() if descending else F.col(c).asc()
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "__cell").orderBy(way(value)).rowsBetween(*earlier)
    cells = values.groupBy(*by, "__cell").agg(F.sum("__n").alias("__m"))
    cells = cells.select(*by, "__cell",
                         F.coalesce(F.sum("__m").over(Window.partitionBy(*by).orderBy(way("__cell")).rowsBetween(*earlier)), F.lit(0)).alias("__before"),
                         F.sum("__m").over(Window.partitionBy(*by)).alias("total"))
    placed = values.withColumn("__inside", F.coalesce(F.sum("__n").over(inside), F.lit(0)))
    return placed.join(cells, [*by, "__cell"]).select(*by, value, (F.col("__before") + F.col("__inside")).alias("before"), "total")
