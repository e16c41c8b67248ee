"""Frequent item combinations within baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triple_counts(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """Count, over all baskets, the choices of three lines holding items a < b < c.

    Lines are first reduced to (basket, item, n), so an item repeated on n lines
    contributes a factor n and a basket holds at most one entry per distinct item: the
    work per basket is bounded by the catalogue size, not by the number of lines, even for
    a basket holding a large share of all lines. Each basket's distinct items are sorted
    once and expanded to triples one item at a time; the generated rows are summed
    by a partial aggregate inside the same task, so only per-task partial counts per
    triple are shuffled.
    """
    per_item = (lines.filter(F.col(item).isNotNull())
                .groupBy(basket, item).agg(F.count(F.lit(1)).alias("n")))
    baskets = (per_item.groupBy(basket)
               .agg(F.array_sort(F.collect_list(F.struct(F.col(item).alias("id"), F.col("n")))).alias("items"))
               .filter(F.size("items") >= 3))
    # Item by item, so that no row holds all triples of its basket.
    first = baskets.select("items", F.posexplode("items").alias("i", "a"))
    rest = lambda i: F.slice("items", F.col(i) + 2, F.size("items"))
    second = first.select("a", F.posexplode(rest("i")).alias("j", "b"), rest("i").alias("items"))
    third = second.select("a", "b", F.explode(rest("j")).alias("c"))
    weight = F.col("a.n") * F.col("b.n") * F.col("c.n")
    return third.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("c.id").alias("c")).agg(F.sum(weight).alias("combination_count"))


def top_triple(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """The most frequent triple (ties to the smallest items); no row when there is none."""
    counts = triple_counts(lines, basket, item)
    best = counts.orderBy(F.col("combination_count").desc(), "a", "b", "c").limit(1)
    return best.select(F.col("a").alias("item_1"), F.col("b").alias("item_2"), F.col("c").alias("item_3"),
                       F.col("combination_count").cast("bigint"))
