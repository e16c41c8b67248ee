"""Connected components of a link table, used by the near-duplicate operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) ``links`` that is not the smallest of its component.

    ``component`` is the smallest node id reachable. Links with a null end and self-links count
    for nothing; repeated links are harmless; no links give no rows.

    Alternates two star contractions until the links no longer change: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it knows. The number of
    rounds grows with the logarithm of the longest path. A hub's minimum is pre-aggregated per
    partition, and the join that hands it out is one that adaptive execution can split. Each
    round ends in a reliable checkpoint, so a lost executor repeats one round at most.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = links.where("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while (state := tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())) != before:
        before = state
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(stars.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("to"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("to").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("to"))
        moved = large.join(least, "high").where("low <> to").select(F.col("low").alias("high"), F.col("to").alias("low"))
        stars = least.withColumnRenamed("to", "low").union(moved).distinct().checkpoint()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def spanning_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 joined by the index pairs ``a``-``b``, the smallest index reachable from each.

    Lets a task replace the many links it found among its own rows by one link per row.
    """
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
