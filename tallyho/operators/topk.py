"""Ranking operators.

``top_k`` returns exactly k rows with a total order (measure first, NULLs last, then the
tie-breaking columns), so results never depend on partitioning. Spark plans
``orderBy().limit(k)`` as ``TakeOrderedAndProject``: each task keeps its own k best rows
and only those reach the final merge, so no full sort of the input happens.

``leaders_per_group`` keeps every row tied for the best value in its group. It compares
each row with its group's extreme, computed by a partial/final aggregate, instead of a
window: a window would sort each whole group inside one task, and a hot group holding a
large share of the rows would then run in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(measure: str, descending: bool) -> Column:
    return F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str], descending: bool = True) -> DataFrame:
    """The k rows with the highest (or lowest) ``measure``; NULL measures last, ties by ``tie_break``."""
    return df.orderBy(_order(measure, descending), *[F.col(c).asc_nulls_last() for c in tie_break]).limit(k)


def leaders_per_group(df: DataFrame, group: list[str], measure: str, largest: bool = True) -> DataFrame:
    """Rows whose ``measure`` equals the group's maximum (or minimum); ties all kept.

    Rows with a NULL measure never lead; NULL group keys form one group, as in SQL. The
    extreme per group is a small aggregate joined back on the group keys.
    """
    extreme = F.max(measure) if largest else F.min(measure)
    best = df.groupBy(*group).agg(extreme.alias("__best"))
    joined = join_null_safe(df, best, group)
    return joined.filter(F.col(measure) == F.col("__best")).drop("__best")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, as SQL grouping treats NULL keys as one
    group. Spark still plans it as a hash or sort-merge join on the keys."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def rank_top(df: DataFrame, partition: list[str], measure: str, k: int) -> DataFrame:
    """Rows ranked at most k within their partition by descending ``measure`` (SQL RANK,
    ties share a rank, NULLs lowest); adds an int column ``ranks``.

    Spark pushes the ``ranks <= k`` filter into the window as ``WindowGroupLimit``, so each
    task only keeps the leading rows of each partition before the final window.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn("ranks", F.rank().over(w)).filter(F.col("ranks") <= k)
