"""Ranking, as-of and combination operators against brute-force answers on small rows."""

import itertools
import random
from collections import Counter

from tallyho.operators.asof import rows_on_extreme_date
from tallyho.operators.combos import top_triple, triple_counts
from tallyho.operators.topk import join_null_safe, leaders_per_group, rank_top, top_k


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_top_k_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 7), ("e", 1)], "k string, v int")
    assert [tuple(r) for r in top_k(df, "v", 3, ["k"]).collect()] == [("d", 7), ("a", 5), ("b", 5)]
    assert [tuple(r) for r in top_k(df, "v", 2, ["k"], descending=False).collect()] == [("e", 1), ("a", 5)]
    assert top_k(df, "v", 10, ["k"]).collect()[-1]["k"] == "c"


def test_leaders_per_group_keeps_ties_and_null_groups(spark):
    rows = [("x", "a", 3), ("x", "b", 3), ("x", "c", 1), ("y", "d", None), ("y", "e", 2),
            (None, "f", 4), (None, "g", 9), ("z", "h", None)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    best = _set(leaders_per_group(df, ["g"], "v"))
    assert best == sorted([("x", "a", 3), ("x", "b", 3), ("y", "e", 2), (None, "g", 9)], key=repr)
    worst = _set(leaders_per_group(df, ["g"], "v", largest=False))
    assert worst == sorted([("x", "c", 1), ("y", "e", 2), (None, "f", 4)], key=repr)


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("b", 30)], "k string, y int")
    assert _set(join_null_safe(left, right, ["k"])) == sorted([(None, 1, 10), ("a", 2, 20)], key=repr)


def test_rank_top_shares_ranks_between_ties(spark):
    df = spark.createDataFrame([("m", "a", 9), ("m", "b", 9), ("m", "c", 5), ("m", "d", 1), ("n", "e", None)],
                               "p string, k string, v int")
    got = _set(rank_top(df, ["p"], "v", 2).select("k", "ranks"))
    assert got == [("a", 1), ("b", 1), ("e", 1)]


def test_rows_on_extreme_date(spark):
    import datetime as dt
    d1, d2, d3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)
    rows = [(1, d2, "p"), (1, d1, "q"), (1, d1, "q"), (1, d3, "r"), (2, None, "s"), (2, None, "t"),
            (None, d2, "u"), (None, d3, "v")]
    df = spark.createDataFrame(rows, "e int, d date, item string")
    first = _set(rows_on_extreme_date(df, "e", "d"))
    assert first == sorted([(1, d1, "q"), (1, d1, "q"), (2, None, "s"), (2, None, "t"), (None, d2, "u")], key=repr)
    last = _set(rows_on_extreme_date(df, "e", "d", earliest=False).select("e", "item"))
    assert last == sorted([(1, "r"), (2, "s"), (2, "t"), (None, "v")], key=repr)


def _brute_triples(lines):
    """Count choices of three lines in one basket that hold three different items."""
    baskets = {}
    for basket, item in lines:
        if item is not None:
            baskets.setdefault(basket, []).append(item)
    counts = Counter()
    for items in baskets.values():
        for trio in itertools.combinations(items, 3):
            if len(set(trio)) == 3:
                counts[tuple(sorted(trio))] += 1
    return counts


def test_triple_counts_equal_brute_force(spark):
    rnd = random.Random(7)
    lines = []
    for b in range(60):
        for _ in range(rnd.randint(0, 9)):
            lines.append((f"t{b}", rnd.choice(["p1", "p2", "p3", "p4", "p5", "p6", None])))
    # one hot basket holding many lines with repeated items
    lines += [("hot", f"p{rnd.randint(1, 6)}") for _ in range(200)]
    df = spark.createDataFrame(lines, "txn string, prod string")
    got = {(r.a, r.b, r.c): r.combination_count for r in triple_counts(df, "txn", "prod").collect()}
    assert got == dict(_brute_triples(lines))
    best = top_triple(df, "txn", "prod").collect()
    top_count = max(got.values())
    assert best[0]["combination_count"] == top_count
    assert (best[0]["item_1"], best[0]["item_2"], best[0]["item_3"]) == min(
        k for k, v in got.items() if v == top_count)


def test_top_triple_is_empty_without_three_items(spark):
    df = spark.createDataFrame([("t1", "a"), ("t1", "a"), ("t1", "b"), ("t2", None)], "txn string, prod string")
    assert top_triple(df, "txn", "prod").count() == 0
