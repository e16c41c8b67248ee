"""Most similar owners against a comparison of all pairs."""

import random

import pytest

from tallyho.operators import neighbors
from tallyho.operators.neighbors import most_similar
from tests.shuffles import shuffled_rows


def compare_all(rows, places):
    owned = {}
    for who, what in rows:
        if who is not None and what is not None:
            owned.setdefault(who, set()).add(what)
    found = []
    for a, mine in owned.items():
        others = sorted((-len(mine & its) / len(mine | its), b, len(mine & its)) for b, its in owned.items() if b != a and mine & its)
        found += [(a, place, b, common, -s) for place, (s, b, common) in enumerate(others[:places], 1)]
    return sorted(found)


def purchases(seed):
    """Three items that most owners have, rare ones, one owner of everything, repeats, nulls and owners who share nothing."""
    draw = random.Random(seed)
    rows = [(who, item) for who in range(120) for item in range(3) if draw.random() < 0.6]
    rows += [(who, draw.randrange(3, 90)) for who in range(120) for _ in range(draw.randrange(0, 6))]
    rows += [(500, item) for item in range(90)] + [(600 + n, 1000 + n) for n in range(4)]
    return rows + rows[:50] + [(None, 1), (3, None), (None, None)]


@pytest.mark.parametrize("popular", [0, 4, 30, 2000])
def test_equals_a_comparison_of_all_pairs(spark, popular):
    rows = purchases(popular)
    table = spark.createDataFrame([(*r, "x") for r in rows], "who bigint, what bigint, size string")
    assert sorted(map(tuple, most_similar(table, "who", "what", places=5, popular=popular).collect())) == compare_all(rows, 5)


def test_a_popular_item_alone_makes_no_pairs_of_its_owners(spark):
    """All of 20,000 owners have one item in common: 200 million pairs if each were compared."""
    table = spark.range(20_000).selectExpr("id AS who", "explode(array(-1, id)) AS what")
    found = most_similar(table, "who", "what", places=2)
    assert found.count() == 40_000
    assert sorted(map(tuple, found.where("who IN (0, 9999)").collect())) == [
        (0, 1, 1, 1, 1 / 3), (0, 2, 2, 1, 1 / 3), (9999, 1, 0, 1, 1 / 3), (9999, 2, 1, 1, 1 / 3)]


@pytest.mark.parametrize("popular", [4, 2000])
def test_owners_of_many_items_are_dealt_to_several_tasks(spark, monkeypatch, popular):
    monkeypatch.setattr(neighbors, "ITEMS_PER_PART", 7)
    monkeypatch.setattr(neighbors, "MET_PER_TASK", 500)
    rows = purchases(1)
    table = spark.createDataFrame(rows, "who bigint, what bigint")
    assert sorted(map(tuple, most_similar(table, "who", "what", popular=popular).collect())) == compare_all(rows, 5)


def test_pairs_of_owners_are_not_shuffled(spark):
    """400 owners of one item and of one each: 79,800 pairs."""
    found = most_similar(spark.range(400).selectExpr("id AS who", "explode(array(-1, id)) AS what"), "who", "what", places=2)
    assert len(found.collect()) == 800
    assert 0 < shuffled_rows(found) < 20_000


def test_empty_table(spark):
    assert most_similar(spark.createDataFrame([], "who bigint, what bigint"), "who", "what").count() == 0
