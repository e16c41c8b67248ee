"""Cleaning rules that the table sets do not exercise, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tallyho.functions.text import id_array
from tallyho.operators.combos import top_triple
from tallyho.operators.prefix import count_before
from tallyho.plans import delivery, interests


def test_any_white_space_around_topping_ids(spark):
    texts = ["1,\t4", "\n 2 ,3\r\n", "\t", " NULL\t", "1,,2", "1, x", "5,5", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(id_array(F.col("t"))).collect()
    assert [r[0] for r in found] == [[1, 4], [2, 3], None, None, None, None, [5, 5], None]


def test_recipes_keep_one_row_per_pizza(spark):
    raw = spark.createDataFrame([(1, "2,\t1"), (1, "2,\t1"), (7, "null"), (8, "1;2")], "pizza_id bigint, toppings string")
    assert sorted(map(tuple, delivery.clean_recipes(raw).collect())) == [(1, [2, 1]), (7, None), (8, None)]


def test_pickup_times_do_not_depend_on_the_session_zone(spark):
    raw = spark.createDataFrame([(1, 1, "2020-03-08 02:30:00", "1km", "5", ""), (2, 1, "2020-03-08", "1km", "5", "")],
                                "order_id bigint, runner_id int, pickup_time string, distance string, duration string, cancellation string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = {r.order_id: r.pickup_time for r in delivery.clean_runs(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert times == {1: dt.datetime(2020, 3, 8, 2, 30), 2: None}


def test_index_values_keep_all_stored_digits(spark):
    rows = spark.createDataFrame([(0.100049, 0.01), (1.0, 0.0), (2.345678, 1.0)], "composition double, index_value double")
    assert [str(r.avg_composition) for r in interests.index_table(rows).collect()] == ["10.00", "None", "2.35"]


def test_tied_months_of_volatile_interests_give_every_pair(spark):
    day = lambda m: dt.date(2019, m, 1)
    metrics = spark.createDataFrame([("5", day(1), 1.0), ("5", day(2), 9.0), ("5", day(3), 1.0), ("5", day(4), 9.0), ("5", day(4), 9.0), ("6", day(1), 4.0)],
                                    "interest_id string, month_year date, percentile_ranking double")
    names = spark.createDataFrame([(5, "hiking"), (6, "chess")], "id bigint, interest_name string")
    found = interests.volatile_extremes(metrics, names, k=1)
    assert sorted(map(tuple, found.collect())) == [("5", "hiking", day(a), 1.0, day(b), 9.0) for a in (1, 3) for b in (2, 4)]


def test_positions_in_groups_and_over_everything(spark):
    values = [5.0, 5.0, -3.0, 0.05, float("nan"), 100.0, float("inf")]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0)], "g string, v double")
    found = {(r.g, repr(r.v)): (r.before, r.total) for r in count_before(rows, ["g"], "v", 0.5, descending=True).collect()}
    assert found == {("a", "nan"): (0, 7), ("a", "inf"): (1, 7), ("a", "100.0"): (2, 7), ("a", "5.0"): (3, 7), ("a", "0.05"): (5, 7), ("a", "-3.0"): (6, 7), ("b", "1.0"): (0, 1)}
    assert {r.v: r.before for r in count_before(rows.where("v < 50"), [], "v", 2).collect()} == {-3.0: 0, 0.05: 1, 1.0: 2, 5.0: 3}


def test_a_wide_basket_gives_its_best_triple(spark):
    lines = spark.createDataFrame([(b, f"p{i:03d}") for b in (1, 2) for i in range(60 if b == 1 else 3)], "basket int, item string")
    assert tuple(top_triple(lines, "basket", "item").first()) == ("p000", "p001", "p002", 2)
