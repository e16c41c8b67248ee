"""Event jobs whose tasks stay small however long the feed is."""

import pytest

from tallyho.plans import clickstream
from tallyho.streaming.sessions import short_sessions
from tests.shuffles import joined_rows, shuffled_rows


@pytest.fixture
def events(spark):
    """2,000 events of 20 visits by two cookies, each of them twice: a purchase for every 100 events, all others on page 3."""
    once = spark.range(2000).selectExpr(
        "concat('v', id % 20) AS visit_id", "concat('c', id % 2) AS cookie_id", "if(id % 100 = 0, 5, 3) AS page_id", "if(id % 100 = 0, 3, 1) AS event_type",
        "int(id) AS sequence_number", "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, id % 60) AS event_time")
    return once.union(once)


def test_repeats_are_removed_by_more_tasks_when_there_are_more_events(spark, events, monkeypatch):
    monkeypatch.setattr(clickstream, "EVENTS_PER_TASK", 500)
    distinct = clickstream.distinct_events(events, "page_id")
    assert distinct.rdd.getNumPartitions() == 9
    assert distinct.count() == 2000


def test_checkout_dropoff_shuffles_only_events_that_count(events):
    found = clickstream.checkout_dropoff(events, checkout_page=4)
    assert [tuple(r) for r in found.collect()] == [(0, 20, None)]
    assert shuffled_rows(found) < 100


def test_category_purchases_shuffle_only_purchases(spark, events):
    pages = spark.createDataFrame([(3, "a", "Fish"), (5, "b", "Crab")], "page_id int, page_name string, product_category string")
    found = clickstream.category_purchases(events, pages)
    assert [tuple(r) for r in found.collect()] == [("Crab", 20)]
    assert shuffled_rows(found) < 100


def test_users_are_looked_up_for_visits_not_for_events(spark, events):
    cookies = spark.createDataFrame([("c0", 7), ("c1", 7)], "cookie_id string, user_id bigint")
    found = short_sessions(events.dropDuplicates(), cookies.hint("merge"), 3)
    assert [(r.user_id, r.events, len(r.visits), r.purchases) for r in found.collect()] == [(7, 2000, 20, 20)]
    assert joined_rows(found) == 20
