"""Campaign credit against journeys followed one event at a time, and against a chain worked out by hand."""

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from tallyho.plans.clickstream import CAMPAIGNS, campaign_credit, clickstream_campaign_credit
from tallyho.sources.schemas import SCHEMAS


def credit_of(journeys):
    """journeys: (campaigns in order, bought). The chance to buy is found by letting the chain run for long."""
    steps = defaultdict(Counter)
    for touched, bought in journeys:
        for a, b in zip(["start", *touched], [*touched, "bought" if bought else "lost"]):
            steps[a][b] += 1

    def chance(without=None):
        at, won = Counter({"start": 1.0}), 0.0
        for _ in range(3_000):
            then = Counter()
            for state, p in at.items():
                for target, n in steps[state].items():
                    share = p * n / steps[state].total()
                    if target == "bought":
                        won += share
                    elif target not in ("lost", without):
                        then[target] += share
            at = then
        return won

    touches = Counter(c for touched, _ in journeys for c in touched)
    whole = chance()
    effect = {c: 1 - chance(c) / whole if whole else 0.0 for c in touches}
    bought, total = sum(b for _, b in journeys), sum(effect.values())
    return {c: (touches[c], pytest.approx(effect[c], abs=1e-9), pytest.approx(bought * effect[c] / total if total else 0.0, abs=1e-6)) for c in touches}


def read(found):
    return {r["campaign"]: (r["touches"], r["removal_effect"], r["credit"]) for r in found.collect()}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_credit_equals_journeys_followed_by_hand(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    rows = duckdb.sql(f"""SELECT user_id, event_time, event_type FROM (SELECT DISTINCT * FROM '{root}/page_events.parquet' WHERE event_type IN (3, 5))
        JOIN (SELECT DISTINCT user_id, cookie_id FROM '{root}/users.parquet') USING (cookie_id) ORDER BY 1, 2, 3 DESC""").fetchall()
    journeys, open_ = [], {}
    for user, at, kind in rows:
        if kind == 3:
            journeys.append((open_.pop(user, []), True))
        elif inside := [name for name, start, end in CAMPAIGNS if start < at < end]:
            open_.setdefault(user, []).append(inside[0])
    journeys += [(touched, False) for touched in open_.values()]
    assert read(clickstream_campaign_credit(spark, root)) == credit_of([j for j in journeys if j[0]])


def test_ties_repeats_and_purchases_without_clicks(spark):
    first, second = (start + dt.timedelta(hours=12) for _, start, _ in CAMPAIGNS[:2])
    later = lambda t, minutes: t + dt.timedelta(minutes=minutes)
    events = [("v1", "a", 1, 5, 1, first), ("v1", "a", 1, 5, 1, first), ("v1", "a", 1, 3, 2, first),  # the click comes before the purchase
              ("v2", "b", 1, 5, 1, later(second, 1)), ("v3", "a", 1, 3, 1, later(second, 2)), ("v4", "c", 1, 3, 1, second), ("v5", None, 1, 5, 1, second)]
    users = [(1, "a", first), (1, "b", first), (2, "c", first)]
    found = campaign_credit(spark.createDataFrame(events, SCHEMAS["page_events"]), spark.createDataFrame(users, SCHEMAS["users"]))
    assert read(found) == credit_of([([CAMPAIGNS[0][0]], True), ([CAMPAIGNS[1][0]], True)])
    unsold = campaign_credit(spark.createDataFrame(events[3:4], SCHEMAS["page_events"]), spark.createDataFrame(users, SCHEMAS["users"]))
    assert read(unsold) == {CAMPAIGNS[1][0]: (1, 0.0, 0.0)}
    assert campaign_credit(spark.createDataFrame([], SCHEMAS["page_events"]), spark.createDataFrame(users, SCHEMAS["users"])).count() == 0
