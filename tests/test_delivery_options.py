"""Per-order weighting and modifier-aware ingredient use against brute force on small rows built here."""

import datetime as dt
import random
from collections import Counter

from tallyho.plans.delivery import customer_distance, ingredient_usage, pickup_delay

T = dt.datetime
LINES = "order_id bigint, customer_id bigint, pizza_id int, order_time timestamp_ntz, exclusions array<int>, extras array<int>"


def test_per_order_weights(spark):
    lines = spark.createDataFrame([
        (1, 7, 1, T(2020, 1, 1, 12, 0), None, None), (1, 7, 2, T(2020, 1, 1, 12, 0), None, None),
        (1, 7, 1, T(2020, 1, 1, 12, 0), None, None), (2, 7, 1, T(2020, 1, 2, 12, 0), None, None),
    ], LINES)
    runs = spark.createDataFrame([(1, 5, T(2020, 1, 1, 12, 30), 3.0), (2, 5, T(2020, 1, 2, 12, 10), 9.0)],
                                 "order_id bigint, runner_id int, pickup_time timestamp_ntz, distance double")
    assert pickup_delay(lines, runs).collect()[0][1] == (30 * 3 + 10) / 4
    assert pickup_delay(lines, runs, per_order=True).collect()[0][1] == (30 + 10) / 2
    assert customer_distance(lines, runs).collect()[0][1] == (3.0 * 3 + 9.0) / 4
    assert customer_distance(lines, runs, per_order=True).collect()[0][1] == 6.0


def test_ingredient_usage_with_changes(spark):
    rnd = random.Random(5)
    recipes = {1: [1, 2, 3, 5], 2: [4, 6, 7]}
    rows = []
    for i in range(80):
        order = i // 3
        exclusions = rnd.choice([None, [2], [3, 5], [9]])
        extras = rnd.choice([None, [1], [1, 1], [8, 12]])
        rows.append((order, order % 4, rnd.choice([1, 2, 2, 3]), T(2020, 1, 1), exclusions, extras))
    cancelled = {o for o in range(30) if o % 5 == 0}
    lines = spark.createDataFrame(rows, LINES)
    runs = spark.createDataFrame([(o, "Restaurant Cancellation" if o in cancelled else None) for o in range(30)],
                                 "order_id bigint, cancellation string")
    recipe_df = spark.createDataFrame(sorted(recipes.items()), "pizza_id int, toppings array<int>")
    toppings = spark.createDataFrame([(t, f"t{t:02d}") for t in range(1, 13)], "topping_id int, topping_name string")

    def brute(delivered_only, changes):
        uses = Counter()
        for order, _, pizza, _, exclusions, extras in rows:
            if pizza not in recipes or (delivered_only and order in cancelled):
                continue
            base = [t for t in recipes[pizza] if not changes or t not in (exclusions or [])]
            for t in base + ((extras or []) if changes else []):
                uses[f"t{t:02d}"] += 1
        return dict(uses)

    def got(**kw):
        return {r[0]: r[1] for r in ingredient_usage(lines, recipe_df, toppings, **kw).collect()}

    assert got() == brute(False, False)
    assert got(delivered_runs=runs) == brute(True, False)
    assert got(delivered_runs=runs, apply_changes=True) == brute(True, True)
    assert got(apply_changes=True) == brute(False, True)


def test_runs_audit_counts_missing_and_unreadable(spark):
    from tallyho.plans.delivery import runs_audit
    # made-up raw run records, some with text the cleaning cannot read
    runs = spark.createDataFrame([
        (1, 1, "2020-01-01 12:30:00", "20km", "32 minutes", ""),
        (2, 1, "null", "null", "null", None),
        (3, 2, "2020-13-45 99:00:00", "twelve km", "soon", "null"),
        (4, 2, "", " ", "", "Customer Cancellation"),
        (5, 3, None, "13.4 km", "15 minute", None),
        (5, 3, None, "13.4 km", "15 minute", None),  # an exact repeat
    ], "order_id bigint, runner_id int, pickup_time string, distance string, duration string, cancellation string")
    got = runs_audit(runs).collect()[0].asDict()
    assert got == {"runs": 5,
                   "pickup_time_missing": 3, "pickup_time_unreadable": 1,
                   "distance_missing": 1, "distance_unreadable": 2,
                   "duration_minutes_missing": 2, "duration_minutes_unreadable": 1}
