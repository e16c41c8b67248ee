"""Trial-to-annual gap statistics against brute-force pairs, on small rows built here."""

import datetime as dt
import random
from collections import Counter

from tallyho.plans.subscriptions import days_histogram, days_to_annual


def _rows():
    rnd = random.Random(9)
    base = dt.date(2020, 1, 1)
    rows = []
    for c in range(12):
        for _ in range(rnd.randint(0, 4)):
            rows.append((c, rnd.choice([0, 3, 3, 1]), base + dt.timedelta(days=rnd.randint(0, 200))))
    # gaps exactly on bucket edges, and a repeated row
    rows += [(50, 0, base), (50, 3, base + dt.timedelta(days=30)), (50, 3, base + dt.timedelta(days=29)),
             (50, 3, base + dt.timedelta(days=60)), (50, 3, base + dt.timedelta(days=60))]
    return rows


def _pairs(rows):
    distinct = set(rows)
    trials = [(c, d) for c, p, d in distinct if p == 0]
    annual = [(c, d) for c, p, d in distinct if p == 3]
    return [abs((a - t).days) for c, a in annual for c2, t in trials if c == c2]


def test_days_histogram_and_mean_match_all_pairs(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date")
    gaps = _pairs(rows)
    want = Counter(g // 30 for g in gaps)
    got = {r.group_day: (r.days, r.number_days) for r in days_histogram(df).collect()}
    assert got == {g: (f"{30 * g + 1}-{30 * (g + 1)} days", n) for g, n in want.items()}
    mean = days_to_annual(df).collect()[0][0]
    assert abs(mean - sum(gaps) / len(gaps)) < 1e-9
