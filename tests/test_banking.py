"""Node-run merging and month-spine balances against brute-force answers on small rows built here."""

import datetime as dt
import random

from tallyho.plans.banking import OPEN_END, closing_balance, merge_node_runs, reallocation_days

D = dt.date


def _spells(rnd, customers=6):
    rows = []
    for c in range(customers):
        day = D(2019, 12, 1) + dt.timedelta(days=rnd.randint(0, 20))
        for i in range(rnd.randint(1, 7)):
            length = rnd.randint(0, 25)
            node = rnd.choice([1, 2, 3])
            end = day + dt.timedelta(days=length)
            rows.append((c, 1 + c % 5, node, day, end))
            day = end + dt.timedelta(days=1)
        last = rows[-1]
        rows[-1] = (last[0], last[1], last[2], last[3], OPEN_END)
    return rows + rows[:2]  # two exact repeats


def _brute_runs(rows):
    out = []
    for c in sorted({r[0] for r in rows}):
        spells = sorted(set(r for r in rows if r[0] == c), key=lambda r: r[3])
        current = None
        for s in spells:
            if current and current[2] == s[2]:
                current = (current[0], current[1], current[2], current[3], max(current[4], s[4]))
            else:
                if current:
                    out.append(current)
                current = s
        out.append(current)
    return sorted(out)


def test_merge_node_runs_and_mean_length(spark):
    rows = _spells(random.Random(3))
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    got = sorted(tuple(r) for r in merge_node_runs(nodes).select(
        "customer_id", "region_id", "node_id", "start_date", "end_date").collect())
    want = _brute_runs(rows)
    assert got == want
    closed = [(r[4] - r[3]).days for r in want if r[4] != OPEN_END]
    merged = reallocation_days(nodes, merge_same_node=True).collect()[0][0]
    assert abs(merged - sum(closed) / len(closed)) < 1e-9


def test_closing_balance_carry_over(spark):
    txns = spark.createDataFrame([
        (1, D(2020, 1, 5), "deposit", 100), (1, D(2020, 3, 9), "withdrawal", 30),
        (2, D(2020, 2, 1), "deposit", 50), (2, D(2020, 2, 2), "purchase", 70),
        (3, D(2020, 4, 30), "deposit", 5),
    ], "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    active = sorted((r.customer_id, r.month, r.closing_balance) for r in closing_balance(txns).collect())
    assert active == [(1, 1, 100), (1, 3, 70), (2, 2, -20), (3, 4, 5)]
    spine = sorted((r.customer_id, r.month, r.month_name, r.closing_balance)
                   for r in closing_balance(txns, carry_over=True).collect())
    assert spine == [(1, 1, "January", 100), (1, 2, "February", 100), (1, 3, "March", 70), (1, 4, "April", 70),
                     (2, 2, "February", -20), (2, 3, "March", -20), (2, 4, "April", -20), (3, 4, "April", 5)]
