"""Weekly before/after impact against a brute-force reading, on small rows built here."""

import datetime as dt
import random

import pytest

from tallyho.plans.weekly import impact_by_year

SCHEMA = "week_date date, week_number int, calendar_year int, sales int"


def _rows(seed, with_pivot, pivot):
    rnd = random.Random(seed)
    rows = []
    for year in (2018, 2019, 2020):
        for _ in range(25):
            d = dt.date(year, 1, 6) + dt.timedelta(weeks=rnd.randint(0, 45))
            rows.append((d, d.isocalendar()[1], d.year, rnd.choice([None, rnd.randint(0, 500)])))
    rows = [r for r in rows if r[0] != pivot]
    if with_pivot:
        rows += [(pivot, pivot.isocalendar()[1], pivot.year, 7)] * 2
    rows.append((None, None, None, 3))
    return rows


def _brute(rows, pivot, first, last):
    wns = [r[1] for r in rows if r[0] == pivot and r[2] == pivot.year]
    if not wns:
        return []
    wn = max(wns)
    out = []
    for year in sorted({r[2] for r in rows if r[1] is not None and first <= r[1] <= last}):
        sel = [r for r in rows if r[2] == year and r[1] is not None and first <= r[1] <= last]
        b = [r[3] for r in sel if r[1] < wn and r[3] is not None]
        a = [r[3] for r in sel if r[1] >= wn and r[3] is not None]
        before, after = (sum(b) if b else None), (sum(a) if a else None)
        diff = None if before is None or after is None else after - before
        share = None if diff is None or not before else 100.0 * diff / before
        out.append((year, before, after, diff, share))
    return out


@pytest.mark.parametrize("pivot,first,last,with_pivot", [
    (dt.date(2020, 6, 15), 21, 28, True),
    (dt.date(2020, 6, 15), 21, 28, False),
    (dt.date(2019, 3, 4), 21, 28, True),
    (dt.date(2019, 7, 1), 5, 40, True),
])
def test_impact_by_year_matches_brute_force(spark, pivot, first, last, with_pivot):
    rows = _rows(11, with_pivot, pivot)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in impact_by_year(df, pivot, first, last).collect())
    want = _brute(rows, pivot, first, last)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert (g[4] is None and w[4] is None) or abs(g[4] - w[4]) < 1e-9
