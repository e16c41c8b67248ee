"""Sketch-based queries stay within their stated error of the exact answers."""

import bisect
import os

import pytest

from tallyho.plans.clickstream import clickstream_monthly_visits, clickstream_monthly_visits_approx
from tallyho.plans.retail import _inputs, retail_revenue_quartiles_approx, with_money


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    nets = sorted(r[0] for r in with_money(_inputs(spark, root)[0])
                  .filter("net_cents is not null").select("net_cents").collect())
    n = len(nets)
    row = retail_revenue_quartiles_approx(spark, root).collect()[0]
    for p, value in zip([0.25, 0.5, 0.75], row):
        cents = round(value * 100)
        below, through = bisect.bisect_left(nets, cents), bisect.bisect_right(nets, cents)
        assert below < through, "each quartile is a line net from the data"
        assert below <= p * n + 0.01 * n and through >= p * n - 0.01 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_monthly_visits_within_five_percent(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    exact = dict(tuple(r) for r in clickstream_monthly_visits(spark, root).collect())
    approx = dict(tuple(r) for r in clickstream_monthly_visits_approx(spark, root).collect())
    assert approx.keys() == exact.keys()
    for month, visits in exact.items():
        assert abs(approx[month] - visits) <= 0.05 * visits
