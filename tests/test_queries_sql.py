"""Every library query that has an SQL statement of its result equals that SQL on the small and the odd table sets.

A query ``<domain>_<what>(spark, root)`` in ``tallyho.plans.<domain>`` is paired with the
module constant ``<DOMAIN>_<WHAT>_SQL``. The odd set holds nulls, repeated rows and repeated
keys.
"""

import os

import pytest

from tallyho.plans import banking, clickstream, delivery, interests, retail, subscriptions
from tests.oracle import compare_rows, duck_connect

MODULES = [banking, clickstream, delivery, interests, retail, subscriptions]
TABLE_SETS = ["sf0.001", "odd"]


def _pairs():
    pairs = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and callable(getattr(module, attr[:-4].lower(), None)):
                pairs.append((attr[:-4].lower(), getattr(module, attr[:-4].lower()), getattr(module, attr)))
    return pairs


PAIRS = _pairs()


def test_every_domain_has_sql_checked_queries():
    domains = {name.split("_")[0] for name, _, _ in PAIRS}
    assert domains == {"banking", "clickstream", "delivery", "interests", "retail", "subscriptions"}
    assert len(PAIRS) >= 90


@pytest.fixture(scope="module")
def duck(data_root):
    return {s: duck_connect(os.path.join(data_root, s)) for s in TABLE_SETS}


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_root, duck, table_set, name, query, sql):
    result = query(spark, os.path.join(data_root, table_set))
    assert compare_rows(result, duck[table_set].sql(sql)) is None
