"""Plan shapes that keep the jobs scalable: no pairing joins, one scan where one suffices,
and scans that read only the columns a job needs."""

import os
import re

import pytest

from tests.test_queries_sql import PAIRS


def _physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_no_pairing_joins(spark, data_root, name, query, sql):
    plan = _physical(query(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_product_funnel_reads_events_once_and_prunes_columns(spark, data_root):
    from tallyho.plans.clickstream import product_funnel
    from tallyho.sources import read_table
    root = os.path.join(data_root, "sf0.001")
    plan = _physical(product_funnel(read_table(spark, root, "page_events"), read_table(spark, root, "page_hierarchy")))
    scans = re.findall(r"FileScan parquet [^\n]*?page_events\.parquet[^\n]*?ReadSchema: (struct<[^>]*>)", plan)
    assert scans == ["struct<visit_id:string,page_id:int,event_type:int,sequence_number:int>"]


def test_filters_reach_the_scan(spark, data_root):
    from tallyho.plans.subscriptions import subscriptions_starts_after
    plan = _physical(subscriptions_starts_after(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(start_date", plan)


def test_rank_filter_becomes_a_window_group_limit(spark):
    from tallyho.operators.topk import rank_top
    df = spark.range(1000).selectExpr("id % 7 AS p", "id AS v")
    assert "WindowGroupLimit" in _physical(rank_top(df, ["p"], "v", 3))
