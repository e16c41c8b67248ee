"""Keyword options that switch a report to its other reading, on small rows built here."""

import datetime as dt
from decimal import Decimal

from tallyho.plans.banking import balance_growth
from tallyho.plans.clickstream import product_funnel
from tallyho.plans.delivery import revenue_with_extras
from tallyho.plans.retail import sales_totals
from tallyho.plans.weekly import avg_transaction, impact

D = dt.date


def test_revenue_with_every_extra_charged(spark):
    lines = spark.createDataFrame([
        (1, 1, 1, None, [1, 2, 3]), (1, 1, 2, None, [4]), (2, 1, 1, None, None), (3, 1, 1, None, [5, 6]),
    ], "order_id bigint, customer_id bigint, pizza_id int, exclusions array<int>, extras array<int>")
    runs = spark.createDataFrame([(1, None), (2, None), (3, "Customer Cancellation")],
                                 "order_id bigint, cancellation string")
    capped = revenue_with_extras(lines, runs).collect()[0][0]
    every = revenue_with_extras(lines, runs, extra_cap=None).collect()[0][0]
    assert capped == (12 + 2) + (10 + 1) + 12
    assert every == (12 + 3) + (10 + 1) + 12


def test_balance_growth_on_absolute_base(spark):
    txns = spark.createDataFrame([
        (1, D(2020, 1, 3), "withdrawal", 100), (1, D(2020, 2, 3), "withdrawal", 100),  # -100 -> -200
        (2, D(2020, 1, 3), "deposit", 100), (2, D(2020, 2, 3), "deposit", 50),         # 100 -> 150
    ], "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    assert balance_growth(txns).collect()[0][0] == 100.0
    assert balance_growth(txns, absolute_base=True).collect()[0][0] == 50.0


def test_avg_transaction_scale(spark):
    weekly = spark.createDataFrame([(2020, "Retail", 300, 7), (2020, "Shopify", 10, 0)],
                                   "calendar_year int, platform string, sales int, transactions int")
    published = avg_transaction(weekly).collect()[0]
    plain = avg_transaction(weekly, scale=1).collect()[0]
    assert (published["avg_retail_txn"], published["avg_shopify_txn"]) == (4285.71, None)
    assert (plain["avg_retail_txn"], plain["avg_shopify_txn"]) == (42.86, None)


def test_impact_half_open_window(spark):
    pivot = D(2020, 6, 15)
    rows = [(pivot - dt.timedelta(weeks=w), 2020, 10) for w in range(1, 5)]
    rows += [(pivot + dt.timedelta(weeks=w), 2020, 20) for w in range(0, 5)]
    weekly = spark.createDataFrame(rows, "week_date date, calendar_year int, sales int")
    closed = impact(weekly, pivot).collect()[0]
    half = impact(weekly, pivot, half_open=True).collect()[0]
    assert (closed["before_change_total_sales"], closed["after_change_total_sales"]) == (40, 100)
    assert (half["before_change_total_sales"], half["after_change_total_sales"]) == (40, 80)


def test_sales_totals_gross(spark):
    lines = spark.createDataFrame([("a", 2, 50, 10), ("a", 1, 30, None), ("zz", 5, 5, 0)],
                                  "prod_id string, qty int, price int, discount int")
    details = spark.createDataFrame([("a",)], "product_id string")
    net = sales_totals(lines, details).collect()[0]
    gross = sales_totals(lines, details, gross=True).collect()[0]
    assert net["total_revenues"] == Decimal("90.00") and net["total_discounts"] == Decimal("10.00")
    assert gross["total_revenues"] == Decimal("100.00") and gross["total_quantity_sold"] == 3


def test_product_funnel_any_add(spark):
    events = spark.createDataFrame([
        ("v1", 2, 1, 1), ("v1", 2, 2, 2), ("v1", 2, 2, 3), ("v1", 13, 3, 4),  # two adds, then bought
        ("v2", 2, 1, 1), ("v2", 2, 2, 2), ("v2", 2, 2, 2),                    # one add (and a repeat), not bought
    ], "visit_id string, page_id int, event_type int, sequence_number int")
    pages = spark.createDataFrame([(2, "Salmon", "Fish", 1), (13, "Confirmation", None, None)],
                                  "page_id int, page_name string, product_category string, product_id int")
    cols = ["page_views", "cart_adds", "cart_add_not_purchase", "cart_add_purchase"]
    single = product_funnel(events, pages).collect()[0]
    every = product_funnel(events, pages, any_add=True).collect()[0]
    assert [single[c] for c in cols] == [2, 3, 1, 0]
    assert [every[c] for c in cols] == [2, 3, 1, 1]


def _basket(spark):
    lines = spark.createDataFrame([
        ("p1", 1, 100, 0, "t1"), ("p2", 2, 50, 0, "t1"), ("p1", 1, 100, 10, "t2"),
        ("p3", 3, 10, 0, "t3"), ("zz", 1, 40, 0, "t3"), ("p2", 1, 50, None, "t4"),
    ], "prod_id string, qty int, price int, discount int, txn_id string")
    details = spark.createDataFrame([
        ("p1", "A", "S1", "p1 S1 - A"), ("p2", "A", "S1", "p2 S1 - A"), ("p3", "B", "S2", "p3 S2 - B"),
    ], "product_id string, category_name string, segment_name string, product_name string")
    return lines, details


def test_revenue_quartiles_per_transaction(spark):
    from tallyho.plans.retail import revenue_quartiles
    lines, _ = _basket(spark)
    per_line = revenue_quartiles(lines).collect()[0]
    per_txn = revenue_quartiles(lines, per_transaction=True).collect()[0]
    # line nets 100, 100, 90, 30, 40 and transaction nets 200, 90, 70
    assert tuple(per_line) == (40.0, 90.0, 100.0)
    assert tuple(per_txn) == (80.0, 90.0, 145.0)


def test_shares_within_parent(spark):
    from tallyho.plans.retail import category_share, product_share, segment_share
    lines, details = _basket(spark)
    # catalogued nets: p1 190, p2 100 (the NULL-discount line counts nothing), p3 30; all lines 360
    published = {r.product_name: r.rev_percentage for r in product_share(lines, details).collect()}
    within = {r.product_name: r.rev_percentage for r in product_share(lines, details, within_parent=True).collect()}
    assert published == {"p1 S1 - A": 52.78, "p2 S1 - A": 27.78, "p3 S2 - B": 8.33}
    assert within == {"p1 S1 - A": 65.52, "p2 S1 - A": 34.48, "p3 S2 - B": 100.0}
    seg = {r.segment_name: r.rev_seg_percentage for r in segment_share(lines, details, within_parent=True).collect()}
    assert seg == {"S1": 100.0, "S2": 100.0}
    cat = {r.category_name: r.rev_category_percentage for r in category_share(lines, details, within_parent=True).collect()}
    assert cat == {"A": 90.63, "B": 9.38}


def test_runner_signups_anchored_weeks(spark):
    from tallyho.plans.delivery import runner_signups
    runners = spark.createDataFrame([(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 4)), (4, D(2021, 1, 8)),
                                     (5, D(2020, 12, 31))], "runner_id int, registration_date date")
    monday = sorted(tuple(r) for r in runner_signups(runners).collect())
    anchored = sorted(tuple(r) for r in runner_signups(runners, anchor=D(2021, 1, 1)).collect())
    assert monday == [(D(2020, 12, 28), 3), (D(2021, 1, 4), 2)]
    assert anchored == [(D(2020, 12, 25), 1), (D(2021, 1, 1), 3), (D(2021, 1, 8), 1)]


def test_days_histogram_aligned_labels(spark):
    from tallyho.plans.subscriptions import days_histogram
    base = D(2020, 1, 1)
    subs = spark.createDataFrame([(1, 0, base), (1, 3, base + dt.timedelta(days=30)),
                                  (2, 0, base), (2, 3, base), (3, 0, base), (3, 3, base + dt.timedelta(days=31))],
                                 "customer_id bigint, plan_id int, start_date date")
    published = sorted(tuple(r) for r in days_histogram(subs).collect())
    aligned = sorted(tuple(r) for r in days_histogram(subs, align_labels=True).collect())
    assert published == [(0, "1-30 days", 1), (1, "31-60 days", 2)]
    assert aligned == [(0, "1-30 days", 2), (1, "31-60 days", 1)]


def test_weekly_clean_fractional_average(spark):
    from tallyho.plans.weekly import clean
    raw = spark.createDataFrame([("31/8/20", "ASIA", "Retail", "C1", "New", 7, 100), ("7/9/20", "ASIA", "Retail", "null",
                                 "New", 0, 5)], "week_date string, region string, platform string, segment string, "
                                "customer_type string, transactions int, sales int")
    assert [r.avg_transaction for r in clean(raw).collect()] == [14.0, None]
    assert [r.avg_transaction for r in clean(raw, fractional_avg=True).collect()] == [14.29, None]


def test_visit_summary_readings(spark):
    from tallyho.plans.clickstream import visit_summary
    T = dt.datetime
    events = spark.createDataFrame([
        ("v1", "c1", 1, 1, 1, T(2020, 1, 14, 9, 0)), ("v1", "c1", 2, 2, 2, T(2020, 1, 14, 9, 1)),
        ("v1", "c1", 13, 3, 3, T(2020, 1, 14, 9, 2)), ("v1", "c1", 13, 3, 4, T(2020, 1, 14, 9, 3)),
        ("v1", "c1", 1, 4, 5, T(2020, 1, 14, 9, 4)),
    ], "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz")
    users = spark.createDataFrame([(7, "c1", T(2020, 1, 1))], "user_id bigint, cookie_id string, start_date timestamp_ntz")
    pages = spark.createDataFrame([(1, "Home Page", None, None), (2, "Salmon", "Fish", 1), (13, "Confirmation", None, None)],
                                  "page_id int, page_name string, product_category string, product_id int")
    cols = ["page_views", "cart_adds", "purchase", "campaign", "cart_products"]
    published = visit_summary(events, users, pages).collect()[0]
    other = visit_summary(events, users, pages, views_only=True, purchase_flag=True, closed_campaigns=True).collect()[0]
    assert [published[c] for c in cols] == [5, 1, 2, None, "Salmon"]
    assert [other[c] for c in cols] == [1, 1, 1, "BOGOF - Fishing For Compliments", "Salmon"]


def test_months_of_different_years_kept_apart(spark):
    from tallyho.plans.banking import active_customers
    from tallyho.plans.clickstream import monthly_visits
    from tallyho.plans.weekly import region_month_sales
    txns = spark.createDataFrame(
        [(c, D(y, 1, d), t, 10) for c, y in [(1, 2020), (2, 2021)] for d, t in [(2, "deposit"), (3, "deposit"), (4, "purchase")]],
        "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    assert [tuple(r) for r in active_customers(txns).collect()] == [(1, "January", 2)]
    assert sorted(tuple(r) for r in active_customers(txns, by_year=True).collect()) == [
        (2020, 1, "January", 1), (2021, 1, "January", 1)]
    T = dt.datetime
    events = spark.createDataFrame([("v1", T(2020, 3, 1)), ("v2", T(2021, 3, 1)), ("v2", T(2021, 3, 2))],
                                   "visit_id string, event_time timestamp_ntz")
    assert [tuple(r) for r in monthly_visits(events).collect()] == [("March", 2)]
    assert sorted(tuple(r) for r in monthly_visits(events, by_year=True).collect()) == [(2020, "March", 1), (2021, "March", 1)]
    weekly = spark.createDataFrame([("ASIA", 2019, 5, 10), ("ASIA", 2020, 5, 20)],
                                   "region string, calendar_year int, month_number int, sales int")
    assert [tuple(r) for r in region_month_sales(weekly).collect()] == [("ASIA", 5, 30)]
    assert sorted(tuple(r) for r in region_month_sales(weekly, by_year=True).collect()) == [
        ("ASIA", 2019, 5, 10), ("ASIA", 2020, 5, 20)]


def test_category_activity_and_purchases_readings(spark):
    from tallyho.plans.clickstream import category_activity, category_purchases
    events = spark.createDataFrame([
        ("v1", 2, 1, 1), ("v1", 2, 1, 2), ("v1", 2, 2, 3), ("v1", 13, 3, 4),
        ("v2", 3, 1, 1), ("v2", 2, 1, 2), ("v2", 2, 1, 2),
    ], "visit_id string, page_id int, event_type int, sequence_number int")
    pages = spark.createDataFrame([(2, "Salmon", "Fish", 1), (3, "Crab", "Shellfish", 2), (13, "Confirmation", None, None)],
                                  "page_id int, page_name string, product_category string, product_id int")
    events_read = sorted(tuple(r) for r in category_activity(events, pages).collect())
    visits_read = sorted(tuple(r) for r in category_activity(events, pages, per_visit=True).collect())
    assert events_read == [("Fish", 3, 1), ("Shellfish", 1, 0)]
    assert visits_read == [("Fish", 2, 1), ("Shellfish", 1, 0)]
    assert category_purchases(events, pages).count() == 0
    assert sorted(tuple(r) for r in category_purchases(events, pages, via_cart_adds=True).collect()) == [
        ("Fish", 1), ("Shellfish", 0)]


def test_visit_summary_plan_equals_direct_summary(spark, data_root):
    import itertools
    import os

    from tallyho.plans.clickstream import summarize_visits, visit_events, visit_summary
    from tallyho.sources import read_table
    from tests.oracle import rows_of
    root = os.path.join(data_root, "odd")
    events, users, pages = (read_table(spark, root, n) for n in ("page_events", "users", "page_hierarchy"))
    for views_only, purchase_flag in itertools.product([False, True], repeat=2):
        kw = dict(views_only=views_only, purchase_flag=purchase_flag, closed_campaigns=views_only)
        fast = sorted(rows_of(visit_summary(events, users, pages, **kw).collect()), key=repr)
        direct = sorted(rows_of(summarize_visits(visit_events(events, users, pages), **kw).collect()), key=repr)
        assert fast == direct
