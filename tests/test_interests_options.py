"""Best month per interest and calendar-month leaders, on small rows built here."""

import datetime as dt
from decimal import Decimal

from tallyho.plans.interests import bottom_composition, rolling_leader, top_composition

D = dt.date
METRICS = ("_month string, _year string, month_year date, interest_id string, composition double, "
           "index_value double, ranking int, percentile_ranking double")


def test_best_month_per_interest(spark):
    rows = [("1", "2019", D(2019, m, 1), i, c, 1.0, 1, 1.0) for m, i, c in [
        (1, "1", 9.0), (2, "1", 8.0), (3, "1", 9.0), (1, "2", 5.0), (2, "2", 7.0), (1, "3", 1.0), (2, "3", 6.0)]]
    filt = spark.createDataFrame(rows, METRICS)
    imap = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, interest_name string")
    top = [(r.month_year, r.interest_id) for r in top_composition(filt, imap, k=3).collect()]
    assert top == [(D(2019, 1, 1), "1"), (D(2019, 3, 1), "1"), (D(2019, 2, 1), "1")]
    best = [(r.month_year, r.interest_id, r.max_composition)
            for r in top_composition(filt, imap, k=3, best_month_per_interest=True).collect()]
    assert best == [(D(2019, 1, 1), "1", 9.0), (D(2019, 2, 1), "2", 7.0), (D(2019, 2, 1), "3", 6.0)]
    low = [(r.month_year, r.interest_id) for r in
           bottom_composition(filt, imap, k=2, best_month_per_interest=True).collect()]
    assert low == [(D(2019, 1, 1), "3"), (D(2019, 1, 1), "2")]


def test_rolling_leader_per_calendar_month(spark):
    rows = [(D(2018, 7, 1), "1", "5.00"), (D(2018, 7, 1), "2", "1.00"),
            (D(2018, 8, 1), "5", "6.00"), (D(2018, 8, 1), "3", "6.00"),
            (D(2018, 10, 1), "1", "4.00"), (D(2018, 11, 1), "2", "7.00"), (D(2018, 11, 1), "9", "8.00")]
    index = spark.createDataFrame([(m, i, Decimal(c)) for m, i, c in rows],
                                  "month_year date, interest_id string, avg_composition decimal(18,2)")
    imap = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (5, "E")], "id bigint, interest_name string")
    got = [tuple(r) for r in rolling_leader(index, imap, D(2018, 1, 1), D(2019, 12, 1), one_per_month=True)
           .orderBy("month_year").collect()]
    # November's top value belongs to an unmapped interest, so November has no mapped leader
    assert got == [
        (D(2018, 7, 1), "1", "A", Decimal("5.00"), Decimal("5.00"), None, None),
        (D(2018, 8, 1), "3", "C", Decimal("6.00"), Decimal("5.50"), "A : 5.00", None),
        (D(2018, 10, 1), "1", "A", Decimal("4.00"), Decimal("5.00"), None, "C : 6.00"),
    ]
