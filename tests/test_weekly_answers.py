"""Weekly sales answers worked out by hand on a few raw rows."""

import datetime as dt

import pytest

from tallyho.plans import weekly

RAW = "week_date string, region string, platform string, segment string, customer_type string, transactions bigint, sales bigint"
ROWS = [("31/8/20", "ASIA", "Retail", "C3", "New", 10, 105), ("31/8/20", "USA", "Shopify", "F1", "New", 2, 90), ("7/9/20", "ASIA", "Retail", "null", "Guest", 0, 5),
        ("26/3/18", "ASIA", "Shopify", "F2", "New", None, 100)]
BIG = 3_000_000_000


@pytest.fixture(scope="module")
def clean(spark):
    return weekly.clean(spark.createDataFrame(ROWS, RAW)).cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning(clean):
    assert rows(clean) == sorted([
        (dt.date(2020, 8, 31), 36, 8, 2020, "ASIA", "Retail", "C3", "Retirees", "Couples", 10, 105, 10.0),
        (dt.date(2020, 8, 31), 36, 8, 2020, "USA", "Shopify", "F1", "Young Adults", "Families", 2, 90, 45.0),
        (dt.date(2020, 9, 7), 37, 9, 2020, "ASIA", "Retail", "unknown", "unknown", "unknown", 0, 5, None),
        (dt.date(2018, 3, 26), 13, 3, 2018, "ASIA", "Shopify", "F2", "Middle Aged", "Families", None, 100, None)], key=repr)


def test_reports(clean):
    assert rows(weekly.weekday_used(clean)) == [("Monday",)]
    assert [r[0] for r in rows(weekly.missing_weeks(clean))].count(36) == 0 and weekly.missing_weeks(clean).count() == 50
    assert rows(weekly.yearly_transactions(clean)) == [(2018, 0), (2020, 3)]
    assert rows(weekly.region_month_sales(clean)) == [("ASIA", 3, 100), ("ASIA", 8, 105), ("ASIA", 9, 5), ("USA", 8, 90)]
    assert rows(weekly.platform_transactions(clean)) == [("Retail", 10), ("Shopify", 2)]
    assert rows(weekly.platform_share(clean)) == [(2018, 3, None, 100.0), (2020, 8, 53.85, 46.15), (2020, 9, 100.0, None)]
    assert rows(weekly.demographic_share(clean)) == [(2018, None, 100.0, None), (2020, 52.5, 45.0, 2.5)]
    assert rows(weekly.segment_contribution(clean)) == [("Couples", "Retirees", 105, 95.45), ("unknown", "unknown", 5, 4.55)]
    assert rows(weekly.avg_transaction(clean)) == [(2018, None, None), (2020, 1100.0, 4500.0)]
    assert rows(weekly.impact(clean, pivot=dt.date(2020, 9, 7), weeks=4)) == [(195, 5, -190, -97.44)]


def test_sums_beyond_32_bits(spark):
    big = weekly.clean(spark.createDataFrame([("31/8/20", "ASIA", "Retail", "C3", "New", BIG, 2 * BIG), ("7/9/20", "ASIA", "Retail", "C3", "New", 1, BIG)], RAW))
    assert rows(weekly.region_month_sales(big)) == [("ASIA", 8, 2 * BIG), ("ASIA", 9, BIG)]
    assert rows(weekly.impact(big, pivot=dt.date(2020, 9, 7), weeks=4)) == [(2 * BIG, BIG, -BIG, -50.0)]
