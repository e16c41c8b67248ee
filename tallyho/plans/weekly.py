"""Weekly sales analyses: cleaning of text-dated weekly rows and before/after impact.

Raw input weekly_sales (week_date, region, platform, segment, customer_type, transactions,
sales): one row per week and customer group, the week's date written day-first as text
('d/M/yy', two-digit years in 2000-2099) and the customer segment coded ('C1'..'F4' or the
text 'null').

``clean`` is a single projection (no shuffle). The analyses are small grouped aggregates of
the clean rows; ratios are computed from sums, never averaged per row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import pct, round_half_up, weekday_name

# Age band by the last character of the segment code; demographic by its first character.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"


def _label(code: Column, mapping: dict) -> Column:
    expr = F.lit(UNKNOWN)
    for key, value in sorted(mapping.items(), reverse=True):
        expr = F.when(code == key, F.lit(value)).otherwise(expr)
    return expr


def clean(raw: DataFrame, fractional_avg: bool = False) -> DataFrame:
    """Typed, enriched weekly rows; ``customer_type`` is dropped.

    ``avg_transaction`` is sales divided by transactions, truncated to a whole number as
    published; ``fractional_avg=True`` keeps the fraction, rounded half up to 2 places.
    """
    week = F.try_to_timestamp(F.col("week_date"), F.lit("d/M/yy")).cast("date")
    segment = F.when(F.col("segment") == "null", F.lit(UNKNOWN)).otherwise(F.col("segment"))
    if fractional_avg:
        avg_txn = round_half_up(F.try_divide(F.col("sales").cast("double"),
                                             F.nullif(F.col("transactions"), F.lit(0)).cast("double")), 2)
    else:
        avg_txn = F.when(F.col("transactions") != 0, F.expr("sales div transactions")).cast("double")
    return raw.select(
        week.alias("week_date"),
        F.weekofyear(week).alias("week_number"),
        F.month(week).alias("month_number"),
        F.year(week).alias("calendar_year"),
        "region", "platform",
        segment.alias("segment"),
        _label(F.substring(segment, -1, 1), AGE_BANDS).alias("age_band"),
        _label(F.substring(segment, 1, 1), DEMOGRAPHICS).alias("demographic"),
        "transactions", "sales",
        avg_txn.alias("avg_transaction"))


def weekday_used(weekly: DataFrame) -> DataFrame:
    return weekly.select(weekday_name(F.col("week_date")).alias("day_used")).distinct()


def missing_weeks(weekly: DataFrame) -> DataFrame:
    """Week numbers 1 to 53 with no row in any year."""
    spark = weekly.sparkSession
    present = weekly.select(F.col("week_number").alias("current_week")).distinct()
    allweeks = spark.range(1, 54).select(F.col("id").cast("int").alias("current_week"))
    return allweeks.join(present, "current_week", "left_anti")


def yearly_transactions(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("calendar_year").agg(F.count("transactions").cast("bigint").alias("total_transactions"))


def region_month_sales(weekly: DataFrame, by_year: bool = False) -> DataFrame:
    """Total sales per region and month number, years pooled as published; ``by_year=True``
    keeps the years apart."""
    keys = ["region", "calendar_year", "month_number"] if by_year else ["region", "month_number"]
    return weekly.groupBy(*keys).agg(F.sum("sales").cast("bigint").alias("total_sales"))


def platform_transactions(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("platform").agg(F.sum("transactions").cast("bigint").alias("total_transactions"))


def _share_of(col: str, value: str) -> Column:
    return round_half_up(pct(F.sum(F.when(F.col(col) == value, F.col("sales"))), F.sum("sales")), 2)


def platform_share(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("calendar_year", "month_number").agg(
        _share_of("platform", "Retail").alias("retail_percentage"),
        _share_of("platform", "Shopify").alias("shopify_percentage"))


def demographic_share(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("calendar_year").agg(
        _share_of("demographic", "Couples").alias("couples_percentage"),
        _share_of("demographic", "Families").alias("families_percentage"),
        _share_of("demographic", UNKNOWN).alias("unknown_percentage"))


def segment_contribution(weekly: DataFrame, platform: str = "Retail") -> DataFrame:
    rows = weekly.filter(F.col("platform") == platform)
    total = rows.agg(F.sum("sales")).scalar()
    per = rows.groupBy("demographic", "age_band").agg(F.sum("sales").alias("total_sales"))
    return per.select(
        "demographic", "age_band", F.col("total_sales").cast("bigint"),
        round_half_up(pct(F.col("total_sales"), total), 2).alias("percentage"))


def avg_transaction(weekly: DataFrame, scale: int = 100) -> DataFrame:
    """Per year and platform: ``scale`` * total sales / total transactions, 2 dp. The default
    factor 100 is part of the published measure; ``scale=1`` gives sales per transaction."""
    def per(platform):
        on = F.col("platform") == platform
        ratio_ = F.try_divide(F.lit(float(scale)) * F.sum(F.when(on, F.col("sales"))).cast("double"),
                              F.nullif(F.sum(F.when(on, F.col("transactions"))).cast("double"), F.lit(0.0)))
        return round_half_up(ratio_, 2)

    return weekly.groupBy("calendar_year").agg(per("Retail").alias("avg_retail_txn"),
                                              per("Shopify").alias("avg_shopify_txn"))


def impact(weekly: DataFrame, pivot: date = date(2020, 6, 15), weeks: int = 4, half_open: bool = False) -> DataFrame:
    """Sales in [pivot - weeks, pivot) against [pivot, pivot + weeks] within the pivot's year,
    with the difference and percentage change (2 dp).

    By default the "after" window includes its end date, so it can span one weekly date more
    than the "before" window; ``half_open=True`` ends it before pivot + weeks.
    """
    lo, hi = pivot - timedelta(weeks=weeks), pivot + timedelta(weeks=weeks)
    upper = F.col("week_date") < F.lit(hi) if half_open else F.col("week_date") <= F.lit(hi)
    rows = weekly.filter((F.col("calendar_year") == pivot.year) & (F.col("week_date") >= F.lit(lo)) & upper)
    before = F.sum(F.when(F.col("week_date") < F.lit(pivot), F.col("sales")))
    after = F.sum(F.when(F.col("week_date") >= F.lit(pivot), F.col("sales")))
    agg = rows.agg(before.cast("bigint").alias("before_change_total_sales"),
                   after.cast("bigint").alias("after_change_total_sales"))
    diff = F.col("after_change_total_sales") - F.col("before_change_total_sales")
    return agg.select("before_change_total_sales", "after_change_total_sales", diff.alias("sales_diff"),
                      round_half_up(pct(diff, F.col("before_change_total_sales")), 2).alias("change_percentage"))


IMPACT_DIMENSIONS = ("region", "platform", "age_band", "demographic")


def impact_by_dimension(weekly: DataFrame, pivot: date = date(2020, 6, 15), weeks: int = 12,
                        dimensions: tuple = IMPACT_DIMENSIONS) -> DataFrame:
    """Before/after sales of ``impact`` for every value of every dimension, to find the areas
    hit hardest by the change: one row per (dimension, value) with the two totals, the
    difference and the percentage change (2 dp).

    Each row of the window is tagged once per dimension (a fixed, small fan-out) and all
    dimensions are summed in one grouped aggregate, so the weekly rows are read once.
    """
    lo, hi = pivot - timedelta(weeks=weeks), pivot + timedelta(weeks=weeks)
    rows = weekly.filter((F.col("calendar_year") == pivot.year) & F.col("week_date").between(F.lit(lo), F.lit(hi)))
    tags = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    tagged = rows.select(F.explode(tags).alias("t"), "week_date", "sales").select("t.*", "week_date", "sales")
    agg = tagged.groupBy("dimension", "value").agg(
        F.sum(F.when(F.col("week_date") < F.lit(pivot), F.col("sales"))).cast("bigint").alias("before_sales"),
        F.sum(F.when(F.col("week_date") >= F.lit(pivot), F.col("sales"))).cast("bigint").alias("after_sales"))
    diff = F.col("after_sales") - F.col("before_sales")
    return agg.select("dimension", "value", "before_sales", "after_sales", diff.alias("sales_diff"),
                      round_half_up(pct(diff, F.col("before_sales")), 2).alias("change_percentage"))


def impact_by_year(weekly: DataFrame, pivot: date = date(2020, 6, 15), first_week: int = 21,
                   last_week: int = 28) -> DataFrame:
    """Per year, sales in weeks [first_week, wn) against [wn, last_week], where wn is the week
    number of the rows dated ``pivot``; empty when no row is dated ``pivot``.

    In clean rows the week number is the ISO week of the date, so rows dated ``pivot`` all
    have week ``weekofyear(pivot)``: wn is a constant once such a row exists. Whether one
    exists rides along the per-year aggregate, and a window over the per-year rows (one per
    year) spreads it to every year, so the rows are read in a single pass.
    """
    wn = F.weekofyear(F.lit(pivot))
    is_pivot = (F.col("week_date") == F.lit(pivot)) & (F.col("calendar_year") == pivot.year)
    in_range = F.col("week_number").between(first_week, last_week)
    per = weekly.filter(in_range | is_pivot).groupBy("calendar_year").agg(
        F.sum(F.when(in_range & (F.col("week_number") < wn), F.col("sales"))).cast("bigint").alias("before_sales"),
        F.sum(F.when(in_range & (F.col("week_number") >= wn), F.col("sales"))).cast("bigint").alias("after_sales"),
        F.count_if(in_range).alias("in_range"),
        F.max(is_pivot).alias("pivot_rows"))
    per = (per.withColumn("any_pivot", F.max("pivot_rows").over(Window.partitionBy()))
           .filter((F.col("in_range") > 0) & F.col("any_pivot")))
    diff = F.col("after_sales") - F.col("before_sales")
    return per.select("calendar_year", "before_sales", "after_sales", diff.alias("sales_diff"),
                      pct(diff, F.col("before_sales")).alias("diff_percentage"))


def level_shift(weekly: DataFrame) -> DataFrame:
    """Per region, the week from which its weekly sales moved to another level, with the mean before and after.

    Every week is tried as the start of the later part; the one chosen leaves the least squared distance to the two
    means. That is where the means lie furthest apart, weighed by the weeks on either side, which running sums tell.
    """
    weeks = weekly.filter(F.col("sales").isNotNull()).groupBy("region", "week_date").agg(F.sum("sales").alias("s"))
    of = Window.partitionBy("region")
    past = of.orderBy("week_date").rowsBetween(Window.unboundedPreceding, -1)
    cuts = weeks.select("region", "week_date", F.count("s").over(past).alias("n1"), F.sum("s").over(past).alias("s1"),
                        F.count("s").over(of).alias("n"), F.sum("s").over(of).alias("total")).filter("n1 > 0")
    cuts = cuts.withColumns({"n2": F.col("n") - F.col("n1"), "s2": F.col("total") - F.col("s1")})
    whole = lambda c: F.col(c).cast("decimal(28,0)")
    apart = (whole("s2") * F.col("n1") - whole("s1") * F.col("n2")).cast("double")  # exact but for the last step
    gain = apart * apart / (F.col("n1") * F.col("n2"))
    best = cuts.groupBy("region").agg(F.max(F.struct(gain.alias("gain"), (-F.unix_date("week_date")).alias("day"), "n1", "s1", "n2", "s2")).alias("cut"))
    before, after = F.col("cut.s1") / F.col("cut.n1"), F.col("cut.s2") / F.col("cut.n2")
    return best.select("region", F.date_from_unix_date(-F.col("cut.day")).alias("shift_week"), before.alias("avg_before"), after.alias("avg_after"),
                       pct(after - before, before).alias("change_percentage"))
