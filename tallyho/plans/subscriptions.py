"""Subscription lifecycle analyses.

Input subscriptions (customer_id, plan_id, start_date): one row per plan start, a state
log where a plan holds until the customer's next row. Exact repeated rows are delivery
noise and count once, so every analysis starts from ``distinct_starts``. After that a
customer has at most one row per plan and day, which bounds the rows any per-customer
window has to sort by the calendar span rather than by the size of the feed.

Plans: 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import pct, round_half_up

# Plan names by plan id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
# Price per charge of the paid plans.
PLAN_PRICES = {BASIC: "9.90", PRO: "19.90", ANNUAL: "199.00"}


def plan_name(plan_id) -> F.Column:
    expr = F.lit(None).cast("string")
    for pid, name in sorted(PLAN_NAMES.items(), reverse=True):
        expr = F.when(plan_id == pid, F.lit(name)).otherwise(expr)
    return expr


def distinct_starts(subs: DataFrame) -> DataFrame:
    return subs.select("customer_id", "plan_id", "start_date").dropDuplicates()


def with_next_plan(subs: DataFrame) -> DataFrame:
    """Adds ``next_plan``: the plan of the customer's following row by (start_date, plan_id)."""
    w = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    return subs.withColumn("next_plan", F.lead("plan_id").over(w))


def _all_customers(subs: DataFrame) -> Column:
    """Distinct customers of ``subs`` as a scalar subquery, evaluated once per query."""
    return subs.agg(F.count_distinct("customer_id")).scalar()


def churn_rate(subs: DataFrame) -> DataFrame:
    """All customers, those who ever churned, and the churned share (1 dp)."""
    per = subs.groupBy("customer_id").agg(F.max(F.col("plan_id") == CHURN).alias("churned"))
    agg = per.filter(F.col("customer_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("churned")).alias("churned_customers"))
    return agg.select(F.col("total_customers").cast("bigint"), F.col("churned_customers").cast("bigint"),
                      round_half_up(pct(F.col("churned_customers"), F.col("total_customers")), 1)
                      .alias("churned_percentage"))


def plan_tenure(subs: DataFrame) -> DataFrame:
    """Per paid plan: spells on it, spells still open, and the mean days a spell lasts (2 dp).

    A spell runs from its start to the customer's next plan start (by start date, then plan);
    an open spell runs to the last start date in the data, a scalar computed once. Each
    customer's window holds their distinct plan starts only.
    """
    d = distinct_starts(subs)
    last_day = d.agg(F.max("start_date")).scalar()
    w = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    spells = d.withColumn("next_start", F.lead("start_date").over(w)).filter(F.col("plan_id").isin(BASIC, PRO, ANNUAL))
    days = F.datediff(F.coalesce(F.col("next_start"), last_day), F.col("start_date"))
    per = spells.groupBy("plan_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("spells"),
        F.count_if(F.col("next_start").isNull()).cast("bigint").alias("open_spells"),
        F.avg(days).alias("avg_days"))
    return per.select("plan_id", plan_name(F.col("plan_id")).alias("plan_name"), "spells", "open_spells",
                      round_half_up(F.col("avg_days"), 2).alias("avg_days"))


def customer_count(subs: DataFrame) -> DataFrame:
    """Number of distinct customers with any plan start."""
    return subs.agg(F.count_distinct("customer_id").cast("bigint").alias("total_customers"))


def trials_by_year_month(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar year and month number, years kept apart."""
    trials = distinct_starts(subs).filter(F.col("plan_id") == TRIAL)
    return trials.groupBy(F.month("start_date").alias("month"), F.year("start_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("number_of_trial"))


def monthly_trials(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month."""
    trials = distinct_starts(subs).filter(F.col("plan_id") == TRIAL)
    return trials.groupBy(F.trunc("start_date", "month").alias("start_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trial_customers"))


def starts_after(subs: DataFrame, after: date = date(2020, 1, 1)) -> DataFrame:
    """Plan starts per plan and day strictly after ``after``; unknown plans left out."""
    rows = distinct_starts(subs).filter((F.col("start_date") > F.lit(after)) & F.col("plan_id").isin(*PLAN_NAMES))
    return rows.groupBy(plan_name(F.col("plan_id")).alias("plan_name"), "start_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))


def trial_churn(subs: DataFrame) -> DataFrame:
    """Trials followed directly by churn, with their share of all customers; no row if none."""
    d = distinct_starts(subs)
    moves = with_next_plan(d).filter((F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN))
    n = moves.agg(F.count(F.lit(1)).alias("number_churn"))
    return n.filter(F.col("number_churn") > 0).select(
        F.lit(PLAN_NAMES[CHURN]).alias("plan_name"), F.col("number_churn").cast("bigint"),
        pct(F.col("number_churn"), _all_customers(d)).alias("perc_straight_churn"))


def post_trial_plans(subs: DataFrame) -> DataFrame:
    """Distribution of the plan taken right after a trial."""
    d = distinct_starts(subs)
    moves = with_next_plan(d).filter((F.col("plan_id") == TRIAL) & F.col("next_plan").isNotNull())
    per = moves.groupBy(plan_name(F.col("next_plan")).alias("plan_name")).agg(F.count(F.lit(1)).alias("num_plan"))
    return per.select(
        "plan_name", F.col("num_plan").cast("bigint"), pct(F.col("num_plan"), _all_customers(d)).alias("perc_next_plan"))


def plan_snapshot(subs: DataFrame, as_of: date = date(2020, 12, 31)) -> DataFrame:
    """Customers by the plan they were on at ``as_of`` (last start on or before it).

    The latest start per customer is a max over (start_date, plan_id) structs: an aggregate
    with a map-side combine, not a window over each customer's history.
    """
    d = distinct_starts(subs)
    current = (d.filter(F.col("start_date") <= F.lit(as_of)).groupBy("customer_id")
               .agg(F.max(F.struct("start_date", "plan_id")).alias("last")))
    per = current.groupBy(F.col("last.plan_id").alias("plan_id")).agg(F.count(F.lit(1)).alias("customer_count"))
    return per.select(
        "plan_id", plan_name(F.col("plan_id")).alias("plan_name"), F.col("customer_count").cast("bigint"),
        pct(F.col("customer_count"), _all_customers(d)).alias("percentage_customer"))


def annual_upgrades(subs: DataFrame, as_of: date = date(2020, 12, 31)) -> DataFrame:
    """Annual plan starts on or before ``as_of``; no row if there are none."""
    rows = distinct_starts(subs).filter((F.col("plan_id") == ANNUAL) & (F.col("start_date") <= F.lit(as_of)))
    n = rows.agg(F.count(F.lit(1)).alias("n"))
    return n.filter(F.col("n") > 0).select(F.lit(PLAN_NAMES[ANNUAL]).alias("plan_name"),
                                           F.col("n").cast("bigint").alias("number_annual_plan"))


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Mean absolute days between every (annual start, trial start) pair of a customer.

    Pairs are never materialised: within a customer, rows are ordered by day and running
    counts and sums of trial days give, for each annual start a,
    sum |a - t| = a * n_le - s_le + (s_all - s_le) - a * (n_all - n_le).
    """
    d = distinct_starts(subs).filter(F.col("plan_id").isin(TRIAL, ANNUAL))
    d = d.withColumn("day", F.unix_date("start_date").cast("bigint")).withColumn(
        "is_trial", (F.col("plan_id") == TRIAL).cast("bigint"))
    upto = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("customer_id")
    d = (d.withColumn("n_le", F.sum("is_trial").over(upto))
         .withColumn("s_le", F.sum(F.col("is_trial") * F.col("day")).over(upto))
         .withColumn("n_all", F.sum("is_trial").over(whole))
         .withColumn("s_all", F.sum(F.col("is_trial") * F.col("day")).over(whole)))
    a = d.filter(F.col("plan_id") == ANNUAL)
    gap_sum = (F.col("day") * F.col("n_le") - F.col("s_le") + (F.col("s_all") - F.col("s_le"))
               - F.col("day") * (F.col("n_all") - F.col("n_le")))
    agg = a.agg(F.sum(gap_sum).alias("gaps"), F.sum("n_all").alias("pairs"))
    return agg.select(F.try_divide(F.col("gaps").cast("double"),
                                   F.nullif(F.col("pairs"), F.lit(0)).cast("double")).alias("average_day"))


def days_histogram(subs: DataFrame, width: int = 30, align_labels: bool = False) -> DataFrame:
    """Trial-to-annual gaps counted in ``width``-day buckets labelled '{w*g+1}-{w*(g+1)} days'.

    As published the bucket is floor(gap / width), so a gap of exactly 30 days is labelled
    '31-60 days'; ``align_labels=True`` buckets on gap - 1 (same-day gaps in the first
    bucket), so every gap lies inside its label.

    Every (annual, trial) pair of a customer is a gap, but pairs are never emitted as rows:
    each customer's distinct trial days are gathered into one sorted array (after
    de-duplication at most one per calendar day, so bounded by the data's span, not its
    volume), and each annual start counts the trials of every bucket with array filters.
    An annual start yields at most one row per bucket its gaps fall in.
    """
    d = distinct_starts(subs)
    trials = (d.filter(F.col("plan_id") == TRIAL)
              .groupBy("customer_id").agg(F.array_sort(F.collect_set(F.unix_date("start_date"))).alias("t")))
    annual = d.filter(F.col("plan_id") == ANNUAL).select("customer_id", F.unix_date("start_date").alias("a"))
    a = F.col("a")

    def bucket(gap):
        return F.floor((F.greatest(gap - 1, F.lit(0)) if align_labels else gap) / width).cast("int")

    far = F.greatest(F.abs(a - F.element_at("t", 1)), F.abs(a - F.element_at("t", -1)))
    counts = F.transform(
        F.sequence(F.lit(0), bucket(far)),
        lambda g: F.struct(g.alias("g"), F.size(F.filter("t", lambda t: bucket(F.abs(a - t)) == g)).alias("n")))
    per_annual = annual.join(trials, "customer_id").select(F.explode(counts).alias("c")).filter(F.col("c.n") > 0)
    per = per_annual.groupBy(F.col("c.g").cast("bigint").alias("group_day")).agg(
        F.sum("c.n").cast("bigint").alias("number_days"))
    label = F.concat((F.col("group_day") * width + 1).cast("string"), F.lit("-"),
                     ((F.col("group_day") + 1) * width).cast("string"), F.lit(" days"))
    return per.select("group_day", label.alias("days"), "number_days")


def downgrades(subs: DataFrame, as_of: date = date(2020, 12, 31), from_plan: int = PRO,
               to_plan: int = BASIC) -> DataFrame:
    """Direct moves from ``from_plan`` to ``to_plan`` with both rows on or before ``as_of``."""
    d = distinct_starts(subs).filter(F.col("start_date") <= F.lit(as_of))
    moves = with_next_plan(d)
    return moves.agg(F.count_if((F.col("plan_id") == from_plan) & (F.col("next_plan") == to_plan))
                     .cast("bigint").alias("num_downgrade"))


def payments(subs: DataFrame) -> DataFrame:
    """Every charge due: on the start of a paid plan and each month (annual plan: each year) after it while the plan runs.

    A plan runs to the day before the customer's next start, the last one to the latest start in the table.
    """
    own = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    runs = distinct_starts(subs).withColumn("until", F.coalesce(F.date_sub(F.lead("start_date").over(own), 1), subs.agg(F.max("start_date")).scalar()))
    step = F.when(F.col("plan_id") == ANNUAL, 12).otherwise(1)
    runs = runs.filter(F.col("plan_id").isin(*PLAN_PRICES) & (F.col("until") >= F.col("start_date"))).withColumn("step", step)
    count = F.ceil(F.months_between("until", "start_date") / F.col("step")).cast("int")
    due = runs.select("customer_id", "plan_id", "until", F.explode(F.transform(F.sequence(F.lit(0), count), lambda k: F.add_months("start_date", k * F.col("step")))).alias("payment_date"))
    amount = F.lit(None).cast("decimal(10,2)")
    for plan, price in PLAN_PRICES.items():
        amount = F.when(F.col("plan_id") == plan, F.lit(price).cast("decimal(10,2)")).otherwise(amount)
    return due.filter(F.col("payment_date") <= F.col("until")).select(
        "customer_id", "payment_date", "plan_id", plan_name(F.col("plan_id")).alias("plan_name"), amount.alias("amount"),
        F.row_number().over(Window.partitionBy("customer_id").orderBy("payment_date")).cast("bigint").alias("payment_order"))


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Per sign-up month and later month: the cohort's customers, and those on a paid plan at the month's end."""
    own = Window.partitionBy("customer_id")
    starts = distinct_starts(subs).withColumns({
        "cohort_month": F.trunc(F.min("start_date").over(own), "month"), "next": F.lead("start_date").over(own.orderBy("start_date", "plan_id"))})
    last = F.trunc(subs.agg(F.max("start_date")).scalar(), "month")
    months = lambda first, until: F.filter(F.sequence(first, F.greatest(first, until), F.expr("interval 1 month")), lambda m: m <= until)
    # A plan holds the month ends from its start to the last one before the next start.
    held = F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.col("last"))
    paying = starts.filter(F.col("plan_id").isin(*PLAN_PRICES)).withColumn("last", last).select(
        "cohort_month", F.explode(months(F.trunc("start_date", "month"), held)).alias("month")).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("paying"))
    cohorts = starts.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("customers")).withColumn("last", last)
    grid = cohorts.select("cohort_month", "customers", F.explode(months(F.col("cohort_month"), F.col("last"))).alias("month"))
    n = F.coalesce("paying", F.lit(0))
    return grid.join(paying, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), F.col("customers").cast("bigint").alias("cohort_customers"),
        n.cast("bigint").alias("paying_customers"), pct(n, F.col("customers")).alias("retention_percentage"))


def survival(subs: DataFrame) -> DataFrame:
    """Share of customers still subscribed after any number of days (the product-limit estimate).

    A customer's time runs from their first start to their first churn or, if they never churned, to the last
    start date in the data: until then they count as at risk and after it they count for nothing, instead of as
    loyal or lost. Customers are reduced to one row per number of days before anything is ordered.
    """
    d = distinct_starts(subs)
    last_day = d.agg(F.max("start_date")).scalar()
    per = d.groupBy("customer_id").agg(F.min("start_date").alias("first"),
                                       F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).alias("churn"))
    ended = per.groupBy(F.datediff(F.coalesce("churn", last_day), "first").alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("churn").alias("churned"))
    still = Window.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    risk = ended.select("days", F.sum("customers").over(still).alias("at_risk"), "churned").filter("churned > 0")
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return risk.select("days", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far).alias("survival"))


def revenue_bridge(subs: DataFrame) -> DataFrame:
    """Per month, how the yearly revenue of all running plans moved from one month's end to the next.

    A customer who pays again after paying nothing is ``regained`` if they ever paid at a month's end, else
    ``gained``. Only months in which a customer's plan changed make rows, and months without any change are
    filled in at the end.
    """
    yearly = F.lit(0).cast("decimal(38,2)")
    for plan, price in PLAN_PRICES.items():
        charges = 1 if plan == ANNUAL else 12
        yearly = F.when(F.col("plan_id") == plan, F.lit(price).cast("decimal(10,2)") * charges).otherwise(yearly)
    month = F.trunc("start_date", "month")
    ends = distinct_starts(subs).groupBy("customer_id", month.alias("month")).agg(
        F.max_by("plan_id", F.struct("start_date", "plan_id")).alias("plan_id")).withColumn("now", yearly.cast("decimal(38,2)"))
    before = Window.partitionBy("customer_id").orderBy("month")
    ends = ends.withColumns({"was": F.coalesce(F.lag("now").over(before), F.lit(0)),
                             "most": F.max("now").over(before.rowsBetween(Window.unboundedPreceding, -1))})
    now, was, ever = F.col("now"), F.col("was"), F.coalesce(F.col("most") > 0, F.lit(False))
    kinds = {"gained": (was == 0) & (now > 0) & ~ever, "regained": (was == 0) & (now > 0) & ever,
             "expansion": (was > 0) & (now > was), "contraction": (now > 0) & (now < was), "lost": (was > 0) & (now == 0)}
    moved = ends.groupBy("month").agg(*(F.sum(F.when(test, F.abs(now - was))).alias(name) for name, test in kinds.items()))
    span = subs.agg(F.min(month).alias("a"), F.max(month).alias("b")).filter("a IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")
    rows = months.join(moved, "month", "left").select("month", *(amount(c).alias(c) for c in kinds))
    change = F.expr("gained + regained + expansion - contraction - lost")
    closing = F.sum(change).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("month", (closing - change).cast("decimal(38,2)").alias("opening"), *kinds, closing.cast("decimal(38,2)").alias("closing"))


# ---------------------------------------------------------------- jobs over a table folder

def _subs(spark, root):
    from tallyho.sources import read_table
    return read_table(spark, root, "subscriptions")


def subscriptions_plan_tenure(spark, root):
    return plan_tenure(_subs(spark, root))


def subscriptions_customer_count(spark, root):
    return customer_count(_subs(spark, root))


def subscriptions_trials_by_year_month(spark, root):
    return trials_by_year_month(_subs(spark, root))


def subscriptions_churn_rate(spark, root):
    return churn_rate(_subs(spark, root))


def subscriptions_monthly_trials(spark, root):
    return monthly_trials(_subs(spark, root))


def subscriptions_starts_after(spark, root):
    return starts_after(_subs(spark, root))


def subscriptions_trial_churn(spark, root):
    return trial_churn(_subs(spark, root))


def subscriptions_post_trial_plans(spark, root):
    return post_trial_plans(_subs(spark, root))


def subscriptions_plan_snapshot(spark, root):
    return plan_snapshot(_subs(spark, root))


def subscriptions_annual_upgrades(spark, root):
    return annual_upgrades(_subs(spark, root))


def subscriptions_days_to_annual(spark, root):
    return days_to_annual(_subs(spark, root))


def subscriptions_days_histogram(spark, root):
    return days_histogram(_subs(spark, root))


def subscriptions_downgrades(spark, root):
    return downgrades(_subs(spark, root))


def subscriptions_payments(spark, root):
    """Builds the payment ledger and stores it as the current payments table."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(payments(_subs(spark, root)), f"{shared_dir(spark)}/tables", "subscriptions_payments")


def subscriptions_cohort_retention(spark, root):
    return cohort_retention(_subs(spark, root))


def subscriptions_survival(spark, root):
    return survival(_subs(spark, root))


def subscriptions_revenue_bridge(spark, root):
    """Builds the monthly revenue bridge and stores it as the current table, in place of an earlier one."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(revenue_bridge(_subs(spark, root)), f"{shared_dir(spark)}/tables", "subscriptions_revenue_bridge")


# ------------------------------------ the same results as SQL (DuckDB dialect), for the tests

_DISTINCT = "WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)"
_NAME = """CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
  WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END"""
_NEXT = _DISTINCT + """, n AS (SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan FROM s),
t AS (SELECT COUNT(DISTINCT customer_id) AS all_customers FROM s)"""

SUBSCRIPTIONS_CHURN_RATE_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS BIGINT) AS churned_customers,
       ROUND(CAST(100.0::DOUBLE * COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) / COUNT(DISTINCT customer_id)
             AS DECIMAL(38,12)), 1)::DOUBLE AS churned_percentage
FROM subscriptions"""

SUBSCRIPTIONS_PLAN_TENURE_SQL = _DISTINCT + """,
n AS (SELECT *, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_start FROM s),
l AS (SELECT MAX(start_date) AS last_day FROM s)
SELECT plan_id, """ + _NAME + """ AS plan_name, CAST(COUNT(*) AS BIGINT) AS spells,
       CAST(COUNT(*) FILTER (WHERE next_start IS NULL) AS BIGINT) AS open_spells,
       ROUND(CAST(AVG(datediff('day', start_date, COALESCE(next_start, l.last_day))) AS DECIMAL(38,12)), 2)::DOUBLE
         AS avg_days
FROM n, l WHERE plan_id IN (1, 2, 3) GROUP BY plan_id"""

SUBSCRIPTIONS_CUSTOMER_COUNT_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers FROM subscriptions"""

SUBSCRIPTIONS_TRIALS_BY_YEAR_MONTH_SQL = _DISTINCT + """
SELECT CAST(month(start_date) AS INTEGER) AS month, CAST(year(start_date) AS INTEGER) AS year,
       CAST(COUNT(*) AS BIGINT) AS number_of_trial
FROM s WHERE plan_id = 0 GROUP BY 1, 2"""

SUBSCRIPTIONS_MONTHLY_TRIALS_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, CAST(COUNT(*) AS BIGINT) AS trial_customers
FROM s WHERE plan_id = 0 GROUP BY 1"""

SUBSCRIPTIONS_STARTS_AFTER_SQL = _DISTINCT + f"""
SELECT {_NAME} AS plan_name, start_date, CAST(COUNT(*) AS BIGINT) AS count
FROM s WHERE start_date > DATE '2020-01-01' AND plan_id BETWEEN 0 AND 4 GROUP BY 1, 2"""

SUBSCRIPTIONS_TRIAL_CHURN_SQL = _NEXT + """
SELECT 'churn' AS plan_name, CAST(COUNT(*) AS BIGINT) AS number_churn,
       100.0::DOUBLE * COUNT(*) / MAX(t.all_customers) AS perc_straight_churn
FROM n CROSS JOIN t WHERE plan_id = 0 AND next_plan = 4 HAVING COUNT(*) > 0"""

SUBSCRIPTIONS_POST_TRIAL_PLANS_SQL = _NEXT + f"""
SELECT {_NAME.replace('plan_id', 'next_plan')} AS plan_name, CAST(COUNT(*) AS BIGINT) AS num_plan,
       100.0::DOUBLE * COUNT(*) / MAX(t.all_customers) AS perc_next_plan
FROM n CROSS JOIN t WHERE plan_id = 0 AND next_plan IS NOT NULL GROUP BY 1"""

SUBSCRIPTIONS_PLAN_SNAPSHOT_SQL = _DISTINCT + f""",
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
      FROM s WHERE start_date <= DATE '2020-12-31'),
t AS (SELECT COUNT(DISTINCT customer_id) AS all_customers FROM s)
SELECT plan_id, {_NAME} AS plan_name, CAST(COUNT(*) AS BIGINT) AS customer_count,
       100.0::DOUBLE * COUNT(*) / MAX(t.all_customers) AS percentage_customer
FROM l CROSS JOIN t WHERE rn = 1 GROUP BY plan_id"""

SUBSCRIPTIONS_ANNUAL_UPGRADES_SQL = _DISTINCT + """
SELECT 'pro annual' AS plan_name, CAST(COUNT(*) AS BIGINT) AS number_annual_plan
FROM s WHERE plan_id = 3 AND start_date <= DATE '2020-12-31' HAVING COUNT(*) > 0"""

_PAIRS = _DISTINCT + """, p AS (SELECT abs(a.start_date - t.start_date) AS gap
  FROM s a JOIN s t ON a.customer_id = t.customer_id AND a.plan_id = 3 AND t.plan_id = 0)"""

SUBSCRIPTIONS_DAYS_TO_ANNUAL_SQL = _PAIRS + """
SELECT AVG(gap)::DOUBLE AS average_day FROM p"""

SUBSCRIPTIONS_DAYS_HISTOGRAM_SQL = _PAIRS + """
SELECT CAST(gap // 30 AS BIGINT) AS group_day,
       CAST((gap // 30) * 30 + 1 AS VARCHAR) || '-' || CAST((gap // 30 + 1) * 30 AS VARCHAR) || ' days' AS days,
       CAST(COUNT(*) AS BIGINT) AS number_days
FROM p GROUP BY 1, 2"""

SUBSCRIPTIONS_DOWNGRADES_SQL = _DISTINCT + """,
n AS (SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan
      FROM s WHERE start_date <= DATE '2020-12-31')
SELECT CAST(COUNT(*) FILTER (WHERE plan_id = 2 AND next_plan = 1) AS BIGINT) AS num_downgrade FROM n"""

SUBSCRIPTIONS_PAYMENTS_SQL = """WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
r AS (SELECT *, COALESCE(LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) - 1, (SELECT MAX(start_date) FROM s)) AS until FROM s),
k AS (SELECT unnest(range(0, 600)) AS k),
p AS (SELECT customer_id, plan_id, CAST(start_date + to_months(CAST(k * CASE WHEN plan_id = 3 THEN 12 ELSE 1 END AS INTEGER)) AS DATE) AS payment_date, until
      FROM r CROSS JOIN k WHERE plan_id IN (1, 2, 3))
SELECT customer_id, payment_date, plan_id, CASE plan_id WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' ELSE 'pro annual' END AS plan_name,
       CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199.00 END AS DECIMAL(10,2)) AS amount,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY payment_date) AS BIGINT) AS payment_order
FROM p WHERE payment_date <= until"""
SUBSCRIPTIONS_COHORT_RETENTION_SQL = """WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
c AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month FROM s GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series((SELECT MIN(cohort_month) FROM c)::TIMESTAMP, (SELECT MAX(start_date) FROM s)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month),
g AS (SELECT c.customer_id, c.cohort_month, m.month, (SELECT arg_max(plan_id, (start_date, plan_id)) FROM s WHERE s.customer_id = c.customer_id AND s.start_date <= last_day(m.month)) AS plan_id
      FROM c JOIN m ON m.month >= c.cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, CAST(COUNT(*) AS BIGINT) AS cohort_customers,
       CAST(COUNT(*) FILTER (plan_id IN (1, 2, 3)) AS BIGINT) AS paying_customers,
       100.0::DOUBLE * COUNT(*) FILTER (plan_id IN (1, 2, 3)) / COUNT(*) AS retention_percentage FROM g GROUP BY cohort_month, month"""

SUBSCRIPTIONS_SURVIVAL_SQL = _DISTINCT + """,
c AS (SELECT customer_id, MIN(start_date) AS first, MIN(start_date) FILTER (plan_id = 4) AS churn FROM s GROUP BY 1),
t AS (SELECT CAST(COALESCE(churn, (SELECT MAX(start_date) FROM s)) - first AS INTEGER) AS days, churn IS NOT NULL AS gone FROM c),
r AS (SELECT days, (SELECT COUNT(*) FROM t u WHERE u.days >= t.days) AS at_risk, COUNT(*) FILTER (gone) AS churned FROM t GROUP BY days HAVING COUNT(*) FILTER (gone) > 0)
SELECT days, at_risk, churned, PRODUCT(1 - churned / at_risk::DOUBLE) OVER (ORDER BY days) AS survival FROM r"""

SUBSCRIPTIONS_REVENUE_BRIDGE_SQL = _DISTINCT + """,
m AS (SELECT CAST(UNNEST(generate_series((SELECT date_trunc('month', MIN(start_date)) FROM s) - INTERVAL 1 MONTH, (SELECT MAX(start_date) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month),
e AS (SELECT c.customer_id, m.month, COALESCE((SELECT CASE arg_max(plan_id, (start_date, plan_id)) WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END
      FROM s WHERE s.customer_id = c.customer_id AND s.start_date < m.month + INTERVAL 1 MONTH), 0) AS now FROM (SELECT DISTINCT customer_id FROM s) c, m),
w AS (SELECT *, LAG(now) OVER v AS was, COALESCE(MAX(now) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS ever
      FROM e WINDOW v AS (PARTITION BY customer_id ORDER BY month))
SELECT month, CAST(SUM(was) AS DECIMAL(38,2)) AS opening, CAST(SUM(CASE WHEN was = 0 AND now > 0 AND NOT ever THEN now ELSE 0 END) AS DECIMAL(38,2)) AS gained,
  CAST(SUM(CASE WHEN was = 0 AND now > 0 AND ever THEN now ELSE 0 END) AS DECIMAL(38,2)) AS regained, CAST(SUM(CASE WHEN was > 0 AND now > was THEN now - was ELSE 0 END) AS DECIMAL(38,2)) AS expansion,
  CAST(SUM(CASE WHEN now > 0 AND now < was THEN was - now ELSE 0 END) AS DECIMAL(38,2)) AS contraction, CAST(SUM(CASE WHEN was > 0 AND now = 0 THEN was ELSE 0 END) AS DECIMAL(38,2)) AS lost,
  CAST(SUM(now) AS DECIMAL(38,2)) AS closing FROM w WHERE was IS NOT NULL GROUP BY month"""
