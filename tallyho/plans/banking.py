"""Bank ledger and network-node allocation analyses.

Inputs:
  nodes customer_nodes (customer_id, region_id, node_id, start_date, end_date): one row per
        spell of a customer on a node; the open spell ends on 9999-12-31
  txns  customer_transactions (customer_id, txn_date, txn_type, txn_amount): an unsigned
        ledger whose sign follows the type; every row counts, repeats included

Balances are built from one row per customer and month (a partial/final aggregate), so the
per-customer running-sum windows sort at most twelve rows per customer and year, however
many transactions a customer has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import month_name, pct

# Region names by region id.
REGION_NAMES = {1: "Australia", 2: "America", 3: "Africa", 4: "Asia", 5: "Europe"}
OPEN_END = date(9999, 12, 31)


def regions(spark) -> DataFrame:
    return spark.createDataFrame(sorted(REGION_NAMES.items()), "region_id int, region_name string")


def _named(nodes: DataFrame) -> DataFrame:
    return nodes.join(F.broadcast(regions(nodes.sparkSession)), "region_id")


def node_count(nodes: DataFrame) -> DataFrame:
    return nodes.agg(F.count_distinct("node_id").cast("bigint").alias("unique_nodes"))


def nodes_by_region(nodes: DataFrame) -> DataFrame:
    """Spells per region (spell rows, open and closed, exact repeats once)."""
    return (_named(nodes.dropDuplicates()).groupBy("region_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("nodes")))


def customers_by_region(nodes: DataFrame) -> DataFrame:
    return (_named(nodes).groupBy("region_name")
            .agg(F.count_distinct("customer_id").cast("bigint").alias("customers")))


def merge_node_runs(nodes: DataFrame) -> DataFrame:
    """Consecutive spells of a customer on the same node merged into one spell.

    A spell starts a new run when the customer's previous spell (by start date) was on
    another node; the run spans its first start to its last end. The window holds one
    customer's spells, at most one per day of their history.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date")
    new_run = F.coalesce(F.lag("node_id").over(w) != F.col("node_id"), F.lit(True)).cast("int")
    runs = (nodes.dropDuplicates().withColumn("new_run", new_run)
            .withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy("customer_id", "run").agg(
        F.first("region_id").alias("region_id"), F.first("node_id").alias("node_id"),
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")).drop("run")


def node_load(nodes: DataFrame) -> DataFrame:
    """Customers allocated to each node at every month end of the observed history, up to the
    month of the latest spell start.

    Each spell expands into the month ends it covers (at most one per month of the history,
    so bounded by the calendar, not the data) and the allocations are counted by an
    equi-grouped aggregate; no range join pairs spells with months.
    """
    spells = nodes.dropDuplicates()
    spells = spells.withColumn("__last", spells.agg(F.last_day(F.max("start_date"))).scalar())
    last = F.col("__last")
    first_month = F.trunc("start_date", "month")
    last_month = F.trunc(F.least(F.col("end_date"), last), "month")
    month_ends = F.transform(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m))
    covered = (spells.filter(first_month <= last_month)
               .select("customer_id", "region_id", "node_id", "start_date", "end_date",
                       F.explode(month_ends).alias("month_end"))
               .filter(F.col("month_end").between(F.col("start_date"), F.col("end_date")) & (F.col("month_end") <= last)))
    per = covered.groupBy("month_end", "region_id", "node_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"))
    return _named(per).select("month_end", "region_id", "region_name", "node_id", "customers")


def _closed_lengths(nodes: DataFrame, merge_same_node: bool = False) -> DataFrame:
    spells = merge_node_runs(nodes) if merge_same_node else nodes.dropDuplicates()
    closed = spells.filter(F.col("end_date") != F.lit(OPEN_END))
    return closed.withColumn("length", F.abs(F.datediff("end_date", "start_date")))


def reallocation_days(nodes: DataFrame, merge_same_node: bool = False) -> DataFrame:
    """Mean length in days of closed spells. By default consecutive spells on one node count
    separately, as published; ``merge_same_node=True`` merges them first."""
    return _closed_lengths(nodes, merge_same_node).agg(F.avg("length").alias("avg_number_of_day"))


def reallocation_percentiles(nodes: DataFrame, merge_same_node: bool = False) -> DataFrame:
    """Interpolated median, 80th and 95th percentile of closed spell length per region.

    Spells are counted per (region, length) first; ``percentile`` then takes the counts as
    frequencies, so each region's state is one entry per distinct length.
    """
    per = (_named(_closed_lengths(nodes, merge_same_node)).groupBy("region_id", "region_name", "length")
           .agg(F.count(F.lit(1)).alias("freq")))
    q = per.groupBy("region_id", "region_name").agg(
        F.percentile(F.col("length"), F.array(F.lit(0.5), F.lit(0.8), F.lit(0.95)), F.col("freq")).alias("q"))
    return q.select("region_id", "region_name", F.col("q")[0].alias("median"),
                    F.col("q")[1].alias("percentile_80"), F.col("q")[2].alias("percentile_95"))


def txn_summary(txns: DataFrame) -> DataFrame:
    return txns.groupBy("txn_type").agg(F.count(F.lit(1)).cast("bigint").alias("unique_count"),
                                        F.sum("txn_amount").cast("bigint").alias("total_amount"))


def deposit_averages(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposited total over customers with a deposit."""
    per = (txns.filter(F.col("txn_type") == "deposit").groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("total")))
    return per.agg(F.lit("deposit").alias("txn_type"), F.avg("n").alias("avg_deposit_count"),
                   F.avg("total").alias("avg_deposit_amount"))


def active_customers(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Per month number (years pooled, as published): customers with more than one deposit and
    at least one purchase or withdrawal in the month. ``by_year=True`` keeps the years apart
    and adds a ``year`` column."""
    years = [F.year("txn_date").alias("year")] if by_year else []
    per = txns.groupBy("customer_id", *years, F.month("txn_date").alias("month_id")).agg(
        F.count_if(F.col("txn_type") == "deposit").alias("deposits"),
        F.count_if(F.col("txn_type").isin("purchase", "withdrawal")).alias("spends"))
    active = per.filter((F.col("deposits") > 1) & (F.col("spends") >= 1))
    keys = ["year", "month_id"] if by_year else ["month_id"]
    out = active.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("active_customer_count"))
    return out.select(*keys, month_name(F.make_date(F.lit(2000), F.col("month_id"), F.lit(1))).alias("month_name"),
                      "active_customer_count")


def monthly_net(txns: DataFrame, signed: F.Column) -> DataFrame:
    """One row per customer and calendar month with transactions: the month's net flow."""
    return txns.groupBy("customer_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.coalesce(F.sum(signed), F.lit(0)).cast("bigint").alias("net"))


def deposit_positive() -> F.Column:
    """+amount for deposits, -amount for any other or missing type."""
    return F.when(F.col("txn_type") == "deposit", F.col("txn_amount")).otherwise(-F.col("txn_amount"))


def spend_negative() -> F.Column:
    """-amount for purchases and withdrawals, +amount for any other or missing type."""
    return F.when(F.col("txn_type").isin("purchase", "withdrawal"), -F.col("txn_amount")).otherwise(F.col("txn_amount"))


def running_balance(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("net").over(w))


def carry_over_months(bal: DataFrame) -> DataFrame:
    """Running balances on a month spine: one row per customer for every month from their first
    month with transactions through the last month of the data, inactive months carrying the
    previous balance. The spine per customer is bounded by the data's span in months."""
    start = F.make_date("year", "month", F.lit(1))
    dated = bal.withColumn("month_start", start)
    last = dated.agg(F.max("month_start")).scalar()
    spine = dated.groupBy("customer_id").agg(F.min("month_start").alias("first")).select(
        "customer_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    w = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(dated.select("customer_id", "month_start", "balance"), ["customer_id", "month_start"], "left")
    return filled.select("customer_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                         F.last("balance", ignorenulls=True).over(w).alias("balance"))


def closing_balance(txns: DataFrame, carry_over: bool = False) -> DataFrame:
    """Each customer's closing balance at the end of every month in which they transacted; with
    ``carry_over=True`` also of every later month of the data, the balance carried over."""
    bal = running_balance(monthly_net(txns, deposit_positive()))
    if carry_over:
        bal = carry_over_months(bal)
    return bal.select("customer_id", F.col("year").cast("int"), F.col("month").cast("int"),
                      month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
                      F.col("balance").cast("bigint").alias("closing_balance"))


def balance_growth(txns: DataFrame, threshold: float = 5.0, absolute_base: bool = False) -> DataFrame:
    """Share of customers whose month-end balance ever grew by more than ``threshold`` percent
    over the previous month with transactions (zero previous balances skipped).

    By default the change is divided by the signed previous balance, so a deepening overdraft
    counts as growth; ``absolute_base=True`` divides by its absolute value instead.
    """
    bal = running_balance(monthly_net(txns, spend_negative()))
    w = Window.partitionBy("customer_id").orderBy("year", "month")
    bal = bal.withColumn("prev", F.lag("balance").over(w))
    growth = pct(F.col("balance") - F.col("prev"), F.abs(F.col("prev")) if absolute_base else F.col("prev"))
    per = bal.groupBy("customer_id").agg(F.max(F.coalesce(growth > F.lit(threshold), F.lit(False))).alias("grew"))
    agg = per.agg(F.count_if(F.col("grew")).alias("grew"), F.count("customer_id").alias("all"))
    return agg.select(pct(F.col("grew"), F.col("all")).alias("pct_customers"))


def node_activity(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node and month: transactions, distinct customers and net amount, by where each customer was that day.

    A transaction belongs to the customer's latest spell that had begun, if it has not ended; else to no
    node (NULL region and node). Transactions are first reduced to one row per customer and day, so ordering
    a customer's days and spells together stays small however many transactions they make.
    """
    days = txns.groupBy("customer_id", F.col("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(deposit_positive()), F.lit(0)).alias("net"))
    spell = F.struct("region_id", "node_id", "end_date").alias("spell")
    spells = nodes.dropDuplicates().select("customer_id", F.col("start_date").alias("day"), spell)
    both = days.unionByName(spells, allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("day", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("at", F.last("spell", ignorenulls=True).over(so_far)).filter(F.col("n").isNotNull())
    at = F.when(F.col("at.end_date") >= F.col("day"), F.col("at"))
    return placed.groupBy(at["region_id"].alias("region_id"), at["node_id"].alias("node_id"), F.trunc("day", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("transactions"), F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("net").cast("bigint").alias("net_amount"))


def node_peak(nodes: DataFrame) -> DataFrame:
    """The most customers that each node (a region_id and node_id) served on one day, and the first such day.

    A customer's overlapping spells on a node become one, so they count once a day. Every spell then adds one
    customer on its first day and takes one away after its last: what is ordered per node is at most one row a day.
    """
    spells = nodes.filter("end_date >= start_date").select(
        "region_id", "node_id", "customer_id", F.unix_date("start_date").alias("first"), F.unix_date("end_date").alias("last"))
    own = Window.partitionBy("region_id", "node_id", "customer_id").orderBy("first", "last")
    reach = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spells = spells.withColumn("reach", F.coalesce(reach, F.col("first") - 1)).filter(F.col("last") > F.col("reach"))
    change = F.array(F.struct(F.greatest("first", F.col("reach") + 1).alias("day"), F.lit(1).alias("by")), F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("by")))
    changes = spells.select("region_id", "node_id", F.inline(change)).groupBy("region_id", "node_id", "day").agg(F.sum("by").alias("by"))
    so_far = Window.partitionBy("region_id", "node_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    peak = changes.withColumn("customers", F.sum("by").over(so_far)).groupBy("region_id", "node_id").agg(
        F.max(F.struct("customers", (-F.col("day")).alias("day"))).alias("peak"))
    return peak.select("region_id", "node_id", F.col("peak.customers").alias("peak_customers"), F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"))


def statements(txns: DataFrame) -> DataFrame:
    """Every customer's monthly statement, from their first month with transactions to the last month of the data.

    Transactions are reduced to one row per customer and day. Each such day's balance holds until the next one
    or the month's end, so days without transactions are weighed but never written out.
    """
    deposit, amount = F.coalesce(F.col("txn_type") == "deposit", F.lit(False)), F.coalesce("txn_amount", F.lit(0)).cast("bigint")
    month_of = lambda c: F.trunc(c, "month").alias("month")
    days = txns.groupBy("customer_id", "txn_date").agg(F.sum(F.when(deposit, amount).otherwise(0)).alias("money_in"),
                                                       F.sum(F.when(deposit, 0).otherwise(amount)).alias("money_out"))
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    balance = F.sum(F.col("money_in") - F.col("money_out")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    until = F.least(F.lead("txn_date").over(by_day), F.date_add(F.last_day("txn_date"), 1))
    days = days.withColumns({"balance": balance, "held": F.datediff(until, F.col("txn_date"))})
    months = days.groupBy("customer_id", month_of("txn_date")).agg(
        F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out"), F.min("txn_date").alias("first"),
        F.max_by("balance", "txn_date").alias("closing"), F.sum(F.col("balance") * F.col("held")).alias("weighed"),
        F.min("balance").alias("lowest"), F.sum(F.when(F.col("balance") < 0, F.col("held")).otherwise(0)).alias("overdrawn"))
    last_month = txns.agg(F.max(F.trunc("txn_date", "month"))).scalar()
    spine = txns.groupBy("customer_id").agg(F.min(F.trunc("txn_date", "month")).alias("a")).withColumn("b", last_month)
    spine = spine.select("customer_id", F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = spine.join(months, ["customer_id", "month"], "left")
    rows = rows.withColumns({"opening": F.coalesce(F.last("closing", ignorenulls=True).over(earlier), F.lit(0)), "length": F.dayofmonth(F.last_day("month"))})
    # Until the month's first transaction the opening balance holds.
    rows = rows.withColumn("idle", F.coalesce(F.datediff("first", "month"), "length"))
    opening, idle, none = F.col("opening"), F.col("idle"), F.lit(0).cast("bigint")
    return rows.select(
        "customer_id", "month", opening.alias("opening_balance"), F.coalesce("money_in", none).alias("money_in"), F.coalesce("money_out", none).alias("money_out"),
        F.coalesce("closing", opening).alias("closing_balance"), ((F.coalesce("weighed", none) + opening * idle) / F.col("length")).alias("average_balance"),
        F.least("lowest", F.when(idle > 0, opening)).alias("lowest_balance"),
        (F.coalesce("overdrawn", none) + F.when(opening < 0, idle).otherwise(0)).cast("int").alias("days_overdrawn"))


# ---------------------------------------------------------------- jobs over a table folder

def _nodes(spark, root):
    from tallyho.sources import read_table
    return read_table(spark, root, "customer_nodes")


def _txns(spark, root):
    from tallyho.sources import read_table
    return read_table(spark, root, "customer_transactions")


def banking_node_load(spark, root):
    return node_load(_nodes(spark, root))


def banking_node_count(spark, root):
    return node_count(_nodes(spark, root))


def banking_nodes_by_region(spark, root):
    return nodes_by_region(_nodes(spark, root))


def banking_customers_by_region(spark, root):
    return customers_by_region(_nodes(spark, root))


def banking_reallocation_days(spark, root):
    return reallocation_days(_nodes(spark, root))


def banking_reallocation_percentiles(spark, root):
    return reallocation_percentiles(_nodes(spark, root))


def banking_txn_summary(spark, root):
    return txn_summary(_txns(spark, root))


def banking_deposit_averages(spark, root):
    return deposit_averages(_txns(spark, root))


def banking_active_customers(spark, root):
    return active_customers(_txns(spark, root))


def banking_closing_balance(spark, root):
    return closing_balance(_txns(spark, root))


def banking_closing_balance_spine(spark, root):
    """Closing balances of every month from a customer's first month with transactions to the
    last month of the data, inactive months carrying the previous balance."""
    return closing_balance(_txns(spark, root), carry_over=True)


def banking_balance_growth(spark, root):
    return balance_growth(_txns(spark, root))


def banking_node_activity(spark, root):
    return node_activity(_txns(spark, root), _nodes(spark, root))


def banking_node_peak(spark, root):
    return node_peak(_nodes(spark, root))


def banking_statements(spark, root):
    """Writes all monthly statements as the current table, in place of an earlier one."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(statements(_txns(spark, root)), f"{shared_dir(spark)}/tables", "banking_statements")


# ------------------------------------ the same results as SQL (DuckDB dialect), for the tests

_REGIONS = """r AS (SELECT * FROM (VALUES (1, 'Australia'), (2, 'America'), (3, 'Africa'), (4, 'Asia'), (5, 'Europe'))
  v(region_id, region_name))"""
_CLOSED = """c AS (SELECT DISTINCT * FROM customer_nodes),
l AS (SELECT *, abs(end_date - start_date) AS length FROM c WHERE end_date <> DATE '9999-12-31')"""

BANKING_NODE_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT node_id) AS BIGINT) AS unique_nodes FROM customer_nodes"

BANKING_NODE_LOAD_SQL = f"""WITH {_REGIONS}, c AS (SELECT DISTINCT * FROM customer_nodes),
b AS (SELECT last_day(MAX(start_date)) AS lm FROM c),
x AS (SELECT c.customer_id, c.region_id, c.node_id, c.start_date, c.end_date, last_day(CAST(g.ms AS DATE)) AS month_end
      FROM c, b, generate_series(date_trunc('month', c.start_date), date_trunc('month', LEAST(c.end_date, b.lm)),
                                 INTERVAL 1 MONTH) AS g(ms))
SELECT x.month_end, x.region_id, r.region_name, x.node_id, CAST(COUNT(DISTINCT x.customer_id) AS BIGINT) AS customers
FROM x JOIN r USING (region_id), b
WHERE x.month_end BETWEEN x.start_date AND x.end_date AND x.month_end <= b.lm
GROUP BY 1, 2, 3, 4"""

BANKING_NODES_BY_REGION_SQL = f"""WITH {_REGIONS}, c AS (SELECT DISTINCT * FROM customer_nodes)
SELECT r.region_name, CAST(COUNT(*) AS BIGINT) AS nodes FROM c JOIN r USING (region_id) GROUP BY 1"""

BANKING_CUSTOMERS_BY_REGION_SQL = f"""WITH {_REGIONS}
SELECT r.region_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_nodes JOIN r USING (region_id) GROUP BY 1"""

BANKING_REALLOCATION_DAYS_SQL = f"""WITH {_CLOSED} SELECT AVG(length)::DOUBLE AS avg_number_of_day FROM l"""

BANKING_REALLOCATION_PERCENTILES_SQL = f"""WITH {_REGIONS}, {_CLOSED}
SELECT CAST(region_id AS INTEGER) AS region_id, r.region_name, quantile_cont(length, 0.5)::DOUBLE AS median,
       quantile_cont(length, 0.8)::DOUBLE AS percentile_80, quantile_cont(length, 0.95)::DOUBLE AS percentile_95
FROM l JOIN r USING (region_id) GROUP BY 1, 2"""

BANKING_TXN_SUMMARY_SQL = """
SELECT txn_type, CAST(COUNT(*) AS BIGINT) AS unique_count, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type"""

BANKING_DEPOSIT_AVERAGES_SQL = """
WITH p AS (SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS total FROM customer_transactions
           WHERE txn_type = 'deposit' GROUP BY customer_id)
SELECT 'deposit' AS txn_type, AVG(n)::DOUBLE AS avg_deposit_count, AVG(total)::DOUBLE AS avg_deposit_amount FROM p"""

BANKING_ACTIVE_CUSTOMERS_SQL = """
WITH p AS (SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS month_id,
                  COUNT(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
                  COUNT(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS spends
           FROM customer_transactions GROUP BY 1, 2)
SELECT month_id, strftime(make_date(2000, month_id, 1), '%B') AS month_name,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customer_count
FROM p WHERE deposits > 1 AND spends >= 1 GROUP BY 1"""

BANKING_CLOSING_BALANCE_SQL = """
WITH m AS (SELECT customer_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
                  COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END), 0) AS net
           FROM customer_transactions GROUP BY 1, 2, 3)
SELECT customer_id, year, month, strftime(make_date(year, month, 1), '%B') AS month_name,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS closing_balance
FROM m"""

BANKING_CLOSING_BALANCE_SPINE_SQL = """
WITH m AS (SELECT customer_id, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
                  COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END), 0) AS net
           FROM customer_transactions GROUP BY 1, 2, 3),
b AS (SELECT customer_id, make_date(year, month, 1) AS ms,
             SUM(net) OVER (PARTITION BY customer_id ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS bal FROM m),
f AS (SELECT customer_id, MIN(ms) AS fm FROM b GROUP BY 1),
l AS (SELECT MAX(ms) AS lm FROM b),
s AS (SELECT f.customer_id, CAST(g.ms AS DATE) AS ms FROM f, l, generate_series(f.fm, l.lm, INTERVAL 1 MONTH) AS g(ms)),
j AS (SELECT s.customer_id, s.ms, b.bal FROM s LEFT JOIN b ON s.customer_id = b.customer_id AND s.ms = b.ms)
SELECT customer_id, CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month, strftime(ms, '%B') AS month_name,
       CAST(last_value(bal IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS closing_balance
FROM j"""

BANKING_BALANCE_GROWTH_SQL = """
WITH m AS (SELECT customer_id, year(txn_date) AS y, month(txn_date) AS mo,
                  COALESCE(SUM(CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE txn_amount END), 0) AS net
           FROM customer_transactions GROUP BY 1, 2, 3),
b AS (SELECT *, SUM(net) OVER (PARTITION BY customer_id ORDER BY y, mo ROWS UNBOUNDED PRECEDING) AS bal FROM m),
g AS (SELECT *, LAG(bal) OVER (PARTITION BY customer_id ORDER BY y, mo) AS prev FROM b)
SELECT 100.0::DOUBLE * COUNT(DISTINCT customer_id) FILTER (
         WHERE prev IS NOT NULL AND prev <> 0 AND 100.0::DOUBLE * (bal - prev) / prev > 5)
       / COUNT(DISTINCT customer_id) AS pct_customers
FROM g"""

BANKING_NODE_ACTIVITY_SQL = """WITH n AS (SELECT DISTINCT * FROM customer_nodes),
j AS (SELECT t.customer_id, t.txn_date, CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS amount,
             CASE WHEN n.end_date >= t.txn_date THEN n.region_id END AS region_id, CASE WHEN n.end_date >= t.txn_date THEN n.node_id END AS node_id
      FROM customer_transactions t ASOF LEFT JOIN n ON t.customer_id = n.customer_id AND t.txn_date >= n.start_date)
SELECT region_id, node_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS net_amount FROM j GROUP BY 1, 2, 3"""

BANKING_NODE_PEAK_SQL = """WITH s AS (SELECT DISTINCT * FROM customer_nodes WHERE end_date >= start_date),
d AS (SELECT region_id, node_id, a.start_date AS day, (SELECT COUNT(DISTINCT customer_id) FROM s b
      WHERE b.region_id = a.region_id AND b.node_id = a.node_id AND a.start_date BETWEEN b.start_date AND b.end_date) AS n
      FROM (SELECT DISTINCT region_id, node_id, start_date FROM s) a)
SELECT region_id, node_id, MAX(n) AS peak_customers, arg_max(day, (n, -epoch(day))) AS peak_date FROM d GROUP BY 1, 2"""

BANKING_STATEMENTS_SQL = """WITH t AS (SELECT customer_id, txn_date, CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0) ELSE 0 END AS i,
  CASE WHEN txn_type = 'deposit' THEN 0 ELSE COALESCE(txn_amount, 0) END AS o FROM customer_transactions),
c AS (SELECT customer_id, date_trunc('month', MIN(txn_date)) AS a, (SELECT last_day(MAX(txn_date)) FROM t) AS b FROM t GROUP BY 1),
d AS (SELECT customer_id, CAST(UNNEST(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM c),
s AS (SELECT customer_id, txn_date AS day, SUM(i) AS i, SUM(o) AS o FROM t GROUP BY 1, 2),
r AS (SELECT customer_id, day, COALESCE(i, 0) AS i, COALESCE(o, 0) AS o, SUM(COALESCE(i, 0) - COALESCE(o, 0)) OVER (PARTITION BY customer_id ORDER BY day) AS balance
      FROM d LEFT JOIN s USING (customer_id, day))
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(arg_min(balance - i + o, day) AS BIGINT) AS opening_balance, CAST(SUM(i) AS BIGINT) AS money_in,
  CAST(SUM(o) AS BIGINT) AS money_out, CAST(arg_max(balance, day) AS BIGINT) AS closing_balance, AVG(balance) AS average_balance, CAST(MIN(balance) AS BIGINT) AS lowest_balance,
  CAST(COUNT(*) FILTER (balance < 0) AS INTEGER) AS days_overdrawn FROM r GROUP BY 1, 2"""
