"""Retail basket analyses over checkout lines and the product catalogue.

Inputs:
  lines   basket_lines (prod_id, qty, price, discount, member, txn_id, start_txn_time);
          one row per product line; identical lines are separate sales
  details product_details (product_id, price, product_name, category_*, segment_*, style_*)

Money is exact. A line's net is qty * price * (100 - discount) / 100 and its discount value
qty * price * discount / 100, using the price charged on the line. Both are carried as
integer hundredths ("cents"), summed as 64-bit integers and turned into decimal(38,2) at the
end, so sums are exact and stay in fast fixed-width arithmetic. A NULL discount makes both
NULL. Lines are first reduced per product with a partial/final aggregate (the hot product is
absorbed by the map-side combine) and only then joined to the catalogue, which Spark
broadcasts when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import money, pct, round_half_up
from tallyho.operators.combos import top_triple
from tallyho.operators.topk import leaders_per_group, top_k

# Weeks of past sales that a forecast may average.
FORECAST_SPANS = (4, 8, 13, 26)


def with_money(lines: DataFrame) -> DataFrame:
    """Adds net_cents and disc_cents (bigint hundredths) to each line."""
    gross = F.col("qty").cast("bigint") * F.col("price")
    return (lines.withColumn("net_cents", gross * (F.lit(100) - F.col("discount")))
            .withColumn("disc_cents", gross * F.col("discount")))


def _per_product(lines: DataFrame) -> DataFrame:
    return with_money(lines).groupBy("prod_id").agg(
        F.sum("qty").alias("qty"), F.sum("net_cents").alias("net_cents"), F.sum("disc_cents").alias("disc_cents"))


def _catalogued(per_product: DataFrame, details: DataFrame, *cols: str) -> DataFrame:
    dims = details.select(F.col("product_id").alias("prod_id"), *cols)
    return per_product.join(dims, "prod_id")


def sales_totals(lines: DataFrame, details: DataFrame, gross: bool = False) -> DataFrame:
    """Units, revenue and discount value over all lines of catalogued products.

    Revenue is net of discount by default, as published; ``gross=True`` reports it before
    discount (net plus discount value, so it is exact too).
    """
    known = _catalogued(_per_product(lines), details)
    revenue = F.sum("net_cents") + F.sum("disc_cents") if gross else F.sum("net_cents")
    return known.agg(F.sum("qty").cast("bigint").alias("total_quantity_sold"),
                     money(revenue).alias("total_revenues"),
                     money(F.sum("disc_cents")).alias("total_discounts"))


def basket_stats(lines: DataFrame) -> DataFrame:
    """Distinct transactions and mean number of lines per transaction, in one pass."""
    per_txn = lines.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_txn.agg(F.count("txn_id").alias("unique_transactions"), F.sum("n").alias("lines"))
    return agg.select(
        F.col("unique_transactions").cast("bigint"),
        F.try_divide(F.col("lines").cast("double"), F.col("unique_transactions").cast("double")).alias("avg_unique_prods"))


def _nets(lines: DataFrame, per_transaction: bool) -> DataFrame:
    """Non-NULL net cents per line, or per transaction (the sum of its lines) when asked."""
    m = with_money(lines)
    if per_transaction:
        m = m.groupBy("txn_id").agg(F.sum("net_cents").alias("net_cents"))
    return m.filter(F.col("net_cents").isNotNull())


def revenue_quartiles(lines: DataFrame, per_transaction: bool = False) -> DataFrame:
    """Exact interpolated 25th, 50th and 75th percentiles of line net, as published;
    ``per_transaction=True`` takes them over transaction totals instead.

    Values are first counted per distinct net and the counts are handed to ``percentile``
    as frequencies, so the final merge holds one entry per distinct value instead of one per
    line.
    """
    per_value = _nets(lines, per_transaction).groupBy("net_cents").agg(F.count(F.lit(1)).alias("freq"))
    q = per_value.agg(F.percentile(F.col("net_cents"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                   F.col("freq")).alias("q"))
    return q.select(*[(F.col("q")[i] / 100.0).alias(name) for i, name in
                      enumerate(["percentile_25", "percentile_50", "percentile_75"])])


def revenue_quartiles_approx(lines: DataFrame, accuracy: int = 10000, per_transaction: bool = False) -> DataFrame:
    """Quartiles of line net from a mergeable quantile sketch; rank error at most 1/accuracy.

    Each returned value is a line net taken from the data. Memory per task is bounded by
    the sketch size, independent of the number of lines.
    """
    nets = _nets(lines, per_transaction)
    q = nets.agg(F.percentile_approx("net_cents", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(*[(F.col("q")[i] / 100.0).alias(name) for i, name in
                      enumerate(["percentile_25", "percentile_50", "percentile_75"])])


def discount_and_members(lines: DataFrame) -> DataFrame:
    """Mean line discount, membership share of lines, and mean line net by membership."""
    m = with_money(lines)
    agg = m.agg(
        F.sum("disc_cents").alias("disc_sum"), F.count("disc_cents").alias("disc_n"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("member")).alias("n_member"),
        F.count_if(~F.col("member")).alias("n_non"),
        F.avg(F.when(F.col("member"), F.col("net_cents"))).alias("avg_m"),
        F.avg(F.when(~F.col("member"), F.col("net_cents"))).alias("avg_n"))
    return agg.select(
        round_half_up(F.try_divide(F.col("disc_sum").cast("double"), F.col("disc_n").cast("double")) / 100.0, 2)
        .alias("avg_discount"),
        pct(F.col("n_member"), F.col("n")).alias("member"),
        pct(F.col("n_non"), F.col("n")).alias("non_member"),
        (F.col("avg_m") / 100.0).alias("avg_revenue_member"),
        (F.col("avg_n") / 100.0).alias("avg_revenue_non_member"))


def member_baskets(lines: DataFrame) -> DataFrame:
    """Per membership value (NULL when unknown): transactions, their mean net revenue and mean
    number of lines (2 dp). Lines are summed per (transaction, membership) by a partial
    aggregate first, so the second aggregate sees one row per basket."""
    per_txn = with_money(lines).groupBy("member", "txn_id").agg(
        F.sum("net_cents").alias("net_cents"), F.count(F.lit(1)).alias("n"))
    agg = per_txn.groupBy("member").agg(
        F.count(F.lit(1)).alias("transactions"), F.avg("net_cents").alias("avg_cents"), F.avg("n").alias("avg_lines"))
    return agg.select("member", F.col("transactions").cast("bigint"),
                      round_half_up(F.col("avg_cents") / 100.0, 2).alias("avg_basket_revenue"),
                      round_half_up(F.col("avg_lines"), 2).alias("avg_basket_lines"))


def top_products(lines: DataFrame, details: DataFrame, k: int = 3) -> DataFrame:
    """The k catalogued products with the highest net revenue."""
    per_name = (_catalogued(_per_product(lines), details, "product_name")
                .groupBy("product_name").agg(F.sum("net_cents").alias("net_cents")))
    ranked = top_k(per_name, "net_cents", k, ["product_name"])
    return ranked.select("product_name", money(F.col("net_cents")).alias("total_revenue"))


def _level_totals(lines, details, level, rev_name, disc_name):
    known = _catalogued(_per_product(lines), details, level)
    return known.groupBy(level).agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        money(F.sum("net_cents")).alias(rev_name),
        money(F.sum("disc_cents")).alias(disc_name))


def segment_totals(lines: DataFrame, details: DataFrame) -> DataFrame:
    return _level_totals(lines, details, "segment_name", "total_revenue", "total_disc")


def category_totals(lines: DataFrame, details: DataFrame) -> DataFrame:
    return _level_totals(lines, details, "category_name", "total_revenue", "total_dis")


def _best_seller(lines, details, level):
    known = _catalogued(_per_product(lines), details, level, "product_name")
    per = known.groupBy(level, "product_name").agg(F.sum("qty").cast("bigint").alias("total_qty"))
    return leaders_per_group(per, [level], "total_qty").select(level, "product_name", "total_qty")


def segment_best_seller(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Best-selling product by units in each segment, ties kept."""
    return _best_seller(lines, details, "segment_name")


def category_best_seller(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Best-selling product by units in each category, ties kept."""
    return _best_seller(lines, details, "category_name")


def _share(lines, details, group, out, within_parent=False):
    per_product = _per_product(lines)
    known = _catalogued(per_product, details, *group)
    per = known.groupBy(*group).agg(F.sum("net_cents").alias("net_cents"))
    if within_parent:
        # The per-level rows are few (bounded by the catalogue), so the parent total is a
        # window over them; the top level's parent is all catalogued sales.
        total = F.sum("net_cents").over(Window.partitionBy(*group[:-1]))
    else:
        total = per_product.agg(F.sum("net_cents")).scalar()
    return per.select(*group, round_half_up(pct(F.col("net_cents"), total), 2).alias(out))


def product_share(lines: DataFrame, details: DataFrame, within_parent: bool = False) -> DataFrame:
    """Each product's share of the net of all lines (unknown products included), 2 dp, as
    published; ``within_parent=True`` gives its share of its segment instead."""
    return _share(lines, details, ["segment_name", "product_name"], "rev_percentage", within_parent)


def segment_share(lines: DataFrame, details: DataFrame, within_parent: bool = False) -> DataFrame:
    """Each segment's share of all net revenue, or of its category with ``within_parent=True``."""
    return _share(lines, details, ["category_name", "segment_name"], "rev_seg_percentage", within_parent)


def category_share(lines: DataFrame, details: DataFrame, within_parent: bool = False) -> DataFrame:
    """Each category's share of all net revenue, or of catalogued revenue with ``within_parent=True``."""
    return _share(lines, details, ["category_name"], "rev_category_percentage", within_parent)


def penetration(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Share of all transactions holding each product on a line with qty >= 1."""
    all_txn = lines.agg(F.count_distinct("txn_id")).scalar()
    holding = (lines.filter(F.col("qty") >= 1).groupBy("prod_id")
               .agg(F.count_distinct("txn_id").alias("txn")))
    known = _catalogued(holding, details, "product_name")
    return known.select("product_name", pct(F.col("txn"), all_txn).alias("penetration"))


def catalogued_lines(lines: DataFrame, details: DataFrame) -> DataFrame:
    return lines.join(details.select(F.col("product_id").alias("prod_id")), "prod_id", "left_semi")


def top_triple_in_baskets(lines: DataFrame, details: DataFrame) -> DataFrame:
    """The most frequent three different catalogued products bought in one transaction."""
    triples = top_triple(catalogued_lines(lines, details), "txn_id", "prod_id")
    return triples.select(F.col("item_1").alias("product_1"), F.col("item_2").alias("product_2"),
                          F.col("item_3").alias("product_3"), F.col("combination_count"))


def monthly_report(lines: DataFrame, details: DataFrame, month: int = 1) -> DataFrame:
    """Per catalogued product, one calendar month (any year) of sales figures.

    Revenue share and penetration divide by figures of all lines of all months.
    """
    m = with_money(lines)
    totals = m.agg(F.struct(F.sum("net_cents").alias("all_cents"),
                            F.count_distinct("txn_id").alias("all_txn"))).scalar()
    in_month = m.filter(F.month("start_txn_time") == F.lit(month))
    per = in_month.groupBy("prod_id").agg(
        F.sum("qty").cast("bigint").alias("sold"),
        F.sum("net_cents").alias("net_cents"),
        F.sum("disc_cents").alias("disc_cents"),
        F.count_distinct("txn_id").alias("txn"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("member")).alias("n_member"),
        F.count_if(~F.col("member")).alias("n_non"),
        F.avg(F.when(F.col("member"), F.col("net_cents"))).alias("avg_m"),
        F.avg(F.when(~F.col("member"), F.col("net_cents"))).alias("avg_n"))
    known = _catalogued(per, details, "category_name", "segment_name", "product_name")
    return known.select(
        "category_name", "segment_name", "prod_id", "product_name", "sold",
        money(F.col("net_cents")).alias("total_revenues"),
        money(F.col("disc_cents")).alias("total_discount"),
        round_half_up(pct(F.col("net_cents"), totals["all_cents"]), 2).alias("revenue_percentage"),
        pct(F.col("txn"), totals["all_txn"]).alias("penetration"),
        pct(F.col("n_member"), F.col("n")).alias("member_transaction"),
        pct(F.col("n_non"), F.col("n")).alias("non_member_transaction"),
        (F.col("avg_m") / 100.0).alias("avg_revenue_member"),
        (F.col("avg_n") / 100.0).alias("avg_revenue_non_member"))


def flatten_hierarchy(hierarchy: DataFrame, prices: DataFrame) -> DataFrame:
    """Flatten a category > segment > style adjacency list into one catalogue row per style.

    hierarchy (id, parent_id, level_text, level_name in 'Category', 'Segment', 'Style');
    prices (id, product_id, price) keyed by the style id. The product name is
    '{style} {segment} - {category}'. Styles whose segment or category is missing are dropped.
    """
    def level(name, id_col, text_col, parent_col=None):
        cols = [F.col("id").alias(id_col), F.col("level_text").alias(text_col)]
        if parent_col:
            cols.append(F.col("parent_id").alias(parent_col))
        return hierarchy.filter(F.col("level_name") == name).select(*cols)

    styles = level("Style", "style_id", "style_name", "segment_id")
    segments = level("Segment", "segment_id", "segment_name", "category_id")
    categories = level("Category", "category_id", "category_name")
    flat = styles.join(segments, "segment_id").join(categories, "category_id")
    priced = flat.join(prices.select(F.col("id").alias("style_id"), "product_id", "price"), "style_id")
    return priced.select(
        "product_id", "price",
        F.concat_ws("", F.col("style_name"), F.lit(" "), F.col("segment_name"), F.lit(" - "),
                    F.col("category_name")).alias("product_name"),
        F.col("category_id").cast("int"), F.col("segment_id").cast("int"), F.col("style_id").cast("bigint"),
        "category_name", "segment_name", "style_name")


def judged_lines(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Every checkout line with its ``reasons`` to be rejected, joined by ', '; empty for a sound line."""
    known = details.select(F.col("product_id").alias("prod_id"), F.lit(True).alias("known")).dropDuplicates()
    fault = lambda test, reason: F.when(F.coalesce(test, F.lit(True)), F.lit(reason))
    reasons = F.concat_ws(", ", fault(F.col("known").isNull(), "unknown product"), fault(F.col("qty") < 1, "no quantity"),
                          fault(~F.col("discount").between(0, 100), "bad discount"), fault(F.col("member").isNull(), "no membership"))
    return lines.join(known, "prod_id", "left").select(*lines.columns, reasons.alias("reasons"))


def product_affinity(lines: DataFrame, details: DataFrame) -> DataFrame:
    """For every two catalogued products held by one transaction: how often, the confidence either way, and the lift.

    Lines are reduced to distinct products per transaction first, so a basket's pairs are bounded by the catalogue.
    """
    n = lines.agg(F.count_distinct("txn_id")).scalar()
    held = catalogued_lines(lines.filter(F.col("qty") >= 1), details).select("txn_id", "prod_id").distinct()
    single = held.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n")).join(details.select(F.col("product_id").alias("prod_id"), "product_name"), "prod_id")
    side = lambda i: single.select(F.col("prod_id").alias(f"product_{i}"), F.col("n").alias(f"n{i}"), F.col("product_name").alias(f"name_{i}"))
    baskets = held.groupBy("txn_id").agg(F.array_sort(F.collect_list("prod_id")).alias("items"))
    first = baskets.select("items", F.posexplode("items").alias("i", "product_1"))
    pairs = first.select("product_1", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("product_2"))
    counts = pairs.groupBy("product_1", "product_2").agg(F.count(F.lit(1)).alias("together"))
    lift = F.col("together").cast("double") * n / (F.col("n1").cast("double") * F.col("n2"))
    return counts.join(side(1), "product_1").join(side(2), "product_2").select(
        "product_1", "product_2", "name_1", "name_2", F.col("together").cast("bigint"), pct(F.col("together"), n).alias("support"),
        pct(F.col("together"), F.col("n1")).alias("confidence_1_2"), pct(F.col("together"), F.col("n2")).alias("confidence_2_1"), lift.alias("lift"))


def demand_forecast(lines: DataFrame, details: DataFrame, from_date: date, weeks: int = 4) -> DataFrame:
    """Units of every catalogued product forecast for each of the ``weeks`` from the Monday ``from_date`` on, beside those sold.

    The forecast is a product's mean weekly units over its latest weeks. How many weeks is learned from the past: of
    ``FORECAST_SPANS``, the span that would have forecast the ``weeks`` before ``from_date`` best. Lines from ``from_date``
    on never enter a forecast. Lines are reduced to one row per product and week first.
    """
    week = F.floor(F.datediff(F.to_date("start_txn_time"), F.lit(from_date)) / 7).cast("int")
    sold = lines.select(F.col("prod_id").alias("product_id"), week.alias("week"), "qty").filter(F.col("week").between(-weeks - max(FORECAST_SPANS), weeks - 1))
    sold = sold.groupBy("product_id", "week").agg(F.sum("qty").alias("units"))
    units = lambda first, last: F.coalesce(F.sum(F.when(F.col("week").between(first, last), F.col("units"))), F.lit(0))
    single = {w: f"w{w + weeks}" for w in range(-weeks, weeks)}
    sums = {span: (units(-span, -1) / span, units(-weeks - span, -weeks - 1) / span) for span in FORECAST_SPANS}
    per = details.select("product_id").join(sold, "product_id", "left").groupBy("product_id").agg(
        *(units(w, w).alias(name) for w, name in single.items()),
        *(c.alias(f"{kind}{span}") for span, pair in sums.items() for kind, c in zip(("next", "past"), pair)))
    missed = {span: sum(F.abs(F.col(f"past{span}") - F.col(single[w])) for w in range(-weeks, 0)) for span in FORECAST_SPANS}
    errors = per.agg(*(F.sum(e).alias(str(span)) for span, e in missed.items())).first()
    span = min(FORECAST_SPANS, key=lambda s: (errors[str(s)] or 0, s))
    rows = F.array(*(F.struct(F.lit(from_date + timedelta(7 * w)).alias("week_start"), F.greatest(F.col(f"next{span}"), F.lit(0.0)).alias("forecast_units"),
                              F.col(single[w]).cast("bigint").alias("actual_units")) for w in range(weeks)))
    return per.select("product_id", F.inline(rows))


# ---------------------------------------------------------------- jobs over a table folder

def _inputs(spark, root):
    from tallyho.sources import read_table
    return read_table(spark, root, "basket_lines"), read_table(spark, root, "product_details")


def retail_sales_totals(spark, root):
    return sales_totals(*_inputs(spark, root))


def retail_basket_stats(spark, root):
    return basket_stats(_inputs(spark, root)[0])


def retail_revenue_quartiles(spark, root):
    return revenue_quartiles(_inputs(spark, root)[0])


def retail_revenue_quartiles_approx(spark, root):
    return revenue_quartiles_approx(_inputs(spark, root)[0])


def retail_discount_and_members(spark, root):
    return discount_and_members(_inputs(spark, root)[0])


def retail_member_baskets(spark, root):
    return member_baskets(_inputs(spark, root)[0])


def retail_top_products(spark, root):
    return top_products(*_inputs(spark, root))


def retail_segment_totals(spark, root):
    return segment_totals(*_inputs(spark, root))


def retail_segment_best_seller(spark, root):
    return segment_best_seller(*_inputs(spark, root))


def retail_category_totals(spark, root):
    return category_totals(*_inputs(spark, root))


def retail_category_best_seller(spark, root):
    return category_best_seller(*_inputs(spark, root))


def retail_product_share(spark, root):
    return product_share(*_inputs(spark, root))


def retail_segment_share(spark, root):
    return segment_share(*_inputs(spark, root))


def retail_category_share(spark, root):
    return category_share(*_inputs(spark, root))


def retail_penetration(spark, root):
    return penetration(*_inputs(spark, root))


def retail_top_triple(spark, root):
    return top_triple_in_baskets(*_inputs(spark, root))


def retail_monthly_report(spark, root, month: int = 1):
    """Builds one month's report and stores it as the current report of that month."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    report = monthly_report(*_inputs(spark, root), month=month)
    return store_and_read(report, f"{shared_dir(spark)}/tables", f"retail_monthly_report/month={month:02d}")


def retail_screen_lines(spark, root):
    """Stores the sound checkout lines and the faulty ones, each as a current table, and returns the faulty ones."""
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    judged, base = judged_lines(*_inputs(spark, root)), f"{shared_dir(spark)}/tables"
    store_and_read(judged.filter("reasons = ''").drop("reasons"), base, "retail_accepted_lines")
    return store_and_read(judged.filter("reasons <> ''"), base, "retail_rejected_lines")


def retail_product_affinity(spark, root):
    return product_affinity(*_inputs(spark, root))


def retail_demand_forecast(spark, root):
    from tallyho.sources import read_table
    return demand_forecast(read_table(spark, root, "basket_lines"), read_table(spark, root, "product_details"), date(2022, 1, 3))


# ------------------------------------ the same results as SQL (DuckDB dialect), for the tests

_LINE_MONEY = """
WITH m AS (SELECT *, CAST(qty AS BIGINT) * price * (100 - discount) AS net_cents,
                     CAST(qty AS BIGINT) * price * discount AS disc_cents FROM basket_lines)"""

RETAIL_SALES_TOTALS_SQL = _LINE_MONEY + """
SELECT CAST(SUM(qty) AS BIGINT) AS total_quantity_sold,
       CAST(SUM(net_cents) / 100 AS DECIMAL(38,2)) AS total_revenues,
       CAST(SUM(disc_cents) / 100 AS DECIMAL(38,2)) AS total_discounts
FROM m JOIN product_details d ON m.prod_id = d.product_id"""

RETAIL_BASKET_STATS_SQL = """
SELECT CAST(COUNT(DISTINCT txn_id) AS BIGINT) AS unique_transactions,
       COUNT(*)::DOUBLE / COUNT(DISTINCT txn_id)::DOUBLE AS avg_unique_prods FROM basket_lines"""

RETAIL_REVENUE_QUARTILES_SQL = _LINE_MONEY + """
SELECT quantile_cont(net_cents, 0.25) / 100.0 AS percentile_25, quantile_cont(net_cents, 0.5) / 100.0 AS percentile_50,
       quantile_cont(net_cents, 0.75) / 100.0 AS percentile_75 FROM m"""

RETAIL_DISCOUNT_AND_MEMBERS_SQL = _LINE_MONEY + """
SELECT ROUND(CAST(SUM(disc_cents)::DOUBLE / COUNT(disc_cents)::DOUBLE / 100.0 AS DECIMAL(38,12)), 2)::DOUBLE AS avg_discount,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE member) / COUNT(*) AS member,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE NOT member) / COUNT(*) AS non_member,
       AVG(net_cents) FILTER (WHERE member) / 100.0 AS avg_revenue_member,
       AVG(net_cents) FILTER (WHERE NOT member) / 100.0 AS avg_revenue_non_member
FROM m"""

RETAIL_TOP_PRODUCTS_SQL = _LINE_MONEY + """
SELECT d.product_name, CAST(SUM(net_cents) / 100 AS DECIMAL(38,2)) AS total_revenue
FROM m JOIN product_details d ON m.prod_id = d.product_id
GROUP BY d.product_name ORDER BY SUM(net_cents) DESC NULLS LAST, d.product_name LIMIT 3"""

RETAIL_SEGMENT_TOTALS_SQL = _LINE_MONEY + """
SELECT d.segment_name, CAST(SUM(qty) AS BIGINT) AS total_qty,
       CAST(SUM(net_cents) / 100 AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(disc_cents) / 100 AS DECIMAL(38,2)) AS total_disc
FROM m JOIN product_details d ON m.prod_id = d.product_id GROUP BY d.segment_name"""

RETAIL_CATEGORY_TOTALS_SQL = _LINE_MONEY + """
SELECT d.category_name, CAST(SUM(qty) AS BIGINT) AS total_qty,
       CAST(SUM(net_cents) / 100 AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(disc_cents) / 100 AS DECIMAL(38,2)) AS total_dis
FROM m JOIN product_details d ON m.prod_id = d.product_id GROUP BY d.category_name"""

_BEST_SELLER = """
WITH p AS (SELECT d.{level}, d.product_name, CAST(SUM(b.qty) AS BIGINT) AS total_qty
           FROM basket_lines b JOIN product_details d ON b.prod_id = d.product_id GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY {level} ORDER BY total_qty DESC) AS rk FROM p WHERE total_qty IS NOT NULL)
SELECT {level}, product_name, total_qty FROM r WHERE rk = 1"""

RETAIL_SEGMENT_BEST_SELLER_SQL = _BEST_SELLER.format(level="segment_name")
RETAIL_CATEGORY_BEST_SELLER_SQL = _BEST_SELLER.format(level="category_name")

_SHARE = _LINE_MONEY + """
, t AS (SELECT SUM(net_cents) AS all_cents FROM m)
SELECT {cols}, ROUND(CAST(100.0::DOUBLE * SUM(net_cents) / MAX(t.all_cents) AS DECIMAL(38,12)), 2)::DOUBLE AS {out}
FROM m JOIN product_details d ON m.prod_id = d.product_id CROSS JOIN t GROUP BY {cols}"""

RETAIL_PRODUCT_SHARE_SQL = _SHARE.format(cols="d.segment_name, d.product_name", out="rev_percentage")
RETAIL_SEGMENT_SHARE_SQL = _SHARE.format(cols="d.category_name, d.segment_name", out="rev_seg_percentage")
RETAIL_CATEGORY_SHARE_SQL = _SHARE.format(cols="d.category_name", out="rev_category_percentage")

RETAIL_PENETRATION_SQL = """
WITH t AS (SELECT COUNT(DISTINCT txn_id) AS all_txn FROM basket_lines)
SELECT d.product_name, 100.0::DOUBLE * COUNT(DISTINCT b.txn_id) / MAX(t.all_txn) AS penetration
FROM basket_lines b JOIN product_details d ON b.prod_id = d.product_id CROSS JOIN t
WHERE b.qty >= 1 GROUP BY d.product_name"""

RETAIL_TOP_TRIPLE_SQL = """
WITH k AS (SELECT b.txn_id, b.prod_id, ROW_NUMBER() OVER () AS line
           FROM basket_lines b JOIN product_details d ON b.prod_id = d.product_id)
SELECT x.prod_id AS product_1, y.prod_id AS product_2, z.prod_id AS product_3, CAST(COUNT(*) AS BIGINT) AS combination_count
FROM k x JOIN k y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id
         JOIN k z ON y.txn_id = z.txn_id AND y.prod_id < z.prod_id
GROUP BY 1, 2, 3 ORDER BY combination_count DESC, 1, 2, 3 LIMIT 1"""

RETAIL_MONTHLY_REPORT_SQL = _LINE_MONEY + """
, t AS (SELECT SUM(net_cents) AS all_cents, COUNT(DISTINCT txn_id) AS all_txn FROM m)
SELECT d.category_name, d.segment_name, m.prod_id, d.product_name, CAST(SUM(qty) AS BIGINT) AS sold,
  CAST(SUM(net_cents) / 100 AS DECIMAL(38,2)) AS total_revenues,
  CAST(SUM(disc_cents) / 100 AS DECIMAL(38,2)) AS total_discount,
  ROUND(CAST(100.0::DOUBLE * SUM(net_cents) / MAX(t.all_cents) AS DECIMAL(38,12)), 2)::DOUBLE AS revenue_percentage,
  100.0::DOUBLE * COUNT(DISTINCT txn_id) / MAX(t.all_txn) AS penetration,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE member) / COUNT(*) AS member_transaction,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE NOT member) / COUNT(*) AS non_member_transaction,
  AVG(net_cents) FILTER (WHERE member) / 100.0 AS avg_revenue_member,
  AVG(net_cents) FILTER (WHERE NOT member) / 100.0 AS avg_revenue_non_member
FROM m JOIN product_details d ON m.prod_id = d.product_id CROSS JOIN t
WHERE month(m.start_txn_time) = 1
GROUP BY d.category_name, d.segment_name, m.prod_id, d.product_name"""

RETAIL_MEMBER_BASKETS_SQL = """
WITH t AS (SELECT member, txn_id, SUM(CAST(qty AS BIGINT) * price * (100 - discount)) AS net_cents, COUNT(*) AS n
           FROM basket_lines GROUP BY 1, 2)
SELECT member, CAST(COUNT(*) AS BIGINT) AS transactions,
       ROUND(CAST(AVG(net_cents) / 100.0 AS DECIMAL(38,12)), 2)::DOUBLE AS avg_basket_revenue,
       ROUND(CAST(AVG(n) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_basket_lines
FROM t GROUP BY 1"""

RETAIL_SCREEN_LINES_SQL = """SELECT * FROM (SELECT *, concat_ws(', ', CASE WHEN prod_id NOT IN (SELECT product_id FROM product_details) THEN 'unknown product' END,
  CASE WHEN qty < 1 THEN 'no quantity' END, CASE WHEN discount IS NULL OR discount < 0 OR discount > 100 THEN 'bad discount' END,
  CASE WHEN member IS NULL THEN 'no membership' END) AS reasons FROM basket_lines) WHERE reasons <> ''"""
RETAIL_PRODUCT_AFFINITY_SQL = """WITH h AS (SELECT DISTINCT txn_id, prod_id, product_name FROM basket_lines JOIN product_details ON prod_id = product_id WHERE qty >= 1),
s AS (SELECT prod_id, COUNT(*)::DOUBLE AS n FROM h GROUP BY 1), t AS (SELECT COUNT(DISTINCT txn_id)::DOUBLE AS n FROM basket_lines),
p AS (SELECT a.prod_id AS product_1, b.prod_id AS product_2, a.product_name AS name_1, b.product_name AS name_2, CAST(COUNT(*) AS BIGINT) AS together
      FROM h a JOIN h b ON a.txn_id = b.txn_id AND a.prod_id < b.prod_id GROUP BY 1, 2, 3, 4)
SELECT product_1, product_2, name_1, name_2, together, 100.0::DOUBLE * together / t.n AS support, 100.0::DOUBLE * together / x.n AS confidence_1_2,
       100.0::DOUBLE * together / y.n AS confidence_2_1, together * t.n / (x.n * y.n) AS lift
FROM p JOIN s x ON product_1 = x.prod_id JOIN s y ON product_2 = y.prod_id CROSS JOIN t"""
