"""Audience-interest analyses over a vendor's monthly interest metrics.

Inputs:
  interest_metrics (_month, _year, month_year, interest_id, composition, index_value, ranking,
                    percentile_ranking): one row per interest and month as delivered; the
                    text month is rebuilt from _year and _month; ids are text
  interest_map     (id, interest_name, interest_summary, created_at, last_modified)

``clean_metrics`` de-duplicates rows, builds a real first-of-month date and drops undated
rows; the other analyses start from it. An interest is *sparse* when it appears in fewer than
``min_months`` distinct months; *filtered* metrics keep only non-sparse interests.

Per-interest facts (month counts, sparseness) are one-row-per-interest aggregates joined
back on the interest id. Unpartitioned windows (coverage curve, rolling leader) run only
after the data has been reduced to one row per month count or per monthly leader.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions import pct, round_half_up
from tallyho.operators.prefix import count_before
from tallyho.operators.topk import rank_top, top_k

MIN_MONTHS = 6
METRIC_COLUMNS = ["_month", "_year", "interest_id", "composition", "index_value", "ranking",
                  "percentile_ranking", "month_year"]


def build_month(metrics: DataFrame) -> DataFrame:
    """Exact repeats removed; month_year rebuilt as the first day of (_year, _month), NULL when
    either part is missing or not a valid month. Columns in ``METRIC_COLUMNS`` order."""
    y = F.col("_year").try_cast("int")
    m = F.col("_month").try_cast("int")
    month = F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)))
    return metrics.dropDuplicates().withColumn("month_year", month).select(*METRIC_COLUMNS)


def clean_metrics(metrics: DataFrame) -> DataFrame:
    return build_month(metrics).filter(F.col("month_year").isNotNull())


def _int_id(c="interest_id"):
    return F.col(c).try_cast("bigint")


def with_map(metrics: DataFrame, imap: DataFrame, *map_cols: str) -> DataFrame:
    """Metrics joined to the map on the integer value of interest_id."""
    m = imap.select(F.col("id").alias("__id"), *map_cols)
    return metrics.join(m, _int_id() == F.col("__id"))


def records_by_month(metrics: DataFrame) -> DataFrame:
    return build_month(metrics).groupBy("month_year").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def id_coverage(clean: DataFrame, imap: DataFrame) -> DataFrame:
    """Metric ids missing from the map, and map ids with no metrics (NULL and non-numeric ids ignored)."""
    metric_ids = clean.select(_int_id().alias("id")).filter(F.col("id").isNotNull()).distinct()
    map_ids = imap.select("id").filter(F.col("id").isNotNull()).distinct()
    a = metric_ids.join(map_ids, "id", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("ids_not_in_maps"))
    b = map_ids.join(metric_ids, "id", "left_anti").agg(F.count(F.lit(1)).cast("bigint")).scalar()
    return a.select("ids_not_in_maps", b.alias("ids_not_in_metrics"))


def records_by_id(clean: DataFrame, imap: DataFrame) -> DataFrame:
    per = clean.groupBy(_int_id().alias("id")).agg(F.count(F.lit(1)).alias("count"))
    return per.join(imap.select("id", "interest_name"), "id").select(
        "id", "interest_name", F.col("count").cast("bigint"))


def enriched_lookup(clean: DataFrame, imap: DataFrame, interest: int = 21246) -> DataFrame:
    rows = clean.filter(_int_id() == F.lit(interest))
    joined = with_map(rows, imap.filter(F.col("id") == F.lit(interest)), "interest_name", "interest_summary",
                      "created_at", "last_modified")
    return joined.select(*METRIC_COLUMNS[:2], "month_year", *METRIC_COLUMNS[2:7], "interest_name", "interest_summary", "created_at", "last_modified")


def before_creation(clean: DataFrame, imap: DataFrame) -> DataFrame:
    """Metric rows whose month (midnight of its first day) is earlier than the interest's creation."""
    joined = clean.join(imap, _int_id() == F.col("id"))
    early = joined.filter(F.col("month_year").cast("timestamp_ntz") < F.col("created_at"))
    return early.select(*METRIC_COLUMNS[:2], "month_year", *METRIC_COLUMNS[2:7],
                        "id", "interest_name", "interest_summary", "created_at", "last_modified")


def months_per_interest(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("interest_id").isNotNull()).groupBy("interest_id")
            .agg(F.count_distinct("month_year").alias("months")))


def month_count(clean: DataFrame) -> DataFrame:
    """Number of distinct months in the cleaned metrics: the bar an always-present interest meets."""
    return clean.agg(F.count_distinct("month_year").cast("bigint").alias("month_count"))


def always_present(clean: DataFrame) -> DataFrame:
    """Interests found in every month present in the data."""
    all_months = clean.agg(F.count_distinct("month_year")).scalar()
    return months_per_interest(clean).filter(F.col("months") == all_months).select("interest_id")


def coverage_curve(clean: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Share of interests covered by at least each number of monthly records, from the top down.

    The cumulative windows run without a partition over ``per_count``, which has one row per
    distinct record count, so at most one row per month of data, however many interests exist.
    """
    per_interest = (clean.filter(F.col("interest_id").isNotNull()).groupBy("interest_id")
                    .agg(F.count(F.lit(1)).alias("month_count")))
    per_count = per_interest.groupBy("month_count").agg(F.count(F.lit(1)).alias("interest_count"))
    down = Window.orderBy(F.col("month_count").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    curve = per_count.select(
        "month_count", "interest_count",
        round_half_up(pct(F.sum("interest_count").over(down), F.sum("interest_count").over(everything)), 2)
        .alias("cumulative_percent"))
    return curve.filter(F.col("cumulative_percent") > threshold).select(
        F.col("month_count").cast("bigint"), F.col("interest_count").cast("bigint"), "cumulative_percent")


def flag_sparse(clean: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Adds boolean ``sparse`` (NULL for rows without an interest id)."""
    per = months_per_interest(clean).select("interest_id", (F.col("months") < min_months).alias("sparse"))
    return clean.join(per, "interest_id", "left").select(*METRIC_COLUMNS, "sparse")


def sparse_rows(clean: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    return flag_sparse(clean, min_months).agg(
        F.count_if(F.col("sparse")).cast("bigint").alias("interest_record_to_remove"))


def removal_impact(clean: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    per = flag_sparse(clean, min_months).groupBy("month_year").agg(
        F.count_if(~F.col("sparse")).alias("present_interest"), F.count_if(F.col("sparse")).alias("removed_interest"))
    both = per.filter((F.col("present_interest") > 0) & (F.col("removed_interest") > 0))
    return both.select("month_year", F.col("present_interest").cast("bigint"), F.col("removed_interest").cast("bigint"),
                       round_half_up(pct(F.col("removed_interest"), F.col("removed_interest") + F.col("present_interest")), 2)
                       .alias("removed_percentage"))


def filtered(clean: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Rows of interests that are present and not sparse, cleaned columns unchanged."""
    return flag_sparse(clean, min_months).filter(~F.col("sparse")).select(*METRIC_COLUMNS)


def retained_by_month(clean: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    return filtered(clean, min_months).groupBy("month_year").agg(
        F.count_distinct("interest_id").cast("bigint").alias("unique_present_interest"))


def _month_composition(filt: DataFrame, imap: DataFrame) -> DataFrame:
    return (with_map(filt, imap, "interest_name").groupBy("month_year", "interest_id", "interest_name")
            .agg(F.max("composition").alias("max_composition")))


def _best_month(per_month: DataFrame, highest: bool) -> DataFrame:
    """One row per interest: its month with the highest (or lowest) composition, ties to the
    earliest month. A partial/final aggregate per interest, no window."""
    sign = -1 if highest else 1
    pick = F.min_by(F.struct("month_year", "max_composition"),
                    F.struct((F.col("max_composition") * sign).alias("c"), F.col("month_year")))
    best = per_month.groupBy("interest_id", "interest_name").agg(pick.alias("b"))
    return best.select(F.col("b.month_year").alias("month_year"), "interest_id", "interest_name",
                       F.col("b.max_composition").alias("max_composition"))


def top_composition(filt: DataFrame, imap: DataFrame, k: int = 10, best_month_per_interest: bool = False) -> DataFrame:
    """The k interest-months with the highest composition; an interest can fill several places,
    as published. ``best_month_per_interest=True`` ranks each interest by its best month only."""
    per_month = _month_composition(filt, imap)
    if best_month_per_interest:
        per_month = _best_month(per_month, highest=True)
    return top_k(per_month, "max_composition", k, ["month_year", "interest_id", "interest_name"])


def bottom_composition(filt: DataFrame, imap: DataFrame, k: int = 10,
                       best_month_per_interest: bool = False) -> DataFrame:
    """The k interest-months with the lowest composition; ``best_month_per_interest=True``
    ranks each interest by its lowest month only."""
    per_month = _month_composition(filt, imap)
    if best_month_per_interest:
        per_month = _best_month(per_month, highest=False)
    return top_k(per_month, "max_composition", k, ["month_year", "interest_id", "interest_name"],
                 descending=False)


def biggest_movers(filt: DataFrame, imap: DataFrame, k: int = 5) -> DataFrame:
    """The k interests whose monthly composition rose most from their first month to their
    last (ties to the smaller interest id, then name). A month's composition is its highest
    value; first and last months come from ``min_by``/``max_by`` aggregates per interest, so
    no window orders an interest's months."""
    per_month = _month_composition(filt, imap)
    ends = per_month.groupBy("interest_id", "interest_name").agg(
        F.min_by(F.struct("month_year", "max_composition"), F.col("month_year")).alias("first"),
        F.max_by(F.struct("month_year", "max_composition"), F.col("month_year")).alias("last"))
    movers = ends.select(
        "interest_id", "interest_name", F.col("first.month_year").alias("first_month"),
        F.col("first.max_composition").alias("first_composition"), F.col("last.month_year").alias("last_month"),
        F.col("last.max_composition").alias("last_composition"),
        (F.col("last.max_composition") - F.col("first.max_composition")).alias("composition_change"))
    return top_k(movers, "composition_change", k, ["interest_id", "interest_name"])


def best_avg_rank(filt: DataFrame, imap: DataFrame, k: int = 5) -> DataFrame:
    per = with_map(filt, imap, "interest_name").groupBy("interest_id", "interest_name").agg(
        F.avg("ranking").alias("avg_rank"))
    return top_k(per, "avg_rank", k, ["interest_id", "interest_name"], descending=False)


def most_volatile(filt: DataFrame, imap: DataFrame, k: int = 5) -> DataFrame:
    per = with_map(filt, imap, "interest_name").groupBy("interest_id", "interest_name").agg(
        round_half_up(F.stddev_pop("percentile_ranking"), 2).alias("stdev_ranking"))
    return top_k(per, "stdev_ranking", k, ["interest_id", "interest_name"])


def volatile_extremes(filt: DataFrame, imap: DataFrame, k: int = 5) -> DataFrame:
    """For the k most volatile interests, every pairing of a month holding the lowest and a
    month holding the highest percentile ranking. One aggregate per interest carries its
    deviation and its (percentile, month) pairs, as many as it has months."""
    per = filt.groupBy("interest_id").agg(F.stddev_pop("percentile_ranking").alias("deviation"),
                                          F.collect_set(F.struct("percentile_ranking", "month_year")).alias("held"))
    named = with_map(per, imap, "interest_name").withColumn("stdev_ranking", round_half_up(F.col("deviation"), 2))
    top = top_k(named, "stdev_ranking", k, ["interest_id", "interest_name"])
    lo, hi = F.array_min("held.percentile_ranking"), F.array_max("held.percentile_ranking")

    def months(at: Column) -> Column:
        return F.transform(F.filter("held", lambda x: x["percentile_ranking"] == at), lambda x: x["month_year"])

    lows = top.select("interest_id", "interest_name", lo.alias("min_percentile"), hi.alias("max_percentile"),
                      F.explode(months(lo)).alias("min_year"), months(hi).alias("highs"))
    return lows.select("interest_id", "interest_name", "min_year", "min_percentile", F.explode("highs").alias("max_year"), "max_percentile")


def index_table(clean: DataFrame) -> DataFrame:
    """Cleaned rows plus avg_composition = composition / index_value, exact decimal division
    rounded half up to 2 places; NULL for a zero or missing index."""
    q = F.try_divide(F.col("composition").cast("decimal(22,12)"),
                     F.nullif(F.col("index_value"), F.lit(0.0)).cast("decimal(22,12)"))
    return clean.withColumn("avg_composition", F.round(q, 2).cast("decimal(18,2)"))


def monthly_top(index: DataFrame, imap: DataFrame, k: int = 10) -> DataFrame:
    joined = with_map(index, imap, "interest_name")
    ranked = rank_top(joined, ["month_year"], "avg_composition", k)
    return ranked.select("interest_id", "interest_name", "month_year", "avg_composition",
                         F.col("ranks").cast("int"))


def _calendar_leader(leaders: DataFrame, start: date, end: date) -> DataFrame:
    one = leaders.groupBy("month_year").agg(
        F.min_by(F.struct("interest_id", "interest_name", "m"), F.col("__id")).alias("x")).select("month_year", "x.*")
    one = one.withColumn("__mi", F.year("month_year") * 12 + F.month("month_year"))
    w = Window.orderBy("__mi")

    def label(back):
        at = w.rangeBetween(-back, -back)
        return F.concat(F.first("interest_name").over(at), F.lit(" : "), F.first("m").over(at).cast("string"))

    frame = w.rangeBetween(-2, 0)
    out = one.select(
        "month_year", "interest_id", "interest_name", F.col("m").alias("max_index_composition"),
        _mean_2dp(F.sum("m").over(frame), F.count("m").over(frame)).alias("three_month_moving_avg"),
        label(1).alias("one_month_ago"), label(2).alias("two_month_ago"))
    return out.filter(F.col("month_year").between(F.lit(start), F.lit(end)))


def top_frequency(top: DataFrame) -> DataFrame:
    per_name = top.groupBy("interest_name").agg(F.count(F.lit(1)).cast("bigint").alias("counts"))
    pairs = top.select("interest_id", "interest_name").distinct()
    return pairs.join(per_name, "interest_name").select("interest_id", "interest_name", "counts")


def _mean_2dp(total, n):
    """Exact mean of a decimal column rounded half up to 2 places, as decimal(18,2)."""
    return F.round(total.cast("decimal(38,2)") / n.cast("decimal(20,0)"), 2).cast("decimal(18,2)")


def top_average(top: DataFrame) -> DataFrame:
    per = top.groupBy("month_year").agg(F.sum("avg_composition").alias("s"), F.count("avg_composition").alias("n"))
    return per.select("month_year", _mean_2dp(F.col("s"), F.col("n")).alias("avg_monthly_comp"))


def rolling_leader(index: DataFrame, imap: DataFrame, start: date = date(2018, 9, 1),
                   end: date = date(2019, 8, 1), one_per_month: bool = False) -> DataFrame:
    """Each month's leading interest by avg_composition with a 3-row moving average of the
    leading value and the two previous leaders as 'name : value'.

    The monthly maximum is taken over all index rows; leaders must have a map entry. The
    windows run over the few leader rows in (month_year, interest_id) order, and the date
    range is applied after them, so the first months in range still see earlier leaders.
    As published, tied leaders and missing months shift the row windows;
    ``one_per_month=True`` keeps one leader per month (the smallest id) and runs the windows
    over calendar months, so the average covers the present months among the last three and
    a previous leader is NULL when that month had none.
    """
    best = index.groupBy("month_year").agg(F.max("avg_composition").alias("m"))
    leaders = (index.join(best, "month_year").filter(F.col("avg_composition") == F.col("m"))
               .select("month_year", "interest_id", "m"))
    leaders = with_map(leaders, imap, "interest_name")
    if one_per_month:
        return _calendar_leader(leaders, start, end)
    w = Window.orderBy("month_year", "interest_id")
    frame = w.rowsBetween(-2, 0)
    prev_label = F.concat(F.coalesce(F.lag("interest_name").over(w), F.lit("")), F.lit(" : "),
                          F.coalesce(F.lag("m").over(w).cast("string"), F.lit("")))
    out = leaders.select(
        "month_year", "interest_id", "interest_name", F.col("m").alias("max_index_composition"),
        _mean_2dp(F.sum("m").over(frame), F.count("m").over(frame)).alias("three_month_moving_avg"),
        prev_label.alias("one_month_ago"))
    out = out.withColumn("two_month_ago", F.lag("one_month_ago").over(w))
    return out.filter(F.col("month_year").between(F.lit(start), F.lit(end)))


def overall_ranking(clean: DataFrame) -> DataFrame:
    """Every cleaned record with its rank by composition within its month, equal ones sharing a rank, and the percentile that gives."""
    place = count_before(clean, ["month_year"], "composition", width=0.1, descending=True)
    rank = F.col("before") + 1
    return clean.join(place, ["month_year", "composition"]).select(
        "month_year", "interest_id", "composition", "ranking", rank.cast("bigint").alias("overall_ranking"),
        (F.lit(100.0) * (F.lit(1.0) - (rank - 1) / F.col("total"))).alias("overall_percentile"))


# ---------------------------------------------------------------- jobs over a table folder

def _read(spark, root, name):
    from tallyho.sources import read_table
    return read_table(spark, root, name)


def _store(spark, df, table):
    from tallyho.session import shared_dir
    from tallyho.sources import store_and_read
    return store_and_read(df, f"{shared_dir(spark)}/tables", table)


def _clean(spark, root):
    return clean_metrics(_read(spark, root, "interest_metrics"))


def _map(spark, root):
    return _read(spark, root, "interest_map")


def interests_clean_metrics(spark, root):
    """Cleans the vendor metrics and stores them as the current cleaned metrics table."""
    return _store(spark, _clean(spark, root), "interests_clean_metrics")


def interests_records_by_month(spark, root):
    return records_by_month(_read(spark, root, "interest_metrics"))


def interests_id_coverage(spark, root):
    return id_coverage(_clean(spark, root), _map(spark, root))


def interests_records_by_id(spark, root):
    return records_by_id(_clean(spark, root), _map(spark, root))


def interests_enriched_lookup(spark, root, interest: int = 7):
    return enriched_lookup(_clean(spark, root), _map(spark, root), interest)


def interests_before_creation(spark, root):
    return before_creation(_clean(spark, root), _map(spark, root))


def interests_month_count(spark, root):
    return month_count(_clean(spark, root))


def interests_always_present(spark, root):
    return always_present(_clean(spark, root))


def interests_coverage_curve(spark, root):
    return coverage_curve(_clean(spark, root))


def interests_sparse_rows(spark, root):
    return sparse_rows(_clean(spark, root))


def interests_removal_impact(spark, root):
    return removal_impact(_clean(spark, root))


def interests_retained_by_month(spark, root):
    return retained_by_month(_clean(spark, root))


def interests_filtered(spark, root):
    """Stores the metrics of non-sparse interests as the current filtered table."""
    return _store(spark, filtered(_clean(spark, root)), "interests_filtered")


def _filtered(spark, root):
    return filtered(_clean(spark, root))


def interests_biggest_movers(spark, root):
    return biggest_movers(_filtered(spark, root), _map(spark, root))


def interests_top_composition(spark, root):
    return top_composition(_filtered(spark, root), _map(spark, root))


def interests_bottom_composition(spark, root):
    return bottom_composition(_filtered(spark, root), _map(spark, root))


def interests_best_avg_rank(spark, root):
    return best_avg_rank(_filtered(spark, root), _map(spark, root))


def interests_most_volatile(spark, root):
    return most_volatile(_filtered(spark, root), _map(spark, root))


def interests_volatile_extremes(spark, root):
    return volatile_extremes(_filtered(spark, root), _map(spark, root))


def interests_index_table(spark, root):
    """Stores the cleaned metrics with their average composition as the current index table."""
    return _store(spark, index_table(_clean(spark, root)), "interests_index_table")


def _index(spark, root):
    return index_table(_clean(spark, root))


def interests_monthly_top(spark, root):
    return monthly_top(_index(spark, root), _map(spark, root))


def interests_top_frequency(spark, root):
    return top_frequency(monthly_top(_index(spark, root), _map(spark, root)))


def interests_top_average(spark, root):
    return top_average(monthly_top(_index(spark, root), _map(spark, root)))


def interests_rolling_leader(spark, root):
    return rolling_leader(_index(spark, root), _map(spark, root))


def interests_overall_ranking(spark, root):
    return overall_ranking(_clean(spark, root))


# ------------------------------------ the same results as SQL (DuckDB dialect), for the tests

_CLEAN = """d AS (SELECT DISTINCT * FROM interest_metrics),
b AS (SELECT _month, _year, interest_id, composition, index_value, ranking, percentile_ranking,
        CASE WHEN TRY_CAST(_month AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(_year AS INTEGER) IS NOT NULL
             THEN make_date(TRY_CAST(_year AS INTEGER), TRY_CAST(_month AS INTEGER), 1) END AS month_year FROM d),
c AS (SELECT * FROM b WHERE month_year IS NOT NULL)"""
_SPARSE = _CLEAN + """,
pi AS (SELECT interest_id, COUNT(DISTINCT month_year) < 6 AS sparse FROM c WHERE interest_id IS NOT NULL GROUP BY 1),
fl AS (SELECT c.*, pi.sparse FROM c LEFT JOIN pi USING (interest_id)),
f AS (SELECT _month, _year, interest_id, composition, index_value, ranking, percentile_ranking, month_year
      FROM fl WHERE sparse = false),
fm AS (SELECT f.*, m.interest_name FROM f JOIN interest_map m ON TRY_CAST(f.interest_id AS BIGINT) = m.id)"""
_INDEX = _CLEAN + """,
sc AS (SELECT *, CAST(CAST(composition AS DECIMAL(18,4)) * 10000 AS HUGEINT) AS ci,
                CAST(CAST(index_value AS DECIMAL(18,4)) * 10000 AS HUGEINT) AS ii FROM c),
ix AS (SELECT _month, _year, interest_id, composition, index_value, ranking, percentile_ranking, month_year,
         CAST(CASE WHEN ii <> 0 THEN sign(ci) * sign(ii) * ((200 * abs(ci) + abs(ii)) // (2 * abs(ii))) / 100.0 END
              AS DECIMAL(18,2)) AS avg_composition FROM sc),
j AS (SELECT ix.*, m.interest_name FROM ix JOIN interest_map m ON TRY_CAST(ix.interest_id AS BIGINT) = m.id),
top AS (SELECT interest_id, interest_name, month_year, avg_composition,
          CAST(RANK() OVER (PARTITION BY month_year ORDER BY avg_composition DESC NULLS LAST) AS INTEGER) AS ranks FROM j
        QUALIFY ranks <= 10)"""

INTERESTS_CLEAN_METRICS_SQL = "WITH " + _CLEAN + " SELECT * FROM c"

INTERESTS_RECORDS_BY_MONTH_SQL = "WITH " + _CLEAN + """
SELECT month_year, CAST(COUNT(*) AS BIGINT) AS records FROM b GROUP BY 1"""

INTERESTS_ID_COVERAGE_SQL = "WITH " + _CLEAN + """,
mi AS (SELECT DISTINCT TRY_CAST(interest_id AS BIGINT) AS id FROM c WHERE TRY_CAST(interest_id AS BIGINT) IS NOT NULL),
pi AS (SELECT DISTINCT id FROM interest_map WHERE id IS NOT NULL)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM mi WHERE id NOT IN (SELECT id FROM pi)) AS ids_not_in_maps,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM pi WHERE id NOT IN (SELECT id FROM mi)) AS ids_not_in_metrics"""

INTERESTS_RECORDS_BY_ID_SQL = "WITH " + _CLEAN + """
SELECT m.id, m.interest_name, CAST(COUNT(*) AS BIGINT) AS count
FROM c JOIN interest_map m ON TRY_CAST(c.interest_id AS BIGINT) = m.id GROUP BY 1, 2"""

INTERESTS_ENRICHED_LOOKUP_SQL = "WITH " + _CLEAN + """
SELECT c._month, c._year, c.month_year, c.interest_id, c.composition, c.index_value, c.ranking, c.percentile_ranking,
       m.interest_name, m.interest_summary, m.created_at, m.last_modified
FROM c JOIN interest_map m ON TRY_CAST(c.interest_id AS BIGINT) = m.id WHERE m.id = 7"""

INTERESTS_BEFORE_CREATION_SQL = "WITH " + _CLEAN + """
SELECT c._month, c._year, c.month_year, c.interest_id, c.composition, c.index_value, c.ranking, c.percentile_ranking,
       m.id, m.interest_name, m.interest_summary, m.created_at, m.last_modified
FROM c JOIN interest_map m ON TRY_CAST(c.interest_id AS BIGINT) = m.id WHERE CAST(c.month_year AS TIMESTAMP) < m.created_at"""

INTERESTS_MONTH_COUNT_SQL = "WITH " + _CLEAN + """
SELECT CAST(COUNT(DISTINCT month_year) AS BIGINT) AS month_count FROM c"""

INTERESTS_ALWAYS_PRESENT_SQL = "WITH " + _CLEAN + """
SELECT interest_id FROM c WHERE interest_id IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT month_year) = (SELECT COUNT(DISTINCT month_year) FROM c)"""

INTERESTS_COVERAGE_CURVE_SQL = "WITH " + _CLEAN + """,
pi AS (SELECT interest_id, COUNT(*) AS month_count FROM c WHERE interest_id IS NOT NULL GROUP BY 1),
pc AS (SELECT month_count, COUNT(*) AS interest_count FROM pi GROUP BY 1),
cu AS (SELECT month_count, interest_count,
         ROUND(CAST(100.0::DOUBLE * SUM(interest_count) OVER (ORDER BY month_count DESC ROWS UNBOUNDED PRECEDING)
               / SUM(interest_count) OVER () AS DECIMAL(38,12)), 2)::DOUBLE AS cumulative_percent FROM pc)
SELECT CAST(month_count AS BIGINT) AS month_count, CAST(interest_count AS BIGINT) AS interest_count, cumulative_percent
FROM cu WHERE cumulative_percent > 90"""

INTERESTS_SPARSE_ROWS_SQL = "WITH " + _SPARSE + """
SELECT CAST(COUNT(*) FILTER (WHERE sparse) AS BIGINT) AS interest_record_to_remove FROM fl"""

INTERESTS_REMOVAL_IMPACT_SQL = "WITH " + _SPARSE + """,
pm AS (SELECT month_year, COUNT(*) FILTER (WHERE NOT sparse) AS p, COUNT(*) FILTER (WHERE sparse) AS r FROM fl GROUP BY 1)
SELECT month_year, CAST(p AS BIGINT) AS present_interest, CAST(r AS BIGINT) AS removed_interest,
       ROUND(CAST(100.0::DOUBLE * r / (r + p) AS DECIMAL(38,12)), 2)::DOUBLE AS removed_percentage
FROM pm WHERE p > 0 AND r > 0"""

INTERESTS_RETAINED_BY_MONTH_SQL = "WITH " + _SPARSE + """
SELECT month_year, CAST(COUNT(DISTINCT interest_id) AS BIGINT) AS unique_present_interest FROM f GROUP BY 1"""

INTERESTS_FILTERED_SQL = "WITH " + _SPARSE + " SELECT * FROM f"

_MONTH_COMP = """, mc AS (SELECT month_year, interest_id, interest_name, MAX(composition) AS max_composition
  FROM fm GROUP BY 1, 2, 3)"""

INTERESTS_TOP_COMPOSITION_SQL = "WITH " + _SPARSE + _MONTH_COMP + """
SELECT * FROM mc ORDER BY max_composition DESC NULLS LAST, month_year, interest_id, interest_name LIMIT 10"""

INTERESTS_BIGGEST_MOVERS_SQL = "WITH " + _SPARSE + _MONTH_COMP + """,
e AS (SELECT interest_id, interest_name, MIN(month_year) AS first_month, MAX(month_year) AS last_month FROM mc GROUP BY 1, 2),
m AS (SELECT e.interest_id, e.interest_name, e.first_month, f.max_composition AS first_composition,
             e.last_month, l.max_composition AS last_composition, l.max_composition - f.max_composition AS composition_change
      FROM e JOIN mc f ON f.interest_id = e.interest_id AND f.interest_name = e.interest_name AND f.month_year = e.first_month
             JOIN mc l ON l.interest_id = e.interest_id AND l.interest_name = e.interest_name AND l.month_year = e.last_month)
SELECT * FROM m ORDER BY composition_change DESC NULLS LAST, interest_id, interest_name LIMIT 5"""

INTERESTS_BOTTOM_COMPOSITION_SQL = "WITH " + _SPARSE + _MONTH_COMP + """
SELECT * FROM mc ORDER BY max_composition ASC NULLS LAST, month_year, interest_id, interest_name LIMIT 10"""

INTERESTS_BEST_AVG_RANK_SQL = "WITH " + _SPARSE + """
SELECT interest_id, interest_name, AVG(ranking)::DOUBLE AS avg_rank FROM fm GROUP BY 1, 2
ORDER BY avg_rank ASC NULLS LAST, interest_id, interest_name LIMIT 5"""

_VOLATILE = """, v AS (SELECT interest_id, interest_name,
  ROUND(CAST(stddev_pop(percentile_ranking) AS DECIMAL(38,12)), 2)::DOUBLE AS stdev_ranking FROM fm GROUP BY 1, 2
  ORDER BY stdev_ranking DESC NULLS LAST, interest_id, interest_name LIMIT 5)"""

INTERESTS_MOST_VOLATILE_SQL = "WITH " + _SPARSE + _VOLATILE + " SELECT * FROM v"

INTERESTS_VOLATILE_EXTREMES_SQL = "WITH " + _SPARSE + _VOLATILE + """,
r AS (SELECT f.*, v.interest_name, MIN(percentile_ranking) OVER (PARTITION BY f.interest_id) AS lo,
             MAX(percentile_ranking) OVER (PARTITION BY f.interest_id) AS hi FROM f JOIN v USING (interest_id)),
lows AS (SELECT DISTINCT interest_id, interest_name, month_year AS min_year, lo AS min_percentile FROM r WHERE percentile_ranking = lo),
highs AS (SELECT DISTINCT interest_id, month_year AS max_year, hi AS max_percentile FROM r WHERE percentile_ranking = hi)
SELECT lows.interest_id, interest_name, min_year, min_percentile, max_year, max_percentile FROM lows JOIN highs USING (interest_id)"""

INTERESTS_INDEX_TABLE_SQL = "WITH " + _INDEX + """
SELECT _month, _year, interest_id, composition, index_value, ranking, percentile_ranking, month_year, avg_composition FROM ix"""

INTERESTS_MONTHLY_TOP_SQL = "WITH " + _INDEX + " SELECT * FROM top"

INTERESTS_TOP_FREQUENCY_SQL = "WITH " + _INDEX + """,
pn AS (SELECT interest_name, COUNT(*) AS counts FROM top GROUP BY 1)
SELECT DISTINCT t.interest_id, t.interest_name, CAST(pn.counts AS BIGINT) AS counts FROM top t JOIN pn USING (interest_name)"""

INTERESTS_TOP_AVERAGE_SQL = "WITH " + _INDEX + """,
s AS (SELECT month_year, SUM(CAST(avg_composition * 100 AS HUGEINT)) AS cents, COUNT(avg_composition) AS n FROM top GROUP BY 1)
SELECT month_year, CAST(((2 * cents + n) // (2 * n)) / 100.0 AS DECIMAL(18,2)) AS avg_monthly_comp FROM s"""

INTERESTS_ROLLING_LEADER_SQL = "WITH " + _INDEX + """,
mx AS (SELECT month_year, MAX(avg_composition) AS m FROM ix GROUP BY 1),
ld AS (SELECT ix.month_year, ix.interest_id, mp.interest_name, mx.m FROM ix JOIN mx USING (month_year)
       JOIN interest_map mp ON TRY_CAST(ix.interest_id AS BIGINT) = mp.id WHERE ix.avg_composition = mx.m),
w AS (SELECT *, SUM(CAST(m * 100 AS HUGEINT)) OVER (ORDER BY month_year, interest_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
             COUNT(m) OVER (ORDER BY month_year, interest_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
             COALESCE(LAG(interest_name) OVER (ORDER BY month_year, interest_id), '') || ' : ' ||
             COALESCE(CAST(LAG(m) OVER (ORDER BY month_year, interest_id) AS VARCHAR), '') AS one_month_ago FROM ld),
w2 AS (SELECT *, LAG(one_month_ago) OVER (ORDER BY month_year, interest_id) AS two_month_ago FROM w)
SELECT month_year, interest_id, interest_name, m AS max_index_composition,
       CAST(((2 * s3 + n3) // (2 * n3)) / 100.0 AS DECIMAL(18,2)) AS three_month_moving_avg, one_month_ago, two_month_ago
FROM w2 WHERE month_year BETWEEN DATE '2018-09-01' AND DATE '2019-08-01'"""

INTERESTS_OVERALL_RANKING_SQL = INTERESTS_CLEAN_METRICS_SQL.replace("SELECT * FROM c", "") + """
SELECT month_year, interest_id, composition, ranking, CAST(RANK() OVER w AS BIGINT) AS overall_ranking,
       100.0::DOUBLE * (1.0::DOUBLE - (RANK() OVER w - 1) / CAST(COUNT(*) OVER (PARTITION BY month_year) AS DOUBLE)) AS overall_percentile
FROM c WINDOW w AS (PARTITION BY month_year ORDER BY composition DESC)"""
