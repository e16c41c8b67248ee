"""Allow and block rules on URLs, looked up by hashed host suffixes and path prefixes.

A URL is expanded into every expression a rule could have been written as: each suffix of its host
with each prefix of its path that is as long as some rule's path. Expressions meet the rules in an
equality join on short hash prefixes; the full digests then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.tables import table_path

#: Host, path and verdict of the rules that the job applies.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null and for text without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.length(F.substring_index(url, "://", 1)) + 4, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (url) with ``host``, ``path``, the ``rule`` that decided and its ``verdict``.

    A rule (host, path, verdict) fits its host and all subdomains of it, for paths that start with its
    own. The longest fitting rule decides; of equally long ones, the one with the longer host. Where
    a rule is listed with both verdicts, ``block`` counts. A URL that no rule fits has a null ``rule``
    and the ``default`` verdict. Rules with a null part are ignored. Columns of ``urls`` with the names
    of results are replaced.
    """
    rules = rules.where("host || path || verdict is not null")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]  # few: no longer than a path
    listed = rules.groupBy(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length")).agg(F.max("verdict").alias("verdict"))
    listed = listed.withColumn("digest", F.sha2("rule", 256)).withColumn("key", F.substring("digest", 1, PREFIX_DIGITS))

    host, path = host_and_path(F.col("url"))
    parsed = urls.select("url").where("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.concat(s, F.substring(F.col("path"), F.lit(1), n)))))
    asked = parsed.select("url", F.explode(F.array_distinct(expressions)).alias("expression")).select("url", F.sha2("expression", 256).alias("asked"))
    met = asked.withColumn("key", F.substring("asked", 1, PREFIX_DIGITS)).join(listed, "key").where("asked = digest")
    order = F.struct(F.length("rule"), "host_length", "verdict")
    best = met.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), order).alias("found"))

    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*kept).alias("row"), "url")  # names in the row cannot clash with those of the answer
    return rows.join(best, "url", "left").select(
        "row.*", host.alias("host"), path.alias("path"), F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
