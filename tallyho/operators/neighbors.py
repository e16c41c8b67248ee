"""Nearest neighbours by shared items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import shared_dir

#: Items with more owners than this are compared by combination instead of owner by owner.
POPULAR = 2000
#: About as many of the others that an owner meets through its items are counted by one task.
MET_PER_TASK = 1_000_000
#: The others that an owner meets are dealt to one more task for every so many items it has.
ITEMS_PER_PART = 10_000


def most_similar(owned: DataFrame, owner: str, item: str, places: int = 5, popular: int = POPULAR) -> DataFrame:
    """(owner, place, other, common, similarity): each owner's ``places`` most similar other owners.

    Similarity is the number of items both have over the number of items at least one has; equally similar
    owners stand in order of their ids, and owners without a common item never appear. Repeated rows count
    once, rows with a null owner or item not at all. The result is exact:

    - Owners who share an item of at most ``popular`` owners meet through it, so an owner meets at most
      ``popular`` others for each of its items.
    - All others can share popular items only. How similar they are then follows from their combination of
      popular items and their number of items, so combinations are compared, each with only its few leading owners.
      This part grows with the square of the number of different combinations, not of owners.
    """
    shared_dir(owned.sparkSession)
    rows = owned.select(F.col(owner).alias("id"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rows = rows.join(counts.where(F.col("n") > popular).select("item", F.lit(True).alias("popular")), "item", "left").checkpoint()
    # Owners: how many items they have, and which popular ones.
    owners = _numbered(rows.groupBy("id").agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list(F.when(F.col("popular"), F.col("item")))).alias("wide")))
    met = counts.where(F.col("n") <= popular).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0

    near = _by_item(rows.where(F.col("popular").isNull()).select("id", "item"), owners, places, met // MET_PER_TASK + 1)
    found = near.unionByName(_by_combination(owners.where(F.size("wide") > 0), places))
    # An owner found both ways may have rare items in common too, which only the first way counts.
    found = found.where("id <> other").groupBy("id", "other").agg(F.max("common").alias("common"), F.max("similarity").alias("similarity"))
    return _best(found, ["id"], places).select(F.col("id").alias(owner), "place", "other", "common", "similarity")


def _numbered(owners: DataFrame) -> DataFrame:
    """``owners`` with ``number``: 0, 1, ... in order of their number of items, then of their ids."""
    placed = owners.orderBy("size", "id").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of ``at`` are the partition, the lower 33 the place in it.
    part, starts, total = F.shiftright("at", 33).cast("int"), {}, 0
    for k, n in sorted(placed.groupBy(part.alias("part")).count().collect()):
        starts[k], total = total, total + n
    start = F.array(*(F.lit(starts.get(k, 0)).cast("bigint") for k in range(max(starts, default=0) + 1)))
    number = F.get(start, part) + F.col("at").bitwiseAND(F.lit(2**33 - 1))
    return placed.withColumn("number", number.cast("int" if total < 2**31 else "bigint")).drop("at")


def _by_item(rare: DataFrame, owners: DataFrame, places: int, tasks: int) -> DataFrame:
    """(id, place, other, common, similarity) among owners with an item of ``rare`` in common.

    Each owner gets the short lists of its items' owners, not a row per pair, and counts them in place. Of others
    with equally many common items, those with the lowest numbers are the most similar, so a few of each count are
    kept before ids and sizes are looked up.
    """
    parts = (F.col("size") / ITEMS_PER_PART).cast("int") + 1
    wide = F.when(F.size("wide") > 0, F.col("wide"))
    having = rare.join(owners.select("id", F.struct("number", parts.alias("parts"), wide.alias("wide")).alias("own")), "id")
    lists = having.groupBy("item").agg(F.collect_list("own").alias("all")).where(F.size("all") > 1)
    dealt = lists.select("all", F.explode("all").alias("own")).select("all", "own.*", F.explode(F.sequence(F.lit(0), F.col("own.parts") - 1)).alias("part"))
    mine = F.filter("all", lambda x: x["number"] % F.col("parts") == F.col("part"))
    dealt = dealt.withColumn("all", F.when(F.col("parts") == 1, F.col("all")).otherwise(mine)).where(F.size("all") > 0)
    wides = F.when(F.exists("all", lambda x: x["wide"].isNotNull()), F.col("all.wide"))
    dealt = dealt.select("number", "part", "wide", F.col("all.number").alias("others"), wides.alias("wides")).repartition(tasks, "number", "part")

    met = dealt.select("number", "part", "wide", "wides", F.posexplode("others").alias("at", "other")).where("number <> other")
    both = F.when(F.col("wide").isNotNull() & F.col("wides").isNotNull(), F.array_size(F.array_intersect("wide", F.get("wides", F.col("at")))))
    popular = F.coalesce(both, F.lit(0))
    counted = met.select("number", "part", "other", popular.alias("popular")).groupBy("number", "part", "other").agg(
        (F.count(F.lit(1)) + F.max("popular")).alias("common"))
    first = Window.partitionBy("number", "part", "common").orderBy("other")
    kept = counted.withColumn("n", F.row_number().over(first)).where(F.col("n") <= places).select("number", "other", "common")

    me = owners.select("number", "id", "size")
    them = owners.select(F.col("number").alias("other"), F.col("id").alias("other_id"), F.col("size").alias("other_size"))
    found = kept.join(me, "number").join(them, "other").select(
        "id", F.col("other_id").alias("other"), "common", _share(F.col("common"), F.col("size"), F.col("other_size")).alias("similarity"))
    return _best(found, ["id"], places)


def _by_combination(owners: DataFrame, places: int) -> DataFrame:
    """(id, place, other, common, similarity) among ``owners`` by their popular items alone, themselves included."""
    # Of owners with one combination, those with the fewest items are the most similar to anyone else.
    first = Window.partitionBy("wide").orderBy("size", "id")
    leaders = owners.withColumn("n", F.row_number().over(first)).where(F.col("n") <= places + 1).select(
        F.col("wide").alias("other_wide"), F.col("id").alias("other"), F.col("size").alias("other_size"))
    combinations = owners.select("wide").distinct().select("wide", F.explode("wide").alias("item"))
    others = combinations.withColumnRenamed("wide", "other_wide")
    shared = combinations.join(others, "item").groupBy("wide", "other_wide").agg(F.count(F.lit(1)).alias("common"))
    sizes = owners.select("wide", "size").distinct()
    found = sizes.join(shared.join(leaders, "other_wide"), "wide").select(
        "wide", "size", "other", "common", _share(F.col("common"), F.col("size"), F.col("other_size")).alias("similarity"))
    # One more than the places, as an owner finds itself as well.
    return owners.select("id", "wide", "size").join(_best(found, ["wide", "size"], places + 1), ["wide", "size"]).drop("wide", "size")


def _share(common: Column, size: Column, other: Column) -> Column:
    return common / (size + other - common)


def _best(found: DataFrame, group: list[str], places: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("similarity"), "other")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
