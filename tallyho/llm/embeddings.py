"""Near-duplicate embeddings by cross-polytope hashing.

A hash rotates a vector at random (signs and fast Hadamard transforms) and names the axis that then
lies closest to it. Several hashes make a bucket, several tables of buckets make up for near vectors
that fall apart in one, and every vector also visits the buckets in which one hash takes its second
best axis. Vectors that meet are compared by exact cosine.

The number of hashes grows with the number of vectors, so that unlike vectors seldom meet, and the
number of tables follows from how often pairs at the similarity limit meet in a simulation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.graph import connected_components, spanning_labels
from tallyho.session import shared_dir
from tallyho.sources.tables import table_path

COSINE = 0.95
#: Share of pairs right at the limit that may be missed; closer pairs are missed less.
MISSED = 0.01
#: Vectors of one bucket that a task compares at a time; a larger bucket is dealt out in pairs of such blocks.
BLOCK_ROWS = 512


@lru_cache(maxsize=8)
def _signs(tables: int, hashes: int, size: int) -> np.ndarray:
    return np.random.default_rng(1).choice([-1.0, 1.0], (tables, hashes, 3, size))


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for s in signs:
        x = x * s
        step = 1
        while step < x.shape[1]:
            x = x.reshape(len(x), -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
    return x


def buckets(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """The buckets each row visits, by table: its own and, per hash, the one with the second best axis there."""
    size = 1 << max(x.shape[1] - 1, 0).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    found = np.empty((len(x), tables, 1 + hashes), np.int64)
    line = np.arange(len(x))
    for t, of_table in enumerate(_signs(tables, hashes, size)):
        best, second = np.empty((2, hashes, len(x)), np.int64)
        for h, signs in enumerate(of_table):
            y = _rotate(x, signs)
            far = np.abs(y)
            for axes in (best, second):
                at = far.argmax(axis=1)
                axes[h] = 2 * at + (y[line, at] < 0)
                far[line, at] = -1
        weight = (2 * size) ** np.arange(hashes)[:, None]
        own = (best * weight).sum(axis=0)
        found[:, t] = (np.vstack([own, own + (second - best) * weight]) + t * (2 * size) ** hashes).T
    return found


def tables_needed(size: int, hashes: int, cosine: float = COSINE, missed: float = MISSED, pairs: int = 4_000) -> int:
    """Tables in which a pair with exactly this cosine meets at least once, but for a share of ``missed``."""
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(2, pairs, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    x, y = buckets(a, 1, hashes)[:, 0], buckets(cosine * a + np.sqrt(1 - cosine**2) * b, 1, hashes)[:, 0]
    met = (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean()
    return int(np.ceil(np.log(missed) / np.log(max(1 - met, 1e-9)))) or 1


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(flat), -1)


def _compare(rows: pa.Table, cosine: float, tables: int) -> pa.Table:
    """The links among rows of whole bucket blocks: links per vector, and one neighbour to hold groups together."""
    node, weight, side = (rows[c].to_numpy() for c in ("node", "n", "side"))
    x, visits = _matrix(rows["embedding"]), _matrix(rows["visits"], np.int64).reshape(len(node), tables, -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    bucket, low, high = (rows[c].to_numpy() for c in ("bucket", "low", "high"))
    edges = np.flatnonzero(np.r_[True, (np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0), True])
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
        split = start + int(np.searchsorted(side[start:stop], 1)) if low[start] != high[start] else start
        one = slice(start, split if split > start or low[start] != high[start] else stop)
        i, j = np.nonzero(x[one] @ x[split:stop].T >= cosine)
        if low[start] == high[start]:
            i, j = i[i < j], j[i < j]
        a.append(i + start)
        b.append(j + split)
    a, b = np.concatenate(a), np.concatenate(b)
    # Near vectors meet in many buckets; they count in the first table where they do, in its lowest bucket.
    table = rows["table"].to_numpy()[a]
    for t in range(tables):
        same = visits[a, t][:, :, None] == visits[b, t][:, None, :]
        first = np.where(same.any(axis=2), visits[a, t], np.iinfo(np.int64).max).min(axis=1)
        keep = np.where(table == t, first == bucket[a], (table < t) | ~same.any(axis=(1, 2)))
        a, b, table = a[keep], b[keep], table[keep]
    ids, at = np.unique(node, return_inverse=True)
    links = np.bincount(at[a], weight[b], len(ids)) + np.bincount(at[b], weight[a], len(ids))
    near = spanning_labels(at[a], at[b], len(ids))
    linked = links > 0
    return pa.table({"node": ids[linked], "links": links[linked].astype(np.int64), "near": ids[near[linked]]})


def _links(batches: Iterator[pa.RecordBatch], cosine: float, tables: int) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows as they stream in; the last, perhaps unfinished bucket block waits for the next batch."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        key = np.stack([rows[c].to_numpy() for c in ("bucket", "low", "high")])
        whole = np.flatnonzero((key != key[:, -1:]).any(axis=0))
        cut = int(whole[-1]) + 1 if len(whole) else 0
        if cut:
            yield from _compare(rows.slice(0, cut), cosine, tables).to_batches()
        rest = rows.slice(cut)
    if rest is not None:
        yield from _compare(rest, cosine, tables).to_batches()


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``embeddings`` (vec_id, embedding).

    Linked are vectors found with a cosine of at least ``cosine``, in double precision. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest vec_id reachable, the vector itself
    included, and ``kept`` marks the vector that has it. Equal vectors are compared once, whatever their
    number. Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing,
    and vectors of different lengths do not link.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    rows = embeddings.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    usable = rows.where(F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)))
    vectors = usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")).where("node is not null").checkpoint()
    found = [_of_length(vectors.where(F.size("embedding") == r["size"]), r["size"], r["count"], cosine)
             for r in vectors.groupBy(F.size("embedding").alias("size")).count().collect()]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = links.checkpoint()
    components = connected_components(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = vectors.join(totals, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _of_length(vectors: DataFrame, size: int, count: int, cosine: float) -> DataFrame:
    """(node, links, near) for the linked ones of ``count`` distinct vectors with ``size`` components."""
    axes = 2 << max(size - 1, 0).bit_length()
    hashes = next(h for h in range(1, 9) if axes**h >= count or axes ** (h + 1) > 2**50)
    tables = tables_needed(size, hashes, cosine)

    @F.arrow_udf("array<bigint>")
    def visited(embedding: pa.Array) -> pa.Array:
        x = _matrix(embedding)
        found = buckets(x / np.abs(x).max(axis=1, keepdims=True), tables, hashes).reshape(len(x), -1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    hashed = vectors.select("node", "n", "embedding", visited("embedding").alias("visits")).checkpoint()
    visits = hashed.select("node", F.posexplode("visits").alias("at", "bucket"))
    visits = visits.select("node", "bucket", F.floor(F.col("at") / (1 + hashes)).cast("int").alias("table"))
    # Only buckets with company go on, and only their vectors are shuffled.
    full = visits.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("node"), blocks)
    met = visits.join(full, "bucket").select("node", "bucket", "table", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    met = met.select("node", "bucket", "table", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    key = ["bucket", "low", "high"]
    dealt = met.join(hashed, "node").repartition(*key).sortWithinPartitions(*key, "side")
    return dealt.mapInArrow(lambda batches: _links(batches, cosine, tables), "node bigint, links bigint, near bigint")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding, whatever its label."""
    return near_vectors(spark.read.parquet(table_path(root, "embeddings")))
