"""Clustering of embeddings around centroids, with exact distances between whole numbers.

Most centroids are ruled out without looking at a vector's components. Its distances to a few pivots,
computed once, place it at the apex of a simplex over them: coordinates in a small space where the
distance between two apexes is never more than the true one, and is never less once the last
coordinate of one is mirrored. A centroid whose lower bound exceeds the least upper bound cannot be
the nearest. The centroids that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.vectors import SCALE, is_finite, lists, matrix, scaled
from tallyho.session import shared_dir
from tallyho.sources.tables import store_and_read, table_path

CENTROIDS = 40
ROUNDS = 5
SIZE = 64
#: Vectors that spread alike over all of their components need almost as many pivots before the bounds rule much out.
PIVOTS = 60
#: Components of this size or more are out of range: squared distances between such vectors may not fit 64 bits.
LIMIT = 2.0**19
#: Share of the squared lengths by which bounds are widened, far above what rounding can change.
SLACK = 1e-7
#: A pivot has to stand out of the simplex of those before it by this share of the largest distance.
LEAST_HEIGHT = 0.03
#: Vectors and candidate pairs that a task compares at a time.
BLOCK_ROWS = 8_192


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two small-integer matrices."""
    return np.stack([((x - row) ** 2).sum(axis=1) for row in y], axis=1) if len(y) else np.empty((len(x), 0), np.int64)


class Simplex:
    """A simplex over pivots, and the apex coordinates of points whose squared distances to the pivots are known."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        """Takes up to ``most`` of ``points`` as pivots: always the one that stands out most from the simplex so far."""
        chosen, heights = [0], squared_distances(points, points[:1])[:, 0].astype(float)
        floor = LEAST_HEIGHT**2 * heights.max()
        rest = (points - points[0]).astype(float)
        while len(chosen) < min(most, len(points)) and heights.max() > floor:
            chosen.append(int(heights.argmax()))
            axis = rest[chosen[-1]] / np.linalg.norm(rest[chosen[-1]])
            rest -= np.outer(rest @ axis, axis)
            heights = (rest**2).sum(axis=1)
        self.pivots = points[chosen]
        base = (self.pivots[1:] - self.pivots[0]).astype(float)
        self.lengths = (base**2).sum(axis=1)
        self.inverse = np.linalg.inv(np.linalg.cholesky(base @ base.T)) if len(base) else np.empty((0, 0))

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """A row of coordinates per row of squared distances to the pivots; the last is the height over the base."""
        squared = squared.astype(float)
        base = (squared[:, :1] + self.lengths - squared[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squared[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each row of ``x``, the squared distance to it, and how many distances that took.

    ``apexes`` and ``tops`` are the apex coordinates of ``x`` and of ``centroids``. Of equally near centroids the first counts.
    """
    lengths = (apexes**2).sum(axis=1)[:, None] + (tops**2).sum(axis=1)
    low = lengths - 2 * apexes @ tops.T
    high = low + 4 * np.outer(apexes[:, -1], tops[:, -1])
    slack = SLACK * lengths
    row, centroid = np.nonzero(low - slack <= (high + slack).min(axis=1)[:, None])
    distance = np.concatenate([((x[row[i:i + BLOCK_ROWS]] - centroids[centroid[i:i + BLOCK_ROWS]]) ** 2).sum(axis=1)
                               for i in range(0, len(row), BLOCK_ROWS)])
    order = np.lexsort((centroid, distance, row))
    first = order[np.flatnonzero(np.r_[True, np.diff(row[order]) != 0])]
    return centroid[first], distance[first], len(row)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, matrix(part["x"]), matrix(part["to_pivots"])


def cluster_vectors(embeddings: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, size: int = SIZE) -> tuple[DataFrame, DataFrame]:
    """(vec_id, cluster, distance) of the usable rows of ``embeddings`` (vec_id, embedding), and (cluster, centroid, n, inertia).

    Usable are vectors of ``size`` components, none of them null, non-finite or as large as ``LIMIT``. They are
    scaled to whole numbers. The ``k`` vectors whose ids come first by a hash are the first centroids, rows without
    vec_id last; fewer vectors make fewer clusters, and no vectors none. In each of ``rounds`` every vector joins its
    nearest centroid and every centroid with vectors moves to their mean, rounded down. ``distance`` is squared and
    ``inertia`` its sum over a cluster. Repeated rows are vectors of their own.

    Each round is one pass over a stored table that returns sums per centroid; no vector is shuffled.
    """
    spark = embeddings.sparkSession
    fits = (F.size("embedding") == size) & is_finite(F.col("embedding")) & F.forall("embedding", lambda c: F.abs(c) < LIMIT)
    rows = embeddings.where(fits).select("vec_id", scaled(F.col("embedding")).alias("x"))
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = np.array([r["x"] for r in rows.orderBy(by_hash.asc_nulls_last(), "x").limit(max(k, 2 * PIVOTS)).collect()], np.int64)
    if not len(first):
        return (rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")),
                spark.createDataFrame([], "cluster int, centroid array<bigint>, n bigint, inertia bigint"))
    centroids, simplex = first[:k], Simplex(first)

    @F.arrow_udf("array<bigint>")
    def to_pivots(x: pa.Array) -> pa.Array:
        return lists(squared_distances(matrix(x), simplex.pivots)) if len(x) else pa.array([], pa.list_(pa.int64()))

    vectors = store_and_read(rows.select("vec_id", "x", to_pivots("x").alias("to_pivots")), shared_dir(spark), "pivot-distances")

    def sums(centroids: np.ndarray):
        tops = simplex.apexes(squared_distances(centroids, simplex.pivots))

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, x, squared in _blocks(batches):
                cluster, _, _ = nearest(x, simplex.apexes(squared), centroids, tops)
                np.add.at(total, cluster, x)
                n += np.bincount(cluster, minlength=len(n))
            yield pa.record_batch([pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n), lists(total)], ["cluster", "n", "total"])

        return of

    for _ in range(rounds):
        moved = vectors.mapInArrow(sums(centroids), "cluster int, n bigint, total array<bigint>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total"))
        centroids = centroids.copy()
        for r in moved.where("n > 0").collect():
            centroids[r["cluster"]] = [t // r["n"] for t in r["total"]]

    tops = simplex.apexes(squared_distances(centroids, simplex.pivots))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, squared in _blocks(batches):
            cluster, distance, _ = nearest(x, simplex.apexes(squared), centroids, tops)
            yield pa.record_batch([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    members = vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance bigint").checkpoint()
    found = {r["cluster"]: (r["n"], r["inertia"]) for r in members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    described = [(i, c, *found.get(i, (0, 0))) for i, c in enumerate(centroids.tolist())]
    return members, spark.createDataFrame(described, "cluster int, centroid array<bigint>, n bigint, inertia bigint")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the sums of squared distances of its cluster and of all."""
    members, centroids = cluster_vectors(spark.read.parquet(table_path(root, "embeddings")))
    total = centroids.agg(F.coalesce(F.sum("inertia"), F.lit(0)).cast("bigint")).first()[0]
    described = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"),
                                 F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    # One row per centroid, so its size is known.
    return members.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).alias("inertia"), "centroid_sha256")
