"""Whitening of embeddings: their main directions, each scaled to unit variance.

Every partition keeps an eigendecomposition of the vectors it has seen and updates it with each one;
the partitions' results are merged by the same updates, in a tree. The eigenvectors found this way are
then refined: one more pass measures the covariance between them, and its own eigenvectors correct
what rounding has added up to over many updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.spectra import EPS, Spectrum
from tallyho.llm.vectors import SCALE, is_finite, lists, matrix, scaled
from tallyho.session import shared_dir
from tallyho.sources.tables import store_and_read, table_path

COMPONENTS = 4
#: Spectra that one task merges.
FAN_IN = 32
SPECTRUM = "part int, n bigint, mean array<double>, values array<double>, axes array<double>"


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), pa.array([s.n]), lists(s.mean[None]), lists(s.values[None]), lists(s.axes.reshape(1, -1))]
    return pa.record_batch(columns, ["part", "n", "mean", "values", "axes"])


def spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of the column ``x`` of ``vectors``, all of ``size`` components."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = Spectrum.empty(size), 0
        for batch in batches:
            for x in matrix(batch["x"]).astype(float):
                found.add(x)
            part = batch["part"][0].as_py() if batch.num_rows else part
        if found.n:
            yield _row(part, found)

    def merged(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        found = Spectrum.empty(size)
        for r in rows.to_pylist():
            found.merge(Spectrum(r["n"], np.array(r["mean"]), np.array(r["values"]), np.array(r["axes"]).reshape(size, size)))
        return pa.Table.from_batches([_row(rows["part"][0].as_py() // FAN_IN, found)])

    found = vectors.select(F.spark_partition_id().alias("part"), "x").mapInArrow(of_partition, SPECTRUM).checkpoint()
    while found.count() > 1:
        found = found.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merged, SPECTRUM).checkpoint()
    r = found.first()
    return Spectrum(r["n"], np.array(r["mean"]), np.array(r["values"]), np.array(r["axes"]).reshape(size, size))


def covariance_along(vectors: DataFrame, n: int, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the ``n`` rows of ``vectors`` (x) along the columns of ``axes``, centred before multiplying."""
    width = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            along = (matrix(batch["x"]) - centre) @ axes
            total += along.T @ along
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "total"])

    sums = vectors.select("x").mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    found = np.zeros(width * width)
    for r in sums.collect():  # width x width numbers, whatever the number of vectors
        found[r["at"]] = r["total"]
    return found.reshape(width, width) / n


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row, the sum of the squares of n * x - sums, exact; None where that exceeds 64 bits."""
    most = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums)) if x.size else 0
    if most * most * x.shape[1] < 2**63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [d if d < 2**63 else None for d in exact]


def whiten(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) from ``embeddings`` (vec_id, embedding).

    Vectors that are null or empty, or hold null or non-finite components, are left out. The others are scaled to
    whole numbers. Each different vector counts once in the ``n`` that the directions are fitted on, so copies pull
    them nowhere. There is a row per vector, repeated ones too, and component: its ``whitened`` coordinate, null
    where the vectors do not differ in that direction, and the share of the variance it has ``explained``.
    ``deviation`` is the squared distance of n times the vector from the sum of all, null beyond 64 bits.
    ``identity_error`` is how far the covariance of the whitened coordinates, measured once more, is off the identity
    at most. Vectors of different lengths are whitened apart.
    """
    spark = embeddings.sparkSession
    usable = is_finite(F.col("embedding")) & (F.size("embedding") > 0)
    rows = embeddings.where(usable).select("vec_id", scaled(F.col("embedding"), scale).alias("x"))
    different = store_and_read(rows.select("x").distinct(), shared_dir(spark), "different-vectors")
    sizes = [r[0] for r in different.select(F.size("x").alias("size")).distinct().orderBy("size").collect()]
    kind = rows.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    found = spark.createDataFrame([], result)
    for size in sizes:
        of_size = F.size("x") == size
        found = found.union(_whitened(rows.where(of_size), different.where(of_size), size, components, result))
    return found


def _whitened(rows: DataFrame, different: DataFrame, size: int, components: int, result: str) -> DataFrame:
    start = spectrum(different, size)
    sums = [int(s) for s in different.select(F.array(*(F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size)))).first()[0]]
    n, centre = start.n, np.array([s / start.n for s in sums])
    axes, _ = np.linalg.qr(start.axes)
    inner = covariance_along(different, n, centre, axes)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    varied = values[order] > size * EPS * max(values.max(), 0)
    total = float(np.trace(inner))
    explained = [float(values[i] / total) if total > 0 else 0.0 for i in order]
    main = axes @ turn[:, order] / np.sqrt(np.where(varied, values[order], np.inf))
    error = float(np.abs(covariance_along(different, n, centre, main[:, varied]) - np.eye(varied.sum())).max()) if varied.any() else None
    width = len(order)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            whitened = np.where(varied, (x - centre) @ main, np.nan).ravel()
            each = np.repeat(np.arange(len(x)), width)
            count = len(each)
            yield pa.record_batch([
                batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))), pa.array(np.full(count, n)),
                pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)), pa.array(whitened, from_pandas=True),
                pa.array(np.tile(explained, len(x))), pa.array([error] * count, pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, result)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every embedding along the four main directions, scaled to unit variance."""
    return whiten(spark.read.parquet(table_path(root, "embeddings")))
