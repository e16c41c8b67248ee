"""Rank-one updates against full decompositions, and whitened coordinates against a covariance worked out at once."""

import os

import numpy as np
import pytest

from tallyho.llm import whitening
from tallyho.llm.spectra import Spectrum

DRAW = np.random.default_rng(8)
SETS = {
    "spread": DRAW.normal(size=(200, 12)) * 50,
    "flat": DRAW.normal(size=(100, 2)) @ DRAW.normal(size=(2, 9)),
    "equal eigenvalues": np.eye(15)[DRAW.integers(0, 15, 200)],
    "far apart": DRAW.normal(size=(150, 14)) * 10.0 ** -np.arange(14),
    "fewer than components": DRAW.normal(size=(4, 10)),
    "all alike": np.ones((20, 5)),
}


@pytest.mark.parametrize("name", SETS)
def test_updates_equal_a_full_decomposition(name):
    x = SETS[name]
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    parts = [Spectrum.empty(x.shape[1]) for _ in range(3)]
    for i, v in enumerate(x):
        parts[min(i % 5, 2)].add(v)
    whole = parts[0]
    for part in parts[1:]:
        whole.merge(part)
    near = dict(atol=1e-12 * max(np.abs(scatter).max(), 1), rtol=0)
    assert whole.n == len(x) and np.allclose(whole.mean, x.mean(axis=0))
    assert np.allclose(whole.values, np.linalg.eigvalsh(scatter), **near)
    assert np.allclose(whole.axes * whole.values @ whole.axes.T, scatter, **near)
    assert np.allclose(whole.axes.T @ whole.axes, np.eye(x.shape[1]), atol=1e-12)


def expected(x, components=4):
    """Per vector (a list of whole numbers): deviation and absolute coordinates; and the explained shares."""
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:components]
    coordinates = (np.array(x) - sums / n) @ axes[:, order] / np.sqrt(values[order])
    return n, [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)) for v in x], np.abs(coordinates), values[order] / values.sum()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_coordinates_equal_a_full_decomposition(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    table = [(r["vec_id"], tuple(np.floor(256 * np.array(r["embedding"])).astype(int).tolist()))
             for r in spark.read.parquet(f"{root}/embeddings.parquet").where("embedding is not null").collect()]
    n, deviation, coordinates, shares = expected([x for _, x in table])
    rows = whitening.whitened_embeddings(spark, root).collect()
    want = sorted((str(i), c + 1, d, round(w[c], 7)) for (i, _), d, w in zip(table, deviation, coordinates) for c in range(4))
    assert sorted((str(r["vec_id"]), r["component"], r["deviation"], round(abs(r["whitened"]), 7)) for r in rows) == want
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-9
    assert all(abs(r["explained"] / shares[r["component"] - 1] - 1) < 1e-9 for r in rows)


def test_odd_vectors_have_defined_results(spark):
    rows = [(1, [0.0, 1.0, 5.0]), (2, [0.0, 2.0, 5.0]), (2, [0.0, 2.0, 5.0]), (None, [0.0, 4.0, 5.0]), (3, None), (4, []), (5, [1.0, None, 1.0]),
            (6, [float("nan")] * 3), (7, [float("-inf"), 0.0, 0.0]), (8, [2.0, 3.0]), (9, [1e15, 0.0, 0.0, 0.0]), (10, [-1e15, 0.0, 0.0, 1.0])]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id bigint, embedding array<double>, n int")
    found = whitening.whiten(table).collect()
    of = lambda i: sorted((r["component"], r["whitened"] and round(abs(r["whitened"]), 6), round(r["explained"], 6)) for r in found if r["vec_id"] == i)
    assert sorted({str(r["vec_id"]) for r in found}) == sorted(map(str, (1, 2, None, 8, 9, 10)))
    spread = np.std([1, 2, 4])  # one direction differs, the copy of 2 does not count
    assert of(1) == [(1, round((7 / 3 - 1) / spread, 6), 1.0), (2, None, 0.0), (3, None, 0.0)]
    assert len(of(2)) == 6 and of(8) == [(1, None, 0.0), (2, None, 0.0)]
    assert {r["deviation"] for r in found if r["vec_id"] in (9, 10)} == {None}
    assert whitening.whiten(table.where("false")).count() == 0
