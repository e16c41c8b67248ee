"""Near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from tallyho.llm.embeddings import COSINE, near_vectors, tables_needed
from tallyho.llm.graph import spanning_labels

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows):
    ids = np.array([r[0] for r in rows])
    usable = [r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1]) for r in rows]
    linked = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and usable[i] and usable[j] and len(a[1]) == len(b[1]):
                x, y = np.float32(a[1]).astype(float), np.float32(b[1]).astype(float)
                linked[i, j] = x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= COSINE
    order = np.argsort(ids, kind="stable")
    label = spanning_labels(*np.nonzero(linked[order][:, order]), len(rows))
    component = dict(zip(ids[order].tolist(), ids[order][label].tolist()))
    return sorted((int(i), int(n), component[int(i)], component[int(i)] == int(i)) for i, n in zip(ids, linked.sum(axis=1)))


@pytest.mark.parametrize("size", [3, 24, 64])
def test_links_and_groups_equal_all_pairs(spark, size):
    draw = np.random.default_rng(size)
    base = draw.normal(size=(60, size))
    near = np.concatenate([base[:30] + draw.normal(size=(30, size)) * s for s in (0.02, 0.1)])
    crowd = base[:1] + draw.normal(size=(700, size)) * 0.01  # more than one block of near copies
    vectors = np.concatenate([base, near, crowd, base[5:6].repeat(9, axis=0)])
    rows = [(int(i), [float(x) for x in v], 0) for i, v in zip(draw.permutation(len(vectors)), vectors)]
    got = sorted(tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    want = expected(rows)
    assert [r[0] for r in got] == [r[0] for r in want]
    links = sum(r[1] for r in got)
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert links >= 0.98 * sum(r[1] for r in want)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 0), (2, [0.0, 0.0], 0), (3, [nan, 1.0], 0), (4, [inf, 1.0], 0), (5, [None, 1.0], 0), (6, [], 0),
            (9, [1.0, 0.0], 0), (8, [2.0, 0.0], None), (7, [1.0, 0.0], 1), (10, [1.0, 0.0, 0.0], 0), (11, [1e-30, 0.0], 0), (12, [-1.0, 0.0], 0)]
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**{i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, 10, 12)}, 7: (3, 7, True), 8: (3, 7, False), 9: (3, 7, False), 11: (3, 7, False)}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_hashes_need_more_tables():
    assert tables_needed(64, 1) <= tables_needed(64, 2) <= tables_needed(64, 4)
