"""Suffix sorting against plain sorting, and removed passages against a search of every 100 bytes."""

import os
import random

import numpy as np
import pytest

from tallyho.llm import repeats
from tallyho.llm.suffixes import deep_shallow_sort


@pytest.mark.parametrize("letters,size,length", [(1, 150, 100), (2, 1_500, 100), (4, 2_000, 20), (26, 1_000, 100), (3, 60, 5), (5, 4, 5)])
def test_sorted_suffixes(letters, size, length):
    draw = np.random.default_rng(letters)
    text = bytes(draw.integers(97, 97 + letters, size).astype(np.uint8))
    text += text[:size // 2] + b"-" + text[size // 3:]  # long common prefixes
    starts = np.arange(max(len(text) - length + 1, 0))
    groups = np.sort(draw.integers(0, 3, len(starts)))
    of = lambda i: (groups[i], text[starts[i]:starts[i] + length])
    order, new = deep_shallow_sort(text, starts, length, groups)
    assert sorted(order.tolist()) == list(range(len(starts)))
    assert [of(i) for i in order] == sorted(map(of, range(len(starts))))
    assert new.tolist() == [k == 0 or of(order[k]) != of(order[k - 1]) for k in range(len(order))]


def by_hand(rows):
    """Removed spans and kept bytes per row, from a set of all strings seen so far."""
    seen, found = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        covered = bytearray(len(raw) + 1)
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                covered[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        edges = [p for p in range(len(raw) + 1) if covered[p] != (covered[p - 1] if p else 0)]
        found[doc_id, text] = (list(zip(edges[::2], edges[1::2])), bytes(b for b, c in zip(raw, covered) if not c))
    return sorted(((doc_id, len((text or "").encode()), *found[doc_id, text]) for doc_id, text in rows), key=str)


def read(found):
    return sorted(((r["doc_id"], r["n_bytes"], [(s["start"], s["stop"]) for s in r["spans"]], bytes(r["kept"])) for r in found.collect()), key=str)


def test_removed_passages_equal_a_search_of_every_string(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice(["river", "élan", "stone", "of", "the", "雨", "quiet", "harbour"]) for _ in range(n))
    passage, line = prose(60), "A line on every page that is a little longer than one hundred bytes, so that all of its copies are removed."
    rows = [(i, prose(20) + passage[i:i + 250] + prose(20)) for i in range(1, 12)]
    rows += [(i, prose(9) + line + prose(9)) for i in range(20, 40)]
    rows += [(50, rows[0][1]), (51, rows[0][1]), (51, rows[0][1]), (None, prose(30) + passage), (52, None), (53, ""), (54, "x" * 99), (55, "x" * 100),
             (56, "x" * 700), (57, "ab" * 400), (58, passage + passage), (59, prose(40_000) + passage), (-3, line)]
    table = spark.createDataFrame([(*r, "en", "x") for r in rows], "doc_id bigint, text string, anchor string, doc string")
    expected = by_hand(rows)
    assert read(repeats.without_repeats(table)) == expected
    assert read(repeats.without_repeats(table, crowded=3)) == expected  # most anchors dealt string by string
    assert read(repeats.without_repeats(table.where("false"))) == []


def test_texts_longer_than_a_block_and_sorted_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 300)
    text = "".join(map(chr, np.random.default_rng(1).integers(97, 123, 2_000)))
    starts, stops, anchors = repeats.runs((text + text).encode())
    at = {int(p): a for b, e, a in zip(starts, stops, anchors.tolist()) for p in range(b, e)}
    assert sorted(at) == list(range(3_901)) and all(at[p] == at[p + 2_000] for p in range(1_901))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_passages_of_a_table(spark, data_root, table_set):
    documents = spark.read.parquet(os.path.join(data_root, table_set, "documents.parquet")).select("doc_id", "text")
    assert read(repeats.without_repeats(documents)) == by_hand([tuple(r) for r in documents.collect()])
