"""Benchmark passages against a plain scan of every window."""

import re

import numpy as np
import pytest

from tallyho.llm.overlap import benchmark_overlap, without_benchmark, words_of

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(text, items, size):
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = [False] * len(words), set()
    for item, passage in items:
        p = WORD.findall((passage or "").translate(LOWER))
        n = min(size, len(p))
        for s in range(len(p) - n + 1) if n else ():
            for i in range(len(words) - n + 1):
                if words[i:i + n] == p[s:s + n]:
                    hit[i:i + n] = [True] * n
                    found.add(str(item))
    return len(words), sum(hit), found


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_hits_and_items_equal_a_plain_scan(spark, block_chars):
    draw = np.random.default_rng(3)
    say = lambda n: " ".join(draw.choice(["a", "b", "C", "é1", "x-y"], n))
    items = [(i, say(int(n))) for i, n in enumerate(draw.integers(1, 14, 12))] + [(50, None), (51, "--"), (3, "a b a"), (52, "only once in here")]
    texts = [say(int(n)) for n in draw.integers(0, 60, 40)] + [None, "", "?!", "xx only ONCE, in here yy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = benchmark_overlap(docs, bench, window=4, block_chars=block_chars).select("row.doc_id", "overlap").collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, found = brute(texts[r.doc_id], items, 4)
        assert (r.overlap.n_words, r.overlap.n_hit, {m.item_id for m in r.overlap.matches}) == (n, hit, found)
        assert sum(s.stop - s.start for s in r.overlap.spans) == hit


def test_longest_match_and_its_place(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, "intro here " + " ".join(f"W{i}" for i in range(3, 18)) + " w1 w2 w3 w4")], "doc_id bigint, text string")
    found = benchmark_overlap(docs, spark.createDataFrame([(7, passage)], "item_id bigint, text string"), window=4).first().overlap
    assert [tuple(m) for m in found.matches] == [("7", 2, 15)]
    assert [tuple(s) for s in found.spans] == [(2, 21)]


def test_a_match_ends_where_text_and_item_part(spark):
    middle = " ".join(f"p{i}" for i in range(9))
    docs = spark.createDataFrame([(1, f"a {middle} d")], "doc_id bigint, text string")
    found = benchmark_overlap(docs, spark.createDataFrame([(7, f"a {middle} b x y c {middle} d")], "item_id bigint, text string")).first().overlap
    assert [m.n_words for m in found.matches] == [10] and found.n_hit == 11


def test_longest_matches_equal_a_comparison_of_all_places(spark):
    draw = np.random.default_rng(6)
    say = lambda n: draw.choice(["a", "b", "c"], n).tolist()
    items, texts = [say(int(n)) for n in draw.integers(4, 40, 10)], [say(int(n)) for n in draw.integers(0, 80, 30)]

    def longest(text, item):
        best, run = 0, [0] * (len(item) + 1)
        for word in text:
            run = [0] + [run[i] + 1 if word == w else 0 for i, w in enumerate(item)]
            best = max(best, *run)
        return best

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    for r in benchmark_overlap(docs, bench, window=4).select("row.doc_id", "overlap.matches").collect():
        expected = {str(i): n for i, item in enumerate(items) if (n := longest(texts[r.doc_id], item)) >= 4}
        assert {m.item_id: m.n_words for m in r.matches} == expected


def test_affected_documents_go_and_columns_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "x " + passage.upper(), 5), (2, None, 6), (None, "one two three", None), (3, "fine", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, overlap int")
    kept = without_benchmark(docs, spark.createDataFrame([(1, passage)], "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert {r.overlap for r in kept.collect()} == {6, None, 7}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert without_benchmark(docs, nothing).count() == 1
    assert without_benchmark(docs.limit(0), nothing).count() == 0


def test_words_are_runs_of_letters_digits_and_other_scripts():
    assert [w.decode() for w in words_of("It's 2 Ünder_score\x00İx")] == ["it", "s", "2", "Ünder", "score", "İx"]
