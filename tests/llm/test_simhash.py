"""Fingerprints, links and groups against brute force on small texts, odd rows included."""

import itertools

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyho.llm.graph import connected_components, spanning_labels
from tallyho.llm.simhash import fingerprint, near_duplicates, one_of_each, print_links

DOCS = "doc_id bigint, text string"


def brute_groups(prints: list[int], max_bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= max_bits and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_fingerprint_sets_bits_that_over_half_the_shingles_set():
    words = "One  two\tTHREE four é".split()
    shingles = [" ".join(w.lower() for w in words[i:i + 3]) for i in range(3)]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint("One  two\tTHREE four é") % 2**64 == expected
    assert fingerprint("Two words") % 2**64 == xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t") == 0


def test_fingerprint_of_a_long_text_does_not_depend_on_blocks():
    text = " ".join(str(i * i) for i in range(70_000))
    words = text.split()
    hashes = np.array([xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)], np.uint64)
    expected = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert fingerprint(text) % 2**64 == expected


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, max_bits):
    draw = np.random.default_rng(max_bits)
    prints = [int(p) for p in draw.integers(-2**63, 2**63, 40)]
    for p in prints[:20]:  # neighbours at 1 to 5 bits, and chains of them
        for bits in range(1, 6):
            for b in draw.choice(64, bits, replace=False):
                p ^= 1 << int(b) if b < 63 else -2**63
            prints.append(p)
    prints = sorted(set(prints))
    nodes = spark.createDataFrame(list(enumerate(prints)), "node bigint, print bigint")
    found = {r.node: r.component for r in connected_components(print_links(nodes, max_bits, cell_rows=500)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == brute_groups(prints, max_bits)


def test_groups_of_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, "a b c d"), (7, "A  b\nC d"), (7, "A  b\nC d"), (None, "a b c d"), (None, "only here"), (8, "something else entirely")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 7), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 7)]


def test_one_document_of_each_group_stays_with_all_columns(spark):
    rows = [(2, "x y z", 1), (1, "x y z", 2), (1, "x y z", 2), (4, "another text", None), (None, "x y z", 3)]
    kept = one_of_each(spark.createDataFrame(rows, DOCS + ", print int"))
    assert kept.columns == ["doc_id", "text", "print"]
    assert sorted((r.doc_id or 0, r.print or 0) for r in kept.collect()) == [(1, 2), (4, 0)]


def test_survivors_are_chosen_by_text_and_not_by_id(spark):
    rows = [(1, "one text about rivers"), (1, "quite another one on harbours"), (None, "told twice by nobody"), (None, "told twice by nobody"), (None, None), (None, "")]
    kept = one_of_each(spark.createDataFrame([(*r, 0, "x") for r in rows], DOCS + ", digest int, first_id string"))
    assert kept.columns == ["doc_id", "text", "digest", "first_id"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, "told twice by nobody"), (1, "one text about rivers"), (1, "quite another one on harbours")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates(empty).count() == 0
    assert one_of_each(empty).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1000, i) for i in range(500, 600)]
    links = spark.createDataFrame([*chain, *hub, (7, 7), (None, 3), (120, 121)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 500 for i in [*range(501, 600), 1000]}}


def test_spanning_labels_name_the_smallest_reachable_index():
    assert spanning_labels(np.array([4, 3, 1]), np.array([3, 2, 0]), 6).tolist() == [0, 0, 2, 2, 2, 5]
