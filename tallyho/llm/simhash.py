"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two documents are linked when their 64-bit fingerprints differ in few bits. Comparing every
pair is out of the question, so fingerprints meet in the middle: each one visits the words
within half the allowed distance of itself, and two fingerprints within that distance visit a
common word. For an odd distance half of it is no whole number; fingerprints with an even
number of set bits round it up and the others round it down, which loses nothing, as two
fingerprints an odd distance apart always differ in that parity.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyho.llm.graph import connected_components, spanning_labels
from tallyho.session import shared_dir
from tallyho.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints one task expands and compares at a time; more documents mean more cells, not larger ones.
CELL_ROWS = 20_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for null and for a text without words.

    Words are what ASCII white space separates, with A-Z lower-cased. A text with fewer than
    ``words`` words is one shingle. A bit is set if it is set in over half the shingle hashes.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), ">u8")
    ones = sum(np.unpackbits(hashes[i:i + 65_536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a bigint column."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _cell(word, parts: int):
    """The cell of a 64-bit word (numpy array): bit g is the parity of its bits g, g + parts, g + 2 parts, ..."""
    return sum((np.bitwise_count(word & np.uint64(m)).astype(np.int64) & 1) << g for g, m in enumerate(_groups(parts)))


def _groups(parts: int) -> list[int]:
    return [sum(1 << i for i in range(g, 64, parts)) for g in range(parts)]


@lru_cache(maxsize=8)
def _flips(bits: int, parts: int) -> dict[int, np.ndarray]:
    """All ways to flip exactly ``bits`` bits, by the change of cell they cause."""
    masks = np.array([sum(1 << i for i in c) for c in combinations(range(64), bits)], np.uint64)
    cells = _cell(masks, parts)
    return {int(c): masks[cells == c] for c in np.unique(cells)}


def _visits(prints: np.ndarray, moves: np.ndarray, bits: int, parts: int):
    """The words in this cell at exactly ``bits`` flips from each fingerprint, and whose they are."""
    words, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for move, masks in _flips(bits, parts).items():
        rows = np.flatnonzero(moves == move)
        if len(rows):
            words.append((prints[rows, None] ^ masks).ravel())
            owners.append(np.repeat(rows, len(masks)))
    return np.concatenate(words), np.concatenate(owners)


def _cell_links(table: pa.Table, max_bits: int, parts: int) -> pa.Table:
    """Links among the fingerprints that have variants in one cell, as few as hold them together."""
    table = table.sort_by("node")
    node, prints = table["node"].to_numpy(), table["print"].to_numpy().view(np.uint64)
    moves = _cell(prints, parts) ^ table["cell"][0].as_py()
    near = [_visits(prints, moves, bits, parts) for bits in range(max_bits // 2 + 1)]
    words, owners = (np.concatenate(x) for x in zip(*near))
    if not len(words):  # visits at the full half distance meet nothing but nearer ones
        return pa.table({"a": node[:0], "b": node[:0]})
    order = np.lexsort((owners, words))
    words, owners = words[order], owners[order]
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    a, b = owners, np.repeat(owners[first], np.diff(np.r_[first, len(words)]))
    if max_bits % 2:
        even = np.flatnonzero(np.bitwise_count(prints) % 2 == 0)
        far, whose = _visits(prints[even], moves[even], max_bits // 2 + 1, parts)
        at = np.minimum(np.searchsorted(words[first], far), len(first) - 1)
        met = words[first][at] == far
        a, b = np.r_[a, even[whose[met]]], np.r_[b, owners[first][at[met]]]
    close = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
    label = spanning_labels(a[close], b[close], len(node))
    linked = label != np.arange(len(node))
    return pa.table({"a": node[linked], "b": node[label[linked]]})


def print_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (print, node; both distinct) within ``max_bits`` bits of each other.

    Every link is a pair of fingerprints that close; pairs that other links already connect
    within a cell are left out, so a group of many near copies costs links in proportion to its
    size. A fingerprint's variants are not shuffled one by one. Words are dealt to cells by the
    parities of fixed bit groups, so a variant lies a few parities from its fingerprint: the
    fingerprint goes once to each cell its variants can be in, and the cell expands the variants
    that belong to it. Parities mix all bits, so near copies spread over the cells as well.
    """
    n = prints.count()
    reach = (max_bits + 1) // 2
    moves = lambda parts, bits: sorted({m for b in range(bits + 1) for m in _flips(b, parts)})
    parts = next(p for p in range(5, 64) if n * len(moves(p, reach)) <= cell_rows << p)
    cell = sum((F.shiftleft(F.bit_count(F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64)))) % 2, g).cast("bigint")
                for g, m in enumerate(_groups(parts))), F.lit(0).cast("bigint"))
    all_of = lambda bits: F.array(*(F.lit(m).cast("bigint") for m in moves(parts, bits)))
    visited = F.when(F.bit_count("print") % 2 == 0, all_of(reach)).otherwise(all_of(max_bits // 2))
    dealt = (prints.select("node", "print", cell.alias("home"), F.explode(visited).alias("move"))
             .select("node", "print", F.col("home").bitwiseXOR(F.col("move")).alias("cell")))
    return dealt.groupBy("cell").applyInArrow(lambda t: _cell_links(t, max_bits, parts), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) per row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, the document itself included. Equal fingerprints are one node, so thousands of copies
    cost one comparison. A row without doc_id has a component only if a row with one shares its
    fingerprint; repeated rows are repeated in the result.
    """
    shared_dir(documents.sparkSession)
    prints = documents.select("doc_id", fingerprints(F.col("text"), words).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    nodes = nodes.where("node is not null").checkpoint()
    found = connected_components(print_links(nodes, max_bits))
    components = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(components, "print", "left").select("doc_id", "print", "component_id")


def one_of_each(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that with the smallest doc_id, rows without one last.

    All columns stay. Rows are grouped by their texts alone, so different texts that share a doc_id both stay, and of
    equal texts without doc_id one does.
    """
    shared_dir(documents.sparkSession)
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = documents.select("doc_id", digest.alias("digest"), fingerprints(F.col("text"), words).alias("print")).checkpoint()
    nodes = rows.select("print", F.col("print").alias("node")).distinct().checkpoint()
    groups = connected_components(print_links(nodes, max_bits)).withColumnRenamed("node", "print")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    first = rows.join(groups, "print", "left").groupBy(F.coalesce("component", "print")).agg(F.min(order).alias("first"))
    first = first.select(F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest"))
    whole = documents.select(F.struct("*").alias("row"), "doc_id", digest.alias("digest"))
    chosen = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return whole.join(first, chosen, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
