"""Removal of documents that contain passages of a benchmark.

The training texts are searched with suffix arrays. Each task cuts its documents into shards of a
few megabytes, sorts the word suffixes of a shard that could match at all, and finds every suffix
of the benchmark among them by binary search on the words that a match needs at least. Two suffixes
that begin alike are then followed for as long as they agree. Documents are read once and never shuffled; the
benchmark is the small side, and one that exceeds the stated bound is searched block by block.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import shared_dir
from tallyho.sources.tables import table_path

WINDOW_WORDS = 10
#: Benchmark characters whose suffixes are sent to the tasks at a time.
BLOCK_CHARS = 50_000_000
#: Bytes of text per suffix array; a longer text has one of its own.
SHARD_BYTES = 4_000_000
#: Bytes that belong to words once A-Z are lower-cased; all others separate words.
WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
SPANS = "array<struct<start: bigint, stop: bigint>>"
RESULT = f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS}, matches: array<struct<item_id: string, start: bigint, n_words: bigint>>>"
SPAN_FIELDS = [pa.field("start", pa.int64()), pa.field("stop", pa.int64())]
MATCH_FIELDS = [pa.field("item_id", pa.string()), pa.field("start", pa.int64()), pa.field("n_words", pa.int64())]

_TO_WORDS = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def _keys(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word ids from each start as one byte string that sorts as the ids do."""
    return np.ascontiguousarray(ids[starts[:, None] + np.arange(length)].astype(">u4")).view(f"S{4 * length}").ravel()


class Suffixes:
    """The benchmark side: its vocabulary and, by window length, its distinct windows and where items hold them."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        texts = [(item, words_of(text)) for item, text in items]
        self.items = [item for item, _ in texts]
        self.ids: dict[bytes, int] = {}
        numbered = [np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], np.uint32) for _, words in texts]
        self.windows = []
        for length in sorted({min(window, len(n)) for n in numbered} - {0}):
            of = [i for i, n in enumerate(numbered) if min(window, len(n)) == length]
            found = [_keys(numbered[i], np.arange(len(numbered[i]) - length + 1), length) for i in of]
            keys, at = np.unique(np.concatenate(found), return_inverse=True)
            order = np.argsort(at, kind="stable")
            begin = np.searchsorted(at[order], np.arange(len(keys) + 1))
            held = np.repeat(of, [len(f) for f in found])[order], np.concatenate([np.arange(len(f)) for f in found])[order]
            opening = np.zeros(len(self.ids) + 1, bool)
            opening[keys.view(">u4")[::length]] = True
            self.windows.append((length, keys, begin, held, opening))


def _spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[i], begin[i] + 1, ... for counts[i] values each, in one array."""
    return np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _lists(rows: np.ndarray, n: int, fields: list[pa.Field], *values) -> pa.Array:
    """One list per document of structs made of ``values``, which are in the order of ``rows``."""
    structs = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, fields)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), structs)


def search(texts: list[list[bytes]], bench: Suffixes, before: list[list[dict]] | None = None) -> pa.Array:
    """The result struct for each text (as words); ``before`` has the spans that earlier benchmark blocks hit."""
    n_words = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(n_words + 1) - n_words - 1  # a separator follows each text
    ids = np.zeros(int(n_words.sum()) + len(texts), np.uint32)
    ids[_spread(first, n_words)] = np.fromiter(map(bench.ids.get, chain.from_iterable(texts), repeat(0)), np.uint32, int(n_words.sum()))
    change = np.zeros(len(ids) + 1, np.int64)
    for row, spans in enumerate(before or []):
        for s in spans or []:
            change[first[row] + s["start"]] += 1
            change[first[row] + s["stop"]] -= 1
    known = np.r_[0, np.cumsum(ids > 0)]
    found = [np.empty((3, 0), np.int64)]
    for length, keys, begin, (owner, place), opening in bench.windows:
        starts = np.flatnonzero(known[length:] - known[:-length] == length) if len(ids) >= length else np.empty(0, np.int64)
        starts = starts[opening[ids[starts]]]
        if not len(starts):
            continue
        suffixes = _keys(ids, starts, length)
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
        at, window = starts[_spread(low, high - low)], np.repeat(np.arange(len(keys)), high - low)
        change += np.bincount(at, minlength=len(change)) - np.bincount(at + length, minlength=len(change))
        held = begin[window + 1] - begin[window]
        where, at = _spread(begin[window], held), np.repeat(at, held)
        # Windows that go on by one word both in the text and in the item are one longer match.
        item, apart = owner[where], at - place[where]
        order = np.lexsort((at, apart, item))
        item, apart, at = item[order], apart[order], at[order]
        opens = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(apart) != 0) | (np.diff(item) != 0)][:len(at)])
        found.append(np.stack([item[opens], at[opens], np.diff(np.r_[opens, len(at)]) + length - 1]))
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    begins, ends = edges[::2], edges[1::2]
    row = np.searchsorted(first, begins, "right") - 1
    item, at, length = np.concatenate(found, axis=1)
    doc = np.searchsorted(first, at, "right") - 1
    order = np.lexsort((at, -length, item, doc))
    doc, item, at, length = doc[order], item[order], at[order], length[order]
    longest = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0)][:len(doc)])
    doc, item, at, length = doc[longest], item[longest], at[longest], length[longest]
    n_hit = np.bincount(row, ends - begins, len(texts)).astype(np.int64)
    spans = _lists(row, len(texts), SPAN_FIELDS, begins - first[row], ends - first[row])
    matches = _lists(doc, len(texts), MATCH_FIELDS, [bench.items[i] for i in item], at - first[doc], length)
    return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_hit), spans, matches], ["n_words", "n_hit", "spans", "matches"])


def _shards(texts: pa.Array):
    """Ranges of rows that hold about SHARD_BYTES of text each."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + length > SHARD_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    yield start, len(texts)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, overlap): each row of ``documents`` as a struct, and what of ``benchmark`` (item_id, text) its text holds.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased. An
    item occurs where ``window`` of its consecutive words do, or all of its words if it has fewer;
    null texts have no words. ``overlap`` holds

    - ``n_words`` and ``n_hit``: the document's words, and those inside any occurrence;
    - ``spans``: the runs of hit words, as word positions with the end exclusive;
    - ``matches``: per item that occurs, the longest passage that it shares with the text (the first of several).

    An empty benchmark hits nothing. Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) + 1
    rows = documents.select(F.struct("*").alias("row"), F.lit(None).cast(RESULT).alias("overlap"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(Suffixes([tuple(r) for r in part.collect()], window))
        if block:  # one block's suffixes at a time in a task's memory
            shared_dir(spark)
            rows = rows.checkpoint()
        rows = rows.select("row", "overlap", _searched(sent)(F.col("row.text"), F.col("overlap.spans")).alias("found"))
        known = F.coalesce(F.col("overlap.matches"), F.array())
        rows = rows.select("row", F.col("found").withField("matches", F.concat(known, "found.matches")).alias("overlap") if block else F.col("found").alias("overlap"))
    return rows


def _searched(sent):
    @F.arrow_udf(RESULT)
    def overlap(texts: pa.Array, before: pa.Array) -> pa.Array:
        known = before.null_count < len(before)
        return pa.concat_arrays([search([words_of(t) for t in texts[i:j].to_pylist()], sent.value, before[i:j].to_pylist() if known else None)
                                 for i, j in _shards(texts)])

    return overlap


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``documents``, all columns, in which no word belongs to an occurrence of a benchmark item."""
    return benchmark_overlap(documents, benchmark, window).where("overlap.n_hit = 0").select("row.*")


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items that occur and whether any does."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = benchmark_overlap(documents, spark.read.parquet(table_path(root, "benchmark")))
    items = F.array_sort(F.array_distinct("overlap.matches.item_id"))
    return found.select(
        "row.doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"),
        F.aggregate("overlap.matches", F.lit(0).cast("bigint"), lambda a, m: F.greatest(a, m["n_words"])).alias("longest_match"))
