"""Removal of passages that stand earlier in the corpus, byte by byte, with a distributed suffix array.

Every 100 bytes of a text are a string that may have stood before. To bring equal strings together,
each is dealt by its anchor: of the 32-byte grams inside it, the one with the least hash. Neighbouring
strings mostly share their anchor, so they travel as one run. Runs whose anchor occurs only once in the
corpus hold nothing that repeats and stay where they are. The others are merged where they are equal,
the suffixes that start in them are sorted, and of each group of equal strings the first in the corpus
is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.suffixes import deep_shallow_sort
from tallyho.session import shared_dir
from tallyho.sources.tables import store_and_read, table_path

LENGTH = 100
GRAM = 32
#: Strings looked at together, which bounds the memory that a long text takes.
BLOCK = 1 << 18
#: Different runs under one anchor that a task sorts together at most, and never more than half of its share of all
#: runs. Those of an anchor with more are dealt string by string.
CROWDED = 20_000
#: Bytes of runs that a task sorts at a time.
SHARD_BYTES = 4_000_000
SPANS = "array<struct<start: bigint, stop: bigint>>"
PLACE = pa.struct([("doc_id", pa.int64()), ("doc", pa.int64()), ("start", pa.int64())])

_MIX = np.uint64(0x9E3779B97F4A7C15)


def runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, anchor): ranges of places where strings of ``length`` bytes with one common anchor start.

    The anchor is the 64-bit hash of a gram; equal strings have equal anchors, wherever they stand.
    """
    found = [(np.empty(0, np.int64),) * 3]
    for begin in range(0, len(text) - length + 1, BLOCK):
        piece = text[begin:begin + BLOCK + length - 1]
        grams = np.frombuffer(piece, np.uint8).astype(np.uint32) + np.uint32(1)
        for step in (1, 2, 4, 8, 16):  # hashes of 2, 4, ... 32 bytes from those of half the length
            grams = grams[:-step] * np.uint32(0x85EBCA6B) + grams[step:]
            grams ^= grams >> np.uint32(15)
        least = (grams * np.uint32(0xC2B2AE35)).astype(np.uint64) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        wide, step = length - GRAM + 1, 1
        while 2 * step <= wide:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        if step < wide:
            least = np.minimum(least[:step - wide], least[wide - step:])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        words = np.ndarray((len(piece) - 7,), "<u8", piece, strides=(1,))
        anchor = np.zeros(len(start), np.uint64)
        for word in range(0, GRAM, 8):
            anchor = (anchor ^ words[at[start] + word]) * _MIX
            anchor ^= anchor >> np.uint64(29)
        found.append((start + begin, np.r_[start[1:], len(at)] + begin, anchor.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    for packed, size in zip(batch["packed"], batch["n_bytes"].to_pylist()):
        yield pa.decompress(packed.as_buffer(), size, codec="zstd", asbytes=True) if size else b""


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors in each text, and how often each occurs there."""
    for batch in batches:
        found = [np.unique(runs((t.as_py() or "").encode())[2], return_counts=True) for t in batch["text"]]
        if found:
            sizes = [len(a) for a, _ in found]
            yield pa.record_batch([pa.array(np.repeat(batch["doc"].to_numpy(), sizes)), pa.array(np.concatenate([a for a, _ in found])),
                                   pa.array(np.concatenate([n for _, n in found]))], ["doc", "anchor", "n"])


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all runs whose anchor is among the ``anchors`` of their text, with their places."""
    for batch in batches:
        anchors, parts, places = [], [], []
        known = batch["anchors"]
        for i, (text, doc_id, doc) in enumerate(zip(_unpacked(batch), batch["doc_id"].to_pylist(), batch["doc"].to_pylist())):
            start, stop, anchor = runs(text)
            chosen = np.isin(anchor, known[i].values.to_numpy())
            anchors.append(anchor[chosen])
            for a, b in zip(start[chosen].tolist(), stop[chosen].tolist()):
                parts.append(text[a:b + LENGTH - 1])
                places.append((doc_id, doc, a))
        if parts:
            doc_id, doc, start = zip(*places)
            place = pa.StructArray.from_arrays([pa.array(doc_id, pa.int64()), pa.array(doc), pa.array(start)], fields=list(PLACE))
            yield pa.record_batch([pa.array(np.concatenate(anchors)), pa.array(parts, pa.binary()), place], ["anchor", "run", "place"])


def first_places(rows: pa.Table) -> pa.Table:
    """(doc_id, doc, start, stop): where in the runs of ``rows`` (anchor, run, place) strings start that have not stood earlier.

    ``rows`` hold all different runs of their anchors, each with its first place in the corpus.
    """
    place = pa.Table.from_struct_array(rows["place"])
    # Texts by number, in the order of the corpus, so that a place is one number.
    pairs = list(zip(place["doc_id"].to_pylist(), place["doc"].to_pylist()))
    known = {p: i for i, p in enumerate(sorted(set(pairs), key=lambda p: (p[0] is not None, p[0] or 0, p[1])))}  # nulls first, as in Spark
    text = np.fromiter(map(known.__getitem__, pairs), np.int64, len(pairs))
    begin = place["start"].to_numpy()
    parts = rows["run"].to_pylist()
    size = np.array([len(p) for p in parts], np.int64)
    strings = size - LENGTH + 1
    first = np.cumsum(size) - size
    run = np.repeat(np.arange(len(parts)), strings)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    _, group = np.unique(rows["anchor"].to_numpy(), return_inverse=True)
    by_anchor = np.argsort(group[run], kind="stable")
    order, new = deep_shallow_sort(b"".join(parts), (first[run] + offset)[by_anchor], LENGTH, group[run][by_anchor])
    order = by_anchor[order]
    where = text[run] << 40 | begin[run] + offset
    earliest = np.minimum.reduceat(where[order], np.flatnonzero(new))
    kept = np.zeros(len(run), bool)
    kept[order] = where[order] == earliest[np.cumsum(new) - 1]
    opens = np.flatnonzero(kept & np.r_[True, ~kept[:-1] | (run[1:] != run[:-1])])
    closes = np.flatnonzero(kept & np.r_[~kept[1:] | (run[1:] != run[:-1]), True])
    owner = pa.array(run[opens])
    return pa.table({"doc_id": place["doc_id"].take(owner), "doc": place["doc"].take(owner),
                     "start": begin[run[opens]] + offset[opens], "stop": begin[run[opens]] + offset[closes] + 1})


def _sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``first_places`` of rows that stream in by anchor, a few megabytes at a time; an anchor is never cut apart."""
    rest, size = [], 0
    for batch in batches:
        rest.append(batch)
        size += batch["run"].nbytes
        if size > SHARD_BYTES:
            rows = pa.Table.from_batches(rest).combine_chunks()
            anchor = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield from first_places(rows.slice(0, cut)).to_batches()
            rest, size = rows.slice(cut).to_batches(), rows.slice(cut)["run"].nbytes
    if rest:
        rows = pa.Table.from_batches(rest)
        if len(rows):
            yield from first_places(rows).to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of strings that have stood earlier."""
    for batch in batches:
        spans, parts = [], []
        for i, text in enumerate(_unpacked(batch)):
            covered = np.zeros(len(text) + 1, np.int64)
            if batch["anchors"][i].is_valid:
                start, stop, anchor = runs(text)
                earlier = np.zeros(len(text) + 1, np.int8)
                chosen = np.isin(anchor, batch["anchors"][i].values.to_numpy())
                np.add.at(earlier, start[chosen], 1)
                np.add.at(earlier, stop[chosen], -1)
                if batch["firsts"][i].is_valid:
                    firsts = batch["firsts"][i].values
                    np.add.at(earlier, firsts.field("start").to_numpy(), -1)
                    np.add.at(earlier, firsts.field("stop").to_numpy(), 1)
                edges = np.flatnonzero(np.diff(np.cumsum(earlier), prepend=0))
                np.add.at(covered, edges[::2], 1)
                np.add.at(covered, edges[1::2] + LENGTH - 1, -1)
            edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False)).tolist()
            spans.append([{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])])
            parts.append(b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])))
        yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                               pa.array(parts, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def without_repeats(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per row of ``documents`` (doc_id, text).

    ``kept`` holds the UTF-8 bytes of the text that no string of 100 bytes covers which also starts earlier: in a
    document with a smaller doc_id, or further ahead in the same one. ``spans`` are the runs of removed bytes, the end
    exclusive. Strings do not reach across documents, and are judged on the whole input. Null texts are empty. Documents
    without doc_id come before all others. Different texts with one doc_id are ordered by a hash; rows that repeat a
    doc_id with its text are the same document and keep the same bytes.
    """
    spark = documents.sparkSession
    folder = shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    # This number only brings a text and what is found about it together; doc_id tells apart texts that share it.
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", text).alias("doc"))

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([pa.compress(t.as_buffer(), codec="zstd", asbytes=True) for t in texts], pa.binary())

    packed = texts.select("doc_id", "doc", F.octet_length("text").cast("bigint").alias("n_bytes"), pack("text").alias("packed"))

    anchors = texts.select("doc", "text").mapInArrow(_anchors, "doc bigint, anchor bigint, n bigint")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    shared = anchors.select("doc", "anchor").join(repeated, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    shared = store_and_read(shared, folder, "repeated-anchors")

    found = packed.join(shared, "doc").select("doc_id", "doc", "n_bytes", "packed", "anchors")
    found = found.mapInArrow(_repeated_runs, "anchor bigint, run binary, place struct<doc_id: bigint, doc: bigint, start: bigint>")
    found = store_and_read(found.groupBy("anchor", "run").agg(F.min("place").alias("place")), folder, "repeated-runs")

    share = found.count() // (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    full = found.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > min(crowded, share)).select("anchor")
    places = "doc_id bigint, doc bigint, start bigint, stop bigint"
    dealt = found.join(full, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    firsts = dealt.mapInArrow(_sorted_shards, places)
    # Strings of crowded anchors are dealt by their own bytes: equal ones meet, and Spark merges them on the way.
    single = found.join(full, "anchor", "left_semi").select("run", "place", F.explode(F.sequence(F.lit(0), F.length("run") - LENGTH)).alias("at"))
    single = single.select(F.expr(f"substring(run, at + 1, {LENGTH})").alias("string"), F.col("place").withField("start", F.col("place.start") + F.col("at")).alias("place"))
    single = single.groupBy("string").agg(F.min("place").alias("place")).select("place.*", (F.col("place.start") + 1).alias("stop"))
    firsts = firsts.union(single).groupBy("doc").agg(F.collect_list(F.struct("doc_id", "start", "stop")).alias("firsts"))

    own = F.filter("firsts", lambda f: f["doc_id"].eqNullSafe(F.col("doc_id")))
    judged = packed.join(shared.join(firsts, "doc", "left"), "doc", "left").select("doc_id", "n_bytes", "packed", "anchors", own.alias("firsts"))
    return judged.mapInArrow(_cut, f"doc_id bigint, n_bytes bigint, spans {SPANS}, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed because they stand earlier in the corpus, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(table_path(root, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, s: a + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
