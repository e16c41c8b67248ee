"""Byte-level BPE encoding and decoding with a rank file, vectorised in numpy.

A text is cut into pieces by the split pattern and every piece is encoded on its own. Texts repeat
their pieces, so a task encodes each distinct piece of about two megabytes of text once. Pieces of
similar length form the rows of a padded matrix; in each round every row merges its leftmost pair
of lowest rank, and rows without a pair to merge leave the matrix.

Token ids are packed as little-endian unsigned 32-bit integers, the layout of flat token files.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and digits newer than Unicode 16. Where a text is split they count as symbols, as they do in tiktoken.
NEWEST = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
    10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
#: Longer pieces are merged one at a time; a matrix as wide as they are would be mostly padding.
MATRIX_BYTES = 256
#: Bytes of text whose distinct pieces are encoded together.
SHARD_BYTES = 2_000_000
NO_PAIR = np.int32(2**31 - 1)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Vocabulary:
    """The tokens of a rank file, and a hash table from each pair of ids that can merge to the id of their union."""

    def __init__(self, lines: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.bytes = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.bytes[i] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = {(self.ids[t[:i]], self.ids[t[i:]]): n for t, n in self.ids.items() for i in range(1, len(t))
                 if t[:i] in self.ids and t[i:] in self.ids}
        left, right = np.array(list(pairs), np.int64).T
        keys, merged = left << 32 | right, np.array(list(pairs.values()), np.int32)
        self.bits = int(len(keys) * 4).bit_length()
        self.keys, self.merged = np.full(1 << self.bits, -1), np.full(1 << self.bits, NO_PAIR)
        slot, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):  # linear probing: in each pass one key takes each free slot, the others move on
            free = self.keys[slot[rest]] < 0
            self.keys[slot[rest[free]]], self.merged[slot[rest[free]]] = keys[rest[free]], merged[rest[free]]
            rest = rest[self.keys[slot[rest]] != keys[rest]]
            slot[rest] = slot[rest] + 1 & len(self.keys) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is also its rank; NO_PAIR where it does not merge."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        there, result = self.keys[slot], self.merged[slot]
        wrong = np.flatnonzero(there != keys)
        result[wrong] = NO_PAIR
        wrong = wrong[there[wrong] >= 0]
        while len(wrong):
            slot[wrong] = slot[wrong] + 1 & len(self.keys) - 1
            there = self.keys[slot[wrong]]
            found = there == keys[wrong]
            result[wrong[found]] = self.merged[slot[wrong[found]]]
            wrong = wrong[~found & (there >= 0)]
        return result

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces one after the other, and where each piece's ids begin (one entry more than pieces)."""
        found: list = [None] * len(pieces)
        rows: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ids.get(piece)
            if whole is not None:
                found[i] = (whole,)
            elif len(piece) > MATRIX_BYTES:
                found[i] = self._merge_long(piece)
            else:
                rows.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, of in rows.items():
            for start in range(0, len(of), 65_536):
                part = of[start:start + 65_536]
                for i, ids in zip(part, self._merge_matrix([pieces[i] for i in part], width)):
                    found[i] = ids
        begin = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)), out=begin[1:])
        return np.fromiter(chain.from_iterable(found), np.uint32, int(begin[-1])), begin

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[list[int]]:
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.byte_ids[raw]
        column = np.arange(width)
        rank = np.full(ids.shape, NO_PAIR)
        real = column[1:] < length[:, None]
        rank[:, :-1][real] = self.merge(ids[:, :-1][real], ids[:, 1:][real])
        result: list = [None] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(row)), at]
            done = best == NO_PAIR
            if done.any():
                for r, values, n in zip(row[done].tolist(), ids[done].tolist(), length[done].tolist()):
                    result[r] = values[:n]
                stay = ~done
                row, ids, rank, length, at, best = row[stay], ids[stay], rank[stay], length[stay], at[stay], best[stay]
                if not len(row):
                    break
                width = int(length.max())
                ids, rank = ids[:, :width], rank[:, :width]
            line = np.arange(len(row))
            shift = np.minimum(np.arange(width) + (np.arange(width) > at[:, None]), width - 1)
            ids, rank = np.take_along_axis(ids, shift, 1), np.take_along_axis(rank, shift, 1)
            ids[line, at] = best
            length -= 1
            rank[:, -1] = NO_PAIR
            after, before = at + 1 < length, at > 0
            rank[line, at] = NO_PAIR
            rank[line[after], at[after]] = self.merge(best[after], ids[line[after], at[after] + 1])
            rank[line[before], at[before] - 1] = self.merge(ids[line[before], at[before] - 1], best[before])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of its pairs in place of a search per round."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        heap = [(r, i, i + 1) for i, r in enumerate(self.merge(ids[:-1], ids[1:]).tolist()) if r != NO_PAIR]
        heapq.heapify(heap)
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        union = lambda a, b: self.ids.get(self.bytes[a] + self.bytes[b])
        while heap:
            rank, a, b = heapq.heappop(heap)
            if ids[a] < 0 or b >= len(ids) or ids[b] < 0 or after[a] != b or union(ids[a], ids[b]) != rank:
                continue
            ids[a], ids[b], after[a] = rank, -1, after[b]
            if after[a] < len(ids):
                before[after[a]] = a
                if (r := union(ids[a], ids[after[a]])) is not None:
                    heapq.heappush(heap, (r, a, after[a]))
            if before[a] >= 0 and (r := union(ids[before[a]], ids[a])) is not None:
                heapq.heappush(heap, (r, before[a], a))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> pa.Array:
        """The packed ids of each text."""
        pieces_of = [split(t) for t in texts]
        flat = list(chain.from_iterable(pieces_of))
        number = {p: i for i, p in enumerate(dict.fromkeys(flat))}
        at = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
        ids, begin = self.encode_pieces([p.encode() for p in number])
        counts = np.diff(begin)[at]
        ends = np.r_[0, np.cumsum(counts)]
        packed = ids[np.repeat(begin[at] - ends[:-1], counts) + np.arange(ends[-1])].astype("<u4")
        offsets = 4 * ends[np.r_[0, np.cumsum([len(pieces) for pieces in pieces_of], dtype=np.int64)]]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))


SPLIT = regex.compile(SPLIT_PATTERN)
_NEWEST = re.compile("[" + "".join("-".join(chr(int(code, 16)) for code in span.split("-")) for span in NEWEST.split()) + "]")


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded each on its own."""
    if text.isascii() or not _NEWEST.search(text):
        return SPLIT.findall(text)
    ends = list(accumulate(map(len, SPLIT.findall(_NEWEST.sub("\ue000", text))), initial=0))
    return [text[a:b] for a, b in pairwise(ends)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of the rank file at a local path or a URI, read once per Python process."""
    if "://" not in path:
        path = os.path.abspath(path)
    files, name = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_stream(name) as f:
        return Vocabulary(f.read())


def encode_batch(texts: pa.Array, rank_file: str) -> pa.Array:
    """The packed ids of each text of an Arrow array; a null text has none."""
    parts, part, size = [], [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > SHARD_BYTES:
            parts.append(vocabulary(rank_file).encode(part))
            part, size = [], 0
    return pa.concat_arrays([*parts, vocabulary(rank_file).encode(part)])


def decode_batch(packed: pa.Array, rank_file: str) -> pa.Array:
    """The bytes that each entry of packed ids stands for; null for null."""
    return pa.array((None if (p := x.as_py()) is None else vocabulary(rank_file).decode(p) for x in packed), pa.binary())


def encode(text: Column, rank_file: str) -> Column:
    """The token ids of a text column, packed in a binary column; a null text has none (empty, not null).

    Special tokens are not recognised: their strings are ordinary text. ``rank_file`` must be
    readable on every executor.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, rank_file)

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def texts(packed: pa.Array) -> pa.Array:
        return decode_batch(packed, rank_file)

    return texts(ids)


def encode_and_decode(text: Column, rank_file: str) -> Column:
    """A struct of the packed ``ids`` of a text and the ``text`` bytes decoded from them, as ``encode`` and ``decode`` give."""

    @F.arrow_udf("struct<ids: binary, text: binary>")
    def coded(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, rank_file)
        return pa.StructArray.from_arrays([ids, decode_batch(ids, rank_file)], ["ids", "text"])

    # Spark copies a deterministic function into every column that reads a field of its result.
    return coded.asNondeterministic()(text)


def with_token_ids(documents: DataFrame, rank_file: str, into: str = "token_ids") -> DataFrame:
    """``documents`` with the packed token ids of ``text`` in a further column, which replaces one of that name."""
    return documents.withColumn(into, encode(F.col("text"), rank_file))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    path = default_rank_file()
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    coded = documents.select("doc_id", encode_and_decode(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))
