"""Token counts of the documents in flat token files.

A flat file is nothing but token ids, with an end-of-document id after each document and no index.
Tasks search blocks of such files for that id in one vectorised comparison. A document can span
blocks: a prefix scan over one summary row per block tells each block how many documents ended
before it and where the last one did.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.files import byte_ranges, new_file, open_store
from tallyho.session import shared_dir

BLOCK_BYTES = 16_000_000
FILE_BYTES = 512_000_000
#: Documents that a writing task holds the ids of at a time.
WRITE_ROWS = 500


def write_token_files(documents: DataFrame, folder: str, end_id: int, id_bytes: int = 2,
                      encode: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """Write ``documents`` (doc_id, token_ids packed as unsigned 32-bit integers) as flat files into ``folder``.

    With ``encode``, which turns an array of texts into one of packed ids, ``documents`` are (doc_id, text); the
    ids then go straight from the encoder to the file.

    Ids take ``id_bytes`` bytes each; one that does not fit, or that equals ``end_id``, is an error. Null
    token_ids are an empty document. Returns (doc_id, path, place, length): each document's file, its
    0-based place in it, and the bytes that the file had when the document was complete.
    """
    shared_dir(documents.sparkSession)
    kind = np.dtype(f"<u{id_bytes}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for part in (batch.slice(i, WRITE_ROWS) for batch in batches for i in range(0, batch.num_rows, WRITE_ROWS)):
            rows = []
            for doc, packed in zip(part.column(0).to_pylist(), encode(part.column(1)) if encode else part.column(1)):
                if out is None or size >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    store, path, uri = new_file(folder, ".tokens")
                    out, size, place = store.open_output_stream(path, compression=None), 0, 0
                ids = np.frombuffer(packed.as_py() or b"", "<u4")
                if len(ids) and (ids.max() > np.iinfo(kind).max or (ids == end_id).any()):
                    raise ValueError(f"document {doc} has a token id that is the end id or needs more than {id_bytes} bytes")
                size += out.write(np.append(ids, end_id).astype(kind).tobytes())
                rows.append((doc, uri, place, size))
                place += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["doc_id", "path", "place", "length"])
        if out is not None:
            out.close()

    return documents.select(F.col("doc_id").cast("bigint"), "text" if encode else "token_ids").mapInArrow(write, "doc_id bigint, path string, place bigint, length bigint").checkpoint()


def count_tokens(files: DataFrame, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(path, place, start, n_tokens) for every document in the flat token ``files`` (path, length).

    ``place`` numbers a file's documents from 0, ``start`` is the first token's position in the file, and the
    end id is not counted. Two end ids in a row enclose an empty document. Tokens after the last end id
    are one more document; an empty file has none.
    """
    shared_dir(files.sparkSession)
    kind = np.dtype(f"<u{id_bytes}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            store, path = open_store(r["path"])
            with store.open_input_file(path) as file:
                ids = np.frombuffer(file.read_at(r["stop"] - r["start"], r["start"]), kind)
            ends = np.flatnonzero(ids == end_id) + r["start"] // id_bytes
            if r["stop"] == r["length"] and len(ids) and ids[-1] != end_id:
                ends = np.append(ends, r["length"] // id_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([r["path"]]), pa.array([r["start"]]), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["path", "block", "ends"])

    ranges = byte_ranges(files, block_bytes // id_bytes * id_bytes)
    blocks = ranges.select("path", "length", "start", "stop").mapInArrow(scan, "path string, block bigint, ends array<bigint>").checkpoint()
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = blocks.select("path", "block", F.size("ends").alias("n"), F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("last"))
    summary = summary.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.last("last", True).over(before), F.lit(-1)).alias("last"))
    # Each document starts after the end before it, which the scan supplies for a block's first one.
    starts = F.transform(F.slice(F.concat(F.array("last"), "ends"), F.lit(1), F.size("ends")), lambda e: e + 1)
    found = blocks.join(summary, ["path", "block"]).select("path", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("stop"))).alias("at", "span"))
    return found.select("path", (F.col("documents") + F.col("at")).alias("place"), "span.start", (F.col("span.stop") - F.col("span.start")).alias("n_tokens"))
