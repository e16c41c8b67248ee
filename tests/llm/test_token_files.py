"""Token counts of flat files against the documents that went in, for any block size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm.files import list_files
from tallyho.llm.token_files import count_tokens, write_token_files

END = 500


def packed(*ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("block_bytes", [2, 6, 64, 10**7])
def test_counts_do_not_depend_on_blocks(spark, tmp_path, block_bytes):
    sizes = [0, 3, 1, 0, 0, 40, 7, 0]
    docs = spark.createDataFrame([(i, packed(*range(n))) for i, n in enumerate(sizes)] + [(8, None), (None, packed(1))], "doc_id bigint, token_ids binary")
    written = write_token_files(docs.coalesce(2), str(tmp_path), END)
    files = written.groupBy("path").agg(F.max("length").alias("length"))
    got = written.join(count_tokens(files, END, block_bytes=block_bytes), ["path", "place"])
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {**dict(enumerate(sizes)), 8: 0, None: 1}


def test_a_file_without_a_last_end_id(spark, tmp_path):
    np.array([END, 1, 2, END, 3], "<u2").tofile(tmp_path / "a.bin")
    np.array([4, 5], "<u2").tofile(tmp_path / "b.bin")
    np.array([], "<u2").tofile(tmp_path / "c.bin")
    got = count_tokens(list_files(spark, str(tmp_path), "*.bin"), END, block_bytes=4).collect()
    assert sorted((r.path[-5:], r.place, r.start, r.n_tokens) for r in got) == [("a.bin", 0, 0, 0), ("a.bin", 1, 1, 2), ("a.bin", 2, 4, 1), ("b.bin", 0, 0, 2)]


def test_ids_that_do_not_fit_are_refused(spark, tmp_path):
    for bad in (END, 70_000):
        with pytest.raises(Exception, match="end id"):
            write_token_files(spark.createDataFrame([(1, packed(bad))], "doc_id bigint, token_ids binary"), str(tmp_path), END)


def test_empty_table(spark, tmp_path):
    written = write_token_files(spark.createDataFrame([], "doc_id bigint, token_ids binary"), str(tmp_path), END)
    assert count_tokens(written.select("path", "length"), END).count() == 0
