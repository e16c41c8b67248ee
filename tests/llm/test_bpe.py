"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyho.llm.bpe import SPLIT_PATTERN, decode, default_rank_file, document_tokens, encode, vocabulary, with_token_ids

ODD = ["", " ", "\n\n  x\t ", "a" * 3000, "ab" * 900 + "!", "0" * 700, " " * 600 + "x", "<|endoftext|> it's We'LL", "日本語のテキスト" * 60, "é" * 300, "🙂🙃 naïve x\xa0y",
       "Donau" * 80, "\x00\x1c"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary(default_rank_file()).ids, special_tokens={})


def test_ids_equal_the_library(library):
    draw = random.Random(0)
    letters = "aeinorst dhlu  ,.'\n0123ÄÖüßñé漢字"
    texts = ODD + ["".join(draw.choice(letters) for _ in range(draw.randrange(400))) for _ in range(200)]
    for text, packed in zip(texts, vocabulary(default_rank_file()).encode(texts)):
        assert np.frombuffer(packed.as_py(), "<u4").tolist() == library.encode_ordinary(text), text[:50]


def test_letters_of_any_age_split_alike(library):
    known = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["\U00016ed0\ub797", " \U00016ed0b \u0558\u0558 a", *("가".join(known[i:i + 5_000]) for i in range(0, len(known), 5_000))]
    for text, packed in zip(texts, vocabulary(default_rank_file()).encode(texts)):
        assert np.frombuffer(packed.as_py(), "<u4").tolist() == library.encode_ordinary(text)


def test_each_text_is_encoded_once(spark, data_root):
    found = document_tokens(spark, os.path.join(data_root, "sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1 and plan.split("ArrowEvalPython [")[1].split("]")[0].count("(text") == 1
    documents = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()}
    assert all(r["decoded_sha256"] == hashlib.sha256(documents[r["doc_id"]].encode()).hexdigest() for r in found.collect())


def test_long_pieces_merge_as_short_ones_do(library):
    vocab = vocabulary(default_rank_file())
    for piece in ("internationalization" * 10, "aaab" * 50, "xyxyyx" * 40):
        assert vocab._merge_long(piece.encode()) == library.encode_ordinary(piece)


def test_columns_round_trip_with_null_and_repeated_rows(spark):
    path = default_rank_file()
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD, ODD[7], None])], "doc_id bigint, text string, token_ids int")
    ids = with_token_ids(rows, path)
    assert ids.columns == rows.columns
    back = ids.select("text", "token_ids", decode(F.col("token_ids"), path).alias("bytes")).collect()
    assert len(back) == len(ODD) + 2
    assert all(bytes(r.bytes).decode() == (r.text or "") for r in back)
    assert spark.range(1).select(decode(F.lit(None).cast("binary"), path)).first()[0] is None
    assert rows.limit(0).select(encode(F.col("text"), path)).count() == 0
