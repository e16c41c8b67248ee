"""Turns raw documents into encoded training text.

Each stage works on what the one before kept, written as Parquet in between, so a lost executor or
a failed stage never repeats the stages before it. Documents keep their columns until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.llm import bpe, overlap, personal_data, quality, simhash
from tallyho.session import shared_dir
from tallyho.sources.tables import store_and_read, table_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the quality labels does not reject."""
    return quality.good_documents(docs, spark.read.parquet(table_path(root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with almost equal SimHash fingerprints."""
    return simhash.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return overlap.without_benchmark(docs, spark.read.parquet(table_path(root, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redacted(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their packed token ids in ``token_ids``."""
    return bpe.with_token_ids(docs, bpe.default_rank_file())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = store_and_read(stage(spark, docs, root), shared_dir(spark), "corpus-" + name.lower().replace(" ", "-"))
    return docs
