"""Reading and writing of files that are not tables, from tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Needs no Spark session, so tasks can call it."""
    uri = re.sub(r"^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[pyarrow.fs.FileSystem, str, str]:
    """File system, path and URI for a file that no other task attempt writes.

    A job keeps the URIs that its tasks return as a table. Only attempts that Spark commits return
    theirs, so files of lost or repeated attempts are never read.
    """
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    files, path = open_store(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return files, path, uri


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, length) of the files in a folder; their contents are not read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return found.select("path", "length")


#: However many ranges there are, they share this many partitions at most.
MOST_PARTITIONS = 50_000


def byte_ranges(files: DataFrame, size: int) -> DataFrame:
    """(path, length, start, stop): the ``files`` (path, length) cut into ranges of ``size`` bytes, each in a partition of its own while there are few."""
    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(size).cast("bigint"))).alias("start"))
    ranges = ranges.withColumn("stop", F.least(F.col("start") + size, "length"))
    return spread(ranges)


def spread(ranges: DataFrame) -> DataFrame:
    """``ranges`` (path, start, ...) dealt to partitions, each to one of its own while there are few. Counts them first."""
    return ranges.repartition(min(ranges.count() or 1, MOST_PARTITIONS), "path", "start")
