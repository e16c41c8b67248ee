"""Reading raw tables and storing derived ones.

Raw tables are Parquet, one folder or file per table under a root path. Derived tables
are written as Parquet too. A job never deletes an earlier result: each run writes a
new, uniquely named run folder under the table's folder and the newest committed run is
the current table. Readers only see runs whose write committed (Spark's ``_SUCCESS``
marker), so a run that died half-way is never read. Old runs can be expired by the
operator's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyho.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of the Parquet table at ``path``: a folder whose new files are new
    data, or a single file (read once as one batch)."""
    jvm, fs, hpath = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        # A file stream source lists a folder; a glob matching exactly this file does that.
        parent = hpath.getParent().toString()
        return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _committed_runs(spark: SparkSession, folder: str) -> list[str]:
    jvm, fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    runs = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            path = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                runs.append(path.getName())
    return sorted(runs)


def new_run_id() -> str:
    """Sortable run name: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    return "run-" + time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now % 1 * 1e6):06d}-" + uuid.uuid4().hex[:8]


def store(df: DataFrame, base: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new run of ``table`` under ``base`` and return the run's path."""
    path = f"{base.rstrip('/')}/{table}/{new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_path(spark: SparkSession, base: str, table: str) -> str | None:
    runs = _committed_runs(spark, f"{base.rstrip('/')}/{table}")
    return f"{base.rstrip('/')}/{table}/{runs[-1]}" if runs else None


def read_current(spark: SparkSession, base: str, table: str, schema=None) -> DataFrame:
    """The newest committed run of ``table``; raises if none exists."""
    path = current_path(spark, base, table)
    if path is None:
        raise FileNotFoundError(f"no committed run of {table} under {base}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_and_read(df: DataFrame, base: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the current run of ``table`` and return a scan of what was written."""
    path = store(df, base, table, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
