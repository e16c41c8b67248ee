"""Courier runs kept current by order as run records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from tallyho.plans.delivery import typed_runs
from tallyho.sources.schemas import SCHEMAS
from tallyho.sources.tables import stream_table
from tallyho.streaming.store import BatchStore

RUNS_SCHEMA = "order_id bigint, runner_id int, pickup_time timestamp_ntz, distance decimal(18,4), " \
              "duration_minutes int, cancellation string"


def runs_store(spark: SparkSession, state_dir: str) -> BatchStore:
    return BatchStore(spark, f"{state_dir}/tables", "delivery_runs", ["order_id"])


def start_runs_upsert(spark: SparkSession, source: str, state_dir: str, once: bool = True,
                      max_files_per_trigger: int | None = None, compact_every: int | None = 20) -> StreamingQuery:
    """Clean each arriving batch of runner_orders and merge it into the stored runs by order id:
    a new order is inserted, a known order is replaced by its newest record."""
    store = runs_store(spark, state_dir)
    stream = typed_runs(stream_table(spark, source, SCHEMAS["runner_orders"], max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.dropDuplicates().dropDuplicates(["order_id"]), batch_id)
        store.compact_every(batch_id, compact_every, _parse_datatype_string(RUNS_SCHEMA))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    return runs_store(spark, state_dir).current(_parse_datatype_string(RUNS_SCHEMA))


def delivery_runs_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Runs the upsert over runner_orders under ``root`` as a fresh job and returns the stored runs."""
    from tallyho.session import shared_dir
    from tallyho.sources.tables import new_run_id, table_path
    state = f"{shared_dir(spark)}/streams/delivery_runs_upsert/{new_run_id()}"
    start_runs_upsert(spark, table_path(root, "runner_orders"), state).awaitTermination()
    return current_runs(spark, state)
