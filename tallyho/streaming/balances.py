"""Monthly closing balances kept current as transaction batches arrive, late rows included.

Monthly net flows are a streaming aggregation per (customer, year, month) in update mode:
Spark's state store holds each month's exact running sum and emits the months a batch
touched. Each micro-batch stores those nets, then recomputes the running balances of the
customers it touched (late rows change a month and every later month of that customer)
from the stored nets in those customers' folders, and stores them. Both writes are skipped when the batch already
committed, so a replayed batch is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from tallyho.functions import month_name
from tallyho.plans.banking import deposit_positive, running_balance
from tallyho.sources.schemas import SCHEMAS
from tallyho.sources.tables import stream_table
from tallyho.streaming.store import BatchStore

NET_SCHEMA = "customer_id bigint, year int, month int, net bigint"
BALANCE_SCHEMA = "customer_id bigint, year int, month int, month_name string, closing_balance bigint"
KEY = ["customer_id", "year", "month"]


def _stores(spark, state_dir):
    return (BatchStore(spark, f"{state_dir}/tables", "monthly_net", KEY),
            BatchStore(spark, f"{state_dir}/tables", "closing_balance", KEY))


def start_closing_balance(spark: SparkSession, source: str, state_dir: str, once: bool = True,
                          max_files_per_trigger: int | None = None,
                          compact_every: int | None = 20) -> StreamingQuery:
    nets_store, balance_store = _stores(spark, state_dir)
    txns = stream_table(spark, source, SCHEMAS["customer_transactions"], max_files_per_trigger)
    nets = txns.groupBy("customer_id", F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.coalesce(F.sum(deposit_positive()), F.lit(0)).cast("bigint").alias("net"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        nets_store.write(batch, batch_id)
        if balance_store.committed(batch_id):
            return
        bal = running_balance(nets_store.touched(batch, _parse_datatype_string(NET_SCHEMA))).select(
            "customer_id", "year", "month", month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
            F.col("balance").cast("bigint").alias("closing_balance"))
        balance_store.write(bal, batch_id)
        nets_store.compact_every(batch_id, compact_every, _parse_datatype_string(NET_SCHEMA))
        balance_store.compact_every(batch_id, compact_every, _parse_datatype_string(BALANCE_SCHEMA))

    writer = (nets.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_balances(spark: SparkSession, state_dir: str) -> DataFrame:
    return _stores(spark, state_dir)[1].current(_parse_datatype_string(BALANCE_SCHEMA))


def banking_closing_balance_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Runs the incremental balance job over customer_transactions under ``root`` as a fresh job
    and returns the stored balances."""
    from tallyho.session import shared_dir
    from tallyho.sources.tables import new_run_id, table_path
    state = f"{shared_dir(spark)}/streams/closing_balance/{new_run_id()}"
    start_closing_balance(spark, table_path(root, "customer_transactions"), state).awaitTermination()
    return current_balances(spark, state)
