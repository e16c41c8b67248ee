"""Every user's sessions kept current from the event feed, across their cookies and visits.

A session goes on while each event follows the one before by at most half an hour. Late events can
lengthen a stored session or join two, however late they are, so each micro-batch takes the touched
users' stored sessions back in and writes anew what results; a session that another has swallowed is
stored with no events, and readers leave it out.

Events of a user that fall into the same half hour of the clock always share a session. They become one
row before anything is ordered, so a crawler with millions of events costs one row per half hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from tallyho.plans.clickstream import EVENTS_PER_TASK, PURCHASE
from tallyho.sources.schemas import SCHEMAS
from tallyho.sources.tables import stream_table
from tallyho.streaming.store import BatchStore

GAP_SECONDS = 30 * 60
SESSION_SCHEMA = ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, "
                  "visits array<string>, purchases bigint")


def session_store(spark: SparkSession, state_dir: str) -> BatchStore:
    return BatchStore(spark, f"{state_dir}/tables", "user_sessions", ["user_id", "session_start"])


def short_sessions(events: DataFrame, cookies: DataFrame, tasks: int) -> DataFrame:
    """One session row per user and half hour of the clock with ``events`` (cookie_id, visit_id, event_type, event_time).

    ``tasks`` tasks first make one row of a visit's events in a half hour, and only those rows meet ``cookies``
    (cookie_id, user_id): a join sorts what it gets, and a crawler's cookie has a large share of all events.
    """
    cell = F.floor(F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("event_time")) / GAP_SECONDS)
    visits = events.repartition(tasks, "cookie_id", "visit_id").groupBy("cookie_id", "visit_id", cell.alias("cell")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == PURCHASE).alias("bought"))
    return visits.join(cookies, "cookie_id").groupBy("user_id", "cell").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("events"),
        F.collect_set("visit_id").alias("visits"), F.sum("bought").alias("purchases")).drop("cell")


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """``sessions`` with those of a user made one that overlap or lie at most the gap apart."""
    of = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(of.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reach + F.expr(f"interval {GAP_SECONDS} seconds"), F.lit(True))
    numbered = sessions.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(of.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("visits"))).alias("visits"), F.sum("purchases").alias("purchases")).drop("number")


def start_user_sessions(spark: SparkSession, source: str, users: DataFrame, state_dir: str, once: bool = True,
                        max_files_per_trigger: int | None = None, compact_every: int | None = 20) -> StreamingQuery:
    store, schema = session_store(spark, state_dir), _parse_datatype_string(SESSION_SCHEMA)
    events = stream_table(spark, source, SCHEMAS["page_events"], max_files_per_trigger)
    events = events.dropDuplicates(["visit_id", "sequence_number"]).select("cookie_id", "visit_id", "event_type", "event_time")
    cookies = users.select("cookie_id", "user_id").distinct()

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id):
            return
        batch.persist()
        arrived = short_sessions(batch, cookies, batch.count() // EVENTS_PER_TASK + 1).persist()
        stored = store.touched(arrived, schema).where("events > 0").persist()
        now = joined_sessions(arrived.unionByName(stored))
        swallowed = stored.join(now, ["user_id", "session_start"], "left_anti").withColumns({"events": F.lit(0).cast("bigint"), "visits": F.array().cast("array<string>")})
        store.write(now.unionByName(swallowed), batch_id)
        arrived.unpersist()
        stored.unpersist()
        batch.unpersist()
        store.compact_every(batch_id, compact_every, schema)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per session: its first and last event, and its events, distinct visits and purchases."""
    rows = session_store(spark, state_dir).current(_parse_datatype_string(SESSION_SCHEMA)).where("events > 0")
    return rows.withColumn("visits", F.size("visits").cast("bigint"))


def clickstream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs the session job over page_events under ``root`` as a fresh job and returns the stored sessions."""
    from tallyho.session import shared_dir
    from tallyho.sources import read_table
    from tallyho.sources.tables import new_run_id, table_path
    state = f"{shared_dir(spark)}/streams/user_sessions/{new_run_id()}"
    start_user_sessions(spark, table_path(root, "page_events"), read_table(spark, root, "users"), state).awaitTermination()
    return current_sessions(spark, state)


# ------------------------------------ the same result as SQL (DuckDB dialect), for the tests

CLICKSTREAM_USER_SESSIONS_SQL = """WITH e AS (SELECT DISTINCT p.*, user_id FROM page_events p JOIN (SELECT DISTINCT user_id, cookie_id FROM users) USING (cookie_id)),
g AS (SELECT *, event_time > LAG(event_time) OVER w + INTERVAL 30 MINUTE AS gap FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, COUNT(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY event_time) AS n FROM g)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS events, COUNT(DISTINCT visit_id) AS visits,
  COUNT(*) FILTER (event_type = 3) AS purchases FROM s GROUP BY user_id, n"""
