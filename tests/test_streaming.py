"""Incremental jobs fed a table in several files equal the batch answer over the whole table.

Each test writes the table's rows as separate files into a fresh source folder, runs the job
on the first files, stops it, adds the rest (late rows and re-sent records among them) and
resumes from the same checkpoint. The stored result must then equal the batch SQL over the
original table.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyho.plans.banking import BANKING_CLOSING_BALANCE_SQL
from tallyho.plans.clickstream import CLICKSTREAM_VISIT_SUMMARY_SQL
from tallyho.plans.delivery import DELIVERY_CLEAN_RUNS_SQL
from tallyho.sources import read_table
from tallyho.streaming.balances import current_balances, start_closing_balance
from tallyho.streaming.runs import current_runs, start_runs_upsert
from tests.oracle import compare_rows, duck_connect


def _table(data_root, name):
    return pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))


def _add_file(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _take(table, mask):
    return table.filter(pa.array(mask))


def test_runs_upsert_survives_restart_and_resent_records(spark, data_root, tmp_path):
    raw = _table(data_root, "runner_orders")
    n = raw.num_rows
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _add_file(src, "a", raw.slice(0, n // 2))
    start_runs_upsert(spark, src, state, max_files_per_trigger=1).awaitTermination()
    first = current_runs(spark, state)
    assert first.count() == len(set(raw.slice(0, n // 2).column("order_id").to_pylist()))

    _add_file(src, "b", raw.slice(n // 2))
    _add_file(src, "c", pa.concat_tables([raw.slice(0, 10), raw.slice(n - 5)]))
    start_runs_upsert(spark, src, state, max_files_per_trigger=1).awaitTermination()
    duck = duck_connect(os.path.join(data_root, "sf0.001"))
    assert compare_rows(current_runs(spark, state), duck.sql(DELIVERY_CLEAN_RUNS_SQL)) is None


def test_closing_balances_take_late_rows(spark, data_root, tmp_path):
    raw = _table(data_root, "customer_transactions")
    dates = raw.column("txn_date").to_pylist()
    import datetime as dt
    mid = dt.date(2020, 7, 1)
    late = [i % 17 == 0 and d < mid for i, d in enumerate(dates)]
    early = [d < mid and not lt for d, lt in zip(dates, late)]
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _add_file(src, "a", _take(raw, early))
    start_closing_balance(spark, src, state, max_files_per_trigger=1, compact_every=1).awaitTermination()

    _add_file(src, "b", _take(raw, [d >= mid for d in dates]))
    _add_file(src, "c", _take(raw, late))
    start_closing_balance(spark, src, state, max_files_per_trigger=1, compact_every=1).awaitTermination()
    duck = duck_connect(os.path.join(data_root, "sf0.001"))
    assert compare_rows(current_balances(spark, state), duck.sql(BANKING_CLOSING_BALANCE_SQL)) is None


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_sessions_take_late_and_repeated_events_and_survive_a_stop(spark, data_root, tmp_path, table_set):
    from tallyho.streaming.sessions import CLICKSTREAM_USER_SESSIONS_SQL, current_sessions, start_user_sessions
    root = os.path.join(data_root, table_set)
    raw = pq.read_table(os.path.join(root, "page_events.parquet"))
    users = read_table(spark, root, "users")
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    # Every third event comes late, so many stored sessions grow or are joined.
    _add_file(src, "a", _take(raw, [i % 3 > 0 and i % 2 > 0 for i in range(raw.num_rows)]))
    _add_file(src, "b", _take(raw, [i % 3 > 0 and i % 2 == 0 for i in range(raw.num_rows)]))
    start_user_sessions(spark, src, users, state, max_files_per_trigger=1, compact_every=2).awaitTermination()
    _add_file(src, "c", _take(raw, [i % 3 == 0 for i in range(raw.num_rows)]))
    _add_file(src, "d", raw.slice(0, 400))
    start_user_sessions(spark, src, users, state, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert compare_rows(current_sessions(spark, state), duck_connect(root).sql(CLICKSTREAM_USER_SESSIONS_SQL)) is None
