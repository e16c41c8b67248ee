"""Stored derived tables: every run is a new folder and readers see only committed runs."""

import os

import pytest

from tallyho.sources import current_path, read_current, store, store_and_read
from tallyho.sources.tables import new_run_id


def test_newest_committed_run_is_current(spark, tmp_path):
    base = str(tmp_path)
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    p1 = store(first, base, "t")
    p2 = store(second, base, "t")
    assert p1 != p2 and current_path(spark, base, "t").endswith(os.path.basename(p2))
    assert sorted(tuple(r) for r in read_current(spark, base, "t").collect()) == [(1, "b"), (2, "c")]
    assert os.path.exists(p1)  # earlier runs are kept


def test_half_written_run_is_never_read(spark, tmp_path):
    base = str(tmp_path)
    store(spark.createDataFrame([(1,)], "k int"), base, "t")
    # a later run folder without the _SUCCESS marker, as a writer that died half-way leaves it
    broken = tmp_path / "t" / (new_run_id() + "-z")
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert sorted(tuple(r) for r in read_current(spark, base, "t").collect()) == [(1,)]


def test_missing_table_raises(spark, tmp_path):
    assert current_path(spark, str(tmp_path), "nothing") is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path), "nothing")


def test_store_and_read_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    back = store_and_read(df, str(tmp_path), "t")
    assert back.schema == df.schema
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)


def test_run_ids_sort_in_time_order():
    import time
    ids = []
    for _ in range(20):
        ids.append(new_run_id())
        time.sleep(0.002)
    assert ids == sorted(ids) and len(set(ids)) == 20


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in for a cluster session: only what shared_dir reads."""

    def __init__(self, master, values):
        self.sparkContext, self.conf = _Context(master), _Conf(values)


def test_shared_dir_never_falls_back_to_a_local_folder_on_a_cluster():
    from tallyho.session import shared_dir
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn", {}))
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_dir(session) == "hdfs:///shared/ckpt"
    assert session.sparkContext.dir == "hdfs:///shared/ckpt/"
