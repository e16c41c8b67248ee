"""Archives written and read back, however the files are split."""

import gzip

import pytest

from tallyho.llm.files import list_files
from tallyho.llm.warc import digest, read_archives, record_bytes, write_archives

PAGES = "page_id bigint, url string, html string, type int"
BIG = "".join(chr(33 + i * i % 90) for i in range(200_000))
ROWS = [(3, "http://a/ x\r\ny", "<p>é</p>", 1), (1, None, "<p>é</p>", 1), (2, "http://b/?q=é", None, 1), (9, "u", "", 1), (7, "u", BIG, 1), (None, "u", "<p>é</p>", 1), (1, None, "<p>é</p>", 1),
        (11, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\n", None)]


@pytest.mark.parametrize("range_bytes", [100, 5_000, 10**8])
def test_pages_come_back_once(spark, tmp_path, range_bytes):
    files = write_archives(spark.createDataFrame(ROWS, PAGES), str(tmp_path / "new"))
    assert {r.path.split("/")[-1]: r.length for r in files.collect()} == {p.name: p.stat().st_size for p in (tmp_path / "new").iterdir() if p.suffix == ".gz"}
    got = sorted((r.record_id, r.type, r.refers_to or "", r.payload_digest, r.payload_bytes, r.payload) for r in read_archives(files, range_bytes=range_bytes).collect())
    name = lambda i: "urn:page:" if i is None else f"urn:page:{i}"
    first = {"<p>é</p>": 1, "": 2}
    want = []
    for page, _, html, _ in ROWS:
        data = (html or "").encode()
        again = page is not None and first.get(html or "", page) != page
        want.append((name(page), "revisit" if again else "response", name(first[html or ""]) if again else "", digest(data), len(data), None if again else data))
    assert got == sorted(want)


def test_small_payloads_can_stay_whole(spark, tmp_path):
    files = write_archives(spark.createDataFrame(ROWS, PAGES), str(tmp_path), revisit_bytes=5)
    types = {r.record_id: r.type for r in read_archives(files, payloads=False).collect()}
    assert types["urn:page:9"] == "response" and types["urn:page:3"] == "revisit"


def test_other_members_and_cut_off_records_are_skipped(spark, tmp_path):
    record = record_bytes("urn:page:1", b"\x1f\x8b\x08" * 50, "http://a", None, "2024-01-01T00:00:00Z")
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(b"not a record") + record + b"\x1f\x8b\x08junk" + record + record[:-9])
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    for size in (7, 10**6):
        assert read_archives(list_files(spark, str(tmp_path), "*.warc.gz"), range_bytes=size).count() == 2


@pytest.mark.parametrize("range_bytes", [50, 700, 5_000, 10**6])
def test_an_archive_inside_a_payload_is_not_read(spark, tmp_path, monkeypatch, range_bytes):
    made = lambda i, payload: record_bytes(f"urn:page:{i}", payload, "http://a", None, "2024-01-01T00:00:00Z")
    inner = b"".join(made(100 + i, b"x" * i) for i in range(30))
    monkeypatch.setattr("tallyho.llm.warc.COMPRESSION", 0)  # payloads stand in the file as they are
    twice = made(50, inner + b"between" + inner)
    (tmp_path / "x.warc.gz").write_bytes(made(1, b"a") + made(2, twice + inner) + made(3, inner) + made(4, b"b") + made(5, inner[:-20]) + made(6, b"c"))
    files = list_files(spark, str(tmp_path), "*.warc.gz")
    assert sorted(r.record_id for r in read_archives(files, range_bytes=range_bytes).collect()) == [f"urn:page:{i}" for i in range(1, 7)]


def test_empty_table(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], PAGES), str(tmp_path))
    assert files.count() == 0 and read_archives(files).count() == 0
