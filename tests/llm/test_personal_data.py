"""Spans of personal data against plain searches, and redaction of odd texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tallyho.llm.personal_data import KINDS, PIECE_CHARS, SpanModel, in_pieces, redacted, spans_of, verified_spans, with_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made up for the test, as are all addresses and numbers below.
TEXTS = [
    None, "", "nothing here", "a@b.cc_foo@x.yy a@b@c.d, mail.me@host 1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255", "é🙂 +49 (30) 1234-567) and +1 2 +12345678 +123456789012345678",
    "4111 1111-1111 1111 4111111111111112 41111111111111110000 4012888888881881x", "+" * 300 + "1 2-", "- 1 2  3 4-5 .1.1.1.1", " ".join(["u1@h.co"] * 500), "9" * 2000, "x" * 2000 + "@y.z",
]


def plain(text):
    def luhn(digits):
        return sum(d - 9 * (d > 9) for d in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))) % 10 == 0

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or max(map(int, found.split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PLAIN[k], text or "") if valid(k, m[0])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, spans int")


@pytest.fixture(scope="module")
def model(docs):
    return SpanModel(docs)


def test_verified_spans_equal_plain_searches(docs):
    rows = docs.select("doc_id", verified_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for r in rows:
        assert [(KINDS[s.kind], s.start, s.stop) for s in r.s] == plain(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_very_long_runs_take_linear_time(spark):
    long = spark.createDataFrame([("a" * 2_000_000,), ("1" * 2_000_000,), ("1 " * 500_000,)], "text string")
    assert long.select(F.sum(F.size(verified_spans(F.col("text"))))).first()[0] == 0


def test_loose_formats_are_added_and_plain_numbers_are_not(spark, model):
    lines = ["please call 555-867-5309 today", "my phone: 020 7946 0111", "sold 12345678 units in 2023", "from 1998 - 2003 we grew", "mail a.b@c.org"]
    rows = with_spans(spark.createDataFrame([(t,) for t in lines], "text string"), model).select("row.text", spans_of("parts", "spans").alias("spans"), spans_of("parts", "verified").alias("verified")).collect()
    found = {r.text: [r.text[s.start:s.stop] for s in r.spans] for r in rows}
    assert found[lines[0]] == ["555-867-5309"] and found[lines[1]] == ["020 7946 0111"] and found[lines[4]] == ["a.b@c.org"]
    assert found[lines[2]] == found[lines[3]] == []
    assert all(set(map(tuple, r.verified)) <= set(map(tuple, r.spans)) for r in rows)


def strict_lines(n):
    """Lines with an address or a phone number in a strict format, all made up for the test."""
    draw = random.Random(n)
    name = lambda: "".join(draw.choices("abcdefgh", k=draw.randrange(3, 9)))
    return [f"{draw.choice(['see', 'mail', 'from'])} {name()}.{name()}@{name()}.org" if i % 2 else f"at +49 30 {draw.randrange(10**6, 10**7)} now" for i in range(n)]


def added_to(spark, lines, text, **options):
    """What a model of ``lines`` adds in ``text``, and the threshold."""
    model = SpanModel(spark.createDataFrame([(t,) for t in lines], "text string"), **options)
    row = with_spans(spark.createDataFrame([(text,)], "text string"), model).select(spans_of("parts", "spans").alias("spans"), spans_of("parts", "verified").alias("verified")).first()
    return [s.text for s in row.spans if s not in row.verified], model.threshold


def test_pieces_of_long_texts_hold_what_whole_texts_do(spark):
    draw = random.Random(2)
    # Made-up contact lists: some without any line break, one without words.
    bits = ["a.b@c.org", "+49 30 1234567", "10.2.3.4", "4111 1111 1111 1111", "and", "mail", "jane (at) example (dot) org", "雨", "x,y", "555-123-4567", "\n", "-", "1"]
    texts = [" ".join(draw.choices(bits[:n], k=1_500)) for n in (13, 13, 10, 6, 3)] + ["雨".join(draw.choices(bits, k=900))]
    rows = in_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select("row.doc_id", "parts.body", spans_of("parts", "verified").alias("s")).collect()
    for r in rows:
        assert "".join(r.body) == texts[r.doc_id]
        assert [(KINDS[s.kind], s.start, s.stop) for s in r.s] == plain(texts[r.doc_id])
    assert all(len(r.body) > 3 and max(map(len, r.body)) < PIECE_CHARS + 500 for r in rows if r.doc_id < 4)


def test_time_grows_with_the_text(spark, model):
    def seconds(n):
        table = spark.createDataFrame([(" or ".join(["u1@h.co", "+49 30 1234567"] * n),)], "text string")
        begin = time.perf_counter()
        assert with_spans(table, model).select(F.size(spans_of("parts", "spans"))).first()[0] == 2 * n
        return time.perf_counter() - begin

    seconds(1_000)
    assert seconds(16_000) < 10 * max(seconds(4_000), 0.3)  # 16 times as long if it grew with the square


def test_precision_and_recall_on_formats_the_trees_have_not_seen(spark, model):
    # All made up for the test.
    personal = ["ring 555 867 5309 after six", "office 0511 4455667, room 3", "my number is (212) 555-0187", "write to anna (at) firm.example (dot) com", "fax: 040/33 44 55 66",
                "call 1-888-555-0123 for help", "contact support [at] tool.example", "mobile 07700 900 123", "card 6011 1111 1111 1117", "phone 030 99 88 77 66"]
    other = ["built in 2019-11-12 08 am", "from 1871 - 1918 and on", "a sum of 98765432 coins", "row 11 22 33 44 55 66", "item no. 5521-8874-1200 is new", "costs $45.000.000 in all",
             "ISBN 978-0-14-312854-0 here", "version 11.0.22631.3007 came", "at 48.137154 11.576124 we met", "id=1234567812345678 failed"]
    rows = with_spans(spark.createDataFrame([(t,) for t in personal + other], "text string"), model).select("row.text", F.size(spans_of("parts", "spans")).alias("n")).collect()
    found = {r.text for r in rows if r.n}
    right = len(found & set(personal))
    assert right >= 8 and right >= 0.8 * len(found)


def test_loose_formats_are_added_however_many_the_corpus_has(spark):
    loose = [f"please call {200 + i}-{300 + i}-{4000 + i}" for i in range(600)]  # made up for the test
    assert added_to(spark, strict_lines(600) + loose, "please call 555-867-5309 today")[0] == ["555-867-5309"]


def test_scores_that_tie_with_those_of_verified_spans_are_high_enough(spark):
    mails = [t for t in strict_lines(8000) if "@" in t]
    assert added_to(spark, mails, "please call 555-867-5309 today")[0] == ["555-867-5309"]


def test_copies_of_a_line_count_once(spark):
    lines = strict_lines(200)
    text = "please call 555-867-5309 or 020 7946 0111"
    assert added_to(spark, lines + lines[:6] * 300, text, max_examples=60) == added_to(spark, lines, text, max_examples=60)


def test_redaction_keeps_rows_columns_and_other_text(docs):
    clean = redacted(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert len(texts) == len(TEXTS) and texts[0] is None and texts[1] == "" and texts[2] == "nothing here"
    assert texts[3].startswith("[EMAIL][EMAIL] a@[EMAIL], mail.me@host [IP].[IP]")
    assert texts[4].startswith("é🙂 [PHONE]) and ")
    assert texts[8] == " ".join(["[EMAIL]"] * 500)


def test_empty_table(docs):
    assert redacted(docs.limit(0)).count() == 0
