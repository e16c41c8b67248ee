"""Personal data in texts: strict formats always count, looser spans where boosted trees judge them alike.

Wide generators propose every span that could be contact data or an account number. Those that a
strict format verifies teach a small ensemble of boosted trees how such data looks and in which
company it stands; unverified spans are redacted as well if they score above a threshold that was
calibrated on examples the trees have not seen.
Everything runs as column expressions on each text, the trees included, so no row is shuffled.
"""

from __future__ import annotations

import re
from functools import reduce
from random import Random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.columns import record
from tallyho.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
# The strict formats. Possessive repeats and the tests of the character before a span keep the time
# linear in the text where a plain search would try every character of a long run as a start.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Spans that could be personal data: addresses with the at sign spelled out, and grouped numbers.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[] ?(?:at|AT) ?[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[] ?(?:dot|DOT) ?[)\]] ?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z.,/-])[+(]{0,2}+[0-9]++(?:[ ()./-]{1,3}+[0-9]++){0,8}+(?![0-9A-Za-z])",
}
#: Made-up formats that show the trees what a corpus may not, each with any digit for #: personal data in loose formats,
#: numbers that only look like it, and what stands before and after either.
PERSONAL_FORMATS = [
    "555-###-####", "(0##) #### ####", "0## #### ####", "01## #######", "0##/## ## ## ##", "00## # ## ## ## ##", "1-800-###-####", "0# ## ## ## ##", "(###) ###-####", "###.###.####",
    "jane (at) example (dot) org", "sales [at] example.com", "bob.smith (at) mail.example.net", "info [at] shop.example [dot] org", "k.o## (at) uni.example.de",
    "4111 1111 1111 1111", "4012-8888-8888-1881", "5555 5555 5555 4444", "5105.1051.0510.5100",
]
PERSONAL_PLACES = ["Call me on {} tonight", "tel. {}", "my phone: {}", "Contact {} for details.", "write or call {}, any time", "reach us at {}!", "mail, card or account {} on file", "It is {} if you ask."]
OTHER_FORMATS = [
    "2024-0#-1# 1#", "1#/0#/20## 1#", "19## - 20##", "202401##-00##", "978-3-16-14####-#", "3.14159265######", "1#######", "100 200 300 4##", "12.###.000", "1234-####-9012", "10 20 30 40 50 6#",
    "10.0.19###.####", "123456789#######", "83 ### ### 000", "52.###### 13.######", "481#####", "21-19 18-2# 21-1#", "noon (at) sea.level", "0000 1111 2222 33## ####", "9.81 - 10.###.###",
]
OTHER_PLACES = ["released on {} at last", "a total of {} units", "order #{} has shipped", "sum = {} in the table", "it costs ${} a year", "part no. {} is sold out", "id={} was dropped", "growth from {}% was claimed"]
#: Lines made from each format and place, with other digits each time.
DRAWS = 2
CUES = r"(?i)(?:mail|phone|mobile|tel|call|fax|contact|reach|card|account|visa|write)[^\n]{0,20}$"
CONTEXT_CHARS = 30
#: Distinct examples from the corpus that the trees are fitted on at most.
MAX_EXAMPLES = 4_000
ROUNDS = 8
N_FEATURES = 13
#: Of the held-out spans that score above the threshold, at least this share are personal data.
PRECISION = 0.95
#: Texts are searched in pieces of this many characters or somewhat more, so time grows with the text and not with its square.
PIECE_CHARS = 2_000
#: Between pieces: in front of a character that no pattern has, or between two words.
CUT = r"""(?=[^ -~]|[!"#$&',:;<=>?])|(?<=[A-Za-z])(?= [A-Za-z])"""
SPAN = "array<struct<kind: int, start: bigint, stop: bigint, text: string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern as spans, in code points with the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    # The texts between matches give the positions that the matches alone do not have.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pieces = F.zip_with(found, gaps, lambda m, gap: record(text=m, lead=F.length(gap).cast("bigint")))
    start = record(stop=F.lit(0).cast("bigint"), spans=F.array().cast(SPAN))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["stop"] + x["lead"]
        end = begin + F.length(x["text"])
        span = F.array(record(kind=F.lit(kind), start=begin, stop=end, text=x["text"]))
        return record(stop=end, spans=F.concat(so_far["spans"], span))

    return F.coalesce(F.aggregate(pieces, start, add, lambda done: done["spans"]), F.array().cast(SPAN))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def verified_spans(text: Column) -> Column:
    """The spans of ``text`` in the strict formats, by kind and start; kind is an index into KINDS.

    Per kind the leftmost matches that do not overlap count, and of those the ones whose digits are
    valid: IP parts up to 255, 16 to 19 card digits with a Luhn checksum, 8 to 15 phone digits.
    """
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    valid = lambda i, kind: F.filter(_matches(text, STRICT[kind], i), lambda s: _valid(kind, s["text"]))
    return F.concat(*(F.when(needs[kind], valid(i, kind)).otherwise(F.array().cast(SPAN)) for i, kind in enumerate(KINDS)))


def proposed_spans(text: Column) -> Column:
    """What the wide generators find in ``text``; spans of different generators can overlap."""
    number = _matches(text, WIDE["number"], KINDS.index("phone"))
    number = F.filter(number, lambda s: F.length(_digits(s["text"])).between(8, 19))
    number = F.transform(number, lambda s: s.withField("kind", F.when(F.length(_digits(s["text"])) > 15, KINDS.index("card")).otherwise(s["kind"])))
    none = F.array().cast(SPAN)
    return F.concat(F.when(text.rlike(r"@|[(\[] ?(?:at|AT) ?[)\]]"), _matches(text, WIDE["email"], 0)).otherwise(none),
                    F.when(text.rlike(r"[0-9][0-9 ()./-]{6}"), number).otherwise(none))


def _features(text: Column, span: Column) -> list[Column]:
    """Format and context of a span. What the strict formats test for (an at sign, a leading plus) is left out."""
    s = span["text"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)).cast("int") + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)).cast("int"))
    after = F.substring(text, span["stop"].cast("int") + 1, 1)
    count = lambda pattern: F.length(s) - F.length(F.regexp_replace(s, pattern, ""))
    groups = F.split(s, "[^A-Za-z0-9]+")
    return [x.cast("double") for x in (
        span["kind"], count("[0-9]"), count("[A-Za-z]"), F.size(groups), F.array_max(F.transform(groups, F.length)), count("[.]"), count("[ ]"),
        count("[()]"), before.rlike(CUES), before.rlike(r"[$€£#=:]\s?$"), after.rlike("[%:/$]"), F.call_function("luhn_check", _digits(s)), s.rlike(r"^(?:19|20)[0-9]{2}[.-]"))]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["stop"]) & (span["start"] < o["stop"]))


def example_lines() -> list[tuple[str, int, bool]]:
    """(line, label, held out): every made-up format in every place; a quarter of the places is kept from the trees."""
    draw, lines = Random(0), []
    for label, formats, places in ((1, PERSONAL_FORMATS, PERSONAL_PLACES), (0, OTHER_FORMATS, OTHER_PLACES)):
        for i, place in enumerate(places):
            for text in formats * DRAWS:
                lines.append((place.format(re.sub("#", lambda _: str(draw.randrange(10)), text)), label, i % 4 == 3))
    return lines


def _threshold(scored: list[tuple[float, int]]) -> float:
    """The lowest cut with enough precision above it, halfway to the next lower score, so that rounding moves no span across."""
    best = found = good = 0
    scored = sorted(((round(score, 6), label) for score, label in scored), reverse=True)
    for i, (score, label) in enumerate(scored):
        found, good = found + 1, good + label
        if (i + 1 == len(scored) or scored[i + 1][0] < score) and good >= PRECISION * found:
            best = i + 1
    if not best:
        return float("inf")
    return (scored[best - 1][0] + scored[best][0]) / 2 if best < len(scored) else scored[-1][0] - 1e-3


class SpanModel:
    """Boosted trees as a column expression, and the score an unverified span has to reach."""

    def __init__(self, documents: DataFrame, max_examples: int = MAX_EXAMPLES):
        """Fit on made-up lines and, as further examples of personal data, on proposed spans that are verified in ``documents`` (text).

        Unverified spans of ``documents`` teach nothing: loose formats are among them, however many there are.
        Spans with the same features are one example, so a footer on every page counts once. Takes ``max_examples``
        of them at most, those first by a hash. The threshold is set on made-up lines that the trees did not learn from.
        """
        features = lambda text, span: F.array(*_features(text, span)).alias("x")
        # Before a plain explode Spark filters on its array, which would search every text several times.
        rows = in_pieces(documents).select(F.explode_outer("parts").alias("part")).select("part.*").where(F.size("verified") > 0)
        rows = rows.select("around", "lead", "verified", F.explode_outer(proposed_spans(F.col("body"))).alias("span"))
        rows = rows.where(_overlaps(F.col("span"), F.col("verified")))
        found = rows.select(features(F.col("around"), _moved(F.col("span"), F.col("lead")))).distinct().orderBy(F.xxhash64("x"), "x").limit(max_examples)
        lines = documents.sparkSession.createDataFrame(example_lines(), "text string, label int, held_out boolean").coalesce(1)
        shown = lines.select("text", "label", "held_out", F.explode(proposed_spans(F.col("text"))).alias("span")).select(
            features(F.col("text"), F.col("span")), F.col("label").cast("double"), "held_out")
        examples = shown.withColumn("shown", F.lit(True)).union(found.select("x", F.lit(1.0), F.lit(False), F.lit(False))).coalesce(1).checkpoint()
        # The corpus and the made-up lines count alike, however many spans the corpus has.
        learned = examples.where("NOT held_out")
        n = {r["shown"]: r["count"] for r in learned.groupBy("shown").count().collect()}
        weighted = learned.select("label", array_to_vector("x").alias("features"), F.when(F.col("shown"), 1.0).otherwise(n[True] / n.get(False, 1)).alias("weight"))
        fitted = GBTClassifier(maxIter=ROUNDS, maxDepth=3, weightCol="weight", seed=0).fit(weighted)
        self.trees = [(w, t._java_obj.rootNode()) for w, t in zip(fitted.treeWeights, fitted.trees)]
        score = self._score([F.col("x")[i] for i in range(N_FEATURES)])
        self.threshold = _threshold([(r[0], r[1]) for r in examples.where("held_out").select(score, "label").collect()])  # made-up lines only

    def _score(self, x: list[Column]) -> Column:
        def value(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(x[split.featureIndex()] <= split.threshold(), value(node.leftChild())).otherwise(value(node.rightChild()))

        return reduce(Column.__add__, (F.lit(float(w)) * value(node) for w, node in self.trees))

    def added(self, part: Column) -> Column:
        """Proposed spans of a piece that overlap no verified one and score high enough."""
        chosen = F.filter(proposed_spans(part["body"]), lambda s: ~_overlaps(s, part["verified"]))
        return F.filter(chosen, lambda s: self._score(_features(part["around"], _moved(s, part["lead"]))) >= self.threshold)


def _moved(span: Column, by: Column) -> Column:
    return record(kind=span["kind"], start=span["start"] + by, stop=span["stop"] + by, text=span["text"])


def in_pieces(documents: DataFrame) -> DataFrame:
    """(row, parts): each row of ``documents`` as a struct, and its text in pieces that no span reaches across.

    A part has its ``body``, where that begins in the text (``at``), the ``verified`` spans in it, and the body with
    some characters ``around``, ``lead`` of them in front. A null text is one empty piece.
    """
    text = F.coalesce("text", F.lit(""))
    cut = F.regexp_extract_all(text, F.lit(rf"(?s).{{{PIECE_CHARS},}}?(?:{CUT})|.+"), 0)
    rows = documents.select(F.struct("*").alias("row"), F.when(F.length(text) > PIECE_CHARS, cut).otherwise(F.array(text)).alias("pieces"))
    ends = F.aggregate("pieces", F.array(F.lit(0).cast("bigint")), lambda done, p: F.concat(done, F.array(F.element_at(done, -1) + F.length(p))))
    rows = rows.select("row", "pieces", ends.alias("ends"))
    near = lambda i: F.coalesce(F.get("pieces", i), F.lit(""))
    parts = F.transform("pieces", lambda p, i: record(body=p, at=F.get("ends", i), before=F.right(near(i - 1), F.lit(CONTEXT_CHARS)), after=F.left(near(i + 1), F.lit(1))))
    rows = rows.select("row", parts.alias("parts"))
    return rows.select("row", F.transform("parts", lambda p: record(
        body=p["body"], at=p["at"], verified=verified_spans(p["body"]), around=F.concat(p["before"], p["body"], p["after"]), lead=F.length(p["before"]).cast("bigint"))).alias("parts"))


def with_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """(row, parts): ``in_pieces`` with the ``spans`` of each part, verified and added ones, by where they start."""
    by_start = lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(a["kind"] - b["kind"]).cast("int")
    return in_pieces(documents).select("row", F.transform("parts", lambda p: record(
        body=p["body"], at=p["at"], verified=p["verified"], spans=F.array_sort(F.concat(p["verified"], model.added(p)), by_start))).alias("parts"))


def redacted(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, like ``[EMAIL]``.

    Other columns stay as they are, a null text too. Overlapping spans become one mark, of the first one's kind.
    """
    rows = with_spans(documents, SpanModel(documents))
    start = record(stop=F.lit(0).cast("bigint"), out=F.array().cast("array<string>"))

    def clean(part: Column) -> Column:
        def replace(done: Column, s: Column) -> Column:
            kept = F.substring(part["body"], (done["stop"] + 1).cast("int"), (s["start"] - done["stop"]).cast("int"))
            mark = F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)), F.lit("]"))
            return record(stop=F.greatest(done["stop"], s["stop"]),
                          out=F.when(s["start"] < done["stop"], done["out"]).otherwise(F.concat(done["out"], F.array(kept, mark))))

        rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(part["body"], (done["stop"] + 1).cast("int"), F.length(part["body"])))
        return F.aggregate(part["spans"], start, replace, rest)

    text = F.array_join(F.transform("parts", clean), "")
    found = F.exists("parts", lambda p: F.size(p["spans"]) > 0)
    return rows.select(F.when(found, F.col("row").withField("text", text)).otherwise(F.col("row")).alias("row")).select("row.*")


def spans_of(parts: str, which: str) -> Column:
    """The ``verified`` spans, or all ``spans``, of all parts with their places in the whole text, by kind and start."""
    return F.array_sort(F.flatten(F.transform(parts, lambda p: F.transform(p[which], lambda s: _moved(s, p["at"])))))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: verified spans by kind with a digest of their positions, and all spans to redact."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    rows = with_spans(documents, SpanModel(documents)).select("row.doc_id", spans_of("parts", "verified").alias("verified"), spans_of("parts", "spans").alias("spans"))
    count = lambda i: F.size(F.filter("verified", lambda s: s["kind"] == i)).cast("bigint")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_listed(F.col("verified")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
