"""Document quality scores learned from preference pairs.

A Bradley-Terry model gives every document a worth that is a weighted sum of surface features of
its text; the odds that one document is better than another follow from the difference of their
worths. The weights are fitted by logistic loss on the feature differences of pairs of one good
and one bad labelled document, which needs no assumption on how many of each there are. A quantile
of the labelled documents' worths then separates the documents to keep from the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.tables import table_path

#: Labelled documents that a model is fitted on at most; only their features reach Spark's driver.
MAX_LABELLED = 20_000
PAIRS = 200_000
RIDGE = 1e-3
#: Documents with a lower score are rejected.
CUT = 0.3
#: Of every five documents, by the CRC-32 of their id, one is held out and never learned from.
HELD_OUT = 5
#: Characters whose share of a text's bytes is a feature each.
MARKS = b".,;:!?|#%&*$\"'()<>{}[]=_/\\~^+@-\n\t"
FEATURES = 13 + len(MARKS)


def features(text: str | None) -> np.ndarray:
    """Surface features of a whole text: its length, shares of byte classes and marks, word shape and repetition.

    Null and empty texts have all features zero.
    """
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.zeros(FEATURES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [x for x in raw.split(b"\n") if x]
    upper, lower = counts[65:91].sum(), counts[97:123].sum() + counts[128:].sum()
    shares = [upper, lower, counts[48:58].sum(), counts[128:].sum(), len(words)]
    shape = [np.log1p(len(words)), np.log1p(lengths.mean()), np.log1p(lengths.max()), (lengths <= 3).mean(),
             np.log1p(len(words) / len(lines)), upper / max(upper + lower, 1),
             len(set(words)) / len(words) * np.log1p(len(words)), len(set(lines)) / len(lines)]
    return np.r_[np.array(shares) / len(raw), shape, counts[list(MARKS)] / len(raw)]


class PairwiseModel:
    """Weights of the features and the worth that separates kept from rejected documents."""

    def __init__(self, x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = RIDGE):
        """Fit on features ``x`` and whether each row is ``good``. Without both kinds every document scores 0.5."""
        self.fitted = bool(good.any() and not good.all())
        if not self.fitted:
            return
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = self._scaled(x)
        draw = np.random.default_rng(0)
        better, worse = draw.choice(np.flatnonzero(good), pairs), draw.choice(np.flatnonzero(~good), pairs)
        d = z[better] - z[worse]
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):  # Newton steps on the mean logistic loss of the differences
            p = _sigmoid(-d @ self.weights)
            slope = ridge * self.weights - d.T @ p / pairs
            curve = (d * (p * (1 - p))[:, None]).T @ d / pairs + ridge * np.eye(len(slope))
            step = np.linalg.solve(curve, slope)
            self.weights -= step
            if np.abs(step).max() < 1e-6:
                break
        self.cut = np.quantile(z @ self.weights, 1 - good.mean(), method="midpoint")

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8)

    def worth(self, x: np.ndarray) -> np.ndarray:
        return self._scaled(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, rising with a document's worth; CUT at the separating worth."""
        if not self.fitted:
            return np.full(len(x), 0.5)
        return _sigmoid(self.worth(x) - self.cut + np.log(CUT / (1 - CUT)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; a null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0, F.lit(True))


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PairwiseModel:
    """A model of ``labels`` (doc_id, quality 0 or 1) on the texts of ``documents`` (doc_id, text).

    Learns from labelled documents that are not held out, from ``max_labelled`` of them at most (those
    first by a hash of the id); all of them place the cut. Labels that are null or have no document are ignored.
    """
    labelled = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_labelled narrow rows
    rows = texts.dropDuplicates(["doc_id"]).select("doc_id", "quality", measured("text").alias("x")).toPandas().sort_values("doc_id")
    model = PairwiseModel(np.array(rows["x"].tolist()).reshape(-1, FEATURES), rows["quality"].to_numpy() > 0)
    if model.fitted and labelled.count() > max_labelled:
        model.cut = _cut(documents, labelled, model)
    return model


def _cut(documents: DataFrame, labelled: DataFrame, model: PairwiseModel) -> float:
    """The worth that as many of all ``labelled`` documents exceed as are good, to three decimals.

    Only the counts per rounded worth reach Spark's driver, and texts are not shuffled.
    """
    worth = _of_texts(F.col("text"), model.worth)
    worths = documents.where(~held_out(F.col("doc_id"))).select("doc_id", worth.alias("worth")).groupBy("doc_id").agg(F.min("worth").alias("worth"))
    counts = (worths.join(labelled, "doc_id").groupBy(F.round("worth", 3).alias("worth"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("quality") <= 0).alias("bad")).toPandas().sort_values("worth"))
    bad = counts["bad"].sum()
    return float(counts["worth"].to_numpy()[np.searchsorted(counts["n"].cumsum(), [bad - 1, bad], "right")].mean())


def _of_texts(text: Column, measure) -> Column:
    """``measure`` of the features of a text column."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(measure(np.array([features(t) for t in texts]).reshape(-1, FEATURES)))

    return of(text)


def scores(text: Column, model: PairwiseModel) -> Column:
    """The quality score of a text column."""
    return _of_texts(text, model.score)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, that a model fitted on ``labels`` does not reject."""
    rows = documents.select(F.struct("*").alias("row"), scores(F.col("text"), fit(documents, labels)).alias("score"))
    return rows.where(F.col("score") >= CUT).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, whether the model could have learned from it, and the verdict."""
    documents = spark.read.parquet(table_path(root, "documents"))
    model = fit(documents, spark.read.parquet(table_path(root, "labels")))
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scores(F.col("text"), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
