"""Document quality learnt from preference pairs: the Bradley-Terry model.

Of two labelled documents, the good one shall win: P(a over b) = sigmoid(score a - score b). The score is
linear in measures of the text's form, so each pair teaches through the difference of
its measures. The pass mark is the quantile of the scores of all labelled documents that leaves out as many as are labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, read_table, sampled, staged, text_bytes

#: Labelled documents to learn from, about, where there are more; chosen by hash.
MAX_EXAMPLES = 20_000
MAX_PAIRS = 200_000
#: Score at the pass mark.
PASS_SCORE = 0.3
SEED = 10

UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
#: Each counted as a share of the text's bytes.
KINDS = (UPPER, DIGITS, LETTERS, b"|", b"!", b"#$%&*", b".", b",;:", b"<>{}[]=/\\_~^@+")


def measures(text: bytes) -> list[float]:
    """How a text is written: kinds of characters, lengths and repetition."""
    size = len(text) or 1
    words, lines = text.lower().split(), text.split(b"\n")
    n = len(words) or 1
    repeated = sum(map(bytes.__eq__, words, words[1:])) / n
    distinct = len(set(words)) / n
    kinds = [(len(text) - len(text.translate(None, kind))) / size for kind in KINDS]
    return [
        *kinds, *(log(1 + 200 * x) for x in kinds),
        repeated, log(1 + 200 * repeated), distinct, log(n), distinct * log(n), log(1 + size / n),
        len(set(lines)) / len(lines), log(1 + n / len(lines)), float(not words),
    ]


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pass_mark: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; PASS_SCORE at the pass mark."""
        return 1 / (1 + np.exp(np.clip(self.pass_mark - self.raw(x) - log(PASS_SCORE / (1 - PASS_SCORE)), -500, 500)))


def fit_pairs(x: np.ndarray, good: np.ndarray, max_pairs: int = MAX_PAIRS, ridge: float = 1e-3, rounds: int = 15) -> QualityModel:
    """Newton's method on the pairs' logistic loss. Without both kinds of examples, all score alike."""
    centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    model = QualityModel(centre, scale, np.zeros(x.shape[1]), -1.0)
    if good.all() or not good.any():
        return model
    rng, z = np.random.default_rng(SEED), np.clip((x - centre) / scale, -8, 8)
    pairs = min(max_pairs, int(good.sum()) * int((~good).sum()))
    differ = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        lost = 1 / (1 + np.exp(np.clip(differ @ w, -500, 500)))
        bend = (differ * (lost * (1 - lost))[:, None]).T @ differ / pairs + ridge * np.eye(len(w))
        w += np.linalg.solve(bend, differ.T @ lost / pairs - ridge * w)
    raw = z @ w
    return model._replace(weights=w, pass_mark=float(np.quantile(raw, 1 - good.mean())))


def _measured(docs: DataFrame) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    return measured(text_bytes())


def _marked(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("quality").isin(0, 1) & F.col(ID).isNotNull()).select(ID, F.col("quality").cast("int").alias("good")).distinct()


def learn_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit the model to documents with a 0/1 label ``quality``: about ``max_examples`` at most, chosen by a hash of their id.

    An id that several rows share teaches once, so repeated rows don't add to what comes to the driver.
    Without labelled documents, all score alike.
    """
    marked = F.broadcast(sampled(_marked(labels), ID, max_examples, SEED))  # ids only, and of bounded number
    measured = docs.select(ID, TEXT).join(marked, ID).select(ID, "good", _measured(docs).alias("x"))
    rows = measured.groupBy(ID, "good").agg(F.min("x").alias("x")).toPandas()
    return fit_pairs(np.array(rows["x"].tolist(), float).reshape(len(rows), len(measures(b""))), rows["good"].to_numpy() == 1)


def pass_mark(raw: DataFrame, labels: DataFrame) -> float | None:
    """The quantile of the labelled rows' ``raw`` scores that leaves out as many as are bad; None without both kinds.
    Its rank is within a ten-thousandth."""
    judged = raw.join(_marked(labels), ID)
    good = judged.agg(F.avg("good")).first()[0]
    return judged.agg(F.percentile_approx("raw", 1 - good, 10_000)).first()[0] if good and good < 1 else None


def quality_scores(docs: DataFrame, model: QualityModel, labels: DataFrame | None = None) -> DataFrame:
    """(doc_id, score, predicted) of every row.

    With ``labels``, the pass mark comes from all labelled rows of ``docs``, otherwise from the examples that
    the model was fitted to. Null texts count as empty, and repeated rows score alike. Only the text is
    read. An empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def raw_score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(model.raw(np.array([measures(t) for t in some], float))) if len(some) else pd.Series([], dtype="float64")

    raw, mark = docs.select(F.col(ID).cast("long").alias(ID), raw_score(text_bytes()).alias("raw")), None
    if labels is not None:
        raw = staged(raw)  # two numbers a row: no text is read twice
        mark = pass_mark(raw, labels)
    short = F.lit((model.pass_mark if mark is None else mark) - log(PASS_SCORE / (1 - PASS_SCORE))) - F.col("raw")
    scored = raw.select(ID, (1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), short))))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col(ID).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, source_dir, "documents").select(ID, TEXT)
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    return quality_scores(docs, learn_quality(docs, labels), labels).select(ID, held_out().alias("held_out"), "score", "predicted")
