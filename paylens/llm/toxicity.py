"""Severity of toxic language by cumulative-link ordinal regression.

The model has one weight per sparse text feature, shared by all grades, and an ordered threshold per
grade: P(grade >= k) = sigmoid(weight sum - threshold k). A document's
expected severity is the sum of these probabilities. Features are words and the first letters of
words, so that inflected forms of a slur share what one of them taught.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, in_batches, read_table, sampled, staged, text_bytes

#: Labelled documents to learn from, about, where there are more; chosen by hash.
MAX_EXAMPLES = 20_000
#: Features to learn weights for: those that tell toxic from clean documents best.
MAX_FEATURES = 4000
PREFIX_BYTES = (4, 5, 6, 7, 8)
#: Words added to a text's length, so that a single word doesn't decide a very short text.
SMOOTHING = 60
GRADES = 3
#: Expected severity from which a document is rejected.
REJECT = 0.5
SEED = 9

WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(WORD_BYTES).split()


def features_of(word: bytes) -> list[bytes]:
    """The whole word, closed by a space, and its beginnings."""
    return [word + b" ", *(word[:n] for n in PREFIX_BYTES if len(word) >= n)]


class SeverityModel(NamedTuple):
    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def severity(self, text: bytes, known: dict[bytes, float]) -> float:
        """Expected grade, from 0 to the number of thresholds. known: weights of words met so far."""
        words = words_of(text)
        total = 0.0
        for word, n in Counter(words).items():
            weight = known.get(word)
            if weight is None:
                if len(known) > 500_000:
                    known.clear()
                weight = known[word] = sum(self.weights.get(f, 0.0) for f in features_of(word))
            if weight:
                total += n * weight
        x = total / (len(words) + SMOOTHING)
        return sum(1 / (1 + float(np.exp(min(t - x, 500)))) for t in self.thresholds)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int, n_grades: int, ridge: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model, by Adam on the mean log loss.

    The examples are sparse: values[i] stands at (rows[i], columns[i]). Steps between thresholds are kept
    positive by learning their logarithms.
    """
    w, raw = np.zeros(n_columns), np.r_[2.0, np.zeros(n_grades - 1)]
    moment, power = np.zeros(n_columns + n_grades), np.zeros(n_columns + n_grades)
    n = len(grades)
    reached = grades[:, None] >= np.arange(1, n_grades + 1)
    # Every grade's examples weigh the same in sum, however rare it is, up to a factor of ten.
    share = np.bincount(grades, minlength=n_grades + 1) / n
    weight = np.minimum(share.max() / np.maximum(share, 1e-9), 10)[grades][:, None]
    for step in range(1, rounds + 1):
        steps = np.exp(raw[1:])
        thresholds = raw[0] + np.r_[0, np.cumsum(steps)]
        x = np.bincount(rows, values * w[columns], minlength=n)
        error = (1 / (1 + np.exp(np.clip(thresholds - x[:, None], -500, 500))) - reached) * weight / n
        slope_x = error.sum(1)
        slope_t = -error.sum(0)
        later = np.cumsum(slope_t[::-1])[::-1]
        slope = np.r_[np.bincount(columns, values * slope_x[rows], minlength=n_columns) + ridge * w, later[0], later[1:] * steps]
        moment = 0.9 * moment + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        move = 0.1 * moment / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-9)
        w -= move[:n_columns]
        raw -= move[n_columns:]
    return w, raw[0] + np.r_[0, np.cumsum(np.exp(raw[1:]))]


def _feature_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Partial counts of toxic and clean documents with each feature."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts[toxic].update({f for w in set(words_of(text.as_py())) for f in features_of(w)})
            if len(counts[toxic]) > 1_000_000:
                yield from _counted(counts)
    yield from _counted(counts)


def _counted(counts: dict[int, Counter]) -> Iterator[tuple]:
    for toxic, by_feature in counts.items():
        yield from ((f, n * toxic, n * (1 - toxic)) for f, n in by_feature.items())
        by_feature.clear()


def learn_severity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit the model to documents with a 0/1 label ``toxic``.

    Clean documents have grade 0. Toxic ones are graded 1 to 3 by how much of the text is made of
    language that toxic documents have and clean ones lack, in equal thirds. About
    ``max_examples`` labelled documents are read at most, chosen by a hash of their id; rows
    without a label or id teach nothing. Without any toxic example, all severities are 0.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col(ID).isNotNull()).select(ID, F.col("toxic").cast("int").alias("toxic")).distinct()
    marked = F.broadcast(sampled(marked, ID, max_examples, SEED))  # ids only, and of bounded number
    examples = staged(docs.select(ID, text_bytes().alias("content")).join(marked, ID).select("toxic", "content"))
    n = dict(examples.groupBy("toxic").count().collect())
    if not n.get(1) or not n.get(0):
        return SeverityModel({}, (500.0,) * GRADES)
    schema = pa.schema([("feature", pa.binary()), ("toxic", pa.int64()), ("clean", pa.int64())])
    counts = examples.mapInArrow(lambda b: in_batches(_feature_counts(b), schema), "feature binary, toxic long, clean long")
    ratio = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    best = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3").withColumn("ratio", ratio)
    chosen = best.where("ratio > 1").orderBy((F.col("ratio") * F.col("toxic")).desc(), "feature").limit(max_features).collect()
    number = {bytes(r.feature): i for i, r in enumerate(chosen)}
    evidence = np.array([r.ratio for r in chosen])

    def sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(text.as_py())
                found = Counter()
                for word, times in Counter(words).items():
                    for f in features_of(word):
                        if (k := number.get(f)) is not None:
                            found[k] += times
                yield toxic, list(found), [v / (len(words) + SMOOTHING) for v in found.values()]

    rows_schema = pa.schema([("toxic", pa.int32()), ("columns", pa.list_(pa.int32())), ("shares", pa.list_(pa.float64()))])
    rows = examples.mapInArrow(lambda b: in_batches(sparse(b), rows_schema), "toxic int, columns array<int>, shares array<double>").toPandas()
    columns = np.concatenate([np.asarray(c, int) for c in rows["columns"]])
    values = np.concatenate([np.asarray(v, float) for v in rows["shares"]]) * 100
    where = np.repeat(np.arange(len(rows)), rows["columns"].map(len))
    amount = np.bincount(where, values * evidence[columns], minlength=len(rows))
    toxic = rows["toxic"].to_numpy() == 1
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(amount[toxic], np.arange(1, GRADES) / GRADES), amount), 0)
    weights, thresholds = fit_ordinal(where, columns, values, grades, len(number), GRADES)
    return SeverityModel({f: 100 * float(weights[i]) for f, i in number.items() if weights[i]}, tuple(map(float, thresholds)))


def severity_column(model: SeverityModel) -> Column:
    """A row's severity: 0 is harmless, 3 the highest grade. Null texts count as empty."""
    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for some in texts:
            yield pd.Series([model.severity(t, known) for t in some], dtype="float64")

    return severity(text_bytes())


def severities(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity) of every row."""
    return docs.select(F.col(ID).cast("long").alias(ID), severity_column(model).alias("severity"))


def drop_toxic(docs: DataFrame, labels: DataFrame, reject: float = REJECT, examples: DataFrame | None = None) -> DataFrame:
    """``docs`` without those whose expected severity reaches ``reject``; all columns stay.

    The labels belong to ``examples``, which are ``docs`` themselves if not given.
    Every row is judged by its own text.
    """
    model = learn_severity(docs if examples is None else examples, labels)
    return docs.where(severity_column(model) < reject)


def document_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is rejected."""
    docs = read_table(spark, source_dir, "documents").select(ID, TEXT)
    model = learn_severity(docs, read_table(spark, source_dir, "labels"))
    return severities(docs, model).withColumn("rejected", F.col("severity") >= REJECT)
