"""Embedding whitening by a covariance that weighs each distinct vector by its multiplicity.

Equal vectors are grouped first, so everything after that works on distinct ones: the sums, the
covariance (one centred matrix product in every task, added up), and the projection. Each distinct vector
is whitened once; the rows that hold it then take over the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import join_counted, staged

#: Vectors that a task multiplies at a time.
BLOCK = 4096


class Whitening(NamedTuple):
    """What was learnt: the number of vectors, their sums, and the components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray  # one column each
    total_variance: float


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vectors, weights) of some rows at a time; integers stay integers."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1), part.column(1).to_numpy()


def _added(table: DataFrame, vectors: str, weights: str, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(vectors, weights)`` over the table. Tasks add up their rows; only one array reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            part = measure(*block).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = table.select(vectors, weights).mapInArrow(add, f"at long, value {kind}")
    return np.array([value for _, value in sorted(parts.groupBy("at").agg(F.sum("value")).collect())])


def _product(sums: np.ndarray, n: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def multiply(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n  # for integers exact up to the division
        return (centred * weights[:, None]).T @ centred

    return multiply


def distinct_vectors(table: DataFrame, vector: str = "x") -> DataFrame:
    """(x, copies): every distinct vector and how many rows hold it, stored."""
    return staged(table.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("copies")))


def learn_whitening(distinct: DataFrame, weights: str = "copies") -> Whitening | None:
    """Mean and principal components of vectors ``x`` that count as often as ``weights`` says; None for an empty table.

    With "copies" the covariance is that of all rows, with "one" that of the distinct vectors. The driver gets
    sums and a covariance matrix, whose size depends on the vectors' length alone.
    """
    if weights == "one":
        distinct = distinct.withColumn("one", F.lit(1).cast("long"))
    n = distinct.agg(F.sum(weights)).first()[0]
    if not n:
        return None
    kind = distinct.schema["x"].dataType.elementType.simpleString()
    sums = _added(distinct, "x", weights, lambda x, w: w @ x, kind)
    covariance = _added(distinct, "x", weights, _product(sums, n), "double").reshape(len(sums), -1) / n
    variances, components = np.linalg.eigh((covariance + covariance.T) / 2)
    return Whitening(n, sums, variances[::-1], components[:, ::-1], float(np.trace(covariance)))


def whiten(table: DataFrame, vector: str = "x", components: int = 32, weights: str = "copies") -> tuple[DataFrame, Whitening | None, float | None]:
    """(rows, whitening, error): every row of ``table`` with its whitened vector.

    ``rows`` is (row, x, whitened): all columns of the row in a struct, its vector, and an array of
    at most ``components`` doubles that have mean 0 and covariance 1 over the fitted vectors. ``error`` is
    the largest difference between that covariance, measured on the results, and the identity.

    Vectors are arrays of bigint or double. Rows whose vector is null, empty or holds null or non-finite entries are left
    out; vectors of different lengths are an error. Components without variance can't be whitened: theirs is NaN, and
    ``error`` doesn't count them. An empty table gives no rows and None for the rest.
    """
    x = F.col(f"`{vector}`")
    kind = table.select(x).schema[0].dataType.elementType.simpleString()
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf"))
    valid = table.where((F.size(x) > 0) & F.forall(x, finite)).select(F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row"), x.alias("x"))
    if kind != "bigint":  # 0.0 and -0.0 are one value
        valid = valid.withColumn("x", F.transform("x", lambda c: c.cast("double") + F.lit(0.0)))
    distinct = distinct_vectors(valid)
    lengths = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} entries")
    learnt = learn_whitening(distinct, weights)
    if learnt is None:
        return valid.withColumn("whitened", F.array().cast("array<double>")), None, None
    n, sums, variances, directions, total = learnt
    usable = variances[:components] > max(total, 0) * len(sums) * np.finfo(float).eps
    scale = np.where(usable, 1 / np.sqrt(np.where(usable, variances[:components], 1)), np.nan)
    projection = directions[:, :components] * scale

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors, copies in _blocks(batches):
            whitened = ((n * vectors - sums) / n) @ projection
            lists = lambda a: pa.ListArray.from_arrays(pa.array(np.arange(0, a.size + 1, a.shape[1]), pa.int32()), pa.array(a.ravel()))
            yield pa.record_batch([lists(vectors), pa.array(copies), lists(whitened)], names=["x", "copies", "whitened"])

    whitened = staged(distinct.mapInArrow(project, f"x array<{kind if kind == 'bigint' else 'double'}>, copies long, whitened array<double>"))
    fitted = whitened.withColumn("one", F.lit(1).cast("long"))
    identity = _added(fitted, "whitened", weights, lambda y, w: (y * w[:, None]).T @ y, "double").reshape(len(scale), -1) / n
    error = np.abs(identity - np.eye(len(scale)))[np.ix_(usable, usable)].max(initial=0)
    return join_counted(valid, whitened, "x", "copies").select("row", "x", "whitened"), learnt, float(error)
