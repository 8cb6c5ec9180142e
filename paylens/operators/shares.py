"""Shares, ratios, pivots and star joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(df: DataFrame, measure: str) -> Column:
    """Scalar subquery: the sum of ``measure`` over all of ``df``."""
    return df.agg(F.sum(measure)).scalar()


def enrich(df: DataFrame, dim: DataFrame, on: str = "state") -> DataFrame:
    """Inner star join to a dimension: rows whose key is unknown drop out.

    No broadcast hint: the state dimension grows with the data, so Spark's
    adaptive execution broadcasts it only when its measured size is small.
    Callers aggregate the fact to the join key first, which keeps the join input
    to one row per key.
    """
    return df.join(dim, on=on, how="inner")


def pivot_sum(df: DataFrame, keys: Sequence[str], col: str, measure: str, columns: Mapping[str, str]) -> DataFrame:
    """One row per key with one column per named value of ``col``: the sum of
    ``measure`` over that value's rows, 0 when none. Names match exactly."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col(col) == F.lit(value), F.col(measure))), F.lit(0)).alias(name)
        for name, value in columns.items()
    ]
    return df.groupBy(*keys).agg(*aggs)
