"""Building blocks shared by the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.operators.shares import enrich
from paylens.warehouse import Warehouse


def shape(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` from ``df``, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl).fields])


def amt_cnt(prefix: str = "") -> list[Column]:
    """The standard measures of transaction facts: amt and cnt."""
    return [F.sum("txn_amount").alias(f"{prefix}amt"), F.sum("txn_count").alias(f"{prefix}cnt")]


def state_totals(fact: DataFrame, *aggs: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate a fact to one row per state (and ``keys``) before any join."""
    return fact.groupBy("state", *keys).agg(*aggs)


def joined_states(wh: Warehouse, per_state: DataFrame) -> DataFrame:
    """Per-state aggregates joined to the state dimension (unknown states drop out)."""
    return enrich(per_state, wh.states)


def by_display(
    wh: Warehouse,
    fact: DataFrame,
    sums: list[str],
    keys: tuple[str, ...] = ("state_display",),
    fact_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Sum ``sums`` per state (and ``fact_keys``), join the dimension, then sum
    again per ``keys``.

    Two states with one display name merge, as grouping by the display name does.
    """
    per_state = state_totals(fact, *[F.sum(c).alias(c) for c in sums], keys=fact_keys)
    return joined_states(wh, per_state).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
