"""Mixing sources to target weights by Poisson replication.

A source that shall make up more of the mix than it does is read more than once, one
that shall make up less only in part. Its repetition rate is the target size over its own.
Each document draws its number of copies from a Poisson
distribution with that mean. The draw inverts the distribution at a hash of the
document's id, so it needs no random state and comes out alike whenever a lost task runs again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, join_counted, ranked, read_table, staged

#: Target weights are the sources' sizes to this power: 1 leaves them as they are, 0 makes all equal.
FLATTEN = 0.7
SEED = 17


def poisson_steps(rate: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ... as far as double precision tells it from 1."""
    steps, total, k = [], 0.0, 0
    while not steps or k <= rate or 1 - total > 2**-53 and k < rate + 40 * math.sqrt(rate + 1):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else 1.0
        steps.append(min(total, 1.0))
        k += 1
    return steps


def repetition_rates(docs: DataFrame, source: str = "source", weights: Mapping[str, float] | None = None, flatten: float = FLATTEN) -> DataFrame:
    """(source, size, rate): how often each source's documents are to be read, so that the whole keeps its size.

    A document's size is its text's bytes and one end mark. ``weights`` gives
    target shares, in any unit; sources that it doesn't name get none. Without it,
    the shares follow the sizes to the power ``flatten``. A null source is one of its own.
    """
    sizes = staged(docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.sum(F.coalesce(F.octet_length(TEXT), F.lit(0)) + F.lit(1)).cast("double").alias("size")))
    if weights is None:
        weight = F.pow("size", F.lit(float(flatten)))
    elif not weights or min(weights.values()) < 0:
        raise ValueError("weights must name sources and not be negative")
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        weight = F.coalesce(F.when(F.col("source").isNotNull(), given[F.coalesce("source", F.lit(""))]), F.lit(0.0))
    total, weighed = sizes.agg(F.sum("size"), F.sum(weight)).first()
    return sizes.withColumn("rate", weight / F.lit(weighed or 1.0) * F.lit(total or 0.0) / F.col("size"))


def _numbered_repeats(told: DataFrame) -> DataFrame:
    """``told`` with ``nth``: 0 for every row, but 0, 1, 2 ... for rows that share a ``key``."""
    repeats = staged(told.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"))
    if repeats.isEmpty():
        return told.withColumn("nth", F.lit(0).cast("long"))
    again = ranked(told.join(repeats, "key", "left_semi"), "key").select("row.*", "rank")
    firsts = staged(again.groupBy("key").agg(F.min("rank").alias("first"), F.count("*").alias("rows")))
    again = join_counted(again, firsts, "key", "rows").withColumn("nth", F.col("rank") - F.col("first"))
    once = told.join(repeats, "key", "left_anti").withColumn("nth", F.lit(0).cast("long"))
    return once.unionByName(again.select(once.columns))


def mix(docs: DataFrame, source: str = "source", weights: Mapping[str, float] | None = None, flatten: float = FLATTEN, seed: int = SEED) -> DataFrame:
    """(doc, copy, rate): every document as often as it drew, in a random order over all partitions.

    ``doc`` holds all columns of ``docs``, whatever their names; copies count from 1. Rows that repeat a
    doc_id and text draw each for itself, so they count as much as others; a document without a doc_id draws by its
    text. An empty table gives an empty mix.
    """

    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_steps)

    rates = repetition_rates(docs, source, weights, flatten).select("source", "rate", steps("rate").alias("steps"))
    name = F.coalesce(F.col(ID).cast("string"), F.col(TEXT))
    told = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(source).cast("string").alias("of"), F.xxhash64(F.lit(seed), name).alias("place"), F.xxhash64(ID, TEXT).alias("key"))
    told = _numbered_repeats(told).withColumn("drawn", F.shiftrightunsigned(F.xxhash64("place", "nth"), 11) * F.lit(2.0**-53))
    times = F.size(F.filter("steps", lambda step: step <= F.col("drawn")))
    copies = told.join(rates, F.col("of").eqNullSafe(F.col("source"))).select("doc", "rate", "place", "nth", F.posexplode(F.array_repeat(F.lit(0), times)).alias("copy", "_"))
    # A random partition and a random place in it: the global shuffle, without a sampling pass.
    return copies.withColumn("place", F.xxhash64("place", "nth", "copy")).repartition("place").sortWithinPartitions("place").select("doc", (F.col("copy") + 1).alias("copy"), "rate")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix with the columns of ``docs``."""
    return mix(docs, **options).select("doc.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with its sources brought to flatter shares: each document's copies, in training order."""
    mixed = mix(read_table(spark, source_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "copy", "rate", "doc.text")
