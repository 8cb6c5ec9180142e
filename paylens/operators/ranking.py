"""Ordering operators: top-k, top-n per group, ranks, running shares, order statistics.

Whole-table orderings (a rank over every state, a running Pareto sum, the sum
of the largest fifth, a median) would normally be a window without a
partition, which moves every row into one task. Here they go through a
*value ladder* instead:

1. Rows collapse to distinct values with their count and sum (a map-side
   combined aggregate, so one value held by a third of the rows is one row).
2. Each distinct value gets two order-preserving buckets: sign, decimal
   exponent and four (coarse) or eight (fine) leading digits. The coarse
   bucket count is bounded by the number range (at most 9,000 per decade), not
   by the data.
3. Coarse-bucket totals are accumulated in bucket order; that table is
   bounded, so it is broadcast. Fine-bucket totals are accumulated within
   their coarse bucket (at most 10,000 per window).
4. Within each fine bucket a window partitioned by that bucket finishes the
   accumulation, so values packed into a narrow band still spread over many
   tasks.

Top-k for a small constant k uses ``orderBy().limit(k)``, which Spark runs as a
per-partition top-k followed by a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column]) -> DataFrame:
    """At most ``n`` rows per group, the first in ``order``; ties broken by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def _bucket(v: Column, digits: int) -> Column:
    """Order-preserving bucket of a number: (sign, sign * exponent, sign * the
    first ``digits`` significant digits)."""
    x = v.cast("double")
    a = F.abs(x)
    e = F.floor(F.log10(a))
    lo, hi = 10 ** (digits - 1), 10**digits - 1
    m = F.least(F.greatest(F.floor(a / F.pow(F.lit(10.0), e - (digits - 1))), F.lit(lo)), F.lit(hi))
    s = F.signum(x).cast("int")
    zero = F.struct(F.lit(0).alias("s"), F.lit(0).cast("bigint").alias("e"), F.lit(0).cast("bigint").alias("m"))
    return F.when(x == 0, zero).otherwise(
        F.struct(s.alias("s"), (s * e).cast("bigint").alias("e"), (s * m).cast("bigint").alias("m"))
    )


# Coarse buckets carry the global offsets; fine buckets split a coarse bucket so
# no window ever holds more than one fine bucket's distinct values.
COARSE_DIGITS = 4
FINE_DIGITS = 8


def value_ladder(df: DataFrame, value: str, descending: bool = True) -> DataFrame:
    """One row per distinct non-null ``value`` with cumulative counts and sums.

    Columns: ``value`` (as given), ``n`` rows holding it, ``total`` = value * n,
    ``n_before`` / ``sum_before`` over values strictly earlier in the order,
    ``n_through`` / ``sum_through`` including this value. Descending order puts
    the largest value first.

    Offsets are accumulated in two bounded steps: over coarse buckets (four
    significant digits) in one small broadcast table, then over the fine
    buckets (eight digits) of each coarse bucket, in a window partitioned by
    the coarse bucket. The last window, over distinct values, is partitioned by
    the fine bucket.
    """
    vals = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")
    )
    vals = vals.withColumn("_b", _bucket(F.col(value), COARSE_DIGITS)).withColumn(
        "_c", _bucket(F.col(value), FINE_DIGITS)
    )
    b_order = F.col("_b").desc() if descending else F.col("_b").asc()
    c_order = F.col("_c").desc() if descending else F.col("_c").asc()
    v_order = F.col(value).desc() if descending else F.col(value).asc()
    per_fine = vals.groupBy("_b", "_c").agg(F.sum("n").alias("_cn"), F.sum("total").alias("_cs"))
    per_coarse = per_fine.groupBy("_b").agg(F.sum("_cn").alias("_bn"), F.sum("_cs").alias("_bs"))
    # One row per coarse bucket: at most 9,000 per decade of the value range
    # (about 150,000 rows for amounts from 0.01 to 1e15), whatever the row
    # count, so this window and the broadcast below have a size bound.
    ahead = Window.orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    coarse = per_coarse.select(
        "_b",
        F.coalesce(F.sum("_bn").over(ahead), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bs").over(ahead), F.lit(0)).alias("_os"),
    )
    # At most 10,000 fine buckets share a coarse bucket.
    within = Window.partitionBy("_b").orderBy(c_order).rowsBetween(Window.unboundedPreceding, -1)
    fine = per_fine.join(F.broadcast(coarse), "_b").select(
        "_b",
        "_c",
        (F.col("_on") + F.coalesce(F.sum("_cn").over(within), F.lit(0))).alias("_fn"),
        (F.col("_os") + F.coalesce(F.sum("_cs").over(within), F.lit(0))).alias("_fs"),
    )
    inner = Window.partitionBy("_b", "_c").orderBy(v_order).rowsBetween(Window.unboundedPreceding, -1)
    out = vals.join(fine, ["_b", "_c"]).select(
        value,
        "n",
        "total",
        (F.col("_fn") + F.coalesce(F.sum("n").over(inner), F.lit(0))).alias("n_before"),
        (F.col("_fs") + F.coalesce(F.sum("total").over(inner), F.lit(0))).alias("sum_before"),
    )
    return out.withColumn("n_through", F.col("n_before") + F.col("n")).withColumn(
        "sum_through", F.col("sum_before") + F.col("total")
    )


def rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank by ``value`` descending: 1 + rows with a strictly larger
    value; equal values share a rank and a gap follows. Null values get null."""
    ladder = value_ladder(df, value).select(value, (F.col("n_before") + 1).cast("int").alias(rank_col))
    return df.join(ladder, on=value, how="left")


def running_share(df: DataFrame, value: str, running_col: str = "running_value") -> DataFrame:
    """Running sum walking ``value`` from largest to smallest; rows with equal
    values share one running value (the sum through all of them)."""
    ladder = value_ladder(df, value).select(value, F.col("sum_through").alias(running_col))
    return df.join(ladder, on=value, how="left")


def sum_of_largest(df: DataFrame, value: str, k: Column) -> DataFrame:
    """One row: ``top`` = the sum of the ``k`` largest values (all when fewer),
    ``total`` = sum of all values, ``n`` = count of non-null values.

    ``k`` is an expression over ``n`` (e.g. ``ceil(n / 5)``). Ties at the cut
    are counted exactly: values above the cut fully, the cut value as often as
    needed.
    """
    ladder = value_ladder(df, value)
    stats = ladder.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    kval = stats.select(k.cast("bigint")).scalar()
    # The one distinct value where the cut falls, if any.
    cut = ladder.where((F.col("n_before") < kval) & (F.col("n_through") >= kval)).select(
        F.max(F.col("sum_before") + (kval - F.col("n_before")) * F.col(value))
    )
    return stats.select(
        F.when(kval <= 0, F.lit(0))
        .when(kval >= F.col("n"), F.col("total"))
        .otherwise(cut.scalar())
        .alias("top"),
        "total",
        "n",
    )


def kth_smallest(df: DataFrame, value: str, k: Column) -> Column:
    """Scalar subquery: the ``k``-th smallest non-null ``value`` (1-based).

    ``k`` is an expression over ``n``, the count of non-null values.
    """
    ladder = value_ladder(df, value, descending=False)
    kval = ladder.agg(F.sum("n").alias("n")).select(k.cast("bigint")).scalar()
    hit = ladder.where((F.col("n_before") < kval) & (F.col("n_through") >= kval))
    return hit.select(F.max(value)).scalar()


def median(df: DataFrame, value: str) -> Column:
    """Scalar subquery: exact median (the middle value, or the mean of the two
    middle values), computed without gathering the values in one place."""
    lo = kth_smallest(df, value, F.floor((F.col("n") + 1) / 2))
    hi = kth_smallest(df, value, F.floor(F.col("n") / 2) + 1)
    return (lo.cast("double") + hi.cast("double")) / 2
