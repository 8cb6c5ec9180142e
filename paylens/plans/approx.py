"""Approximate answers for very large warehouses, each with a stated error bound.

All three are mergeable: every partition builds a partial sketch or summary, and
only those are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.heavy_hitters import heavy_hitters
from paylens.plans.common import shape
from paylens.warehouse import Warehouse, query

# HyperLogLog++ relative standard deviation; 1% keeps results well inside 5%.
DISTINCT_RSD = 0.01
# Rank error of the quantile sketch is n / accuracy.
QUANTILE_ACCURACY = 1000
# What an estimated sum may lack, as a share of the total.
HITTER_ERROR = 0.0005


@query
def approx_coverage_counts(wh: Warehouse) -> DataFrame:
    """Approximate distinct (state, district) pairs, district names, pincodes and
    states, using HyperLogLog++ sketches."""
    mt = wh.map_txn.agg(
        F.approx_count_distinct(
            F.when(F.col("state").isNotNull() & F.col("district").isNotNull(), F.struct("state", "district")), DISTINCT_RSD
        ).alias("districts"),
        F.approx_count_distinct("district", DISTINCT_RSD).alias("district_names"),
        F.approx_count_distinct("state", DISTINCT_RSD).alias("states"),
    )
    pins = wh.top_pincodes.agg(F.approx_count_distinct("pincode", DISTINCT_RSD).alias("p")).scalar()
    out = mt.select("districts", "district_names", pins.alias("pincodes"), "states")
    return shape(out, "districts bigint, district_names bigint, pincodes bigint, states bigint")


@query
def approx_district_value_quantiles(wh: Warehouse) -> DataFrame:
    """Per state: the number of districts and approximate median and 90th
    percentile of all-time district value (rank error at most n / 1000)."""
    pairs = wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").cast("double").alias("amt"))
    out = pairs.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_districts"),
        F.percentile_approx("amt", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    out = out.select("state", "n_districts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    return shape(out, "state string, n_districts bigint, p50 double, p90 double")


@query
def approx_top_pincodes(wh: Warehouse, share: float = 0.001) -> DataFrame:
    """Pincodes holding at least ``share`` of all top-list value, and none with under half of that.

    Memory is bounded by the share, not by the number of pincodes. An estimate is at most
    0.05% of all value below the exact sum.
    """
    found = heavy_hitters(wh.top_pincodes, "pincode", F.col("txn_amount"), share, HITTER_ERROR)
    return shape(found.withColumnRenamed("weight", "est_amt"), "pincode string, est_amt double")
