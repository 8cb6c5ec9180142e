"""Oversight of the deliveries: what cleaning rejected, whether the layers of the
warehouse agree, and which quarters are complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import load
from paylens.plans.audit import parsed_listings
from paylens.plans.common import shape
from paylens.plans.jobs import default_output
from paylens.schemas import FACTS
from paylens.sources import documents, sinks
from paylens.warehouse import Warehouse, staged_query


def rejected_measures(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine of the load to a new folder under ``out_dir`` and return it:
    every measure that made the load drop a row, with the reason and the value as delivered."""
    path = f"{(out_dir or default_output(spark, 'rejected_measures')).rstrip('/')}/{sinks.new_version()}"
    parts = []
    for listing in documents.SECTIONS_BY_LISTING:
        docs = documents.choose_latest(spark, documents.read_listing(spark, f"{source_dir.rstrip('/')}/{listing}.parquet"))
        sinks.write_table(docs, f"{path}/_chosen/{listing}")
        docs = spark.read.schema(docs.schema).parquet(f"{path}/_chosen/{listing}")
        parts += [load.rejected(docs, table) for table in FACTS if load.FACT_LISTING[table] == listing]
    out = shape(
        reduce(DataFrame.unionByName, parts),
        "table_name string, state string, year int, quarter int, item string, measure string, reason string, raw_value string",
    )
    sinks.write_table(out, f"{path}/rejected")
    return spark.read.schema(out.schema).parquet(f"{path}/rejected")


# Each state table with the district table that mirrors it, and their common measures.
MIRRORED = {
    ("agg_transaction", "map_transaction"): ("txn_count", "txn_amount"),
    ("agg_user", "map_user"): ("registered_users", "app_opens"),
    ("agg_insurance", "map_insurance"): ("policy_count", "premium_amount"),
}


@staged_query
def reconcile_districts(wh: Warehouse) -> DataFrame:
    """State totals against the sums of their districts, per measure and period.

    Both layers are summed and stacked, then brought together by one more sum, so a key
    that only one of them has stays, with null on the other side.
    """
    keys = ["state", "year", "quarter"]
    parts = []
    for pair, measures in MIRRORED.items():
        for table, side in zip(pair, ("state_total", "district_total"), strict=True):
            sums = wh.table(table).groupBy(*keys).agg(*(F.sum(m).cast("decimal(30,2)").alias(m) for m in measures))
            parts.append(sums.unpivot(keys, list(measures), "measure", "value").withColumn("side", F.lit(side)))
    total = lambda side: F.sum(F.when(F.col("side") == side, F.col("value"))).alias(side)
    out = reduce(DataFrame.unionByName, parts).groupBy("measure", *keys).agg(total("state_total"), total("district_total"))
    gap = (F.col("district_total") - F.col("state_total")).cast("double")
    out = out.withColumn("gap_pct", F.try_divide(100 * gap, F.col("state_total").cast("double")))
    return shape(
        out,
        "measure string, state string, year int, quarter int, state_total decimal(30,2), district_total decimal(30,2), gap_pct double",
    )


def period_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """States delivered and missing per section and quarter, and when the last one arrived.

    Only usable files of registered states count. A state has arrived with its first such
    file, so deliveries that repeat it change nothing.
    """
    registry = spark.read.parquet(f"{source_dir.rstrip('/')}/state_registry.parquet").select("state")
    usable = parsed_listings(spark, source_dir).where((F.col("status") == "ok") & F.col("quarter").between(1, 4))
    arrived = usable.groupBy("section", "year", "quarter", "state").agg(F.min("modification_time").alias("at")).join(registry, "state", "left_semi")
    out = arrived.groupBy("section", "year", "quarter").agg(F.count("*").alias("delivered"), F.min("at").alias("first_arrival"), F.max("at").alias("last"))
    out = out.withColumn("expected", registry.agg(F.count("*")).scalar()).withColumn("missing", F.col("expected") - F.col("delivered"))
    out = out.withColumn("complete_at", F.when(F.col("missing") == 0, F.col("last")))
    return shape(
        out,
        "section string, year int, quarter int, expected bigint, delivered bigint, missing bigint, first_arrival timestamp, complete_at timestamp",
    )
