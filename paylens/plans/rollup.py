"""The stored state summary: kept current by applying only the files that landed since.

A state's figures of one quarter come from one delivered file. So the store holds
one row per state and quarter with its figures and the stamp of the
delivery that gave them. To apply new files, only these are parsed; a stored row stays as it is unless a newer
delivery of its own key arrives. Every refresh writes a new version of the store and publishes it as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.shares import enrich
from paylens.plans import load
from paylens.plans.common import shape
from paylens.plans.jobs import default_output
from paylens.sources import documents, sinks

KEY = ["state", "year", "quarter"]
#: txn_count and txn_amount are null where the newest delivery has no valid row.
STORE_DDL = "state string, year int, quarter int, modification_time timestamp, path string, txn_count bigint, txn_amount decimal(30,2)"
SUMMARY_DDL = "state string, state_display string, region string, year int, quarter int, txn_count bigint, txn_amount decimal(30,2)"
CHANGES_DDL = (
    "state string, year int, quarter int, change string, old_count bigint, old_amount decimal(30,2), "
    "new_count bigint, new_amount decimal(30,2)"
)


def _figures(spark: SparkSession, listing: DataFrame, work: str) -> DataFrame:
    """The newest usable transaction file of each state and quarter in ``listing``, with its totals.

    The chosen files are written to ``work`` first, so each is parsed once.
    """
    section = load.FACT_SECTION["agg_transaction"]
    chosen = documents.choose_latest(spark, listing.where(F.col("path").contains(f"/{section}/"))).where(F.col("section") == section)
    sinks.write_table(chosen, work)
    docs = spark.read.schema(chosen.schema).parquet(work)
    totals = load.build_fact(docs, "agg_transaction").groupBy(*KEY).agg(F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"))
    return shape(docs.join(totals, KEY, "left"), STORE_DDL)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the store; empty before the first load."""
    version = sinks.current_version(spark, root)
    return spark.createDataFrame([], STORE_DDL) if version is None else spark.read.schema(STORE_DDL).parquet(f"{root}/versions/{version}")


def apply_files(spark: SparkSession, listing: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Bring the store under ``root`` up to date with the files in ``listing``; returns it before and after.

    Unusable files, copies, and deliveries older than the stored one change nothing.
    """
    before, version = read_store(spark, root), sinks.new_version()
    newest = F.max_by(F.struct("modification_time", "path", "txn_count", "txn_amount"), F.struct("modification_time", "path"))
    merged = before.unionByName(_figures(spark, listing, f"{root}/chosen/{version}")).groupBy(*KEY).agg(newest.alias("row")).select(*KEY, "row.*")
    sinks.write_table(shape(merged, STORE_DDL), f"{root}/versions/{version}")
    sinks.publish(spark, root, version, True)
    return before, read_store(spark, root)


def summary(store: DataFrame, states: DataFrame) -> DataFrame:
    """The stored figures with each state's names: the rows of the state summary view."""
    return shape(enrich(store.where("txn_count IS NOT NULL"), states), SUMMARY_DDL)


def changes(before: DataFrame, after: DataFrame, states: DataFrame) -> DataFrame:
    """Every figure that differs between two versions of the store, for states of the dimension."""
    old, new = (
        store.where("txn_count IS NOT NULL").select(*KEY, F.col("txn_count").alias(f"{side}_count"), F.col("txn_amount").alias(f"{side}_amount"))
        for store, side in ((before, "old"), (after, "new"))
    )
    same = F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_amount").eqNullSafe(F.col("new_amount"))
    change = F.when(F.col("old_count").isNull(), "added").when(F.col("new_count").isNull(), "removed").otherwise("changed")
    differing = old.join(new, KEY, "full").where(~same).withColumn("change", change)
    return shape(differing.join(states.select("state"), "state", "left_semi"), CHANGES_DDL)


def refresh_state_rollup(spark: SparkSession, source_dir: str, cutoff: str = "2023-07-01T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Store the summary of all files that landed before ``cutoff``, apply the others to it, and list what changed.

    The store goes to a new run folder under ``out_dir``. Files without a landing time count as later ones.
    """
    root = f"{(out_dir or default_output(spark, 'state_rollup')).rstrip('/')}/{sinks.new_version()}"
    listing = documents.read_listing(spark, f"{source_dir.rstrip('/')}/{load.FACT_LISTING['agg_transaction']}.parquet")
    states = load.dim_state(spark.read.parquet(f"{source_dir.rstrip('/')}/state_registry.parquet"))
    early = F.coalesce(F.col("modification_time") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    apply_files(spark, listing.where(early), root)
    return changes(*apply_files(spark, listing.where(~early), root), states)
