"""Batch jobs that write: the warehouse load, CSV snapshots and the period layout.

Output folders are arguments. When one is omitted, the job writes under the
session's shared checkpoint folder (``spark.checkpoint.dir``), which a cluster
deployment must set. Only a single-machine session without one gets a temporary folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from paylens.plans import load
from paylens.plans.common import shape
from paylens.plans.quality import gate, verdict, watched
from paylens.schemas import FACTS, TABLES, schema_of
from paylens.session import checkpoint_dir
from paylens.sources import documents, sinks
from paylens.warehouse import Warehouse

REPORT_DDL = "table_name string, row_count bigint"


def default_output(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/paylens/{name}"


# Independent writes of one load run as concurrent Spark jobs, so small tables
# do not leave the cluster idle while they wait their turn.
WRITE_CONCURRENCY = 4
# Tasks, and so files, that the rows of one period are spread over at most.
STATE_BUCKETS = 8


def run_concurrently(
    spark: SparkSession, tasks: list[Callable[[], None]], workers: int = WRITE_CONCURRENCY
) -> None:
    """Run independent Spark actions from a few driver threads; any failure is raised."""
    wrap = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(wrap(t)) for t in tasks]:
            future.result()


def stage_chosen_documents(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, str]:
    """Write the chosen delivery of every file key, per listing, as Parquet
    (payload kept as a variant). Later steps read these instead of re-parsing
    the raw listings, and the write cuts the lineage of the parse."""
    paths = {listing: f"{out_dir}/_chosen/{listing}" for listing in documents.SECTIONS_BY_LISTING}

    # Dealt out by period here, so every table built from these rows can be written
    # by period without another shuffle. Buckets of states spread a busy
    # period over several tasks; hashing needs no sampling pass over the documents.
    bucket = F.pmod(F.hash("state"), F.lit(STATE_BUCKETS))

    def stage(listing: str) -> Callable[[], None]:
        def run() -> None:
            listing_df = documents.read_listing(spark, f"{source_dir.rstrip('/')}/{listing}.parquet")
            chosen = documents.choose_latest(spark, listing_df)
            sinks.write_table(chosen.repartition("section", "year", "quarter", bucket), paths[listing])

        return run

    run_concurrently(spark, [stage(listing) for listing in paths])
    return paths


def build_tables(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, dict[str, int]]:
    """Write all twelve tables (empty ones included) under ``out_dir``.

    Facts are laid out by period (partitioned by year and quarter, rows ordered
    by state), so period filters on the published warehouse read only the
    matching folders. Returns what each write counted for the quality rules; ``n`` is its number of rows.
    """
    documents.enable_lenient_json(spark)
    chosen = stage_chosen_documents(spark, source_dir, out_dir)
    paths = {t: f"{out_dir}/{t}" for t in TABLES}
    counts: dict[str, Observation] = {}

    def counted(df: DataFrame, table: str) -> DataFrame:
        df, counts[table] = watched(df, table)
        return df

    def fact_task(fact: str) -> Callable[[], None]:
        def run() -> None:
            docs = spark.read.parquet(chosen[load.FACT_LISTING[fact]])
            sinks.write_period_ordered(counted(load.FACT_BUILDERS[fact](docs), fact), paths[fact])

        return run

    def dim_state_task() -> None:
        registry = spark.read.parquet(f"{source_dir.rstrip('/')}/state_registry.parquet")
        sinks.write_table(counted(load.dim_state(registry), "dim_state"), paths["dim_state"])

    run_concurrently(spark, [fact_task(f) for f in FACTS] + [dim_state_task])
    txn = spark.read.schema(schema_of("agg_transaction")).parquet(paths["agg_transaction"])
    sinks.write_table(counted(load.dim_date(txn), "dim_date"), paths["dim_date"])
    return {t: counts[t].get for t in TABLES}


def load_version(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, require_pass: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Whole load: raw listings to the twelve tables, gated, then published.

    The tables are written to a new version folder, the quality gate judges
    them, mostly by what the writes counted, its rows are stored beside them, and only then is the version
    published (as a whole, by one manifest row). With ``require_pass`` a failed
    gate leaves the previous version current. Re-running on the same input
    writes the same tables. Returns one row per table with its written row
    count, and the gate's verdict on this version, published or not.
    """
    root = (warehouse_dir or default_output(spark, "warehouse")).rstrip("/")
    version = sinks.new_version()
    vdir = f"{root}/versions/{version}"
    counts = build_tables(spark, source_dir, vdir)
    sinks.write_table(gate(Warehouse.open(spark, vdir), counts), f"{vdir}/_quality", partitions=1)
    judged = verdict(spark.read.parquet(f"{vdir}/_quality"))
    passed = bool(judged.first()["all_passed"])
    if passed or not require_pass:
        sinks.publish(spark, root, version, passed)
    return spark.createDataFrame([(t, c["n"]) for t, c in counts.items()], REPORT_DDL), judged


def ingest_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, require_pass: bool = False
) -> DataFrame:
    """The report of :func:`load_version`: one row per table with its written row count."""
    return load_version(spark, source_dir, warehouse_dir, require_pass)[0]


def open_published(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """The newest published warehouse version."""
    version = sinks.current_version(spark, warehouse_dir)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse_dir}")
    return Warehouse.open(spark, f"{warehouse_dir.rstrip('/')}/versions/{version}")


def last_verdict(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The gate verdict stored with the newest published version."""
    version = sinks.current_version(spark, warehouse_dir)
    return verdict(spark.read.parquet(f"{warehouse_dir.rstrip('/')}/versions/{version}/_quality"))


# The four tables shipped as headed CSV snapshots.
SNAPSHOT_TABLES = ("dim_state", "dim_date", "agg_user", "agg_insurance")


def export_csv_snapshots(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write dim_state, dim_date, agg_user and agg_insurance as headed CSV
    folders (in a new run folder under ``out_dir``); returns each snapshot's row
    count as read back with its schema."""
    root = f"{(out_dir or default_output(spark, 'csv_snapshots')).rstrip('/')}/{sinks.new_version()}"
    wh = Warehouse.from_listings(spark, source_dir)
    paths = {t: f"{root}/{t}" for t in SNAPSHOT_TABLES}

    def snapshot(t: str) -> Callable[[], None]:
        return lambda: sinks.write_csv_snapshot(wh.table(t), paths[t])

    run_concurrently(spark, [snapshot(t) for t in SNAPSHOT_TABLES])
    parts = [
        sinks.read_csv_snapshot(spark, paths[t], t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in SNAPSHOT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return shape(out, REPORT_DDL)


def warehouse_layout(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every fact table partitioned by year and quarter (rows ordered by
    state, in a new run folder under ``out_dir``), so period filters read only
    the matching folders. Returns the number of (year, quarter) partitions
    written per table."""
    root = f"{(out_dir or default_output(spark, 'layout')).rstrip('/')}/{sinks.new_version()}"
    wh = Warehouse.from_listings(spark, source_dir)

    def layout(t: str) -> Callable[[], None]:
        return lambda: sinks.write_by_period(wh.table(t), f"{root}/{t}")

    run_concurrently(spark, [layout(t) for t in FACTS])
    parts = []
    for t in FACTS:
        back = spark.read.schema(schema_of(t)).parquet(f"{root}/{t}")
        parts.append(
            back.agg(F.countDistinct("year", "quarter").alias("partitions")).select(F.lit(t).alias("table_name"), "partitions")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return shape(out, "table_name string, partitions bigint")
