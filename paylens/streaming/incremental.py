"""Incremental load: keep the warehouse facts current as listing files land.

Each listing is read as a Structured Streaming file source (new files in its
landing folder are new micro-batches). Every micro-batch is applied with
``foreachBatch``:

1. The batch's newest usable delivery of every file key is compared with the one
   in force (modification_time, then path). Only newer ones go on, so a delivery that lands
   late never replaces a newer one, and copies change nothing.
2. These deliveries, and every fact table's rows from them, are written to new commit folders.
3. One row is appended to the listing's commit log, which makes the commit visible.

A file key's rows are those of the commit that holds its newest delivery. Nothing is overwritten
or deleted: a replayed batch finds its deliveries in force already, and folders that never reached the
log are ignored. Progress lives in the stream checkpoint, so a restart neither
loses nor double-counts rows. :func:`compact` merges the commits of a listing into one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import load
from paylens.plans.common import shape
from paylens.plans.jobs import default_output, run_concurrently
from paylens.schemas import FACTS, TABLE_DDL, schema_of
from paylens.sources import documents
from paylens.sources.documents import FILE_KEY, LISTING_SCHEMA, SECTIONS_BY_LISTING
from paylens.sources.sinks import new_version

STAMP_DDL = "section string, state string, year int, quarter int, modification_time timestamp, path string"
#: ``merged``: the commit's rows have gone over into a later one.
LOG_DDL = "commit_id string, merged boolean"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def live_commits(spark: SparkSession, out_dir: str, listing: str) -> list[str]:
    """The names of a listing's commits since it was last compacted."""
    path = f"{out_dir}/_log/{listing}"
    if not _exists(spark, path):
        return []
    log = spark.read.schema(LOG_DDL).parquet(path)
    live = log.groupBy("commit_id").agg(F.bool_or("merged").alias("merged")).where("NOT merged")
    return sorted(r.commit_id for r in live.collect())


def _committed(spark: SparkSession, folder: str, ddl: str, commits: list[str]) -> DataFrame:
    """The rows of these commits of a table, each with its ``commit_id``."""
    ddl = f"{ddl}, commit_id string"
    if not commits:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", folder).parquet(*(f"{folder}/commit_id={c}" for c in commits))


def _in_force(spark: SparkSession, out_dir: str, listing: str, commits: list[str]) -> DataFrame:
    """The newest delivery of every file key, and the commit that holds its rows."""
    stamps = _committed(spark, f"{out_dir}/_chosen/{listing}", STAMP_DDL, commits)
    newest = F.max(F.struct("modification_time", "path", "commit_id"))
    return stamps.groupBy(*FILE_KEY).agg(newest.alias("d")).select(*FILE_KEY, "d.*")


def _log_commit(spark: SparkSession, out_dir: str, listing: str, commit: str, merged: list[str] = ()) -> None:
    rows = [(commit, False), *((c, True) for c in merged)]
    spark.createDataFrame(rows, LOG_DDL).coalesce(1).write.mode("append").parquet(f"{out_dir}/_log/{listing}")


def _facts_of(listing: str) -> list[str]:
    return [f for f in FACTS if load.FACT_LISTING[f] == listing]


def apply_batch(spark: SparkSession, batch: DataFrame, out_dir: str, listing: str) -> None:
    """Add the deliveries of a micro-batch that are newer than those in force."""
    # The batch belongs to the stream's own session.
    documents.enable_lenient_json(batch.sparkSession)
    commit = new_version()
    old = _in_force(spark, out_dir, listing, live_commits(spark, out_dir, listing)).select(
        *FILE_KEY, F.struct("modification_time", "path").alias("held")
    )
    newer = F.col("held").isNull() | (F.struct("modification_time", "path") > F.col("held"))
    fresh = documents.choose_latest(spark, batch).join(old, FILE_KEY, "left").where(newer).drop("held")
    chosen = f"{out_dir}/_chosen/{listing}/commit_id={commit}"
    fresh.write.mode("errorifexists").parquet(chosen)
    docs = spark.read.schema(fresh.schema).parquet(chosen)

    def write_fact(fact: str) -> Callable[[], None]:
        return lambda: load.FACT_BUILDERS[fact](docs).write.mode("errorifexists").parquet(f"{out_dir}/{fact}/commit_id={commit}")

    run_concurrently(spark, [write_fact(f) for f in _facts_of(listing)])
    _log_commit(spark, out_dir, listing, commit)


def _fact_rows(spark: SparkSession, out_dir: str, fact: str, commits: list[str]) -> DataFrame:
    in_force = _in_force(spark, out_dir, load.FACT_LISTING[fact], commits).where(F.col("section") == load.FACT_SECTION[fact])
    rows = _committed(spark, f"{out_dir}/{fact}", TABLE_DDL[fact], commits)
    return shape(rows.join(in_force, ["state", "year", "quarter", "commit_id"], "left_semi"), TABLE_DDL[fact])


def read_fact(spark: SparkSession, out_dir: str, fact: str) -> DataFrame:
    """A fact table kept by the incremental load, in its declared schema."""
    return _fact_rows(spark, out_dir, fact, live_commits(spark, out_dir, load.FACT_LISTING[fact]))


def compact(spark: SparkSession, out_dir: str, listing: str) -> None:
    """Merge a listing's commits into one that holds only the rows in force.

    Readers and a running stream are not disturbed: a commit that arrives meanwhile stays beside the
    merged one. The merged folders are no longer read and may be removed once no reader uses them.
    """
    commits, commit = live_commits(spark, out_dir, listing), new_version()
    if len(commits) < 2:
        return
    tables = {f"_chosen/{listing}": shape(_in_force(spark, out_dir, listing, commits), STAMP_DDL)}
    tables |= {fact: _fact_rows(spark, out_dir, fact, commits) for fact in _facts_of(listing)}

    def write(table: str) -> Callable[[], None]:
        return lambda: tables[table].write.mode("errorifexists").parquet(f"{out_dir}/{table}/commit_id={commit}")

    run_concurrently(spark, [write(t) for t in tables])
    _log_commit(spark, out_dir, listing, commit, commits)


def start(
    spark: SparkSession,
    landing_dir: str,
    listing: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the incremental load of one listing whose files land in
    ``landing_dir`` as ``<listing>*.parquet``. Returns the streaming query."""
    reader = spark.readStream.schema(LISTING_SCHEMA).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{landing_dir.rstrip('/')}/{listing}*.parquet")
    writer = stream.writeStream.foreachBatch(
        lambda df, _: apply_batch(spark, df, out_dir, listing)
    ).option("checkpointLocation", f"{checkpoint}/{listing}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    landing_dir: str,
    listings: tuple[str, ...],
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything that has landed so far for each listing, then stop.
    The listings' streams run side by side; each writes only its own folders."""
    running = [start(spark, landing_dir, listing, out_dir, checkpoint, max_files_per_trigger) for listing in listings]
    for query in running:
        query.awaitTermination()


def _default_dirs(spark: SparkSession, landing_dir: str, out_dir: str | None) -> tuple[str, str]:
    """Tables and stream checkpoints; by default one folder per landing folder,
    so two landing folders never share a checkpoint."""
    tag = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:12]
    root = (out_dir or default_output(spark, f"incremental/{tag}")).rstrip("/")
    return f"{root}/tables", f"{root}/checkpoints"


def stream_ingest_transactions(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep agg_transaction current from the aggregated_documents files landing
    in ``landing_dir``; returns the table after catching up."""
    tables, ckpt = _default_dirs(spark, landing_dir, out_dir)
    run_until_caught_up(spark, landing_dir, ("aggregated_documents",), tables, ckpt)
    return read_fact(spark, tables, "agg_transaction")


def stream_ingest_all_sections(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep all ten fact tables current from the three listings; returns the
    row count of each fact table after catching up."""
    tables, ckpt = _default_dirs(spark, landing_dir, out_dir)
    run_until_caught_up(spark, landing_dir, tuple(SECTIONS_BY_LISTING), tables, ckpt)
    parts = [
        read_fact(spark, tables, f).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f).alias("table_name"), "row_count")
        for f in FACTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return shape(out, "table_name string, row_count bigint")
