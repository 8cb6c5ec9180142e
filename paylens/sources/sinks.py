"""Writing warehouse tables: Parquet tables, versioned publication, headed CSV
snapshots and a period-partitioned layout.

Plain Parquet has no atomic multi-table overwrite, so a load writes every
table into a fresh version folder and publishes it by appending one row to a
manifest table; readers take the newest published version. A reader therefore
sees either the old set or the new one, never a mix.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.schemas import schema_of

MANIFEST_DDL = "version string, published_at timestamp, all_passed boolean"


def new_version() -> str:
    """A sortable, unique version name for one load."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a new Parquet table at ``path``, which must not exist yet (every
    job writes into a fresh folder of its own, so nothing is ever replaced).
    An empty frame still writes a readable, empty table with its schema."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table: table_name and row_count read back from what was written."""
    parts = [
        spark.read.schema(schema_of(name)).parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(spark: SparkSession, root: str, version: str, all_passed: bool) -> None:
    """Append the manifest row that makes ``version`` the current warehouse."""
    row = spark.createDataFrame(
        [(version, datetime.now(timezone.utc), all_passed)], MANIFEST_DDL
    )
    row.coalesce(1).write.mode("append").parquet(f"{root}/_manifest")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None."""
    try:
        manifest = spark.read.schema(MANIFEST_DDL).parquet(f"{root}/_manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = manifest.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """New headed CSV folder holding exactly the rows of ``df``."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schema_of(table)).option("header", True).csv(path)


def write_period_ordered(df: DataFrame, path: str) -> None:
    """Write ``df``, already dealt out by period, partitioned by year and quarter
    with rows ordered by state; each task holds whole buckets of a few periods,
    so it writes into only a few period folders."""
    df.sortWithinPartitions("year", "quarter", "state").write.mode("errorifexists").partitionBy(
        "year", "quarter"
    ).parquet(path)


def write_by_period(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by year and quarter, rows ordered by state.

    A range repartition on (year, quarter, state) spreads one busy period over
    many tasks instead of sending each period to a single task; within a task
    the rows are sorted so each file is ordered by state. Adaptive execution
    chooses the number of tasks from the measured size.
    """
    ranged = df.repartitionByRange("year", "quarter", "state")
    ranged.sortWithinPartitions("year", "quarter", "state").write.mode("errorifexists").partitionBy(
        "year", "quarter"
    ).parquet(path)
