"""A warehouse that new files change period by period.

The unit of storage is one period of one table. Every version of the warehouse is a list of such parts and the folders
that hold them, so a version shares all parts that stayed the same with the one before. The newest usable
delivery of every file is stored as well, in the same way. To apply new files, only these are parsed; the periods that
they touch are built again from the stored deliveries, and a part is written only if its rows differ.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import load
from paylens.plans.jobs import STATE_BUCKETS, default_output, run_concurrently
from paylens.plans.quality import counts_for_rules, gate, verdict
from paylens.schemas import DIMENSIONS, FACTS, TABLE_DDL, TABLES, conform, schema_of
from paylens.sources import documents, sinks
from paylens.warehouse import Warehouse

#: Stored deliveries. Their parts are named by section.
DOCUMENTS = "documents"
DOCUMENTS_DDL = "section string, state string, year int, quarter int, path string, modification_time timestamp, payload variant"
PART_DDL = "table_name string, year int, quarter int, version string, digest string, counts map<string,bigint>"
CHANGES_DDL = "table_name string, year int, quarter int, change string, rows_before bigint, rows_after bigint"


class Part(NamedTuple):
    """One period of a table: the version whose folder holds it, a digest of its rows, and its counts (``n``: rows)."""

    table_name: str
    year: int
    quarter: int
    version: str
    digest: str
    counts: dict[str, int]


#: The parts of a version by table and period. Their number is bounded by the calendar.
Parts = dict[tuple[str, int, int], Part]


def read_parts(spark: SparkSession, root: str, version: str | None) -> Parts:
    if version is None:
        return {}
    rows = spark.read.schema(PART_DDL).parquet(f"{root}/versions/{version}/parts").collect()
    return {(r.table_name, r.year, r.quarter): Part(*r) for r in rows}


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _stored(spark: SparkSession, root: str, folder: str, ddl: str, parts: Iterable[Part]) -> DataFrame:
    """The rows of some parts; only their folders are read."""
    parts = list(parts)
    if not parts:
        return spark.createDataFrame([], ddl)
    at = lambda p: (F.col("version") == p.version) & (F.col("year") == p.year) & (F.col("quarter") == p.quarter)
    named = lambda p: at(p) & (F.col("section") == p.table_name) if folder == DOCUMENTS else at(p)
    return spark.read.schema(f"{ddl}, version string").parquet(f"{root}/data/{folder}").where(_any(map(named, parts))).drop("version")


def open_version(spark: SparkSession, root: str, version: str | None = None) -> Warehouse:
    """A published version of the warehouse under ``root``, the newest if none is named."""
    version = version or sinks.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    parts = read_parts(spark, root, version)

    def read(table: str) -> DataFrame:
        if table in DIMENSIONS:
            return spark.read.schema(schema_of(table)).parquet(f"{root}/versions/{version}/{table}")
        return conform(_stored(spark, root, table, TABLE_DDL[table], [p for p in parts.values() if p.table_name == table]), table)

    return Warehouse(spark, read)


def _newer_deliveries(spark: SparkSession, root: str, listing: DataFrame, held: DataFrame, version: str) -> DataFrame:
    """Deliveries in ``listing`` that replace a held one or have no predecessor, each parsed once."""
    incoming = documents.choose_latest(spark, listing)
    sinks.write_table(incoming, f"{root}/incoming/{version}")
    incoming = spark.read.schema(incoming.schema).parquet(f"{root}/incoming/{version}")
    stamps = held.select(*documents.FILE_KEY, F.struct("modification_time", "path").alias("stamp"))
    newer = F.col("stamp").isNull() | (F.struct("modification_time", "path") > F.col("stamp"))
    return incoming.join(stamps, documents.FILE_KEY, "left").where(newer).drop("stamp")


def _built(spark: SparkSession, docs: DataFrame, tables: Iterable[str], version: str) -> Parts:
    """The parts that ``docs`` give: one pass per table, which counts what the quality rules need and adds up row hashes."""
    found = []
    for table in tables:
        columns = schema_of(table).names
        hashes = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
        counts = counts_for_rules(table)
        listed = F.create_map(*(x for name, count in counts.items() for x in (F.lit(name), count.cast("bigint"))))
        found.append(load.build_fact(docs, table).groupBy("year", "quarter").agg(listed.alias("counts"), F.concat_ws("/", *hashes).alias("digest")).select(F.lit(table).alias("table_name"), "year", "quarter", F.lit(version).alias("version"), "digest", "counts"))
    return {(r.table_name, r.year, r.quarter): Part(*r) for r in reduce(DataFrame.unionByName, found).collect()}


def apply_files(spark: SparkSession, listing: DataFrame, registry: DataFrame, root: str, require_pass: bool = False) -> tuple[Parts, Parts]:
    """Publish a version that knows the files in ``listing`` as well; returns the parts before and after.

    Copies, unusable files and deliveries older than the stored ones change nothing. The quality gate judges the new
    version before it is published; with ``require_pass`` a failed one leaves the old version current, and the same
    files can be applied again.
    """
    version = sinks.new_version()
    before = read_parts(spark, root, sinks.current_version(spark, root))
    stored = [p for p in before.values() if p.table_name in documents.ALL_SECTIONS]
    held = _stored(spark, root, DOCUMENTS, DOCUMENTS_DDL, stored)
    newer = _newer_deliveries(spark, root, listing, held, version)
    touched = {tuple(r) for r in newer.select("section", "year", "quarter").distinct().collect()}
    after = dict(before)
    if touched:
        kept = _stored(spark, root, DOCUMENTS, DOCUMENTS_DDL, [p for p in stored if p[:3] in touched]).join(newer, documents.FILE_KEY, "left_anti")
        bucket = F.pmod(F.hash("state"), F.lit(STATE_BUCKETS))
        written = f"{root}/data/{DOCUMENTS}/version={version}"
        whole = kept.unionByName(newer.select(kept.columns)).repartition("section", "year", "quarter", bucket)
        whole.write.mode("errorifexists").partitionBy("section", "year", "quarter").parquet(written)
        docs = spark.read.schema(DOCUMENTS_DDL).parquet(written)
        sections = {section for section, _, _ in touched}
        built = _built(spark, docs, [t for t in FACTS if load.FACT_SECTION[t] in sections], version)
        after |= {key: Part(*key, version, "", {}) for key in touched}
        for table in FACTS:
            for key in [(table, y, q) for section, y, q in touched if section == load.FACT_SECTION[table]]:
                if key not in built:
                    after.pop(key, None)
                elif key not in before or before[key].digest != built[key].digest:
                    after[key] = built[key]

        def write(table: str, parts: list[Part]) -> None:
            periods = _any((F.col("year") == p.year) & (F.col("quarter") == p.quarter) for p in parts)
            sinks.write_period_ordered(load.build_fact(docs.where(periods), table), f"{root}/data/{table}/version={version}")

        new = {t: [p for p in after.values() if p.table_name == t and p.version == version] for t in FACTS}
        run_concurrently(spark, [lambda t=t, parts=parts: write(t, parts) for t, parts in new.items() if parts])

    folder = f"{root}/versions/{version}"
    sinks.write_table(spark.createDataFrame(list(after.values()), PART_DDL), f"{folder}/parts", partitions=1)
    periods = spark.createDataFrame([(p.year, p.quarter) for p in after.values() if p.table_name == "agg_transaction"], "year int, quarter int")
    sinks.write_table(load.dim_state(registry), f"{folder}/dim_state")
    sinks.write_table(load.dim_date(periods), f"{folder}/dim_date", partitions=1)
    wh = open_version(spark, root, version)
    counts = {t: {name: sum(p.counts[name] for p in after.values() if p.table_name == t) for name in counts_for_rules(t)} for t in FACTS}
    counts |= {t: wh.table(t).agg(*(c.alias(name) for name, c in counts_for_rules(t).items())).first().asDict() for t in TABLES if t in DIMENSIONS}
    sinks.write_table(gate(wh, counts), f"{folder}/_quality", partitions=1)
    passed = bool(verdict(spark.read.parquet(f"{folder}/_quality")).first()["all_passed"])
    if not passed and require_pass:
        return before, before
    sinks.publish(spark, root, version, passed)
    return before, after


def changes(spark: SparkSession, before: Parts, after: Parts) -> DataFrame:
    """What happened to each period of each fact table between two versions."""
    rows = []
    for key in sorted(before.keys() | after.keys()):
        if key[0] in FACTS:
            old, new = before.get(key), after.get(key)
            change = "added" if old is None else "removed" if new is None else "unchanged" if old.digest == new.digest else "changed"
            rows.append((*key, change, old.counts["n"] if old else 0, new.counts["n"] if new else 0))
    return spark.createDataFrame(rows, CHANGES_DDL)


def refresh_warehouse(spark: SparkSession, source_dir: str, cutoff: str = "2023-07-01T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Load the files that landed before ``cutoff``, refresh the warehouse with all others, and list what happened.

    The warehouse goes to a new run folder under ``out_dir``. Files without a landing time count as later ones.
    """
    root = f"{(out_dir or default_output(spark, 'refreshed')).rstrip('/')}/{sinks.new_version()}"
    listing = documents.read_listings(spark, source_dir, tuple(documents.SECTIONS_BY_LISTING))
    registry = spark.read.parquet(f"{source_dir.rstrip('/')}/state_registry.parquet")
    early = F.coalesce(F.col("modification_time") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    apply_files(spark, listing.where(early), registry, root)
    return changes(spark, *apply_files(spark, listing.where(~early), registry, root))
