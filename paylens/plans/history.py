"""Every delivered version of the facts, so that a past report can be reproduced as of its day.

The load keeps the newest delivery of each file key. Here the rows of all usable deliveries are stored, each with
the time from which it is valid. When it ends depends on deliveries still to come, so that stands
in a small table of its own, and stored rows never change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.plans import load
from paylens.plans.common import shape
from paylens.plans.jobs import default_output, run_concurrently
from paylens.schemas import FACTS, TABLE_DDL, schema_of
from paylens.sources import documents, sinks
from paylens.sources.documents import FILE_KEY, SECTIONS_BY_LISTING

VERSION = ["state", "year", "quarter", "valid_from"]
DELIVERY_DDL = "section string, state string, year int, quarter int, valid_from timestamp, valid_to timestamp"
HISTORY_DDL = (
    "table_name string, state string, year int, quarter int, valid_from timestamp, valid_to timestamp, "
    "row_count bigint, units bigint, amount decimal(30,2)"
)


def store_history(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write the rows of every usable delivery under ``out_dir``, a new folder.

    Of deliveries of one key that landed at the same time, the one with the greatest path counts.
    Copies count once. A delivery without a landing time has no place in the history and is left out.
    """
    documents.enable_lenient_json(spark)
    listing = documents.read_listings(spark, source_dir, tuple(SECTIONS_BY_LISTING))
    usable = documents.parse(documents.locate(listing)).where("status = 'ok' AND modification_time IS NOT NULL").withColumnRenamed("modification_time", "valid_from")
    one = usable.groupBy(*FILE_KEY, "valid_from").agg(F.max_by("payload", "path").alias("payload"))
    sinks.write_table(one, f"{out_dir}/_documents")
    docs = spark.read.schema(one.schema).parquet(f"{out_dir}/_documents")
    until = F.lead("valid_from").over(Window.partitionBy(*FILE_KEY).orderBy("valid_from"))
    writes = [lambda: sinks.write_table(docs.select(*FILE_KEY, "valid_from", until.alias("valid_to")), f"{out_dir}/_deliveries")]
    writes += [lambda fact=fact: sinks.write_table(load.build_fact(docs, fact, "valid_from"), f"{out_dir}/{fact}") for fact in FACTS]
    run_concurrently(spark, writes)


def _stored(spark: SparkSession, path: str, fact: str) -> DataFrame:
    return spark.read.schema(f"{TABLE_DDL[fact]}, valid_from timestamp").parquet(f"{path}/{fact}")


def _deliveries(spark: SparkSession, path: str, fact: str) -> DataFrame:
    stored = spark.read.schema(DELIVERY_DDL).parquet(f"{path}/_deliveries")
    return stored.where(F.col("section") == load.FACT_SECTION[fact]).drop("section")


def as_of(spark: SparkSession, path: str, fact: str, when: datetime) -> DataFrame:
    """The fact table that a load would have given from the files landed up to ``when``."""
    valid = (F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when)))
    return shape(_stored(spark, path, fact).join(_deliveries(spark, path, fact).where(valid), VERSION, "left_semi"), TABLE_DDL[fact])


def versions(spark: SparkSession, path: str) -> DataFrame:
    """One row per fact table and delivery: when it was valid, and the rows, units and money that it gave."""
    parts = []
    for fact in FACTS:
        types = {f.name: f.dataType.typeName() for f in schema_of(fact)}
        units = next(c for c, t in types.items() if t == "long")
        money = [c for c in types if c in ("txn_amount", "premium_amount")]
        sums = _stored(spark, path, fact).groupBy(*VERSION).agg(
            F.count("*").alias("row_count"), F.sum(units).alias("units"), (F.sum(money[0]) if money else F.lit(None)).cast("decimal(30,2)").alias("amount")
        )
        none = F.lit(0 if money else None).cast("decimal(30,2)")
        parts.append(_deliveries(spark, path, fact).join(sums, VERSION, "left").select(
            F.lit(fact).alias("table_name"), *VERSION, "valid_to",
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "units")), F.coalesce("amount", none).alias("amount"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return shape(out, HISTORY_DDL)


def warehouse_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version of the delivered figures, and report them."""
    path = f"{(out_dir or default_output(spark, 'history')).rstrip('/')}/{sinks.new_version()}"
    store_history(spark, source_dir, path)
    return versions(spark, path)
