"""Distinct counts and quantiles for any span of quarters, from sketches stored once per quarter.

Distinct counts of two quarters can't be added up, and neither can their quantiles. Sketches of them can be
merged: HyperLogLog for the number of districts and pincodes, KLL for the distribution of district values. Each quarter
is read once; a question about any span merges the small stored sketches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans.common import shape
from paylens.plans.jobs import default_output
from paylens.sources import sinks
from paylens.warehouse import Warehouse, as_warehouse

#: Registers of a distinct count, as a power of two: a standard error of 0.8 percent.
HLL_BITS = 14
#: Size of a quantile sketch: its ranks are within 0.4 percent.
KLL_SIZE = 1000
SKETCH_DDL = "district_rows bigint, districts binary, amounts binary, pincodes binary, year int, quarter int"
SPAN_DDL = "first_year int, first_quarter int, last_year int, last_quarter int, district_rows bigint, districts bigint, pincodes bigint, top_fifth_from double"


def quarter_sketches(wh: Warehouse) -> DataFrame:
    """One row per quarter of the district or pincode facts."""
    districts = wh.map_txn.groupBy("year", "quarter").agg(
        F.count("*").alias("district_rows"),
        F.hll_sketch_agg(F.xxhash64("state", "district"), HLL_BITS).alias("districts"),
        F.kll_sketch_agg_double(F.col("txn_amount").cast("double"), KLL_SIZE).alias("amounts"),
    )
    pincodes = wh.top_pincodes.groupBy("year", "quarter").agg(F.hll_sketch_agg("pincode", HLL_BITS).alias("pincodes"))
    return shape(districts.join(pincodes, ["year", "quarter"], "full"), SKETCH_DDL)


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches; none before the first quarter."""
    try:
        return spark.read.schema(SKETCH_DDL).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SKETCH_DDL)


def add_quarters(spark: SparkSession, source: str | Warehouse, path: str) -> DataFrame:
    """Store the sketches of quarters that ``path`` lacks, each in a folder of its own; stored ones stay as they are."""
    wh = as_warehouse(spark, source)
    known = {tuple(r) for r in read_sketches(spark, path).select("year", "quarter").collect()}  # bounded by the calendar
    new = ~F.coalesce(F.struct("year", "quarter").isin(*(F.struct(F.lit(y), F.lit(q)) for y, q in known)), F.lit(False)) if known else F.lit(True)
    fresh = Warehouse(spark, lambda table: wh.table(table).where(new))
    quarter_sketches(fresh).write.mode("append").partitionBy("year", "quarter").parquet(path)
    return read_sketches(spark, path)


def spans(sketches: DataFrame) -> DataFrame:
    """Every span from one quarter with district facts to the same or a later one, answered from ``sketches`` alone."""
    quarter = F.struct("year", "quarter")
    ends = sketches.where("district_rows > 0").agg(F.array_sort(F.collect_list(quarter)))  # bounded by the calendar
    # A quarter is part of all spans that begin no later and end no earlier.
    within = sketches.withColumn("ends", ends.scalar()).withColumn("at", quarter)
    within = within.withColumn("first", F.explode(F.filter("ends", lambda q: q <= F.col("at")))).withColumn("last", F.explode(F.filter("ends", lambda q: q >= F.col("at"))))
    merged = within.groupBy("first", "last").agg(
        F.sum("district_rows").alias("district_rows"), F.hll_union_agg("districts").alias("d"), F.hll_union_agg("pincodes").alias("p"), F.kll_merge_agg_double("amounts").alias("a")
    )
    counted = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
    return shape(merged.select(
        F.col("first.year").alias("first_year"), F.col("first.quarter").alias("first_quarter"), F.col("last.year").alias("last_year"), F.col("last.quarter").alias("last_quarter"),
        "district_rows", counted("d").alias("districts"), counted("p").alias("pincodes"), F.kll_sketch_get_quantile_double("a", F.lit(0.8)).alias("top_fifth_from"),
    ), SPAN_DDL)


def span_summary(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    """Districts, pincodes and the value from which a district is in the top fifth, for every span of quarters."""
    path = f"{(out_dir or default_output(spark, 'quarter_sketches')).rstrip('/')}/{sinks.new_version()}"
    return spans(add_quarters(spark, source, path))
