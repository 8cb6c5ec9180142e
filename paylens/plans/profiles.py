"""What the warehouse knows of each district and each state, in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import district_entry
from paylens.operators import ranking
from paylens.operators.periods import latest_period
from paylens.plans.common import amt_cnt, shape
from paylens.plans.jobs import default_output
from paylens.sources import sinks
from paylens.warehouse import Warehouse, as_warehouse, staged_query

#: The tables that name districts, and the columns that say whether one does.
DISTRICT_TABLES = {"map_transaction": "in_transactions", "map_user": "in_users", "map_insurance": "in_insurance", "top_transaction_district": "in_top_lists"}
DIM_DISTRICT_DDL = "state string, district string, state_display string, spellings bigint, " + ", ".join(f"{c} boolean" for c in DISTRICT_TABLES.values())
CARD_DDL = (
    "state string, state_display string, region string, txn_amount decimal(30,2), txn_count bigint, value_rank int, yoy_pct double, "
    "top_category string, top_district string, top_pincode string, registered_users bigint, txn_per_user double, premium_amount decimal(30,2)"
)


def districts(wh: Warehouse) -> DataFrame:
    """One row per district of each state: the spellings that it unites and the tables that know it."""
    named = [
        wh.table(table).select("state", F.col("district").alias("spelling"), *((F.lit(table == t)).alias(c) for t, c in DISTRICT_TABLES.items()))
        for table in DISTRICT_TABLES
    ]
    flags = [F.bool_or(c).alias(c) for c in DISTRICT_TABLES.values()]
    spelt = reduce(DataFrame.unionByName, named).groupBy("state", "spelling").agg(*flags)
    found = spelt.groupBy("state", district_entry(F.col("spelling")).alias("district")).agg(F.count("*").alias("spellings"), *flags)
    return shape(found.join(wh.states.select("state", "state_display"), "state", "left"), DIM_DISTRICT_DDL)


def dim_district(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    """Write the district dimension as a new table, and return it."""
    path = f"{(out_dir or default_output(spark, 'dim_district')).rstrip('/')}/{sinks.new_version()}"
    sinks.write_table(districts(as_warehouse(spark, source, stage=True)), path)
    return spark.read.schema(DIM_DISTRICT_DDL).parquet(path)


def _largest(fact: DataFrame, name: Column, alias: str) -> DataFrame:
    """Per state, the name with the largest value; ties go to the smallest text."""
    sums = fact.select("state", name.alias("name"), "txn_amount").where("name IS NOT NULL").groupBy("state", "name").agg(F.sum("txn_amount").alias("amt"))
    return sums.groupBy("state").agg(F.min(F.struct((-F.col("amt")).alias("below"), "name"))["name"].alias(alias))


@staged_query
def state_report_cards(wh: Warehouse) -> DataFrame:
    """Value, rank, growth, leading names, users and insurance of every registered state with transactions."""
    last = wh.txn.agg(F.max("year")).scalar()
    in_year = lambda year: F.sum(F.when(F.col("year") == year, F.col("txn_amount")))
    totals = wh.txn.withColumn("last", last).groupBy("state").agg(*amt_cnt(), in_year(F.col("last")).alias("a1"), in_year(F.col("last") - 1).alias("a0"))
    ranked = ranking.rank_desc(totals.join(wh.states, "state"), "amt", "value_rank")
    users = latest_period(wh.users.where("quarter BETWEEN 1 AND 4")).groupBy("state").agg(F.sum("registered_users").alias("registered_users"))
    parts = [
        _largest(wh.txn, F.col("category"), "top_category"),
        _largest(wh.map_txn, district_entry(F.col("district")), "top_district"),
        _largest(wh.top_pincodes, F.col("pincode"), "top_pincode"),
        users,
        wh.insurance.groupBy("state").agg(F.sum("premium_amount").alias("premium")),
    ]
    growth = 100 * (F.col("a1") - F.col("a0")).cast("double") / F.when(F.col("a0") != 0, F.col("a0").cast("double"))
    cards = reduce(lambda left, right: left.join(right, "state", "left"), parts, ranked)
    return shape(cards.select(
        "*", F.col("amt").alias("txn_amount"), F.col("cnt").alias("txn_count"), growth.alias("yoy_pct"),
        (F.col("cnt") / F.when(F.col("registered_users") != 0, F.col("registered_users"))).alias("txn_per_user"),
        F.coalesce("premium", F.lit(0)).alias("premium_amount"),
    ), CARD_DDL)
