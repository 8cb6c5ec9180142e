"""Load one warehouse table from the raw listings, write it, and return it.

Each ``load_<table>`` derives its table from the listings, writes it as
Parquet to a new run folder ``<out_dir>/<table>/<run>`` (by default under the
session's shared checkpoint folder) and returns the table as read back from
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.plans.jobs import default_output
from paylens.schemas import schema_of
from paylens.sources import sinks
from paylens.warehouse import Warehouse


def load_table(spark: SparkSession, source_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    root = (out_dir or default_output(spark, "tables")).rstrip("/")
    path = f"{root}/{table}/{sinks.new_version()}"
    sinks.write_table(Warehouse.from_listings(spark, source_dir).table(table), path)
    return spark.read.schema(schema_of(table)).parquet(path)


def load_dim_state(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """State dimension: the registry's rows as they are."""
    return load_table(spark, source_dir, "dim_state", out_dir)


def load_dim_date(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Date dimension: distinct years x distinct quarters of agg_transaction."""
    return load_table(spark, source_dir, "dim_date", out_dir)


def load_agg_transaction(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per state, period and payment category."""
    return load_table(spark, source_dir, "agg_transaction", out_dir)


def load_agg_user(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registered users and app opens per state and period."""
    return load_table(spark, source_dir, "agg_user", out_dir)


def load_agg_user_device(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users per device brand, state and period."""
    return load_table(spark, source_dir, "agg_user_device", out_dir)


def load_agg_insurance(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Policies and premium per state and period."""
    return load_table(spark, source_dir, "agg_insurance", out_dir)


def load_map_transaction(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions per district."""
    return load_table(spark, source_dir, "map_transaction", out_dir)


def load_map_user(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registered users and app opens per district."""
    return load_table(spark, source_dir, "map_user", out_dir)


def load_map_insurance(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Policies and premium per district."""
    return load_table(spark, source_dir, "map_insurance", out_dir)


def load_top_transaction_district(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-district lists of the transaction files."""
    return load_table(spark, source_dir, "top_transaction_district", out_dir)


def load_top_transaction_pincode(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-pincode lists of the transaction files."""
    return load_table(spark, source_dir, "top_transaction_pincode", out_dir)


def load_top_user_pincode(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-pincode lists of the user files."""
    return load_table(spark, source_dir, "top_user_pincode", out_dir)


# The state dimension stated as SQL over the registry table.
DIM_STATE_SQL = "SELECT state, state_display, region, zone FROM state_registry"
