"""Payment facts laid out for lookup by category, district or pincode.

The period layout of the warehouse answers questions about a quarter. A question about one
district would have to read all periods. Here each table is sorted by its lookup value across all files, so the value's
rows lie together, and every block of rows carries a Bloom filter of its values. A reader skips the blocks whose range or filter
rules the value out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans.common import shape
from paylens.plans.jobs import default_output
from paylens.schemas import schema_of
from paylens.sources import sinks
from paylens.warehouse import Warehouse, as_warehouse

#: What each table is looked up by.
LOOKUP_BY = {"agg_transaction": "category", "map_transaction": "district", "top_transaction_pincode": "pincode"}
#: Size of a block of rows: small, since most lookups want one value.
BLOCK_BYTES = 16 << 20
#: Distinct values that a block's Bloom filter is made for.
BLOCK_VALUES = 100_000
TOTALS_DDL = "table_name string, value string, row_count bigint, txn_count bigint, txn_amount decimal(30,2)"


def store_for_lookup(fact: DataFrame, table: str, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Write ``fact`` sorted by its lookup value. A value with very many rows is spread over several files."""
    value = LOOKUP_BY[table]
    order = [value, "state", "year", "quarter"]
    writer = fact.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists")
    options = {f"parquet.bloom.filter.enabled#{value}": "true", f"parquet.bloom.filter.expected.ndv#{value}": BLOCK_VALUES, "parquet.block.size": block_bytes}
    writer.options(**options).parquet(path)


class Lookup:
    """The tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(f"{self.root}/{name}")

    def rows(self, name: str, value: str | None) -> DataFrame:
        """All rows of a table with this lookup value, compared exactly; None finds those without one."""
        column = F.col(LOOKUP_BY[name])
        return self.table(name).where(column.isNull() if value is None else column == value)

    def totals(self) -> DataFrame:
        """Rows and sums of every value of every table."""
        parts = [
            self.table(name).groupBy(F.col(value).alias("value")).agg(F.count("*").alias("row_count"), F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount")).withColumn("table_name", F.lit(name))
            for name, value in LOOKUP_BY.items()
        ]
        return shape(reduce(DataFrame.unionByName, parts), TOTALS_DDL)


def store_lookup(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None, block_bytes: int = BLOCK_BYTES) -> Lookup:
    """Write all lookup tables to a new folder under ``out_dir``."""
    wh = as_warehouse(spark, source)
    root = f"{(out_dir or default_output(spark, 'lookup')).rstrip('/')}/{sinks.new_version()}"
    for name in LOOKUP_BY:
        store_for_lookup(wh.table(name), name, f"{root}/{name}", block_bytes)
    return Lookup(spark, root)


def warehouse_lookup(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    """Store the payment facts for lookup and return what they hold of each category, district and pincode."""
    return store_lookup(spark, source, out_dir).totals()
