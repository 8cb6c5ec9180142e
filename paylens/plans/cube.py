"""Stored totals at every level of detail, so that dashboard filters are answered without reading the facts.

A level is a set of columns to sum by. All levels of a fact are written once, each to a folder
of its own. A question names the columns it groups and filters by. It is answered from the coarsest stored level that has
them all, which is the smallest table that can tell.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import dashboard
from paylens.plans.common import shape
from paylens.plans.jobs import default_output
from paylens.schemas import schema_of
from paylens.sources import sinks
from paylens.warehouse import Warehouse, as_warehouse

MEASURES = ("txn_count", "txn_amount")
#: The facts that are summed up, and by what.
CUBES = {"agg_transaction": ("year", "quarter", "state", "category"), "map_transaction": ("year", "quarter", "district")}
CUBE_DDL = "level string, year int, quarter int, state string, category string, txn_count bigint, txn_amount decimal(30,2)"


class Cube(NamedTuple):
    """Totals of ``MEASURES`` under ``path``, one folder per stored level; levels are column names in order."""

    path: str
    fact: str
    levels: tuple[tuple[str, ...], ...]

    def number(self, level: Sequence[str]) -> int:
        """A level's folder: the bits of the columns that it sums over, the last column lowest."""
        columns = CUBES[self.fact]
        return sum(1 << i for i, c in enumerate(reversed(columns)) if c not in level)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All stored totals with the number of their ``level``."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_of(self.fact) if f.name in CUBES[self.fact])
        return spark.read.schema(f"{fields}, txn_count bigint, txn_amount decimal(30,2), level int").parquet(self.path)

    def totals(self, spark: SparkSession, columns: Iterable[str]) -> DataFrame:
        """Totals by (at least) these columns, from the coarsest level that has them."""
        wanted = set(columns)
        able = [level for level in self.levels if wanted <= set(level)]
        if not able:
            raise ValueError(f"no stored level of {self.fact} has {sorted(wanted)}")
        level = min(able, key=len)
        return self.rows(spark).where(F.col("level") == self.number(level)).select(*level, *MEASURES)


def every_level(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [level for n in range(len(columns) + 1) for level in combinations(columns, n)]


def store_cube(fact: DataFrame, name: str, path: str, levels: Sequence[Sequence[str]] | None = None) -> Cube:
    """Sum ``fact`` up to all ``levels`` (every one if not given) and write them under ``path``.

    The finest totals are formed first and the others from these. They are written in order of level, so a
    level takes few files and a large one many tasks.
    """
    columns = CUBES[name]
    cube = Cube(path, name, tuple(map(tuple, levels if levels is not None else every_level(columns))))
    sums = [F.sum(m).alias(m) for m in MEASURES]
    totals = fact.groupBy(*columns).agg(*sums).groupingSets([[F.col(c) for c in level] for level in cube.levels], *columns)
    totals = totals.agg(F.grouping_id().cast("int").alias("level"), F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").cast("decimal(30,2)").alias("txn_amount"))
    order = ["level", *columns]
    totals.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy("level").parquet(path)
    return cube


class PaymentTotals(NamedTuple):
    """The dashboard's payment questions, answered from stored totals. None or 0 stands for no filter."""

    spark: SparkSession
    cubes: dict[str, Cube]
    states: DataFrame

    def _over(self, fact: str, by: str, year: int | None, quarter: int | None) -> Warehouse:
        filters = [c for c, value in (("year", year), ("quarter", quarter)) if value]
        tables = {fact: self.cubes[fact].totals(self.spark, [by, *filters]), "dim_state": self.states}
        return Warehouse(self.spark, tables.__getitem__)

    def state_ranking(self, year: int | None = None, quarter: int | None = None) -> DataFrame:
        return dashboard.state_ranking.over(self._over("agg_transaction", "state", year, quarter), year, quarter)

    def region_share(self, year: int | None = None, quarter: int | None = None) -> DataFrame:
        return dashboard.region_share.over(self._over("agg_transaction", "state", year, quarter), year, quarter)

    def category_breakdown(self, year: int | None = None, quarter: int | None = None) -> DataFrame:
        return dashboard.category_breakdown.over(self._over("agg_transaction", "category", year, quarter), year, quarter)

    def top_districts(self, limit: int = 15, year: int | None = None, quarter: int | None = None) -> DataFrame:
        return dashboard.top_districts.over(self._over("map_transaction", "district", year, quarter), limit, year, quarter)


def store_payment_totals(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None, facts: Sequence[str] = tuple(CUBES)) -> PaymentTotals:
    """Write the totals of ``facts`` and the state dimension to a new folder under ``out_dir``."""
    wh = as_warehouse(spark, source)
    root = f"{(out_dir or default_output(spark, 'payment_totals')).rstrip('/')}/{sinks.new_version()}"
    sinks.write_table(wh.states, f"{root}/dim_state")
    cubes = {name: store_cube(wh.table(name), name, f"{root}/{name}") for name in facts}
    return PaymentTotals(spark, cubes, spark.read.schema(schema_of("dim_state")).parquet(f"{root}/dim_state"))


def payment_cube(spark: SparkSession, source: str | Warehouse, out_dir: str | None = None) -> DataFrame:
    """Store the payment totals of all sixteen levels of year, quarter, state and category, and return them.

    ``level`` names a row's columns; the grand total has none. Columns outside the level are null.
    """
    cube = store_payment_totals(spark, source, out_dir, ["agg_transaction"]).cubes["agg_transaction"]
    names = F.create_map(*(F.lit(x) for level in cube.levels for x in (cube.number(level), ",".join(level))))
    return shape(cube.rows(spark).withColumn("level", names[F.col("level")]), CUBE_DDL)
