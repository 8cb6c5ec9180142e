"""Lazy access to the twelve warehouse tables.

A :class:`Warehouse` hands out each table as a DataFrame. It is built either
straight from the raw listings (every table derived on demand, nothing
written) or from a published warehouse folder written by the load job. Query
functions accept either a ``Warehouse`` or a folder of raw listings.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from paylens.plans import load
from paylens.schemas import TABLES, conform, schema_of
from paylens.session import checkpoint_dir
from paylens.sources import documents, sinks


class Warehouse:
    """The twelve tables of one warehouse, each a lazy DataFrame."""

    def __init__(self, spark: SparkSession, table_fn: Callable[[str], DataFrame]):
        self.spark = spark
        self._table_fn = table_fn
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_listings(cls, spark: SparkSession, source_dir: str, persist: bool = False, stage: bool = False) -> Warehouse:
        """Derive every table from ``<source_dir>/<listing>.parquet`` on demand.

        Each query reads the listings as they are when it runs. With ``persist``
        the derived tables are kept (memory, spilling to disk) once first
        computed, so several queries parse the documents once, but files
        that land later are not seen until :meth:`release` frees them. Only a
        caller who also releases should ask for it. With ``stage`` the chosen
        documents of each listing are written to the shared checkpoint folder once,
        for a query that derives many tables from them.
        """
        root = source_dir.rstrip("/")
        chosen: dict[str, DataFrame] = {}

        def chosen_docs(listing: str) -> DataFrame:
            if listing not in chosen:
                docs = documents.choose_latest(spark, documents.read_listing(spark, f"{root}/{listing}.parquet"))
                if stage:
                    path = f"{checkpoint_dir(spark).rstrip('/')}/paylens/chosen/{sinks.new_version()}"
                    sinks.write_table(docs, path)
                    docs = spark.read.schema(docs.schema).parquet(path)
                chosen[listing] = docs
            return chosen[listing]

        def derive(name: str) -> DataFrame:
            if name == "dim_state":
                return load.dim_state(spark.read.parquet(f"{root}/state_registry.parquet"))
            if name == "dim_date":
                return load.dim_date(wh.table("agg_transaction"))
            return load.FACT_BUILDERS[name](chosen_docs(load.FACT_LISTING[name]))

        def build(name: str) -> DataFrame:
            df = derive(name)
            return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df

        wh = cls(spark, build)
        wh.source_dir = root
        return wh

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        """Read a published warehouse (one Parquet folder per table)."""
        root = warehouse_dir.rstrip("/")

        def read(name: str) -> DataFrame:
            # Period-partitioned facts come back with year and quarter last.
            return conform(spark.read.schema(schema_of(name)).parquet(f"{root}/{name}"), name)

        return cls(spark, read)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        if name not in self._cache:
            self._cache[name] = self._table_fn(name)
        return self._cache[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def release(self) -> None:
        """Free any persisted tables handed out so far."""
        for df in self._cache.values():
            df.unpersist()
        self._cache.clear()

    # Short names used throughout the query catalogue.
    @property
    def txn(self) -> DataFrame:
        return self.table("agg_transaction")

    @property
    def users(self) -> DataFrame:
        return self.table("agg_user")

    @property
    def devices(self) -> DataFrame:
        return self.table("agg_user_device")

    @property
    def insurance(self) -> DataFrame:
        return self.table("agg_insurance")

    @property
    def map_txn(self) -> DataFrame:
        return self.table("map_transaction")

    @property
    def map_users(self) -> DataFrame:
        return self.table("map_user")

    @property
    def map_ins(self) -> DataFrame:
        return self.table("map_insurance")

    @property
    def top_districts(self) -> DataFrame:
        return self.table("top_transaction_district")

    @property
    def top_pincodes(self) -> DataFrame:
        return self.table("top_transaction_pincode")

    @property
    def user_pincodes(self) -> DataFrame:
        return self.table("top_user_pincode")

    @property
    def states(self) -> DataFrame:
        return self.table("dim_state")

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_date")


def as_warehouse(spark: SparkSession, source: str | Warehouse, stage: bool = False) -> Warehouse:
    return source if isinstance(source, Warehouse) else Warehouse.from_listings(spark, source, stage=stage)


def query(fn: Callable[..., DataFrame], stage: bool = False) -> Callable[..., DataFrame]:
    """Turn ``fn(wh, **params)`` into ``fn(spark, source, **params)``, where
    ``source`` is a folder of raw listings or a :class:`Warehouse`."""

    @functools.wraps(fn)
    def run(spark: SparkSession, source: str | Warehouse, **params) -> DataFrame:
        return fn(as_warehouse(spark, source, stage), **params)

    run.over = fn
    return run


#: As :func:`query`, for queries that derive many tables from the same documents.
staged_query = functools.partial(query, stage=True)
