"""The warehouse as named tables of the session's catalog, for SQL users and tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans.common import shape
from paylens.plans.jobs import default_output, run_concurrently
from paylens.plans.views import register_views
from paylens.schemas import TABLE_DDL, TABLES, schema_of
from paylens.sources import sinks
from paylens.warehouse import Warehouse

DICTIONARY_DDL = "table_name string, column_name string, position int, data_type string, row_count bigint, filled bigint"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_tables(spark: SparkSession, wh: Warehouse, database: str, root: str) -> dict[str, str]:
    """Create the twelve tables in ``database`` where absent and give them the rows of ``wh``.

    Rows are written to a new folder, which then takes the place of the table's old
    one. Queries that still read the old rows are not disturbed, and nothing is deleted. A table that exists with
    other columns than the declared ones is an error. Returns each table's full name.
    """
    root = root.rstrip("/")
    version = f"{root}/{sinks.new_version()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION {_literal(f'{root}/database')}")
    names = {t: f"{_quoted(database)}.{_quoted(t)}" for t in TABLES}
    for table, name in names.items():
        if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() != schema_of(table).simpleString():
            raise ValueError(f"table {name} exists with other columns than {TABLE_DDL[table]}")
    frames = wh.tables()

    def write(table: str) -> Callable[[], None]:
        return lambda: sinks.write_table(frames[table], f"{version}/{table}")

    run_concurrently(spark, [write(t) for t in TABLES])
    for table, name in names.items():
        place = _literal(f"{version}/{table}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_DDL[table]}) USING parquet LOCATION {place}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {place}")
        spark.catalog.refreshTable(name)
    return names


def data_dictionary(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """One row per table and column, as the catalog has them, with the number of rows and of filled ones."""
    parts = []
    for table, name in names.items():
        rows = spark.table(name)
        counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *(F.count(F.col(c)).alias(f"filled_{c}") for c in rows.columns))
        columns = F.array(*(
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"filled_{f.name}").alias("filled"))
            for i, f in enumerate(rows.schema, 1)
        ))
        parts.append(counts.select(F.lit(table).alias("table_name"), "row_count", F.explode(columns).alias("c")).select("table_name", "row_count", "c.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return shape(out, DICTIONARY_DDL)


def catalog_tables(spark: SparkSession, source_dir: str, database: str = "paylens", out_dir: str | None = None) -> DataFrame:
    """Load the listings into named tables, register the views over them, and return the data dictionary."""
    wh = Warehouse.from_listings(spark, source_dir, stage=True)
    names = fill_tables(spark, wh, database, out_dir or default_output(spark, "named_tables"))
    register_views(spark, Warehouse(spark, lambda table: spark.table(names[table])))
    return data_dictionary(spark, names)
