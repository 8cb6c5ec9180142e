"""Ad-hoc SQL over the warehouse with named parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.plans.views import register_procedures, register_views
from paylens.warehouse import Warehouse, as_warehouse


def sql_query(spark: SparkSession, source: str | Warehouse, sql: str, **params) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) after registering the
    twelve tables, the views and the procedures in the session."""
    wh = as_warehouse(spark, source)
    register_views(spark, wh)
    register_procedures(spark, wh)
    return spark.sql(sql, args=params or None)
