"""Warehouse table schemas: two dimensions and ten facts.

Facts are already aggregated by the source. ``registered_users`` is a cumulative
stock (not additive over time); ``app_opens`` is a quarterly flow. Counts are
bigint, money is decimal(20,2) and device shares are decimal(8,4) fractions of 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEY = "state string, year int, quarter int"

TABLE_DDL = {
    "dim_state": "state string, state_display string, region string, zone string",
    "dim_date": "year int, quarter int, quarter_label string, period_months string, period_index int",
    "agg_transaction": f"{KEY}, category string, txn_count bigint, txn_amount decimal(20,2)",
    "agg_user": f"{KEY}, registered_users bigint, app_opens bigint",
    "agg_user_device": f"{KEY}, brand string, user_count bigint, percentage decimal(8,4)",
    "agg_insurance": f"{KEY}, policy_count bigint, premium_amount decimal(20,2)",
    "map_transaction": f"{KEY}, district string, txn_count bigint, txn_amount decimal(20,2)",
    "map_user": f"{KEY}, district string, registered_users bigint, app_opens bigint",
    "map_insurance": f"{KEY}, district string, policy_count bigint, premium_amount decimal(20,2)",
    "top_transaction_district": f"{KEY}, district string, txn_count bigint, txn_amount decimal(20,2)",
    "top_transaction_pincode": f"{KEY}, pincode string, txn_count bigint, txn_amount decimal(20,2)",
    "top_user_pincode": f"{KEY}, pincode string, registered_users bigint",
}

DIMENSIONS = ("dim_state", "dim_date")
FACTS = tuple(t for t in TABLE_DDL if t not in DIMENSIONS)
TABLES = tuple(TABLE_DDL)


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[table])


def conform(df: DataFrame, table: str, *kept: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of ``table``, in order, and keep others as they are."""
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields), *kept)
