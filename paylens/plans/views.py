"""Reusable warehouse views and the two parameterised procedures.

``register_views`` publishes the views as temporary views of the session so
SQL users can query them by name; each view is also a plain function.
``register_procedures`` does the same for the procedures, as table functions with arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.numeric import growth_pct, ratio
from paylens.operators import periods, ranking
from paylens.plans.common import by_display, joined_states, shape, state_totals
from paylens.warehouse import Warehouse, as_warehouse, query

AMT = "decimal(30,2)"


@query
def vw_state_txn_summary(wh: Warehouse) -> DataFrame:
    """Value and volume per state and period with display name and region."""
    per = state_totals(
        wh.txn, F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"), keys=("year", "quarter")
    )
    return shape(
        joined_states(wh, per),
        f"state string, state_display string, region string, year int, quarter int, txn_count bigint, txn_amount {AMT}",
    )


@query
def vw_national_quarter(wh: Warehouse) -> DataFrame:
    """National value and volume per period."""
    out = wh.txn.groupBy("year", "quarter").agg(F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"))
    return shape(out, f"year int, quarter int, txn_count bigint, txn_amount {AMT}")


@query
def vw_category_share(wh: Warehouse) -> DataFrame:
    """Value and volume per category (the view carries no share column)."""
    out = wh.txn.groupBy("category").agg(F.sum("txn_count").alias("txn_count"), F.sum("txn_amount").alias("txn_amount"))
    return shape(out, f"category string, txn_count bigint, txn_amount {AMT}")


@query
def vw_state_avg_ticket(wh: Warehouse) -> DataFrame:
    """Average ticket per state with region."""
    per = by_display(wh, wh.txn, ["txn_amount", "txn_count"], keys=("state_display", "region"))
    out = per.withColumn("avg_ticket", ratio(F.col("txn_amount"), F.col("txn_count")))
    return shape(out, "state_display string, region string, avg_ticket double")


@query
def vw_insurance_state(wh: Warehouse) -> DataFrame:
    """Policies and premium per state with region."""
    per = by_display(wh, wh.insurance, ["policy_count", "premium_amount"], keys=("state_display", "region"))
    return shape(per, f"state_display string, region string, policy_count bigint, premium_amount {AMT}")


@query
def sp_top_states(wh: Warehouse, year: int | None = None, quarter: int | None = None, limit: int = 10) -> DataFrame:
    """Top states by value for one period and a limit.

    The procedure is defined for one period; when both ``year`` and
    ``quarter`` are omitted the latest period of agg_transaction is used, and
    one without the other is an error. A period with no rows gives an empty result.
    """
    if (year is None) != (quarter is None):
        raise ValueError("give both year and quarter, or neither")
    if year is None:
        rows = periods.latest_period(wh.txn)
    else:
        rows = wh.txn.where((F.col("year") == year) & (F.col("quarter") == quarter))
    per = by_display(wh, rows, ["txn_amount", "txn_count"])
    top = ranking.top_k(per, limit, [F.desc("txn_amount"), F.asc("state_display")])
    return shape(top, f"state_display string, txn_amount {AMT}, txn_count bigint")


@query
def sp_yoy_growth(wh: Warehouse) -> DataFrame:
    """Yearly value with the previous present year's value and growth."""
    y = wh.txn.groupBy("year").agg(F.sum("txn_amount").alias("txn_amount"))
    y = y.withColumn("prev_year", periods.previous("txn_amount", ["year"]))
    out = y.withColumn("yoy_pct", growth_pct(F.col("txn_amount"), F.col("prev_year"), 2))
    return shape(out, f"year int, txn_amount {AMT}, prev_year {AMT}, yoy_pct double")


VIEWS = {
    "vw_state_txn_summary": vw_state_txn_summary,
    "vw_national_quarter": vw_national_quarter,
    "vw_category_share": vw_category_share,
    "vw_state_avg_ticket": vw_state_avg_ticket,
    "vw_insurance_state": vw_insurance_state,
}


def register_views(spark: SparkSession, source: str | Warehouse) -> list[str]:
    """Register the warehouse tables and views as temporary views; returns their names."""
    wh = as_warehouse(spark, source)
    names = []
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, fn in VIEWS.items():
        fn.over(wh).createOrReplaceTempView(name)
        names.append(name)
    return names


#: Table functions over the temporary views named in ``register_procedures``. A caller may take the arguments from
#: another table, so the limit is a condition on the position and not a LIMIT clause.
PROCEDURES = {
    "sp_top_states": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_top_states(year INT, quarter INT, `limit` INT)
RETURNS TABLE (state_display STRING, txn_amount DECIMAL(30,2), txn_count BIGINT)
RETURN SELECT state_display, txn_amount, txn_count FROM (
  SELECT *, row_number() OVER (ORDER BY txn_amount DESC, state_display) AS position
  FROM state_period_totals t WHERE t.year = sp_top_states.year AND t.quarter = sp_top_states.quarter
) WHERE position <= sp_top_states.`limit`
""",
    "sp_yoy_growth": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_yoy_growth()
RETURNS TABLE (year INT, txn_amount DECIMAL(30,2), prev_year DECIMAL(30,2), yoy_pct DOUBLE)
RETURN SELECT * FROM year_over_year
""",
}


def register_procedures(spark: SparkSession, source: str | Warehouse) -> list[str]:
    """Let SQL users of the session call the procedures: ``SELECT * FROM sp_top_states(2023, 4, 10)``.

    All arguments are required. Returns the procedures' names.
    """
    wh = as_warehouse(spark, source)
    totals = by_display(wh, wh.txn, ["txn_amount", "txn_count"], keys=("year", "quarter", "state_display"), fact_keys=("year", "quarter"))
    totals.createOrReplaceTempView("state_period_totals")
    sp_yoy_growth.over(wh).createOrReplaceTempView("year_over_year")
    for statement in PROCEDURES.values():
        spark.sql(statement)
    return list(PROCEDURES)


#: The procedure called once for each period of the transaction facts, with positions from 1.
TOP_STATES_OF_EVERY_PERIOD = """
SELECT year, quarter, row_number() OVER (PARTITION BY year, quarter ORDER BY txn_amount DESC, state_display) AS position,
       state_display, txn_amount, txn_count
FROM (SELECT DISTINCT year, quarter FROM state_period_totals), LATERAL sp_top_states(year, quarter, 10)
"""


def sql_procedures(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """The ten leading states of every period, asked for in SQL through the stored procedure."""
    register_procedures(spark, source)
    return shape(spark.sql(TOP_STATES_OF_EVERY_PERIOD), f"year int, quarter int, position int, state_display string, txn_amount {AMT}, txn_count bigint")
