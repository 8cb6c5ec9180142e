"""Parameterised dashboard datasets.

Most take optional ``year`` and ``quarter`` filters: each, when given and not
0, keeps only rows equal to it, independently of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.labels import human_count, inr_compact
from paylens.functions.numeric import growth_pct, pct, ratio
from paylens.operators import periods, ranking
from paylens.operators.shares import total
from paylens.plans.common import by_display, shape
from paylens.warehouse import Warehouse, query, staged_query

AMT = "decimal(30,2)"


def _f(df: DataFrame, year: int | None, quarter: int | None) -> DataFrame:
    return periods.period_filter(df, year, quarter)


@staged_query
def kpi_summary(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Headline KPI row. Transaction and insurance figures follow the filters;
    user figures always come from the latest quarter of agg_user. Every null or
    undefined value, a zero denominator included, becomes 0."""
    t = _f(wh.txn, year, quarter)
    i = _f(wh.insurance, year, quarter)
    u = periods.latest_period(wh.users)
    out = t.agg(
        F.sum("txn_amount").cast("double").alias("total_value"),
        F.sum("txn_count").alias("total_volume"),
        ratio(F.sum("txn_amount"), F.sum("txn_count")).alias("avg_ticket"),
    ).select(
        "*",
        u.agg(F.sum("registered_users")).scalar().alias("registered_users"),
        u.agg(F.sum("app_opens")).scalar().alias("app_opens"),
        i.agg(F.sum("premium_amount")).scalar().cast("double").alias("insurance_premium"),
        i.agg(F.sum("policy_count")).scalar().alias("insurance_policies"),
    )
    out = out.select([F.coalesce(F.col(c), F.lit(0)).alias(c) for c in out.columns])
    return shape(
        out,
        "total_value double, total_volume bigint, avg_ticket double, registered_users bigint, "
        "app_opens bigint, insurance_premium double, insurance_policies bigint",
    )


def _ranking_rows(wh: Warehouse, year: int | None, quarter: int | None) -> DataFrame:
    per = by_display(wh, _f(wh.txn, year, quarter), ["txn_amount", "txn_count"], keys=("state_display", "region"))
    per = per.withColumn("market_share_pct", pct(F.col("txn_amount"), total(per, "txn_amount"), 2))
    per = per.withColumn("avg_ticket", F.round(ratio(F.col("txn_amount"), F.col("txn_count")), 2))
    return ranking.rank_desc(per, "txn_amount", "rank").withColumnRenamed("state_display", "state")


@query
def state_ranking(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """State leaderboard: region, value, volume, share of the joined total,
    competition rank and ticket."""
    return shape(
        _ranking_rows(wh, year, quarter),
        f"state string, region string, txn_amount {AMT}, txn_count bigint, market_share_pct double, rank int, avg_ticket double",
    )


@query
def state_ranking_labels(wh: Warehouse) -> DataFrame:
    """Unfiltered state leaderboard with readable value and volume labels."""
    rows = _ranking_rows(wh, None, None)
    out = rows.withColumn("value_label", inr_compact(F.col("txn_amount"))).withColumn(
        "volume_label", human_count(F.col("txn_count"))
    )
    return shape(
        out, f"state string, region string, txn_amount {AMT}, txn_count bigint, value_label string, volume_label string"
    )


@query
def region_share(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Regional value, volume and share of the joined total."""
    per = by_display(wh, _f(wh.txn, year, quarter), ["txn_amount", "txn_count"], keys=("region",))
    out = per.withColumn("pct_share", pct(F.col("txn_amount"), total(per, "txn_amount"), 2))
    return shape(out, f"region string, txn_amount {AMT}, txn_count bigint, pct_share double")


@query
def category_breakdown(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Category value, volume, share of the filtered total and ticket."""
    t = _f(wh.txn, year, quarter)
    per = t.groupBy("category").agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    out = per.withColumn("pct_value", pct(F.col("txn_amount"), total(t, "txn_amount"), 2)).withColumn(
        "avg_ticket", F.round(ratio(F.col("txn_amount"), F.col("txn_count")), 2)
    )
    return shape(out, f"category string, txn_amount {AMT}, txn_count bigint, pct_value double, avg_ticket double")


@query
def category_by_year(wh: Warehouse) -> DataFrame:
    """Category value per year in long form."""
    out = wh.txn.groupBy("year", "category").agg(F.sum("txn_amount").alias("txn_amount"))
    return shape(out, f"year int, category string, txn_amount {AMT}")


@query
def national_trend(wh: Warehouse) -> DataFrame:
    """National quarterly series with label, growth, moving average and running total."""
    order = ["year", "quarter"]
    q = wh.txn.groupBy(*order).agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    out = q.select(
        "*",
        F.format_string("Q%d %d", "quarter", "year").alias("period"),
        growth_pct(F.col("txn_amount"), periods.previous("txn_amount", order), 2).alias("qoq_pct"),
        periods.trailing_mean("txn_amount", order, 4).alias("ma_4q"),
        periods.running_total("txn_amount", order).alias("running_total"),
    )
    return shape(
        out,
        f"year int, quarter int, txn_amount {AMT}, txn_count bigint, period string, qoq_pct double, ma_4q double, running_total {AMT}",
    )


@query
def yoy_growth(wh: Warehouse) -> DataFrame:
    """Yearly value and volume with growth over the previous present year."""
    y = wh.txn.groupBy("year").agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    out = y.withColumn("yoy_pct", growth_pct(F.col("txn_amount"), periods.previous("txn_amount", ["year"]), 2))
    return shape(out, f"year int, txn_amount {AMT}, txn_count bigint, yoy_pct double")


def _top_districts(wh: Warehouse, limit: int, year: int | None, quarter: int | None) -> DataFrame:
    mt = _f(wh.map_txn, year, quarter)
    per = mt.groupBy("district").agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    return ranking.top_k(per, limit, [F.desc("txn_amount"), F.asc("district")])


@query
def top_districts(wh: Warehouse, limit: int = 15, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Top districts by value, names merged across states."""
    return shape(_top_districts(wh, limit, year, quarter), f"district string, txn_amount {AMT}, txn_count bigint")


@query
def top_districts_with_ticket(
    wh: Warehouse, limit: int = 15, year: int | None = None, quarter: int | None = None
) -> DataFrame:
    """Top districts by value with a whole-rupee average ticket."""
    out = _top_districts(wh, limit, year, quarter).withColumn(
        "avg_ticket", F.round(ratio(F.col("txn_amount"), F.col("txn_count")), 0)
    )
    return shape(out, f"district string, txn_amount {AMT}, txn_count bigint, avg_ticket double")


@query
def top_pincodes(wh: Warehouse, limit: int = 15, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Top pincodes by value in the top-pincode lists."""
    tp = _f(wh.top_pincodes, year, quarter)
    per = tp.groupBy("pincode").agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    top = ranking.top_k(per, limit, [F.desc("txn_amount"), F.asc("pincode")])
    return shape(top, f"pincode string, txn_amount {AMT}, txn_count bigint")


def _insurance_rows(wh: Warehouse, year: int | None, quarter: int | None) -> DataFrame:
    per = by_display(
        wh, _f(wh.insurance, year, quarter), ["premium_amount", "policy_count"], keys=("state_display", "region")
    )
    return per.select(
        F.col("state_display").alias("state"),
        "region",
        F.col("premium_amount").alias("premium"),
        F.col("policy_count").alias("policies"),
    )


@query
def insurance_by_state(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Premium and policies per state and region."""
    return shape(_insurance_rows(wh, year, quarter), f"state string, region string, premium {AMT}, policies bigint")


@query
def insurance_by_region(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Premium per region."""
    out = _insurance_rows(wh, year, quarter).groupBy("region").agg(F.sum("premium").alias("premium"))
    return shape(out, f"region string, premium {AMT}")


@query
def available_periods(wh: Warehouse) -> DataFrame:
    """Years and quarter numbers offered as filters, from agg_transaction."""
    years = wh.txn.where(F.col("year").isNotNull()).select(F.lit("year").alias("kind"), F.col("year").alias("value"))
    quarters = wh.txn.where(F.col("quarter").isNotNull()).select(
        F.lit("quarter").alias("kind"), F.col("quarter").alias("value")
    )
    return shape(years.unionByName(quarters).distinct(), "kind string, value int")


@staged_query
def kpi_ratios(wh: Warehouse, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Opens per user and premium per policy from the KPI row; 0 on a zero denominator."""
    k = kpi_summary.over(wh, year=year, quarter=quarter)
    out = k.select(
        F.coalesce(ratio(F.col("app_opens"), F.col("registered_users")), F.lit(0.0)).alias("opens_per_user"),
        F.coalesce(ratio(F.col("insurance_premium"), F.col("insurance_policies")), F.lit(0.0)).alias(
            "premium_per_policy"
        ),
    )
    return shape(out, "opens_per_user double, premium_per_policy double")


# Measures a leaderboard can rank by.
LEADERBOARD_METRICS = ("value", "volume", "premium")


@query
def state_leaderboard(
    wh: Warehouse, metric: str = "value", n: int = 10, year: int | None = None, quarter: int | None = None
) -> DataFrame:
    """Top n states by value, volume or premium, with their position."""
    if metric not in LEADERBOARD_METRICS:
        raise ValueError(f"metric must be one of {LEADERBOARD_METRICS}, got {metric!r}")
    if metric == "premium":
        rows = _insurance_rows(wh, year, quarter).select("state", F.col("premium").alias("metric_value"))
    else:
        col = "txn_amount" if metric == "value" else "txn_count"
        rows = _ranking_rows(wh, year, quarter).select("state", F.col(col).alias("metric_value"))
    top = ranking.top_k(rows, n, [F.desc("metric_value"), F.asc("state")])
    # At most n rows remain, so numbering them in one window is cheap.
    out = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("metric_value"), F.asc("state"))))
    return shape(out, f"state string, metric_value {AMT}, position int")
