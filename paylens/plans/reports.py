"""Figures of the written report, each one DataFrame.

All of them derive from small aggregates (per year, quarter, state, category
or brand); none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.labels import count_words, inr_crore, inr_lakh_crore
from paylens.functions.numeric import growth_pct, pct, ratio
from paylens.operators import periods, ranking
from paylens.operators.shares import total
from paylens.plans.catalog import first_last_year_shares, national_quarters, national_years
from paylens.plans.common import by_display, shape
from paylens.warehouse import Warehouse, query, staged_query

AMT = "decimal(30,2)"


def _ordered_names(top: DataFrame, name: str, order: Sequence) -> DataFrame:
    """One row holding ``top``'s ``name`` values as an array in ``order``.

    ``top`` is already cut to a handful of rows, so numbering them in one
    window is cheap.
    """
    numbered = top.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    return numbered.agg(F.transform(F.sort_array(F.collect_list(F.struct("_rn", name))), lambda s: s[name]).alias("names"))


@query
def report_headline(wh: Warehouse) -> DataFrame:
    """Totals, ticket, first and last year with their values, the last year's
    growth, CAGR over (years present - 1) and the latest quarter's figures."""
    years = national_years(wh).withColumn("prev", periods.previous("amt", ["year"]))
    y = years.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("year").alias("y_first"),
        F.max("year").alias("y_last"),
        F.min_by("amt", "year").alias("val_first"),
        F.max_by("amt", "year").alias("val_last"),
        F.max_by("prev", "year").alias("val_prev"),
    )
    lq = national_quarters(wh).agg(F.max_by(F.struct("year", "quarter", "amt", "cnt"), F.struct("year", "quarter")).alias("q"))
    tot = wh.txn.agg(F.sum("txn_amount").alias("total_value"), F.sum("txn_count").alias("total_count"))
    out = tot.select(
        "total_value",
        "total_count",
        ratio(F.col("total_value"), F.col("total_count")).alias("atv"),
        y.select("y_first").scalar().alias("y_first"),
        y.select("y_last").scalar().alias("y_last"),
        y.select("val_first").scalar().alias("val_first"),
        y.select("val_last").scalar().alias("val_last"),
        y.select(F.when(F.col("n") >= 2, growth_pct(F.col("val_last"), F.col("val_prev"), 2))).scalar().alias("yoy_last"),
        y.select(
            F.when(
                F.col("n") >= 2,
                F.round(
                    F.lit(100.0)
                    * (F.pow(ratio(F.col("val_last"), F.col("val_first")), F.lit(1.0) / (F.col("n") - 1).cast("double")) - 1),
                    2,
                ),
            )
        ).scalar().alias("cagr"),
        lq.select(F.format_string("Q%d %d", "q.quarter", "q.year")).scalar().alias("lq_label"),
        lq.select("q.amt").scalar().alias("lq_value"),
        lq.select("q.cnt").scalar().alias("lq_count"),
    )
    return shape(
        out,
        f"total_value {AMT}, total_count bigint, atv double, y_first int, y_last int, val_first {AMT}, "
        f"val_last {AMT}, yoy_last double, cagr double, lq_label string, lq_value {AMT}, lq_count bigint",
    )


@query
def report_state_concentration(wh: Warehouse) -> DataFrame:
    """The leading state, the shares of the top 1, 5 and 10 states (of the
    unjoined total) and the five lowest states, lowest last."""
    per = by_display(wh, wh.txn, ["txn_amount"]).withColumnRenamed("txn_amount", "amt")
    desc = [F.desc("amt"), F.asc("state_display")]
    top10 = ranking.top_k(per, 10, desc).withColumn("_rn", F.row_number().over(Window.orderBy(*desc)))
    grand = total(wh.txn, "txn_amount")
    shares = top10.agg(
        F.max(F.when(F.col("_rn") == 1, F.col("state_display"))).alias("top_state"),
        pct(F.sum(F.when(F.col("_rn") <= 1, F.col("amt"))), grand, 2).alias("top_state_share"),
        pct(F.sum(F.when(F.col("_rn") <= 5, F.col("amt"))), grand, 2).alias("top5_share"),
        pct(F.sum(F.when(F.col("_rn") <= 10, F.col("amt"))), grand, 2).alias("top10_share"),
    )
    bottom5 = ranking.top_k(per, 5, [F.asc("amt"), F.desc("state_display")])
    bottom = _ordered_names(bottom5, "state_display", desc)
    out = shares.select("*", bottom.select("names").scalar().alias("bottom_states"))
    return shape(
        out,
        "top_state string, top_state_share double, top5_share double, top10_share double, bottom_states array<string>",
    )


@query
def report_mix(wh: Warehouse) -> DataFrame:
    """Region shares, category shares and tickets, and the top category."""
    grand = total(wh.txn, "txn_amount")
    regions = by_display(wh, wh.txn, ["txn_amount"], keys=("region",)).select(
        F.lit("region").alias("kind"),
        F.col("region").alias("name"),
        pct(F.col("txn_amount"), grand, 2).alias("share_pct"),
        F.lit(None).cast("double").alias("avg_ticket"),
        F.lit(False).alias("is_top"),
    )
    cats = wh.txn.groupBy("category").agg(F.sum("txn_amount").alias("amt"), F.sum("txn_count").alias("cnt"))
    # The marker is a column of its own, since the leading category may be the null one.
    top_cat = ranking.top_k(cats, 1, [F.desc("amt"), F.asc_nulls_last("category")]).select(
        F.col("category").alias("_top"), F.lit(True).alias("_leads")
    )
    categories = cats.join(top_cat, F.col("category").eqNullSafe(F.col("_top")), "left").select(
        F.lit("category").alias("kind"),
        F.col("category").alias("name"),
        pct(F.col("amt"), grand, 2).alias("share_pct"),
        ratio(F.col("amt"), F.col("cnt")).alias("avg_ticket"),
        F.col("_leads").isNotNull().alias("is_top"),
    )
    return shape(regions.unionByName(categories), "kind string, name string, share_pct double, avg_ticket double, is_top boolean")


# Categories the report follows from the first year to the last.
MIX_SHIFT_CATEGORIES = ("Merchant payments", "Recharge & bill payments")


@query
def report_mix_shift(wh: Warehouse, categories: Sequence[str] = MIX_SHIFT_CATEGORIES) -> DataFrame:
    """First-year and last-year value shares of the named categories."""
    named = wh.spark.createDataFrame([(c,) for c in categories], "category string")
    shares = first_last_year_shares(wh)
    out = named.join(shares, "category", "left")
    return shape(out, "category string, share_first double, share_last double")


@query
def report_district_pareto(wh: Warehouse) -> DataFrame:
    """Share of value held by the top floor(n / 5) (state, district) pairs, n,
    and the five largest district names (names merged across states)."""
    pairs = wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").alias("amt"))
    top = ranking.sum_of_largest(pairs, "amt", F.floor(F.col("n") / 5))
    by_name = wh.map_txn.groupBy("district").agg(F.sum("txn_amount").alias("amt"))
    order = [F.desc("amt"), F.asc("district")]
    names = _ordered_names(ranking.top_k(by_name, 5, order), "district", order)
    out = top.select(
        pct(F.col("top"), F.col("total"), 2).alias("pareto_dist"),
        F.col("n").alias("n_districts"),
        names.select("names").scalar().alias("top_districts"),
    )
    return shape(out, "pareto_dist double, n_districts bigint, top_districts array<string>")


@query
def report_seasonality(wh: Warehouse) -> DataFrame:
    """Fourth quarter against first quarter by the mean fact row."""
    out = wh.txn.agg(
        F.avg(F.when(F.col("quarter") == 4, F.col("txn_amount"))).alias("m4"),
        F.avg(F.when(F.col("quarter") == 1, F.col("txn_amount"))).alias("m1"),
    ).select(growth_pct(F.col("m4"), F.col("m1"), 2).alias("q4_uplift"))
    return shape(out, "q4_uplift double")


@query
def report_insurance(wh: Warehouse) -> DataFrame:
    """Insurance totals and the five leading states by premium."""
    per = by_display(wh, wh.insurance, ["premium_amount"])
    order = [F.desc("premium_amount"), F.asc("state_display")]
    names = _ordered_names(ranking.top_k(per, 5, order), "state_display", order)
    out = wh.insurance.agg(
        F.sum("premium_amount").alias("ins_value"), F.sum("policy_count").alias("ins_count")
    ).select("*", names.select("names").scalar().alias("top_ins_states"))
    return shape(out, f"ins_value {AMT}, ins_count bigint, top_ins_states array<string>")


@query
def report_users(wh: Warehouse) -> DataFrame:
    """Latest users and opens, opens per user, and the three leading brands of
    the latest device year with their shares."""
    u = periods.latest_period(wh.users)
    d = periods.latest_period(wh.devices, "year")
    brands = d.groupBy("brand").agg(F.sum("user_count").alias("users"))
    order = [F.desc("users"), F.asc("brand")]
    top3 = ranking.top_k(brands, 3, order).withColumn("pct", pct(F.col("users"), total(d, "user_count"), 1))
    top3 = top3.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    packed = top3.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rn", "brand", "pct"))), lambda s: F.struct(s["brand"].alias("brand"), s["pct"].alias("pct"))).alias("b")
    )
    out = u.agg(F.sum("registered_users").alias("users"), F.sum("app_opens").alias("opens")).select(
        "users",
        "opens",
        F.round(ratio(F.col("opens"), F.col("users")), 1).alias("opu"),
        packed.select("b").scalar().alias("top_brands"),
    )
    return shape(out, "users bigint, opens bigint, opu double, top_brands array<struct<brand:string,pct:double>>")


@query
def hierarchy_totals(wh: Warehouse) -> DataFrame:
    """Country, region and state value totals for a treemap; children sum to
    their parent."""
    per = by_display(wh, wh.txn, ["txn_amount"], keys=("region", "state_display"))
    rolled = per.rollup("region", "state_display").agg(
        F.sum("txn_amount").alias("txn_amount"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 3, "country").when(F.col("_g") == 1, "region").otherwise("state")
    out = rolled.withColumn("level", level)
    return shape(out, f"level string, region string, state_display string, txn_amount {AMT}")


# How each report figure is labelled: lakh crore, crore, counts, rupees or percent.
KPI_STYLES = {
    "total_value": "lakh_crore",
    "total_count": "count",
    "atv": "rupees",
    "cagr": "percent",
    "yoy_last": "percent",
    "lq_value": "crore",
    "top_state_share": "percent",
    "top5_share": "percent",
    "top10_share": "percent",
    "q4_uplift": "percent",
    "ins_value": "crore",
    "ins_count": "count",
    "users": "count",
    "opens": "count",
    "opu": "plain",
}


def _label(metric: F.Column, value: F.Column) -> F.Column:
    style = F.create_map(*[F.lit(x) for kv in KPI_STYLES.items() for x in kv])[metric]
    return (
        F.when(value.isNull(), F.lit("n/a"))
        .when(style == "lakh_crore", inr_lakh_crore(value))
        .when(style == "crore", inr_crore(value))
        .when(style == "count", count_words(value))
        .when(style == "rupees", F.concat(F.lit("Rs "), F.format_number(value, 2)))
        .when(style == "percent", F.concat(F.format_number(value, 2), F.lit("%")))
        .otherwise(F.format_number(value, 1))
    )


@staged_query
def report_kpi_table(wh: Warehouse) -> DataFrame:
    """The report's figures as one long table: section, metric, value (double)
    and a readable display string."""
    sections = {
        "headline": (report_headline.over(wh), ["total_value", "total_count", "atv", "cagr", "yoy_last", "lq_value"]),
        "concentration": (report_state_concentration.over(wh), ["top_state_share", "top5_share", "top10_share"]),
        "seasonality": (report_seasonality.over(wh), ["q4_uplift"]),
        "insurance": (report_insurance.over(wh), ["ins_value", "ins_count"]),
        "users": (report_users.over(wh), ["users", "opens", "opu"]),
    }
    parts = []
    for section, (df, metrics) in sections.items():
        wide = df.select(*[F.col(m).cast("double").alias(m) for m in metrics])
        long = wide.unpivot([], metrics, "metric", "value").select(F.lit(section).alias("section"), "metric", "value")
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("display", _label(F.col("metric"), F.col("value")))
    return shape(out, "section string, metric string, value double, display string")
