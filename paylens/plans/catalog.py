"""The analytical query catalogue over the payments warehouse.

Each query is a function ``(spark, source, **params) -> DataFrame`` where
``source`` is a folder of raw listings or a :class:`~paylens.warehouse.Warehouse`.
Shorthand in the docstrings: T = agg_transaction, U = agg_user,
D = agg_user_device, I = agg_insurance, MT = map_transaction,
MI = map_insurance, TP = top_transaction_pincode, UP = top_user_pincode,
S = dim_state; amt and cnt are the sums of txn_amount and txn_count.

Facts are aggregated to the join key before any join, every division is a
safe division (null on a zero or null denominator), rounding is half away from
zero, and top-k lists break ties by the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.numeric import growth_pct, pct, ratio
from paylens.operators import periods, ranking
from paylens.operators.shares import pivot_sum, total
from paylens.plans.common import amt_cnt, by_display, joined_states, shape, state_totals
from paylens.warehouse import Warehouse, query

AMT = "decimal(30,2)"


def national_quarters(wh: Warehouse) -> DataFrame:
    """One row per (year, quarter) present in T with amt and cnt."""
    return wh.txn.groupBy("year", "quarter").agg(*amt_cnt())


def national_years(wh: Warehouse) -> DataFrame:
    """One row per year present in T with amt and cnt."""
    return wh.txn.groupBy("year").agg(*amt_cnt())


# ----------------------------------------------------------------- national


@query
def national_totals(wh: Warehouse) -> DataFrame:
    """All-time value and volume of T (null when T is empty)."""
    out = wh.txn.agg(F.sum("txn_amount").alias("total_value"), F.sum("txn_count").alias("total_volume"))
    return shape(out, f"total_value {AMT}, total_volume bigint")


@query
def overall_ticket(wh: Warehouse) -> DataFrame:
    """All-time average ticket: amt / cnt."""
    out = wh.txn.agg(ratio(F.sum("txn_amount"), F.sum("txn_count")).alias("avg_ticket_value"))
    return shape(out, "avg_ticket_value double")


@query
def yearly_totals(wh: Warehouse) -> DataFrame:
    """Count and value per year."""
    out = national_years(wh).select("year", F.col("cnt").alias("txn_count"), F.col("amt").alias("txn_amount"))
    return shape(out, f"year int, txn_count bigint, txn_amount {AMT}")


@query
def quarter_seasonality(wh: Warehouse) -> DataFrame:
    """Value per quarter number with years pooled; the mean is over fact rows."""
    out = wh.txn.groupBy("quarter").agg(
        F.sum("txn_amount").alias("txn_amount"), F.avg(F.col("txn_amount").cast("double")).alias("avg_state_amount")
    )
    return shape(out, f"quarter int, txn_amount {AMT}, avg_state_amount double")


@query
def dataset_coverage(wh: Warehouse) -> DataFrame:
    """Distinct states, years and quarter numbers of T."""
    out = wh.txn.agg(
        F.countDistinct("state").alias("states"),
        F.countDistinct("year").alias("years"),
        F.countDistinct("quarter").alias("quarters"),
    )
    return shape(out, "states bigint, years bigint, quarters bigint")


@query
def latest_quarter_totals(wh: Warehouse) -> DataFrame:
    """Totals of the greatest (year, quarter) of T."""
    latest = periods.latest_period(wh.txn)
    out = latest.groupBy("year", "quarter").agg(
        F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count")
    )
    return shape(out, f"year int, quarter int, txn_amount {AMT}, txn_count bigint")


@query
def txn_per_user(wh: Warehouse) -> DataFrame:
    """All-time cnt of T over the registered users of U's latest quarter."""
    users = periods.latest_period(wh.users).agg(F.sum("registered_users")).scalar()
    out = wh.txn.agg(ratio(F.sum("txn_count"), users).alias("txn_per_user"))
    return shape(out, "txn_per_user double")


# ------------------------------------------------------------------ regions


@query
def region_value_share(wh: Warehouse) -> DataFrame:
    """Value per region, as a share of the unjoined national total (orphan
    states make the shares total under 100)."""
    per_region = by_display(wh, wh.txn, ["txn_amount"], keys=("region",))
    out = per_region.withColumn("pct_share", pct(F.col("txn_amount"), total(wh.txn, "txn_amount"), 2))
    return shape(out, f"region string, txn_amount {AMT}, pct_share double")


# ------------------------------------------------------------------- states


def _state_amounts(wh: Warehouse) -> DataFrame:
    return by_display(wh, wh.txn, ["txn_amount", "txn_count"])


@query
def top_states(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n states with the highest all-time value (ties by name)."""
    top = ranking.top_k(_state_amounts(wh), n, [F.desc("txn_amount"), F.asc("state_display")])
    return shape(top, f"state_display string, txn_amount {AMT}, txn_count bigint")


@query
def bottom_states(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n states with the lowest all-time value (ties by name)."""
    low = ranking.top_k(_state_amounts(wh), n, [F.asc("txn_amount"), F.asc("state_display")])
    return shape(low, f"state_display string, txn_amount {AMT}")


@query
def state_rank(wh: Warehouse) -> DataFrame:
    """Every state ranked by all-time value; ties share a rank, then a gap."""
    ranked = ranking.rank_desc(_state_amounts(wh), "txn_amount", "value_rank")
    return shape(ranked, f"state_display string, txn_amount {AMT}, value_rank int")


@query
def state_market_share(wh: Warehouse) -> DataFrame:
    """Each state's share of the national value, taken before the join."""
    out = _state_amounts(wh).withColumn("market_share_pct", pct(F.col("txn_amount"), total(wh.txn, "txn_amount"), 2))
    return shape(out, f"state_display string, txn_amount {AMT}, market_share_pct double")


@query
def state_ticket(wh: Warehouse) -> DataFrame:
    """Average ticket per state, unrounded."""
    out = _state_amounts(wh).withColumn("avg_ticket", ratio(F.col("txn_amount"), F.col("txn_count")))
    return shape(out, "state_display string, avg_ticket double")


@query
def state_pareto(wh: Warehouse) -> DataFrame:
    """Cumulative value walking states from largest to smallest; equal amounts
    share one running value; the share is of the joined total."""
    states = _state_amounts(wh).select("state_display", F.col("txn_amount").alias("amt"))
    walked = ranking.running_share(states, "amt", "running_value")
    out = walked.withColumn("cumulative_pct", pct(F.col("running_value"), total(states, "amt"), 2))
    return shape(out, f"state_display string, amt {AMT}, running_value {AMT}, cumulative_pct double")


@query
def latest_quarter_leaders(wh: Warehouse, n: int = 5) -> DataFrame:
    """The n states with the highest value in T's newest period (taken before the join)."""
    latest = periods.latest_period(wh.txn)
    per = by_display(wh, latest, ["txn_amount"])
    top = ranking.top_k(per, n, [F.desc("txn_amount"), F.asc("state_display")])
    return shape(top, f"state_display string, txn_amount {AMT}")


@query
def states_above_average(wh: Warehouse) -> DataFrame:
    """States whose all-time value is strictly above the mean state total of T
    (the mean is taken over all states of T, before the join)."""
    per_state = state_totals(wh.txn, F.sum("txn_amount").alias("amt"))
    bar = per_state.agg(F.avg("amt")).scalar()
    out = joined_states(wh, per_state.where(F.col("amt") > bar))
    return shape(out, f"state_display string, amt {AMT}")


@query
def region_champion(wh: Warehouse) -> DataFrame:
    """The top state by all-time value in each region (ties by name)."""
    per = by_display(wh, wh.txn, ["txn_amount"], keys=("region", "state_display")).withColumnRenamed("txn_amount", "amt")
    best = ranking.top_n_per_group(per, ["region"], 1, [F.desc("amt"), F.asc("state_display")])
    return shape(best, f"region string, state_display string, amt {AMT}")


@query
def state_growth(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n states that grew most from T's first year to its last."""
    y0, y1 = periods.first_last_year(wh.txn)
    per_state = state_totals(
        wh.txn,
        F.sum(F.when(F.col("year") == y0, F.col("txn_amount"))).alias("first"),
        F.sum(F.when(F.col("year") == y1, F.col("txn_amount"))).alias("last"),
    )
    grown = joined_states(wh, per_state).withColumn("growth_pct", growth_pct(F.col("last"), F.col("first"), 1))
    top = ranking.top_k(grown, n, [F.desc_nulls_last("growth_pct"), F.asc("state_display")])
    return shape(top, "state_display string, growth_pct double")


# --------------------------------------------------------------- categories


def _category_amounts(wh: Warehouse) -> DataFrame:
    return wh.txn.groupBy("category").agg(*amt_cnt())


@query
def category_totals(wh: Warehouse) -> DataFrame:
    """Value and volume per category (exact text; null is its own group)."""
    out = _category_amounts(wh).select("category", F.col("amt").alias("txn_amount"), F.col("cnt").alias("txn_count"))
    return shape(out, f"category string, txn_amount {AMT}, txn_count bigint")


@query
def category_share(wh: Warehouse) -> DataFrame:
    """Each category's share of total value."""
    out = _category_amounts(wh).withColumn("pct_value", pct(F.col("amt"), total(wh.txn, "txn_amount"), 2))
    return shape(out, "category string, pct_value double")


@query
def category_ticket(wh: Warehouse) -> DataFrame:
    """Average ticket per category, unrounded."""
    out = _category_amounts(wh).withColumn("avg_ticket", ratio(F.col("amt"), F.col("cnt")))
    return shape(out, "category string, avg_ticket double")


def first_last_year_shares(wh: Warehouse, key: str = "category") -> DataFrame:
    """Per key, its within-year value share in T's first and last years."""
    y0, y1 = periods.first_last_year(wh.txn)
    per = wh.txn.groupBy(key).agg(
        F.sum(F.when(F.col("year") == y0, F.col("txn_amount"))).alias("a0"),
        F.sum(F.when(F.col("year") == y1, F.col("txn_amount"))).alias("a1"),
    )
    t0 = wh.txn.where(F.col("year") == y0).agg(F.sum("txn_amount")).scalar()
    t1 = wh.txn.where(F.col("year") == y1).agg(F.sum("txn_amount")).scalar()
    return per.select(key, pct(F.col("a0"), t0, 2).alias("share_first"), pct(F.col("a1"), t1, 2).alias("share_last"))


@query
def category_mix_shift(wh: Warehouse) -> DataFrame:
    """Category shares of the first year against the latest year."""
    out = first_last_year_shares(wh).select(
        "category", F.col("share_first").alias("share_first_year"), F.col("share_last").alias("share_latest_year")
    )
    return shape(out, "category string, share_first_year double, share_latest_year double")


@query
def region_top_category(wh: Warehouse) -> DataFrame:
    """The leading category by value in each region (ties by name, null last)."""
    per_state = state_totals(wh.txn, F.sum("txn_amount").alias("amt"), keys=("category",))
    per = joined_states(wh, per_state).groupBy("region", "category").agg(F.sum("amt").alias("amt"))
    best = ranking.top_n_per_group(per, ["region"], 1, [F.desc("amt"), F.asc_nulls_last("category")])
    return shape(best, f"region string, category string, amt {AMT}")


# Category names of the pivot's columns.
PIVOT_CATEGORIES = {
    "p2p": "Peer-to-peer payments",
    "merchant": "Merchant payments",
    "recharge": "Recharge & bill payments",
    "financial": "Financial Services",
    "others": "Others",
}


@query
def category_pivot(wh: Warehouse, categories: dict[str, str] | None = None) -> DataFrame:
    """Yearly value of five named categories side by side, 0 when absent.
    ``others`` is a literal category, not a remainder."""
    cols = {**PIVOT_CATEGORIES, **(categories or {})}
    out = pivot_sum(wh.txn, ["year"], "category", "txn_amount", cols)
    return shape(out, f"year int, p2p {AMT}, merchant {AMT}, recharge {AMT}, financial {AMT}, others {AMT}")


@query
def major_categories(wh: Warehouse, divisor: int = 5) -> DataFrame:
    """Categories whose value is strictly above total / divisor."""
    bar = total(wh.txn, "txn_amount") / F.lit(divisor)
    out = _category_amounts(wh).where(F.col("amt") > bar)
    return shape(out, f"category string, amt {AMT}")


@query
def category_latest_yoy(wh: Warehouse) -> DataFrame:
    """Each category's growth over the previous year it appears in, kept for
    T's latest year only."""
    per = wh.txn.groupBy("category", "year").agg(F.sum("txn_amount").alias("amt"))
    per = per.withColumn("prev", periods.previous("amt", ["year"], ["category"]))
    latest = per.where(F.col("year") == wh.txn.agg(F.max("year")).scalar())
    out = latest.withColumn("yoy_pct", growth_pct(F.col("amt"), F.col("prev"), 1))
    return shape(out, "category string, yoy_pct double")


# ---------------------------------------------------------------- time series


@query
def national_qoq(wh: Warehouse) -> DataFrame:
    """National value per quarter with growth over the previous present quarter."""
    q = national_quarters(wh).withColumn("prev_amt", periods.previous("amt", ["year", "quarter"]))
    out = q.withColumn("qoq_pct", growth_pct(F.col("amt"), F.col("prev_amt"), 2))
    return shape(out, f"year int, quarter int, amt {AMT}, prev_amt {AMT}, qoq_pct double")


@query
def national_yoy(wh: Warehouse) -> DataFrame:
    """National value per year with growth over the previous present year."""
    y = national_years(wh).withColumn("prev", periods.previous("amt", ["year"]))
    out = y.withColumn("yoy_pct", growth_pct(F.col("amt"), F.col("prev"), 2))
    return shape(out, f"year int, amt {AMT}, prev {AMT}, yoy_pct double")


@query
def national_moving_average(wh: Warehouse) -> DataFrame:
    """Four-row trailing mean of national quarterly value (partial at the start)."""
    out = national_quarters(wh).withColumn("ma_4q", periods.trailing_mean("amt", ["year", "quarter"], 4))
    return shape(out, f"year int, quarter int, amt {AMT}, ma_4q double")


@query
def national_running_total(wh: Warehouse) -> DataFrame:
    """Cumulative national value over the present quarters."""
    out = national_quarters(wh).withColumn("running_total", periods.running_total("amt", ["year", "quarter"]))
    return shape(out, f"year int, quarter int, amt {AMT}, running_total {AMT}")


@query
def peak_quarter(wh: Warehouse) -> DataFrame:
    """The single best quarter by national value (ties to the earliest)."""
    best = ranking.top_k(national_quarters(wh), 1, [F.desc("amt"), F.asc("year"), F.asc("quarter")])
    return shape(best.withColumn("kind", F.lit("peak")), f"kind string, year int, quarter int, amt {AMT}")


@query
def q4_uplift(wh: Warehouse) -> DataFrame:
    """Mean fourth-quarter national total against the mean first-quarter total."""
    q = national_quarters(wh)
    out = q.agg(
        F.avg(F.when(F.col("quarter") == 4, F.col("amt"))).alias("a4"),
        F.avg(F.when(F.col("quarter") == 1, F.col("amt"))).alias("a1"),
    ).select(growth_pct(F.col("a4"), F.col("a1"), 2).alias("q4_vs_q1_uplift_pct"))
    return shape(out, "q4_vs_q1_uplift_pct double")


@query
def year_share(wh: Warehouse) -> DataFrame:
    """Each year's share of all-time value."""
    out = national_years(wh).withColumn("pct_of_all_time", pct(F.col("amt"), total(wh.txn, "txn_amount"), 2))
    return shape(out, "year int, pct_of_all_time double")


@query
def peak_quarter_per_year(wh: Warehouse) -> DataFrame:
    """The best quarter of each year (ties to the lower quarter)."""
    best = ranking.top_n_per_group(national_quarters(wh), ["year"], 1, [F.desc("amt"), F.asc("quarter")])
    return shape(best, f"year int, quarter int, amt {AMT}")


@query
def state_qoq(wh: Warehouse, state: str = "orvanta-pradesh") -> DataFrame:
    """One state's quarterly value with growth over its previous present quarter."""
    q = wh.txn.where(F.col("state") == state).groupBy("year", "quarter").agg(F.sum("txn_amount").alias("amt"))
    out = q.withColumn("qoq_pct", growth_pct(F.col("amt"), periods.previous("amt", ["year", "quarter"]), 2))
    return shape(out, f"year int, quarter int, amt {AMT}, qoq_pct double")


@query
def national_cagr(wh: Warehouse) -> DataFrame:
    """Compound annual growth of yearly value over the year span of T."""
    y = national_years(wh)
    out = y.agg(
        F.min("year").alias("y0"),
        F.max("year").alias("y1"),
        F.min_by("amt", "year").alias("a0"),
        F.max_by("amt", "year").alias("a1"),
    ).select(
        F.round(
            F.lit(100.0)
            * (F.pow(ratio(F.col("a1"), F.col("a0")), F.try_divide(F.lit(1.0), (F.col("y1") - F.col("y0")).cast("double"))) - 1),
            2,
        ).alias("cagr_pct")
    )
    return shape(out, "cagr_pct double")


# -------------------------------------------------------------------- users


def _user_quarters(wh: Warehouse) -> DataFrame:
    return wh.users.groupBy("year", "quarter").agg(F.sum("registered_users").alias("ru"))


@query
def users_by_year(wh: Warehouse) -> DataFrame:
    """Registered users per year: the largest quarterly national total."""
    out = _user_quarters(wh).groupBy("year").agg(F.max("ru").alias("registered_users"))
    return shape(out, "year int, registered_users bigint")


@query
def engagement_by_year(wh: Warehouse) -> DataFrame:
    """App opens per registered user per year."""
    out = wh.users.groupBy("year").agg(ratio(F.sum("app_opens"), F.sum("registered_users")).alias("opens_per_user"))
    return shape(out, "year int, opens_per_user double")


@query
def latest_user_totals(wh: Warehouse) -> DataFrame:
    """Registered users and app opens of U's latest quarter."""
    out = periods.latest_period(wh.users).agg(
        F.sum("registered_users").alias("registered_users"), F.sum("app_opens").alias("app_opens")
    )
    return shape(out, "registered_users bigint, app_opens bigint")


@query
def top_user_states(wh: Warehouse, n: int = 10, grain: str = "year") -> DataFrame:
    """The n states with the most registered users summed over U's latest year.

    Users are a stock, so the sum over a year counts them once a quarter; ``grain="quarter"`` takes the latest quarter alone."""
    per = by_display(wh, periods.latest_period(wh.users, grain), ["registered_users"])
    top = ranking.top_k(per, n, [F.desc("registered_users"), F.asc("state_display")])
    return shape(top, "state_display string, registered_users bigint")


@query
def brand_share(wh: Warehouse, grain: str = "year") -> DataFrame:
    """Device-brand shares of users in D's latest year, or in its latest quarter with ``grain="quarter"``."""
    latest = periods.latest_period(wh.devices, grain)
    per = latest.groupBy("brand").agg(F.sum("user_count").alias("users"))
    out = per.withColumn("pct", pct(F.col("users"), total(latest, "user_count"), 2))
    return shape(out, "brand string, users bigint, pct double")


@query
def state_engagement(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n states with the most app opens per registered user, all time."""
    per = by_display(wh, wh.users, ["registered_users", "app_opens"]).where(F.col("registered_users") > 0)
    per = per.withColumn("opens_per_user", ratio(F.col("app_opens"), F.col("registered_users")))
    top = ranking.top_k(per, n, [F.desc("opens_per_user"), F.asc("state_display")])
    return shape(top, "state_display string, opens_per_user double")


@query
def state_txn_per_user(wh: Warehouse, n: int = 15, grain: str = "year") -> DataFrame:
    """All-time transactions per registered user of U's latest year (or, by ``grain``, latest quarter), per state."""
    c = state_totals(wh.txn, F.sum("txn_count").alias("c"))
    ru = state_totals(periods.latest_period(wh.users, grain), F.sum("registered_users").alias("ru"))
    both = joined_states(wh, c.join(ru, "state"))
    both = both.withColumn("txn_per_user", F.round(ratio(F.col("c"), F.col("ru")), 1))
    top = ranking.top_k(both, n, [F.desc_nulls_last("txn_per_user"), F.asc("state_display")])
    return shape(top, "state_display string, txn_per_user double")


@query
def user_qoq(wh: Warehouse) -> DataFrame:
    """National registered users per quarter with growth over the previous present quarter."""
    q = _user_quarters(wh)
    out = q.withColumn("qoq_pct", growth_pct(F.col("ru"), periods.previous("ru", ["year", "quarter"]), 2))
    return shape(out, "year int, quarter int, ru bigint, qoq_pct double")


# ---------------------------------------------------------------- districts


@query
def top_districts_all_time(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n districts with the highest all-time value; names merge across states."""
    per = wh.map_txn.groupBy("district").agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    top = ranking.top_k(per, n, [F.desc("txn_amount"), F.asc("district")])
    return shape(top, f"district string, txn_amount {AMT}, txn_count bigint")


@query
def state_top_districts(wh: Warehouse, n: int = 3) -> DataFrame:
    """The top n districts of each state by all-time value (ties by name)."""
    per = wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").alias("amt"))
    top = ranking.top_n_per_group(per, ["state"], n, [F.desc("amt"), F.asc("district")])
    return shape(joined_states(wh, top), f"state_display string, district string, amt {AMT}")


def _district_pairs(wh: Warehouse) -> DataFrame:
    return wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").alias("amt"))


@query
def district_quintile_share(wh: Warehouse) -> DataFrame:
    """Share of district value held by the top ceil(n / 5) (state, district) pairs."""
    top = ranking.sum_of_largest(_district_pairs(wh), "amt", F.ceil(F.col("n") / 5))
    out = top.select(pct(F.col("top"), F.col("total"), 2).alias("top20pct_district_share"))
    return shape(out, "top20pct_district_share double")


@query
def district_ticket(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n districts (names merged) with the highest average ticket."""
    per = wh.map_txn.groupBy("district").agg(*amt_cnt()).where(F.col("cnt") > 0)
    per = per.select("district", ratio(F.col("amt"), F.col("cnt")).alias("avg_ticket"), F.col("amt").alias("txn_amount"))
    top = ranking.top_k(per, n, [F.desc("avg_ticket"), F.asc("district")])
    return shape(top, f"district string, avg_ticket double, txn_amount {AMT}")


@query
def district_coverage(wh: Warehouse) -> DataFrame:
    """Distinct district names and states of MT."""
    out = wh.map_txn.agg(F.countDistinct("district").alias("active_districts"), F.countDistinct("state").alias("states"))
    return shape(out, "active_districts bigint, states bigint")


@query
def district_growth(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n districts (names merged) that grew most from MT's first to last year."""
    y0, y1 = periods.first_last_year(wh.map_txn)
    per = wh.map_txn.groupBy("district").agg(
        F.sum(F.when(F.col("year") == y0, F.col("txn_amount"))).alias("f"),
        F.sum(F.when(F.col("year") == y1, F.col("txn_amount"))).alias("l"),
    ).where(F.col("f") > 0)
    per = per.withColumn("growth_pct", growth_pct(F.col("l"), F.col("f"), 1))
    top = ranking.top_k(per, n, [F.desc_nulls_last("growth_pct"), F.asc("district")])
    return shape(top, "district string, growth_pct double")


# ----------------------------------------------------------------- pincodes


@query
def top_pincodes_all_time(wh: Warehouse, n: int = 20) -> DataFrame:
    """The n pincodes with the highest value in the top-pincode lists."""
    per = wh.top_pincodes.groupBy("pincode").agg(F.sum("txn_amount").alias("txn_amount"), F.sum("txn_count").alias("txn_count"))
    top = ranking.top_k(per, n, [F.desc("txn_amount"), F.asc("pincode")])
    return shape(top, f"pincode string, txn_amount {AMT}, txn_count bigint")


@query
def state_top_pincodes(wh: Warehouse, n: int = 5) -> DataFrame:
    """The top n pincodes of each state (ties by pincode)."""
    per = wh.top_pincodes.groupBy("state", "pincode").agg(F.sum("txn_amount").alias("amt"))
    top = ranking.top_n_per_group(per, ["state"], n, [F.desc("amt"), F.asc("pincode")])
    return shape(joined_states(wh, top), f"state_display string, pincode string, amt {AMT}")


@query
def pincode_concentration(wh: Warehouse, k: int = 50) -> DataFrame:
    """Share of top-list pincode value held by the k largest pincodes."""
    per = wh.top_pincodes.groupBy("pincode").agg(F.sum("txn_amount").alias("amt"))
    top = ranking.top_k(per, k, [F.desc("amt"), F.asc("pincode")]).agg(F.sum("amt")).scalar()
    out = per.agg(pct(top, F.sum("amt"), 2).alias("top50_pincode_share"))
    return shape(out, "top50_pincode_share double")


@query
def top_user_pincodes(wh: Warehouse, n: int = 20) -> DataFrame:
    """The n pincodes with the most registered users, summed over all periods."""
    per = wh.user_pincodes.groupBy("pincode").agg(F.sum("registered_users").alias("registered_users"))
    top = ranking.top_k(per, n, [F.desc("registered_users"), F.asc("pincode")])
    return shape(top, "pincode string, registered_users bigint")


# ---------------------------------------------------------------- insurance


@query
def insurance_totals(wh: Warehouse) -> DataFrame:
    """All-time policies and premium of I."""
    out = wh.insurance.agg(F.sum("policy_count").alias("policies"), F.sum("premium_amount").alias("premium"))
    return shape(out, f"policies bigint, premium {AMT}")


@query
def top_insurance_states(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n states with the highest premium."""
    per = by_display(wh, wh.insurance, ["premium_amount", "policy_count"])
    per = per.select("state_display", F.col("premium_amount").alias("premium"), F.col("policy_count").alias("policies"))
    top = ranking.top_k(per, n, [F.desc("premium"), F.asc("state_display")])
    return shape(top, f"state_display string, premium {AMT}, policies bigint")


@query
def insurance_penetration(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n states with the highest premium as a share of transaction value."""
    p = state_totals(wh.insurance, F.sum("premium_amount").alias("p"))
    t = state_totals(wh.txn, F.sum("txn_amount").alias("t"))
    both = joined_states(wh, p.join(t, "state")).withColumn("insurance_penetration_pct", pct(F.col("p"), F.col("t"), 3))
    top = ranking.top_k(both, n, [F.desc_nulls_last("insurance_penetration_pct"), F.asc("state_display")])
    return shape(top, "state_display string, insurance_penetration_pct double")


@query
def insurance_yoy(wh: Warehouse) -> DataFrame:
    """Yearly premium with growth over the previous present year."""
    y = wh.insurance.groupBy("year").agg(F.sum("premium_amount").alias("p"))
    out = y.withColumn("yoy_pct", growth_pct(F.col("p"), periods.previous("p", ["year"]), 2))
    return shape(out, f"year int, p {AMT}, yoy_pct double")


@query
def region_avg_premium(wh: Warehouse) -> DataFrame:
    """Premium per policy in each region."""
    per = by_display(wh, wh.insurance, ["premium_amount", "policy_count"], keys=("region",))
    out = per.withColumn("avg_premium", ratio(F.col("premium_amount"), F.col("policy_count")))
    return shape(out, "region string, avg_premium double")


@query
def top_insurance_districts(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n districts (names merged) with the highest premium."""
    per = wh.map_ins.groupBy("district").agg(F.sum("premium_amount").alias("premium"), F.sum("policy_count").alias("policies"))
    top = ranking.top_k(per, n, [F.desc("premium"), F.asc("district")])
    return shape(top, f"district string, premium {AMT}, policies bigint")
