"""Business questions answered by composing the catalogue's operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.numeric import growth_pct, pct, ratio
from paylens.operators import periods, ranking
from paylens.operators.shares import pivot_sum, total
from paylens.plans.catalog import first_last_year_shares, national_years
from paylens.plans.common import by_display, joined_states, shape, state_totals
from paylens.warehouse import Warehouse, query, staged_query

AMT = "decimal(30,2)"


def _yearly_users(wh: Warehouse) -> DataFrame:
    q = wh.users.groupBy("year", "quarter").agg(F.sum("registered_users").alias("ru"))
    return q.groupBy("year").agg(F.max("ru").alias("u"))


@query
def value_vs_user_growth(wh: Warehouse) -> DataFrame:
    """Yearly growth of transaction value against growth of registered users
    (a year's users are its largest quarterly national total)."""
    v = national_years(wh).select("year", F.col("amt").alias("v"))
    v = v.withColumn("value_yoy_pct", growth_pct(F.col("v"), periods.previous("v", ["year"]), 2))
    u = _yearly_users(wh).withColumn("users_yoy_pct", growth_pct(F.col("u"), periods.previous("u", ["year"]), 2))
    out = v.join(u, "year", "full")
    return shape(out, "year int, value_yoy_pct double, users_yoy_pct double")


@query
def largest_yearly_increment(wh: Warehouse) -> DataFrame:
    """The year with the largest absolute rise in national value over the
    previous present year (ties to the earlier year)."""
    y = national_years(wh).withColumn("increment", F.col("amt") - periods.previous("amt", ["year"]))
    best = ranking.top_k(y.where(F.col("increment").isNotNull()), 1, [F.desc("increment"), F.asc("year")])
    return shape(best, f"year int, increment {AMT}")


@query
def region_ticket(wh: Warehouse) -> DataFrame:
    """Average ticket per region over the joined rows."""
    per = by_display(wh, wh.txn, ["txn_amount", "txn_count"], keys=("region",))
    return shape(per.withColumn("avg_ticket", ratio(F.col("txn_amount"), F.col("txn_count"))), "region string, avg_ticket double")


@query
def region_share_trend(wh: Warehouse) -> DataFrame:
    """Each region's share of the (unjoined) national value, year by year."""
    per_state = state_totals(wh.txn, F.sum("txn_amount").alias("amt"), keys=("year",))
    per = joined_states(wh, per_state).groupBy("region", "year").agg(F.sum("amt").alias("amt"))
    years = national_years(wh).select("year", F.col("amt").alias("year_amt"))
    out = per.join(years, "year").withColumn("pct_share", pct(F.col("amt"), F.col("year_amt"), 2))
    return shape(out, "region string, year int, pct_share double")


@query
def region_growth(wh: Warehouse) -> DataFrame:
    """Growth of each region's value from T's first year to its last."""
    y0, y1 = periods.first_last_year(wh.txn)
    per_state = state_totals(
        wh.txn,
        F.sum(F.when(F.col("year") == y0, F.col("txn_amount"))).alias("first_amt"),
        F.sum(F.when(F.col("year") == y1, F.col("txn_amount"))).alias("last_amt"),
    )
    per = joined_states(wh, per_state).groupBy("region").agg(
        F.sum("first_amt").alias("first_amt"), F.sum("last_amt").alias("last_amt")
    )
    out = per.withColumn("growth_pct", growth_pct(F.col("last_amt"), F.col("first_amt"), 1))
    return shape(out, f"region string, first_amt {AMT}, last_amt {AMT}, growth_pct double")


@query
def category_mix_by_state(wh: Warehouse, n: int = 5) -> DataFrame:
    """Category value mix within the n leading states."""
    per = by_display(wh, wh.txn, ["txn_amount"], keys=("state_display", "category"), fact_keys=("category",)).withColumnRenamed("txn_amount", "amt")
    state_amt = per.groupBy("state_display").agg(F.sum("amt").alias("state_amt"))
    leaders = ranking.top_k(state_amt, n, [F.desc("state_amt"), F.asc("state_display")])
    out = per.join(leaders, "state_display").withColumn("pct_of_state", pct(F.col("amt"), F.col("state_amt"), 2))
    return shape(out, f"state_display string, category string, amt {AMT}, pct_of_state double")


@query
def merchant_p2p_ratio(
    wh: Warehouse, merchant: str = "Merchant payments", p2p: str = "Peer-to-peer payments"
) -> DataFrame:
    """Merchant payment value over peer-to-peer value, year by year."""
    per = pivot_sum(wh.txn, ["year"], "category", "txn_amount", {"merchant_amt": merchant, "p2p_amt": p2p})
    out = per.withColumn("ratio", ratio(F.col("merchant_amt"), F.col("p2p_amt")))
    return shape(out, f"year int, merchant_amt {AMT}, p2p_amt {AMT}, ratio double")


@query
def latest_district_leader(wh: Warehouse) -> DataFrame:
    """The leading district of each state in MT's newest period."""
    latest = periods.latest_period(wh.map_txn)
    per = latest.groupBy("state", "district").agg(F.sum("txn_amount").alias("txn_amount"))
    best = ranking.top_n_per_group(per, ["state"], 1, [F.desc("txn_amount"), F.asc("district")])
    return shape(joined_states(wh, best), f"state_display string, district string, txn_amount {AMT}")


@query
def district_value_vs_users(wh: Warehouse, n: int = 15) -> DataFrame:
    """Districts with the most all-time transaction value per registered user of
    the latest map_user period."""
    amt = wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").alias("amt"))
    ru = periods.latest_period(wh.map_users).groupBy("state", "district").agg(F.sum("registered_users").alias("ru"))
    both = joined_states(wh, amt.join(ru, ["state", "district"]))
    both = both.withColumn("value_per_user", ratio(F.col("amt"), F.col("ru")))
    top = ranking.top_k(both, n, [F.desc_nulls_last("value_per_user"), F.asc("state_display"), F.asc("district")])
    return shape(top, f"state_display string, district string, amt {AMT}, ru bigint, value_per_user double")


@query
def district_median_gap(wh: Warehouse) -> DataFrame:
    """Gap between the largest (state, district) value and the median one."""
    pairs = wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").alias("amt"))
    med = ranking.median(pairs, "amt")
    out = pairs.agg(F.max("amt").cast("double").alias("top_amt")).select(
        "top_amt",
        med.alias("median_amt"),
        (F.col("top_amt") - med).alias("gap"),
        ratio(F.col("top_amt"), med).alias("ratio"),
    )
    return shape(out, "top_amt double, median_amt double, gap double, ratio double")


def _positions(df: DataFrame, key: str, measure: str, n: int, out: str) -> DataFrame:
    top = ranking.top_k(df, n, [F.desc(measure), F.asc(key)])
    # At most n rows remain, so numbering them in one window is cheap.
    return top.select(key, F.row_number().over(Window.orderBy(F.desc(measure), F.asc(key))).alias(out))


@query
def hotspot_overlap(wh: Warehouse, n: int = 20) -> DataFrame:
    """Pincodes in both the top-n value list and the top-n registered-user list,
    with their positions in each."""
    value = wh.top_pincodes.groupBy("pincode").agg(F.sum("txn_amount").alias("amt"))
    users = wh.user_pincodes.groupBy("pincode").agg(F.sum("registered_users").alias("ru"))
    out = _positions(value, "pincode", "amt", n, "value_rank").join(_positions(users, "pincode", "ru", n, "user_rank"), "pincode")
    return shape(out, "pincode string, value_rank int, user_rank int")


@staged_query
def brand_share_drift(wh: Warehouse) -> DataFrame:
    """Change in each device brand's user share from D's first to its last year."""
    y0, y1 = periods.first_last_year(wh.devices)
    per = wh.devices.groupBy("brand").agg(
        F.sum(F.when(F.col("year") == y0, F.col("user_count"))).alias("a0"),
        F.sum(F.when(F.col("year") == y1, F.col("user_count"))).alias("a1"),
    )
    t0 = wh.devices.where(F.col("year") == y0).agg(F.sum("user_count")).scalar()
    t1 = wh.devices.where(F.col("year") == y1).agg(F.sum("user_count")).scalar()
    out = per.select("brand", pct(F.col("a0"), t0, 2).alias("share_first"), pct(F.col("a1"), t1, 2).alias("share_last"))
    out = out.withColumn("drift", F.round(F.col("share_last") - F.col("share_first"), 2))
    return shape(out, "brand string, share_first double, share_last double, drift double")


@query
def engagement_by_region(wh: Warehouse) -> DataFrame:
    """App opens per registered user in each region, all periods."""
    per = by_display(wh, wh.users, ["app_opens", "registered_users"], keys=("region",))
    out = per.withColumn("opens_per_user", ratio(F.col("app_opens"), F.col("registered_users")))
    return shape(out, "region string, opens_per_user double")


@query
def opens_to_transactions(wh: Warehouse) -> DataFrame:
    """App opens per transaction, for years present in both facts."""
    opens = wh.users.groupBy("year").agg(F.sum("app_opens").alias("opens"))
    out = opens.join(national_years(wh), "year").withColumn("opens_per_txn", ratio(F.col("opens"), F.col("cnt")))
    return shape(out, "year int, opens_per_txn double")


@query
def signup_heavy_engagement_light(wh: Warehouse) -> DataFrame:
    """States of U's latest year with at least the median registered users but
    fewer than the median opens per user."""
    per = by_display(wh, periods.latest_period(wh.users, "year"), ["registered_users", "app_opens"])
    per = per.select(
        "state_display",
        F.col("registered_users").alias("ru"),
        ratio(F.col("app_opens"), F.col("registered_users")).alias("opu"),
    )
    out = per.where((F.col("ru") >= ranking.median(per, "ru")) & (F.col("opu") < ranking.median(per, "opu")))
    return shape(out, "state_display string, ru bigint, opu double")


@query
def category_share_shift(wh: Warehouse) -> DataFrame:
    """Every category's share of its year's value in the first and the last year."""
    return shape(first_last_year_shares(wh), "category string, share_first double, share_last double")


@query
def insurance_value_share(wh: Warehouse) -> DataFrame:
    """Premium as a share of all transaction value, nationally."""
    out = wh.insurance.agg(pct(F.sum("premium_amount"), total(wh.txn, "txn_amount"), 3).alias("premium_pct_of_value"))
    return shape(out, "premium_pct_of_value double")


@query
def category_volume_vs_value(wh: Warehouse) -> DataFrame:
    """Each category's share of value against its share of volume; a positive
    gap means the category carries more value than its transaction count."""
    per = wh.txn.groupBy("category").agg(F.sum("txn_amount").alias("amt"), F.sum("txn_count").alias("cnt"))
    out = per.select(
        "category",
        pct(F.col("amt"), total(wh.txn, "txn_amount"), 2).alias("value_share_pct"),
        pct(F.col("cnt"), total(wh.txn, "txn_count"), 2).alias("volume_share_pct"),
    ).withColumn("share_gap", F.round(F.col("value_share_pct") - F.col("volume_share_pct"), 2))
    return shape(out, "category string, value_share_pct double, volume_share_pct double, share_gap double")


@query
def district_pareto(wh: Warehouse) -> DataFrame:
    """Cumulative value share walking every (state, district) pair from largest
    to smallest; equal amounts share one running value."""
    pairs = wh.map_txn.groupBy("state", "district").agg(F.sum("txn_amount").alias("amt"))
    walked = ranking.running_share(pairs, "amt", "running_value")
    out = walked.withColumn("cumulative_pct", pct(F.col("running_value"), total(pairs, "amt"), 2))
    return shape(out, f"state string, district string, amt {AMT}, running_value {AMT}, cumulative_pct double")


@query
def users_yoy(wh: Warehouse) -> DataFrame:
    """Registered users per year (largest quarterly national total) with growth
    over the previous present year."""
    u = _yearly_users(wh).withColumn("yoy_pct", growth_pct(F.col("u"), periods.previous("u", ["year"]), 2))
    return shape(u.withColumnRenamed("u", "registered_users"), "year int, registered_users bigint, yoy_pct double")


@query
def top_avg_premium_districts(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n (state, district) pairs with the highest premium per policy, all
    time, among pairs with policies; with their premium and policies."""
    per = wh.map_ins.groupBy("state", "district").agg(
        F.sum("premium_amount").alias("premium"), F.sum("policy_count").alias("policies")
    ).where(F.col("policies") > 0)
    per = per.withColumn("avg_premium", ratio(F.col("premium"), F.col("policies")))
    top = ranking.top_k(per, n, [F.desc("avg_premium"), F.asc("state"), F.asc("district")])
    return shape(top, f"state string, district string, premium {AMT}, policies bigint, avg_premium double")


@query
def state_qoq_all(wh: Warehouse) -> DataFrame:
    """Every state's quarterly value with growth over its previous present
    quarter; the window is per state, so its size is bounded by the calendar."""
    per = wh.txn.groupBy("state", "year", "quarter").agg(F.sum("txn_amount").alias("amt"))
    prev = periods.previous("amt", ["year", "quarter"], ["state"])
    out = per.withColumn("qoq_pct", growth_pct(F.col("amt"), prev, 2))
    return shape(out, f"state string, year int, quarter int, amt {AMT}, qoq_pct double")


@query
def brand_share_by_state(wh: Warehouse) -> DataFrame:
    """Device-brand shares of users within each state, in the latest year of
    agg_user_device."""
    latest = periods.latest_period(wh.devices, "year")
    per = latest.groupBy("state", "brand").agg(F.sum("user_count").alias("users"))
    state_total = latest.groupBy("state").agg(F.sum("user_count").alias("state_users"))
    out = per.join(state_total, "state").withColumn("pct", pct(F.col("users"), F.col("state_users"), 2))
    return shape(out, "state string, brand string, users bigint, pct double")


@query
def district_growth_leaders(wh: Warehouse) -> DataFrame:
    """The fastest-growing district of each state from the first to the last
    year of map_transaction (districts with a positive first-year value)."""
    y0, y1 = periods.first_last_year(wh.map_txn)
    per = wh.map_txn.groupBy("state", "district").agg(
        F.sum(F.when(F.col("year") == y0, F.col("txn_amount"))).alias("f"),
        F.sum(F.when(F.col("year") == y1, F.col("txn_amount"))).alias("l"),
    ).where(F.col("f") > 0)
    per = per.withColumn("growth_pct", growth_pct(F.col("l"), F.col("f"), 1))
    best = ranking.top_n_per_group(per, ["state"], 1, [F.desc_nulls_last("growth_pct"), F.asc("district")])
    return shape(joined_states(wh, best), "state_display string, district string, growth_pct double")


@query
def pincode_persistence(wh: Warehouse, n: int = 20) -> DataFrame:
    """The n pincodes that appear in the top-pincode lists in the most
    quarters (any state), with that count."""
    per = wh.top_pincodes.groupBy("pincode").agg(F.countDistinct("year", "quarter").alias("quarters"))
    top = ranking.top_k(per, n, [F.desc("quarters"), F.asc("pincode")])
    return shape(top, "pincode string, quarters bigint")


@query
def region_insurance_uptake(wh: Warehouse) -> DataFrame:
    """Insurance uptake per region and year: premium and policies against the
    registered users of that year (each state's users in its last present
    quarter of the year, since users are a stock)."""
    ins = state_totals(
        wh.insurance, F.sum("premium_amount").alias("premium"), F.sum("policy_count").alias("policies"), keys=("year",)
    )
    users = wh.users.groupBy("state", "year").agg(
        F.max_by("registered_users", "quarter").alias("users")
    )
    per = joined_states(wh, ins.join(users, ["state", "year"])).groupBy("region", "year").agg(
        F.sum("premium").alias("premium"), F.sum("policies").alias("policies"), F.sum("users").alias("users")
    )
    out = per.select(
        "region",
        "year",
        "premium",
        "policies",
        ratio(F.col("premium"), F.col("users")).alias("premium_per_user"),
        F.round(ratio(F.col("policies") * 1000, F.col("users")), 2).alias("policies_per_1000_users"),
    )
    return shape(
        out,
        f"region string, year int, premium {AMT}, policies bigint, premium_per_user double, policies_per_1000_users double",
    )


def _calendar(df: DataFrame) -> DataFrame:
    """Rows of real quarters; a stray quarter number can be the greatest but is no period."""
    return df.where(F.col("quarter").between(1, 4))


@query
def latest_quarter_user_base(wh: Warehouse) -> DataFrame:
    """Registered users of the latest quarter by state and by device brand.

    Users are a stock, so quarters are never added up. Each table has its own latest quarter.
    """
    states = by_display(wh, periods.latest_period(_calendar(wh.users)), ["registered_users"]).select(
        F.lit("state").alias("kind"), F.col("state_display").alias("name"), F.col("registered_users").alias("users")
    )
    brands = periods.latest_period(_calendar(wh.devices)).groupBy("brand").agg(F.sum("user_count").alias("users")).select(
        F.lit("brand").alias("kind"), F.col("brand").alias("name"), "users"
    )
    out = states.withColumn("pct", pct(F.col("users"), total(states, "users"), 2)).unionByName(
        brands.withColumn("pct", pct(F.col("users"), total(brands, "users"), 2))
    )
    return shape(out, "kind string, name string, users bigint, pct double")


@query
def state_growth_targets(wh: Warehouse) -> DataFrame:
    """Each state's value in the last year against what national growth would have made of its first.

    A state counts as below target only by more than rounding, so one that
    grew exactly like the nation is not.
    """
    y0, y1 = periods.first_last_year(wh.txn)
    in_year = lambda y: F.sum(F.when(F.col("year") == y, F.col("txn_amount")))
    nation = wh.txn.agg(in_year(y0).alias("n0"), in_year(y1).alias("n1"), (F.max("year") - F.min("year")).alias("years"))
    n0, n1, years = (nation.select(F.col(c).cast("double")).scalar() for c in ("n0", "n1", "years"))
    per = joined_states(wh, state_totals(wh.txn, in_year(y0).alias("first_amount"), in_year(y1).alias("last_amount")))
    first, last = F.col("first_amount").cast("double"), F.col("last_amount").cast("double")
    out = per.withColumn("cagr_pct", 100 * (F.pow(F.try_divide(last, first), F.try_divide(F.lit(1.0), years)) - 1))
    out = out.withColumn("target_amount", F.try_divide(first * n1, n0))
    out = out.withColumn("below_target", last < F.col("target_amount") * (1 - 1e-12))
    return shape(
        out, f"state string, state_display string, first_amount {AMT}, last_amount {AMT}, cagr_pct double, target_amount double, below_target boolean"
    )


@query
def district_insurance_gap(wh: Warehouse) -> DataFrame:
    """Policies that each district's registered users lack to the national rate.

    Users are those of the latest quarter, policies those of all time. A spelled-out
    " District" at the end of a name is cut, as it would split a district in two.
    """
    named = lambda df: df.withColumn("district", F.regexp_replace("district", " District$", ""))
    users = named(periods.latest_period(_calendar(wh.map_users))).groupBy("state", "district").agg(F.sum("registered_users").alias("users"))
    policies = named(wh.map_ins).groupBy("state", "district").agg(F.sum("policy_count").alias("policies"))
    both = users.join(policies, ["state", "district"], "left").withColumn("policies", F.coalesce("policies", F.lit(0)))
    rate = both.agg(ratio(F.sum("policies"), F.sum("users"))).scalar()
    out = both.withColumn("gap", F.col("users") * rate - F.col("policies"))
    return shape(out, "state string, district string, users bigint, policies bigint, gap double")
