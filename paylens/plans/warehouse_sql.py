"""The catalogue's questions as SQL over the warehouse tables.

Each constant is named for the query that gives the same rows as a DataFrame. They run on any
SQL engine that has the twelve tables and the macros below, and the
tests hold the DataFrame queries against them.
"""

MACROS = (
    "CREATE MACRO ratio(a, b) AS a::DOUBLE / nullif(b::DOUBLE, 0)",
    "CREATE MACRO pct(a, b, n) AS round(100 * ratio(a, b), n)",
    "CREATE MACRO growth(a, b, n) AS pct(a - b, b, n)",
)

# National
OVERALL_TICKET = "SELECT ratio(sum(txn_amount), sum(txn_count)) FROM agg_transaction"
YEARLY_TOTALS = "SELECT year, sum(txn_count), sum(txn_amount) FROM agg_transaction GROUP BY year"
QUARTER_SEASONALITY = "SELECT quarter, sum(txn_amount), avg(txn_amount::DOUBLE) FROM agg_transaction GROUP BY quarter"
DATASET_COVERAGE = "SELECT count(DISTINCT state), count(DISTINCT year), count(DISTINCT quarter) FROM agg_transaction"
LATEST_QUARTER_TOTALS = """
    SELECT year, quarter, sum(txn_amount), sum(txn_count) FROM agg_transaction
    GROUP BY year, quarter ORDER BY year DESC, quarter DESC LIMIT 1"""
TXN_PER_USER = """
    SELECT ratio((SELECT sum(txn_count) FROM agg_transaction), sum(registered_users)) FROM agg_user
    WHERE year * 10 + quarter = (SELECT max(year * 10 + quarter) FROM agg_user)"""
AVAILABLE_PERIODS = "SELECT DISTINCT 'year', year FROM agg_transaction UNION SELECT DISTINCT 'quarter', quarter FROM agg_transaction"

# Series
NATIONAL_YOY = """
    SELECT year, sum(txn_amount) AS amt, lag(amt) OVER (ORDER BY year) AS prev, growth(amt, prev, 2)
    FROM agg_transaction GROUP BY year"""
SP_YOY_GROWTH = NATIONAL_YOY
YOY_GROWTH = """
    SELECT year, sum(txn_amount) AS amt, sum(txn_count), growth(amt, lag(amt) OVER (ORDER BY year), 2)
    FROM agg_transaction GROUP BY year"""
NATIONAL_MOVING_AVERAGE = """
    SELECT year, quarter, sum(txn_amount) AS amt, avg(amt::DOUBLE) OVER (ORDER BY year, quarter ROWS 3 PRECEDING)
    FROM agg_transaction GROUP BY year, quarter"""
NATIONAL_RUNNING_TOTAL = """
    SELECT year, quarter, sum(txn_amount) AS amt, sum(amt) OVER (ORDER BY year, quarter)
    FROM agg_transaction GROUP BY year, quarter"""
NATIONAL_TREND = """
    SELECT year, quarter, sum(txn_amount) AS amt, sum(txn_count), 'Q' || quarter || ' ' || year,
           growth(amt, lag(amt) OVER (ORDER BY year, quarter), 2),
           avg(amt::DOUBLE) OVER (ORDER BY year, quarter ROWS 3 PRECEDING), sum(amt) OVER (ORDER BY year, quarter)
    FROM agg_transaction GROUP BY year, quarter"""
PEAK_QUARTER = """
    SELECT 'peak', year, quarter, sum(txn_amount) AS amt FROM agg_transaction
    GROUP BY year, quarter ORDER BY amt DESC, year, quarter LIMIT 1"""
PEAK_QUARTER_PER_YEAR = """
    SELECT year, quarter, sum(txn_amount) AS amt FROM agg_transaction GROUP BY year, quarter
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY amt DESC, quarter) = 1"""
Q4_UPLIFT = """
    WITH q AS (SELECT year, quarter, sum(txn_amount)::DOUBLE AS amt FROM agg_transaction GROUP BY year, quarter)
    SELECT growth(avg(amt) FILTER (quarter = 4), avg(amt) FILTER (quarter = 1), 2) FROM q"""
REPORT_SEASONALITY = """
    SELECT growth(avg(txn_amount::DOUBLE) FILTER (quarter = 4), avg(txn_amount::DOUBLE) FILTER (quarter = 1), 2) FROM agg_transaction"""
YEAR_SHARE = "SELECT year, pct(sum(txn_amount), (SELECT sum(txn_amount) FROM agg_transaction), 2) FROM agg_transaction GROUP BY year"
LARGEST_YEARLY_INCREMENT = """
    WITH y AS (SELECT year, sum(txn_amount) AS amt FROM agg_transaction GROUP BY year),
         d AS (SELECT year, amt - lag(amt) OVER (ORDER BY year) AS increment FROM y)
    SELECT * FROM d WHERE increment IS NOT NULL ORDER BY increment DESC, year LIMIT 1"""
STATE_QOQ = """
    SELECT year, quarter, sum(txn_amount) AS amt, growth(amt, lag(amt) OVER (ORDER BY year, quarter), 2)
    FROM agg_transaction WHERE state = 'orvanta-pradesh' GROUP BY year, quarter"""
VW_NATIONAL_QUARTER = "SELECT year, quarter, sum(txn_count), sum(txn_amount) FROM agg_transaction GROUP BY year, quarter"

# Regions
REGION_VALUE_SHARE = """
    SELECT region, sum(txn_amount), pct(sum(txn_amount), (SELECT sum(txn_amount) FROM agg_transaction), 2)
    FROM agg_transaction JOIN dim_state USING (state) GROUP BY region"""
REGION_SHARE = """
    SELECT region, sum(txn_amount) AS amt, sum(txn_count), pct(amt, sum(amt) OVER (), 2)
    FROM agg_transaction JOIN dim_state USING (state) GROUP BY region"""
REGION_TICKET = "SELECT region, ratio(sum(txn_amount), sum(txn_count)) FROM agg_transaction JOIN dim_state USING (state) GROUP BY region"
REGION_SHARE_TREND = """
    SELECT region, year, pct(sum(txn_amount), (SELECT sum(txn_amount) FROM agg_transaction a WHERE a.year = t.year), 2)
    FROM agg_transaction t JOIN dim_state USING (state) GROUP BY region, year"""
REGION_GROWTH = """
    WITH y AS (SELECT min(year) AS y0, max(year) AS y1 FROM agg_transaction)
    SELECT region, sum(txn_amount) FILTER (year = y0) AS a, sum(txn_amount) FILTER (year = y1) AS b, growth(b, a, 1)
    FROM agg_transaction JOIN dim_state USING (state), y GROUP BY region"""
REGION_CHAMPION = """
    SELECT region, state_display, sum(txn_amount) AS amt FROM agg_transaction JOIN dim_state USING (state) GROUP BY region, state_display
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY amt DESC, state_display) = 1"""
REGION_TOP_CATEGORY = """
    SELECT region, category, sum(txn_amount) AS amt FROM agg_transaction JOIN dim_state USING (state) GROUP BY region, category
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY amt DESC, category NULLS LAST) = 1"""
REGION_AVG_PREMIUM = """
    SELECT region, ratio(sum(premium_amount), sum(policy_count)) FROM agg_insurance JOIN dim_state USING (state) GROUP BY region"""
ENGAGEMENT_BY_REGION = """
    SELECT region, ratio(sum(app_opens), sum(registered_users)) FROM agg_user JOIN dim_state USING (state) GROUP BY region"""

# States
STATE_TICKET = """
    SELECT state_display, ratio(sum(txn_amount), sum(txn_count)) FROM agg_transaction JOIN dim_state USING (state) GROUP BY state_display"""
VW_STATE_AVG_TICKET = """
    SELECT state_display, region, ratio(sum(txn_amount), sum(txn_count))
    FROM agg_transaction JOIN dim_state USING (state) GROUP BY state_display, region"""
LATEST_QUARTER_LEADERS = """
    SELECT state_display, sum(txn_amount) AS amt FROM agg_transaction JOIN dim_state USING (state)
    WHERE year * 10 + quarter = (SELECT max(year * 10 + quarter) FROM agg_transaction)
    GROUP BY state_display ORDER BY amt DESC, state_display LIMIT 5"""
STATES_ABOVE_AVERAGE = """
    WITH per AS (SELECT state, sum(txn_amount) AS amt FROM agg_transaction GROUP BY state)
    SELECT state_display, amt FROM per JOIN dim_state USING (state) WHERE amt > (SELECT avg(amt) FROM per)"""
STATE_GROWTH = """
    WITH y AS (SELECT min(year) AS y0, max(year) AS y1 FROM agg_transaction)
    SELECT state_display, growth(sum(txn_amount) FILTER (year = y1), sum(txn_amount) FILTER (year = y0), 1) AS g
    FROM agg_transaction JOIN dim_state USING (state), y GROUP BY state, state_display ORDER BY g DESC NULLS LAST, state_display LIMIT 10"""
STATE_LEADERBOARD = """
    SELECT state_display, sum(txn_amount) AS amt, row_number() OVER (ORDER BY amt DESC, state_display)
    FROM agg_transaction JOIN dim_state USING (state) GROUP BY state_display, region ORDER BY amt DESC, state_display LIMIT 10"""
CATEGORY_MIX_BY_STATE = """
    WITH per AS (SELECT state_display, category, sum(txn_amount) AS amt FROM agg_transaction JOIN dim_state USING (state) GROUP BY ALL),
         top AS (SELECT state_display, sum(amt) AS whole FROM per GROUP BY state_display ORDER BY whole DESC, state_display LIMIT 5)
    SELECT state_display, category, amt, pct(amt, whole, 2) FROM per JOIN top USING (state_display)"""

# Categories
CATEGORY_TOTALS = "SELECT category, sum(txn_amount), sum(txn_count) FROM agg_transaction GROUP BY category"
VW_CATEGORY_SHARE = "SELECT category, sum(txn_count), sum(txn_amount) FROM agg_transaction GROUP BY category"
CATEGORY_SHARE = "SELECT category, pct(sum(txn_amount), (SELECT sum(txn_amount) FROM agg_transaction), 2) FROM agg_transaction GROUP BY category"
CATEGORY_TICKET = "SELECT category, ratio(sum(txn_amount), sum(txn_count)) FROM agg_transaction GROUP BY category"
CATEGORY_BREAKDOWN = """
    SELECT category, sum(txn_amount) AS amt, sum(txn_count) AS cnt, pct(amt, sum(amt) OVER (), 2), round(ratio(amt, cnt), 2)
    FROM agg_transaction GROUP BY category"""
CATEGORY_BY_YEAR = "SELECT year, category, sum(txn_amount) FROM agg_transaction GROUP BY year, category"
CATEGORY_MIX_SHIFT = """
    WITH y AS (SELECT min(year) AS y0, max(year) AS y1 FROM agg_transaction),
         per AS (SELECT category, sum(txn_amount) FILTER (year = y0) AS a, sum(txn_amount) FILTER (year = y1) AS b
                 FROM agg_transaction, y GROUP BY category)
    SELECT category, pct(a, sum(a) OVER (), 2), pct(b, sum(b) OVER (), 2) FROM per"""
CATEGORY_SHARE_SHIFT = CATEGORY_MIX_SHIFT
REPORT_MIX_SHIFT = f"""
    SELECT * FROM ({CATEGORY_MIX_SHIFT}) WHERE category IN ('Merchant payments', 'Recharge & bill payments')"""
MAJOR_CATEGORIES = """
    SELECT category, sum(txn_amount) AS amt FROM agg_transaction GROUP BY category
    HAVING amt > (SELECT sum(txn_amount) / 5 FROM agg_transaction)"""
CATEGORY_LATEST_YOY = """
    SELECT category, g FROM (
        SELECT category, year, sum(txn_amount) AS amt, growth(amt, lag(amt) OVER (PARTITION BY category ORDER BY year), 1) AS g
        FROM agg_transaction GROUP BY category, year)
    WHERE year = (SELECT max(year) FROM agg_transaction)"""
MERCHANT_P2P_RATIO = """
    SELECT year, coalesce(sum(txn_amount) FILTER (category = 'Merchant payments'), 0) AS m,
           coalesce(sum(txn_amount) FILTER (category = 'Peer-to-peer payments'), 0) AS p, ratio(m, p)
    FROM agg_transaction GROUP BY year"""
REPORT_MIX = """
    WITH whole AS (SELECT sum(txn_amount) AS amt FROM agg_transaction)
    SELECT 'region', region, pct(sum(txn_amount), any_value(amt), 2), NULL, false
    FROM agg_transaction JOIN dim_state USING (state), whole GROUP BY region
    UNION ALL
    SELECT 'category', category, pct(sum(txn_amount), any_value(amt), 2), ratio(sum(txn_amount), sum(txn_count)),
           row_number() OVER (ORDER BY sum(txn_amount) DESC, category NULLS LAST) = 1
    FROM agg_transaction, whole GROUP BY category"""

# Users and devices
USERS_BY_YEAR = """
    SELECT year, max(ru) FROM (SELECT year, quarter, sum(registered_users) AS ru FROM agg_user GROUP BY year, quarter) GROUP BY year"""
USERS_YOY = """
    SELECT year, max(ru) AS u, growth(u, lag(u) OVER (ORDER BY year), 2)
    FROM (SELECT year, quarter, sum(registered_users) AS ru FROM agg_user GROUP BY year, quarter) GROUP BY year"""
ENGAGEMENT_BY_YEAR = "SELECT year, ratio(sum(app_opens), sum(registered_users)) FROM agg_user GROUP BY year"
LATEST_USER_TOTALS = """
    SELECT sum(registered_users), sum(app_opens) FROM agg_user WHERE year * 10 + quarter = (SELECT max(year * 10 + quarter) FROM agg_user)"""
TOP_USER_STATES = """
    SELECT state_display, sum(registered_users) AS u FROM agg_user JOIN dim_state USING (state)
    WHERE year = (SELECT max(year) FROM agg_user) GROUP BY state_display ORDER BY u DESC, state_display LIMIT 10"""
STATE_ENGAGEMENT = """
    SELECT state_display, ratio(sum(app_opens), sum(registered_users)) AS o FROM agg_user JOIN dim_state USING (state)
    GROUP BY state_display HAVING sum(registered_users) > 0 ORDER BY o DESC, state_display LIMIT 10"""
STATE_TXN_PER_USER = """
    WITH u AS (SELECT state, sum(registered_users) AS ru FROM agg_user WHERE year = (SELECT max(year) FROM agg_user) GROUP BY state),
         t AS (SELECT state, sum(txn_count) AS c FROM agg_transaction GROUP BY state)
    SELECT state_display, round(ratio(c, ru), 1) AS per FROM t JOIN u USING (state) JOIN dim_state USING (state)
    ORDER BY per DESC NULLS LAST, state_display LIMIT 15"""
USER_QOQ = """
    SELECT year, quarter, sum(registered_users) AS ru, growth(ru, lag(ru) OVER (ORDER BY year, quarter), 2)
    FROM agg_user GROUP BY year, quarter"""
OPENS_TO_TRANSACTIONS = """
    SELECT year, ratio(o, c) FROM (SELECT year, sum(app_opens) AS o FROM agg_user GROUP BY year)
    JOIN (SELECT year, sum(txn_count) AS c FROM agg_transaction GROUP BY year) USING (year)"""
BRAND_SHARE_DRIFT = """
    WITH y AS (SELECT min(year) AS y0, max(year) AS y1 FROM agg_user_device),
         per AS (SELECT brand, sum(user_count) FILTER (year = y0) AS a, sum(user_count) FILTER (year = y1) AS b
                 FROM agg_user_device, y GROUP BY brand)
    SELECT brand, pct(a, sum(a) OVER (), 2) AS first, pct(b, sum(b) OVER (), 2) AS last, round(last - first, 2) FROM per"""

# Districts
TOP_DISTRICTS_ALL_TIME = """
    SELECT district, sum(txn_amount) AS amt, sum(txn_count) FROM map_transaction GROUP BY district ORDER BY amt DESC, district LIMIT 15"""
TOP_DISTRICTS_WITH_TICKET = """
    SELECT district, sum(txn_amount) AS amt, sum(txn_count) AS cnt, round(ratio(amt, cnt), 0)
    FROM map_transaction GROUP BY district ORDER BY amt DESC, district LIMIT 15"""
DISTRICT_TICKET = """
    SELECT district, ratio(sum(txn_amount), sum(txn_count)) AS t, sum(txn_amount) FROM map_transaction
    GROUP BY district HAVING sum(txn_count) > 0 ORDER BY t DESC, district LIMIT 15"""
DISTRICT_COVERAGE = "SELECT count(DISTINCT district), count(DISTINCT state) FROM map_transaction"
DISTRICT_GROWTH = """
    WITH y AS (SELECT min(year) AS y0, max(year) AS y1 FROM map_transaction)
    SELECT district, growth(sum(txn_amount) FILTER (year = y1), sum(txn_amount) FILTER (year = y0), 1) AS g
    FROM map_transaction, y GROUP BY district HAVING sum(txn_amount) FILTER (year = y0) > 0 ORDER BY g DESC NULLS LAST, district LIMIT 15"""
LATEST_DISTRICT_LEADER = """
    SELECT state_display, district, amt FROM (
        SELECT state, district, sum(txn_amount) AS amt FROM map_transaction
        WHERE year * 10 + quarter = (SELECT max(year * 10 + quarter) FROM map_transaction) GROUP BY state, district
        QUALIFY row_number() OVER (PARTITION BY state ORDER BY amt DESC, district) = 1) JOIN dim_state USING (state)"""
DISTRICT_VALUE_VS_USERS = """
    WITH a AS (SELECT state, district, sum(txn_amount) AS amt FROM map_transaction GROUP BY ALL),
         u AS (SELECT state, district, sum(registered_users) AS ru FROM map_user
               WHERE year * 10 + quarter = (SELECT max(year * 10 + quarter) FROM map_user) GROUP BY ALL)
    SELECT state_display, district, amt, ru, ratio(amt, ru) AS v FROM a JOIN u USING (state, district) JOIN dim_state USING (state)
    ORDER BY v DESC NULLS LAST, state_display, district LIMIT 15"""

# Pincodes
TOP_PINCODES_ALL_TIME = """
    SELECT pincode, sum(txn_amount) AS amt, sum(txn_count) FROM top_transaction_pincode GROUP BY pincode ORDER BY amt DESC, pincode LIMIT 20"""
TOP_PINCODES = """
    SELECT pincode, sum(txn_amount) AS amt, sum(txn_count) FROM top_transaction_pincode GROUP BY pincode ORDER BY amt DESC, pincode LIMIT 15"""
STATE_TOP_PINCODES = """
    SELECT state_display, pincode, amt FROM (
        SELECT state, pincode, sum(txn_amount) AS amt FROM top_transaction_pincode GROUP BY state, pincode
        QUALIFY row_number() OVER (PARTITION BY state ORDER BY amt DESC, pincode) <= 5) JOIN dim_state USING (state)"""
PINCODE_CONCENTRATION = """
    WITH per AS (SELECT pincode, sum(txn_amount) AS amt FROM top_transaction_pincode GROUP BY pincode)
    SELECT pct((SELECT sum(amt) FROM (SELECT amt FROM per ORDER BY amt DESC LIMIT 50)), sum(amt), 2) FROM per"""
TOP_USER_PINCODES = """
    SELECT pincode, sum(registered_users) AS u FROM top_user_pincode GROUP BY pincode ORDER BY u DESC, pincode LIMIT 20"""
HOTSPOT_OVERLAP = """
    WITH v AS (SELECT pincode, row_number() OVER (ORDER BY sum(txn_amount) DESC, pincode) AS value_rank FROM top_transaction_pincode GROUP BY pincode),
         u AS (SELECT pincode, row_number() OVER (ORDER BY sum(registered_users) DESC, pincode) AS user_rank FROM top_user_pincode GROUP BY pincode)
    SELECT pincode, value_rank, user_rank FROM v JOIN u USING (pincode) WHERE value_rank <= 20 AND user_rank <= 20"""

# Insurance
INSURANCE_TOTALS = "SELECT sum(policy_count), sum(premium_amount) FROM agg_insurance"
TOP_INSURANCE_STATES = """
    SELECT state_display, sum(premium_amount) AS p, sum(policy_count) FROM agg_insurance JOIN dim_state USING (state)
    GROUP BY state_display ORDER BY p DESC, state_display LIMIT 10"""
INSURANCE_PENETRATION = """
    WITH i AS (SELECT state, sum(premium_amount) AS p FROM agg_insurance GROUP BY state),
         t AS (SELECT state, sum(txn_amount) AS a FROM agg_transaction GROUP BY state)
    SELECT state_display, pct(p, a, 3) AS share FROM i JOIN t USING (state) JOIN dim_state USING (state)
    ORDER BY share DESC NULLS LAST, state_display LIMIT 15"""
INSURANCE_YOY = """
    SELECT year, sum(premium_amount) AS p, growth(p, lag(p) OVER (ORDER BY year), 2) FROM agg_insurance GROUP BY year"""
INSURANCE_BY_STATE = """
    SELECT state_display, region, sum(premium_amount), sum(policy_count) FROM agg_insurance JOIN dim_state USING (state) GROUP BY state_display, region"""
VW_INSURANCE_STATE = """
    SELECT state_display, region, sum(policy_count), sum(premium_amount) FROM agg_insurance JOIN dim_state USING (state) GROUP BY state_display, region"""
INSURANCE_BY_REGION = "SELECT region, sum(premium_amount) FROM agg_insurance JOIN dim_state USING (state) GROUP BY region"
TOP_INSURANCE_DISTRICTS = """
    SELECT district, sum(premium_amount) AS p, sum(policy_count) FROM map_insurance GROUP BY district ORDER BY p DESC, district LIMIT 15"""
INSURANCE_VALUE_SHARE = "SELECT pct(sum(premium_amount), (SELECT sum(txn_amount) FROM agg_transaction), 3) FROM agg_insurance"
KPI_RATIOS = f"""
    SELECT coalesce(ratio(opens, users), 0), coalesce((SELECT ratio(sum(premium_amount), sum(policy_count)) FROM agg_insurance), 0)
    FROM ({LATEST_USER_TOTALS}) AS latest(users, opens)"""
REPORT_INSURANCE = f"""
    SELECT sum(premium_amount), sum(policy_count), (SELECT list(state_display ORDER BY p DESC, state_display) FROM (
        SELECT state_display, p FROM ({TOP_INSURANCE_STATES}) LIMIT 5))
    FROM agg_insurance"""
