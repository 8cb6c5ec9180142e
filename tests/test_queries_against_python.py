"""Catalogue queries against answers computed in plain Python from the
independent reading of the listings (tests/brute.py)."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import brute
from paylens.plans import catalog, dashboard, reports
from paylens.warehouse import Warehouse


def r(x, places):
    """Round a double half away from zero, as the queries do."""
    if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
        return None
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP))


def pct(num, den, places):
    if num is None or den is None or float(den) == 0:
        return None
    return r(100.0 * float(num) / float(den), places)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    source = f"{data_dir}/{request.param}"
    facts = brute.tables(source)
    registry = {row["state"]: row for row in pq.read_table(f"{source}/state_registry.parquet").to_pylist()}
    wh = Warehouse.from_listings(spark, source, persist=True)
    yield wh, facts, registry
    wh.release()


def sums(rows, key, val):
    out = defaultdict(lambda: Decimal(0))
    for row in rows:
        out[key(row)] += val(row)
    return dict(out)


def rows_of(df):
    return [tuple(x) for x in df.collect()]


def test_national_totals(spark, case):
    wh, facts, _ = case
    t = facts["agg_transaction"]
    assert rows_of(catalog.national_totals(spark, wh)) == [(sum(x[5] for x in t), sum(x[4] for x in t))]


def test_state_rank_and_share(spark, case):
    wh, facts, reg = case
    t = facts["agg_transaction"]
    per = sums([x for x in t if x[0] in reg], lambda x: reg[x[0]]["state_display"], lambda x: x[5])
    total = sum(x[5] for x in t)
    want_rank = {s: (a, 1 + sum(1 for b in per.values() if b > a)) for s, a in per.items()}
    got = {row.state_display: (row.txn_amount, row.value_rank) for row in catalog.state_rank(spark, wh).collect()}
    assert got == want_rank
    got_share = {row.state_display: row.market_share_pct for row in catalog.state_market_share(spark, wh).collect()}
    assert got_share == {s: pct(a, total, 2) for s, a in per.items()}
    joined_total = sum(per.values())
    got_pareto = {row.state_display: (row.running_value, row.cumulative_pct) for row in catalog.state_pareto(spark, wh).collect()}
    want_pareto = {}
    for s, a in per.items():
        run = sum(b for b in per.values() if b >= a)
        want_pareto[s] = (run, pct(run, joined_total, 2))
    assert got_pareto == want_pareto


def test_top_and_bottom_states(spark, case):
    wh, facts, reg = case
    per = sums([x for x in facts["agg_transaction"] if x[0] in reg], lambda x: reg[x[0]]["state_display"], lambda x: x[5])
    top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    low = sorted(per.items(), key=lambda kv: (kv[1], kv[0]))[:10]
    assert [(row.state_display, row.txn_amount) for row in catalog.top_states(spark, wh).collect()] == top
    assert [(row.state_display, row.txn_amount) for row in catalog.bottom_states(spark, wh).collect()] == low


def test_national_qoq_and_cagr(spark, case):
    wh, facts, _ = case
    q = sorted(sums(facts["agg_transaction"], lambda x: (x[1], x[2]), lambda x: x[5]).items())
    want = []
    for i, ((y, qq), a) in enumerate(q):
        prev = q[i - 1][1] if i else None
        want.append((y, qq, a, prev, pct(a - prev, prev, 2) if prev is not None else None))
    assert rows_of(catalog.national_qoq(spark, wh).orderBy("year", "quarter")) == want
    years = sorted(sums(facts["agg_transaction"], lambda x: x[1], lambda x: x[5]).items())
    (y0, a0), (y1, a1) = years[0], years[-1]
    want_cagr = None if y1 == y0 or a0 == 0 else r(100.0 * ((float(a1) / float(a0)) ** (1.0 / (y1 - y0)) - 1), 2)
    assert rows_of(catalog.national_cagr(spark, wh)) == [(want_cagr,)]


def test_district_quintile_share(spark, case):
    wh, facts, _ = case
    pairs = sorted(sums(facts["map_transaction"], lambda x: (x[0], x[3]), lambda x: x[5]).values(), reverse=True)
    k = math.ceil(len(pairs) / 5)
    assert rows_of(catalog.district_quintile_share(spark, wh)) == [(pct(sum(pairs[:k]), sum(pairs), 2),)]
    k5 = len(pairs) // 5
    row = reports.report_district_pareto(spark, wh).collect()[0]
    assert row.pareto_dist == pct(sum(pairs[:k5]), sum(pairs), 2)
    assert row.n_districts == len(pairs)


def test_state_top_districts(spark, case):
    wh, facts, reg = case
    per = sums(facts["map_transaction"], lambda x: (x[0], x[3]), lambda x: x[5])
    want = set()
    by_state = defaultdict(list)
    for (s, d), a in per.items():
        by_state[s].append((d, a))
    for s, lst in by_state.items():
        if s not in reg:
            continue
        for d, a in sorted(lst, key=lambda da: (-da[1], da[0]))[:3]:
            want.add((reg[s]["state_display"], d, a))
    assert set(rows_of(catalog.state_top_districts(spark, wh))) == want


def test_brand_share_latest_year(spark, case):
    wh, facts, _ = case
    d = facts["agg_user_device"]
    y = max(x[1] for x in d)
    latest = [x for x in d if x[1] == y]
    total = sum(x[4] for x in latest)
    per = defaultdict(int)
    for x in latest:
        per[x[3]] += x[4]
    assert set(rows_of(catalog.brand_share(spark, wh))) == {(b, u, pct(u, total, 2)) for b, u in per.items()}


def test_kpi_summary_filters(spark, case):
    wh, facts, _ = case
    t, i, u = facts["agg_transaction"], facts["agg_insurance"], facts["agg_user"]
    lq = max((x[1], x[2]) for x in u)
    ru = sum(x[3] for x in u if (x[1], x[2]) == lq)
    ao = sum(x[4] for x in u if (x[1], x[2]) == lq)
    for year, quarter in [(None, None), (2022, None), (None, 3), (2021, 2), (1900, None)]:

        def keep(x, year=year, quarter=quarter):
            return (not year or x[1] == year) and (not quarter or x[2] == quarter)

        tv = sum((x[5] for x in t if keep(x)), Decimal(0))
        tc = sum(x[4] for x in t if keep(x))
        want = (
            float(tv), tc, float(tv) / tc if tc else 0.0, ru, ao,
            float(sum((x[4] for x in i if keep(x)), Decimal(0))), sum(x[3] for x in i if keep(x)),
        )
        got = rows_of(dashboard.kpi_summary(spark, wh, year=year, quarter=quarter))[0]
        assert got == pytest.approx(want)


def test_state_ranking_shares_total_100(spark, case):
    wh, _, _ = case
    shares = [row.market_share_pct for row in dashboard.state_ranking(spark, wh).collect()]
    assert sum(shares) == pytest.approx(100.0, abs=1.0)


@pytest.mark.parametrize("year,quarter", [(None, None), (2022, None), (None, 4), (2020, 2), (1900, None)])
def test_state_ranking_with_filters(spark, case, year, quarter):
    wh, facts, reg = case

    def keep(x):
        return (not year or x[1] == year) and (not quarter or x[2] == quarter)

    rows = [x for x in facts["agg_transaction"] if keep(x) and x[0] in reg]
    amt = sums(rows, lambda x: (reg[x[0]]["state_display"], reg[x[0]]["region"]), lambda x: x[5])
    cnt = sums(rows, lambda x: (reg[x[0]]["state_display"], reg[x[0]]["region"]), lambda x: Decimal(x[4]))
    total = sum(amt.values())
    want = {}
    for k, a in amt.items():
        rank = 1 + sum(1 for b in amt.values() if b > a)
        c = int(cnt[k])
        want[k] = (a, c, pct(a, total, 2), rank, r(float(a) / c, 2) if c else None)
    got = {
        (row.state, row.region): (row.txn_amount, row.txn_count, row.market_share_pct, row.rank, row.avg_ticket)
        for row in dashboard.state_ranking(spark, wh, year=year, quarter=quarter).collect()
    }
    assert got == want


@pytest.mark.parametrize("year,quarter", [(None, None), (2021, None), (None, 1)])
def test_top_districts_with_filters(spark, case, year, quarter):
    wh, facts, _ = case

    def keep(x):
        return (not year or x[1] == year) and (not quarter or x[2] == quarter)

    per = sums([x for x in facts["map_transaction"] if keep(x)], lambda x: x[3], lambda x: x[5])
    want = [d for d, _ in sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:15]]
    got = [row.district for row in dashboard.top_districts(spark, wh, year=year, quarter=quarter).collect()]
    assert got == want


def test_views_and_procedure(spark, case):
    from paylens.plans import views

    wh, facts, reg = case
    t = facts["agg_transaction"]
    per = sums([x for x in t if x[0] in reg], lambda x: (x[0], x[1], x[2]), lambda x: x[5])
    got = {(row.state, row.year, row.quarter): row.txn_amount for row in views.vw_state_txn_summary(spark, wh).collect()}
    assert got == per
    y, q = max((x[1], x[2]) for x in t)
    period = sums([x for x in t if (x[1], x[2]) == (y, q) and x[0] in reg], lambda x: reg[x[0]]["state_display"], lambda x: x[5])
    want = sorted(period.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got_sp = [(row.state_display, row.txn_amount) for row in views.sp_top_states(spark, wh, year=y, quarter=q, limit=3).collect()]
    assert got_sp == want
    assert views.sp_top_states(spark, wh, year=1900, quarter=1, limit=3).count() == 0
