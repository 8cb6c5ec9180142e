"""Report figures, business questions and approximate queries against
plain-Python answers computed from the independent reading of the listings."""

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from paylens.plans import approx, catalog, insights, reports
from paylens.warehouse import Warehouse
from test_queries_against_python import pct, r, sums


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    source = f"{data_dir}/{request.param}"
    facts = brute.tables(source)
    registry = {row["state"]: row for row in pq.read_table(f"{source}/state_registry.parquet").to_pylist()}
    wh = Warehouse.from_listings(spark, source, persist=True)
    yield wh, facts, registry
    wh.release()


def test_report_headline(spark, case):
    wh, facts, _ = case
    t = facts["agg_transaction"]
    years = sorted(sums(t, lambda x: x[1], lambda x: x[5]).items())
    row = reports.report_headline(spark, wh).collect()[0]
    assert row.total_value == sum(x[5] for x in t)
    assert (row.y_first, row.y_last) == (years[0][0], years[-1][0])
    assert row.yoy_last == pct(years[-1][1] - years[-2][1], years[-2][1], 2)
    n = len(years)
    assert row.cagr == r(100.0 * ((float(years[-1][1]) / float(years[0][1])) ** (1.0 / (n - 1)) - 1), 2)
    lq = max((x[1], x[2]) for x in t)
    assert row.lq_label == f"Q{lq[1]} {lq[0]}"
    assert row.lq_value == sum(x[5] for x in t if (x[1], x[2]) == lq)


def test_report_state_concentration(spark, case):
    wh, facts, reg = case
    t = facts["agg_transaction"]
    per = sums([x for x in t if x[0] in reg], lambda x: reg[x[0]]["state_display"], lambda x: x[5])
    order = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))
    total = sum(x[5] for x in t)
    row = reports.report_state_concentration(spark, wh).collect()[0]
    assert row.top_state == order[0][0]
    assert row.top5_share == pct(sum(a for _, a in order[:5]), total, 2)
    assert row.top10_share == pct(sum(a for _, a in order[:10]), total, 2)
    assert row.bottom_states == [s for s, _ in order[-5:]]


def test_report_users(spark, case):
    wh, facts, _ = case
    u, d = facts["agg_user"], facts["agg_user_device"]
    lq = max((x[1], x[2]) for x in u)
    users = sum(x[3] for x in u if (x[1], x[2]) == lq)
    opens = sum(x[4] for x in u if (x[1], x[2]) == lq)
    y = max(x[1] for x in d)
    per = defaultdict(int)
    for x in d:
        if x[1] == y:
            per[x[3]] += x[4]
    total = sum(per.values())
    top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:3]
    row = reports.report_users(spark, wh).collect()[0]
    assert (row.users, row.opens, row.opu) == (users, opens, r(opens / users, 1))
    assert [(b.brand, b.pct) for b in row.top_brands] == [(b, pct(c, total, 1)) for b, c in top]


def test_hierarchy_children_sum_to_parent(spark, case):
    wh, _, _ = case
    rows = reports.hierarchy_totals(spark, wh).collect()
    country = [x.txn_amount for x in rows if x.level == "country"]
    regions = {x.region: x.txn_amount for x in rows if x.level == "region"}
    states = defaultdict(lambda: Decimal(0))
    for x in rows:
        if x.level == "state":
            states[x.region] += x.txn_amount
    assert country == [sum(regions.values())]
    assert dict(states) == regions


def test_category_pivot(spark, case):
    wh, facts, _ = case
    names = catalog.PIVOT_CATEGORIES
    want = {}
    for y in {x[1] for x in facts["agg_transaction"]}:
        want[y] = tuple(
            sum((x[5] for x in facts["agg_transaction"] if x[1] == y and x[3] == v), Decimal("0.00")) for v in names.values()
        )
    got = {row.year: tuple(row[c] for c in names) for row in catalog.category_pivot(spark, wh).collect()}
    assert got == want


def test_district_median_gap(spark, case):
    wh, facts, _ = case
    pairs = list(sums(facts["map_transaction"], lambda x: (x[0], x[3]), lambda x: x[5]).values())
    med = statistics.median(float(a) for a in pairs)
    row = insights.district_median_gap(spark, wh).collect()[0]
    assert row.median_amt == pytest.approx(med)
    assert row.top_amt == pytest.approx(float(max(pairs)))


def test_signup_heavy_engagement_light(spark, case):
    wh, facts, reg = case
    u = facts["agg_user"]
    y = max(x[1] for x in u)
    ru, ao = defaultdict(int), defaultdict(int)
    for x in u:
        if x[1] == y and x[0] in reg:
            ru[reg[x[0]]["state_display"]] += x[3]
            ao[reg[x[0]]["state_display"]] += x[4]
    opu = {s: ao[s] / ru[s] for s in ru if ru[s]}
    med_ru = statistics.median(ru.values())
    med_opu = statistics.median(opu.values())
    want = {s for s in ru if ru[s] >= med_ru and s in opu and opu[s] < med_opu}
    got = {row.state_display for row in insights.signup_heavy_engagement_light(spark, wh).collect()}
    assert got == want


def test_value_vs_user_growth(spark, case):
    wh, facts, _ = case
    v = sorted(sums(facts["agg_transaction"], lambda x: x[1], lambda x: x[5]).items())
    q = defaultdict(int)
    for x in facts["agg_user"]:
        q[(x[1], x[2])] += x[3]
    uy = defaultdict(int)
    for (y, _), n in q.items():
        uy[y] = max(uy[y], n)
    u = sorted(uy.items())
    got = {row.year: (row.value_yoy_pct, row.users_yoy_pct) for row in insights.value_vs_user_growth(spark, wh).collect()}
    for i, (y, a) in enumerate(v):
        assert got[y][0] == (pct(a - v[i - 1][1], v[i - 1][1], 2) if i else None)
    for i, (y, n) in enumerate(u):
        assert got[y][1] == (pct(n - u[i - 1][1], u[i - 1][1], 2) if i else None)


def test_approximate_queries_within_bounds(spark, case):
    wh, facts, _ = case
    mt, tp = facts["map_transaction"], facts["top_transaction_pincode"]
    row = approx.approx_coverage_counts(spark, wh).collect()[0]
    exact = {
        "districts": len({(x[0], x[3]) for x in mt}),
        "district_names": len({x[3] for x in mt}),
        "pincodes": len({x[3] for x in tp}),
        "states": len({x[0] for x in mt}),
    }
    for k, n in exact.items():
        assert abs(row[k] - n) <= 0.05 * n
    per = sums(tp, lambda x: x[3], lambda x: x[5])
    total = float(sum(per.values()))
    got = {x.pincode: x.est_amt for x in approx.approx_top_pincodes(spark, wh).collect()}
    for p, a in per.items():
        if float(a) >= 0.001 * total:
            assert p in got
    for p, est in got.items():
        assert float(per[p]) >= 0.0005 * total
        assert abs(est - float(per[p])) <= 0.0005 * total
    pairs = sums(mt, lambda x: (x[0], x[3]), lambda x: x[5])
    by_state = defaultdict(list)
    for (s, _), a in pairs.items():
        by_state[s].append(float(a))
    for q in approx.approx_district_value_quantiles(spark, wh).collect():
        vals = sorted(by_state[q.state])
        n = len(vals)
        assert q.n_districts == n
        for p, est in ((0.5, q.p50), (0.9, q.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_added_insights(spark, case):
    wh, facts, _ = case
    t, mt, mi = facts["agg_transaction"], facts["map_transaction"], facts["map_insurance"]
    amt = sums(t, lambda x: x[3], lambda x: x[5])
    cnt = sums(t, lambda x: x[3], lambda x: Decimal(x[4]))
    ta, tc = sum(amt.values()), sum(cnt.values())
    got = {row.category: (row.value_share_pct, row.volume_share_pct) for row in insights.category_volume_vs_value(spark, wh).collect()}
    assert got == {c: (pct(amt[c], ta, 2), pct(cnt[c], tc, 2)) for c in amt}

    pairs = sums(mt, lambda x: (x[0], x[3]), lambda x: x[5])
    total = sum(pairs.values())
    got = {(row.state, row.district): row.running_value for row in insights.district_pareto(spark, wh).collect()}
    assert got == {k: sum(b for b in pairs.values() if b >= a) for k, a in pairs.items()}
    assert max(got.values()) == total

    prem = sums(mi, lambda x: (x[0], x[3]), lambda x: x[5])
    pol = sums(mi, lambda x: (x[0], x[3]), lambda x: Decimal(x[4]))
    avg = {k: float(prem[k]) / float(pol[k]) for k in prem if pol[k] > 0}
    want = [k for k, _ in sorted(avg.items(), key=lambda kv: (-kv[1], kv[0]))[:15]]
    got = [(row.state, row.district) for row in insights.top_avg_premium_districts(spark, wh).collect()]
    assert got == want


def test_per_state_series_and_brand_mix(spark, case):
    wh, facts, _ = case
    per = sums(facts["agg_transaction"], lambda x: (x[0], x[1], x[2]), lambda x: x[5])
    by_state = defaultdict(list)
    for (s, y, q), a in per.items():
        by_state[s].append(((y, q), a))
    want = {}
    for s, series in by_state.items():
        series.sort()
        for i, ((y, q), a) in enumerate(series):
            prev = series[i - 1][1] if i else None
            want[(s, y, q)] = (a, pct(a - prev, prev, 2) if prev is not None else None)
    got = {(row.state, row.year, row.quarter): (row.amt, row.qoq_pct) for row in insights.state_qoq_all(spark, wh).collect()}
    assert got == want

    d = facts["agg_user_device"]
    y = max(x[1] for x in d)
    users, totals = defaultdict(int), defaultdict(int)
    for x in d:
        if x[1] == y:
            users[(x[0], x[3])] += x[4]
            totals[x[0]] += x[4]
    want = {k: (u, pct(u, totals[k[0]], 2)) for k, u in users.items()}
    got = {(row.state, row.brand): (row.users, row.pct) for row in insights.brand_share_by_state(spark, wh).collect()}
    assert got == want


def test_growth_leaders_and_persistent_pincodes(spark, case):
    wh, facts, reg = case
    mt = facts["map_transaction"]
    y0, y1 = min(x[1] for x in mt), max(x[1] for x in mt)
    first = sums([x for x in mt if x[1] == y0], lambda x: (x[0], x[3]), lambda x: x[5])
    last = sums([x for x in mt if x[1] == y1], lambda x: (x[0], x[3]), lambda x: x[5])
    best = {}
    for (s, d), f in first.items():
        if f <= 0:
            continue
        g = pct(last[(s, d)] - f, f, 1) if (s, d) in last else None
        key = (g is None, -(g or 0), d)
        if s not in best or key < best[s][0]:
            best[s] = (key, d, g)
    want = {(reg[s]["state_display"], d, g) for s, (_, d, g) in best.items() if s in reg}
    assert set(tuple(r) for r in insights.district_growth_leaders(spark, wh).collect()) == want

    quarters = defaultdict(set)
    for x in facts["top_transaction_pincode"]:
        quarters[x[3]].add((x[1], x[2]))
    order = sorted(((p, len(q)) for p, q in quarters.items()), key=lambda pq: (-pq[1], pq[0]))[:20]
    assert [tuple(r) for r in insights.pincode_persistence(spark, wh).collect()] == order


def test_region_insurance_uptake(spark, case):
    wh, facts, reg = case
    prem = sums(facts["agg_insurance"], lambda x: (x[0], x[1]), lambda x: x[4])
    pol = sums(facts["agg_insurance"], lambda x: (x[0], x[1]), lambda x: Decimal(x[3]))
    last = {}
    for x in facts["agg_user"]:
        k = (x[0], x[1])
        if k not in last or x[2] > last[k][0]:
            last[k] = (x[2], x[3])
    agg = defaultdict(lambda: [Decimal(0), 0, 0])
    for k in prem:
        if k in last and k[0] in reg:
            a = agg[(reg[k[0]]["region"], k[1])]
            a[0] += prem[k]
            a[1] += int(pol[k])
            a[2] += last[k][1]
    got = {(r.region, r.year): (r.premium, r.policies, r.premium_per_user) for r in insights.region_insurance_uptake(spark, wh).collect()}
    want = {k: (p, n, float(p) / u if u else None) for k, (p, n, u) in agg.items()}
    assert got.keys() == want.keys()
    for k, (p, n, v) in want.items():
        assert got[k][:2] == (p, n)
        assert got[k][2] == pytest.approx(v)
