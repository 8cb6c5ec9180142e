"""Oversight queries and latest-quarter questions against plain Python over the same inputs."""

from collections import defaultdict
from decimal import Decimal

import brute
import pytest

from paylens.plans import insights, oversight

SOURCES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SOURCES)
def source(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, brute.tables(folder), {r["state"]: r["state_display"] for r in brute.rows_of(f"{folder}/state_registry.parquet")}


def sums(rows, key, *values):
    out = defaultdict(lambda: [0] * len(values))
    for r in rows:
        for i, v in enumerate(values):
            out[key(r)][i] += r[v]
    return out


def near(a, b):
    return a is None and b is None or a == pytest.approx(b, rel=1e-9, abs=1e-6)


def latest(rows):
    period = max((r[1], r[2]) for r in rows if 1 <= r[2] <= 4)
    return [r for r in rows if (r[1], r[2]) == period]


def test_districts_are_held_against_their_state(spark, source):
    folder, tables, _ = source
    found = {(r.measure, r.state, r.year, r.quarter): r for r in oversight.reconcile_districts(spark, folder).collect()}
    wanted = {}
    for (agg, by_district), measures in oversight.MIRRORED.items():
        for side, table in enumerate((agg, by_district)):
            width = len(tables[table][0])
            for key, values in sums(tables[table], lambda r: r[:3], width - 2, width - 1).items():
                for measure, value in zip(measures, values, strict=True):
                    wanted.setdefault((measure, *key), [None, None])[side] = value
    assert found.keys() == wanted.keys()
    for key, (state, district) in wanted.items():
        r = found[key]
        assert (r.state_total, r.district_total) == (state, district)
        gap = None if state is None or district is None or not state else float(100 * Decimal(district - state) / Decimal(state))
        assert near(r.gap_pct, gap)


def test_quarters_are_complete_once_every_state_arrived(spark, source):
    folder, _, registry = source
    first = {}
    for listing in ("aggregated_documents", "map_documents", "top_documents"):
        for r in brute.rows_of(f"{folder}/{listing}.parquet"):
            key = brute.locate(r["path"])
            if key and key[1] in registry and 1 <= key[3] <= 4 and brute.classify(r["content"])[0] == "ok":
                first[key] = min(first.get(key, r["modification_time"]), r["modification_time"])
    wanted = defaultdict(list)
    for (section, _, year, quarter), at in first.items():
        wanted[section, year, quarter].append(at.replace(tzinfo=None))
    found = {(r.section, r.year, r.quarter): r for r in oversight.period_readiness(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for key, times in wanted.items():
        r = found[key]
        assert (r.expected, r.delivered, r.missing, r.first_arrival) == (len(registry), len(times), len(registry) - len(times), min(times))
        assert r.complete_at == (None if r.missing else max(times))


def test_every_dropped_row_has_its_reason(spark, source):
    folder, _, _ = source
    found = defaultdict(list)
    for r in oversight.rejected_measures(spark, folder).collect():
        found[r.table_name].append((r.state, r.year, r.quarter, r.item, r.measure, r.reason))
    docs = {}
    for listing in ("aggregated_documents", "map_documents", "top_documents"):
        docs.update(brute.chosen(brute.rows_of(f"{folder}/{listing}.parquet")))

    def reason(held, field):
        value = brute.measure(held, field)
        if value is None:
            return "null" if held[field] is None else "not a number"
        return "negative" if value < 0 else None

    wanted = defaultdict(list)
    for (section, *key), payload in docs.items():
        if section == "aggregated/transaction":
            for item in brute.items(payload, "transactionData"):
                held = brute.first(item, "paymentInstruments")
                for measure, field in (("txn_count", "count"), ("txn_amount", "amount")):
                    if why := reason(held, field):
                        wanted["agg_transaction"].append((*key, brute.text(item, "name", None), measure, why))
        if section == "map/user/hover" and isinstance(payload.get("hoverData"), dict):
            for name, held in payload["hoverData"].items():
                for measure, field in (("registered_users", "registeredUsers"), ("app_opens", "appOpens")):
                    if why := reason(held, field):
                        wanted["map_user"].append((*key, brute.district(name), measure, why))
    for table in ("agg_transaction", "map_user"):
        assert sorted(found[table], key=str) == sorted(wanted[table], key=str)


def test_latest_quarter_user_base(spark, source):
    folder, tables, registry = source
    states = sums([r for r in latest(tables["agg_user"]) if r[0] in registry], lambda r: registry[r[0]], 3)
    brands = sums(latest(tables["agg_user_device"]), lambda r: r[3], 4)
    found = {(r.kind, r.name): (r.users, r.pct) for r in insights.latest_quarter_user_base(spark, folder).collect()}
    assert {k: u for k, (u, _) in found.items()} == {("state", n): v[0] for n, v in states.items()} | {("brand", n): v[0] for n, v in brands.items()}
    for kind, groups in (("state", states), ("brand", brands)):
        whole = sum(v[0] for v in groups.values())
        assert all(found[kind, n][1] == pytest.approx(100 * v[0] / whole, abs=0.00501) for n, v in groups.items())


def test_state_growth_targets(spark, source):
    folder, tables, registry = source
    rows = tables["agg_transaction"]
    y0, y1 = min(r[1] for r in rows), max(r[1] for r in rows)
    by_year = sums(rows, lambda r: (r[0], r[1]), 5)
    n0, n1 = (float(sum(v[0] for (_, y), v in by_year.items() if y == year)) for year in (y0, y1))
    found = {r.state: r for r in insights.state_growth_targets(spark, folder).collect()}
    assert found.keys() == {r[0] for r in rows} & registry.keys()
    for state, r in found.items():
        first, last = (by_year[state, y][0] if (state, y) in by_year else None for y in (y0, y1))
        assert (r.first_amount, r.last_amount) == (first, last)
        target = None if first is None else float(first) * n1 / n0
        assert near(r.target_amount, target)
        assert r.below_target == (None if target is None or last is None else float(last) < target)
        assert near(r.cagr_pct, None if not first or last is None or y0 == y1 else 100 * ((float(last) / float(first)) ** (1 / (y1 - y0)) - 1))


def test_district_insurance_gap(spark, source):
    folder, tables, _ = source
    key = lambda r: (r[0], r[3].removesuffix(" District"))
    users, policies = sums(latest(tables["map_user"]), key, 4), sums(tables["map_insurance"], key, 4)
    held = {k: policies[k][0] if k in policies else 0 for k in users}
    rate = sum(held.values()) / sum(v[0] for v in users.values())
    found = {(r.state, r.district): r for r in insights.district_insurance_gap(spark, folder).collect()}
    assert {k: (r.users, r.policies) for k, r in found.items()} == {k: (v[0], held[k]) for k, v in users.items()}
    assert all(near(r.gap, users[k][0] * rate - held[k]) for k, r in found.items())
