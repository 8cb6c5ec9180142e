"""Summaries of spans of quarters, and the layout for lookup by value."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paylens.plans import catalog, dashboard, insights, reports, spans
from paylens.plans.lookup import LOOKUP_BY, store_for_lookup, store_lookup, warehouse_lookup
from paylens.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(spark, data_dir, request):
    warehouse = Warehouse.from_listings(spark, f"{data_dir}/{request.param}", persist=True)
    yield warehouse
    warehouse.release()


def test_spans_are_close_to_exact_answers(spark, wh):
    districts, amounts, pincodes = defaultdict(set), defaultdict(list), defaultdict(set)
    for r in wh.map_txn.collect():
        districts[r.year, r.quarter].add((r.state, r.district))
        amounts[r.year, r.quarter].append(float(r.txn_amount))
    for r in wh.top_pincodes.where("pincode IS NOT NULL").collect():
        pincodes[r.year, r.quarter].add(r.pincode)
    found = {tuple(r[:4]): r[4:] for r in spans.span_summary(spark, wh).collect()}
    assert found.keys() == {(*a, *b) for a in districts for b in districts if a <= b}
    for span, (rows, n_districts, n_pincodes, top_fifth) in found.items():
        inside = lambda held: [x for quarter, values in held.items() if span[:2] <= quarter <= span[2:] for x in values]
        values = sorted(inside(amounts))
        assert rows == len(values)
        assert n_districts == pytest.approx(len(set(inside(districts))), rel=0.05) and n_pincodes == pytest.approx(len(set(inside(pincodes))), rel=0.05)
        ranks = [i + 1 for i, v in enumerate(values) if v == top_fifth]
        assert ranks and min(abs(rank - 0.8 * rows) for rank in (ranks[0], ranks[-1])) <= 0.01 * rows + 1


def test_stored_quarters_stay(spark, wh, scratch):
    path = f"{scratch}/sketches"
    old = Warehouse(spark, lambda t: wh.table(t).where("year < 2022"))
    first = {(r.year, r.quarter): r for r in spans.add_quarters(spark, old, path).collect()}
    files = set(spark.read.parquet(path).inputFiles())
    after = {(r.year, r.quarter): r for r in spans.add_quarters(spark, wh, path).collect()}
    assert files < set(spark.read.parquet(path).inputFiles())
    assert first == {k: r for k, r in after.items() if k[0] < 2022} and len(after) == spans.quarter_sketches(wh).count()
    assert spans.spans(spans.read_sketches(spark, f"{scratch}/none")).count() == 0


def test_lookup_finds_exactly_its_rows(spark, wh):
    lookup = store_lookup(spark, wh)
    totals = lookup.totals().collect()
    for name, column in LOOKUP_BY.items():
        rows = wh.table(name).collect()
        counts = Counter(r[column] for r in rows)
        assert {r.value: r.row_count for r in totals if r.table_name == name} == counts
        for value in [*list(counts)[:2], "no such value"]:
            assert Counter(lookup.rows(name, value).collect()) == Counter(r for r in rows if r[column] == value)
    assert Counter(warehouse_lookup(spark, wh).collect()) == Counter(totals)


def test_lookup_leaves_most_blocks_unread(spark, scratch):
    pincodes = spark.range(200_000).select(
        F.lit("goa").alias("state"), F.lit(2023).alias("year"), F.lit(1).alias("quarter"), F.format_string("%06d", F.col("id") % 50_000 * 2).alias("pincode"), F.col("id").alias("txn_count"), F.lit(1).cast("decimal(20,2)").alias("txn_amount")
    )
    store_for_lookup(pincodes, "top_transaction_pincode", scratch + "/pincodes", block_bytes=64 << 10)
    for value, expected in (("031416", 4), ("031417", 0)):
        found = spark.read.parquet(scratch + "/pincodes").where(F.col("pincode") == value)
        assert len(found.collect()) == expected
        read = found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
        assert read < 20_000, read


def test_users_of_the_latest_quarter(spark, wh):
    last = max((r.year, r.quarter) for r in wh.users.collect())
    states = {r.state: r.state_display for r in wh.states.collect()}
    users = Counter()
    for r in wh.users.collect():
        if (r.year, r.quarter) == last and r.state in states:
            users[states[r.state]] += r.registered_users
    found = catalog.top_user_states(spark, wh, n=5, grain="quarter").collect()
    assert [tuple(r) for r in found] == sorted(users.items(), key=lambda x: (-x[1], x[0]))[:5]
    brands = Counter()
    last = max((r.year, r.quarter) for r in wh.devices.collect())
    for r in wh.devices.collect():
        if (r.year, r.quarter) == last:
            brands[r.brand] += r.user_count
    assert {r.brand: r.users for r in catalog.brand_share(spark, wh, grain="quarter").collect()} == brands
    counts = Counter()
    for r in wh.txn.collect():
        counts[states.get(r.state)] += r.txn_count
    for r in catalog.state_txn_per_user(spark, wh, grain="quarter").collect():
        if list(states.values()).count(r.state_display) == 1 and users[r.state_display]:
            assert r.txn_per_user == pytest.approx(counts[r.state_display] / users[r.state_display], abs=0.051)
    with pytest.raises(ValueError):
        catalog.brand_share(spark, wh, grain="month")


@pytest.mark.parametrize("query", [dashboard.kpi_summary, dashboard.kpi_ratios, reports.report_kpi_table, insights.brand_share_drift])
def test_documents_are_parsed_once(spark, data_dir, query):
    """What these queries read several times are stored deliveries, not the listing."""
    found = query(spark, f"{data_dir}/sf0.001")
    assert not [f for f in found.inputFiles() if f.endswith("_documents.parquet")] and found.count() > 0
