"""Write jobs and the incremental load, checked against the tables derived in memory."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from paylens.plans import jobs
from paylens.schemas import FACTS, TABLES
from paylens.sources import sinks
from paylens.streaming import incremental
from paylens.warehouse import Warehouse

import brute


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_warehouse_publishes_whole_version(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    target = f"{scratch}/wh"
    first = {r.table_name: r.row_count for r in jobs.ingest_warehouse(spark, source, target).collect()}
    assert set(first) == set(TABLES)
    derived = Warehouse.from_listings(spark, source)
    published = jobs.open_published(spark, target)
    for t in TABLES:
        assert first[t] == derived.table(t).count()
        assert bag(published.table(t)) == bag(derived.table(t))
    gate = jobs.last_verdict(spark, target).collect()[0]
    assert gate.total_rules == 20
    second = {r.table_name: r.row_count for r in jobs.ingest_warehouse(spark, source, target).collect()}
    assert second == first
    again = jobs.open_published(spark, target)
    assert bag(again.txn) == bag(published.txn)


def test_csv_snapshots_round_trip(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    counts = {r.table_name: r.row_count for r in jobs.export_csv_snapshots(spark, source, scratch).collect()}
    derived = Warehouse.from_listings(spark, source)
    run = os.listdir(scratch)[0]
    for t in jobs.SNAPSHOT_TABLES:
        back = sinks.read_csv_snapshot(spark, f"{scratch}/{run}/{t}", t)
        assert counts[t] == derived.table(t).count()
        assert bag(back) == bag(derived.table(t))


def test_layout_partitions_by_period(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    parts = {r.table_name: r.partitions for r in jobs.warehouse_layout(spark, source, scratch).collect()}
    derived = Warehouse.from_listings(spark, source)
    for t in FACTS:
        assert parts[t] == derived.table(t).select("year", "quarter").distinct().count()


def test_incremental_load_equals_batch_load(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    table = pq.read_table(f"{source}/aggregated_documents.parquet").to_pandas()
    # Shuffled arrival: older deliveries may land after newer ones.
    table = table.sample(frac=1.0, random_state=11).reset_index(drop=True)
    chunks = [table.iloc[i::3] for i in range(3)]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), f"{landing}/aggregated_documents-{i}.parquet")
    incremental.run_until_caught_up(spark, landing, ("aggregated_documents",), out, ckpt, max_files_per_trigger=1)
    # Restart on the same checkpoint after one more file lands.
    pq.write_table(pa.Table.from_pandas(chunks[2], preserve_index=False), f"{landing}/aggregated_documents-2.parquet")
    incremental.run_until_caught_up(spark, landing, ("aggregated_documents",), out, ckpt, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    incremental.run_until_caught_up(spark, landing, ("aggregated_documents",), out, ckpt)
    derived = Warehouse.from_listings(spark, source)
    for fact in ("agg_transaction", "agg_user", "agg_user_device", "agg_insurance"):
        assert bag(incremental.read_fact(spark, out, fact)) == bag(derived.table(fact))


def test_late_file_adds_only_its_own_rows_and_compaction_keeps_all(spark, data_dir, scratch):
    name, landing, out, ckpt = "aggregated_documents", f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    table = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet").to_pandas()
    pq.write_table(pa.Table.from_pandas(table, preserve_index=False), f"{landing}/{name}-0.parquet")
    incremental.run_until_caught_up(spark, landing, (name,), out, ckpt)
    before = bag(incremental.read_fact(spark, out, "agg_transaction"))
    # A made-up correction of one file, delivered after all others.
    one = table[table["path"].str.contains("/aggregated/transaction/")].head(1).copy()
    one["content"] = [b'{"data": {"transactionData": [{"name": "X", "paymentInstruments": [{"count": 7, "amount": 1}]}]}}']
    one["modification_time"] = table["modification_time"].max() + (table["modification_time"].max() - table["modification_time"].min())
    pq.write_table(pa.Table.from_pandas(one, preserve_index=False), f"{landing}/{name}-1.parquet")
    incremental.run_until_caught_up(spark, landing, (name,), out, ckpt)
    first, second = incremental.live_commits(spark, out, name)
    added = spark.read.parquet(f"{out}/agg_transaction/commit_id={second}").collect()
    assert [(r.category, r.txn_count) for r in added] == [("X", 7)]
    key = tuple(added[0])[:3]
    after = Counter({row: n for row, n in before.items() if row[:3] != key}) + Counter([tuple(added[0])])
    assert bag(incremental.read_fact(spark, out, "agg_transaction")) == after
    incremental.compact(spark, out, name)
    assert len(incremental.live_commits(spark, out, name)) == 1
    assert bag(incremental.read_fact(spark, out, "agg_transaction")) == after
    # The old delivery, read once more, changes nothing.
    pq.write_table(pa.Table.from_pandas(table, preserve_index=False), f"{landing}/{name}-2.parquet")
    incremental.run_until_caught_up(spark, landing, (name,), out, ckpt)
    assert bag(incremental.read_fact(spark, out, "agg_transaction")) == after


def test_empty_tables_are_written_and_readable(spark, scratch):
    from paylens.schemas import schema_of

    empty = spark.createDataFrame([], schema_of("agg_transaction"))
    sinks.write_by_period(empty, f"{scratch}/agg_transaction")
    sinks.write_table(spark.createDataFrame([], schema_of("dim_state")), f"{scratch}/dim_state")
    counts = {r.table_name: r.row_count for r in sinks.row_counts(spark, {
        "agg_transaction": f"{scratch}/agg_transaction", "dim_state": f"{scratch}/dim_state"}).collect()}
    assert counts == {"agg_transaction": 0, "dim_state": 0}
    wh = Warehouse.open(spark, scratch)
    assert wh.txn.columns == [f.name for f in schema_of("agg_transaction").fields]
    assert wh.txn.count() == 0


def test_all_sections_stream_equals_batch_load(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    report = {r.table_name: r.row_count for r in incremental.stream_ingest_all_sections(spark, source, scratch).collect()}
    derived = Warehouse.from_listings(spark, source)
    for fact in FACTS:
        current = incremental.read_fact(spark, f"{scratch}/tables", fact)
        assert bag(current) == bag(derived.table(fact))
        assert report[fact] == derived.table(fact).count()
