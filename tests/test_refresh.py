"""The refreshed warehouse equals a load of all files, and shares what did not change."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.plans import refresh
from paylens.sources import documents, sinks


def bag(df):
    return Counter(map(tuple, df.collect()))


def inputs(spark, source):
    return documents.read_listings(spark, source, tuple(documents.SECTIONS_BY_LISTING)), spark.read.parquet(f"{source}/state_registry.parquet")


def test_one_late_file_writes_its_period_only(spark, data_dir, scratch):
    listing, registry = inputs(spark, f"{data_dir}/sf0.001")
    refresh.apply_files(spark, listing, registry, scratch)
    # Made up for the test: a later delivery with one changed figure.
    body = '{"data": {"transactionData": [{"name": "Others", "paymentInstruments": [{"type": "TOTAL", "count": 7, "amount": 1.5}]}]}}'
    state = refresh.open_version(spark, scratch).txn.where("year = 2021 AND quarter = 2").first().state
    path = f"landing/20300101T000000Z/feed-001/aggregated/transaction/country/india/state/{state}/2021/2.json"
    late = spark.createDataFrame([(path, body.encode())], "path string, content binary").select(
        "path", F.lit("2030-01-01T00:00:00Z").cast("timestamp").alias("modification_time"), F.length("content").cast("long").alias("length"), "content", F.lit("late").alias("src_file"), F.lit(0).cast("long").alias("src_row")
    )
    before, after = refresh.apply_files(spark, late, registry, scratch)
    version = sinks.current_version(spark, scratch)
    assert {k for k in after if after[k] != before.get(k)} == {("agg_transaction", 2021, 2), ("aggregated/transaction", 2021, 2)}
    new = {t for t in os.listdir(f"{scratch}/data") if os.path.isdir(f"{scratch}/data/{t}/version={version}")}
    assert new == {"agg_transaction", "documents"}
    assert [d for d in os.listdir(f"{scratch}/data/agg_transaction/version={version}") if "=" in d] == ["year=2021"]
    rows = refresh.open_version(spark, scratch).txn.where((F.col("state") == state) & (F.col("year") == 2021) & (F.col("quarter") == 2)).collect()
    assert [(r.category, r.txn_count) for r in rows] == [("Others", 7)]
    # Figures that a new delivery only repeats are not written again.
    later = late.withColumn("modification_time", F.lit("2031-01-01T00:00:00Z").cast("timestamp"))
    same = refresh.apply_files(spark, later, registry, scratch)
    assert {k for k in same[1] if same[1][k] != same[0].get(k)} == {("aggregated/transaction", 2021, 2)}


def test_empty_source_and_failed_gate(spark, data_dir, scratch):
    listing, registry = inputs(spark, f"{data_dir}/sf0.001")
    assert refresh.apply_files(spark, listing.limit(0), registry, scratch, require_pass=True) == ({}, {})
    assert sinks.current_version(spark, scratch) is None
    before, after = refresh.apply_files(spark, listing.limit(0), registry, scratch)
    assert refresh.changes(spark, before, after).count() == 0
    assert refresh.open_version(spark, scratch).txn.count() == 0
