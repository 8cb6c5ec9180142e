"""Heavy hitters keep their promises on lists with far more keys than counters."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.operators import heavy_hitters as hh


@pytest.mark.parametrize("share, error", [(0.01, 0.005), (0.03, 0.001), (0.02, 0.5)])
def test_heavy_keys_are_found_and_light_ones_are_not(spark, share, error):
    rng = np.random.default_rng(5)
    # Made-up sales: a few frequent keys, some of them null, among 20,000 rare ones.
    keys = np.where(rng.random(60_000) < 0.5, rng.zipf(1.6, 60_000) % 40, rng.integers(100, 20_000, 60_000))
    rows = [(None if k == 2 else str(k), float(w)) for k, w in zip(keys, rng.integers(0, 50, 60_000), strict=True)]
    sums = defaultdict(float)
    for k, w in rows:
        sums[k] += w
    total = sum(sums.values())
    df = spark.createDataFrame(rows, "k string, w double").repartition(7)
    got = {r.k: r.weight for r in hh.heavy_hitters(df, "k", F.col("w"), share, error).collect()}
    assert {k for k, w in sums.items() if w >= share * total} <= got.keys()
    for k, w in got.items():
        assert sums[k] >= share * total / 2
        assert sums[k] - error * total <= w <= sums[k] + 1e-6


def test_a_task_never_holds_more_than_its_counters():
    batches = [pa.record_batch([pa.array([str(i) for i in range(s, s + 1000)]), pa.array(np.ones(1000))], names=["k", "w"]) for s in range(0, 50_000, 1000)]
    out = pa.Table.from_batches(hh._summaries(iter(batches), 100))
    assert len(out) <= 101
    assert out["missed"].to_numpy().sum() <= 50_000 / 100


def test_empty_and_weightless_tables(spark):
    for rows in ([], [("a", 0.0), (None, None)]):
        assert hh.heavy_hitters(spark.createDataFrame(rows, "k string, w double"), "k", F.col("w"), 0.1, 0.1).collect() == []
