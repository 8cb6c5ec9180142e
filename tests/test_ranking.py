"""Whole-table orderings computed through the value ladder, against brute force."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from paylens.operators import ranking


@pytest.fixture(scope="module")
def values():
    rnd = random.Random(7)
    vals = [
        rnd.choice([0.0, 1.0, 5.0, 5.0, 10.0, 999.5, 1000.0, 1e6, -3.0, -3.0, 12345678.25])
        if i % 3
        else round(rnd.uniform(-1e7, 1e9), 2)
        for i in range(400)
    ]
    return vals + [None, None]


@pytest.fixture(scope="module")
def frame(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, v double")


def test_rank_desc(frame, values):
    present = [v for v in values if v is not None]
    got = {r.id: r["rank"] for r in ranking.rank_desc(frame, "v").collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else 1 + sum(1 for w in present if w > v))


def test_running_share(frame, values):
    present = [v for v in values if v is not None]
    got = {r.id: r.running_value for r in ranking.running_share(frame, "v").collect()}
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == pytest.approx(sum(w for w in present if w >= v), rel=1e-12, abs=1e-6)


@pytest.mark.parametrize("k", [0, 1, 7, 81, 402, 10**6])
def test_sum_of_largest(frame, values, k):
    present = sorted((v for v in values if v is not None), reverse=True)
    row = ranking.sum_of_largest(frame, "v", F.lit(k)).collect()[0]
    assert row.top == pytest.approx(sum(present[:k]), rel=1e-12, abs=1e-6)
    assert row.n == len(present)


def test_median(spark, frame, values):
    present = [v for v in values if v is not None]
    got = spark.range(1).select(ranking.median(frame, "v").alias("m")).collect()[0].m
    assert got == pytest.approx(statistics.median(present))
    even = frame.where(F.col("id") != 0)
    got_even = spark.range(1).select(ranking.median(even, "v").alias("m")).collect()[0].m
    assert got_even == pytest.approx(statistics.median([v for i, v in enumerate(values) if v is not None and i != 0]))
