from collections import Counter
from math import exp

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm.mixing import mix, mixed_documents, poisson_steps, repetition_rates, source_mix


def test_steps_are_the_poisson_distribution():
    assert poisson_steps(0) == [1.0]
    assert poisson_steps(1.5)[:2] == pytest.approx([exp(-1.5), exp(-1.5) * 2.5])
    for rate in (0.01, 3.0, 2000.0):
        steps = np.array(poisson_steps(rate))
        assert (np.diff(steps) >= 0).all() and 1 - steps[-1] < 1e-9
        assert (1 - steps).sum() == pytest.approx(rate, rel=1e-6)


def test_sizes_reach_the_targets(spark):
    rows = [(i, "abcd" * 5, "big" if i % 10 else "small", i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixed_documents(docs, weights={"big": 1, "small": 1})
    assert mixed.columns == docs.columns
    counts = Counter(r.source for r in mixed.collect())
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    assert sorted(mixed.collect()) == sorted(mixed_documents(docs.repartition(7), weights={"big": 1, "small": 1}).collect())
    assert {r.source for r in mixed_documents(docs, weights={"small": 2}).collect()} == {"small"}


def test_repeated_rows_count_like_others(spark):
    rows = [(7, "one text", "s")] * 5_000 + [(None, "no id", "s")] * 1_000 + [(i, f"text {i}", "s") for i in range(100, 4_100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    mixed = mix(docs, flatten=1)
    counts = Counter(r.doc.doc_id for r in mixed.collect())
    assert counts[7] == pytest.approx(5_000, rel=0.05) and counts[None] == pytest.approx(1_000, rel=0.1) and mixed.count() == pytest.approx(10_000, rel=0.03)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = Counter(r[0] for r in mix(docs, flatten=1).where("doc.doc_id = 7").select(F.spark_partition_id()).collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(parts.values()) < 1_000
    assert Counter(r.doc for r in mixed.collect()) == Counter(r.doc for r in mix(docs.orderBy("text"), flatten=1).collect())


def test_odd_rows(spark):
    rows = [(None, "a", None), (1, None, None), (2, "", "s"), (2, "", "s"), (3, "x" * 200_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rates = {r.source: (r["size"], r.rate) for r in repetition_rates(docs, flatten=1).collect()}
    assert rates == {None: (3.0, 1.0), "s": (200_003.0, 1.0)}
    assert {r.doc for r in mix(docs, flatten=1).collect()} <= set(docs.collect())
    assert mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix(docs, weights={})


def test_sample_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    mixed = source_mix(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: (r.source, r.text) for r in docs.collect()}
    assert all(texts[r.doc_id] == (r.source, r.text) for r in mixed)
    copies = Counter(r.doc_id for r in mixed)
    assert {(r.doc_id, r["copy"]) for r in mixed} == {(i, k + 1) for i, n in copies.items() for k in range(n)}
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)
