import zlib

import numpy as np
from pyspark.sql import functions as F

from paylens.llm.quality import document_quality, fit_pairs, learn_quality, measures, pass_mark, quality_scores
from paylens.llm.toxicity import drop_toxic, fit_ordinal, learn_severity, severities

ODD = [(None, "text", 1), (900_001, None, 1), (900_002, "", 1), (900_003, "a b " * 100_000, 1), (900_003, "a b", 1)]


def test_ordinal_regression_orders_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 3))
    hidden = x @ [2.0, -1.0, 0.0] + rng.logistic(size=2000) * 0.3
    grades = np.digitize(hidden, [0.5, 2.0])
    rows, columns = np.divmod(np.arange(6000), 3)
    w, thresholds = fit_ordinal(rows, columns, x.ravel(), grades, 3, 2)
    assert thresholds[0] < thresholds[1] and w[0] > 0 > w[1] and abs(w[2]) < 0.2 * w[0]
    assert (np.digitize(x @ w, thresholds) == grades).mean() > 0.85


def test_severity_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    found = severities(docs, learn_severity(docs, labels.where(~test))).join(labels.where(test), "doc_id").collect()
    caught = [r.severity >= 0.5 for r in found if r.toxic == 1]
    blamed = [r.severity >= 0.5 for r in found if r.toxic == 0]
    assert np.mean(caught) > 0.9 and np.mean(blamed) < 0.01


def test_severity_of_odd_rows_and_without_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame(ODD, "doc_id long, text string, severity int")
    model = learn_severity(docs.select("doc_id", "text").unionAll(odd.select("doc_id", "text")), labels.unionAll(labels.limit(3)))
    assert sorted((str(r.doc_id) for r in severities(odd, model).collect())) == sorted(str(i) for i, *_ in ODD)
    kept = drop_toxic(odd, labels, examples=docs)
    assert kept.columns == odd.columns and kept.count() == len(ODD)
    assert all(r.severity < 1e-9 for r in severities(docs, learn_severity(docs, labels.limit(0))).collect())
    assert severities(odd.limit(0), model).count() == 0


def test_every_row_is_judged_by_its_own_text(spark):
    # Made-up texts; grolk stands for a slur.
    bad, good = "grolk " * 80, "fine words here " * 30
    examples = spark.createDataFrame([(i, bad if i % 2 else good) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, bad), (1, good), (None, bad), (None, good)], "doc_id long, text string")
    assert sorted(map(tuple, drop_toxic(docs, labels, examples=examples).collect()), key=str) == [(1, good), (None, good)]


def test_pairs_teach_the_order():
    x = np.arange(40.0).reshape(-1, 1)
    model = fit_pairs(x, x[:, 0] >= 10)
    assert ((model.score(x) >= 0.3) == (x[:, 0] >= 10)).all()
    assert len(set(fit_pairs(x, np.ones(40, bool)).score(x))) == 1


def test_quality_on_held_out_labels(spark, data_dir):
    found = document_quality(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) for r in found)
    right = [r.predicted == r.quality for r in found if r.held_out]
    assert len(right) > 500 and np.mean(right) > 0.97


def test_quality_of_odd_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score int")
    scores = quality_scores(odd, learn_quality(docs, labels)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert quality_scores(odd.limit(0), learn_quality(docs, labels.limit(0))).count() == 0
    assert np.isfinite(measures(b"")).all()


def test_pass_mark_comes_from_all_labelled_rows(spark):
    rng = np.random.default_rng(3)
    raw, good = rng.normal(size=5000), rng.random(5000) < 0.7
    rows = spark.createDataFrame([(i, float(x)) for i, x in enumerate(raw)], "doc_id long, raw double")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(None, 1), (7, None), (90_000, 0)], "doc_id long, quality int")
    mark = pass_mark(rows, labels)
    assert abs((raw < mark).sum() - (~good).sum()) <= 2
    assert pass_mark(rows, labels.where("quality = 1")) is None and pass_mark(rows.limit(0), labels) is None


def test_repeated_rows_teach_once(spark):
    # Made-up texts: one bad document, repeated far more often than all others.
    rows = [(i, f"Some plain words about topic {i}.") for i in range(20)] + [(i, "$$$ " * i) for i in range(20, 40)] + [(39, "$$$ " * 39)] * 500
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int")
    once, many = learn_quality(docs.distinct(), labels), learn_quality(docs, labels)
    assert np.allclose(once.centre, many.centre) and np.allclose(once.scale, many.scale)
