from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = before = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, before, source)
        assert kept.schema == docs.schema
        rows = kept.count()
        assert 0 < rows and (name == "source mixing" or rows < before.count())
        before = kept
    packed = corpus_pipeline.run(spark, source)
    assert {i for r in packed.collect() for i in r.doc_ids} == {r.doc_id for r in before.select("doc_id").distinct().collect()}


def test_odd_tables_pass_all_stages(spark, data_dir, scratch):
    """Columns named like helpers, nulls, repeated rows, very long texts, and an empty table."""
    source = f"{data_dir}/sf0.01"
    names = ["_digest", "_text", "_id", "digest", "doc", "rows", "kept", "rank", "place", "fingerprint"]
    docs = spark.read.parquet(f"{source}/documents.parquet").where("doc_id % 5 = 0").withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    docs = docs.unionByName(docs.where("doc_id < 100"))
    odd = [(None, None), (None, None), (-1, None), (-2, ""), (-3, "a long text " * 20_000), (None, "a text without an id")]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    given = {tuple(r) for r in docs.collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        assert stage(spark, docs.limit(0), source).count() == 0, name
        kept = stage(spark, docs, source)
        assert kept.schema == docs.schema, name
        kept.write.parquet(f"{scratch}/{number}")
        docs = spark.read.schema(docs.schema).parquet(f"{scratch}/{number}")
        rows = [tuple(r) for r in docs.collect()]
        assert rows and set(rows) <= given, name
        if name in ("exact deduplication", "near-duplicates"):
            texts = [(r[1] or "") for r in rows]
            assert len(texts) == len(set(texts)), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert sum(len(r.doc_ids) for r in packed.collect()) >= docs.count()
