import numpy as np
import pytest

from paylens.llm.neighbours import embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<double>, rank int"


def brute(vectors, queries, k=10):
    out = {}
    for i, q in queries:
        far = sorted((float(np.sqrt(((np.array(v) - np.array(q)) ** 2).sum())), j) for j, v in vectors if j != i)
        out[i] = far[:k]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_odd_vectors_take_no_part(spark):
    good = [(i, [float(i), 1.0]) for i in range(6)] + [(9, [2.0, 1.0])]
    bad = [(20, None), (21, []), (22, [0.0, 0.0]), (23, [None, 1.0]), (24, [float("nan"), 1.0]), (25, [float("inf"), 1.0]), (26, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, 7) for i, v in good + bad + good[:2]], SCHEMA)
    assert by_query(nearest(df, df, k=4).collect()) == brute(good, good, 4)
    assert by_query(nearest(df, df, k=50).collect()) == brute(good, good, 50)
    assert nearest(df.limit(0), df).count() == nearest(df, df.limit(0)).count() == 0


def test_copies_of_one_vector_and_split_leaves(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [1.0, 2.0, 3.0]) for i in range(150)] + [(150 + i, v) for i, v in enumerate(rng.normal(size=(150, 3)).tolist())]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors], SCHEMA)
    found = by_query(nearest(df, df.where("vec_id % 10 = 0"), share=4.0, block=40).collect())
    wanted = brute(vectors, [x for x in vectors if x[0] % 10 == 0])
    assert {q: [j for _, j in r] for q, r in found.items()} == {q: [j for _, j in r] for q, r in wanted.items()}


def test_recall_on_the_sample(spark, data_dir):
    vectors = list(map(tuple, spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()))
    wanted = brute(vectors, [x for x in vectors if x[0] % 100 == 0])
    found = by_query(embedding_neighbours(spark, f"{data_dir}/sf0.1").collect())
    assert found.keys() == wanted.keys() and all(len(r) == 10 for r in found.values())
    hits = [len({j for _, j in found[q]} & {j for _, j in wanted[q]}) for q in wanted]
    assert sum(hits) / len(hits) / 10 >= 0.9
    exact = dict(vectors)
    q, (score, j) = next((q, r[0]) for q, r in found.items())
    assert score == pytest.approx(float(np.linalg.norm(np.array(exact[q]) - np.array(exact[j]))), rel=1e-12)
