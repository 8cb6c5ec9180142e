from collections import Counter

import numpy as np
import pytest

from paylens.llm.whitening import distinct_vectors, learn_whitening, whiten


def plain(vectors, weights):
    """Mean, variances and components with numpy, in one piece."""
    x, w = np.array(vectors, float), np.array(weights, float)
    mean = w @ x / w.sum()
    values, directions = np.linalg.eigh((x - mean).T @ ((x - mean) * w[:, None]) / w.sum())
    return mean, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("kind", ["bigint", "double"])
@pytest.mark.parametrize("weights", ["copies", "one"])
def test_equals_plain_whitening(spark, kind, weights):
    random = np.random.default_rng(3)
    base = random.integers(-9, 9, (80, 5)) * [1, 2, 3, 4, 5] + 1_000_000
    held = [base[0]] * 300 + [base[i] for i in random.integers(0, 80, 600)]  # one vector on a third of the rows
    table = spark.createDataFrame([(i, [(int if kind == "bigint" else float)(c) for c in v], "a") for i, v in enumerate(held)], f"vec_id long, x array<{kind}>, whitened string")
    counts = Counter(map(tuple, held))
    mean, values, directions = plain(list(counts), [n if weights == "copies" else 1 for n in counts.values()])
    rows, learnt, error = whiten(table, components=4, weights=weights)
    found = {r.row.vec_id: r.whitened for r in rows.collect()}
    assert len(found) == len(held) and error < 1e-9
    assert learnt.n == (len(held) if weights == "copies" else len(counts))
    assert learnt.variances == pytest.approx(values, rel=1e-9)
    expected = (np.array(held) - mean) @ directions[:, :4] / np.sqrt(values[:4])
    signs = np.sign(np.sum(directions * learnt.components, axis=0))[:4]
    assert np.array([found[i] for i in range(len(held))]) == pytest.approx(expected * signs, abs=1e-7)


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [inf, 1.0]), (6, [nan, 1.0]), (None, [3.0, 2.0]), (1, [1.0, 2.0]), (7, [-0.0, 2.0]), (8, [0.0, 2.0])]
    table = spark.createDataFrame(rows, "x long, vector array<double>")
    out, learnt, error = whiten(table, "vector")
    found = {(r.row.x, tuple(r.x)): r.whitened for r in out.collect()}
    assert out.count() == 5 and set(found) == {(1, (1.0, 2.0)), (None, (3.0, 2.0)), (7, (0.0, 2.0)), (8, (0.0, 2.0))}
    assert all(np.isnan(w[1]) for w in found.values())  # the second entry never varies
    assert error < 1e-9 and learnt.n == 5
    assert distinct_vectors(out).count() == 3
    empty, learnt, error = whiten(table.limit(0), "vector")
    assert (empty.count(), learnt, error) == (0, None, None)
    assert learn_whitening(distinct_vectors(table.limit(0), "vector")) is None
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "x array<double>"))


def test_one_row(spark):
    out, learnt, error = whiten(spark.createDataFrame([([3, 4],)], "x array<bigint>"))
    assert np.isnan(out.first().whitened).all() and learnt.total_variance == 0 and error == 0
