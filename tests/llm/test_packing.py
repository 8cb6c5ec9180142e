from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from paylens.llm.packing import attention_cost, best_fit, pack, training_sequences


@given(st.lists(st.integers(1, 64), max_size=80))
def test_bins_hold_everything_within_their_length(sizes):
    bins = best_fit(sizes, (16, 32, 64))
    assert sorted(i for _, held in bins for i in held) == list(range(len(sizes)))
    for capacity, held in bins:
        used = sum(sizes[i] for i in held)
        assert used <= capacity and capacity == min(c for c in (16, 32, 64) if c >= used)


def test_pieces_go_where_they_fill_best_and_the_cheapest_length_opens():
    assert best_fit([60, 41, 20, 4], (64,)) == [(64, [0, 3]), (64, [1, 2])]
    # One long sequence costs less than two short ones here, and the other way round there.
    assert len(best_fit([10] * 6, (16, 64), cost=lambda c: c + 50)) == 1
    assert len(best_fit([10] * 6, (16, 64), cost=lambda c: c**3)) == 6
    assert attention_cost(8192) > 8192


def restored(rows):
    parts = defaultdict(list)
    for r in rows:
        assert r.tokens <= r.capacity and len(r.doc_ids) == len(r.starts) == len(r.texts)
        for i, start, text in zip(r.doc_ids, r.starts, r.texts, strict=True):
            parts[i].append((start, text))
    return {i: "".join(t for _, t in sorted(p)) for i, p in parts.items()}


def test_odd_rows_come_back(spark):
    texts = {1: None, 2: "", 3: "é" * 10_000 + "x", 4: "x" * 63, 5: "x" * 64, 6: "日本" * 700, None: "no id"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, tokens int")
    for group_bytes in (1 << 20, 500):
        assert restored(pack(docs, (16, 64), group_bytes=group_bytes).collect()) == {i: t or "" for i, t in texts.items()}
    twice = pack(docs.unionAll(docs)).collect()
    assert sum(len(r.doc_ids) for r in twice) == 2 * sum(len(r.doc_ids) for r in pack(docs).collect())
    assert pack(docs.limit(0)).count() == 0


def test_sample_corpus_comes_back_with_little_waste(spark, data_dir):
    rows = training_sequences(spark, f"{data_dir}/sf0.01").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert restored(rows) == dict(map(tuple, spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()))
    assert sum(r.tokens for r in rows) > 0.97 * sum(r.capacity for r in rows)


def test_equal_rows_are_spread_and_sequences_mixed(spark):
    rows = [(None, "the same text")] * 3_000 + [(i, f"text number {i}") for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    packed = pack(docs, (16, 64), group_bytes=2_000).collect()
    assert sum(len(r.doc_ids) for r in packed) == 6_000
    pieces = Counter()
    for r in packed:
        pieces[r.sequence_id >> 32] += len(r.doc_ids)
    assert max(pieces.values()) < 3 * sorted(pieces.values())[len(pieces) // 2]
    lengths = [max(map(len, r.texts)) for r in packed if r.sequence_id >> 32 == packed[0].sequence_id >> 32]
    assert lengths != sorted(lengths, reverse=True)


def plain_best_fit(sizes, length):
    """The same rule with a scan over all bins."""
    bins = []
    for size in sorted(sizes, reverse=True):
        fitting = [b for b in bins if sum(b) + size <= length]
        max(fitting, key=sum).append(size) if fitting else bins.append([size])
    return bins


@given(st.lists(st.integers(1, 64), max_size=60))
def test_one_length_is_plain_best_fit(sizes):
    # Bins of equal room may swap what they get, so the fillings are compared.
    packed = best_fit(sizes, (64,))
    assert sorted(sum(sizes[i] for i in held) for _, held in packed) == sorted(map(sum, plain_best_fit(sizes, 64)))
