import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash

from paylens.llm import language_model
from paylens.llm.language_model import START, document_likelihood, fill_segment, grams, learn_model, levels, read_levels, score_texts, segment_of


def words(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b"\n"]


def plain_scores(train, texts):
    counts = Counter(w for t in train for w in words(t))
    total = sum(counts.values())
    score = lambda ws: sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
    return total, [(len(ws), sum(w in counts for w in ws), score(ws)) for ws in map(words, texts)]


def test_filter_gives_back_levels():
    rng = np.random.default_rng(3)
    gram, counts = rng.integers(0, 2**64, 20_000, np.uint64), rng.zipf(1.6, 20_000).clip(max=10**6).astype(np.uint32)
    bits = 1 << 20
    parts = [fill_segment(gram[at], counts[at], bits) for at in (segment_of(gram, 3) == i for i in range(3))]
    filled = np.frombuffer(b"".join(parts), np.uint8)
    found = read_levels(filled, np.cumsum([0, *map(len, parts)]), gram)
    assert (found >= levels(counts)).all() and (found == levels(counts)).mean() > 0.97
    assert (read_levels(filled, np.cumsum([0, *map(len, parts)]), rng.integers(0, 2**64, 20_000, np.uint64)) > 0).mean() < 0.04


def test_full_segment_leaves_out_rare_levels():
    gram, counts = np.arange(1000, dtype=np.uint64), np.r_[np.ones(900, int), np.full(100, 50)]
    found = read_levels(np.frombuffer(fill_segment(gram, counts, 8 * 700), np.uint8), np.array([0, 700]), gram)
    assert (found[900:] >= levels(counts)[900:]).all() and (found[:900] == 0).mean() > 0.9


def counted_grams(texts):
    """Hashes of all words and pairs of the texts, and their exact counts."""
    said = [[xxhash.xxh64_intdigest(w) for w in words(t)] for t in texts]
    singles, pairs = Counter(h for t in said for h in t), Counter(p for t in said for p in zip([int(START), *t], t))
    before, here = np.array(list(pairs), np.uint64).T
    return np.r_[grams(np.array(list(singles), np.uint64)), grams(here, before)], np.array([*singles.values(), *pairs.values()])


def uneven_texts():
    """Texts made up for the test, of words that are common to very different degrees."""
    rng = np.random.default_rng(5)
    return [" ".join(f"w{k}" for k in rng.zipf(1.5, 300).clip(max=500)) for _ in range(60)]


def test_model_knows_how_frequent_words_and_pairs_are(spark):
    texts = uneven_texts()
    model = learn_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    gram, counts = counted_grams(texts)
    found = read_levels(model.bits, model.starts, gram)
    assert len(set(levels(counts))) > 8
    assert (found >= levels(counts)).all(), f"{(found >= levels(counts)).mean():.3f} of the n-grams reach their level"
    assert (found == levels(counts)).mean() > 0.95


def test_scores_stay_when_the_shared_copy_is_small(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 4000)
    texts = uneven_texts()
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (7, texts[7])], "doc_id long, text string").repartition(3)
    scores = lambda model: sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), r.score) for r in score_texts(docs, model).collect())
    ample = learn_model(docs)
    wanted = scores(ample)
    for max_bits in (1 << 13, 64):
        small = learn_model(docs, max_bits)
        assert len(small.least) > 3 and small.least.all() and not ample.least.any()
        found = scores(small)
        assert [r[:4] for r in found] == [r[:4] for r in wanted]
        # A filter may take a level for the next one: a factor of two for one n-gram.
        assert [r[4] for r in found] == pytest.approx([r[4] for r in wanted], rel=0.01, abs=log10(2))


def test_texts_not_learnt_from_score_alike_on_both_paths(spark, data_dir, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 50_000)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    train, new = docs.where("doc_id % 4 != 0"), docs.where("doc_id % 4 = 0")
    ample, small = learn_model(train), learn_model(train, 1 << 18)
    assert len(small.least) > 3 and small.least.all() and not ample.least.any()
    found, wanted = ({r.doc_id: (r.score, r.n_tokens) for r in score_texts(new, m).collect()} for m in (small, ample))
    tokens = sum(n for _, n in wanted.values())
    # One frequent word that either copy takes for the next level moves the mean by some thousandths.
    assert abs(sum(found[i][0] - wanted[i][0] for i in wanted)) < 0.005 * tokens
    # Each copy takes one n-gram in forty for more frequent than it is, but not the same ones: short texts differ most.
    apart = sorted((found[i][0] - s) / abs(s) for i, (s, _) in wanted.items())
    assert abs(apart[len(apart) // 2]) < 0.002 and -0.02 < apart[0] and apart[-1] < 0.02


def test_base_scores_and_odd_rows(spark):
    texts = [None, "", "a b a", "A  b\tc", "zz é É", "a " * 500_000, "a b a"]
    docs = spark.createDataFrame([(i if i != 4 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    train = docs.where("score < 4")
    model = learn_model(train)
    total, wanted = plain_scores(texts[:4], texts)
    assert model.total == total
    for common in (1, 2, 1000):
        found = {(r.doc_id, r.n_tokens, r.n_known): r for r in score_texts(docs, model, common).collect()}
        assert len(found) == len(texts)
        for i, (n, known, score) in enumerate(wanted):
            r = found[i if i != 4 else None, n, known]
            assert r.base_score == pytest.approx(score, rel=1e-9) and r.score <= 0
    nothing = learn_model(docs.limit(0))
    assert (nothing.total, nothing.distinct) == (0, 0)
    assert all(r.base_score == 0 for r in score_texts(docs, nothing).collect())
    assert score_texts(docs.limit(0), model).count() == 0


def test_sample_corpus(spark, data_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()))
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    total, wanted = plain_scores([t for i, t in texts.items() if not held[i]], texts.values())
    found = {r.doc_id: r for r in document_likelihood(spark, f"{data_dir}/sf0.01").collect()}
    assert found.keys() == texts.keys()
    for i, (n, known, score) in zip(texts, wanted, strict=True):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], n, known, total)
        assert r.base_score == pytest.approx(score, rel=1e-9)
    assert all(r.score <= 0 for r in found.values())


def test_pairs_tell_word_order(spark):
    said = "the cat sat on the mat while a dog slept"
    model = learn_model(spark.createDataFrame([(i, said) for i in range(50)], "doc_id long, text string"))
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame([(1, said), (2, " ".join(sorted(said.split())))], "doc_id long, text string"), model).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score) and found[1].score > found[2].score + 2
