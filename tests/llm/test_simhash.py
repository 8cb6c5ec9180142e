import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from paylens.llm.common import staged
from paylens.llm.components import connected_components
from paylens.llm.simhash import _links, drop_near_duplicates, fingerprint, near_duplicate_groups, near_duplicates, near_links, position_triples


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    near = {n: [m for m in nodes if linked(n, m)] for n in nodes}
    root = {}
    for n in sorted(nodes):
        ahead = [n] if n not in root else []
        while ahead:
            x = ahead.pop()
            if x not in root:
                root[x] = n
                ahead += near[x]
    return root


def test_any_four_positions_contain_a_triple():
    triples = [set(t) for t in position_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_equals_the_plain_sum():
    # Made-up texts: none, white space only, one word, ties between two shingles, repeats, more than one block.
    for text in ("", " \t\n", "One", "a b c d e", "a b c d " * 300, "É x\xa0y z w ü", " ".join(map(str, range(33_000)))):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("longest, batch", [(20_000, 10_000), (5, 7)])
def test_links_join_what_all_near_pairs_join(spark, longest, batch):
    rng = np.random.default_rng(1)
    values = list(rng.integers(0, 2**63, 40))
    for v in values[:10]:
        for _ in range(30):  # a dense group, some of it further away than the limit
            for bit in rng.integers(0, 63, rng.integers(1, 7)):
                v = v ^ (1 << int(bit))
            values.append(v)
    values = sorted({int(v) for v in values} | {0, 1, 2**63 - 1, -1, -2})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    links = staged(near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), longest=longest))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    bits = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert all(0 < bits(r.one, r.other) <= 4 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links, "one", "other").collect()}
    wanted = groups_of(values, lambda a, b: bits(a, b) <= 4)
    assert {v: found.get(v, v) for v in values} == wanted


def test_long_lists_are_passed_on_whole():
    # Lists of 3, 100 and 2 members, in batches of 10.
    rows = [(0, 1, n) for n in range(3)] + [(0, 2, n << 20) for n in range(100)] + [(1, 2, n) for n in range(2)]
    batches = [pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 10]), (pa.int32(), pa.int64(), pa.int64()))], names=["l", "s", "f"]) for i in range(0, len(rows), 10)]
    out = pa.Table.from_batches(_links(batches, 4, 15)).to_pylist()
    assert sorted(r["one"] for r in out if r["other"] is None) == [n << 20 for n in range(100)]
    assert {(r["one"], r["other"]) for r in out if r["other"] is not None} == {(0, 1), (0, 2)}


def test_components_of_chains_hubs_and_empty_links(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(1000, 1000 + i) for i in range(200)] + [(1000, 1000), (None, 7), (7, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + hub, "a int, b int"), "a", "b").collect()))
    assert found == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(200)}
    assert connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0


def check(rows, result):
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    root = groups_of(set(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    smallest = {}
    for (i, *_), p in zip(rows, prints, strict=True):
        if i is not None:
            smallest[root[p]] = min(i, smallest.get(root[p], i))
    wanted = [(r[0], f"{p:016x}", smallest.get(root[p])) for r, p in zip(rows, prints, strict=True)]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(wanted, key=str)


def test_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, None, 1), (3, "", 1), (4, base, 1), (5, base + " more", 1), (6, base.upper(), 1), (6, base.upper(), 1), (None, base, 1), (None, "other text", 1), (7, "x " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    check(rows, near_duplicates(docs))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 7, None]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: repeated ones, with and without an id, and an id with two texts of one group and one of another.
    base, other = " ".join(f"word{i}" for i in range(400)), " ".join(f"term{i}" for i in range(400))
    rows = [(1, base)] * 20 + [(1, base + " more"), (1, other), (2, other), (None, base)] + [(None, "some words")] * 20
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text.split()[0]) for r in kept), key=str) == [(1, "term0"), (1, "word0"), (None, "some")]


def test_sample_corpus(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    check(rows, near_duplicate_groups(spark, f"{data_dir}/sf0.001"))
