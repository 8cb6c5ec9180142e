"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits.

A fingerprint has eight positional bytes. Two that differ in at most four bits
differ in at most four bytes, so they share at least four. The inverted
index finds such pairs: its posting lists hold the fingerprints that
agree at given byte positions. Lists of single bytes would hold a 256th of the
corpus each, so a list here stands for three positions at once. Twenty
such triples are enough for every choice of four positions to contain one.
Within a list, the shared bytes of a pair are counted, pairs
under the guaranteed number are passed over, and the rest is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, one_row_each, read_table, staged, text_bytes
from paylens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles whose bits are summed at once; longer texts take several turns.
BLOCK = 1 << 15
#: Members of a posting list that are compared with each other at most, about; longer lists are split.
LONGEST_LIST = 20_000


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one.

    The positions stand in three groups in a ring. A triple lies within one group
    or has two positions in a group and one in the next.
    """
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    found = [t for g in groups for t in combinations(g, 3)]
    for i, g in enumerate(groups):
        found += [tuple(sorted((*pair, other))) for pair in combinations(g, 2) for other in groups[(i + 1) % 3]]
    return found


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    n = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        block = np.fromiter(hashes, ">u8", min(BLOCK, n - start))
        bits = np.unpackbits(block.view(np.uint8)).reshape(-1, 64)
        for part in range(0, len(bits), 255):  # so many still fit a byte
            ones += np.add.reduce(bits[part : part + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, *others: Column) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row, and other columns."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(ID).cast("long").alias(ID), simhash(text_bytes()).alias("fingerprint"), *others)


def _tree(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join a posting list's fingerprints just as all their near pairs would.

    From each fingerprint reached, the search goes to all near ones not reached yet, so a
    dense group gives one link per member and shrinks the rest of the work.
    """
    least = 8 - max_bits
    rest = np.unique(prints)
    while len(rest) > 1:
        ahead, rest = [rest[0]], rest[1:]
        while ahead and len(rest):
            here = ahead.pop()
            differ = rest ^ here
            near = np.ones(len(rest), bool)
            if least > 3:
                near = np.count_nonzero(differ.view(np.uint8).reshape(-1, 8) == 0, axis=1) >= least
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            if near.any():
                found = rest[near]
                yield from zip(repeat(int(here)), found.tolist())
                ahead += found.tolist()
                rest = rest[~near]


def _links(batches: Iterable[pa.RecordBatch], max_bits: int, longest: float) -> Iterator[pa.RecordBatch]:
    """(one, other, list): near pairs of a partition that is sorted by posting list. The members of lists
    that grow beyond ``longest`` come back unsearched, each as ``one`` without an ``other``."""

    def searched(lists: np.ndarray, shared: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (lists[1:] != lists[:-1]) | (shared[1:] != shared[:-1])])
        ends = np.r_[starts[1:], len(prints)]
        several = ends - starts > 1
        found = [x for s, e in zip(starts[several], ends[several], strict=True) for x in _tree(prints[s:e], max_bits)]
        links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1]), pa.nulls(len(links), pa.int32())], names=["one", "other", "list"])

    def unsearched(lists: np.ndarray, _: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(prints.view(np.int64)), pa.nulls(len(prints), pa.int64()), pa.array(lists)], names=["one", "other", "list"])

    held: list[np.ndarray] = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
    passed_on = None  # the list that has grown too long, while more of it comes
    for batch in filter(len, batches):
        new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
        if passed_on:
            more = (new[0] == passed_on[0]) & (new[1] == passed_on[1])
            yield unsearched(*(x[more] for x in new))
            new = [x[~more] for x in new]
            if not len(new[0]):
                continue
            passed_on = None
        held = [np.concatenate(x) for x in zip(held, new, strict=True)]
        last = len(held[0]) - np.count_nonzero((held[0] == held[0][-1]) & (held[1] == held[1][-1]))
        if last:
            yield searched(*(x[:last] for x in held))
            held = [x[last:] for x in held]
        if len(held[0]) > longest:
            yield unsearched(*held)
            passed_on, held = (held[0][0], held[1][0]), [x[:0] for x in held]
    if len(held[0]):
        yield searched(*held)


def _signed(positions: tuple[int, ...]) -> int:
    """The mask of these byte positions, as a signed long."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - 2**64 if mask >= 2**63 else mask


def _searched(postings: DataFrame, max_bits: int, longest: float) -> DataFrame:
    """Near pairs within the lists of ``postings`` (list, shared, fingerprint); see :func:`_links`."""
    by_list = postings.repartition("list", "shared").sortWithinPartitions("list", "shared")
    return by_list.mapInArrow(lambda batches: _links(batches, max_bits, longest), "one long, other long, list int")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, longest: int = LONGEST_LIST) -> DataFrame:
    """Pairs of distinct fingerprints that join all which are linked by at most ``max_bits`` differing bits.

    A posting list with more than about ``longest`` members is split by each further byte position: near
    fingerprints share at least four, so every near pair meets again in one of the parts.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds fingerprints that differ in at most 4 bits")
    triples = position_triples()
    lists = F.array(*(F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(_signed(t))).alias("shared")) for i, t in enumerate(triples)))
    found = staged(_searched(prints.select("fingerprint", F.explode(lists).alias("of")).select("of.list", "of.shared", "fingerprint"), max_bits, longest))
    links, rest = found.where("other IS NOT NULL").select("one", "other"), found.where("other IS NULL")
    if not rest.isEmpty():
        fours = list(combinations(range(8), 4))
        parts = [(i, n, _signed(four)) for i, t in enumerate(triples) for n, four in enumerate(fours) if set(t) < set(four)]
        parts = F.broadcast(prints.sparkSession.createDataFrame(parts, "list int, part int, mask long"))  # a hundred rows
        finer = rest.join(parts, "list").select(F.col("part").alias("list"), F.col("one").bitwiseAND(F.col("mask")).alias("shared"), F.col("one").alias("fingerprint"))
        links = links.unionByName(_searched(finer, max_bits, float("inf")).select("one", "other"))
    return links.distinct()


def _with_first(marked: DataFrame, rank: Column, max_bits: int) -> DataFrame:
    """``marked`` with ``first``: the smallest ``rank`` in the near-duplicate group of each row's fingerprint."""
    distinct = staged(marked.groupBy("fingerprint").agg(F.min(rank).alias("smallest")))
    reached = connected_components(near_links(distinct.select("fingerprint"), max_bits), "one", "other")
    grouped = distinct.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("smallest").alias("first"))
    names = grouped.join(named, "component").select("fingerprint", "first")
    # One row per fingerprint on this side: a very common one is split over many tasks.
    return marked.join(names, "fingerprint")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups, each named by its smallest doc_id.

    Texts are lower-cased (A-Z), cut into words at ASCII white space and hashed by
    shingles of ``width`` words, repeats included; a shorter text is one shingle. Texts without
    words, null ones included, share fingerprint zero and are linked like any
    other. A group is everything that a chain of links reaches. Repeated
    rows share a result; component_id is null only if no document of the group has a
    doc_id. An empty table gives an empty result. Other columns are not read.
    """
    grouped = _with_first(staged(fingerprints(docs, width)), F.col(ID), max_bits)
    return grouped.select(ID, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest doc_id, or without any if the group has none."""
    digest = F.sha2(text_bytes(), 256)
    marked = staged(fingerprints(docs, width, digest.alias("digest")))
    rank = F.struct(F.col(ID).isNull().alias("unnamed"), F.col(ID), F.col("digest"))
    return one_row_each(docs, digest, _with_first(marked, rank, max_bits).select(ID, "digest", (rank == F.col("first")).alias("kept")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents").select(ID, TEXT))
