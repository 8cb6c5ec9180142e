"""Exact deduplication with compressed radix tries that own each distinct text.

Every task first puts its own documents into a trie, so a text that a third of
the corpus repeats leaves a task as one row with its count. What is left is dealt out
by length and content hash. There, a second trie finds the owner of each
text by comparing the full byte strings; hashes only choose the partition.

A trie that outgrows its budget gives up its largest subtrees. Before the
exchange these become ordinary partial rows, so that Spark's shuffle holds them.
Behind it, rows arrive in order of length and hash, and a full trie is emptied between
two hashes, when no later row can belong to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, in_batches, one_row_each, read_table, text_bytes

#: Bytes of text that a trie may hold before it spills.
TRIE_BYTES = 48 << 20
#: Stands for a missing identifier inside a trie: larger than all others.
NO_ID = 2**63

PARTIAL = pa.schema([("length", pa.int64()), ("content_hash", pa.int64()), ("content", pa.binary()), ("best", pa.int64()), ("copies", pa.int64())])
OWNERS = pa.schema([("length", pa.int64()), ("text_sha256", pa.string()), ("best", pa.int64()), ("group_size", pa.int64())])


class Node:
    """The bytes that lead here from the parent, the ways on by their first byte, and what ends here."""

    __slots__ = ("edge", "children", "best", "copies")

    def __init__(self, edge: bytes, children: dict[int, Node] | None = None, best: int = 0, copies: int = 0):
        self.edge, self.children, self.best, self.copies = edge, children or {}, best, copies


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``edge`` stand in ``text`` at ``at``; they are known to differ somewhere."""
    low, step = 0, 16
    while text.startswith(edge[low : low + step], at + low):
        low += step
        step *= 2
    high = min(low + step, len(edge))
    while high - low > 1:
        middle = (low + high) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """Distinct byte strings, each with its smallest identifier and number of rows."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def add(self, text: bytes, ident: int, copies: int = 1) -> None:
        node, at, end = self.root, 0, len(text)
        while at < end:
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], None, ident, copies)
                self.size += end - at + 200
                return
            if not text.startswith(child.edge, at):
                k = _shared(child.edge, text, at)
                fork = Node(child.edge[:k], {child.edge[k]: child})
                child.edge = child.edge[k:]
                node.children[text[at]] = child = fork
                self.size += 200
            node, at = child, at + len(child.edge)
        node.best = min(node.best, ident) if node.copies else ident
        node.copies += copies

    def take(self, most: int = 0) -> Iterator[tuple[bytes, int, int]]:
        """Take out whole subtrees, the largest first, until at most ``most`` bytes stay."""
        if self.root.copies and not most:
            yield b"", self.root.best, self.root.copies
            self.root.copies = 0
        sizes = {first: sum(len(n.edge) + 200 for _, n in walk(b"", child)) for first, child in self.root.children.items()}
        for first in sorted(sizes, key=sizes.__getitem__, reverse=True):
            if self.size <= most:
                return
            for text, node in walk(b"", self.root.children.pop(first)):
                if node.copies:
                    yield text + node.edge, node.best, node.copies
            self.size -= sizes[first]


def walk(prefix: bytes, top: Node) -> Iterator[tuple[bytes, Node]]:
    """Every node of a subtree with the bytes before its edge."""
    ahead = [(prefix, top)]
    while ahead:
        before, node = ahead.pop()
        yield before, node
        if node.children:
            here = before + node.edge
            ahead += [(here, child) for child in node.children.values()]


def _known(ident: int) -> int | None:
    return None if ident == NO_ID else ident


def _partial_rows(batches: Iterable[pa.RecordBatch], budget: int) -> Iterator[tuple]:
    trie = PatriciaTrie()

    def rows(most: int) -> Iterator[tuple]:
        for text, best, copies in trie.take(most):
            yield len(text), xxhash.xxh64_intdigest(text) - 2**63, text, _known(best), copies

    for batch in batches:
        for ident, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            trie.add(text.as_py().lower(), NO_ID if ident is None else ident)
            if trie.size > budget:
                yield from rows(budget // 2)
    yield from rows(0)


def _owner_rows(batches: Iterable[pa.RecordBatch], budget: int) -> Iterator[tuple]:
    trie, last = PatriciaTrie(), None

    def rows() -> Iterator[tuple]:
        for text, best, copies in trie.take():
            yield len(text), sha256(text).hexdigest(), _known(best), copies

    for batch in batches:
        length, hashed, content, best, copies = batch.columns
        for key, text, b, c in zip(zip(length.to_pylist(), hashed.to_pylist(), strict=True), content, best.to_pylist(), copies.to_pylist(), strict=True):
            if trie.size > budget and key != last:
                yield from rows()
            trie.add(text.as_py(), NO_ID if b is None else b, c)
            last = key
    yield from rows()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py().lower() for x in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array([len(x) for x in texts], pa.int64()), pa.array([sha256(x).hexdigest() for x in texts])], names=[ID, "length", "text_sha256"])


def exact_duplicates(docs: DataFrame, keep: str = "smallest", budget: int = TRIE_BYTES) -> DataFrame:
    """One row per document with the document that stays of all that have the same text.

    Texts are equal when their bytes are, after lower-casing A-Z; a null text is
    an empty one. ``keep`` says whether the ``smallest`` or the ``largest`` doc_id
    stays. Rows that repeat a doc_id and its text share one result. A document
    without a doc_id stays only where its whole group has none (keep_id is then
    null). An empty table gives an empty result. Other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    ident = F.col(ID).cast("long")
    # The bitwise complement turns the order round without leaving the type.
    rank = F.bitwise_not(ident) if keep == "largest" else ident
    partial = docs.select(rank.alias("rank"), text_bytes().alias("content")).mapInArrow(
        lambda batches: in_batches(_partial_rows(batches, budget), PARTIAL),
        "length long, content_hash long, content binary, best long, copies long",
    )
    owners = (
        partial.repartition("length", "content_hash")
        .sortWithinPartitions("length", "content_hash")
        .mapInArrow(lambda batches: in_batches(_owner_rows(batches, budget), OWNERS), "length long, text_sha256 string, best long, group_size long")
    )
    best = F.col("best")
    owners = owners.select("length", "text_sha256", "group_size", (F.bitwise_not(best) if keep == "largest" else best).alias("keep_id"))
    members = docs.select(ident.alias(ID), text_bytes().alias("content")).mapInArrow(_digests, f"{ID} long, length long, text_sha256 string")
    # One owner per text: adaptive execution splits the members of a very common text over many tasks.
    return members.join(owners, ["length", "text_sha256"]).select(
        ID, "keep_id", "group_size", F.col(ID).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: one with the largest doc_id, or without any if the text has none."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([sha256(t.lower()).hexdigest() for t in texts], dtype=object)

    return one_row_each(docs, digest(text_bytes()), exact_duplicates(docs, keep="largest").withColumnRenamed("text_sha256", "digest"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: which copy of its text stays (the newest, by doc_id) and how many there are."""
    return exact_duplicates(read_table(spark, source_dir, "documents").select(ID, TEXT), keep="largest")
