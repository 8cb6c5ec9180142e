"""Packing documents into training sequences of several permitted lengths.

Tokens are UTF-8 bytes, as byte-level models read them, and every document ends with one end mark.
Texts longer than the longest sequence are cut between characters. The pieces are
dealt evenly into groups by hash. Each group is packed on its own by best fit, longest
piece first: a piece goes into the open sequence that it fills best. If none has
room, a new one is opened with the length that costs least per token, given
what is still to come; in the end each sequence shrinks to the shortest length that holds it.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, in_batches, read_table, text_bytes

LENGTHS = (1024, 2048, 4096, 8192)
#: Text that one group packs, in bytes: large enough that its last open sequences don't count.
GROUP_BYTES = 16 << 20

PIECES = pa.schema([("piece_group", pa.int64()), (ID, pa.int64()), ("start", pa.int64()), ("tokens", pa.int32()), ("content", pa.binary())])
SEQUENCES = "sequence_id long, capacity int, tokens int, doc_ids array<long>, starts array<long>, texts array<binary>"


def attention_cost(capacity: int) -> float:
    """What a sequence costs to train on, in tokens: itself, its attention, and a fixed part."""
    return capacity + capacity**2 / 32768 + 64


def best_fit(sizes: Sequence[int], capacities: Sequence[int] = LENGTHS, cost: Callable[[int], float] = attention_cost) -> list[tuple[int, list[int]]]:
    """(capacity, indices of what it holds) of each bin; no size may exceed the largest capacity."""
    capacities = sorted(capacities)
    bins: list[list[int]] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has r free places
    ahead = sum(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        ahead -= size
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            number = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
            bins[number].append(i)
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost(c) / min(c, size + ahead))
            number = len(bins)
            bins.append([i])
        if left := room - size:
            open_by_room.setdefault(left, []).append(number)
            rooms |= 1 << left
    return [(next(c for c in capacities if c >= sum(sizes[i] for i in held)), held) for held in bins]


def _pieces(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    seen: Counter[int] = Counter()  # rows that repeat an id and text go to one group after the other
    for batch in batches:
        for hashed, ident, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            text, start = value.as_py(), 0
            seen[hashed] += 1
            hashed += seen[hashed] - 1
            while len(text) - start >= longest:  # the last piece needs room for the end mark
                end = start + longest
                while end > start + longest - 3 and end < len(text) and text[end] & 0xC0 == 0x80:
                    end -= 1
                yield hashed + start // longest, ident, start, end - start, text[start:end]
                start = end
            yield hashed + start // longest, ident, start, len(text) - start + 1, text[start:]


def _packed(group: pa.Table, capacities: Sequence[int], cost: Callable[[int], float]) -> pa.Table:
    # Sorted, so that a task that runs again packs alike.
    group = group.sort_by([(ID, "ascending"), ("start", "ascending"), ("content", "ascending")])
    sizes = group["tokens"].to_pylist()
    bins = best_fit(sizes, capacities, cost)
    random.Random(group["piece_group"][0].as_py()).shuffle(bins)  # best fit opens the longest first; training wants them mixed
    first = group["piece_group"][0].as_py() << 32
    order = pa.array([i for _, held in bins for i in held], pa.int64())
    offsets = [0]
    for _, held in bins:
        offsets.append(offsets[-1] + len(held))
    held = group.take(order).combine_chunks()
    listed = lambda name: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), held[name].combine_chunks() if isinstance(held[name], pa.ChunkedArray) else held[name])
    return pa.table({
        "sequence_id": pa.array([first + i for i in range(len(bins))], pa.int64()),
        "capacity": pa.array([c for c, _ in bins], pa.int32()),
        "tokens": pa.array([sum(sizes[i] for i in h) for _, h in bins], pa.int32()),
        "doc_ids": listed(ID), "starts": listed("start"), "texts": listed("content"),
    })


def pack(docs: DataFrame, capacities: Sequence[int] = LENGTHS, cost: Callable[[int], float] = attention_cost, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per sequence: its capacity, tokens, and the pieces in it by doc_id, first byte and text.

    Every byte of every text is in exactly one piece, so the pieces of a document, in order of
    their starts, give it back. Null and empty texts are a piece with an end mark only; null and
    repeated doc_ids are packed like others; many equal rows are spread over the groups. The sequences of a
    group are in random order. An empty table gives no sequence.
    """
    if not capacities or min(capacities) < 8:
        raise ValueError("capacities must be at least 8 tokens")
    longest = max(capacities)
    tokens = docs.agg(F.sum(F.coalesce(F.octet_length(TEXT), F.lit(0)) + F.lit(1))).first()[0] or 0
    groups = math.ceil(tokens / group_bytes) or 1
    # The hash picks a document's first group; its further pieces go to the groups after it.
    told = docs.select(F.shiftright(F.xxhash64(ID, TEXT), 8).alias("hashed"), F.col(ID).cast("long"), text_bytes().alias("content"))
    pieces = told.mapInArrow(lambda batches: in_batches(_pieces(batches, longest), PIECES), f"piece_group long, {ID} long, start long, tokens int, content binary")
    pieces = pieces.withColumn("piece_group", F.pmod("piece_group", F.lit(groups)))
    packed = pieces.groupBy("piece_group").applyInArrow(lambda group: _packed(group, capacities, cost), SEQUENCES)
    return packed.withColumn("texts", F.col("texts").cast("array<string>"))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole corpus as training sequences."""
    return pack(read_table(spark, source_dir, "documents").select(ID, TEXT))
