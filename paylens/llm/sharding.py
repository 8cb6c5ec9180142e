"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A document's key hashes to a place on the ring and belongs
to the shard of the next point clockwise. A shard takes no more than its share of
the documents: what comes to a full one goes on clockwise to the next shard with
room. So the loads are balanced for certain, and when a shard is added, most documents stay where they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import ID, TEXT, ranked, read_table

SHARDS = 16
#: Points of each shard on the ring.
POINTS = 512
#: The ring is cut into this many cells, whatever the number of documents. Documents enter the shards cell by cell.
CELLS = 1 << 16
SEED = 11


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A shard's nodes don't depend on how many others there are."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{point}", SEED) % CELLS, shard) for shard in range(shards) for point in range(points))


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """How many rows each shard takes: with no slack an equal share, the first shards one more if it doesn't come out even."""
    share, over = divmod(rows, shards)
    return [int((share + (shard < over)) * (1 + slack)) + (slack > 0) for shard in range(shards)]


def fill(cells: Iterable[tuple[int, int]], rows: int, shards: int = SHARDS, slack: float = 0.0, points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """(cell, first, end, shard, slot): where the rows of each cell go, given (cell, rows) in order of the cells.

    ``first`` and ``end`` count the rows of all cells; the row ``first`` gets ``slot``, and so on.
    """
    nodes = ring(shards, points)
    places = [cell for cell, _ in nodes]
    room, taken, runs, first = capacities(rows, shards, slack), [0] * shards, [], 0
    for cell, left in cells:
        at = bisect_left(places, cell)
        while left:
            shard = nodes[at % len(nodes)][1]
            if now := min(left, room[shard] - taken[shard]):
                runs.append((cell, first, first + now, shard, taken[shard]))
                taken[shard] += now
                first += now
                left -= now
            at += 1
    return runs


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = ID, slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """(doc, shard, slot): every row of ``docs`` with its shard and its place there, counted from 0 without gaps.

    ``doc`` holds all columns of ``docs``, whatever their names. Without ``slack`` the shards' numbers of rows
    differ by one at most; a slack of 0.1 lets a shard take a tenth more than its share and moves
    fewer documents when shards are added. Rows with a null key share one place on the ring, as rows that
    repeat a key do. Should they be more than one shard may take, the rest go on clockwise like others. An
    empty table gives no rows.
    """
    if shards < 1 or points < 1 or slack < 0:
        raise ValueError("there must be a shard and a point, and slack can't be negative")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(f"`{key}`").cast("string")), 1)
    rows = ranked(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), place.alias("place")), "place")
    rows = rows.select("row.doc", F.shiftright("row.place", 47).cast("int").alias("cell"), "rank")
    cells = sorted(rows.groupBy("cell").count().collect())  # at most CELLS rows
    runs = fill(cells, sum(n for _, n in cells), shards, slack, points)
    runs = docs.sparkSession.createDataFrame(runs, "of int, first long, end long, shard int, slot long")
    here = (F.col("cell") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return rows.join(F.broadcast(runs), here).select("doc", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum to verify written shards by."""
    text = F.coalesce(F.col(TEXT), F.lit(""))
    told = read_table(spark, source_dir, "documents").select(ID, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(told).select("doc.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
