"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves.

The trie is laid out by van Emde Boas recursion. Every sequence of turns is cut at half the depth, and the part before
the cut gets a name that depends on its turns alone, so equal beginnings get equal names in whatever task they are. The
upper trie and all lower ones, hung below the names of their cuts, are then built at the same time in the same way,
until single turns are left. Their names are the nodes.

Each node belongs to its smallest conversation. What a conversation owns is one unbroken path down to its end, its
branch. Totals are summed once along each branch, and then grafted onto all nodes above the branch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.common import TEXT, in_batches, join_counted, ranked, staged

#: Turns of a conversation that are held in one row, a power of two. Longer ones are cut into several rows.
SPAN = 256
#: Characters of a list of ids that one row holds before it is hashed.
CHUNK = 1 << 20


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, each turn's place in its conversation from 0, and ``turns``, their number.

    Turns without a number come first; turns with equal numbers follow each other by role and text.
    Rows without a conversation are left out. A very long conversation is numbered by many tasks.
    """
    rows = ranked(turns.where("conv_id IS NOT NULL"), "conv_id", "turn", "role", TEXT).select("row.*", "rank")
    firsts = staged(rows.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("turns")))
    return join_counted(rows, firsts, "conv_id", "turns").withColumn("at", F.col("rank") - F.col("first")).drop("rank", "first")


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prefix_names(items: DataFrame, span: int = SPAN) -> DataFrame:
    """(conv_id, at, name) for ``items`` (conv_id, at, digest): equal names for equal sequences of digests up to there.

    Sequences are held in rows of ``span`` items. If any takes more than one row, the rows' own digests
    are named first by the same means, which tells each row what comes before it.
    """
    listed = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda item: item.digest)
    parts = staged(items.groupBy("conv_id", F.expr(f"at DIV {span}").alias("part")).agg(listed.alias("digests")))
    if (parts.agg(F.max("part")).first()[0] or 0) == 0:
        parts = parts.withColumn("root", F.lit(""))
    else:
        whole = parts.select("conv_id", F.col("part").alias("at"), _digest(F.array_join("digests", "")).alias("digest"))
        before = prefix_names(whole, span).select("conv_id", (F.col("at") + 1).alias("part"), F.col("name").alias("root"))
        parts = parts.join(before, ["conv_id", "part"], "left").withColumn("root", F.coalesce("root", F.lit("")))
    tries = parts.select("conv_id", (F.col("part") * span).alias("at"), "root", "digests")
    half = span // 2
    while half:
        upper, lower = F.slice("digests", 1, half), F.slice("digests", half + 1, half)
        piece = lambda at, root, digests: F.struct(at.alias("at"), root.alias("root"), digests.alias("digests"))
        cut = F.array(piece(F.col("at"), F.col("root"), upper), piece(F.col("at") + half, _digest(F.col("root"), F.lit("/"), F.array_join(upper, "")), lower))
        whole = F.array(piece(F.col("at"), F.col("root"), F.col("digests")))
        tries = tries.select("conv_id", F.inline(F.when(F.size("digests") > half, cut).otherwise(whole)))
        half //= 2
    return tries.select("conv_id", "at", _digest(F.col("root"), F.lit("."), F.col("digests")[0]).alias("name"))


def _ends(endings: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) for ``endings`` (node, depth, conv_id).

    A digest has to read its ids one after the other. They are therefore sorted and written out
    in long pieces by all tasks, so that the task that hashes a node reads few rows, one at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for (node, depth), ids in groupby(rows, key=lambda row: row[:2]):
                held, size, first = [], 0, None
                for _, _, ident in ids:
                    first = ident if first is None else first
                    held.append(str(ident))
                    size += len(held[-1]) + 1
                    if size >= CHUNK:
                        yield node, depth, first, ",".join(held)
                        held, size, first = [], 0, None
                if held:
                    yield node, depth, first, ",".join(held)

        return in_batches(pieces(), pa.schema([("node", pa.int64()), ("depth", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns, strict=True))
            for (node, depth), parts in groupby(rows, key=lambda row: row[:2]):
                state = hashlib.sha256(next(parts)[3].encode())
                for part in parts:
                    state.update(b"," + part[3].encode())
                yield node, depth, state.hexdigest()

        return in_batches(digests(), pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))

    order = ["node", "depth", "conv_id"]
    written = endings.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "node long, depth long, first long, ids string")
    return written.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")


def _below(owned: DataFrame, span: int) -> DataFrame:
    """``owned`` with ``path_saved``, the sum of ``saved`` from each node down its branch, without one task for a whole branch."""
    part = F.expr(f"depth DIV {span}")
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = owned.groupBy("conv_id", part.alias("part")).agg(F.sum("saved").alias("sum")).select("conv_id", "part", F.coalesce(F.sum("sum").over(later), F.lit(0)).alias("deeper"))
    here = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth"))
    return owned.withColumn("part", part).join(parts, ["conv_id", "part"]).withColumn("path_saved", F.sum("saved").over(here) + F.col("deeper")).drop("part", "deeper")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, span: int = SPAN) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is known by ``conv_id``, the smallest conversation that begins so, and ``depth``, its number of turns; the
    root has depth 0. ``parent_conv_id`` and the depth before name its parent. ``n_convs`` conversations begin so,
    ``n_children`` nodes follow, ``n_leaves`` ends without a continuation lie in its subtree. ``saved_tokens`` adds up over
    the subtree what is saved if each shared last turn, measured in characters, is processed once. ``ends_sha256`` is
    the digest of the ids, ascending and comma-separated, of the conversations that end exactly here.

    ``conversations`` (conv_id) may name some without turns; they end at the root. Null roles and texts
    count as empty. Rows without a conv_id are left out, repeated rows are turns of their own, and other columns are passed
    over. Without conversations there are no nodes.
    """
    if span < 2 or span & (span - 1):
        raise ValueError("span must be a power of two")
    role, text = F.coalesce("role", F.lit("")), F.coalesce(TEXT, F.lit(""))
    told = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias(TEXT))
    told = staged(in_order(told).select("conv_id", "at", "turns", _digest(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col(TEXT)).alias("digest"), F.char_length(TEXT).alias("length")))
    named = prefix_names(told.select("conv_id", "at", "digest"), span).join(told.drop("digest"), ["conv_id", "at"])
    counts = told.groupBy("conv_id").agg(F.first("turns").alias("turns"))
    if conversations is not None:
        counts = counts.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("turns")))
    roots = counts.groupBy("conv_id").agg(F.max("turns").alias("turns")).select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("name"), F.lit(0).alias("length"), (F.col("turns") == 0).alias("last"))
    visits = staged(roots.unionByName(named.select("conv_id", (F.col("at") + 1).alias("depth"), "name", "length", (F.col("at") + 1 == F.col("turns")).alias("last"))))

    nodes = staged(visits.groupBy("name").agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs")))
    saved = (F.col("n_convs") - 1) * F.col("length")
    visits = staged(join_counted(visits, nodes, "name", "n_convs").select("conv_id", "depth", "last", "owner", "n_convs", saved.alias("saved"), (F.col("conv_id") == F.col("owner")).alias("owned")))

    # Each conversation's branch: where it starts, the node above it, and what it saves.
    mine, other = F.col("owned"), ~F.col("owned")
    branches = staged(visits.groupBy("conv_id").agg(
        F.count("*").alias("visits"), F.min(F.when(mine, F.col("depth"))).alias("top"), F.max(F.when(mine & F.col("last"), F.col("depth"))).alias("end"),
        F.max_by(F.when(other, F.col("owner")), F.when(other, F.col("depth"))).alias("onto"), F.coalesce(F.sum(F.when(mine, F.col("saved"))), F.lit(0)).alias("branch_saved"),
    ))
    forks = staged(branches.where("top > 0").groupBy(F.col("onto").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(F.count("*").alias("forks")))
    leaf = F.when(F.col("end").isNotNull() & F.col("forks").isNull(), 1).otherwise(0).cast("long")
    branches = staged(branches.join(forks.withColumnRenamed("depth", "end"), ["conv_id", "end"], "left").select("conv_id", "visits", "top", "onto", "branch_saved", leaf.alias("leaf")))

    visits = staged(join_counted(visits, branches, "conv_id", "visits"))
    grafts = visits.where(other).groupBy(F.col("owner").alias("conv_id"), "depth").agg(F.sum("branch_saved").alias("graft_saved"), F.sum("leaf").alias("graft_leaves"))
    ends = _ends(visits.where("last").select(F.col("owner").alias("node"), "depth", "conv_id"))
    owned = _below(visits.where(mine), span)
    none = F.lit(0).cast("long")
    for facts in (grafts, forks, ends):
        owned = owned.join(facts, ["conv_id", "depth"], "left")
    return owned.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("onto")).alias("parent_conv_id"), "n_convs",
        (F.when(F.col("last"), 0).otherwise(1) + F.coalesce("forks", none)).alias("n_children"),
        (F.col("leaf") + F.coalesce("graft_leaves", none)).alias("n_leaves"),
        (F.col("path_saved") + F.coalesce("graft_saved", none)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
