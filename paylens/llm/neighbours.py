"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample: each node divides its vectors by their side of a random direction.
Every vector of the table then goes to its leaf in each tree. A query walks all trees at once with one priority
queue, nearest dividing planes first, until the leaves it has reached hold a given share
of the table. The vectors in these leaves are its candidates, ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.common import read_table, sampled, staged

TREES = 4
#: Vectors to grow trees on, about, where there are more; chosen by hash.
SAMPLE = 16_384
#: Vectors of the sample in a leaf, at most.
LEAF = 96
#: Rows in the leaves that a query reaches, over all trees, against the table's. Vectors
#: without clear clusters need this much for nine of ten neighbours; clustered ones need far less.
SEARCH_SHARE = 1.2
#: Vectors and queries that one group compares at once, about.
BLOCK = 16_384
SEED = 5


class Tree(NamedTuple):
    """Inner nodes by number: direction, offset, and the numbers of both sides; leaves are negative, from -1."""

    directions: np.ndarray
    offsets: np.ndarray
    sides: np.ndarray
    leaves: int

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row, from 0."""
        at = np.zeros(len(x), np.int64) if len(self.offsets) else np.full(len(x), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            right = np.einsum("ij,ij->i", x[inner], self.directions[node]) > self.offsets[node]
            at[inner] = self.sides[node, right.astype(int)]
        return -at - 1


def grow(x: np.ndarray, rng: np.random.Generator, leaf: int = LEAF) -> Tree:
    directions, offsets, sides, leaves = [], [], [], 0
    ahead = [(np.arange(len(x)), -1, 0)]
    while ahead:
        rows, parent, side = ahead.pop()
        direction = rng.normal(size=x.shape[1])
        direction /= np.linalg.norm(direction)
        shadow = x[rows] @ direction
        offset = float(np.median(shadow)) if len(rows) else 0.0
        right = shadow > offset
        if len(rows) <= leaf or not right.any():  # small enough, or copies of one vector
            leaves += 1
            number = -leaves
        else:
            number = len(offsets)
            directions.append(direction)
            offsets.append(offset)
            sides.append([0, 0])
            ahead += [(rows[~right], number, 0), (rows[right], number, 1)]
        if parent >= 0:
            sides[parent][side] = number
    return Tree(np.array(directions).reshape(-1, x.shape[1]), np.array(offsets), np.array(sides, np.int64).reshape(-1, 2), leaves)


def reach(forest: list[Tree], sizes: list[np.ndarray], query: np.ndarray, rows: float) -> Iterator[tuple[int, int]]:
    """(tree, leaf) in the order of one queue over all trees, until the leaves hold enough rows."""
    margins = [t.directions @ query - t.offsets for t in forest]
    queue = [(0.0, k, 0 if len(t.offsets) else -1) for k, t in enumerate(forest)]
    while queue and rows > 0:
        far, k, node = heapq.heappop(queue)
        if node < 0:
            rows -= sizes[k][-node - 1]
            yield k, -node - 1
            continue
        margin = margins[k][node]
        near, other = forest[k].sides[node][:: 1 if margin <= 0 else -1]
        heapq.heappush(queue, (far, k, int(near)))
        heapq.heappush(queue, (max(far, abs(float(margin))), k, int(other)))


def usable(vector: Column) -> Column:
    """Not null, empty or zero, and every component a finite number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SEARCH_SHARE, trees: int = TREES, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have vec_id and embedding. A query is no neighbour of its own id; equal distances go to the smaller
    vec_id. Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those without a vec_id or of another length than the table's most common one.
    Repeated rows count once. With fewer candidates than ``k``, all are returned.
    """
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")).where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    rows, asked = clean(vectors), clean(queries)
    lengths = {r.n: r["count"] for r in rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()}
    width, total = next(iter(lengths.items()), (1, 0))
    rows, asked = rows.where(F.size("v") == width), asked.where(F.size("v") == width)
    grown_on = np.array([r.v for r in sampled(rows, "vec_id", sample, SEED).orderBy("vec_id", "v").select("v").collect()]).reshape(-1, width)
    rng = np.random.default_rng(SEED)
    forest = [grow(grown_on, rng) for _ in range(trees)]
    shared = rows.sparkSession.sparkContext.broadcast([tuple(t) for t in forest])  # bounded by the sample

    @F.pandas_udf("array<int>")
    def leaves(v: pd.Series) -> pd.Series:
        x = np.stack(v) if len(v) else np.zeros((0, width))
        return pd.Series(list(np.stack([Tree(*t).leaf_of(x) for t in shared.value], 1).astype(np.int32)))

    held = staged(rows.select("vec_id", "v", F.posexplode(leaves("v")).alias("tree", "leaf")))
    sizes = [np.zeros(t.leaves) for t in forest]
    for r in held.groupBy("tree", "leaf").count().collect():  # a row per leaf
        sizes[r.tree][r.leaf] = r["count"]
    enough = max(share * total, trees * (k + 1))

    @F.pandas_udf("array<struct<tree int, leaf int>>")
    def reached(v: pd.Series) -> pd.Series:
        grown = [Tree(*t) for t in shared.value]
        return v.map(lambda q: [{"tree": a, "leaf": b} for a, b in reach(grown, sizes, np.asarray(q), enough)])

    walks = staged(asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.explode(reached("v")).alias("to")).select("query_id", "q", "to.*"))
    # Large leaves, and leaves that very many queries reach, are compared block by block.
    most = walks.groupBy("tree", "leaf").count().agg(F.max("count")).first()[0] or 0
    parts = F.create_map(*(F.lit(x) for t, s in enumerate(sizes) for leaf, n in enumerate(s) if n > block for x in (f"{t} {leaf}", int(-(-n // block)))), F.lit(""), F.lit(1))
    split = F.coalesce(parts[F.concat_ws(" ", "tree", "leaf")], F.lit(1))
    query_blocks = int(-(-most // block)) or 1
    left = walks.withColumn("asked", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), split - 1)))
    right = held.withColumn("part", F.pmod(F.xxhash64("vec_id"), split).cast("int")).withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    keys = ["tree", "leaf", "part", "asked"]

    def compared(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(ours) and len(theirs):
            theirs = theirs.sort_values("vec_id")
            x, ids = np.stack(theirs["v"]), theirs["vec_id"].tolist()
            for query, q in zip(ours["query_id"].tolist(), ours["q"], strict=True):
                far, best = np.sqrt(((x - q) ** 2).sum(1)), {}
                for i in np.argsort(far, kind="stable").tolist():
                    if ids[i] != query:
                        best.setdefault(ids[i], far[i])
                        if len(best) == k:
                            break
                out += [(query, vec, score) for vec, score in best.items()]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compared, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return best.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
