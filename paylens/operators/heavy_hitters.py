"""Keys that hold much of a total, found in bounded memory.

An exact sum per key needs room for every key. Here each task keeps at most a given number of counters
(the weighted form of Misra and Gries' summary): when more keys come, the weight of the largest one that
has no room is taken off all of them. Every such cut takes its amount off more keys than there are counters,
so all cuts together come to less than the total weight over the number of counters.
Summaries of different tasks are added up by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.session import checkpoint_dir
from paylens.sources.sinks import new_version, write_table

SUMMARY_DDL = "key string, weight double, seen double, missed double"


def _summaries(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """One task's counters, and a row without a key that has the weight seen and the sum of all cuts."""
    held, total, cuts = None, 0.0, 0.0
    for batch in filter(len, batches):
        new = pa.table({"key": batch.column(0), "weight": batch.column(1)})
        total += float(np.sum(batch.column(1).to_numpy(zero_copy_only=False)))
        held = new if held is None else pa.concat_tables([held, new])
        held = held.group_by("key").aggregate([("weight", "sum")]).rename_columns({"weight_sum": "weight"}).select(["key", "weight"])
        if len(held) > counters:
            weights = held["weight"].to_numpy()
            cut = float(np.partition(weights, -counters - 1)[-counters - 1])
            cuts += cut
            held = held.set_column(1, "weight", pa.array(weights - cut)).filter(pa.array(weights > cut))
    if held is not None:
        none = pa.array(np.zeros(len(held)))
        for part in pa.table({"key": held["key"], "weight": held["weight"], "seen": none, "missed": none}).to_batches():
            yield part
        yield pa.record_batch([pa.nulls(1, held["key"].type), pa.array([0.0]), pa.array([total]), pa.array([cuts])], names=["key", "weight", "seen", "missed"])


def heavy_hitters(df: DataFrame, key: str, weight: Column, share: float, error: float) -> DataFrame:
    """(``key``, weight): every key with at least ``share`` of the total weight, and no key with under half of that.

    A returned weight is at most ``error`` of the total below the true one, and never above it. Weights must not be
    negative; null ones count as 0. A null key is a key like others. Keys without any weight are never returned.
    """
    if not 0 < share <= 1 or error <= 0:
        raise ValueError("share must be above 0 and at most 1, and error above 0")
    counters = int(np.ceil(1 / min(error, share / 2)))
    rows = df.select(F.col(key).cast("string").alias("key"), F.coalesce(weight.cast("double"), F.lit(0.0)).alias("weight"))
    # Written once: both the sums and the total read them, and they are small.
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/paylens/summaries/{new_version()}"
    write_table(rows.mapInArrow(lambda batches: _summaries(batches, counters), SUMMARY_DDL), path)
    sums = df.sparkSession.read.schema(SUMMARY_DDL).parquet(path).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("weight", "seen", "missed")))
    # A key may have lost as much as all cuts took. The margin is for rounding.
    bar = sums.agg(F.sum("seen") * F.lit(share * (1 - 1e-9)) - F.sum("missed")).scalar()
    return sums.where((F.col("weight") > 0) & (F.col("weight") >= bar)).select(F.col("key").alias(key), "weight")
