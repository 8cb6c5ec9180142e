"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import checkpoint_dir

ID, TEXT = "doc_id", "text"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_bytes(column: str = TEXT) -> Column:
    """A text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(bytearray()))


def staged(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder and read back.

    This cuts the lineage: later stages, repeated reads and tasks that a lost
    executor leaves behind start from files that every executor can read. The
    files stay there, as a checkpoint's do, since the caller's result reads them.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = 20_000, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches that stay small even where single values are long."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if len(held) >= max_rows or size >= max_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def sampled(df: DataFrame, key: str, about: int, seed: int) -> DataFrame:
    """About so many rows of ``df``, or all if there are no more, chosen by a hash of ``key``.

    Each row is judged on its own, so no task gathers candidates from the others.
    """
    share = about / max(about, df.count())
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53)
    return df.where(drawn < share)


def ranked(df: DataFrame, *order: Column | str) -> DataFrame:
    """(row, rank): all columns of ``df`` in one struct, and each row's place from 0 in the given order.

    The rows are sorted by ranges and written once. Only the number of rows in each range goes
    through the driver. Rows that are equal in ``order`` may be cut apart anywhere, so one value that
    very many rows share needs no task of its own.
    """
    keys = [F.col(x) if isinstance(x, str) else x for x in order]
    told = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), *(k.alias(f"key{i}") for i, k in enumerate(keys)))
    told = told.withColumn("tie", F.monotonically_increasing_id())
    by = [F.asc_nulls_first(c) for c in told.columns[1:]]
    # The upper bits of the new number are the range, the lower 33 count its rows.
    placed = staged(told.repartitionByRange(*by).sortWithinPartitions(*by).select("row", F.monotonically_increasing_id().alias("place")))
    before, starts = 0, []
    for number, rows in sorted(placed.groupBy(F.shiftright("place", 33)).count().collect()):
        starts.append((number, before))
        before += rows
    starts = df.sparkSession.createDataFrame(starts, "part long, before long")
    return placed.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("part")).select(
        "row", (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("rank")
    )


def join_counted(rows: DataFrame, facts: DataFrame, key: str, matches: str) -> DataFrame:
    """``rows`` with what ``facts`` says about their ``key``; ``matches`` is the number of rows that each fact is for.

    A key that more than a thousandth of the rows share would fill a task of its own. There are at
    most a thousand such keys, so their facts are broadcast. All others meet behind a shuffle.
    Both tables are read twice and should be stored ones.
    """
    total = facts.agg(F.sum(matches)).first()[0] or 0
    frequent = F.broadcast(facts.where(F.col(matches) * 1000 > total))
    rest = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(facts.where(F.col(matches) * 1000 <= total), key))


def one_row_each(docs: DataFrame, digest: Column, decisions: DataFrame) -> DataFrame:
    """``docs`` without what is not ``kept``, and one row only where rows repeat both doc_id and text.

    ``decisions`` has (doc_id, digest, kept) for every row; ``digest`` computes the same digest from
    ``docs``. Null ids are matched like others. All columns stay as they are, whatever their names.
    """
    judged = decisions.groupBy(F.col(ID).alias("of_id"), F.col("digest").alias("of_text")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    judged = staged(judged.where("NOT kept OR rows > 1"))
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(ID).cast("long").alias("id"), digest.alias("digest"))
    same = (F.col("digest") == F.col("of_text")) & F.col("id").eqNullSafe(F.col("of_id"))
    rest = marked.join(judged, same, "left_anti")
    repeated = judged.where("kept")
    if not repeated.isEmpty():
        rest = rest.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["id", "digest"]))
    return rest.select("doc.*")
