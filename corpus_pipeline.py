"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paylens.llm.common import read_table
from paylens.llm.exact_dedup import drop_exact_duplicates
from paylens.llm.mixing import mixed_documents
from paylens.llm.packing import pack
from paylens.llm.simhash import drop_near_duplicates
from paylens.llm.toxicity import drop_toxic
from paylens.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without documents whose expected severity is too high, as the labelled ones teach it."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels"), examples=read_table(spark, source_dir, "documents"))


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for, in random order."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of several permitted lengths."""
    return pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_copies),
    ("near-duplicates", remove_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared folder, so no stage runs twice."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
