"""Facts nested back into delivery documents load into the same facts."""

from collections import Counter

from pyspark.sql import functions as F

from paylens.plans import load
from paylens.sources import documents
from paylens.warehouse import Warehouse


def test_transactions_round_trip_through_json(spark, data_dir):
    facts = Warehouse.from_listings(spark, f"{data_dir}/sf0.01").txn
    item = F.struct(
        F.col("category").alias("name"),
        F.array(
            F.struct(
                F.lit("TOTAL").alias("type"),
                F.col("txn_count").alias("count"),
                F.col("txn_amount").alias("amount"),
            )
        ).alias("paymentInstruments"),
    )
    docs = facts.groupBy("state", "year", "quarter").agg(F.collect_list(item).alias("items"))
    listing = docs.select(
        F.format_string(
            "landing/20240101T000000Z/feed-000/aggregated/transaction/country/india/state/%s/%d/%d.json",
            "state", "year", "quarter",
        ).alias("path"),
        F.to_timestamp(F.lit("2024-01-01 00:00:00")).alias("modification_time"),
        F.lit(0).cast("bigint").alias("length"),
        F.to_json(F.struct(F.struct(F.col("items").alias("transactionData")).alias("data"))).cast("binary").alias("content"),
        F.lit("generated").alias("src_file"),
        F.monotonically_increasing_id().alias("src_row"),
    )
    again = load.build_fact(documents.choose_latest(spark, listing), "agg_transaction")
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in facts.collect())
