"""The stored state summary and the warehouse as catalog tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.plans import load, named_tables, rollup, views
from paylens.schemas import TABLES, schema_of
from paylens.sources import documents
from paylens.warehouse import Warehouse


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def store_parts(spark, source):
    listing = documents.read_listing(spark, f"{source}/aggregated_documents.parquet")
    return listing, load.dim_state(spark.read.parquet(f"{source}/state_registry.parquet"))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_refreshed_summary_equals_view_of_all_files(spark, data_dir, scratch, sample):
    source = f"{data_dir}/{sample}"
    listing, states = store_parts(spark, source)
    late = F.col("modification_time") >= F.lit("2021-07-01T00:00:00Z").cast("timestamp")
    # The later files come first: an older delivery must not replace a newer one.
    rollup.apply_files(spark, listing.where(late), scratch)
    rollup.apply_files(spark, listing.where(~late), scratch)
    assert bag(rollup.summary(rollup.read_store(spark, scratch), states)) == bag(views.vw_state_txn_summary(spark, source))
    again = rollup.apply_files(spark, listing, scratch)
    assert rollup.changes(*again, states).count() == 0


def test_changes_are_those_between_two_views(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    cutoff = "2022-01-01T00:00:00Z"
    listing, states = store_parts(spark, source)
    early = documents.choose_latest(spark, listing.where(F.col("modification_time") < F.lit(cutoff).cast("timestamp")))

    def figures(rows):
        known = {r.state for r in states.collect()}
        sums = rows.groupBy("state", "year", "quarter").agg(F.sum("txn_count"), F.sum("txn_amount")).collect()
        return {tuple(r[:3]): tuple(r[3:]) for r in sums if r.state in known}

    old = figures(load.build_fact(early, "agg_transaction"))
    new = figures(Warehouse.from_listings(spark, source).txn)
    expected = {
        (*key, "added" if key not in old else "removed" if key not in new else "changed", *old.get(key, (None, None)), *new.get(key, (None, None)))
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    }
    got = [tuple(r) for r in rollup.refresh_state_rollup(spark, source, cutoff, scratch).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    everything = rollup.refresh_state_rollup(spark, source, "2000-01-01T00:00:00Z", scratch).collect()
    assert {r.change for r in everything} == {"added"} and len(everything) == len(new)


def test_named_tables_hold_the_warehouse(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    first = named_tables.catalog_tables(spark, f"{data_dir}/sf0.001", "named_test", scratch).collect()
    got = named_tables.catalog_tables(spark, source, "named_test", scratch).collect()
    assert len(first) == len(got) == sum(len(schema_of(t)) for t in TABLES)
    derived = Warehouse.from_listings(spark, source)
    for table in TABLES:
        rows = [tuple(r) for r in derived.table(table).collect()]
        assert bag(spark.sql(f"SELECT * FROM named_test.{table}")) == Counter(rows)
        for i, field in enumerate(schema_of(table)):
            filled = sum(r[i] is not None for r in rows)
            assert (table, field.name, i + 1, field.dataType.simpleString(), len(rows), filled) in got
    assert bag(spark.sql("SELECT * FROM vw_state_txn_summary")) == bag(views.vw_state_txn_summary(spark, source))


def test_named_table_with_other_columns_is_an_error(spark, scratch):
    spark.sql(f"CREATE DATABASE named_other LOCATION '{scratch}/db'")
    spark.sql(f"CREATE TABLE named_other.agg_user (state string) USING parquet LOCATION '{scratch}/other'")
    empty = Warehouse(spark, lambda t: spark.createDataFrame([], schema_of(t)))
    with pytest.raises(ValueError, match="other columns"):
        named_tables.fill_tables(spark, empty, "named_other", scratch)
