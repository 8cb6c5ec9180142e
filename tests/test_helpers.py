"""Label formatting, safe percentages, the SQL helper, constraints and the JDBC round trip."""

from collections import Counter

from pyspark.sql import functions as F

from paylens.functions.labels import display_table
from paylens.functions.numeric import safe_pct
from paylens.plans import sql
from paylens.sources import jdbc
from paylens.warehouse import Warehouse


def test_labels(spark):
    df = spark.createDataFrame(
        [(123456789.0, 12345), (150000.0, 999), (-2.5e7, 12345678), (999.4, 100000)], "v double, c bigint"
    )
    rows = display_table(df, {"v": "inr_compact", "c": "human_count"}).collect()
    assert [(r.v_label, r.c_label) for r in rows] == [
        ("Rs 12.35 Cr", "12.3 K"),
        ("Rs 1.50 L", "999"),
        ("Rs -2.50 Cr", "1.23 Cr"),
        ("Rs 999", "1.00 L"),
    ]


def test_safe_pct(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (None, 2)], "n int, d int")
    assert [r.p for r in df.select(safe_pct(F.col("n"), F.col("d")).alias("p")).collect()] == [33.33, 0.0, 0.0]


def test_sql_query_with_parameters(spark, data_dir):
    wh = Warehouse.from_listings(spark, f"{data_dir}/sf0.001")
    got = sql.sql_query(spark, wh, "SELECT count(*) AS n FROM agg_transaction WHERE year = :y", y=2020).first().n
    assert got == wh.txn.where("year = 2020").count()


def test_jdbc_round_trip_with_embedded_database(spark, data_dir):
    wh = Warehouse.from_listings(spark, f"{data_dir}/sf0.001")
    # An in-process database: no server and no port.
    url = "jdbc:derby:memory:paylens_test;create=true"
    back = jdbc.jdbc_roundtrip(wh.users, url, "AGG_USER", partition_column="year")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in wh.users.collect())
