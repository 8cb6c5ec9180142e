"""Name cleaning, document classification and the measure rules on hand-built rows."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from paylens.functions.text import clean_district
from paylens.plans import load
from paylens.plans.jobs import open_published
from paylens.sources import documents

PREFIX = "landing/20240101T000000Z/feed-000"


def test_clean_district(spark):
    cases = {
        "north-east hills district": "North-East Hills",
        "Foo District 1 district": "Foo District 1",
        "o'neil north-east 24th district": "O'Neil North-East 24Th",
        "  KALAPUR   district ": "Kalapur",
        "ñandú district": "Ñandú",
        "ward 9b district": "Ward 9B",
        "ΣΑΣ": "Σας",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r.name: r.clean for r in df.select("name", clean_district(F.col("name")).alias("clean")).collect()}
    assert got == cases


def _listing(spark, rows):
    data = [(p, datetime(2024, 1, 1, 0, 0, s), len(c), bytearray(c)) for p, s, c in rows]
    df = spark.createDataFrame(data, documents.LISTING_SCHEMA)
    return df.select("*", F.lit("f").alias("src_file"), F.monotonically_increasing_id().alias("src_row"))


def _path(section, state, year, quarter):
    return f"{PREFIX}/{section}/country/india/state/{state}/{year}/{quarter}.json"


def test_status_and_stray_paths(spark):
    # Made-up delivery rows exercising every kind of bad file.
    rows = [
        (_path("aggregated/transaction", "a", 2020, 1), 0, b'{"data": {"transactionData": []}}'),
        (_path("aggregated/transaction", "b", 2020, 1), 0, b'{"transactionData": []}'),
        (_path("aggregated/transaction", "c", 2020, 1), 0, b'{"data": null}'),
        (_path("aggregated/transaction", "d", 2020, 1), 0, b'{"data": {}}'),
        (_path("aggregated/transaction", "e", 2020, 1), 0, b'{"data": {"transa'),
        (_path("aggregated/transaction", "f", 2020, 1), 0, b"\xff\xfe{}"),
        (_path("aggregated/transaction", "g", 2020, 1), 0, b""),
        (_path("aggregated/transaction", "h", 2020, 1), 0, b'{"data": {"x": NaN, "x": 1}}'),
        (_path("aggregated/transaction", "i", 2020, 1), 0, b"[1, 2]"),
        (f"{PREFIX}/aggregated/transaction/country/india/state/j/latest/1.json", 0, b'{"a": 1}'),
        (f"{PREFIX}/aggregated/transaction/country/india/state/j/2020/notes.json", 0, b'{"a": 1}'),
        (_path("aggregated/transaction", "k", 2020, 5), 0, b'{"a": 1}'),
    ]
    parsed = documents.parse(documents.locate(_listing(spark, rows)), keep_payload=False)
    got = {r.state: r.status for r in parsed.collect()}
    assert got == {
        "a": "ok", "b": "ok", "c": "empty", "d": "empty", "e": "corrupt", "f": "corrupt",
        "g": "corrupt", "h": "ok", "i": "empty", "k": "ok",
    }


def test_latest_delivery_and_measure_rules(spark):
    section = "aggregated/transaction"
    old = b'{"data": {"transactionData": [{"name": "Old", "paymentInstruments": [{"count": 1, "amount": 1}]}]}}'
    new = (
        b'{"data": {"transactionData": ['
        b'{"name": "A", "paymentInstruments": [{"count": 5, "amount": 10.005}, {"count": 99, "amount": 99}]},'
        b'{"name": "B", "paymentInstruments": []},'
        b'{"name": "C", "paymentInstruments": [{"count": "12", "amount": "3.5"}]},'
        b'{"name": "D", "paymentInstruments": [{"count": null, "amount": 1}]},'
        b'{"name": "E", "paymentInstruments": [{"count": "abc", "amount": 1}]},'
        b'{"name": "F", "paymentInstruments": [{"count": -1, "amount": 1}]},'
        b'{"name": "G", "paymentInstruments": [{"count": NaN, "count": 7}]},'
        b'{"paymentInstruments": [{"amount": 2}]}'
        b"]}}"
    )
    broken_newer = b'{"data": {"transactionData": [{"na'
    rows = [
        (f"{PREFIX}-1/{section}/country/india/state/s/2021/2.json", 1, old),
        (f"{PREFIX}-2/{section}/country/india/state/s/2021/2.json", 2, new),
        (f"{PREFIX}-2/{section}/country/india/state/s/2021/2.json", 2, new),
        (f"{PREFIX}-3/{section}/country/india/state/s/2021/2.json", 3, broken_newer),
    ]
    docs = documents.choose_latest(spark, _listing(spark, rows))
    got = sorted((r.category or "", r.txn_count, str(r.txn_amount)) for r in load.build_fact(docs, "agg_transaction").collect())
    assert got == [
        ("", 0, "2.00"),
        ("A", 5, "10.01"),
        ("B", 0, "0.00"),
        ("C", 12, "3.50"),
        ("G", 7, "0.00"),
    ]


def test_title_case_matches_rule_on_generated_names(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from paylens.functions.text import title_case

    alphabet = st.sampled_from(list("abcXYZ ñÉß'-09_.& ") + ["क", "中", "\U0001d400"])

    def expected(s):
        out, prev_letter = [], False
        for ch in s:
            out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
            prev_letter = ch.isalpha()
        return "".join(out)

    samples = []

    @settings(max_examples=200, suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(s):
        samples.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select("s", title_case(F.col("s")).alias("t")).collect()
    # Letters with context-dependent case (final sigma) or titlecase forms are
    # left out of the alphabet; the fixed cases above cover them.
    for row in got:
        assert row.t == expected(row.s), row.s
