"""Every fact table equals an independent plain-Python reading of the listings."""

from collections import Counter

import pytest

import brute
from paylens.schemas import FACTS
from paylens.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def pair(request, spark, data_dir):
    source = f"{data_dir}/{request.param}"
    wh = Warehouse.from_listings(spark, source, persist=True)
    yield wh, brute.tables(source)
    wh.release()


@pytest.mark.parametrize("fact", FACTS)
def test_fact_matches_python_reading(pair, fact):
    wh, expected = pair
    got = Counter(tuple(r) for r in wh.table(fact).collect())
    want = Counter(expected[fact])
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_dim_date_is_cross_product(pair):
    wh, expected = pair
    rows = wh.dates.collect()
    years = {r[1] for r in expected["agg_transaction"]}
    quarters = {r[2] for r in expected["agg_transaction"]}
    assert {(r.year, r.quarter) for r in rows} == {(y, q) for y in years for q in quarters}
    y0 = min(years)
    for r in rows:
        assert r.quarter_label == f"Q{r.quarter} {r.year}"
        assert r.period_index == (r.year - y0) * 4 + r.quarter - 1
