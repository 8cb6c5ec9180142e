"""Stored payment totals and SQL procedures equal what the facts say."""

import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from paylens.plans import dashboard, views
from paylens.plans.cube import CUBES, every_level, payment_cube, store_cube, store_payment_totals
from paylens.plans.sql import sql_query
from paylens.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(spark, data_dir, request):
    warehouse = Warehouse.from_listings(spark, f"{data_dir}/{request.param}", persist=True)
    yield warehouse
    warehouse.release()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_levels_are_plain_sums(spark, wh):
    columns = CUBES["agg_transaction"]
    expected = defaultdict(lambda: [0, 0])
    for r in wh.txn.collect():
        for level in every_level(columns):
            held = expected[(",".join(level), *(r[c] if c in level else None for c in columns))]
            held[0] += r.txn_count
            held[1] += r.txn_amount
    assert rows(payment_cube(spark, wh)) == sorted(((*k, *v) for k, v in expected.items()), key=str)


def test_answers_equal_those_from_the_facts(spark, wh):
    stored = store_payment_totals(spark, wh)
    for year, quarter in [*product([None, wh.dates.first().year], [None, 3]), (1999, 0)]:
        for name in ("state_ranking", "region_share", "category_breakdown", "top_districts"):
            answer = getattr(stored, name)(year=year, quarter=quarter)
            assert rows(answer) == rows(getattr(dashboard, name)(spark, wh, year=year, quarter=quarter)), (name, year, quarter)


def test_answers_read_the_coarsest_level_only(spark, wh, scratch):
    stored = store_payment_totals(spark, wh, scratch)
    level = stored.cubes["agg_transaction"].number(["year", "state"])
    year = wh.dates.first().year
    plan = stored.state_ranking(year=year)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*\(level#\d+ = {level}\)", plan)
    few = store_cube(wh.txn, "agg_transaction", f"{scratch}/few", [("year", "state"), ("year", "quarter", "state", "category")])
    assert few.totals(spark, ["state"]).columns[:2] == ["year", "state"]
    assert few.totals(spark, ["quarter"]).columns[:4] == ["year", "quarter", "state", "category"]
    assert few.rows(spark).select("level").distinct().count() == 2
    with pytest.raises(ValueError):
        few._replace(levels=few.levels[:1]).totals(spark, ["category"])


def test_no_facts_no_totals(spark, wh):
    empty = Warehouse(spark, lambda name: wh.table(name).limit(0))
    assert payment_cube(spark, empty).count() == 0
    assert store_payment_totals(spark, empty).state_ranking(year=2020).count() == 0


def test_procedures_in_sql(spark, wh):
    assert rows(sql_query(spark, wh, "SELECT * FROM sp_yoy_growth()")) == rows(views.sp_yoy_growth(spark, wh))
    periods = [(r.year, r.quarter) for r in wh.dates.collect()]
    for year, quarter in periods[:2]:
        called = spark.sql(f"SELECT * FROM sp_top_states({year}, {quarter}, 7)").collect()
        assert called == views.sp_top_states(spark, wh, year=year, quarter=quarter, limit=7).collect()
    assert spark.sql("SELECT * FROM sp_top_states(1999, 1, 10)").count() == 0
    assert spark.sql("SELECT * FROM sp_top_states(`limit` => 2, year => 2022, quarter => 1)").count() == 2
    for arguments in ("", "2023", "2023, 4"):
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT * FROM sp_top_states({arguments})").collect()
    every = rows(views.sql_procedures(spark, wh))
    assert {r[:2] for r in every} <= set(periods)
    for year, quarter in periods[-3:]:
        expected = [(year, quarter, i, *r) for i, r in enumerate(views.sp_top_states(spark, wh, year=year, quarter=quarter).collect(), 1)]
        assert [r for r in every if r[:2] == (year, quarter)] == sorted(expected, key=str)
