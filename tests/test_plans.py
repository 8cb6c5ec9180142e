"""Physical plan checks: pruning, bounded top-n, and no Python in the plans."""

import pytest

from paylens.plans import catalog, dashboard, jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("wh"))
    jobs.ingest_warehouse(spark, f"{data_dir}/sf0.001", target).collect()
    return jobs.open_published(spark, target)


def test_period_filter_prunes_partitions(spark, published):
    plan = plan_of(dashboard.state_ranking(spark, published, year=2020, quarter=2))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_top_n_per_group_is_limited_before_the_shuffle(spark, published):
    plan = plan_of(catalog.state_top_districts(spark, published))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [catalog.state_rank, catalog.state_pareto, catalog.district_quintile_share, dashboard.kpi_summary])
def test_no_python_in_plans(spark, published, query):
    plan = plan_of(query(spark, published))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
