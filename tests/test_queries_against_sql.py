"""Catalogue queries against their SQL, run by another engine over independently read tables."""

from decimal import Decimal

import brute
import duckdb
import pyarrow as pa
import pytest

from paylens.plans import catalog, dashboard, insights, reports, views, warehouse_sql
from paylens.schemas import FACTS, schema_of
from paylens.warehouse import Warehouse

NAMES = [n for n, v in vars(warehouse_sql).items() if n.isupper() and isinstance(v, str)]
FUNCTIONS = {name: f for module in (catalog, dashboard, insights, reports, views) for name, f in vars(module).items()}
ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "decimal(20,2)": pa.decimal128(20, 2), "decimal(8,4)": pa.decimal128(8, 4)}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def engines(request, spark, data_dir):
    source = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for macro in warehouse_sql.MACROS:
        con.execute(macro)
    tables = brute.tables(source)
    for name in FACTS:
        fields = schema_of(name).fields
        columns = zip(*tables[name], strict=True) if tables[name] else [[] for _ in fields]
        con.register(f"read_{name}", pa.table({f.name: pa.array(c, ARROW[f.dataType.simpleString()]) for f, c in zip(fields, columns, strict=True)}))
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_{name}")
    con.execute(f"CREATE TABLE dim_state AS SELECT * FROM '{source}/state_registry.parquet'")
    wh = Warehouse.from_listings(spark, source, persist=True)
    yield con, wh
    wh.release()


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        # Engines round ties of doubles differently, by one unit of the last place.
        return a is not None and b is not None and float(a) == pytest.approx(float(b), rel=1e-9, abs=0.0101 if abs(float(a) * 1000 - round(float(a) * 1000)) < 1e-6 else 1e-9)
    return a == b


def order(row):
    return str([x for x in row if not isinstance(x, float)])


@pytest.mark.parametrize("name", NAMES)
def test_query_equals_its_sql(spark, engines, name):
    con, wh = engines
    sql = getattr(warehouse_sql, name)
    wanted = con.execute(sql).fetchall()
    found = [tuple(r) for r in FUNCTIONS[name.lower()](spark, wh).collect()]
    if "LIMIT" not in sql or name in ("CATEGORY_MIX_BY_STATE", "KPI_RATIOS"):
        wanted, found = sorted(wanted, key=order), sorted(found, key=order)
    assert len(found) == len(wanted) > 0
    for a, b in zip(found, wanted, strict=True):
        assert len(a) == len(b) and all(map(same, a, b)), (a, b)


def test_report_table_repeats_the_reports(spark, engines):
    _, wh = engines
    table = {(r.section, r.metric): r for r in reports.report_kpi_table(spark, wh).collect()}
    sections = {"headline": reports.report_headline, "concentration": reports.report_state_concentration, "seasonality": reports.report_seasonality, "insurance": reports.report_insurance, "users": reports.report_users}
    for (section, metric), r in table.items():
        assert r.value == pytest.approx(float(sections[section](spark, wh).first()[metric])) and r.display
    assert len(table) == 15


def test_ranking_labels_tell_value_and_volume(spark, engines):
    _, wh = engines
    plain = {r.state: (r.txn_amount, r.txn_count) for r in dashboard.state_ranking(spark, wh).collect()}
    labelled = dashboard.state_ranking_labels(spark, wh).collect()
    assert {r.state: (r.txn_amount, r.txn_count) for r in labelled} == plain
    for r in labelled:
        if r.txn_amount >= Decimal(10) ** 7:
            shown = float("".join(c for c in r.value_label if c.isdigit() or c == "."))
            unit = Decimal(10) ** (12 if "lakh" in r.value_label.lower() or "L Cr" in r.value_label else 7)
            assert shown == pytest.approx(float(r.txn_amount / unit), rel=0.02, abs=0.011), r
