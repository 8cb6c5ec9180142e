"""The audit jobs and the state dimension against their SQL statements, run
by DuckDB over the same Parquet tables."""

from collections import Counter
from datetime import timezone

import duckdb
import pytest

from paylens.plans import tables

TABLES = ("aggregated_documents", "map_documents", "top_documents", "state_registry")


def duck(source, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(timezone.utc).replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return Counter(out)


def test_dim_state_matches_sql(spark, data_dir):
    source = f"{data_dir}/odd"
    got = Counter(tuple(r) for r in tables.load_dim_state(spark, source).collect())
    assert got == Counter(duck(source, tables.DIM_STATE_SQL))
