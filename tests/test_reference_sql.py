"""Each job of `scrubline.plans.queries` against its reference SQL, run by DuckDB."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from scrubline.plans import queries as Q
from scrubline.plans.people_sql import PEOPLE_SQL
from scrubline.plans.reference_sql import REFERENCE_SQL

SQL = REFERENCE_SQL | PEOPLE_SQL


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(timespec="milliseconds")
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in ("event_archive", "removal_criteria", "event_layout", "bulk_criteria", "identity_links"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, duck, name):
    df = getattr(Q, name)(spark, tables)
    got = Counter(tuple(normalize(r[c]) for c in df.columns) for r in df.collect())
    rel = duck.execute(SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    want = Counter(tuple(normalize(v) for v in r) for r in rel.fetchall())
    assert got == want
