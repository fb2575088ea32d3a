"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.jobs_sql import REFERENCE_SQL

TABLES = ["batches", "batch_records", "staged_rows", "payloads", "ledger", "audit_log"]


def norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v)
    return ("o", v)


def duck_rows(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    cols, want = duck_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert Counter(tuple(norm(v) for v in r) for r in got) == Counter(tuple(norm(v) for v in r) for r in want)
