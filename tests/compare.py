"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["surveys", "questionnaires", "sections", "questions", "choices", "enumerators", "quotas",
          "sample_units", "assignments", "interviews", "answers", "paradata"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(v) + 0.0
    return v


def _exact_part(row):
    return tuple("<f>" if isinstance(x, float) else x for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def unmatched(got, exp):
    """Rows of each side without a partner: equal non-float values, floats within 1e-9."""
    pool: dict = {}
    for r in exp:
        pool.setdefault(repr(_exact_part(r)), []).append(r)
    extra = []
    for r in got:
        cands = pool.get(repr(_exact_part(r)), [])
        for i, c in enumerate(cands):
            if _close(r, c):
                del cands[i]
                break
        else:
            extra.append(r)
    missing = [r for rows in pool.values() for r in rows]
    return extra, missing


def assert_same(df, root: str, sql: str, max_show: int = 5):
    cols, expected = duckdb_rows(root, sql)
    got_cols = df.columns
    assert got_cols == cols, f"columns differ:\n spark  {got_cols}\n duckdb {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    only_spark, only_duck = unmatched(got, exp)
    if only_spark or only_duck or len(got) != len(exp):
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(exp)}\n"
            f" only in spark: {only_spark[:max_show]}\n only in duckdb: {only_duck[:max_show]}")
