"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import math

import duckdb

TABLES = ("file_listing", "recording_lines", "stimulus_lines", "sample_feed", "analysis_requests")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return _norm(a) == _norm(b)


def assert_same(spark_df, folder: str, sql: str, key, tie=None):
    """Compare rows by key; ``tie(row_spark, row_other)`` may excuse a mismatch."""
    cols, other = duckdb_rows(folder, sql)
    mine = [r.asDict(recursive=True) for r in spark_df.collect()]
    theirs = [dict(zip(cols, r)) for r in other]
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    by_key = {tuple(r[k] for k in key): r for r in theirs}
    assert len(by_key) == len(theirs), "oracle key not unique"
    mk = {tuple(r[k] for k in key): r for r in mine}
    assert len(mk) == len(mine), "result key not unique"
    missing = set(by_key) - set(mk)
    extra = set(mk) - set(by_key)
    assert not missing and not extra, (sorted(missing)[:5], sorted(extra)[:5])
    bad = []
    for k, r in mk.items():
        o = by_key[k]
        for c in cols:
            if not close(r[c], o[c]):
                if tie is not None and tie(r, o, c):
                    continue
                bad.append((k, c, r[c], o[c]))
    assert not bad, bad[:10]
    return len(mine)


def near_tie(r, o, col) -> bool:
    if col != "flagged":
        return False
    s, b = r["stat"], r["baseline"]
    return abs(s - b) <= 1e-9 * max(abs(s), abs(b), 1e-300)
