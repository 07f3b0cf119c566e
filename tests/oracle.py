"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["breed_traits", "region_sites", "region_climate", "scenario_requests", "region_lookups"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalised_rows(rows) -> list:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str):
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = normalised_rows(expected.fetchall())
    assert spark_df.columns == names, (spark_df.columns, names)
    got_rows = normalised_rows(tuple(r) for r in spark_df.collect())
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert _close(g, e), (g, e)
