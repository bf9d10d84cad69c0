"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["feed_actions", "message_actions", "experiment_plans", "activity_cube", "sent_notifications"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-12):
    cols, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(a, e)), (a, e)
