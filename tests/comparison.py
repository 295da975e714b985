"""Comparison of a DataFrame with SQL that states the same result for DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb

ENROLMENT_TABLES = [
    "enrolments",
    "enrolment_lines",
    "models",
    "model_weights",
    "training_epochs",
    "grade_predictions",
    "completion_scores",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(data_dir: str, sql: str, tables=ENROLMENT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()], cols


def assert_same(df, data_dir: str, sql: str, tol: float = 1e-6):
    expected, cols = duck_rows(data_dir, sql)
    got = [r.asDict(recursive=True) for r in df.collect()]
    assert list(df.columns) == cols or sorted(df.columns) == sorted(cols), (df.columns, cols)
    a = rows_of(got, cols)
    b = rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float) and not (math.isinf(u) or math.isinf(w)):
                assert abs(u - w) <= tol * max(1.0, abs(w)), (x, y)
            else:
                assert u == w, (x, y)
