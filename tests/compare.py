"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pandas as pd

TABLES = ("log_items", "log_records", "metric_records", "alert_records", "hosts", "monitors", "incident_items", "windowed_metric_records")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, json_cols, col):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        v = bytes(v)
        if col in json_cols:
            return json.dumps(json.loads(v.decode("utf-8")), sort_keys=True)
        return v.hex()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, float):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns, json_cols=()):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, json_cols, c) for v, c in zip(rec, columns)))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, folder, sql, json_cols=(), approx=()):
    got = spark_pdf(spark_df)
    want = duck(folder, sql)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols, json_cols), rows_of(want, cols, json_cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        if a != b:
            for x, y, c in zip(a, b, cols):
                if c in approx and x is not None and y is not None:
                    assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (c, a, b)
                else:
                    assert x == y, (c, a, b)
    return len(g)
