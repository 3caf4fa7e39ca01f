"""Compare a Spark result with a DuckDB SQL text over the same Parquet tables."""

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, float):
        return round(v, 6)
    try:
        import numpy as np

        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return None if np.isnan(v) else round(float(v), 6)
        if isinstance(v, np.bool_):
            return bool(v)
    except ImportError:
        pass
    return v


def rows(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list, list]:
    collected = df.collect()
    cols = df.columns
    recs = []
    for r in collected:
        recs.append(tuple(_norm(r[c]) for c in cols))
    return cols, sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, tables_dir: str, sql: str, columns=None) -> int:
    cols, got = spark_rows(df)
    if columns is not None:
        assert list(cols) == list(columns), (cols, columns)
    expected_pdf = duck(tables_dir, sql)
    assert list(expected_pdf.columns) == list(cols), (list(expected_pdf.columns), cols)
    expected = rows(expected_pdf, cols)
    if got != expected:
        gs, es = set(got), set(expected)
        only_got = sorted(gs - es, key=str)[:5]
        only_exp = sorted(es - gs, key=str)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in spark: {only_got}; only in sql: {only_exp}"
        )
    return len(got)
