"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "sensor_readings", "live_readings", "workbooks", "assets", "holdout_scores",
    "model_terms", "model_baselines",
)


def duck(base: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = base / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            non_null = s.dropna()
            first = non_null.iloc[0] if len(non_null) else None
            if isinstance(first, datetime.datetime) and first.tzinfo is not None:
                out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
            elif isinstance(first, datetime.date):
                out[c] = pd.to_datetime(s)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rtol=1e-9, atol=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    cols = list(key) if key else list(a.columns)
    a = a.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xf, yf, rtol=rtol, atol=atol) | (np.isnan(xf) & np.isnan(yf))
            assert ok.all(), f"{c}: {int((~ok).sum())} differ, e.g. {xf[~ok][:5]} vs {yf[~ok][:5]}"
        else:
            xo = x.astype(object).where(x.notna(), None).tolist()
            yo = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xo, yo)) if not (p == q or (p is None and q is None))]
            assert not bad, f"{c}: {len(bad)} differ, e.g. {[(xo[i], yo[i]) for i in bad[:5]]}"


def check_job(spark, job, sql: str, base: Path, key=None, rtol=1e-9, atol=1e-9):
    actual = job(spark, str(base)).toPandas()
    expected = duck(base).execute(sql).df()
    assert_frames_match(actual, expected, key, rtol, atol)
    return actual
