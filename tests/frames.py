"""Comparing a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ais_fixes", "report_lines", "packed_tracks", "stay_points", "harbour_fixes")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    """Exact values first, then floats rounded, so that last-bit differences
    between engines do not change the alignment of rows."""
    exact, approx = [], []
    for v in row:
        if v is None:
            exact.append((0, ""))
        elif isinstance(v, float):
            approx.append(round(v, 4))
        else:
            exact.append((1, v) if not isinstance(v, (str, bytes)) else (2, v))
    return tuple(exact), tuple(approx)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False)]
    return sorted(rows, key=_key)


def _as_int(v):
    v = _norm(v)
    return None if v is None else int(v)


def _align_integer_columns(actual, expected, columns):
    """Integer columns holding NULLs come back as floats from pandas; make
    both sides plain ints (or None) where either side is integral."""
    actual, expected = actual.copy(), expected.copy()
    for c in columns:
        kinds = {actual[c].dtype.kind, expected[c].dtype.kind}
        if kinds & {"i", "u"} or str(actual[c].dtype).startswith("Int") \
                or str(expected[c].dtype).startswith("Int"):
            actual[c] = actual[c].astype(object).map(_as_int)
            expected[c] = expected[c].astype(object).map(_as_int)
    return actual, expected


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None,
                     rel: float = 1e-9, abs_tol: float = 1e-7):
    columns = list(columns or expected.columns)
    actual, expected = _align_integer_columns(actual, expected, columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (i, c, va, ve, ra, re_)
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (i, c, va, ve, ra)
            else:
                assert va == ve, (i, c, va, ve, ra, re_)
