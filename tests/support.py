"""Helpers for tests: a DuckDB connection over the tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["claim_messages", "event_messages", "score_requests", "inference_logs"]


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            # A table, not a view over Parquet: filters on a view can be pruned by
            # Parquet statistics, which leave NaN out.
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(con, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("object")
        elif s.dtype == object:
            s = s.map(_plain)
        out[c] = s
    return out


def _plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(round(float(x), 9) if isinstance(x, (float, np.floating)) else x for x in v)
    return v


def _sort_key(v):
    if _missing(v):
        return (0, 0)
    if isinstance(v, (float, np.floating)):
        return (1, round(float(v), 6))
    if isinstance(v, (int, np.integer, bool, np.bool_)):
        return (1, float(v))
    return (2, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                     abs_tol: float = 1e-6) -> None:
    """Multiset equality of two frames with the same columns; floats compared
    with a tolerance, nulls equal to nulls and NaN equal to NaN."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    cols = list(a.columns)
    a_rows = sorted(a.itertuples(index=False, name=None), key=lambda r: [_sort_key(v) for v in r])
    e_rows = sorted(e.itertuples(index=False, name=None), key=lambda r: [_sort_key(v) for v in r])
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for c, va, ve in zip(cols, ra, re_):
            if _missing(va) and _missing(ve):
                continue
            if _missing(va) or _missing(ve):
                raise AssertionError(f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re_}")
            if isinstance(va, (float, np.floating)) or isinstance(ve, (float, np.floating)):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    raise AssertionError(f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re_}")
            elif va != ve and str(va) != str(ve):
                raise AssertionError(f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re_}")


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas with timestamps as UTC."""
    return df.toPandas()
