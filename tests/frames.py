"""Compare a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("metrics_5m", "metrics_landing", "service_features_hourly", "rollup_runs")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same row count, and equal rows after sorting (floats to ``rel``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    columns = list(expected.columns)
    a = sorted(_rows(actual, columns), key=_key)
    e = sorted(_rows(expected, columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, re_)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, x, y, ra, re_)
            else:
                assert x == y, (c, x, y, ra, re_)
