"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from peerlens.sources.tables import TABLE_NAMES


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the raw tables registered as views under their names."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert the two frames hold the same multiset of rows (column order from ``expected``)."""
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    left, right = _rows(actual, columns), _rows(expected, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), (a, b)
