"""Helpers for comparing jobs with SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

TABLES = ["driver_stats", "entity_requests", "sales_ledger", "employees", "housing_samples",
          "scored_holdout", "trials", "trial_metrics", "predict_requests", "calc_requests",
          "lineitem", "part", "supplier", "nation", "region", "orders", "customer"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


def sized_dir(size: str) -> str:
    """The table folder of one size (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``); skips if absent."""
    path = data_root() / size
    if not path.exists():
        pytest.skip(f"no {size} tables")
    return str(path)


class Result:
    """Column names and rows of a DuckDB query, as Python values."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(data_dir: str, sql: str) -> Result:
    """Run SQL in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm_value(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, Decimal):
        return _norm_value(float(v), digits)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: Result, digits: int = 9, ordered: bool = False):
    """Compare a Spark result with DuckDB's: same columns, and the same rows in any order unless ``ordered``."""
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    arranged = list if ordered else _sorted
    a = arranged(tuple(_norm_value(v, digits) for v in r) for r in spark_df.collect())
    b = arranged(tuple(_norm_value(v, digits) for v in r) for r in expected.rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)


def normalized(rows) -> list[tuple]:
    """Rows with NaN, floats and timestamps made comparable, sorted."""
    return _sorted(tuple(_norm_value(v) for v in r) for r in rows)
