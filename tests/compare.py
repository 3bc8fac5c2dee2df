"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

from fraudscope.plans.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6, ordered: bool = False) -> int:
    """Assert the Spark DataFrame holds the same rows as the SQL (as multisets unless ordered)."""
    cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()])
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    missing = [c for c in cols if c not in names]
    assert not missing, f"columns missing from the reference: {missing}"
    assert set(names) == set(cols), f"column sets differ: {sorted(set(names) ^ set(cols))}"
    idx = [names.index(c) for c in cols]
    want = _rows([tuple(r[i] for i in idx) for r in want_raw])
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{c}: {a} vs {b} in {g} / {w}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), f"{c}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {w}"
    return len(got)
