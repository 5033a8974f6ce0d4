"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["integrations", "feed_objects", "bronze_bars", "landed_history_a", "landed_history_b", "fetch_failures"]


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # A DATE read through pandas arrives as midnight; compare both as text.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd._libs.tslibs.nattype.NaTType):
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple("" if v is None else (f"{v:.6f}" if isinstance(v, float) else str(v)) for v in r))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, check_order: bool = False) -> int:
    left = spark_df.toPandas()
    right = duck_frame(sql, data_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    if check_order:
        lrows = [tuple(_norm(v) for v in r) for r in left.itertuples(index=False, name=None)]
        rrows = [tuple(_norm(v) for v in r) for r in right.itertuples(index=False, name=None)]
    else:
        lrows, rrows = _rows(left), _rows(right)
    assert len(lrows) == len(rrows), f"{len(lrows)} rows against {len(rrows)}"
    bad = [(a, b) for a, b in zip(lrows, rrows) if not _close(a, b)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
    return len(lrows)
