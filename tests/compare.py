"""Comparing a Spark result with a DuckDB reference result.

Rows are compared as multisets (or in order, for queries whose order is part
of the result). Floats compare with a relative tolerance, timestamps as naive
UTC wall-clock values, dates as ISO text and arrays as tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("bars", "ticks", "price_payloads", "instruments")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = [
        f'CAST("{name}" AS VARCHAR) AS "{name}"' if str(t) == "DATE" else f'"{name}"'
        for name, t in zip(rel.columns, rel.types)
    ]
    return rel.select(", ".join(cols)).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("float"):
        return _norm(float(v))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def differences(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False, rel: float = 1e-9) -> list[str]:
    """Human-readable differences; empty when the results agree."""
    if len(spark_rows) != len(ref_rows):
        extra = Counter(map(_key, spark_rows)) - Counter(map(_key, ref_rows))
        missing = Counter(map(_key, ref_rows)) - Counter(map(_key, spark_rows))
        return [f"row count {len(spark_rows)} != {len(ref_rows)}; extra {list(extra)[:3]}; missing {list(missing)[:3]}"]
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = ref_rows if ordered else sorted(ref_rows, key=_key)
    diffs = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y)):
            diffs.append(f"{x} != {y}")
            if len(diffs) >= 5:
                break
    return diffs
