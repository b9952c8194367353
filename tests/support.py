"""Test helpers: run reference SQL in DuckDB over Parquet tables and compare
results with a Spark DataFrame as multisets of rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT * FROM ({sql}) AS q")
    cols = [d[0] for d in rel.description]
    return pd.DataFrame(rel.fetchall(), columns=cols)


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds (zone-independent)."""
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            sel.append(F.unix_micros(F.to_utc_timestamp(F.col(f.name).cast("timestamp"),
                                                        F.current_timezone())).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            sel.append(F.unix_date(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            sel.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            sel.append(F.col(f.name))
    rows = df.select(*sel).collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm_value(v):
    import json
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp) or (hasattr(v, "timestamp") and hasattr(v, "tzinfo")):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if hasattr(v, "toordinal") and not hasattr(v, "hour"):
        return v.toordinal() - 719163
    if isinstance(v, (list, tuple)):
        return json.dumps(list(v), separators=(",", ":"))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6), ""))
        else:
            out.append((2, 0, str(v)))
    return tuple(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(_rows(actual), key=_key)
    e = sorted(_rows(expected), key=_key)
    bad = 0
    first = None
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                ok = va is None and ve is None
            elif isinstance(va, float) or isinstance(ve, float):
                ok = math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = va == ve
            if not ok:
                bad += 1
                first = first or (ra, re_)
                break
    assert bad == 0, f"{bad} rows differ, first: {first}"
