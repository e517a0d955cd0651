"""Compare a Spark result with a DuckDB oracle query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["field_specimens", "labelled_records", "prediction_log", "scoring_batches", "upload_lines",
          "split_members", "lineage_log", "model_metrics", "ingest_lineage", "request_predictions"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NaT or v is pd.NA:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
            elif type(v).__name__ == "date":
                v = pd.Timestamp(v)
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                v = v.item()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    def key(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return 1, round(v, 6)
        return (0, 0) if v is None else (2, str(v))
    return tuple(key(v) for v in row)


def assert_same(spark_df, ref: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(ref.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(ref, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, f"{c}: {u} vs {v} in {x} / {y}"
                elif math.isinf(u) or math.isinf(v):
                    assert u == v, f"{c}: {u} vs {v}"
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), f"{c}: {u} vs {v} in {x} / {y}"
            else:
                if hasattr(u, "isoformat") and hasattr(v, "isoformat"):
                    u, v = pd.Timestamp(u), pd.Timestamp(v)
                    u = u.tz_localize(None) if u.tzinfo else u
                    v = v.tz_localize(None) if v.tzinfo else v
                assert u == v, f"{c}: {u!r} vs {v!r} in {x} / {y}"
