"""Shared fixtures: a local Spark session, the test tables, and result comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

LOG_TABLES = ["user_behavior", "behavior_feed", "access_log", "marketing_events", "ad_clicks",
              "login_events", "order_events", "payment_receipts"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eventide-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("eventide-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


def data_dir(scale: str) -> str:
    """Folder of the shared test tables at one scale (``sf0.01``, ``odd``, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOG_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_over_frames(frames: dict[str, pd.DataFrame]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, frame in frames.items():
        con.register(f"_{name}", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("int64").where(col.notna(), None)
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and isinstance(sample.iloc[0], (datetime.date, datetime.datetime)):
                col = pd.to_datetime(out[c])
                out[c] = col.astype("datetime64[us]").astype("int64").where(col.notna(), None)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    return (1, repr(type(v).__name__ in ("int", "float")), v if not isinstance(v, float) else round(v, 6))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Equal as multisets of rows, with relative tolerance on floating values."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normal(actual), _normal(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    rows_a = sorted((tuple(_clean(v) for v in r) for r in a.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    rows_e = sorted((tuple(_clean(v) for v in r) for r in e.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for ra, re_ in zip(rows_a, rows_e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=float_tol, abs_tol=float_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def _clean(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
