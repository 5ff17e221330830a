"""Shared fixtures: one local Spark session, data folders, DuckDB reference runs."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["card_txn_raw", "txn_csv_lines", "txn_to_score"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardrisk-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("cardrisk.output.dir", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from cardrisk.config import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
            vals = out[c].dropna()
            if len(vals) and (vals == vals.dt.normalize()).all():
                out[c] = out[c].map(lambda v: None if pd.isna(v) else str(v)[:10])
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = out[c].map(lambda v: None if v is None or v is pd.NaT else str(v)[:10])
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9):
    """Same rows (matched by key), same columns, numbers equal to ``rtol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual).sort_values(keys).reset_index(drop=True)
    e = _normalise(expected).sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_numeric_dtype(av) and pd.api.types.is_numeric_dtype(ev) and not pd.api.types.is_bool_dtype(av):
            x = av.to_numpy(dtype=float, na_value=np.nan)
            y = ev.to_numpy(dtype=float, na_value=np.nan)
            ok = np.isclose(x, y, rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at {np.argmin(ok)}: {x[~ok][:3]} vs {y[~ok][:3]}"
        else:
            left = [None if v is None or pd.isna(v) else v for v in av]
            right = [None if v is None or pd.isna(v) else v for v in ev]
            left = [bool(v) if isinstance(v, (bool, np.bool_)) else v for v in left]
            right = [bool(v) if isinstance(v, (bool, np.bool_)) else v for v in right]
            if pd.api.types.is_datetime64_any_dtype(av):
                left = [None if pd.isna(v) else pd.Timestamp(v) for v in av]
                right = [None if pd.isna(v) else pd.Timestamp(v) for v in ev]
            bad = [i for i, (p, q) in enumerate(zip(left, right)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {left[bad[0]]!r} vs {right[bad[0]]!r}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
