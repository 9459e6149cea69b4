"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tutorpulse.session import build_session

TABLES = ["page_events", "students", "course", "student_course", "payment", "payment_link",
          "payout_change", "course_fee", "class_log", "class_payout", "examinations",
          "machine_activity"]


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.01``, ``odd`` ...) below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tutorpulse-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tutorpulse-test-ckpt-"))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "is_nan") and hasattr(value, "as_tuple"):
        return round(float(value), 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def assert_same_rows(spark_df, sql: str, base_dir: str, ordered: bool = False):
    """Spark result equals the SQL result over the same tables (bag equality)."""
    got = spark_df.toPandas()
    want = duck(base_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.astype(object).itertuples(index=False)]
        w = [tuple(_norm(v) for v in r) for r in want.astype(object).itertuples(index=False)]
        assert g == w
    else:
        g, w = rows_of(got), rows_of(want)
        diff = [(a, b) for a, b in zip(g, w) if a != b]
        assert not diff, diff[:5]
