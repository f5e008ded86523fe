import math
import decimal
import os
import tempfile

import duckdb
import pytest

from cafeflow.session import build_session
from cafeflow.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    yield build_session(master="local[4]", app_name="cafeflow-tests",
                        conf={"spark.sql.shuffle.partitions": "8",
                              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cafeflow-test-")})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def make_df(spark, name: str, rows: list[tuple]):
    """DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])
