import decimal
import math
import os

import duckdb
import pytest

from leadlake.schemas import TABLES
from leadlake.session import build_session


def _root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "leadlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.leadlake.pseudonymSecret", "made-up key for tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _root()


def table_dir(name: str) -> str:
    return os.path.join(_root(), name)


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)
