import math
import os
from collections import Counter

import duckdb
import pytest

from aidlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


TABLES = ["applications", "awards", "award_codes", "score_requests", "request_log", "batch_scores"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def as_multiset(rows, digits=9):
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, digits=9):
    got = as_multiset([tuple(r) for r in spark_df.collect()], digits)
    exp = as_multiset(duck_rows, digits)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
