"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from zilex.session import local_session

DATA = os.environ["TEST_DATA_DIR"]
VIEWS = ("goods", "goods_changes", "dict_lines", "readings", "lexicon_index")


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, app_name="zilex-tests", spark_sql_shuffle_partitions="8")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zilex-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="zilex-test-")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM '{folder}/{v}.parquet'")
    return con


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, scratch: str) -> int:
    """The Spark result and the SQL result are equal as multisets of rows.

    The Spark rows are written to Parquet and compared inside DuckDB with
    EXCEPT ALL both ways, so large results never pass through Python.
    """
    path = os.path.join(scratch, "spark_result")
    spark_df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    got_cols = [d[0] for d in con.execute("SELECT * FROM got LIMIT 0").description]
    want_cols = [d[0] for d in con.execute("SELECT * FROM want LIMIT 0").description]
    assert got_cols == want_cols
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    assert n_got == n_want
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    assert (extra, missing) == (0, 0)
    return n_got
