"""Shared fixtures: one local Spark session and the test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from palimpsest.session import build_session

WIKI_TABLES = ["page_history", "page_links", "revision_changes", "user_groups",
               "history_xml", "links_sql"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="palimpsest-tests-")
    session = build_session(
        "local[*]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="palimpsest-case-")


def duck(base_dir: str):
    """A DuckDB connection with the wiki tables of ``base_dir`` as views."""
    con = duckdb.connect()
    for t in WIKI_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql):
    got = normalise(df.collect())
    want = normalise(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
