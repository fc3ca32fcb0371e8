"""Every job that has reference SQL returns the same rows as DuckDB running it, on
the regular extracts and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

from pathlib import Path

import pytest

import service_adoption
from service_adoption import jobs
from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_for

SQL_DIR = Path(service_adoption.__file__).parent / "plans"
SQL = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
FOLDERS = ("sf0.01", "odd")
_connections = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_for(data_folder(folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, data_folder(folder))
    assert_same_rows(df, _con(folder), SQL[name])


def test_every_reference_sql_has_a_job():
    assert all(hasattr(jobs, name) for name in SQL)
