"""Test that every job with a reference SQL file matches the result of that query in DuckDB."""

from importlib import import_module

import pytest

from terrace.sql import PACKAGE_DIR, render_sql
from tests.support import assert_matches_sql

# The LLM corpus operators read different tables and are checked against SQL in their own tests.
SQL_FILES = sorted(
    path for path in PACKAGE_DIR.glob("*/*.sql") if path.parent.name != "llm"
)


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data_dir, path):
    job = getattr(import_module(f"terrace.{path.parent.name}.from_exports"), path.stem)
    assert_matches_sql(job(spark, data_dir), render_sql(path), data_dir)
