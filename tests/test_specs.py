"""Tests for parsing and validating table specs."""

from dataclasses import replace

import pytest

from terrace.operators.joins import Key
from terrace.plans.gold import GOLD_JOBS, find_job
from terrace.plans.silver import dry_run
from terrace.plans.specs import (
    BUNDLED_SPECS_DIR,
    SpecError,
    read_gold_spec,
    read_silver_spec,
)
from tests.support import write_file

VALID_SPEC = """
source_path: ${lake}/bronze/orders
file_type: csv
columns: [id, total]
transformers:
  - data_type_converter:
      id: int
  - add_metadata:
write_config:
  write_path: ${lake}/silver/
  writer_type: delta_lake_merge
  table_name: orders
  primary_key: [id]
"""


def read_modified_spec(tmp_path, old="", new=""):
    path = write_file(tmp_path / "orders.yaml", VALID_SPEC.replace(old, new))
    return read_silver_spec(path, {"lake": "hdfs://lake"})


def test_spec_is_parsed_with_variable_substitution(tmp_path):
    spec = read_modified_spec(tmp_path)
    assert spec.feeds[0].path == "hdfs://lake/bronze/orders"
    assert spec.target.path == "hdfs://lake/silver/orders"
    assert (spec.target.writer, spec.target.key) == ("merge", Key.of("id"))


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        ("file_type: csv", "file_type: xls", "unknown file_type 'xls'"),
        ("file_type: csv\n", "", r"lacks \['file_type'\]"),
        ("csv\ncolumns: [id, total]", "json", "need declared columns"),
        ("add_metadata", "add_sparkle", "unknown step 'add_sparkle'"),
        ("transformers", "transformer", r"unknown keys \['transformer'\]"),
        ("primary_key: [id]", "primary_key: []", "needs a primary_key"),
        ("primary_key: [id]", "primary_key: id", "must be a list"),
        ("delta_lake_merge", "shuffle", "unknown writer_type"),
        ("delta_lake_merge", "merge_newest", "needs order_by"),
        (
            "[id]",
            "[id]\n  partition_by: {name: d, source: id, grain: hour}",
            "unknown grain",
        ),
        ("${lake}/bronze", "${pond}/bronze", "variable 'pond'"),
        ("[id, total]", "[id, total", "while parsing"),
        (VALID_SPEC, "just words", "must be a map"),
    ],
)
def test_spec_error_reports_file_name_and_cause(tmp_path, old, new, fault):
    with pytest.raises(SpecError, match=f"orders.yaml: .*{fault}"):
        read_modified_spec(tmp_path, old, new)


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        ("id: int", "nr: int", "nr"),
        ("id: int", "id: integral", "unknown type 'integral'"),
        ("[id]", "[sku]", "sku"),
    ],
)
def test_dry_run_rejects_unknown_columns_and_types(spark, tmp_path, old, new, fault):
    with pytest.raises(SpecError, match=fault):
        dry_run(spark, read_modified_spec(tmp_path, old, new))


def test_bundled_silver_specs_are_valid(spark, lake):
    for path in (BUNDLED_SPECS_DIR / "silver").iterdir():
        spec = read_silver_spec(path, {"lake": lake})
        assert not spec.declares_columns or dry_run(spark, spec).columns


def test_gold_specs_must_match_job_parameters(lake):
    for path in (BUNDLED_SPECS_DIR / "gold").iterdir():
        spec = read_gold_spec(path, {"lake": lake})
        assert find_job(spec) is GOLD_JOBS[spec.job]
        with pytest.raises(SpecError, match="colour"):
            find_job(replace(spec, parameters={"colour": "red"}))
