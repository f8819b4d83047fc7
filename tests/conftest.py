from __future__ import annotations

import pytest

from tests.awkward_exports import write_edge_case_exports
from tests.support import get_local_session, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return get_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    """Return an export directory, parametrized over the smallest sample and the edge-case data."""
    return sample_dir("sf0.001") if request.param == "sample" else awkward_dir


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "the lake")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf):
    """Force large-data query plans by disabling auto broadcast joins and partition coalescing."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
