"""Tests for account erasure, including interrupted and repeated runs."""

from dataclasses import replace
from functools import partial

import pytest

from terrace.cli import main
from terrace.plans.erasure import ErasureRequests
from terrace.plans.incremental import update_counts
from terrace.plans.silver import SilverLoad
from terrace.plans.specs import BUNDLED_SPECS_DIR, read_bundled_silver_spec
from terrace.tables.history import changes_between, list_expired_folders, roll_back
from terrace.tables.table import Table, TableNotFoundError
from tests.support import Stopped, assert_rows, make_df, land_views_file, stop


@pytest.fixture
def load(spark, lake):
    spec = replace(
        read_bundled_silver_spec("views", lake), erasure_requests=f"{lake}/requests"
    )
    land_views_file(
        lake, "1.csv", "2025-05-01,ann,tv", "2025-05-01,,web", "2025-05-02,bo,web"
    )
    load = SilverLoad(spark, spec)
    load.run()
    return load


def test_erasure_removes_account_from_history_gold_and_future_loads(spark, lake, load):
    views = load.table
    gold = Table(spark, f"{lake}/gold")
    refresh_counts = partial(update_counts, views, gold, "platform", "users_count")
    refresh_counts()
    erasures = ErasureRequests(Table(spark, load.spec.erasure_requests))
    erasures.request(make_df(spark, [("ann",), ("ann",), (None,)], "user_id string"))
    with pytest.raises(Stopped):
        erasures.carry_out([views], stop)
    for _ in range(2):
        erasures.carry_out([views], refresh_counts)
    for access_version in (
        views.read,
        partial(roll_back, views),
        partial(changes_between, views, 0),
    ):
        with pytest.raises(TableNotFoundError, match="sealed"):
            access_version(1)
    (expired_folder,) = list_expired_folders(views, keep_versions=100)
    assert expired_folder.endswith("view_date=2025-05-01")

    land_views_file(lake, "2.csv", "2025-05-03,ann,tv", "2025-05-03,cy,web")
    load.run()
    refresh_counts()
    assert_rows(views.read().select("user_id"), [(None,), ("bo",), ("cy",)])
    assert_rows(gold.read().select("platform", "users_count"), [("web", 3)])


def test_erase_command_adds_requests_and_recomputes_gold(spark, lake, load):
    make_df(spark, [("bo",)], "user_id string").write.parquet(f"{lake}/new")
    options = [
        f"--add={lake}/new",
        f"--gold={BUNDLED_SPECS_DIR}/gold/users_platforms.yaml",
    ]
    assert (
        main(
            [
                "erase",
                f"{lake}/requests",
                load.table.path,
                *options,
                f"--var=lake={lake}",
            ]
        )
        == 0
    )
    gold = Table(spark, f"{lake}/gold/users_platforms").read()
    assert_rows(gold.select("platform", "users_count"), [("tv", 1), ("web", 1)])
