"""End-to-end tests for the CLI commands."""

from terrace.cli import main
from terrace.plans.specs import BUNDLED_SPECS_DIR
from terrace.tables.table import Table
from tests.support import assert_rows, land_views_file, utc, write_file

VIEWS_SPEC_PATH = str(BUNDLED_SPECS_DIR / "silver" / "views.yaml")
PLATFORMS_SPEC_PATH = str(BUNDLED_SPECS_DIR / "gold" / "users_platforms.yaml")


def test_bad_delivery_is_loaded_audited_and_rolled_back(spark, lake, capsys):
    lake_args = ["--var", f"lake={lake}"]
    silver_path = f"{lake}/silver/views"
    land_views_file(lake, "good.csv", "2025-05-01 08:00:00,ann,web,7,1")
    assert (
        main(
            [
                "refresh",
                VIEWS_SPEC_PATH,
                PLATFORMS_SPEC_PATH,
                *lake_args,
                "--at",
                "2025-06-01",
            ]
        )
        == 0
    )
    gold = Table(spark, f"{lake}/gold/users_platforms")
    assert_rows(gold.read(), [("web", "morning", 1, utc("2025-06-01"))])

    land_views_file(lake, "bad.csv", "bo,2025-05-01")
    commands = [
        ["silver", VIEWS_SPEC_PATH, *lake_args],
        ["audit", VIEWS_SPEC_PATH, *lake_args],
        ["rollback", silver_path, "1"],
        ["compact", silver_path, "course_id"],
        ["gold", PLATFORMS_SPEC_PATH, *lake_args, "--full", "--at", "2025-06-02"],
        ["archive", VIEWS_SPEC_PATH, f"{lake}/archive", *lake_args],
        ["history", silver_path],
        ["show", silver_path, "--version", "2"],
        ["expired", silver_path, "--keep", "1"],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert_rows(gold.read(), [("web", "morning", 1, utc("2025-06-02"))])
    stdout = capsys.readouterr().out
    assert (
        "bad.csv" in stdout and "good.csv" not in stdout and "rollback to 1" in stdout
    )


def test_follow_command_runs_incremental_jobs_by_name(spark, lake):
    land_views_file(
        lake, "1.csv", "2025-05-01 08:00:00,ann,web,7,1", "2025-05-01,ann,web,7,1"
    )
    spec_path = str(BUNDLED_SPECS_DIR / "silver" / "distinct_views.yaml")
    assert main(["silver", spec_path, "--var", f"lake={lake}"]) == 0
    expected_counts = {
        "platform_counts": 1,
        "daily_activity": 1,
        "audience_sketches": 1,
        "sessions": 2,
    }
    for job, count in expected_counts.items():
        assert (
            main(["follow", job, f"{lake}/silver/distinct_views", f"{lake}/{job}"]) == 0
        )
        assert Table(spark, f"{lake}/{job}").read().count() == count


def test_from_exports_command_writes_job_output(spark, lake, awkward_dir):
    assert (
        main(["from-exports", "quality.member_profile", awkward_dir, "--to", lake]) == 0
    )
    assert Table(spark, lake).read().count() == 8


def test_errors_are_reported_without_traceback(spark, tmp_path, lake, capsys):
    write_file(tmp_path / "specs" / "empty.yaml", "")
    assert main(["silver", VIEWS_SPEC_PATH]) == 1
    assert main(["show", lake]) == 1
    assert main(["silver-folder", str(tmp_path / "specs")]) == 1
    captured = capsys.readouterr()
    assert "variable 'lake'" in captured.err and "no table" in captured.err
    assert captured.out.startswith("empty\trejected")
