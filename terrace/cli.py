"""Command-line interface. Run `python -m terrace <command> --help` for usage."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import SparkSession

from terrace.plans.archive import archive_consumed_files
from terrace.plans.erasure import ErasureRequests
from terrace.plans.followers import INCREMENTAL_JOBS, follow
from terrace.plans.gold import run_gold
from terrace.plans.refresh import RefreshError, refresh
from terrace.plans.silver import SilverLoad, run_silver
from terrace.plans.spec_folder import load_spec_folder
from terrace.plans.specs import SilverSpec, SpecError, read_gold_spec, read_silver_spec
from terrace.quality.files import audit_headers
from terrace.session import build_session
from terrace.sources.csv_files import read_file_contents
from terrace.sources.feed import read_table
from terrace.streaming.silver import start_silver_stream
from terrace.tables.compaction import compact
from terrace.tables.history import list_expired_folders, roll_back
from terrace.tables.table import Table
from terrace.tables.writes import AmbiguousUpsertError, overwrite

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("terrace").setLevel(logging.INFO)
    try:
        return arguments.command(build_session(), arguments) or 0
    except (SpecError, RefreshError, AmbiguousUpsertError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _run_silver(spark: SparkSession, arguments: Arguments) -> None:
    """Load newly landed files into a silver table."""
    run_silver(spark, _load_silver_spec(arguments), arguments.at, arguments.full)


def _run_silver_folder(spark: SparkSession, arguments: Arguments) -> int:
    """Run every silver spec in a folder."""
    outcomes = load_spec_folder(
        spark, arguments.spec, dict(arguments.var), arguments.at
    )
    for outcome in outcomes:
        print(outcome.name, outcome.status, outcome.error or "", sep="\t")
    return int(any(outcome.error for outcome in outcomes))


def _run_gold(spark: SparkSession, arguments: Arguments) -> None:
    """Recompute a gold table."""
    spec = read_gold_spec(arguments.spec, dict(arguments.var))
    run_gold(spark, spec, arguments.at, arguments.full)


def _run_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Load a silver table, then recompute gold tables."""
    gold_specs = [
        read_gold_spec(path, dict(arguments.var)) for path in arguments.gold_specs
    ]
    refresh(
        spark,
        _load_silver_spec(arguments),
        gold_specs,
        arguments.at,
        arguments.full,
        arguments.run_id,
    )


def _run_follow(spark: SparkSession, arguments: Arguments) -> None:
    """Update a gold table from what changed in the table that it follows."""
    follow(spark, arguments.job, arguments.upstream, arguments.table)


def _run_export_job(spark: SparkSession, arguments: Arguments) -> None:
    """Run a job on a folder of exported feeds, and print or store its result."""
    result = arguments.job(spark, arguments.data_dir)
    if arguments.to:
        overwrite(Table(spark, arguments.to), result)
    else:
        result.show(arguments.rows)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a silver spec as a stream."""
    start_silver_stream(
        spark, _load_silver_spec(arguments), arguments.every
    ).awaitTermination()


def _run_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Copy a silver spec's consumed files into a Parquet archive."""
    archive_consumed_files(
        SilverLoad(spark, _load_silver_spec(arguments)), arguments.archive
    )


def _run_audit(spark: SparkSession, arguments: Arguments) -> None:
    """List a silver spec's small CSV files whose header or line widths are off."""
    feed = _load_silver_spec(arguments).feeds[0]
    if not feed.columns:
        raise SpecError(f"{arguments.spec}: an audit needs declared columns")
    audit = audit_headers(read_file_contents(spark, feed.path), list(feed.columns))
    audit.filter("status != 'ok' OR ragged_lines > 0").show(
        arguments.rows, truncate=False
    )


def _run_show(spark: SparkSession, arguments: Arguments) -> None:
    """Print rows of a table."""
    Table(spark, arguments.table).read(arguments.version).show(arguments.rows)


def _run_history(spark: SparkSession, arguments: Arguments) -> None:
    """List a table's versions."""
    table = Table(spark, arguments.table)
    for snapshot in map(table.snapshot, range(1, table.version() + 1)):
        print(snapshot.version, snapshot.written_at, snapshot.operation, sep="\t")


def _run_rollback(spark: SparkSession, arguments: Arguments) -> None:
    """Make an earlier version of a table current again."""
    roll_back(Table(spark, arguments.table), arguments.version)


def _run_erase(spark: SparkSession, arguments: Arguments) -> None:
    """Erase the requested accounts from silver tables and recompute gold tables without them."""
    erasures = ErasureRequests(Table(spark, arguments.requests))
    gold_specs = [read_gold_spec(path, dict(arguments.var)) for path in arguments.gold]

    def rebuild_gold_tables() -> None:
        for spec in gold_specs:
            run_gold(spark, spec, full=True)

    if arguments.add:
        erasures.request(read_table(spark, arguments.add))
    erasures.carry_out(
        [Table(spark, path) for path in arguments.tables], rebuild_gold_tables
    )


def _run_compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite a table's fragmented partitions, or with --full all of it, as few sorted files."""
    table = Table(spark, arguments.table)
    compact(table, arguments.cluster_by, only_fragmented=not arguments.full)


def _run_list_expired(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders of a table's old versions and abandoned writes."""
    for folder in list_expired_folders(Table(spark, arguments.table), arguments.keep):
        print(folder)


def _load_silver_spec(arguments: Arguments) -> SilverSpec:
    return read_silver_spec(arguments.spec, dict(arguments.var))


def _parse_variable(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _resolve_export_job(text: str) -> Callable:
    package, _, name = text.partition(".")
    try:
        return getattr(import_module(f"terrace.{package}.from_exports"), name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {text!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    var_args, time_args, full_args, table_args, row_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    var_args.add_argument(
        "--var",
        type=_parse_variable,
        action="append",
        default=[],
        help="NAME=VALUE for ${NAME} in specs",
    )
    spec_args = argparse.ArgumentParser(add_help=False, parents=[var_args])
    spec_args.add_argument("spec", help="path of the YAML spec")
    time_args.add_argument(
        "--at", type=datetime.fromisoformat, help="time to stamp (default: now)"
    )
    full_args.add_argument(
        "--full", action="store_true", help="rebuild the whole table"
    )
    table_args.add_argument("table", help="path of the table")
    row_args.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = argparse.ArgumentParser(prog="terrace")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("silver", _run_silver, spec_args, time_args, full_args)
    add_command("silver-folder", _run_silver_folder, spec_args, time_args)
    add_command("gold", _run_gold, spec_args, time_args, full_args)
    refresh_parser = add_command(
        "refresh", _run_refresh, spec_args, time_args, full_args
    )
    refresh_parser.add_argument("gold_specs", nargs="+")
    refresh_parser.add_argument(
        "--run-id", help="repeat an id to run only the tasks that failed under it"
    )
    follow_parser = add_command("follow", _run_follow)
    follow_parser.add_argument("job", choices=INCREMENTAL_JOBS)
    follow_parser.add_argument("upstream", help="path of the table to follow")
    follow_parser.add_argument("table", help="path of the table to update")
    exports_parser = add_command("from-exports", _run_export_job, row_args)
    exports_parser.add_argument(
        "job", type=_resolve_export_job, help="such as reports.activity_cube"
    )
    exports_parser.add_argument("data_dir")
    exports_parser.add_argument("--to", help="path of a table to store the result in")
    add_command("stream", _stream, spec_args).add_argument(
        "--every", help="such as '1 minute' (default: drain)"
    )
    add_command("archive", _run_archive, spec_args).add_argument(
        "archive", help="path of the archive table"
    )
    add_command("audit", _run_audit, spec_args, row_args)
    add_command("show", _run_show, table_args, row_args).add_argument(
        "--version", type=int
    )
    add_command("history", _run_history, table_args)
    add_command("rollback", _run_rollback, table_args).add_argument("version", type=int)
    erase_parser = add_command("erase", _run_erase, var_args)
    erase_parser.add_argument(
        "requests", help="path of the table that keeps the requests"
    )
    erase_parser.add_argument("tables", nargs="+", help="paths of the silver tables")
    erase_parser.add_argument(
        "--add", help="path of a table whose user_id column holds new requests"
    )
    erase_parser.add_argument(
        "--gold", action="append", default=[], help="a gold spec to run in full"
    )
    add_command("compact", _run_compact, table_args, full_args).add_argument(
        "cluster_by", nargs="+"
    )
    add_command("expired", _run_list_expired, table_args).add_argument(
        "--keep", type=int, default=7, help="versions"
    )
    return parser
