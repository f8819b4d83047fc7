"""Landing folder listing, and the ledger that tracks which files have been consumed.

Landed files are never moved. A run first claims its files in the ledger, then writes its tables,
and only then marks the files as consumed. Files that arrive mid-run are left for the next run. An
interrupted run resumes with the same files and run number, which lets each table detect a write it
has already committed and keeps retries idempotent.

A previously consumed path is reloaded only if its content differs from what was last loaded from
that path, so touching or restoring a landing folder does not trigger reprocessing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    max_by,
    shiftright,
    size,
    struct,
    timestamp_millis,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from terrace.functions.csv_lines import is_hidden
from terrace.operators.columns import add_constants, empty_dataframe
from terrace.session import new_scratch_path
from terrace.sources.file_lists import (
    FEW_PATHS,
    PLAIN_TEXT_NAME,
    SMALL_FILE_BYTES,
    load_small_files,
    load_text,
)
from terrace.tables.filesystem import Entry, Folder, escape_glob_paths
from terrace.tables.snapshot import Batch, Snapshot
from terrace.tables.table import ConcurrentWriteError, Rewrite, Table
from terrace.tables.writes import overwrite

log = logging.getLogger(__name__)

PENDING_FOLDER = "unprocessed"
LOADED_FOLDER = "processed"
# A file that matches a ledger entry on all of these columns is not read again.
FILE_IDENTITY_COLUMNS = ["path", "size", "modified_at"]
LISTING_SCHEMA = "path string, size bigint, modified_at timestamp"
CLAIM_SCHEMA = (
    f"{LISTING_SCHEMA}, feed int, run_number int, full boolean, digest string"
)
CLAIMED, CONSUMED = "claimed", "consumed"
FILES_PER_LISTING = 100_000
MAX_LEDGER_FOLDERS = 16

# Takes the `everything` flag and lists one feed's files, like `list_landed`.
Lister = Callable[[bool], DataFrame]


def get_pending_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder where new files arrive.

    This is the `unprocessed` subfolder in an `unprocessed`/`processed` layout, otherwise the folder
    itself. Files under `processed` are treated as already loaded by other means.
    """
    root = Folder(spark, folder)
    has_status_folders = root.exists(PENDING_FOLDER) or root.exists(LOADED_FOLDER)
    return f"{root.path}/{PENDING_FOLDER}" if has_status_folders else root.path


def list_landed(
    spark: SparkSession, folder: str, everything: bool = False
) -> DataFrame:
    """List the files in a landing folder recursively, excluding hidden and empty files.

    Files outside `get_pending_folder` are included only when `everything` is set. Large listings
    are spilled to the shared scratch folder page by page, so they are never fully held in memory.
    """
    root = Folder(spark, folder if everything else get_pending_folder(spark, folder))
    if not root.exists():
        log.warning("nothing has landed at %s", root.path)
        return empty_dataframe(spark, StructType.fromDDL(LISTING_SCHEMA))
    pages = _paginate_listing(root)
    first_page = next(pages)
    second_page = next(pages, None)
    if second_page is None:
        return _listing(spark, first_page)
    scratch_path = new_scratch_path(spark)
    for page in chain([first_page, second_page], pages):
        _listing(spark, page).hint("rebalance").write.mode("append").parquet(
            scratch_path
        )
    return spark.read.schema(LISTING_SCHEMA).parquet(scratch_path)


def content_digests(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Compute a content `digest` for each `path` that is independent of line order.

    The digest sums per-line hashes, so a large file can be processed by multiple tasks.
    """
    lines_df = load_text(spark, escape_glob_paths(files), lineSep="\n")
    hashes_df = lines_df.select("_metadata.file_path", xxhash64("value")).toDF(
        "uri", "hash"
    )
    digest = concat_ws(" ", count("*"), _sum_without_overflow("hash")).alias("digest")
    digests_df = hashes_df.groupBy("uri").agg(digest)
    path = url_decode(F.replace("uri", lit("+"), lit("%2B")))
    return digests_df.select(path.alias("path"), "digest")


def small_file_digests(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Compute `content_digests` for small uncompressed files without a row per line or a shuffle."""
    files_df = load_small_files(spark, escape_glob_paths(files))
    hashes_df = files_df.select(
        "path", transform("lines", lambda line: xxhash64(line)).alias("all")
    )
    zero = lit(0).cast("bigint")
    line_count = size("all")
    high_sum = aggregate("all", zero, lambda acc, value: acc + shiftright(value, 32))
    low_sum = aggregate(
        "all", zero, lambda acc, value: acc + value.bitwiseAND(0xFFFFFFFF)
    )
    digest = concat_ws(
        " ", line_count, high_sum.cast("decimal(20,0)") * (1 << 32) + low_sum
    )
    return hashes_df.select("path", when(line_count > 0, digest).alias("digest"))


def _sum_without_overflow(name: str) -> Column:
    """Sum 64-bit integers exactly. Summing three bit ranges as longs avoids a per-row decimal cast."""
    base = 1 << 21
    low_bits, middle_bits = (
        shiftright(name, shift).bitwiseAND(base - 1) for shift in (0, 21)
    )
    high_sum = F.sum(shiftright(name, 42)).cast("decimal(20,0)")
    return (high_sum * base + F.sum(middle_bits)) * base + F.sum(low_bits)


def _listing(spark: SparkSession, page: list[Entry]) -> DataFrame:
    """List the files in a page. Large pages reuse known file metadata to avoid a Spark listing job."""
    if 0 < len(page) <= FEW_PATHS:
        return _read_file_metadata(spark, [entry.path for entry in page])
    folders = [entry.path for entry in page if entry.is_folder]
    listing_dfs = [_read_file_metadata(spark, folders)] if folders else []
    # Match Spark's listing, which excludes empty files and in-progress Hadoop copies.
    if files := [
        entry for entry in page if entry.size and not entry.path.endswith("._COPYING_")
    ]:
        metadata_df = spark.createDataFrame(
            pa.table(list(map(pa.array, zip(*files))), FILE_IDENTITY_COLUMNS)
        )
        listing_dfs.append(
            metadata_df.withColumn("modified_at", timestamp_millis("modified_at"))
        )
    if not listing_dfs:
        return empty_dataframe(spark, StructType.fromDDL(LISTING_SCHEMA))
    return reduce(DataFrame.union, listing_dfs)


def _read_file_metadata(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.load(escape_glob_paths(paths))
        .filter(~is_hidden(col("_metadata.file_name")))
        .select(
            "path",
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_modification_time").alias("modified_at"),
        )
    )


def _paginate_listing(root: Folder) -> Iterator[list[Entry]]:
    """Yield pages of folders and files covering `root`, each with at most `FILES_PER_LISTING` files."""

    def walk_entries(name: str, entry: Entry) -> Iterator[tuple[Entry, int]]:
        file_count = root.count_files(name) if entry.is_folder else 1
        if file_count <= FILES_PER_LISTING:
            yield entry, file_count
            return
        for child in root.entries(name):
            child_name = child.path.rpartition("/")[2]
            if not child_name.startswith(("_", ".")):
                yield from walk_entries(f"{name}/{child_name}", child)

    page, page_file_count = [], 0
    for entry, file_count in walk_entries("", Entry(root.path)):
        if page_file_count + file_count > FILES_PER_LISTING:
            yield page
            page, page_file_count = [], 0
        page.append(entry)
        page_file_count += file_count
    yield page


@dataclass(frozen=True)
class FileBatch:
    """The files loaded by one run, as one list per feed. A `full` batch includes all files."""

    number: int
    files: tuple[list[str], ...]
    full: bool
    batch: Batch


class FileLedger:
    """A table that tracks every file claimed by a run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path)

    def deliveries(
        self, feeds: Sequence[Lister], full: bool = False
    ) -> Iterator[FileBatch]:
        """Yield the batches to load: an interrupted run's files, if any, followed by new files.

        Call `mark_consumed` on each batch before requesting the next.
        """

        def list_feed_files(everything: bool) -> DataFrame:
            listing_dfs = (lister(everything) for lister in feeds)
            indexed_dfs = (
                df.withColumn("feed", lit(feed_index))
                for feed_index, df in enumerate(listing_dfs)
            )
            return reduce(DataFrame.union, indexed_dfs)

        snapshot = self.table.snapshot()
        last_run = snapshot.position(CLAIMED)
        if last_run > snapshot.position(CONSUMED):
            resumed_files = self._renew_claim(
                snapshot, list_feed_files(everything=True)
            )
            if resumed_files.num_rows and not full:
                yield self._delivery(
                    last_run,
                    resumed_files,
                    len(feeds),
                    resumed_files["full"][0].as_py(),
                )

        # Only one run's paths are collected to the driver, which needs them anyway to plan the scan.
        listing_df = list_feed_files(everything=full)
        files = listing_df.toArrow() if full else self._new_files(listing_df)
        if files.num_rows:
            self._record_claim(last_run + 1, files, full)
            yield self._delivery(last_run + 1, files, len(feeds), full)

    def mark_consumed(self, file_batch: FileBatch) -> None:
        batch = Batch(CONSUMED, file_batch.number)
        self.table.commit(lambda base: replace(base, operation="mark consumed"), batch)

    def consumed_files(self) -> DataFrame:
        """Return each consumed file with the `run_number` that loaded it."""
        snapshot = self.table.snapshot()
        return self._claims(snapshot).filter(
            col("run_number") <= snapshot.position(CONSUMED)
        )

    def _claims(self, snapshot: Snapshot) -> DataFrame:
        if not snapshot.exists:
            return empty_dataframe(self.table.spark, StructType.fromDDL(CLAIM_SCHEMA))
        return self.table.scan(snapshot, snapshot.folders)

    def _new_files(self, listing_df: DataFrame) -> pa.Table:
        """Return new or changed files, and record new modification times for unchanged files."""
        snapshot = self.table.snapshot()
        claims_df = self._claims(snapshot)
        join_keys = ["feed", "path"]
        last_load = max_by(struct("size", "run_number", "full", "digest"), "run_number")
        history_df = claims_df.groupBy(*join_keys).agg(
            last_load.alias("last"),
            collect_set(struct("size", "modified_at")).alias("seen"),
        )
        is_seen = array_contains("seen", struct("size", "modified_at")).eqNullSafe(True)
        has_same_size = col("last.size").eqNullSafe(col("size")).alias("suspect")
        unseen_df = listing_df.join(history_df, join_keys, "left").filter(~is_seen)
        files = unseen_df.select(
            *FILE_IDENTITY_COLUMNS, "feed", "last", has_same_size
        ).toArrow()
        same_size_files = files.filter(pc.field("suspect"))
        if same_size_files.num_rows:
            unchanged_df = self._with_digests(same_size_files).filter(
                col("digest") == col("last.digest")
            )
            touched = unchanged_df.select(
                *FILE_IDENTITY_COLUMNS, "feed", "last.run_number", "last.full", "digest"
            )
            if (touched := touched.toArrow()).num_rows:
                self.table.write(partial(self._adding, "touch", self._frame(touched)))
                return files.drop_columns("last").join(
                    touched, join_keys, join_type="left anti"
                )
        return files

    def _record_claim(self, run_number: int, files: pa.Table, full: bool) -> None:
        claims_df = self._with_digests(files.select([*FILE_IDENTITY_COLUMNS, "feed"]))
        claims_df = add_constants(claims_df, {"run_number": run_number, "full": full})
        operation_id = f"claim {uuid.uuid4().hex}"
        plan = partial(self._adding, operation_id, claims_df)
        if self.table.write(plan, Batch(CLAIMED, run_number)).operation != operation_id:
            raise ConcurrentWriteError(
                f"another process began run {run_number} of {self.table.path}"
            )

    def _adding(self, operation: str, rows: DataFrame, base: Snapshot) -> Rewrite:
        """Plan an append, compacting the ledger into one folder once it reaches `MAX_LEDGER_FOLDERS`."""
        if len(base.folders) < MAX_LEDGER_FOLDERS:
            return Rewrite(
                operation, self._claims(base).limit(0).unionByName(rows), None
            )
        compacted_df = self._claims(base).unionByName(rows).hint("rebalance")
        return Rewrite(operation, compacted_df, None, base.folders)

    def _with_digests(self, files: pa.Table) -> DataFrame:
        is_plain_text = pc.match_substring_regex(pc.field("path"), PLAIN_TEXT_NAME)
        is_small = is_plain_text & (pc.field("size") <= SMALL_FILE_BYTES)

        def compute_feed_digests(feed_index: int) -> Iterator[DataFrame]:
            for predicate, digest_fn in (is_small, small_file_digests), (
                ~is_small,
                content_digests,
            ):
                paths = (
                    files.filter(predicate & (pc.field("feed") == feed_index))["path"]
                    .unique()
                    .to_pylist()
                )
                if paths:
                    yield digest_fn(self.table.spark, paths).withColumn(
                        "feed", lit(feed_index)
                    )

        feed_digest_dfs = chain.from_iterable(
            map(compute_feed_digests, files["feed"].unique().to_pylist())
        )
        # Collect the digests, like the paths, so downstream filters don't make Spark recompute them.
        digests_df = self._frame(reduce(DataFrame.union, feed_digest_dfs).toArrow())
        return self._frame(files).join(digests_df, ["path", "feed"], "left")

    def _frame(self, files: pa.Table) -> DataFrame:
        # Spark stops reading an Arrow table at its first empty chunk, which filtering can produce.
        df = self.table.spark.createDataFrame(files.combine_chunks())
        return df.coalesce(len(files) // FILES_PER_LISTING + 1)

    def _renew_claim(self, snapshot: Snapshot, listing_df: DataFrame) -> pa.Table:
        """Return an interrupted run's files, releasing claims on any since removed or modified."""
        claims_df = self._claims(snapshot)
        is_unconsumed = col("run_number") > snapshot.position(CONSUMED)
        valid_claims_df = claims_df.filter(is_unconsumed).join(
            listing_df, FILE_IDENTITY_COLUMNS, "left_semi"
        )
        files = valid_claims_df.toArrow()
        if files.num_rows < claims_df.filter(is_unconsumed).count():
            overwrite(
                self.table,
                claims_df.filter(~is_unconsumed).unionByName(valid_claims_df),
            )
        return files

    def _delivery(
        self, run_number: int, claimed_files: pa.Table, feeds: int, full: bool
    ) -> FileBatch:
        files = tuple(
            sorted(
                claimed_files.filter(pc.field("feed") == feed_index)["path"].to_pylist()
            )
            for feed_index in range(feeds)
        )
        batch = Batch(f"ledger {self.table.snapshot().table_id}", run_number)
        return FileBatch(run_number, files, full, batch)
