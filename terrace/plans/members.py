"""Member history tables: an SCD Type 2 dimension and a per-load change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, lead, lit, struct, when

from terrace.operators.columns import filter_not_null
from terrace.operators.dedupe import keep_latest
from terrace.operators.joins import Key, key_join, prepare_join_keys
from terrace.session import cached
from terrace.tables.history import changes_between, get_pending_versions
from terrace.tables.table import Table
from terrace.tables.writes import append, replace_groups, upsert_with_combiner

TRACKED_COLUMNS = ("plan_name", "time_zone")
MEMBER_KEY = Key.of("user_id")
MEMBER_DAY_COLUMNS = ("user_id", "updated_date")


def build_validity_periods(
    daily_df: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build validity periods for the tracked columns from one record per user and day.

    `valid_to` is exclusive, and null for the current period.
    """
    user_window = Window.partitionBy("user_id").orderBy("updated_date")
    tracked_values = struct(*tracked)
    is_period_start = ~tracked_values.eqNullSafe(lag(tracked_values).over(user_window))
    valid_to = lead("updated_date").over(user_window).alias("valid_to")
    return (
        daily_df.withColumn("opens", is_period_start)
        .filter("opens")
        .select("user_id", col("updated_date").alias("valid_from"), valid_to, *tracked)
        .withColumn("is_current", isnull("valid_to"))
    )


def update_member_history(
    dimension: Table, records_df: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> None:
    """Idempotently merge typed member records into an SCD Type 2 dimension.

    A late-arriving record can split a period on a day that previously showed no change, so each
    user's latest record per day is kept in `<dimension>_records`. Periods are rebuilt from that
    table only for the users in `records_df`.
    """
    daily_table = Table(dimension.spark, f"{dimension.path}_records")

    def keep_latest_per_day(df: DataFrame) -> DataFrame:
        return keep_latest(df, MEMBER_DAY_COLUMNS, "record_id")

    valid_df = filter_not_null(records_df, *MEMBER_DAY_COLUMNS).select(
        *MEMBER_DAY_COLUMNS, "record_id", *tracked
    )
    with cached(valid_df):
        upsert_with_combiner(
            daily_table, valid_df, MEMBER_DAY_COLUMNS, keep_latest_per_day
        )
        users_df = valid_df.select("user_id").distinct()
        stored_df = daily_table.read()
        affected_df = key_join(
            stored_df,
            prepare_join_keys(users_df, stored_df, MEMBER_KEY),
            MEMBER_KEY,
            "left_semi",
        )
        replace_groups(
            dimension,
            build_validity_periods(affected_df, tracked),
            ["user_id"],
            users_df,
        )


def diff_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Compare two snapshots and return `change_type` with the old and new tracked values.

    Each snapshot must have one row per key. The change type is insert, update or delete. Rows with
    unchanged tracked values are omitted, as are rows with a null key column, which can't be matched.
    """
    old_df, new_df = (
        filter_not_null(snapshot_df, *key).select(*key, struct(*tracked).alias(side))
        for side, snapshot_df in (("old", before_df), ("new", after_df))
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in tracked
        for side in ("old", "new")
    ]
    changed_df = old_df.join(new_df, list(key), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed_df.select(*key, change_type.alias("change_type"), *value_columns)


def update_change_feed(
    table: Table,
    feed: Table,
    key: Sequence[str] = ("user_id",),
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> None:
    """Append the changes in each pending version of a keyed table, with the version as `run_number`.

    Changes are derived from the stored versions, so each is appended exactly once across reruns.
    """
    for version in get_pending_versions(table, feed):
        changes = changes_between(table, version - 1, version)
        diff_df = diff_snapshots(changes.before, changes.after, key, tracked)
        append(
            feed, diff_df.select(lit(version).alias("run_number"), "*"), changes.batch
        )
