"""Tests for casting, load timestamps, labelling and deduplication, alone and as chained steps."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from terrace.operators.columns import (
    cast_columns,
    fold_labels,
    stamp_load_time,
    with_part_of_day,
)
from terrace.operators.dedupe import drop_duplicates, merge_duplicate_flags, keep_latest
from terrace.operators.steps import apply_steps, guarantees_unique_keys, resolve_steps
from terrace.session import configure
from tests.support import assert_rows, make_df, make_views, rows_of, utc

NOON = utc("2024-08-24 12:00")
PARSEABLE_VALUES = {
    "int": {
        " 7 ": 7,
        "007": 7,
        "+7": 7,
        "12.7": 12,
        "-12.7": -12,
        ".5": 0,
        "7.\t": 7,
        "7\n": 7,
    },
    "bigint": {"2147483648": 2147483648, "-9007199254740993.9": -9007199254740993},
    "decimal(10,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "5.2e4": 52000,
    },
    "double": {"15e-1": 1.5, " 2 ": 2.0, ".25": 0.25},
    "boolean": {" T ": True, "yes": True, "0": False, "No": False},
    "date": {
        "2024-08": date(2024, 8, 1),
        "2024": date(2024, 1, 1),
        " 2024-08-20 1": date(2024, 8, 20),
    },
    "timestamp": {
        "2024-08-24 12:00:00": NOON,
        " 2024-08-24T12:00:00Z ": NOON,
        "2024-08-24T14:00:00+02:00": NOON,
        "2024-08-24 12:00:00.0000019": NOON + timedelta(microseconds=1),
        "2024-08-24": utc("2024-08-24"),
    },
}
UNPARSEABLE_VALUES = {
    "int": [
        "1e2",
        "12,5",
        "2147483648",
        "１２",
        "1.2.3",
        "1.x",
        ".",
        "-",
        "7\N{LINE SEPARATOR}",
    ],
    "bigint": ["9223372036854775808"],
    "decimal(10,2)": [
        "123456789.00",
        "99999999.995",
        "$5",
        "48,300.00",
        "１",
        "1e-999999999",
    ],
    "double": ["1.5x", "1.5f", "0x1p3", "1,25"],
    "boolean": ["on", "2"],
    "date": ["2024-02-30", "08/20/2024", "19955", "today"],
    "timestamp": ["2024-08-24 25:00:00", "1746712206", "86400", "12:30:00", "now"],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", PARSEABLE_VALUES)
def test_cast_parses_strings_or_returns_null(spark, set_conf, type_name, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    cases = {
        **PARSEABLE_VALUES[type_name],
        **dict.fromkeys([None, "", "abc", *UNPARSEABLE_VALUES[type_name]]),
    }
    raw_df = make_df(
        spark, [(text, text) for text in cases], "text string, value string"
    )
    assert_rows(
        cast_columns(raw_df.repartition(2), {"value": type_name}), cases.items()
    )


def test_cast_preserves_column_order_and_other_columns(spark):
    raw_df = make_df(
        spark, [("31", "", "10.5")], "age string, note string, `pay.net` string"
    )
    typed_df = cast_columns(raw_df, {"pay.net": "decimal(10,2)", "AGE": "int"})
    assert typed_df.dtypes == [
        ("age", "int"),
        ("note", "string"),
        ("pay.net", "decimal(10,2)"),
    ]
    assert_rows(typed_df, [(31, "", Decimal("10.50"))])


def test_cast_returns_null_on_overflow(spark):
    df = make_df(spark, [(5,), (2**40,)], "id bigint")
    assert_rows(cast_columns(df, {"id": "int"}), [(5,), (None,)])


def test_cast_reports_unknown_column(spark):
    with pytest.raises(ValueError, match="height"):
        cast_columns(spark.range(1), {"height": "int"})


def test_configured_session_parses_naive_timestamps_as_utc(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "America/Sao_Paulo")
    raw_df = make_df(configure(spark), [("2024-08-24 12:00:00",)], "timestamp string")
    typed_df = cast_columns(raw_df, {"timestamp": "timestamp"})
    assert_rows(with_part_of_day(typed_df), [(NOON, "afternoon")])


def test_load_time_is_constant_and_truncated_to_seconds_in_any_timezone(
    spark, set_conf
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    load_time = datetime(2024, 8, 24, 9, 0, 0, 999999, timezone(timedelta(hours=-3)))
    result_df = stamp_load_time(stamp_load_time(spark.range(2)), load_time)
    assert result_df.dtypes == [("id", "bigint"), ("load_at_utc", "timestamp")]
    assert_rows(result_df, [(0, NOON), (1, NOON)])


def test_load_time_defaults_to_now(spark):
    before = datetime.now(UTC).replace(microsecond=0)
    ((load_time,),) = rows_of(stamp_load_time(spark.range(3)).drop("id"))
    assert before <= load_time <= datetime.now(UTC) and load_time.microsecond == 0


def test_part_of_day_boundaries_are_noon_and_5pm(spark):
    labels = {
        "2025-01-01 00:00:00": "morning",
        "2025-01-01 11:59:59": "morning",
        "2025-01-01 12:00:00": "afternoon",
        "2025-01-01 16:59:59": "afternoon",
        "2025-01-01 17:00:00": "evening",
        "1969-12-31 23:59:59": "evening",
        None: "evening",
    }
    labelled_df = with_part_of_day(
        make_views(spark, *((text, text) for text in labels))
    )
    assert_rows(labelled_df.select("user_id", "part_of_the_day"), labels.items())


def test_label_normalisation_only_trims_spaces_and_lowercases_ascii(spark):
    df = make_df(spark, [(" WEB ",), ("TÉLÉ",), ("\tTv",), ("  ",)], "label string")
    assert_rows(fold_labels(df, ["label"]), [("web",), ("tÉlÉ",), ("\ttv",), (None,)])


def test_nulls_are_equal_when_dropping_duplicates(spark):
    df = make_df(
        spark, [(None, "a"), (None, "b"), (1, "c"), (1, "c")], "k int, p string"
    )
    assert drop_duplicates(df, ["k"]).count() == 2
    assert drop_duplicates(df).count() == 3
    with pytest.raises(ValueError, match="empty"):
        drop_duplicates(df, [])


def test_drop_duplicates_keeps_same_input_row_regardless_of_order(spark):
    rows = [(1, number, f"text {number}", [("key", number)]) for number in range(20)]
    schema = "k int, n int, text string, pairs map<string,int>"
    forward_df, reversed_df = (
        make_df(spark, ordered, schema) for ordered in (rows, rows[::-1])
    )
    deduped = rows_of(drop_duplicates(forward_df, ["k"]))
    assert deduped == rows_of(
        drop_duplicates(reversed_df, ["k"])
    ) and deduped < rows_of(forward_df)


def test_keep_latest_preserves_entire_row(spark):
    rows = [
        (1, "a", "old"),
        (2, "a", None),
        (None, "b", "only"),
        (1, None, "x"),
        (3, None, "y"),
    ]
    latest_df = keep_latest(
        make_df(spark, rows, "n int, k string, v string"), ["k"], "n"
    )
    assert_rows(latest_df, [(2, "a", None), (None, "b", "only"), (3, None, "y")])


def test_duplicate_flags_are_merged_and_never_null(spark):
    df = make_df(
        spark, [(1, True, None), (1, False, None)], "k int, a boolean, b boolean"
    )
    assert_rows(merge_duplicate_flags(df, ["k"]), [(1, True, False)])


def test_steps_apply_in_their_declared_order(spark):
    raw_df = make_df(spark, [("7",), ("007",)], "id string")
    cast_step = {"data_type_converter": {"id": "int"}}
    assert_rows(apply_steps(raw_df, [cast_step, "drop_duplicates"]), [(7,)])
    assert_rows(apply_steps(raw_df, ["drop_duplicates", cast_step]), [(7,), (7,)])


def test_custom_steps_resolve_by_function_or_by_name(spark):
    def scale(df, by=2):
        return df.withColumn("id", col("id") * by)

    steps = resolve_steps(
        [scale, {"scale": {"by": 10}}, {"add_metadata": None}], {"scale": scale}
    )
    assert_rows(apply_steps(spark.range(1, 2), steps, NOON), [(20, NOON)])


@pytest.mark.parametrize(
    ("declaration", "fault"),
    [
        ("polish", "unknown step 'polish'"),
        ({"drop_duplicates": {"columns": []}}, "not empty"),
        ({"drop_duplicates": {"columns": "user_id"}}, "must be a list"),
        ({"drop_duplicates": {"column": ["user_id"]}}, "unexpected keyword"),
        ({"keep_latest": {"columns": ["user_id"]}}, "order_by"),
        ({"drop_duplicates": ["user_id"]}, "must be a map"),
        ({"add_metadata": None, "drop_duplicates": None}, "one name"),
    ],
)
def test_invalid_step_declarations_are_rejected(declaration, fault):
    with pytest.raises(ValueError, match=fault):
        resolve_steps([declaration])


def test_key_uniqueness_is_inferred_only_when_guaranteed():
    dedupe_step = {"drop_duplicates": {"columns": ["k"]}}
    cast_step = {"data_type_converter": {"k": "int"}}
    assert guarantees_unique_keys(
        resolve_steps([cast_step, dedupe_step, "add_metadata"]), ["k", "j"]
    )
    assert not guarantees_unique_keys(resolve_steps([dedupe_step, cast_step]), ["k"])
    assert not guarantees_unique_keys(
        resolve_steps([dedupe_step, lambda df: df]), ["k"]
    )
    assert not guarantees_unique_keys(resolve_steps([dedupe_step]), ["j"])
    assert not guarantees_unique_keys(resolve_steps(["drop_duplicates"]), ["k"])
