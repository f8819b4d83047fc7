"""Tests for upsert semantics: key matching, duplicate keys and schema evolution."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.operators.joins import Key
from terrace.operators.merge import find_ambiguous_keys, upsert_rows
from terrace.tables.table import Table
from terrace.tables.writes import AmbiguousUpsertError, append, upsert
from tests.support import assert_rows, make_df

MERGE_KEY = Key.of("k")
KEY_VALUE_SCHEMA = "k int, v string"
TARGET_ROWS = [
    (1, "a", "x"),
    (2, "b", "y"),
    (3, "c", "z"),
    (3, "c2", "z2"),
    (None, "n", "w"),
]
SOURCE_ROWS = [
    (2, None, 20),
    (3, "C", 30),
    (4, "D", 40),
    (4, "D2", 41),
    (None, "N", 50),
]
MERGED_ROWS = [
    (1, "a", "x", None),
    (2, None, "y", 20),
    (3, "C", "z", 30),
    (3, "C", "z2", 30),
    (4, "D", None, 40),
    (4, "D2", None, 41),
]


@pytest.fixture
def table(spark, lake):
    return Table(spark, f"{lake}/table")


@pytest.mark.parametrize(
    ("null_safe", "null_rows"),
    [
        (False, [(None, "n", "w", None), (None, "N", None, 50)]),
        (True, [(None, "N", "w", 50)]),
    ],
)
def test_upsert_handles_all_match_cases(
    spark, as_if_large, table, null_safe, null_rows
):
    key = Key.of("k", null_safe=null_safe)
    upsert(table, make_df(spark, TARGET_ROWS, f"{KEY_VALUE_SCHEMA}, old string"), key)
    assert_rows(table.read(), TARGET_ROWS)
    upsert(table, make_df(spark, SOURCE_ROWS, f"{KEY_VALUE_SCHEMA}, new int"), key)
    assert table.read().columns == ["k", "v", "old", "new"]
    assert_rows(table.read(), MERGED_ROWS + null_rows)


def test_ambiguous_upsert_raises_without_committing(spark, table):
    upsert(
        table,
        make_df(spark, [(1, "a"), (2, "b"), (None, "n")], KEY_VALUE_SCHEMA),
        MERGE_KEY,
    )
    source_rows = [
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (5, "p"),
        (5, "q"),
        (None, "r"),
        (None, "s"),
    ]
    with pytest.raises(AmbiguousUpsertError, match="several source rows") as exc_info:
        upsert(table, make_df(spark, source_rows, KEY_VALUE_SCHEMA), MERGE_KEY)
    assert_rows(exc_info.value.keys, [(1, 2)])
    assert table.version() == 1


def test_keys_that_collide_after_cast_to_target_type_are_ambiguous(spark, table):
    upsert(table, make_df(spark, [(7, "a")], KEY_VALUE_SCHEMA), MERGE_KEY, unique=True)
    with pytest.raises(AmbiguousUpsertError):
        source_df = make_df(spark, [("7", "b"), ("007", "c")], "k string, v string")
        upsert(table, source_df, MERGE_KEY, unique=True)


def test_upsert_preserves_target_column_names_and_types(spark, table):
    upsert(table, make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), MERGE_KEY, unique=True)
    upsert(
        table,
        make_df(spark, [(10, 1), (20, 2**40)], "V int, K bigint"),
        MERGE_KEY,
        unique=True,
    )
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    assert_rows(table.read(), [(1, "10"), (None, "20")])


@pytest.mark.parametrize("unique", [True, False])
def test_upsert_resolves_struct_fields_by_name_and_adds_new_fields(
    spark, table, unique
):
    target_rows = [
        (1, {"id": "d1", "model": "m1"}),
        (2, {"id": "d2", "model": "m2"}),
        (3, None),
    ]
    upsert(
        table,
        make_df(spark, target_rows, "k int, device struct<id string, model string>"),
        MERGE_KEY,
        unique,
    )
    source_rows = [(2, {"year": 2024, "id": "d9"}), (4, None)]
    upsert(
        table,
        make_df(spark, source_rows, "k int, device struct<year int, id string>"),
        MERGE_KEY,
        unique,
    )
    expected = [(1, ("d1", "m1", None)), (2, ("d9", None, 2024)), (3, None), (4, None)]
    assert_rows(table.read(), expected)


def test_append_invalidates_unique_key_assumption(spark, table):
    upsert(table, make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), MERGE_KEY, unique=True)
    append(table, make_df(spark, [(1, "b")], KEY_VALUE_SCHEMA))
    upsert(table, make_df(spark, [(1, "c")], KEY_VALUE_SCHEMA), MERGE_KEY, unique=True)
    assert_rows(table.read(), [(1, "c"), (1, "c")])


def test_upsert_supports_dots_and_spaces_in_column_names(spark, table):
    schema = "`user.id` int, `plan name` string"
    key = Key.of("user.id")
    upsert(table, make_df(spark, [(1, "a"), (2, "b")], schema), key)
    upsert(table, make_df(spark, [(2, "c")], schema), key)
    assert_rows(table.read(), [(1, "a"), (2, "c")])


def test_upsert_rejects_missing_key_column(spark, table):
    with pytest.raises(ValueError, match="unknown columns"):
        upsert(table, spark.range(1), MERGE_KEY)
    assert not table.exists()


value_strategy = st.sampled_from([None, 0, 1, 2])
rows_strategy = st.lists(
    st.tuples(value_strategy, value_strategy, value_strategy), max_size=7
)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(target_rows=rows_strategy, source_rows=rows_strategy, null_safe=st.booleans())
def test_upsert_matches_row_by_row_merge(spark, target_rows, source_rows, null_safe):
    def keys_match(left, right):
        return left[:2] == right[:2] and (null_safe or None not in left[:2])

    key = Key.of("a", "b", null_safe=null_safe)
    schema = "a int, b int, v int"
    target_df = make_df(spark, target_rows, schema)
    match_counts = Counter(
        new[:2]
        for new in source_rows
        if any(keys_match(new, old) for old in target_rows)
    )
    ambiguous_keys = [
        (*key_values, count) for key_values, count in match_counts.items() if count > 1
    ]
    assert_rows(
        find_ambiguous_keys(target_df, make_df(spark, source_rows, schema), key),
        ambiguous_keys,
    )

    source_rows = [new for new in source_rows if match_counts[new[:2]] < 2]
    updated_rows = [
        next((new for new in source_rows if keys_match(new, old)), old)
        for old in target_rows
    ]
    inserted_rows = [new for new in source_rows if not match_counts[new[:2]]]
    has_unique_keys = all(
        len({row[:2] for row in rows}) == len(rows)
        for rows in (target_rows, source_rows)
    )
    merged_df = upsert_rows(
        target_df, make_df(spark, source_rows, schema), key, has_unique_keys
    )
    assert_rows(merged_df, updated_rows + inserted_rows)
