"""Resolve and apply the ordered transformation steps declared in a table spec.

A declaration is a name (`"add_metadata"`), a single-entry mapping from a name to its options
(`{"drop_duplicates": {"columns": ["user_id"]}}`), or a custom function that takes a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from terrace.functions.times import truncate_to_utc_second
from terrace.operators import columns, dedupe

StepFunction = Callable[..., DataFrame]

BUILT_IN_STEPS: Mapping[str, StepFunction] = {
    "data_type_converter": columns.cast_columns,
    "drop_duplicates": dedupe.drop_duplicates,
    "add_metadata": columns.stamp_load_time,
    "keep_latest": dedupe.keep_latest,
    "add_part_of_day": columns.with_part_of_day,
    "add_constants": columns.add_constants,
    "empty_to_null": columns.empty_to_null,
    "fold_labels": columns.fold_labels,
    "select_columns": columns.select_columns,
    "rename_columns": columns.rename_columns,
    "drop_columns": columns.drop_columns,
}

# Steps whose options are keyed by column name, and the parameter that receives that mapping.
_COLUMN_MAP_PARAMETER = {
    columns.cast_columns: "types",
    columns.add_constants: "values",
    columns.rename_columns: "names",
}


@dataclass(frozen=True)
class Step:
    function: StepFunction
    options: Mapping[str, Any] = field(default_factory=dict)


def resolve_steps(
    declarations: Iterable[Any], custom_steps: Mapping[str, StepFunction] | None = None
) -> tuple[Step, ...]:
    """Validate and resolve declarations without reading data. `custom_steps` adds named steps."""
    registry = {**BUILT_IN_STEPS, **(custom_steps or {})}
    return tuple(_resolve(declaration, registry) for declaration in declarations)


def apply_steps(
    df: DataFrame, steps: Iterable[Any], at: datetime | None = None
) -> DataFrame:
    """Apply the steps strictly in order, as one lazy plan. `at` is the load timestamp."""
    timestamp_options = {"at": truncate_to_utc_second(at)}
    for step in resolve_steps(steps):
        defaults = timestamp_options if step.function is columns.stamp_load_time else {}
        df = df.transform(step.function, **{**defaults, **step.options})
    return df


def get_declared_types(steps: Sequence[Step]) -> dict[str, str]:
    """Return the type that each column is first cast to by the steps."""
    types: dict[str, str] = {}
    for step in reversed(steps):
        if step.function is columns.cast_columns:
            types.update(step.options["types"])
    return types


def guarantees_unique_keys(steps: Sequence[Step], key_columns: Sequence[str]) -> bool:
    """Return whether the steps guarantee one row per key, so the upsert can skip that check."""
    uniqueness_preserving = (
        columns.stamp_load_time,
        columns.select_columns,
        columns.drop_columns,
    )
    last_step = next(
        (
            step
            for step in reversed(steps)
            if step.function not in uniqueness_preserving
        ),
        None,
    )
    if last_step is None or last_step.function not in (
        dedupe.drop_duplicates,
        dedupe.keep_latest,
    ):
        return False
    dedupe_columns = set(last_step.options.get("columns") or ())
    return bool(dedupe_columns) and dedupe_columns <= set(key_columns) - {
        columns.LOAD_TIMESTAMP_COLUMN
    }


def _resolve(declaration: Any, registry: Mapping[str, StepFunction]) -> Step:
    if isinstance(declaration, Step):
        return declaration
    if callable(declaration):
        return Step(declaration)
    if isinstance(declaration, str):
        declaration = {declaration: None}
    if not isinstance(declaration, Mapping) or len(declaration) != 1:
        raise ValueError(f"a step is one name with its options, not {declaration!r}")

    ((name, options),) = declaration.items()
    if name not in registry:
        raise ValueError(f"unknown step {name!r}; the steps are {sorted(registry)}")
    function, options = registry[name], options or {}
    if not isinstance(options, Mapping):
        raise ValueError(f"the options of step {name!r} must be a map, not {options!r}")
    if function in _COLUMN_MAP_PARAMETER:
        return Step(function, {_COLUMN_MAP_PARAMETER[function]: options})

    column_names = options.get("columns")
    if column_names is not None and (
        not isinstance(column_names, (list, tuple)) or not column_names
    ):
        raise ValueError(
            f"the columns of step {name!r} must be a list that is not empty"
        )
    try:
        inspect.signature(function).bind(None, **options)
    except TypeError as error:
        raise ValueError(f"step {name!r}: {error}") from None
    return Step(function, options)
