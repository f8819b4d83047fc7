"""Table specs: each YAML file defines how one silver or gold table is built.

A spec is fully validated on load, before any data is read. `${name}` placeholders in paths are
substituted from the given variables, so one spec works in every environment. The README lists the
supported keys.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any

import yaml

from terrace.operators.joins import Key
from terrace.operators.steps import (
    Step,
    StepFunction,
    guarantees_unique_keys,
    resolve_steps,
)
from terrace.plans.targets import WRITER_ALIASES, Target
from terrace.sources.feed import Feed
from terrace.tables.snapshot import Partitioning

log = logging.getLogger(__name__)

BUNDLED_SPECS_DIR = Path(__file__).parent.parent / "specs"

FEED_KEYS = ("source_path", "file_type")
FEED_OPTIONS = (
    "columns",
    "options",
    "untidy",
    "bind_by_name",
    "required_headers",
    "path_columns",
)
TARGET_KEYS = ("write_path", "table_name")
TARGET_OPTIONS = ("writer_type", "primary_key", "null_safe", "partition_by", "order_by")


class SpecError(ValueError):
    """Raised for an invalid spec. The message identifies the file and the problem."""


@dataclass(frozen=True)
class SilverSpec:
    """A silver table definition: source feeds, the steps applied to their union, and the target.

    Rows with a null in any `quarantine_nulls` column after casting are quarantined.
    Rows for accounts listed in the table at the `erasure_requests` path are not stored.
    """

    feeds: tuple[Feed, ...]
    steps: tuple[Step, ...]
    target: Target
    quarantine_nulls: tuple[str, ...] = ()
    run_log: bool = False
    erasure_requests: str | None = None

    def __post_init__(self) -> None:
        if len({feed.is_table for feed in self.feeds}) != 1:
            raise ValueError(
                "a table needs sources that are all landing folders or all tables"
            )

    @property
    def declares_columns(self) -> bool:
        return all(feed.columns for feed in self.feeds)

    @property
    def leaves_unique_keys(self) -> bool:
        return self.target.key is not None and guarantees_unique_keys(
            self.steps, self.target.key.columns
        )


@dataclass(frozen=True)
class GoldSpec:
    """A gold table definition: the job name, sources keyed by job parameter name, and the target.

    A job with a single source may leave it unnamed. `parameters` are passed through to the job.
    """

    job: str
    sources: Mapping[str | None, Feed]
    target: Target
    parameters: Mapping[str, Any]


def read_silver_spec(
    path: str | Path,
    variables: Mapping[str, str] | None = None,
    custom_steps: Mapping[str, StepFunction] | None = None,
) -> SilverSpec:
    with _open_spec_document(path) as document:
        return parse_silver_spec(document, variables, custom_steps)


def read_gold_spec(
    path: str | Path, variables: Mapping[str, str] | None = None
) -> GoldSpec:
    with _open_spec_document(path) as document:
        return parse_gold_spec(document, variables)


def read_bundled_silver_spec(name: str, lake_path: str) -> SilverSpec:
    """Read a bundled spec from `specs/silver`, substituting `lake_path` for `${lake}`."""
    return read_silver_spec(
        BUNDLED_SPECS_DIR / "silver" / f"{name}.yaml", {"lake": lake_path}
    )


def read_bundled_gold_spec(name: str, lake_path: str) -> GoldSpec:
    """Read a bundled spec from `specs/gold`, substituting `lake_path` for `${lake}`."""
    return read_gold_spec(
        BUNDLED_SPECS_DIR / "gold" / f"{name}.yaml", {"lake": lake_path}
    )


def parse_silver_spec(
    document: Mapping[str, Any],
    variables: Mapping[str, str] | None = None,
    custom_steps: Mapping[str, StepFunction] | None = None,
) -> SilverSpec:
    optional_keys = ("transformers", "quarantine_nulls", "run_log", "erasure_requests")
    sections = _get_source_sections(document, ("write_config",), optional_keys)
    erasure_path = document.get("erasure_requests")
    return SilverSpec(
        feeds=tuple(
            _parse_feed(section, variables, custom_steps)
            for section in sections.values()
        ),
        steps=resolve_steps(_get_list(document, "transformers"), custom_steps),
        target=_parse_target(document["write_config"], variables),
        quarantine_nulls=_get_list(document, "quarantine_nulls"),
        run_log=bool(document.get("run_log")),
        erasure_requests=erasure_path and _resolve_path(erasure_path, variables),
    )


def parse_gold_spec(
    document: Mapping[str, Any], variables: Mapping[str, str] | None = None
) -> GoldSpec:
    sections = _get_source_sections(
        document, ("etl_name", "write_config"), ("parameters",)
    )
    return GoldSpec(
        job=document["etl_name"],
        sources={
            name: _parse_feed(section, variables) for name, section in sections.items()
        },
        target=_parse_target(document["write_config"], variables),
        parameters=_get_mapping(document, "parameters"),
    )


@contextmanager
def _open_spec_document(path: str | Path) -> Iterator[Any]:
    try:
        yield yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (ValueError, yaml.YAMLError) as error:
        raise SpecError(f"{path}: {error}") from error


def _get_source_sections(
    document: Any, required: tuple[str, ...], optional: tuple[str, ...]
) -> Mapping[str | None, Any]:
    """Return the named sections under `sources`, or the single unnamed top-level source."""
    if isinstance(document, Mapping) and "sources" in document:
        _check_keys(document, "the spec", (*required, "sources"), optional)
        return _get_mapping(document, "sources")
    _check_keys(
        document, "the spec", (*required, *FEED_KEYS), (*optional, *FEED_OPTIONS)
    )
    return {
        None: {
            key: document[key] for key in (*FEED_KEYS, *FEED_OPTIONS) if key in document
        }
    }


def _parse_feed(
    section: Any,
    variables: Mapping[str, str] | None,
    custom_steps: Mapping[str, StepFunction] | None = None,
) -> Feed:
    _check_keys(section, "a source", FEED_KEYS, (*FEED_OPTIONS, "transformers"))
    columns = section.get("columns")
    if not (isinstance(columns, Mapping) and section["file_type"] == "json"):
        columns = {name: name for name in _get_list(section, "columns")}
    return Feed(
        path=_resolve_path(section["source_path"], variables),
        file_type=section["file_type"],
        columns=columns,
        options=_get_mapping(section, "options"),
        untidy=bool(section.get("untidy")),
        bind_by_name=bool(section.get("bind_by_name")),
        required_headers=_get_list(section, "required_headers"),
        path_columns=_get_mapping(section, "path_columns"),
        steps=resolve_steps(_get_list(section, "transformers"), custom_steps),
    )


def _parse_target(section: Any, variables: Mapping[str, str] | None) -> Target:
    _check_keys(section, "write_config", TARGET_KEYS, TARGET_OPTIONS)
    key_columns = _get_list(section, "primary_key")
    partition_config = section.get("partition_by")
    if partition_config is not None:
        _check_keys(partition_config, "partition_by", ("name", "source"), ("grain",))
    writer = str(section.get("writer_type", "merge"))
    if writer in WRITER_ALIASES:
        log.warning(
            "%s: %s writes versioned Parquet, not Delta", section["table_name"], writer
        )
    return Target(
        folder=_resolve_path(section["write_path"], variables),
        name=str(section["table_name"]),
        writer=WRITER_ALIASES.get(writer, writer),
        key=Key(key_columns, bool(section.get("null_safe"))) if key_columns else None,
        partitioning=Partitioning(**partition_config) if partition_config else None,
        order_by=section.get("order_by"),
    )


def _check_keys(
    section: Any,
    section_name: str,
    required: Collection[str],
    optional: Collection[str],
) -> None:
    if not isinstance(section, Mapping):
        raise ValueError(f"{section_name} must be a map, not {section!r}")
    if missing := [key for key in required if section.get(key) in (None, "")]:
        raise ValueError(f"{section_name} lacks {missing}")
    if unknown := [key for key in section if key not in (*required, *optional)]:
        raise ValueError(f"{section_name} has the unknown keys {unknown}")


def _get_list(section: Mapping[str, Any], key: str) -> tuple:
    value = section.get(key) or ()
    if not isinstance(value, (list, tuple)):
        raise ValueError(f"{key} must be a list, not {value!r}")
    return tuple(value)


def _get_mapping(section: Mapping[str, Any], key: str) -> Mapping[str, Any]:
    value = section.get(key) or {}
    if not isinstance(value, Mapping):
        raise ValueError(f"{key} must be a map, not {value!r}")
    return value


def _resolve_path(template: Any, variables: Mapping[str, str] | None) -> str:
    try:
        return Template(str(template)).substitute(variables or {})
    except KeyError as error:
        raise ValueError(
            f"no value was given for the variable {error} in {template!r}"
        ) from None
