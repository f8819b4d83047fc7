"""Rendering for the `.sql` files next to the jobs, which reimplement each job in DuckDB SQL.

They provide an independent check on the results and a way to query a small export without a
cluster. Each can reference the exported tables by name and the typed CTEs in `TYPED_EXPORT_CTES`.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_DATE_PATTERN = r"\d{4}(-\d\d(-\d\d)?)?"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _as_int(text: str) -> str:
    text = _trim_whitespace(text)
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?\.\d+') THEN 0
        WHEN regexp_full_match({text}, '[+-]?\d+(\.\d*)?')
        THEN TRY_CAST(split_part({text}, '.', 1) AS INTEGER) END"""


def _as_number(text: str, sql_type: str) -> str:
    text = _trim_whitespace(text)
    return f"""CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}')
        THEN TRY_CAST({text} AS {sql_type}) END"""


def _as_date(text: str) -> str:
    text = _trim_whitespace(text)
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}|\d{{4}}-\d\d-\d\d[ T].*')
        THEN TRY_CAST(left({text} || '-01-01', 10) AS DATE) END"""


def _as_timestamp(text: str) -> str:
    text = _trim_whitespace(text)
    offset = f"nullif(regexp_extract({text}, '{_OFFSET_PATTERN}$'), '')"
    offset_minutes = (
        f"({offset}[1] || '1')::INT * ({offset}[2:3]::INT * 60 + {offset}[5:6]::INT)"
    )
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}')
        THEN TRY_CAST(left({text} || '-01-01', 10) AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[ T]{_TIME_PATTERN}(Z|{_OFFSET_PATTERN})?')
        THEN TRY_CAST(left(regexp_replace({text}, '(Z|{_OFFSET_PATTERN})$', ''), 26) AS TIMESTAMP)
            - to_minutes(coalesce({offset_minutes}, 0)) END"""


def _as_boolean(text: str) -> str:
    text = f"lower({_trim_whitespace(text)})"
    return f"""CASE WHEN {text} IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN {text} IN ('f', 'false', 'n', 'no', '0') THEN false END"""


def _build_silver_sql(run_column: str) -> str:
    """Build SQL for the result of upserting each run. A view with a null key is stored once per run."""
    has_null = """"timestamp" IS NULL OR user_id IS NULL OR platform IS NULL
        OR course_id IS NULL OR chapter_id IS NULL"""
    return f"""
    SELECT "timestamp", user_id, platform, course_id, chapter_id, part_of_the_day,
        {has_null} AS has_null, min({run_column}) AS first_run, max({run_column}) AS last_run
    FROM view_rows GROUP BY 1, 2, 3, 4, 5, 6, CASE WHEN {has_null} THEN {run_column} END"""


# Assigns each row to a run in a two-run or three-run backfill; see `sources.backfill`.
_RUN_COLUMNS_SQL = """1 + (landed_at >= '2025-05-15')::INT AS run_of_two,
        1 + (landed_at >= '2025-05-15')::INT + (landed_at >= '2025-05-22')::INT AS run_of_three"""

TYPED_EXPORT_CTES = f"""
view_rows AS (
    SELECT *, CASE WHEN hour("timestamp") < 12 THEN 'morning'
        WHEN hour("timestamp") < 17 THEN 'afternoon' ELSE 'evening' END AS part_of_the_day
    FROM (
        SELECT {_as_timestamp('r."timestamp"')} AS "timestamp",
            nullif(r.user_id, '') AS user_id, nullif(r.platform, '') AS platform,
            {_as_int("r.course_id")} AS course_id, {_as_int("r.chapter_id")} AS chapter_id,
            file_id, landed_at, {_RUN_COLUMNS_SQL}, r AS raw
        FROM raw_views r
    )
),
views AS (
    SELECT DISTINCT "timestamp", user_id, platform, course_id, chapter_id, part_of_the_day
    FROM view_rows
),
member_records AS (
    SELECT record_id, nullif(r.user_id, '') AS user_id, {_as_int("r.age")} AS age,
        {_as_date("r.created_date")} AS created_date, {_as_date("r.updated_date")} AS updated_date,
        {_as_number("r.salary", "DECIMAL(10,2)")} AS salary,
        {_as_timestamp("r.last_login")} AS last_login, nullif(r.plan_name, '') AS plan_name,
        nullif(r.time_zone, '') AS time_zone, landed_at, {_RUN_COLUMNS_SQL}, r AS raw
    FROM raw_members r
),
current_members AS (
    SELECT * FROM member_records
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_id DESC) = 1
),
setting_records AS (
    SELECT record_id, nullif(r.user_id, '') AS user_id,
        {_as_date("r.updated_date")} AS updated_date, nullif(r.plan_name, '') AS plan_name,
        {_as_boolean("r.newsletter")} AS newsletter,
        {_as_number("r.playback_speed", "DOUBLE")} AS playback_speed, landed_at, {_RUN_COLUMNS_SQL}, r AS raw
    FROM raw_member_settings r
),
silver_of_two AS ({_build_silver_sql("run_of_two")}),
silver_of_three AS ({_build_silver_sql("run_of_three")}),
run_stamps AS (
    SELECT run::INT AS run, TIMESTAMP '2025-05-31' + to_days(run::INT) AS load_at_utc
    FROM range(1, 4) runs(run)
)"""

_CAST_MACROS = {
    "int": _as_int,
    "timestamp": _as_timestamp,
    "decimal": lambda text: _as_number(text, "DECIMAL(10,2)"),
}


def render_sql(path: str | Path) -> str:
    """Render a SQL file (path relative to the package) as a single self-contained statement.

    The macros `read_int(c)`, `read_decimal(c)` and `read_timestamp(c)` cast the string column `c`.
    """
    body = re.sub(
        r"\bread_(int|decimal|timestamp)\(([^()]+)\)",
        lambda match: _CAST_MACROS[match[1]](match[2]),
        (PACKAGE_DIR / path).read_text(encoding="utf-8"),
    )
    return f"WITH {TYPED_EXPORT_CTES}\nSELECT * FROM (\n{body}\n)"
