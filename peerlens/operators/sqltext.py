"""SQL spellings of the coercion rules, for the DuckDB reference queries.

The reference queries restate what each job returns in plain SQL over the
raw tables (registered as views under their own names); the test suite runs
them in DuckDB and compares the rows with the Spark jobs' output.
"""

from __future__ import annotations

from peerlens.functions.coerce import LOGIN_TIME_PATTERN, NUMBER_PATTERN


def number(col: str) -> str:
    """SQL for: the decimal-literal value of ``col`` or NULL."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{NUMBER_PATTERN}') "
        f"THEN CAST(regexp_extract({col}, '{NUMBER_PATTERN}', 1) AS DOUBLE) END)"
    )


def trunc_int(expr: str) -> str:
    """SQL for: ``expr`` truncated toward zero to an INTEGER, 0 when missing."""
    return f"COALESCE(TRY_CAST(trunc({expr}) AS INTEGER), 0)"


def login_time(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '{LOGIN_TIME_PATTERN}') "
        f"THEN TRY_CAST(replace(regexp_extract({col}, '{LOGIN_TIME_PATTERN}', 1), 'T', ' ') AS TIMESTAMP) END)"
    )


def days_since(ts: str) -> str:
    return (
        f"CAST(floor(date_diff('microsecond', {ts}, TIMESTAMP '2024-06-10 11:24:30') "
        f"/ 86400000000.0) AS BIGINT)"
    )


def recency_bucket(days: str) -> str:
    return (
        f"(CASE WHEN {days} >= 365 THEN 4 WHEN {days} >= 180 THEN 3 WHEN {days} >= 90 THEN 2 "
        f"WHEN {days} >= 30 THEN 1 WHEN {days} >= 0 THEN 0 END)::INTEGER"
    )
