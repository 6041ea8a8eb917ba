"""Coercion of the loosely typed source columns.

The operational database hands codes, amounts and login times over as text.
These helpers turn that text into typed values with built-in Spark
expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is a decimal literal with optional sign, fraction and exponent,
# surrounded by optional white space. 'NaN', 'inf' and words are not numbers.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# A login time is 'YYYY-MM-DD', optionally followed by a space or 'T' and
# 'HH:MM:SS' with up to six fraction digits, surrounded by optional white space.
LOGIN_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?)\s*$"

# The fixed instant the login ages are measured against.
REFERENCE_INSTANT = dt.datetime(2024, 6, 10, 11, 24, 30)

# Left edges of the recency buckets 0..4, in days: [0,30) [30,90) [90,180) [180,365) [365,inf).
RECENCY_EDGES = (0, 30, 90, 180, 365)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def number_sql(name: str) -> str:
    """Spark SQL for the number rule applied to column ``name``."""
    c = _quoted(name)
    return (f"CASE WHEN {c} RLIKE r'{NUMBER_PATTERN}' "
            f"THEN CAST(regexp_extract({c}, r'{NUMBER_PATTERN}', 1) AS DOUBLE) END")


def parse_number(c: Column | str) -> Column:
    """Parse text as a double; anything that is not a decimal literal is NULL.

    Given a column name the rule is built as one SQL expression, which keeps
    plan construction cheap for wide projections.
    """
    if isinstance(c, str):
        return F.expr(number_sql(c))
    return F.when(c.rlike(NUMBER_PATTERN), F.regexp_extract(c, NUMBER_PATTERN, 1).cast("double"))


def is_junk_number(c: Column | str) -> Column:
    """True for values that are neither NULL, exactly '' nor a number."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~c.rlike(NUMBER_PATTERN)


def truncate_int(x: Column, default: int = 0) -> Column:
    """Truncate a double toward zero to an int; missing (or out of range) gives ``default``."""
    return F.coalesce(x.try_cast("int"), F.lit(default))


def parse_login_time(c: Column | str) -> Column:
    """Parse a login text into a zone-less timestamp; junk and impossible dates give NULL."""
    if isinstance(c, str):
        q = _quoted(c)
        return F.expr(f"CASE WHEN {q} RLIKE r'{LOGIN_TIME_PATTERN}' "
                      f"THEN try_cast(regexp_extract({q}, r'{LOGIN_TIME_PATTERN}', 1) AS TIMESTAMP_NTZ) END")
    core = F.regexp_extract(c, LOGIN_TIME_PATTERN, 1)
    return F.when(c.rlike(LOGIN_TIME_PATTERN), core.try_cast("timestamp_ntz"))


def is_junk_login(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "") & parse_login_time(c).isNull()


def instant_literal(instant: dt.datetime) -> Column:
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_since(ts: Column, as_of: dt.datetime = REFERENCE_INSTANT) -> Column:
    """Whole days from ``ts`` to ``as_of``, rounded down (one second in the future is -1).

    Works on the exact microsecond difference: subtracting the floor modulus
    leaves an exact multiple of a day, so the division is exact.
    """
    micros = F.timestamp_diff("MICROSECOND", ts, instant_literal(as_of))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def recency_bucket(days: Column, edges: tuple[int, ...] = RECENCY_EDGES) -> Column:
    """Right-open bucket index of ``days``; negative or missing days give NULL."""
    expr = None
    for index in range(len(edges) - 1, -1, -1):
        cond = days >= edges[index]
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def round_half_even(x: Column, places: int) -> Column:
    """Round to ``places`` decimals with exact halves to even; adding 0.0 drops a negative zero."""
    return F.bround(x, places) + F.lit(0.0)
