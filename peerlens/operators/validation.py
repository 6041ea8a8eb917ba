"""Validation reports over the raw tables, run before cleaning.

Both reports are a handful of aggregates: one pass per table, with the
activity tables reduced to per-account row counts before they meet the
accounts table, so a very busy account is one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.coerce import is_junk_login, is_junk_number, parse_number
from peerlens.operators import sqltext as S
from peerlens.sources.tables import Sources

# The coerced columns: (table, column, rule), rule 'number' or 'login_time'.
COERCED_COLUMNS = (
    ("accounts", "verified", "number"),
    ("accounts", "is_premium", "number"),
    ("accounts", "subscription_status", "number"),
    ("wallets", "wallet_amount", "number"),
    ("wallets", "is_unlimited", "number"),
    ("subscriptions", "subscription_amount", "number"),
    ("logins", "last_login", "login_time"),
)

ACTIVITY_TABLES = ("wallets", "subscriptions", "logins", "invitations", "kits", "postings")


def coerced_values(src: Sources) -> DataFrame:
    """Per coerced column: rows, NULLs, exact blanks and junk that cleaning turns into defaults."""
    tables = src.as_dict()
    reports = []
    for table in dict.fromkeys(t for t, _, _ in COERCED_COLUMNS):
        specs = [(c, rule) for t, c, rule in COERCED_COLUMNS if t == table]
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for column, rule in specs:
            c = F.col(column)
            junk = is_junk_login(c) if rule == "login_time" else is_junk_number(c)
            aggs += [
                F.count_if(c.isNull()).alias(f"{column}__null"),
                F.count_if(c == "").alias(f"{column}__blank"),
                F.count_if(junk).alias(f"{column}__junk"),
            ]
        stats = tables[table].agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("row_count").alias("row_count"),
                F.col(f"{column}__null").alias("null_count"),
                F.col(f"{column}__blank").alias("blank_count"),
                F.col(f"{column}__junk").alias("junk_count"),
            )
            for column, _ in specs
        ])
        reports.append(stats.select(F.inline(rows)))
    out = reduce(DataFrame.unionByName, reports)
    return out.select(
        "table_name", "column_name",
        *[F.col(c).cast("long").alias(c) for c in ("row_count", "null_count", "blank_count", "junk_count")],
    )


def activity_coverage(src: Sources) -> DataFrame:
    """Per activity table: rows whose account is NULL, unknown or unverified.

    Each table is first counted per account id (a partial aggregate); the
    small per-account counts are then classified against the accounts table.
    """
    tables = src.as_dict()
    per_account = reduce(
        DataFrame.unionByName,
        [
            tables[name].groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
            for name in ACTIVITY_TABLES
        ],
    )
    # One row without accounts for each table, so that an empty table is reported too.
    names = F.explode(F.array(*map(F.lit, ACTIVITY_TABLES)))
    no_rows = src.accounts.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("account_id"), F.lit(0).cast("long").alias("n"), names.alias("table_name")
    )
    per_account = per_account.unionByName(no_rows)
    known = src.accounts.select(
        "account_id", F.coalesce(parse_number("verified") == 1.0, F.lit(False)).alias("is_verified")
    )
    joined = per_account.join(known, "account_id", "left")
    n = F.col("n")
    zero = F.lit(0)
    return joined.groupBy("table_name").agg(
        F.sum(n).cast("long").alias("row_count"),
        F.sum(F.when(F.col("account_id").isNull(), n).otherwise(zero)).cast("long").alias("null_account_count"),
        F.sum(F.when(F.col("account_id").isNotNull() & F.col("is_verified").isNull(), n).otherwise(zero))
        .cast("long").alias("unknown_account_count"),
        F.sum(F.when(F.col("is_verified") == F.lit(False), n).otherwise(zero)).cast("long").alias("unverified_account_count"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------


def _coerced_sql(table: str, column: str, rule: str) -> str:
    if rule == "login_time":
        junk = f"{column} IS NOT NULL AND {column} <> '' AND {S.login_time(column)} IS NULL"
    else:
        junk = f"{column} IS NOT NULL AND {column} <> '' AND {S.number(column)} IS NULL"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count_if({column} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count_if(COALESCE({column} = '', false)) AS BIGINT) AS blank_count, "
        f"CAST(count_if({junk}) AS BIGINT) AS junk_count FROM {table}"
    )


COERCED_VALUES_SQL = "\nUNION ALL\n".join(_coerced_sql(*spec) for spec in COERCED_COLUMNS)

ACTIVITY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count_if(t.account_id IS NULL) AS BIGINT) AS null_account_count,
  CAST(count_if(t.account_id IS NOT NULL AND a.account_id IS NULL) AS BIGINT) AS unknown_account_count,
  CAST(count_if(a.account_id IS NOT NULL AND NOT COALESCE({S.number('a.verified')} = 1, false)) AS BIGINT)
    AS unverified_account_count
FROM {name} t LEFT JOIN accounts a ON a.account_id = t.account_id"""
    for name in ACTIVITY_TABLES
)
