"""Declared schemas and readers of the seven raw source tables.

Each table is read with an explicit schema instead of inferring one, so a
changed upstream type fails at the boundary rather than deep inside a job.
Readers return the whole table; the operators select the columns they need
and Catalyst prunes the Parquet scan down to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("verified", T.StringType()),
    T.StructField("is_premium", T.StringType()),
    T.StructField("subscription_status", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WALLETS_SCHEMA = T.StructType([
    T.StructField("wallet_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("wallet_amount", T.StringType()),
    T.StructField("is_unlimited", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SUBSCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("subscription_amount", T.StringType()),
    T.StructField("currency", T.IntegerType()),
    T.StructField("paid_at", T.TimestampNTZType()),
])

LOGINS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("last_login", T.StringType()),
])

INVITATIONS_SCHEMA = T.StructType([
    T.StructField("invitation_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("interview_mode", T.StringType()),
    T.StructField("interview_status", T.StringType()),
    T.StructField("invited_at", T.TimestampNTZType()),
])

KITS_SCHEMA = T.StructType([
    T.StructField("kit_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("kit_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

POSTINGS_SCHEMA = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS_SCHEMA,
    "wallets": WALLETS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "logins": LOGINS_SCHEMA,
    "invitations": INVITATIONS_SCHEMA,
    "kits": KITS_SCHEMA,
    "postings": POSTINGS_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table from ``base_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Sources:
    """The seven raw tables the profile is built from."""

    accounts: DataFrame
    wallets: DataFrame
    subscriptions: DataFrame
    logins: DataFrame
    invitations: DataFrame
    kits: DataFrame
    postings: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str) -> "Sources":
        return cls(**{name: read_table(spark, base_dir, name) for name in TABLE_NAMES})

    @classmethod
    def after_changes(cls, spark: SparkSession, base_dir: str) -> "Sources":
        """The tables with the rows of ``<name>_changes.parquet`` applied.

        A changed row replaces every row with its key (the first column);
        ``logins`` has no key and only gains rows.
        """

        def merged(name: str) -> DataFrame:
            before = read_table(spark, base_dir, name)
            changes = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, f"{name}_changes"))
            if name != "logins":
                before = before.join(changes.select(changes.columns[0]), changes.columns[0], "left_anti")
            return before.unionByName(changes)

        return cls(**{name: merged(name) for name in TABLE_NAMES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}
