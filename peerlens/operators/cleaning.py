"""Per-table cleaning and per-account aggregates.

Each function turns one raw table into typed rows or into one row per
account. Aggregates drop NULL account ids first and run as Spark's partial
(map-side) plus final aggregation, so a very busy account costs one partial
row per input partition rather than a hot shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.coerce import (
    REFERENCE_INSTANT,
    days_since,
    parse_login_time,
    parse_number,
    recency_bucket,
    round_half_even,
    truncate_int,
)
from peerlens.operators import sqltext as S

# Rate that converts a foreign-currency payment into the home currency.
FOREIGN_CURRENCY_RATE = 85.0

# Interview codes, compared as exact text: mode '1' recorded, mode '2' live, status '0' invited.
RECORDED_MODE = "1"
LIVE_MODE = "2"
INVITED_STATUS = "0"


def verified_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose ``verified`` code is a number equal to 1."""
    return accounts.where(parse_number("verified") == 1.0)


def company_size_mode(accounts: DataFrame) -> DataFrame:
    """One row: the most frequent company size among verified accounts.

    NULL and exactly '' are ignored; a tie goes to the smallest text by code
    point; NULL when no verified account has a size. The per-size counts are
    a partial aggregate, and the pick is a global min over (-count, size).
    """
    size = F.col("company_size")
    counts = (
        verified_accounts(accounts)
        .where(size.isNotNull() & (size != ""))
        .groupBy("company_size")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), size.alias("company_size")))
    return counts.agg(best.alias("best")).select(F.col("best.company_size").alias("company_size"))


def child_count(accounts: DataFrame) -> DataFrame:
    """Number of verified direct sub-accounts of each verified account; none is its own child."""
    verified = verified_accounts(accounts).select("account_id", "parent_id")
    others = verified.where(F.col("parent_id") != F.col("account_id"))
    return _with_child_count(verified, others).select("account_id", "sub_user")


def _with_child_count(verified: DataFrame, children: DataFrame) -> DataFrame:
    """``verified`` with ``sub_user``, the number of ``children`` rows that name the account as parent."""
    kids = (
        children.where(F.col("parent_id") != 0)
        .groupBy(F.col("parent_id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("sub_user"))
    )
    return verified.join(kids, "account_id", "left").withColumn(
        "sub_user", F.coalesce(F.col("sub_user"), F.lit(0)).cast("long")
    )


def clean_accounts(accounts: DataFrame, size_fill: str | None = None) -> DataFrame:
    """Verified accounts with numeric flags, filled company size and child count.

    ``size_fill`` is the company-size mode; when it is not given it is
    computed from ``accounts`` as a scalar subquery of the same plan (Spark
    runs the one-row aggregate once, before the rows that use its value).
    """
    fill = company_size_mode(accounts).scalar() if size_fill is None else F.lit(size_fill)
    status = parse_number("subscription_status")
    size = F.col("company_size")
    verified = verified_accounts(accounts).select(
        "account_id",
        "parent_id",
        truncate_int(parse_number("is_premium")).alias("is_premium"),
        truncate_int(F.when(status == 2.0, F.lit(0.0)).otherwise(status)).alias("subscription_status"),
        F.when(size.isNull() | (size == ""), fill.cast("string")).otherwise(size).alias("company_size"),
    )
    return _with_child_count(verified, verified).select(
        "account_id", "parent_id", "is_premium", "subscription_status", "company_size", "sub_user"
    )


def clean_wallets(wallets: DataFrame, clip_negative: bool = True) -> DataFrame:
    """One row per wallet: numeric balance (0 if missing, negatives floored at 0 when clipping)."""
    amount = F.coalesce(parse_number("wallet_amount"), F.lit(0.0))
    if clip_negative:
        amount = F.greatest(amount, F.lit(0.0))
    return wallets.select(
        "wallet_id",
        "account_id",
        (amount + F.lit(0.0)).alias("wallet_amount"),
        truncate_int(parse_number("is_unlimited")).alias("is_unlimited"),
    )


def payment_amounts(subscriptions: DataFrame, rate: float = FOREIGN_CURRENCY_RATE) -> DataFrame:
    """Each payment in the home currency, rounded to 1 place (halves to even).

    A missing or non-positive amount is 0; currency 0 is the home currency and
    anything else, NULL included, is divided by ``rate``.
    """
    return subscriptions.select("payment_id", "account_id", amount_home(rate).alias("amount_home"))


def amount_home(rate: float = FOREIGN_CURRENCY_RATE) -> F.Column:
    """A payment's amount in the home currency, rounded to 1 place (halves to even)."""
    raw = parse_number("subscription_amount")
    amount = F.when(raw > 0, raw).otherwise(F.lit(0.0))
    home = F.when(F.col("currency") == 0, amount).otherwise(amount / F.lit(rate))
    return round_half_even(home, 1)


def subscription_totals(subscriptions: DataFrame, rate: float = FOREIGN_CURRENCY_RATE) -> DataFrame:
    """Spend and payment count per non-null account.

    The rounded row values have one decimal, so they are summed exactly as
    whole tenths in a long and divided once: the total does not depend on
    the order in which partitions are combined. Amounts from a million on are
    summed apart, as decimals and, where those end, as doubles.
    """
    home = F.col("amount_home")
    tenths = F.round(F.when(home < 1e6, home) * 10).cast("long")
    large = F.sum(F.when((home >= 1e6) & (home < 1e26), home).cast("decimal(28,1)")).cast("double")
    huge = F.sum(F.when(home >= 1e26, home))
    return (
        subscriptions.select("account_id", amount_home(rate).alias("amount_home"))
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum(tenths).alias("tenths"), large.alias("large"), huge.alias("huge"), F.count(F.lit(1)).alias("subscription_count"))
        .select(
            "account_id",
            (
                F.coalesce(F.col("tenths") / F.lit(10.0), F.lit(0.0))
                + F.coalesce("large", F.lit(0.0))
                + F.coalesce("huge", F.lit(0.0))
            ).alias("subscription_sum"),
            F.col("subscription_count").cast("long"),
        )
    )


def login_ages(logins: DataFrame, as_of: dt.datetime = REFERENCE_INSTANT) -> DataFrame:
    """Each login row with its parsed time and its age in whole days before ``as_of``."""
    t = parse_login_time("last_login")
    return logins.select("account_id", "last_login", t.alias("login_time")).withColumn(
        "days_since", days_since(F.col("login_time"), as_of)
    )


def login_recency(logins: DataFrame, as_of: dt.datetime = REFERENCE_INSTANT) -> DataFrame:
    """Recency bucket of each account's most recent login (NULL for a future or no login)."""
    return (
        login_ages(logins, as_of)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("days_since").alias("min_days"))
        .select("account_id", recency_bucket(F.col("min_days")).alias("since_last_login"))
    )


def invitation_counts(invitations: DataFrame, require_recorded: bool = False) -> DataFrame:
    """Recorded, live, invited and done counts per inviting account, in one aggregate.

    Any status other than exactly '0' (NULL and '' included) counts as done,
    so invited + done is the account's row count. With ``require_recorded``
    only accounts with at least one recorded interview are kept.
    """
    mode, status = F.col("interview_mode"), F.col("interview_status")
    counts = (
        invitations.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(mode == RECORDED_MODE).alias("recorded_interview_count"),
            F.count_if(mode == LIVE_MODE).alias("live_interview_count"),
            F.count_if(status == INVITED_STATUS).alias("invites_count"),
            F.count_if(~F.coalesce(status == INVITED_STATUS, F.lit(False))).alias("interview_done"),
        )
    )
    if require_recorded:
        counts = counts.where(F.col("recorded_interview_count") >= 1)
    return counts


def row_counts(table: DataFrame, name: str) -> DataFrame:
    """Rows per non-null account id, as column ``name``."""
    return (
        table.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).cast("long").alias(name))
    )


def kit_counts(kits: DataFrame) -> DataFrame:
    """Number of assessment kits per owning account."""
    return row_counts(kits, "pre_recorded_kit_counts")


def posting_counts(postings: DataFrame) -> DataFrame:
    """Number of job postings per posting account."""
    return row_counts(postings, "jobs_posted")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
# ---------------------------------------------------------------------------

VERIFIED_WHERE = f"{S.number('verified')} = 1"

COMPANY_SIZE_MODE_SQL = f"""
WITH counts AS (
  SELECT company_size, count(*) AS n FROM accounts
  WHERE {VERIFIED_WHERE} AND company_size IS NOT NULL AND company_size <> ''
  GROUP BY company_size)
SELECT (SELECT company_size FROM counts ORDER BY n DESC, company_size ASC LIMIT 1) AS company_size
"""

CLEAN_ACCOUNTS_CTE = f"""
verified AS (SELECT * FROM accounts WHERE {VERIFIED_WHERE}),
size_mode AS ({COMPANY_SIZE_MODE_SQL}),
kids AS (SELECT parent_id, count(*) AS n FROM verified WHERE parent_id <> 0 GROUP BY parent_id),
clean_accounts AS (
  SELECT v.account_id, v.parent_id,
    {S.trunc_int(S.number('v.is_premium'))} AS is_premium,
    {S.trunc_int(f"CASE WHEN {S.number('v.subscription_status')} = 2 THEN 0 ELSE {S.number('v.subscription_status')} END")} AS subscription_status,
    CASE WHEN v.company_size IS NULL OR v.company_size = '' THEN (SELECT company_size FROM size_mode)
         ELSE v.company_size END AS company_size,
    CAST(COALESCE(k.n, 0) AS BIGINT) AS sub_user
  FROM verified v LEFT JOIN kids k ON k.parent_id = v.account_id)
"""

CLEAN_ACCOUNTS_SQL = f"WITH {CLEAN_ACCOUNTS_CTE} SELECT * FROM clean_accounts"

CHILD_COUNT_SQL = f"""
WITH {CLEAN_ACCOUNTS_CTE}
SELECT account_id, sub_user - CASE WHEN parent_id = account_id AND parent_id <> 0 THEN 1 ELSE 0 END AS sub_user
FROM clean_accounts
"""


def clean_wallets_sql(clip_negative: bool = True) -> str:
    amount = f"COALESCE({S.number('wallet_amount')}, 0.0)"
    if clip_negative:
        amount = f"greatest({amount}, 0.0)"
    return (
        f"SELECT wallet_id, account_id, {amount} + 0.0 AS wallet_amount, "
        f"{S.trunc_int(S.number('is_unlimited'))} AS is_unlimited FROM wallets"
    )


CLEAN_WALLETS_SQL = clean_wallets_sql(True)
CLEAN_WALLETS_KEEP_NEGATIVE_SQL = clean_wallets_sql(False)

PAYMENT_AMOUNTS_SQL = f"""
SELECT payment_id, account_id,
  round_even(CASE WHEN currency = 0 THEN a ELSE a / 85.0 END, 1) + 0.0 AS amount_home
FROM (SELECT *, CASE WHEN {S.number('subscription_amount')} > 0 THEN {S.number('subscription_amount')} ELSE 0.0 END AS a
      FROM subscriptions)
"""

SUBSCRIPTION_TOTALS_SQL = f"""
SELECT account_id, sum(amount_home) AS subscription_sum, CAST(count(*) AS BIGINT) AS subscription_count
FROM ({PAYMENT_AMOUNTS_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id
"""

LOGIN_AGES_SQL = f"""
SELECT account_id, last_login, login_time, {S.days_since('login_time')} AS days_since
FROM (SELECT account_id, last_login, {S.login_time('last_login')} AS login_time FROM logins)
"""

LOGIN_RECENCY_SQL = f"""
SELECT account_id, {S.recency_bucket('m')} AS since_last_login
FROM (SELECT account_id, min(days_since) AS m FROM ({LOGIN_AGES_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id)
"""

INVITATION_COUNTS_SQL = """
SELECT account_id,
  CAST(count_if(COALESCE(interview_mode = '1', false)) AS BIGINT) AS recorded_interview_count,
  CAST(count_if(COALESCE(interview_mode = '2', false)) AS BIGINT) AS live_interview_count,
  CAST(count_if(COALESCE(interview_status = '0', false)) AS BIGINT) AS invites_count,
  CAST(count_if(NOT COALESCE(interview_status = '0', false)) AS BIGINT) AS interview_done
FROM invitations WHERE account_id IS NOT NULL GROUP BY account_id
"""

INVITATION_COUNTS_RECORDED_ONLY_SQL = (
    f"SELECT * FROM ({INVITATION_COUNTS_SQL}) WHERE recorded_interview_count >= 1"
)

KIT_COUNTS_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS pre_recorded_kit_counts
FROM kits WHERE account_id IS NOT NULL GROUP BY account_id
"""

POSTING_COUNTS_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS jobs_posted
FROM postings WHERE account_id IS NOT NULL GROUP BY account_id
"""
