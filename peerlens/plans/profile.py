"""The account profile: seven raw tables to one row per top-level account and wallet.

Plan shape: every side table is reduced to one row per ``account_id`` first
(partial + final aggregation), then attached to the verified accounts with
left joins on that same key, so Spark shuffles each input once on
``account_id`` and the chained joins reuse the partitioning. Sub-account
activity is summed per parent and joined to the top-level rows. Wallets, of
which an account can have many, come last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.coerce import REFERENCE_INSTANT, round_half_even
from peerlens.operators import cleaning
from peerlens.operators import sqltext as S
from peerlens.operators.cleaning import CLEAN_ACCOUNTS_CTE
from peerlens.operators.hierarchy import ACTIVITY_COUNTS, ROOT_PARENT
from peerlens.sources.tables import Sources

PROFILE_COLUMNS = (
    "account_id",
    "is_premium",
    "subscription_status",
    "company_size",
    "sub_user",
    "wallet_amount",
    "is_unlimited",
    "subscription_sum",
    "subscription_count",
    "recorded_interview_count",
    "live_interview_count",
    "invites_count",
    "interview_done",
    "pre_recorded_kit_counts",
    "jobs_posted",
    "since_last_login",
)

PROFILE_DDL = (
    "account_id bigint, is_premium int, subscription_status int, company_size string, sub_user bigint, "
    "wallet_amount double, is_unlimited int, subscription_sum double, subscription_count bigint, "
    "recorded_interview_count bigint, live_interview_count bigint, invites_count bigint, "
    "interview_done bigint, pre_recorded_kit_counts bigint, jobs_posted bigint, since_last_login int"
)

STAR_COLUMNS = (
    "account_id", "parent_id", "is_premium", "subscription_status", "company_size", "sub_user",
    "wallet_amount", "is_unlimited", "subscription_sum", "subscription_count",
    *ACTIVITY_COUNTS, "since_last_login",
)

# Wallets are joined and numbered in ranges of two to this power ids.
PART_BITS = 20

# Recency bucket of an account with no usable login.
NO_LOGIN_BUCKET = 4


@dataclass(frozen=True)
class ProfileOptions:
    """Switches of the profile build.

    ``clip_negative`` floors negative wallet balances at 0; ``require_recorded``
    keeps interview counts only for accounts with a recorded interview.
    """

    clip_negative: bool = True
    require_recorded: bool = False
    as_of: dt.datetime = REFERENCE_INSTANT
    currency_rate: float = cleaning.FOREIGN_CURRENCY_RATE

    def tag(self) -> str:
        return (
            f"clip={int(self.clip_negative)};recorded={int(self.require_recorded)};"
            f"as_of={self.as_of.isoformat()};rate={self.currency_rate!r}"
        )


VARIANT_OPTIONS = ProfileOptions(clip_negative=False, require_recorded=True)


def wallet_parts(wallets: DataFrame) -> DataFrame:
    """``(account_id, parts)``: the ranges of ``2**PART_BITS`` wallet ids in which each account has wallets."""
    return wallets.groupBy("account_id").agg(F.collect_set(_part("wallet_id")).alias("parts"))


def _part(wallet_id: str) -> Column:
    return F.coalesce(F.shiftright(wallet_id, PART_BITS), F.lit((1 << 63) - 1))


def attach_wallets(rows: DataFrame, wallets: DataFrame) -> DataFrame:
    """``rows``, one per account and with its ``parts``, once for each of the account's wallets (once if it has none).

    The join is on the account and a range of wallet ids. As ids are unique, a
    range holds a bounded number of wallets, so an account with very many is
    no single task's load, and everything else is joined once per account.
    """
    keyed = wallets.withColumn("part", _part("wallet_id"))
    return rows.withColumn("part", F.explode_outer("parts")).join(keyed, ["account_id", "part"], "left").drop("part", "parts")


def star_rows(src: Sources, options: ProfileOptions = ProfileOptions(), size_fill: str | None = None) -> DataFrame:
    """Verified accounts (roots and children) with every side table attached, plus ``wallet_id``.

    One row per account and wallets row (one if it has none). Values missing
    on a side stay NULL.
    """
    accounts = cleaning.clean_accounts(src.accounts, size_fill)
    wallets = cleaning.clean_wallets(src.wallets, options.clip_negative).where(F.col("account_id").isNotNull())
    sides = [
        cleaning.subscription_totals(src.subscriptions, options.currency_rate),
        cleaning.invitation_counts(src.invitations, options.require_recorded),
        cleaning.kit_counts(src.kits),
        cleaning.posting_counts(src.postings),
        cleaning.login_recency(src.logins, options.as_of),
    ]
    for side in sides:
        accounts = accounts.join(side, "account_id", "left")
    star = attach_wallets(accounts.join(wallet_parts(wallets), "account_id", "left"), wallets)
    return star.select(*STAR_COLUMNS, "wallet_id")


def star_join_accounts(src: Sources, options: ProfileOptions = ProfileOptions()) -> DataFrame:
    """Every verified account with wallet, spend, interview, kit, posting and login data."""
    return star_rows(src, options).select(*STAR_COLUMNS)


def rolled_activity(accounts_clean: DataFrame, activity: DataFrame, wallet_counts: DataFrame) -> DataFrame:
    """The six counts of every verified account plus those of its direct sub-accounts.

    Each account's own counts go to itself, and a sub-account's counts,
    times its number of wallet rows (at least 1), also go to its parent: one
    ``explode`` of at most two rows per account and one aggregate by target.
    Per-account activity is therefore computed once, and a parent with very
    many sub-accounts is combined map-side before the shuffle.
    """
    zero = F.lit(0).cast("long")
    links = accounts_clean.select("account_id", "parent_id").join(activity, "account_id", "left").join(
        wallet_counts, "account_id", "left"
    )
    weight = F.greatest(F.coalesce(F.col("n_wallets"), F.lit(1)), F.lit(1)).cast("long")
    own = F.struct(F.col("account_id").alias("target"),
                   *[F.coalesce(F.col(c), zero).alias(c) for c in ACTIVITY_COUNTS])
    to_parent = F.when(
        F.col("parent_id").isNotNull() & (F.col("parent_id") != ROOT_PARENT),
        F.struct(F.col("parent_id").alias("target"),
                 *[(F.coalesce(F.col(c), zero) * weight).alias(c) for c in ACTIVITY_COUNTS]),
    )
    sent = links.select(F.explode(F.array(own, to_parent)).alias("t")).where(F.col("t").isNotNull()).select("t.*")
    return sent.groupBy(F.col("target").alias("account_id")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ACTIVITY_COUNTS]
    )


def number_within(df: DataFrame, key: str, order: str, name: str = "row_no", piece_bits: int = PART_BITS) -> DataFrame:
    """Number each ``key``'s rows 1, 2, ... by ascending ``order`` (an integer id, NULLs last), without a hot task.

    A window partitioned by ``key`` would send all rows of a very frequent
    key to one task. Instead the ids are cut into ranges of ``2**piece_bits``
    values; as ids are unique, no range holds more rows than that. Each range
    of a key is numbered by itself, and the row counts of the key's earlier
    ranges give the offsets.
    """
    pieced = df.withColumn("_part", F.coalesce(F.shiftright(order, piece_bits), F.lit((1 << 63) - 1)))
    local = pieced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(F.col(order).asc_nulls_last()))
    )
    counts = pieced.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Most keys lie in one range; only those that go on in later ones need an offset.
    offsets = counts.select(
        F.col("_part").alias("_opart"), F.col(key).alias("_okey"), F.sum("_n").over(earlier).alias("_offset")
    ).where(F.col("_offset").isNotNull())
    # Null-safe on the key, so rows whose key is NULL form one group, as in a window.
    matched = (F.col("_part") == F.col("_opart")) & F.col(key).eqNullSafe(F.col("_okey"))
    return local.join(offsets, matched, "left").withColumn(
        name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int")
    ).drop("_part", "_opart", "_okey", "_local", "_offset")


def profile_rows(src: Sources, options: ProfileOptions = ProfileOptions(), size_fill: str | None = None,
                 numbered: bool = True) -> DataFrame:
    """The profile with its ``row_no`` key column (account_id, row_no, then the 15 values).

    Adds ``row_no``: an account's profile rows numbered 1, 2, ... by
    ascending wallet id (1 for an account without wallets). Money is rounded
    to one place (halves to even) and the remaining gaps take defaults.
    ``size_fill`` overrides the company-size mode (used when ``src`` holds a
    subset of the accounts and the mode comes from all of them). Without
    ``numbered``, ``row_no`` is 1 everywhere, which spares callers that drop
    it the numbering.
    """
    accounts = cleaning.clean_accounts(src.accounts, size_fill)
    wallets = cleaning.clean_wallets(src.wallets, options.clip_negative).where(F.col("account_id").isNotNull())
    wallet_counts = wallets.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_wallets"))
    activity = cleaning.invitation_counts(src.invitations, options.require_recorded).join(
        cleaning.kit_counts(src.kits), "account_id", "full"
    ).join(cleaning.posting_counts(src.postings), "account_id", "full")
    rolled = rolled_activity(accounts, activity, wallet_counts)
    roots = accounts.where(F.col("parent_id") == ROOT_PARENT).drop("parent_id")
    placed = number_within(wallets, "account_id", "wallet_id") if numbered else wallets.withColumn("row_no", F.lit(1))
    per_account = (
        roots.join(cleaning.subscription_totals(src.subscriptions, options.currency_rate), "account_id", "left")
        .join(cleaning.login_recency(src.logins, options.as_of), "account_id", "left")
        .join(rolled, "account_id", "left")
        .join(wallet_parts(wallets), "account_id", "left")
    )
    rows = attach_wallets(per_account, placed)
    zero = F.lit(0)
    return rows.select(
        "account_id",
        F.coalesce("row_no", F.lit(1)).cast("int").alias("row_no"),
        "is_premium",
        "subscription_status",
        "company_size",
        "sub_user",
        round_half_even(F.coalesce(F.col("wallet_amount"), F.lit(0.0)), 1).alias("wallet_amount"),
        F.coalesce(F.col("is_unlimited"), zero).cast("int").alias("is_unlimited"),
        round_half_even(F.coalesce(F.col("subscription_sum"), F.lit(0.0)), 1).alias("subscription_sum"),
        F.coalesce(F.col("subscription_count"), zero).cast("long").alias("subscription_count"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in ACTIVITY_COUNTS],
        F.coalesce(F.col("since_last_login"), F.lit(NO_LOGIN_BUCKET)).cast("int").alias("since_last_login"),
    )


def rollup_to_parent(src: Sources, options: ProfileOptions = ProfileOptions()) -> DataFrame:
    """One row per verified top-level account: own six counts plus its direct sub-accounts'."""
    accounts = cleaning.clean_accounts(src.accounts)
    wallets = src.wallets.where(F.col("account_id").isNotNull())
    wallet_counts = wallets.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_wallets"))
    activity = cleaning.invitation_counts(src.invitations, options.require_recorded).join(
        cleaning.kit_counts(src.kits), "account_id", "full"
    ).join(cleaning.posting_counts(src.postings), "account_id", "full")
    roots = accounts.where(F.col("parent_id") == ROOT_PARENT).select("account_id")
    rolled = rolled_activity(accounts, activity, wallet_counts)
    return roots.join(rolled, "account_id", "left").select(
        "account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ACTIVITY_COUNTS]
    )


def account_profile(src: Sources, options: ProfileOptions = ProfileOptions()) -> DataFrame:
    """The 16-column profile of every verified top-level account."""
    return profile_rows(src, options, numbered=False).select(*PROFILE_COLUMNS)


def account_lookup(profile: DataFrame, account_id: int) -> DataFrame:
    """The profile rows of one account; no rows (same columns) when it has none."""
    return profile.where(F.col("account_id") == F.lit(account_id).cast("long"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------


def _star_sql(clip_negative: bool, require_recorded: bool) -> str:
    amount = f"COALESCE({S.number('wallet_amount')}, 0.0)"
    if clip_negative:
        amount = f"greatest({amount}, 0.0)"
    recorded = "HAVING count_if(COALESCE(interview_mode = '1', false)) >= 1" if require_recorded else ""
    return f"""
WITH {CLEAN_ACCOUNTS_CTE},
w AS (SELECT wallet_id, account_id, {amount} + 0.0 AS wallet_amount,
        {S.trunc_int(S.number('is_unlimited'))} AS is_unlimited FROM wallets WHERE account_id IS NOT NULL),
pay AS (SELECT account_id, round_even(CASE WHEN currency = 0 THEN a ELSE a / 85.0 END, 1) AS v
        FROM (SELECT *, CASE WHEN {S.number('subscription_amount')} > 0 THEN {S.number('subscription_amount')} ELSE 0.0 END AS a
              FROM subscriptions) WHERE account_id IS NOT NULL),
subs AS (SELECT account_id, sum(v) AS subscription_sum, CAST(count(*) AS BIGINT) AS subscription_count
         FROM pay GROUP BY account_id),
inv AS (SELECT account_id,
          CAST(count_if(COALESCE(interview_mode = '1', false)) AS BIGINT) AS recorded_interview_count,
          CAST(count_if(COALESCE(interview_mode = '2', false)) AS BIGINT) AS live_interview_count,
          CAST(count_if(COALESCE(interview_status = '0', false)) AS BIGINT) AS invites_count,
          CAST(count_if(NOT COALESCE(interview_status = '0', false)) AS BIGINT) AS interview_done
        FROM invitations WHERE account_id IS NOT NULL GROUP BY account_id {recorded}),
kit AS (SELECT account_id, CAST(count(*) AS BIGINT) AS pre_recorded_kit_counts FROM kits
        WHERE account_id IS NOT NULL GROUP BY account_id),
post AS (SELECT account_id, CAST(count(*) AS BIGINT) AS jobs_posted FROM postings
         WHERE account_id IS NOT NULL GROUP BY account_id),
ages AS (SELECT account_id, {S.days_since(S.login_time('last_login'))} AS d FROM logins WHERE account_id IS NOT NULL),
rec AS (SELECT account_id, {S.recency_bucket('min(d)')} AS since_last_login FROM ages GROUP BY account_id),
star AS (
  SELECT a.account_id, a.parent_id, a.is_premium, a.subscription_status, a.company_size, a.sub_user,
    w.wallet_amount, w.is_unlimited, s.subscription_sum, s.subscription_count,
    i.recorded_interview_count, i.live_interview_count, i.invites_count, i.interview_done,
    k.pre_recorded_kit_counts, p.jobs_posted, r.since_last_login, w.wallet_id
  FROM clean_accounts a
  LEFT JOIN w ON w.account_id = a.account_id
  LEFT JOIN subs s ON s.account_id = a.account_id
  LEFT JOIN inv i ON i.account_id = a.account_id
  LEFT JOIN kit k ON k.account_id = a.account_id
  LEFT JOIN post p ON p.account_id = a.account_id
  LEFT JOIN rec r ON r.account_id = a.account_id)
"""


def _profile_sql(clip_negative: bool, require_recorded: bool) -> str:
    kid_sums = ",\n    ".join(f"CAST(sum(COALESCE({c}, 0)) AS BIGINT) AS {c}" for c in ACTIVITY_COUNTS)
    rolled = ",\n  ".join(f"CAST(COALESCE(r.{c}, 0) + COALESCE(k.{c}, 0) AS BIGINT) AS {c}" for c in ACTIVITY_COUNTS)
    return _star_sql(clip_negative, require_recorded) + f""",
child_sums AS (SELECT parent_id, {kid_sums} FROM star WHERE parent_id IS NOT NULL AND parent_id <> 0 GROUP BY parent_id),
profile AS (
 SELECT r.account_id,
  CAST(row_number() OVER (PARTITION BY r.account_id ORDER BY r.wallet_id NULLS LAST) AS INTEGER) AS row_no,
  r.is_premium, r.subscription_status, r.company_size, r.sub_user,
  round_even(COALESCE(r.wallet_amount, 0.0), 1) + 0.0 AS wallet_amount,
  CAST(COALESCE(r.is_unlimited, 0) AS INTEGER) AS is_unlimited,
  round_even(COALESCE(r.subscription_sum, 0.0), 1) + 0.0 AS subscription_sum,
  CAST(COALESCE(r.subscription_count, 0) AS BIGINT) AS subscription_count,
  {rolled},
  CAST(COALESCE(r.since_last_login, 4) AS INTEGER) AS since_last_login
 FROM star r LEFT JOIN child_sums k ON k.parent_id = r.account_id
 WHERE r.parent_id = 0)
"""


PROFILE_ROWS_CTE = _profile_sql(True, False)
PROFILE_VARIANT_ROWS_CTE = _profile_sql(False, True)

_PROFILE_SELECT = ", ".join(PROFILE_COLUMNS)

ACCOUNT_PROFILE_SQL = PROFILE_ROWS_CTE + f"SELECT {_PROFILE_SELECT} FROM profile"
ACCOUNT_PROFILE_VARIANT_SQL = PROFILE_VARIANT_ROWS_CTE + f"SELECT {_PROFILE_SELECT} FROM profile"
STAR_JOIN_ACCOUNTS_SQL = _star_sql(True, False) + "SELECT * EXCLUDE (wallet_id) FROM star"

CHILD_ACTIVITY_SUMS_SQL = _star_sql(True, False) + "SELECT parent_id, " + ", ".join(
    f"CAST(sum(COALESCE({c}, 0)) AS BIGINT) AS {c}" for c in ACTIVITY_COUNTS
) + " FROM star WHERE parent_id IS NOT NULL AND parent_id <> 0 GROUP BY parent_id"

ROLLUP_TO_PARENT_SQL = _star_sql(True, False) + """,
child_sums AS (SELECT parent_id, """ + ", ".join(
    f"sum(COALESCE({c}, 0)) AS {c}" for c in ACTIVITY_COUNTS
) + """ FROM star WHERE parent_id IS NOT NULL AND parent_id <> 0 GROUP BY parent_id),
own AS (SELECT DISTINCT account_id, """ + ", ".join(ACTIVITY_COUNTS) + """ FROM star WHERE parent_id = 0)
SELECT o.account_id, """ + ", ".join(
    f"CAST(COALESCE(o.{c}, 0) + COALESCE(k.{c}, 0) AS BIGINT) AS {c}" for c in ACTIVITY_COUNTS
) + " FROM own o LEFT JOIN child_sums k ON k.parent_id = o.account_id"


def account_lookup_sql(account_id: int) -> str:
    return PROFILE_ROWS_CTE + f"SELECT {_PROFILE_SELECT} FROM profile WHERE account_id = {int(account_id)}"
