"""Account hierarchy: roles, child sums, the one-level roll-up and audits.

A top-level account has ``parent_id = 0``; every other verified account is a
sub-account. Only direct children of a verified top-level account reach a
profile row (the roll-up itself is :func:`peerlens.plans.profile.rolled_activity`). Parent 0 is by far the most frequent parent id, so every
aggregate or join keyed by parent first drops it; the remaining hot parents
(a large customer with many sub-accounts) are handled by partial aggregation
before the shuffle and by adaptive skew-join splitting after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.operators.cleaning import CLEAN_ACCOUNTS_CTE, verified_accounts

# The six activity counts that sub-accounts pass up to their parent.
ACTIVITY_COUNTS = (
    "recorded_interview_count",
    "live_interview_count",
    "invites_count",
    "interview_done",
    "pre_recorded_kit_counts",
    "jobs_posted",
)

ROOT_PARENT = 0


def _is_child() -> F.Column:
    parent = F.col("parent_id")
    return parent.isNotNull() & (parent != ROOT_PARENT)


def hierarchy_roles(accounts: DataFrame) -> DataFrame:
    """Verified accounts labelled 'root' (parent 0) or 'child' (anything else, NULL included)."""
    role = F.when(F.col("parent_id") == ROOT_PARENT, F.lit("root")).otherwise(F.lit("child"))
    return verified_accounts(accounts).select("account_id", "parent_id", role.alias("role"))


def child_activity_sums(star: DataFrame) -> DataFrame:
    """Sums of the six activity counts over sub-account rows, per parent id.

    ``star`` holds one row per verified account and wallet; a child with two
    wallet rows therefore counts twice, exactly as the roll-up uses it.
    """
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ACTIVITY_COUNTS]
    return star.where(_is_child()).groupBy("parent_id").agg(*sums)


def sibling_min_recency(accounts: DataFrame, recency: DataFrame) -> DataFrame:
    """Each verified sub-account gets the lowest recency bucket among its siblings.

    Top-level accounts keep their own bucket; a NULL parent gives NULL. The
    sibling minimum is a partial aggregate over children only, joined back
    on the parent id.
    """
    verified = verified_accounts(accounts).select("account_id", "parent_id")
    with_own = verified.join(recency, "account_id", "left")
    children = with_own.where(_is_child())
    sibling_min = children.groupBy("parent_id").agg(F.min("since_last_login").alias("sibling_min"))
    shared = children.join(sibling_min, "parent_id").select(
        "account_id", "parent_id", F.col("sibling_min").cast("int").alias("since_last_login")
    )
    own = F.when(F.col("parent_id") == ROOT_PARENT, F.col("since_last_login")).cast("int")
    others = with_own.where(~F.coalesce(_is_child(), F.lit(False)))
    return shared.unionByName(others.select("account_id", "parent_id", own.alias("since_last_login")))


def unrolled_accounts(accounts: DataFrame) -> DataFrame:
    """Verified accounts whose activity reaches no profile row, with the reason.

    'null_parent' for a NULL parent id; 'parent_not_root' when the parent is
    a verified account that is not top-level; otherwise
    'parent_missing_or_unverified'.
    """
    verified = verified_accounts(accounts).select("account_id", "parent_id")
    parents = verified.select(
        F.col("account_id").alias("parent_id"), F.col("parent_id").alias("grand_parent_id"), F.lit(True).alias("parent_ok")
    )
    candidates = verified.where(~F.coalesce(F.col("parent_id") == ROOT_PARENT, F.lit(False)))
    joined = candidates.join(parents, "parent_id", "left")
    parent_is_root = F.coalesce(F.col("grand_parent_id") == ROOT_PARENT, F.lit(False))
    reason = (
        F.when(F.col("parent_id").isNull(), F.lit("null_parent"))
        .when(F.col("parent_ok").isNotNull() & ~parent_is_root, F.lit("parent_not_root"))
        .when(F.col("parent_ok").isNull(), F.lit("parent_missing_or_unverified"))
    )
    return joined.select("account_id", "parent_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

HIERARCHY_ROLES_SQL = f"""
WITH {CLEAN_ACCOUNTS_CTE}
SELECT account_id, parent_id, CASE WHEN parent_id = 0 THEN 'root' ELSE 'child' END AS role FROM verified
"""

UNROLLED_ACCOUNTS_SQL = f"""
WITH {CLEAN_ACCOUNTS_CTE}
SELECT c.account_id, c.parent_id,
  CASE WHEN c.parent_id IS NULL THEN 'null_parent'
       WHEN p.account_id IS NOT NULL AND p.parent_id IS DISTINCT FROM 0 THEN 'parent_not_root'
       ELSE 'parent_missing_or_unverified' END AS reason
FROM verified c LEFT JOIN verified p ON p.account_id = c.parent_id
WHERE c.parent_id IS DISTINCT FROM 0
  AND NOT (p.account_id IS NOT NULL AND COALESCE(p.parent_id = 0, false))
"""
