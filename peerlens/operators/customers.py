"""Customers: accounts with their sub-accounts of every level, and what they hold, pay and use together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.operators import cleaning as C
from peerlens.operators import sqltext as S
from peerlens.operators.hierarchy import ACTIVITY_COUNTS, ROOT_PARENT
from peerlens.sources.store import written
from peerlens.sources.tables import Sources

SUMS = ("wallet_amount", "subscription_sum", "subscription_count", *ACTIVITY_COUNTS)

# The recency bucket of a customer without any usable login.
NO_LOGIN = 4


def customers(accounts: DataFrame) -> DataFrame:
    """``(account_id, customer_id)``: the top account above each verified account.

    An account whose parent is 0, null or not verified is its own customer.
    Accounts in or below a loop of parents belong to the loop's smallest id.

    Every round doubles the distance that accounts look upwards, so a chain of
    a thousand levels takes ten rounds. Loops are known to be all that is left
    once a round changes neither the accounts reached nor the smallest ids seen.
    """
    verified = C.verified_accounts(accounts).select("account_id", "parent_id")
    parents = verified.select(F.col("account_id").alias("parent_id"), F.lit(True).alias("known"))
    found = verified.join(parents.where(F.col("parent_id") != ROOT_PARENT), "parent_id", "left")
    steps = found.select(
        "account_id", F.when(F.col("known"), F.col("parent_id")).otherwise(F.col("account_id")).alias("above"),
        F.col("known").isNull().alias("at_top"), F.col("account_id").alias("least"),
    )
    before = None
    while True:
        steps = written(steps)
        below = steps.where("not at_top")
        higher = steps.select(F.col("account_id").alias("above"), F.col("above").alias("next"),
                              F.col("at_top").alias("next_at_top"), F.col("least").alias("next_least"))
        now = below.agg(F.count("*"), F.count_distinct("above"), F.sum(F.col("least").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            looped = below.join(higher, "above").select("account_id", F.col("next_least").alias("customer_id"))
            return steps.where("at_top").select("account_id", F.col("above").alias("customer_id")).union(looped)
        before = now
        doubled = below.join(higher, "above").select(
            "account_id", F.col("next").alias("above"), F.col("next_at_top").alias("at_top"),
            F.least("least", "next_least").alias("least"),
        )
        steps = steps.where("at_top").unionByName(doubled)


def customer_totals(src: Sources) -> DataFrame:
    """One row per customer with the sums over all of its accounts.

    Every table is first added up per account. The results are stacked, so one
    join brings them all to their customers.
    """
    members = written(customers(src.accounts))
    wallets = C.clean_wallets(src.wallets).groupBy("account_id").agg(F.sum("wallet_amount").alias("wallet_amount"))
    parts = [
        wallets, C.subscription_totals(src.subscriptions), C.invitation_counts(src.invitations),
        C.kit_counts(src.kits), C.posting_counts(src.postings), C.login_recency(src.logins),
        members.select("account_id", F.lit(1).alias("accounts")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS]
    return stacked.join(members, "account_id").groupBy("customer_id").agg(
        F.sum("accounts").alias("account_count"), *sums,
        F.coalesce(F.min("since_last_login"), F.lit(NO_LOGIN)).alias("since_last_login"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

CUSTOMER_TOTALS_SQL = f"""
WITH RECURSIVE verified AS (SELECT account_id, parent_id FROM accounts WHERE {S.number('verified')} = 1),
links AS (
  SELECT account_id, parent_id FROM verified
  WHERE parent_id <> 0 AND parent_id IN (SELECT account_id FROM verified)),
up(account_id, above) AS (
  SELECT account_id, parent_id FROM links
  UNION
  SELECT u.account_id, l.parent_id FROM up u JOIN links l ON l.account_id = u.above),
ends AS (
  SELECT account_id, above FROM up
  WHERE above NOT IN (SELECT account_id FROM links) OR above IN (SELECT account_id FROM up WHERE account_id = above)),
members AS (
  SELECT v.account_id, COALESCE(min(e.above), v.account_id) AS customer_id
  FROM verified v LEFT JOIN ends e ON e.account_id = v.account_id GROUP BY v.account_id),
w AS (SELECT account_id, sum(wallet_amount) AS wallet_amount FROM ({C.CLEAN_WALLETS_SQL}) GROUP BY account_id)
SELECT customer_id, CAST(count(*) AS BIGINT) AS account_count,
  COALESCE(sum(wallet_amount), 0) AS wallet_amount, COALESCE(sum(subscription_sum), 0) AS subscription_sum,
  CAST(COALESCE(sum(subscription_count), 0) AS BIGINT) AS subscription_count,
  {", ".join(f"CAST(COALESCE(sum({c}), 0) AS BIGINT) AS {c}" for c in ACTIVITY_COUNTS)},
  COALESCE(min(since_last_login), 4) AS since_last_login
FROM members
LEFT JOIN w USING (account_id)
LEFT JOIN ({C.SUBSCRIPTION_TOTALS_SQL}) USING (account_id)
LEFT JOIN ({C.INVITATION_COUNTS_SQL}) USING (account_id)
LEFT JOIN ({C.KIT_COUNTS_SQL}) USING (account_id)
LEFT JOIN ({C.POSTING_COUNTS_SQL}) USING (account_id)
LEFT JOIN ({C.LOGIN_RECENCY_SQL}) USING (account_id)
GROUP BY customer_id
"""
