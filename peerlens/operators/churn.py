"""Which active accounts will stop logging in: a forecast learned from an earlier period.

An account's past is reduced to four small whole numbers, so the learning
rows shrink to counts for each combination of them. Even with a million logins
for an account these are at most some hundred thousand combinations, however many accounts there are. The model is a
logistic regression over these counts, solved exactly, so reruns agree.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.coerce import instant_literal, parse_login_time
from peerlens.operators.cleaning import verified_accounts
from peerlens.sources.store import written
from peerlens.sources.tables import Sources

PERIOD = dt.timedelta(days=90)

# What is known of an account at an instant: its logins so far, those of the last period and its
# other activity in that period, each in steps for a doubling, and the tens of days since its last login.
SIGNALS = ("logins", "recent_logins", "recent_activity", "idle")

NEWTON_STEPS = 30


def _size(count: str, steps: int) -> Column:
    """A count on a scale of ``steps`` for each doubling."""
    return F.round(steps * F.log2(F.col(count) + 1)).cast("int")


def snapshots(src: Sources, instants: list[dt.datetime]) -> DataFrame:
    """``(as_of, account_id, went_quiet, *SIGNALS)`` of every account that logged in during the period before an instant.

    ``went_quiet`` says whether no login follows within the next period; all
    else comes from records dated up to ``as_of``. Both tables are scanned once
    for all instants, and each account's rows are added up before the shuffle.
    """
    times = src.logins.select("account_id", parse_login_time("last_login").alias("at"))
    dated = [(src.subscriptions, "paid_at"), (src.invitations, "invited_at"), (src.kits, "created_at"), (src.postings, "posted_at")]
    others = reduce(DataFrame.union, [table.select("account_id", F.col(at).alias("at")) for table, at in dated])

    def within(start: dt.datetime, end: dt.datetime) -> Column:
        return (F.col("at") > instant_literal(start)) & (F.col("at") <= instant_literal(end))

    logged, active, rows = [], [], []
    for k, t in enumerate(instants):
        past = F.col("at") <= instant_literal(t)
        logged += [F.count_if(past).alias(f"logins{k}"), F.count_if(within(t - PERIOD, t)).alias(f"recent{k}"),
                   F.count_if(within(t, t + PERIOD)).alias(f"next{k}"), F.max(F.when(past, F.col("at"))).alias(f"last{k}")]
        active.append(F.count_if(within(t - PERIOD, t)).alias(f"active{k}"))
        idle = F.floor(F.timestamp_diff("DAY", F.col(f"last{k}"), instant_literal(t)) / 10).cast("int")
        rows.append(F.struct(
            instant_literal(t).alias("as_of"), (F.col(f"next{k}") == 0).alias("went_quiet"), (F.col(f"recent{k}") > 0).alias("is_active"),
            _size(f"logins{k}", 3).alias("logins"), _size(f"recent{k}", 2).alias("recent_logins"),
            _size(f"active{k}", 1).alias("recent_activity"), idle.alias("idle"),
        ))
    by_account = times.where("account_id is not null").groupBy("account_id").agg(*logged)
    activity = others.where("account_id is not null").groupBy("account_id").agg(*active)
    both = by_account.join(activity, "account_id", "left").fillna(0, [f"active{k}" for k in range(len(instants))])
    return both.select("account_id", F.inline(F.array(*rows))).where("is_active").select("as_of", "account_id", "went_quiet", *SIGNALS)


def fit_risk(signals: np.ndarray, rows: np.ndarray, quiet: np.ndarray) -> np.ndarray:
    """Weights (the constant last) of a logistic regression on combinations of signals.

    ``rows`` counts the accounts of each combination and ``quiet`` those that
    went quiet. One made-up account of average signals for either outcome keeps
    the answer finite, also without any rows.
    """
    width = len(SIGNALS)
    total = rows.sum()
    mean = rows @ signals / total if total else np.zeros(width)
    spread = np.sqrt(rows @ (signals - mean) ** 2 / total) if total else np.ones(width)
    spread = np.where(spread > 0, spread, 1.0)
    x = np.vstack([(signals - mean) / spread, np.zeros((1, width))])
    x = np.hstack([x, np.ones((len(x), 1))])
    n, q = np.append(rows, 2.0), np.append(quiet, 1.0)
    ridge = np.diag([1.0] * width + [0.0])
    weights = np.zeros(width + 1)

    def cost(w: np.ndarray) -> float:
        z = x @ w
        return float(n @ np.logaddexp(0.0, z) - q @ z + 0.5 * w @ ridge @ w)

    for _ in range(NEWTON_STEPS):
        p = 1.0 / (1.0 + np.exp(-(x @ weights)))
        slope = x.T @ (n * p - q) + ridge @ weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(width + 1), slope)
        while cost(weights - step) > cost(weights) and np.abs(step).max() > 1e-12:
            step = step / 2
        weights = weights - step
    plain = weights[:-1] / spread
    return np.append(plain, weights[-1] - plain @ mean)


def churn_forecast(src: Sources, as_of: dt.datetime) -> DataFrame:
    """``(as_of, account_id, went_quiet, risk)`` of active verified accounts, now and one period earlier.

    ``risk`` is the learned probability that an account does not log in during
    the next period. The rows at ``as_of`` are a forecast, without
    ``went_quiet``; the earlier ones test it. The risks of an instant are learned
    from what had happened by then: from all accounts active one period before it.
    """
    known = written(snapshots(src, [as_of - 2 * PERIOD, as_of - PERIOD, as_of]))
    combinations = known.groupBy("as_of", *SIGNALS).agg(F.count("*").alias("n"), F.count_if("went_quiet").alias("quiet"))
    learned = combinations.where(F.col("as_of") < instant_literal(as_of)).orderBy("as_of", *SIGNALS).toPandas()
    verified = verified_accounts(src.accounts).select("account_id")
    parts = []
    for now in (as_of - PERIOD, as_of):
        rows = learned[learned["as_of"] == now - PERIOD]
        *weights, constant = fit_risk(*(rows[c].to_numpy(dtype=float) for c in (list(SIGNALS), "n", "quiet")))
        z = reduce(Column.__add__, [F.col(c) * F.lit(float(w)) for c, w in zip(SIGNALS, weights)], F.lit(float(constant)))
        quiet = F.col("went_quiet") if now < as_of else F.lit(None).cast("boolean")
        parts.append(known.where(F.col("as_of") == instant_literal(now)).join(verified, "account_id", "left_semi").select(
            "as_of", "account_id", quiet.alias("went_quiet"), (1 / (1 + F.exp(-z))).alias("risk")))
    return parts[0].union(parts[1])
