"""Jobs that advise on accounts, against plain versions of what they compute."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from peerlens.functions.coerce import REFERENCE_INSTANT
from peerlens.operators import churn as CR
from peerlens.operators import customers as CU
from peerlens.operators import drift as DR
from peerlens.operators import features as FE
from peerlens.operators import segments as SEG
from peerlens.operators.hierarchy import ACTIVITY_COUNTS
from peerlens.plans import jobs
from peerlens.sources.tables import SCHEMAS, Sources
from tests.helpers import data_dir


def test_customers_of_chains_and_loops(spark):
    # Made-up parents: a chain of 40 levels, a loop with a tail, an account above itself, and parents that don't count.
    parents = {i: i + 1 for i in range(1, 40)} | {40: 0}
    parents |= {50: 51, 51: 52, 52: 50, 45: 46, 46: 47, 47: 51, 60: 60, 70: None, 71: 70, 80: 999, 81: 90, 82: 81}
    rows = [(a, p, "1", None, None, None, None, None) for a, p in parents.items()] + [(90, 0, "0", None, None, None, None, None)]
    found = {r[0]: r[1] for r in CU.customers(spark.createDataFrame(rows, SCHEMAS["accounts"])).collect()}
    expected = {i: 40 for i in range(1, 41)} | dict.fromkeys((45, 46, 47, 50, 51, 52), 50)
    assert found == expected | {60: 60, 70: 70, 71: 70, 80: 80, 81: 81, 82: 81}


def test_customer_totals_count_every_row_once(spark):
    base = data_dir("sf0.001")
    totals = jobs.customer_totals(spark, base).toPandas()
    verified = jobs.clean_accounts(spark, base).select("account_id")
    assert totals.account_count.sum() == verified.count()
    src = Sources.from_parquet(spark, base)
    assert totals.jobs_posted.sum() == src.postings.join(verified, "account_id").count()
    assert (totals.invites_count + totals.interview_done).sum() == src.invitations.join(verified, "account_id").count()


def plain_drift(old: pd.DataFrame, new: pd.DataFrame, column: str) -> tuple[int, float]:
    a, b = old[column].tolist(), new[column].tolist()
    if column in DR.BY_RANGE:
        ordered = sorted(a)
        edges = sorted({next(v for v in ordered if 10 * sum(x <= v for x in a) >= i * len(a)) for i in range(1, 10)})
        a, b = ([sum(e < v for e in edges) for v in side] for side in (a, b))
    else:
        a, b = ([None if pd.isna(v) else v for v in side] for side in (a, b))
    total = 0.0
    for group in set(a) | set(b):
        e, later = max(a.count(group) / len(a), 1e-4), max(b.count(group) / len(b), 1e-4)
        total += (later - e) * math.log(later / e)
    return len(set(a) | set(b)), total


def test_drift_of_every_column(spark):
    base = data_dir("sf0.001")
    old, later = jobs.materialize_profile(spark, base), jobs.materialize_profile(spark, data_dir("odd"))
    found = {r["column_name"]: (r["group_count"], r["drift"]) for r in DR.profile_drift(old, later).collect()}
    assert found.keys() == set(DR.BY_VALUE + DR.BY_RANGE) and len(found) == 14
    frames = old.toPandas(), later.toPandas()
    for column, (groups, drift) in found.items():
        expected = plain_drift(*frames, column)
        assert groups == expected[0] and drift == pytest.approx(expected[1], abs=1e-9)
    assert all(r["drift"] == 0 for r in DR.profile_drift(old, old).collect())
    with pytest.raises(ValueError, match="empty"):
        DR.profile_drift(old, later.limit(0))


def unit(rows):
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def test_accounts_are_in_the_nearest_segment(spark):
    rng = np.random.default_rng(4)
    points = unit(rng.normal(size=(3000, 6)) + 3 * np.eye(6)[rng.integers(0, 6, 3000)]).astype(np.float32)
    points[100:900] = points[0]
    rows = [(i + 1, n, v.tolist()) for i, v in enumerate(points) for n in ((1, 2) if i % 50 == 0 else (1,))]
    embeddings = spark.createDataFrame(rows, "account_id bigint, row_no int, embedding array<float>")
    found = SEG.numbered_by_size(SEG.segment_accounts(embeddings)).toPandas().sort_values("account_id")
    own = found.segment.to_numpy() - 1
    sizes = np.bincount(own)
    assert found.account_id.tolist() == list(range(1, 3001)) and len(sizes) == 8 and sizes.min() > 0
    assert sizes.tolist() == sorted(sizes, reverse=True)
    exact = points.astype(float)
    cosines = unit(exact) @ unit(np.stack([exact[own == s].mean(axis=0) for s in range(8)])).T
    mine = cosines[np.arange(3000), own]
    assert (cosines.max(axis=1) > mine + 1e-6).sum() <= 3
    assert np.allclose(found.similarity_score, mine, atol=1e-6)
    assert len(set(own[100:900]) | {own[0]}) == 1
    again = SEG.numbered_by_size(SEG.segment_accounts(embeddings.repartition(5))).toPandas().sort_values("account_id")
    assert again.values.tolist() == found.values.tolist()


def test_few_different_embeddings_are_a_segment_each(spark):
    rows = [(i, 1, [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]][i % 3]) for i in range(1, 12)]
    embeddings = spark.createDataFrame(rows, "account_id bigint, row_no int, embedding array<float>")
    found = {r[0]: (r[1], r[2]) for r in SEG.numbered_by_size(SEG.segment_accounts(embeddings)).collect()}
    assert found == {i: ({1: 1, 2: 2, 0: 3}[i % 3], 0.0 if i % 3 == 2 else 1.0) for i in range(1, 12)}
    assert SEG.numbered_by_size(SEG.segment_accounts(embeddings.limit(0))).count() == 0


def test_usage_gaps_name_what_lookalikes_use(spark):
    base = data_dir("sf0.001")
    profile = {(r["account_id"], r["row_no"]): r for r in jobs._job(spark, base).profile_rows().collect()}
    peers = {}
    for r in jobs.embedding_lookalike_all(spark, base).collect():
        peers.setdefault(r["query_id"], []).append(profile[r["account_id"], r["row_no"]])
    expected = {}
    for account, rows in peers.items():
        for c in ACTIVITY_COUNTS:
            using = sum(r[c] > 0 for r in rows)
            if profile[account, 1][c] == 0 and using:
                expected[account, c] = (using, pytest.approx(sum(r[c] for r in rows) / len(rows)))
    found = jobs.usage_gaps(spark, base).collect()
    assert expected and {(r[0], r[1]): (r[2], r[3]) for r in found} == expected and len(found) == len(expected)


def test_unusual_accounts_by_their_reconstruction(spark):
    base = data_dir("sf0.001")
    job = jobs._job(spark, base)
    decoded = {(r[0], r[1]): np.array(r[2]) for r in jobs.reconstruct(spark, base).collect()}
    slots = len(job.fit_statistics().categories)
    names = (FE.CATEGORICAL, FE.ORDINAL, *FE.BINARY, *FE.NUMERIC, *FE.LOG_SCALED)
    found = {(r["account_id"], r["row_no"]): r for r in jobs.unusual_accounts(spark, base).collect()}
    assert found.keys() == decoded.keys()
    for r in job.features().collect():
        e = np.abs(decoded[r[0], r[1]] - np.array(r[2]))
        losses = np.where(e < 1, e * e / 2, e - 0.5)
        mine = found[r[0], r[1]]
        by_column = [losses[:slots].sum(), *losses[slots:]]
        assert mine["row_loss"] == pytest.approx(losses.mean(), rel=1e-9)
        assert by_column[names.index(mine["column_name"])] == pytest.approx(max(by_column), rel=1e-9)
    ordered = sorted(found.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(found) + 1))
    assert all(a["row_loss"] >= b["row_loss"] for a, b in zip(ordered, ordered[1:]))


def area_under_curve(risk: np.ndarray, quiet: np.ndarray) -> float:
    ranks = pd.Series(risk).rank().to_numpy()
    n = quiet.sum()
    return (ranks[quiet].sum() - n * (n + 1) / 2) / (n * (len(quiet) - n))


def test_churn_forecast_beats_simple_signs(spark):
    base = data_dir("sf0.1")
    found = jobs.churn_forecast(spark, base).toPandas()
    then = REFERENCE_INSTANT - CR.PERIOD
    test = found[found.as_of == then]
    assert set(found.as_of) == {then, REFERENCE_INSTANT} and found[found.as_of == REFERENCE_INSTANT].went_quiet.isna().all()
    assert found.risk.between(0, 1).all() and not found.duplicated(["as_of", "account_id"]).any()
    logins = jobs.login_ages(spark, base).where("login_time is not null and account_id is not null").toPandas()
    past = logins[logins.login_time <= then].groupby("account_id").login_time.agg(["max", "count"])
    after = set(logins[(logins.login_time > then) & (logins.login_time <= REFERENCE_INSTANT)].account_id)
    active = set(past[past["max"] > then - CR.PERIOD].index) & {r[0] for r in jobs.clean_accounts(spark, base).collect()}
    assert set(test.account_id) == active
    quiet = ~test.account_id.isin(after).to_numpy()
    assert (test.went_quiet.astype(bool).to_numpy() == quiet).all()
    known = past.loc[test.account_id]
    area = area_under_curve(test.risk.to_numpy(), quiet)
    assert area >= area_under_curve((then - known["max"]).dt.total_seconds().to_numpy(), quiet)
    assert area >= area_under_curve(-known["count"].to_numpy(), quiet) - 0.02


def test_risks_do_not_depend_on_what_follows(spark):
    src = Sources.from_parquet(spark, data_dir("sf0.01"))
    then = REFERENCE_INSTANT - CR.PERIOD
    before = {name: df for name, df in src.as_dict().items()}
    before["logins"] = src.logins.where(f"last_login <= '{then}'")
    for name, at in (("subscriptions", "paid_at"), ("invitations", "invited_at"), ("kits", "created_at"), ("postings", "posted_at")):
        before[name] = before[name].where(f"{at} <= timestamp_ntz'{then}'")
    risks = [{r["account_id"]: r["risk"] for r in CR.churn_forecast(s, REFERENCE_INSTANT).collect() if r["as_of"] == then}
             for s in (src, Sources(**before))]
    assert risks[0] and risks[0].keys() >= risks[1].keys()
    assert all(risks[0][a] == risk for a, risk in risks[1].items())


def test_churn_forecast_without_any_past(spark):
    src = Sources.from_parquet(spark, data_dir("sf0.001"))
    late = Sources(**(src.as_dict() | {"logins": spark.createDataFrame([(a.account_id, "2024-06-09") for a in src.accounts.limit(20).collect()],
                                                                       SCHEMAS["logins"])}))
    assert {r["risk"] for r in CR.churn_forecast(late, REFERENCE_INSTANT).collect()} == {0.5}
    assert CR.churn_forecast(late, REFERENCE_INSTANT - dt.timedelta(days=900)).count() == 0
