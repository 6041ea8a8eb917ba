"""A later state of the sources: changed profiles, refreshed embeddings and ranked prospects."""

from collections import defaultdict

import numpy as np
import pytest
from peerlens.plans import jobs
from peerlens.plans import profile as P
from peerlens.sources.tables import Sources
from tests.helpers import data_dir

# Values of the columns after wallet_amount.
REST = (0, 0.0, 0, 0, 0, 0, 0, 0, 0, 4)


def profile(spark, *rows):
    """Made-up profile rows ``(account_id, row_no, wallet_amount, company_size)``, otherwise alike."""
    made = [(a, n, 0, 0, size, 0, amount, *REST) for a, n, amount, size in rows]
    return spark.createDataFrame(made, P.PROFILE_DDL.replace("account_id bigint,", "account_id bigint, row_no int,"))


def by_account(rows):
    found = defaultdict(dict)
    for r in rows.collect():
        found[r["account_id"]][r["row_no"]] = tuple(r[c] for c in P.PROFILE_COLUMNS[1:])
    return found


def test_changed_rows_replace_all_copies_of_the_old_ones(spark):
    base = data_dir("sf0.001")
    before, after = Sources.from_parquet(spark, base), Sources.after_changes(spark, base)
    for name, rows in after.as_dict().items():
        old = before.as_dict()[name].toPandas()
        new = spark.read.parquet(f"{base}/{name}_changes.parquet").toPandas()
        key = old.columns[0]
        kept = len(old) if name == "logins" else (~old[key].isin(new[key])).sum()
        assert rows.count() == kept + len(new)


def test_prospects_are_ranked_by_their_nearest_premium_account(spark):
    base = data_dir("sf0.001")
    found = jobs.premium_prospects(spark, base).toPandas().sort_values("rank")
    flags = {r["account_id"]: r["is_premium"] for r in jobs.materialize_profile(spark, base).collect()}
    rows = jobs.build_embeddings(spark, base).where("row_no = 1").collect()
    vectors = {r["account_id"]: np.array(r["embedding"], dtype=float) for r in rows}
    premium = np.array([vectors[a] for a, flag in flags.items() if flag != 0])
    assert found["rank"].tolist() == list(range(1, len(found) + 1))
    assert sorted(found.account_id) == sorted(a for a, flag in flags.items() if flag == 0)
    order = list(zip(-found.similarity_score, found.account_id))
    assert order == sorted(order)
    for r in found.itertuples():
        own = vectors[r.account_id]
        norms = np.linalg.norm(own) * np.linalg.norm(premium, axis=1)
        best = np.divide(premium @ own, norms, out=np.zeros(len(premium)), where=norms > 0).max()
        assert r.similarity_score == pytest.approx(best, abs=1e-6)
        assert flags[r.premium_id] != 0


def test_equal_features_have_equal_codes_in_any_batch():
    from peerlens.operators import autoencoder as AE

    params = AE.init_params(17, 3)
    rows = np.random.default_rng(5).normal(size=(300, 17))
    whole = AE.encode(params, rows)
    assert all((AE.encode(params, rows[i : i + 1])[0] == whole[i]).all() for i in range(300))
