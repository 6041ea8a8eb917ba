"""Autoencoder math and the distributed training job."""

import numpy as np
import pytest

from peerlens.operators import autoencoder as AE
from peerlens.operators import training as TR


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = AE.init_params(6, seed=1)
    x = rng.normal(size=(5, 6)) * 2.0
    _, grads = AE.loss_and_grads(params, x, None)
    eps = 1e-6
    for t in (0, 1, 4, 10, 11):
        idx = tuple(rng.integers(0, s) for s in params[t].shape)
        params[t][idx] += eps
        up = AE.loss_and_grads(params, x, None)[0]
        params[t][idx] -= 2 * eps
        down = AE.loss_and_grads(params, x, None)[0]
        params[t][idx] += eps
        assert abs((up - down) / (2 * eps) - grads[t][idx]) < 1e-6


def test_parameter_count():
    assert AE.parameter_count(18) == 25_522


def _feature_frame(spark, n=300, d=6, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 2))
    x = np.hstack([base, base @ rng.normal(size=(2, d - 2))])
    rows = [(i + 1, 1, x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "account_id bigint, row_no int, features array<double>"), x


@pytest.mark.parametrize("shards", [1, 3])
def test_training_follows_its_laws(spark, shards):
    df, x = _feature_frame(spark)
    settings = TR.TrainSettings(max_epochs=8, shards=shards)
    train, val, _ = TR.training_rows(df, settings)
    train, val = train.cache(), val.cache()
    result = TR.train_autoencoder(train, val, x.shape[1], shards, settings)
    again = TR.train_autoencoder(train.repartition(5), val.coalesce(1), x.shape[1], shards, settings)
    assert np.allclose(result.history, again.history, rtol=1e-6)
    losses = [h[2] for h in result.history]
    assert all(np.isfinite(losses)) and all(v >= 0 for v in losses)
    assert losses[-1] < losses[0]
    loss = {r["split"]: r for r in TR.reconstruction_loss(df, result.params).collect()}
    assert loss["train"]["rows"] + loss["validation"]["rows"] == 300
    best = min(result.history, key=lambda h: (h[2], h[0]))
    assert result.best_epoch == best[0]
    assert abs(loss["validation"]["loss"] - best[2]) <= 1e-6 * best[2]


def test_codes_and_embeddings(spark):
    df, x = _feature_frame(spark, n=50)
    params = AE.init_params(x.shape[1], 42)
    codes = TR.encode_rows(df, params).collect()
    embs = {(r["account_id"], r["row_no"]): np.array(r["embedding"]) for r in TR.embed_rows(df, params).collect()}
    for r in codes:
        c = np.array(r["code"], dtype=np.float64)
        assert c.shape == (32,) and np.all(np.isfinite(c))
        e = embs[(r["account_id"], r["row_no"])]
        assert abs(np.linalg.norm(e) - 1.0) < 1e-5
        assert np.allclose(e, c / np.linalg.norm(c), atol=1e-6)


def test_flat_update_equals_per_tensor_adam():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(70, 5))
    params = AE.init_params(5, 3)
    state = AE.AdamState.zeros_like(params)
    settings = AE.AdamSettings()
    res = AE.train_shard(params, state, x, 32, np.random.default_rng(7), settings)
    ref_p = [p.copy() for p in params]
    ref_s = AE.AdamState.zeros_like(params)
    rng2 = np.random.default_rng(7)
    order = rng2.permutation(70)
    for start in range(0, 70, 32):
        _, grads = AE.loss_and_grads(ref_p, x[order[start:start + 32]], rng2)
        AE.adam_step(ref_p, grads, ref_s, settings)
    for a, b in zip(res.params, ref_p):
        assert np.allclose(a, b, rtol=1e-12, atol=1e-14)
    assert res.state.t == ref_s.t == 3


def test_an_epoch_shuffles_no_rows(spark, monkeypatch):
    df, x = _feature_frame(spark)
    settings = TR.TrainSettings(max_epochs=2)
    plans, job = [], TR._epoch_job

    def watched(rows, *args):
        plans.append(rows.sortWithinPartitions("account_id")._jdf.queryExecution().executedPlan().toString())
        return job(rows, *args)

    monkeypatch.setattr(TR, "_epoch_job", watched)
    train, val, shards = TR.training_rows(df, settings)
    TR.train_autoencoder(train, val, x.shape[1], shards, settings)
    assert len(plans) == 3
    for plan in plans:
        assert "InMemoryTableScan" in plan and "Exchange" not in plan.split("InMemoryRelation")[0]


def test_split_takes_its_share_whatever_the_partitions(spark):
    accounts = spark.range(20_000).selectExpr("id as account_id", "1 as row_no")
    split = TR.train_val_split(accounts.union(accounts.limit(50)))
    sides = {r["account_id"]: r["is_validation"] for r in split.collect()}
    assert len(sides) == 20_000 and 0.19 < sum(sides.values()) / len(sides) < 0.21
    assert {r["account_id"]: r["is_validation"] for r in TR.train_val_split(accounts.repartition(7)).collect()} == sides
    assert {r["account_id"]: r["is_validation"] for r in TR.train_val_split(accounts, seed=43).collect()} != sides
    with pytest.raises(ValueError, match="side empty"):
        TR.train_val_split(accounts.limit(1))


def test_reconstruction_is_a_plain_forward_pass(spark):
    df, x = _feature_frame(spark, n=40)
    params = AE.init_params(x.shape[1], 5)
    hidden = x
    for k in range(0, len(params), 2):
        hidden = hidden @ params[k].T + params[k + 1]
        if k not in (4, len(params) - 2):
            hidden = np.maximum(hidden, 0)
    for row in TR.reconstruct_rows(df.repartition(3), params).collect():
        assert np.allclose(row["decoded"], hidden[row["account_id"] - 1], rtol=1e-10, atol=1e-12)
