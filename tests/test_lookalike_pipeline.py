"""Laws of the learned look-alike answers, end to end on the smallest tables."""

import numpy as np
import pytest

from peerlens.operators import similarity as SIM
from peerlens.operators import training as TR
from peerlens.plans.lookalike import LookalikeJob
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def job(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return LookalikeJob.from_parquet(spark, data_dir("odd"), store_root=root,
                                     train_settings=TR.TrainSettings(max_epochs=12))


def test_recommend_laws(job):
    emb = {(r["account_id"], r["row_no"]): np.array(r["embedding"], dtype=np.float64)
           for r in job.embeddings().collect()}
    for v in emb.values():
        assert v.shape == (32,) and (abs(np.linalg.norm(v) - 1) < 1e-5 or not v.any())
    ids = sorted({a for a, _ in emb})[:6] + [987654321]
    many = job.recommend(ids).collect()
    for q in ids:
        rows = sorted((r for r in many if r["query_id"] == q), key=lambda r: r["rank"])
        if q == 987654321:
            assert rows == []
            continue
        assert 1 <= len(rows) <= 5 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(r["account_id"] != q for r in rows)
        scores = [r["similarity_score"] for r in rows]
        assert scores == sorted(scores, reverse=True) and all(-1 <= s <= 1 for s in scores)
        qv = emb[(q, 1)]
        for r in rows:
            cv = emb[(r["account_id"], r["row_no"])]
            assert abs(r["similarity_score"] - float(qv @ cv / (np.linalg.norm(qv) * np.linalg.norm(cv)))) <= 5e-5
        single = sorted(job.recommend([q]).collect(), key=lambda r: r["rank"])
        assert [r.asDict() for r in single] == [r.asDict() for r in rows]


def test_every_account_search_agrees_with_recommend(job):
    every = SIM.top_k_all(job.embeddings(), "embedding").collect()
    ids = sorted({r["query_id"] for r in every})
    assert len(ids) == job.profile_rows().select("account_id").distinct().count()
    sample = ids[::max(1, len(ids) // 5)]
    rec = job.recommend(sample).collect()
    for q in sample:
        a = [(r["account_id"], r["row_no"]) for r in sorted((r for r in every if r["query_id"] == q), key=lambda r: r["rank"])]
        b = [(r["account_id"], r["row_no"]) for r in sorted((r for r in rec if r["query_id"] == q), key=lambda r: r["rank"])]
        assert a == b


def test_rerun_trains_nothing_and_returns_identical_rows(spark, job):
    first = sorted(tuple(r) for r in job.recommend([job.profile_rows().first()["account_id"]]).collect())
    again = LookalikeJob.from_parquet(spark, data_dir("odd"), store_root=job.store_root,
                                      train_settings=job.train_settings)
    marker = job.store.marker(f"model-{job._opt}")
    second = sorted(tuple(r) for r in again.recommend([job.profile_rows().first()["account_id"]]).collect())
    assert first == second
    assert again.store.marker(f"model-{again._opt}") == marker
