"""Look-alike search against brute force, plus its invariants."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.operators import similarity as SIM


def brute_force(ids, rows, vecs, query_ids, k):
    out = {}
    for q in query_ids:
        qi = [i for i in range(len(ids)) if ids[i] == q and rows[i] == 1]
        if not qi:
            continue
        qv = vecs[qi[0]]
        cands = []
        for i in range(len(ids)):
            if ids[i] == q:
                continue
            qn, vn = np.sqrt(sum(x * x for x in qv)), np.sqrt(sum(x * x for x in vecs[i]))
            s = 0.0 if qn == 0 or vn == 0 else max(-1.0, min(1.0, float(np.dot(qv, vecs[i])) / (qn * vn)))
            cands.append((-s, ids[i], rows[i]))
        out[q] = [(a, r) for _, a, r in sorted(cands)[:k]]
    return out


def frame(spark, ids, rows, vecs):
    return spark.createDataFrame(
        [(int(a), int(r), [float(x) for x in v]) for a, r, v in zip(ids, rows, vecs)],
        "account_id bigint, row_no int, v array<double>",
    )


def make_rows(seed, n=60, d=5, dup=True):
    rng = np.random.default_rng(seed)
    ids, rows, vecs = [], [], []
    for a in range(1, n + 1):
        for r in range(1, (2 if a % 7 == 0 else 1) + 1):
            ids.append(a)
            rows.append(r)
            vecs.append(rng.integers(-2, 3, size=d).astype(float))
    if dup:
        vecs[3] = vecs[5].copy()
        vecs[10] = np.zeros(d)
    return ids, rows, vecs


@pytest.mark.parametrize("seed", [1, 2])
def test_queries_and_all_match_brute_force(spark, seed):
    ids, rows, vecs = make_rows(seed)
    df = frame(spark, ids, rows, vecs)
    expect = brute_force(ids, rows, vecs, sorted(set(ids)), 5)
    many = SIM.top_k_for_queries(df, "v", [1, 2, 7, 999], 5).collect()
    all_rows = SIM.top_k_all(df, "v", 5, stripe_rows=16, sent_rows=0).collect()
    for got in (many, all_rows):
        by_q = {}
        for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
            by_q.setdefault(r["query_id"], []).append((r["account_id"], r["row_no"]))
        for q, lst in by_q.items():
            assert lst == expect[q], q
    assert {r["query_id"] for r in all_rows} == set(ids)
    scores = {(r["query_id"], r["account_id"], r["row_no"]): r["similarity_score"] for r in all_rows}
    for r in many:
        assert scores[(r["query_id"], r["account_id"], r["row_no"])] == r["similarity_score"]


def test_scores_match_expression_path(spark):
    ids, rows, vecs = make_rows(3)
    df = frame(spark, ids, rows, vecs)
    q = [float(x) for x in vecs[0]]
    expr = {(r["account_id"], r["row_no"]): r["score"] for r in SIM.cosine_scores(df, "v", ids[0], q).collect()}
    for r in SIM.top_k_for_queries(df, "v", [ids[0]], 5).collect():
        assert expr[(r["account_id"], r["row_no"])] == r["similarity_score"]


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=2, max_value=40), st.integers(min_value=0, max_value=10_000))
def test_block_kernel_invariants(n, seed):
    rng = np.random.default_rng(seed)
    acc = np.arange(1, n + 1, dtype=np.int64)
    row = np.ones(n, dtype=np.int32)
    vecs = rng.normal(size=(n, 4))
    q, a, r, s = SIM.block_top_k(acc[:3], vecs[:3], acc, row, vecs, 5)
    for qid in np.unique(q):
        sel = q == qid
        assert sel.sum() <= 5
        assert not np.any(a[sel] == qid)
        assert np.all(np.diff(s[sel]) <= 0)
        assert np.all((s[sel] >= -1) & (s[sel] <= 1))


def test_unknown_query_gives_typed_empty(spark):
    ids, rows, vecs = make_rows(4, n=10)
    out = SIM.top_k_for_queries(frame(spark, ids, rows, vecs), "v", [12345], 5)
    assert out.count() == 0
    assert out.columns == ["query_id", "rank", "account_id", "row_no", "similarity_score"]


def test_approximate_search_recall_and_exact_scores(spark):
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(12, 6))
    ids, rows, vecs = [], [], []
    for a in range(1, 401):
        ids.append(a)
        rows.append(1)
        vecs.append(centers[a % 12] + 0.05 * rng.normal(size=6) if a % 9 else np.ones(6))
    df = frame(spark, ids, rows, vecs)
    exact = SIM.top_k_all(df, "v", 5, stripe_rows=64, sent_rows=0).toPandas()
    approx = SIM.top_k_all_approx(df, "v", 5, tables=4, block_rows=32).toPandas()
    fifth = exact.groupby("query_id").similarity_score.min()
    truth = set(zip(exact.query_id, exact.account_id, exact.row_no))
    hits = sum(1 for r in approx.itertuples()
               if (r.query_id, r.account_id, r.row_no) in truth or r.similarity_score >= fifth[r.query_id] - 1e-9)
    assert hits / len(exact) >= 0.9
    assert (approx.groupby("query_id").size() == 5).all()
    assert not (approx.query_id == approx.account_id).any()
    vec = {a: v for a, v in zip(ids, vecs)}
    for r in approx.itertuples():
        qv, cv = vec[r.query_id], vec[r.account_id]
        true = float(np.dot(qv, cv) / (np.linalg.norm(qv) * np.linalg.norm(cv)))
        assert abs(r.similarity_score - true) < 1e-6


def test_the_size_of_stripes_and_blocks_does_not_matter(spark):
    ids, rows, vecs = make_rows(6, n=40)
    df = frame(spark, ids, rows, vecs)
    whole = sorted(tuple(r) for r in SIM.top_k_all(df, "v", 5).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        for stripe_rows in (1000, 7):
            assert sorted(tuple(r) for r in SIM.top_k_all(df, "v", 5, stripe_rows=stripe_rows, sent_rows=0).collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    listed = [1, 2, 3, 31337, 1]
    assert sorted(tuple(r) for r in SIM.top_k_for_queries(df, "v", listed, 5).collect()) == [r for r in whole if r[0] in listed]


def test_an_empty_query_list_finds_nothing(spark):
    ids, rows, vecs = make_rows(4, n=10)
    assert SIM.top_k_for_queries(frame(spark, ids, rows, vecs), "v", [], 5).count() == 0


def test_copies_grow_with_the_root_of_the_rows():
    for rows in (10**5, 10**6, 12 * 10**6, 10**8):
        across, down = SIM.grid_of_stripes(rows, rows, 8)
        assert across * down >= rows / SIM.STRIPE_ROWS and rows / across <= SIM.HELD_ROWS
    across, down = SIM.grid_of_stripes(12 * 10**6, 12 * 10**6, 8)
    assert across + down < 60 and SIM.grid_of_stripes(6 * 10**6, 6 * 10**6, 8)[0] > across / 1.6
    assert SIM.grid_of_stripes(2000, 10**6, 8) == (1, 8)


def test_few_queries_leave_the_candidates_in_place(spark):
    rows = [(i, 1, [float(i % 7), 1.0, float(i % 11)]) for i in range(200)]
    df = spark.createDataFrame(rows, "account_id long, row_no int, v array<double>")
    found = SIM.top_k_for_queries(df, "v", [5, 17, 999])
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in line]
    assert exchanges and all("query_id" in line for line in exchanges)
    grid = SIM.top_k_all(df, "v", query_accounts=spark.createDataFrame([(5,), (17,)], "account_id long"), sent_rows=0)
    assert sorted(found.collect()) == sorted(grid.collect()) and found.count() == 10


def test_equal_vectors_are_compared_once(spark):
    # Every account but the first has one row; the first has ten with the same vector as many others.
    rows = [(1, r, [1.0, 0.0]) for r in range(1, 11)]
    rows += [(a, 1, [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [1.0, 1.0]][a % 4]) for a in range(2, 400)]
    df = spark.createDataFrame(rows, "account_id long, row_no int, v array<double>")
    members = {tuple(r["v"]): [tuple(m) for m in r["members"]] for r in SIM._distinct_vectors(df, 3).collect()}
    assert len(members) == 4
    assert members[(1.0, 0.0)] == [(1, 1), (1, 2), (1, 3), (4, 1), (8, 1), (12, 1)]
    expect = brute_force([r[0] for r in rows], [r[1] for r in rows], [np.array(r[2]) for r in rows], range(1, 400), 3)
    found = {}
    for r in SIM.top_k_all(df, "v", 3, sent_rows=0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["account_id"], r["row_no"]))
    assert found == expect


def test_groups_that_are_too_far_apart_are_not_compared(monkeypatch):
    monkeypatch.setattr(SIM, "NEIGHBOURS", 128)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 8)), 200, axis=0) + 0.01 * rng.normal(size=(8000, 8))
    ids, ones = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int32)
    candidates = SIM._Candidates(vectors, np.ones(len(vectors), dtype=np.int64), ids, ones, 5)
    compared = []

    class Counted(np.ndarray):
        @property
        def T(self):
            compared.append(len(self))
            return np.asarray(self).T

    candidates.units = [part.view(Counted) for part in candidates.units]
    search = SIM._NearestMatches(ids, vectors, 5)
    search.add(candidates)
    assert len(compared) < len(search.groups) * len(candidates.groups) / 4
    some = rng.choice(len(vectors), 50, replace=False)
    query, account, row, score = SIM._best(search.found, 5)
    for q, a, _, s in zip(*SIM.block_top_k(ids[some], vectors[some], ids, ones, vectors, 5)):
        assert s in score[(query == q) & (account == a)]


def test_long_thin_groups_are_told_apart(monkeypatch):
    monkeypatch.setattr(SIM, "NEIGHBOURS", 128)
    rng = np.random.default_rng(7)
    # Most of the spread lies in six of sixteen directions, so groups are wide but flat.
    vectors = rng.normal(size=(16000, 16)) * np.r_[3.0, 3.0, 2.0, 2.0, 1.0, 1.0, np.full(10, 0.01)] @ np.linalg.qr(rng.normal(size=(16, 16)))[0]
    ids, ones = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int32)
    candidates = SIM._Candidates(vectors, np.ones(len(vectors), dtype=np.int64), ids, ones, 5)
    scored = []

    class Counted(np.ndarray):
        def __rmatmul__(self, queries):
            scored.append(len(queries) * self.shape[1])
            return queries @ np.asarray(self)

    candidates.units = [part.view(Counted) for part in candidates.units]
    search = SIM._NearestMatches(ids, vectors, 5)
    search.add(candidates)
    assert sum(scored) < len(vectors) ** 2 / 8
    some = rng.choice(len(vectors), 50, replace=False)
    query, account, row, score = SIM._best(search.found, 5)
    expect = SIM.block_top_k(ids[some], vectors[some], ids, ones, vectors, 5)
    assert {(q, a, s) for q, a, _, s in zip(*expect)} == {(q, a, s) for q, a, s in zip(query, account, score) if q in set(some)}


def test_listed_queries_are_compared_with_the_given_candidates_only(spark):
    ids, rows, vecs = make_rows(8)
    df = frame(spark, ids, rows, vecs)
    asked, offered = [a for a in set(ids) if a % 3], df.where("account_id % 3 = 0 and row_no = 1")
    listed = spark.createDataFrame([(a,) for a in asked], "account_id long")
    found = SIM.top_k_all(df, "v", 1, query_accounts=listed, candidates=offered, sent_rows=0).collect()
    offers = [i for i, a in enumerate(ids) if a % 3 == 0 and rows[i] == 1]
    for r in found:
        mine = vecs[ids.index(r["query_id"])]
        scores = SIM.block_top_k(np.array([r["query_id"]]), np.array([mine]), np.array([ids[i] for i in offers]),
                                 np.ones(len(offers), dtype=np.int32), np.array([vecs[i] for i in offers]), 1)
        assert (r["account_id"], r["similarity_score"]) == (scores[1][0], scores[3][0])
    assert sorted(r["query_id"] for r in found) == sorted(asked)
