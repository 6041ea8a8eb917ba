"""Exact cosine similarity and top-k look-alike search.

Scores are computed in float64 with the dot product and the norms summed
left to right over the vector, both in the Spark expressions and in the
NumPy kernel, so a pair gets the same score bit for bit whichever path
computes it. Ranking is score descending, then candidate ``account_id``,
then ``row_no``; a query never matches rows of its own account.

Two shapes:

* one query against every row as a projection with the query vector as a
  literal (:func:`cosine_scores`);
* any number of queries, from one account to all (:func:`top_k_all`). Each task
  holds queries, streams candidates past them in small blocks and keeps only the
  running top-k; a per-query window merges the tasks. A few queries are sent to
  the candidates where they are; many make a grid of query and candidate
  stripes. There, candidates with equal vectors are compared once, and both sides
  are cut into groups of neighbours: groups too far apart to hold a top-k match
  are skipped. Work stays quadratic at worst, but no pair is emitted as a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerlens.operators.features import squared_norm

DEFAULT_K = 5

# Query rows for which the exact search adds a task, and the most that one task holds.
STRIPE_ROWS = 24_576
HELD_ROWS = 1 << 19

# Up to so many query rows are sent to all candidates (a few hundred KB), which saves shuffling those.
SENT_ROWS = 1024

# Rows of each side that are scored together.
BLOCK_ROWS = 2048

# Neighbouring vectors that the search of many queries groups, groups of queries that look for
# near candidates together, and candidates that are arranged at once.
NEIGHBOURS = 512
GROUPS_TOGETHER = 16
ARRANGED_ROWS = 1 << 18

# Axes along which groups are bounded; the others add little to a distance.
BOX_AXES = 12

# Rounding that a distance derived from a cosine in float64 stays well within.
_DISTANCE_ERROR = 1e-6

# Query rows scored together, so the running dot products stay in cache.
_ROW_CHUNK = 16

MATCH_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("similarity_score", T.DoubleType()),
])


RANKED_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("similarity_score", T.DoubleType()),
])


# ---------------------------------------------------------------------------
# Spark-expression scoring.
# ---------------------------------------------------------------------------


def dot_literal(vec: Column, query: list[float]) -> Column:
    q = F.array(*[F.lit(float(x)) for x in query])
    products = F.zip_with(vec, q, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _seq_norm(values: np.ndarray) -> np.ndarray:
    """Euclidean norms of the rows of ``values``, summed left to right."""
    acc = np.zeros(values.shape[0], dtype=np.float64)
    for j in range(values.shape[1]):
        acc = acc + values[:, j] * values[:, j]
    return np.sqrt(acc)


def cosine_scores(vectors: DataFrame, vector_col: str, query_id: int, query: list[float]) -> DataFrame:
    """Cosine of ``query`` against every row of ``vectors`` (0 when either vector is all zeros)."""
    qn = float(_seq_norm(np.asarray([query], dtype=np.float64))[0])
    vn = F.sqrt(squared_norm(F.col(vector_col)))
    raw = dot_literal(F.col(vector_col), query) / (F.lit(qn) * vn)
    score = F.when((F.lit(qn) == 0.0) | (vn == 0.0), F.lit(0.0)).otherwise(
        F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))
    )
    return vectors.select(
        F.lit(query_id).cast("long").alias("query_id"), "account_id", "row_no", score.alias("score")
    )


# ---------------------------------------------------------------------------
# NumPy kernel.
# ---------------------------------------------------------------------------


def block_top_k(
    q_ids: np.ndarray, q_vecs: np.ndarray, c_acc: np.ndarray, c_row: np.ndarray, c_vecs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Top-k candidates per query within one block.

    Returns flat arrays (query_id, account_id, row_no, score). Candidates of
    the query's own account are excluded; ties go to the smaller
    (account_id, row_no).
    """
    if len(q_ids) == 0 or len(c_acc) == 0:
        empty = np.array([], dtype=np.int64)
        return empty, empty, np.array([], dtype=np.int32), np.array([], dtype=np.float64)
    order = np.lexsort((c_row, c_acc))
    c_acc, c_row, c_vecs = c_acc[order], c_row[order], c_vecs[order]
    q = q_vecs.astype(np.float64, copy=False)
    c = c_vecs.astype(np.float64, copy=False)
    dot = np.zeros((q.shape[0], c.shape[0]), dtype=np.float64)
    qt, ct = np.ascontiguousarray(q.T), np.ascontiguousarray(c.T)
    for lo in range(0, q.shape[0], _ROW_CHUNK):
        part = dot[lo : lo + _ROW_CHUNK]
        term = np.empty_like(part)
        for j in range(q.shape[1]):
            np.multiply(qt[j][lo : lo + _ROW_CHUNK, None], ct[j][None, :], out=term)
            part += term
    qn, cn = _seq_norm(q), _seq_norm(c)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = dot / (qn[:, None] * cn[None, :])
    score = np.clip(score, -1.0, 1.0)
    score[(qn == 0.0)[:, None] | (cn == 0.0)[None, :]] = 0.0
    score[q_ids[:, None] == c_acc[None, :]] = -np.inf
    kk = min(k, c.shape[0])
    # The k-th largest score per query, then everything above it plus the
    # lowest-index ties at it: exactly kk picks per query in O(candidates).
    thr = np.partition(score, score.shape[1] - kk, axis=1)[:, score.shape[1] - kk][:, None]
    above = score > thr
    need = kk - above.sum(axis=1, keepdims=True)
    at = score == thr
    pick = above | (at & (np.cumsum(at, axis=1) <= need))
    qpos, cpos = np.nonzero(pick)
    top = score[qpos, cpos]
    order = np.lexsort((cpos, -top, qpos))
    qpos, cpos, top = qpos[order], cpos[order], top[order]
    keep = np.isfinite(top)
    return q_ids[qpos][keep], c_acc[cpos][keep], c_row[cpos][keep], top[keep]


def _vectors(arr: pa.Array) -> np.ndarray:
    """A list<float|double> Arrow column as a 2-D float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1)


def _match_batch(q, a, r, s) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(q, pa.int64()), pa.array(a, pa.int64()), pa.array(r, pa.int32()), pa.array(s, pa.float64())],
        names=["query_id", "account_id", "row_no", "similarity_score"],
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(
        F.col("similarity_score").desc(), F.col("account_id").asc(), F.col("row_no").asc()
    )
    return (
        matches.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "account_id", "row_no", "similarity_score")
    )


# ---------------------------------------------------------------------------
# Exact search for any number of queries.
# ---------------------------------------------------------------------------


def query_vectors(vectors: DataFrame, vector_col: str, query_ids: list[int]) -> list[tuple[int, list[float]]]:
    """The row_no 1 vectors of the given accounts (accounts without rows are skipped)."""
    rows = (
        vectors.where(F.col("account_id").isin([int(i) for i in query_ids]) & (F.col("row_no") == 1))
        .select("account_id", vector_col)
        .collect()
    )
    return sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)


def top_k_for_queries(
    vectors: DataFrame, vector_col: str, query_ids: list[int], k: int = DEFAULT_K
) -> DataFrame:
    """Top-k look-alikes of each listed account among all rows of other accounts (accounts without rows are skipped)."""
    listed = vectors.sparkSession.createDataFrame([(int(i),) for i in query_ids], "account_id bigint")
    return top_k_all(vectors, vector_col, k, query_accounts=listed)


def _best(matches: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query's matches, in the order of the final ranking."""
    query, account, row, score = (np.concatenate(part) for part in zip(*matches))
    order = np.lexsort((row, account, -score, query))
    query = query[order]
    starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, dtype=int)
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
    keep = order[rank < k]
    return tuple(np.concatenate(part)[keep] for part in zip(*matches))


class _BestMatches:
    """The best matches of a fixed set of queries among the candidates seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found, self.pending = [], 0

    def add(self, account: np.ndarray, row: np.ndarray, vectors: np.ndarray) -> None:
        for lo in range(0, len(self.ids), BLOCK_ROWS):
            mine = slice(lo, lo + BLOCK_ROWS)
            self.found.append(block_top_k(self.ids[mine], self.vectors[mine], account, row, vectors, self.k))
            self.pending += len(self.found[-1][0])
        if self.pending > 2 * self.k * len(self.ids):
            self.found = [_best(self.found, self.k)]
            self.pending = len(self.found[0][0])

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self.found:
            yield _match_batch(*_best(self.found, self.k))


def _axes(vectors: np.ndarray) -> np.ndarray:
    """Perpendicular axes, as columns, from that along which the rows of ``vectors`` spread least to that of most."""
    centred = vectors - vectors.mean(axis=0) if len(vectors) else vectors
    return np.linalg.eigh(centred.T @ centred)[1]


def _neighbourhoods(vectors: np.ndarray) -> list[np.ndarray]:
    """The rows of ``vectors`` in groups of at most ``NEIGHBOURS`` that lie close together.

    Each group is halved across the column in which its rows (about a thousand of them) differ most.
    """
    done, left = [], [np.arange(len(vectors))] if len(vectors) else []
    while left:
        rows = left.pop()
        if len(rows) <= NEIGHBOURS:
            done.append(rows)
            continue
        column = vectors[rows[:: 1 + len(rows) // 1024]].std(axis=0).argmax()
        order = np.argpartition(vectors[rows, column], len(rows) // 2)
        left += [rows[order[len(rows) // 2 :]], rows[order[: len(rows) // 2]]]
    return done


def _gaps(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """The least distance between points in boxes with these corners."""
    apart = np.maximum(np.maximum(other_low - high, low - other_high), 0.0)
    return np.sqrt(np.einsum("ij,ij->i", apart, apart)) - _DISTANCE_ERROR


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``vectors`` at unit length, and which of them have a direction at all."""
    norms = _seq_norm(vectors)
    return vectors / np.where(norms == 0.0, 1.0, norms)[:, None], norms > 0.0


def _high_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """High scores of different columns for each row: the best of every few columns, which is cheaper than the ``k`` best of all."""
    parts = 8 * (k + 1)
    if scores.shape[1] < 2 * parts:
        return scores
    return scores[:, : scores.shape[1] // parts * parts].reshape(len(scores), -1, parts).max(axis=1)


def _pair_scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``q`` with the same row of ``c``, summed as in :func:`block_top_k`."""
    dot = np.zeros(len(q))
    for j in range(q.shape[1]):
        dot += q[:, j] * c[:, j]
    return np.clip(dot / (_seq_norm(q) * _seq_norm(c)), -1.0, 1.0)


class _Candidates:
    """Distinct vectors, each with its member rows, arranged by neighbourhood."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, account: np.ndarray, row: np.ndarray, k: int):
        self.vectors, self.sizes, self.account, self.row = vectors, sizes, account, row
        self.starts = np.cumsum(sizes) - sizes
        unit, directed = _unit(vectors)
        self.without_direction = np.flatnonzero(~directed)
        directed = np.flatnonzero(directed)
        self.axes = _axes(unit[directed])[:, -BOX_AXES:]
        turned = unit @ self.axes
        self.groups = [directed[rows] for rows in _neighbourhoods(turned[directed])]
        self.units = [unit[rows].astype(np.float32) for rows in self.groups]
        # A box along these axes holds each group.
        self.low, self.high = (np.array([corner(turned[rows], axis=0) for rows in self.groups]).reshape(-1, self.axes.shape[1])
                               for corner in (np.min, np.max))
        # First rows tell accounts apart, since each account has only one.
        accounts = np.add.reduceat(row == 1, self.starts, dtype=np.int64)
        self.counted = [accounts[rows] > 0 for rows in self.groups]
        self.enough = [accounts[rows] > k for rows in self.groups]

    def members(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of every member row of the vectors ``found``, and which of these it belongs to."""
        sizes = self.sizes[found]
        of = np.repeat(np.arange(len(found)), sizes)
        return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.starts[found][of], of

    def leading(self, k: int) -> np.ndarray:
        """The places of the first rows by account: enough that ``k`` remain without any one account."""
        order = np.lexsort((self.row, self.account))
        account = self.account[order]
        nth = np.arange(len(order)) - np.searchsorted(account, account)
        return order[nth < k][: 2 * k]


class _NearestMatches:
    """The best matches of many queries among the candidates seen so far, found by neighbourhood."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.unit, directed = _unit(vectors)
        self.without_direction = np.flatnonzero(~directed)
        directed = np.flatnonzero(directed)
        own = self.unit[directed]
        self.groups = [directed[rows] for rows in _neighbourhoods(own @ _axes(own))]
        # The best scores of k + 1 accounts, ascending: without the query's own account, k reach the first of them.
        self.best = np.full((len(ids), k + 1), -np.inf)
        # Neighbours are sought in float32; two scores together are at most this far off.
        self.error = 2 * (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self.found, self.pending = [], 0

    def add(self, candidates: _Candidates) -> None:
        for first in range(0, len(self.groups), GROUPS_TOGETHER):
            rows = np.concatenate(self.groups[first : first + GROUPS_TOGETHER])
            query, vector = self._near(rows, candidates)
            score = np.zeros(0)
            if len(query):
                score = _pair_scores(self.vectors[query], candidates.vectors[vector])
            for other in candidates.without_direction:
                open_rows = rows[self.best[rows, 0] <= self.error]
                query, vector = np.r_[query, open_rows], np.r_[vector, np.full(len(open_rows), other)]
                score = np.r_[score, np.zeros(len(open_rows))]
            place, of = candidates.members(vector)
            self._keep(query[of], place, score[of], candidates)
        if len(self.without_direction):
            # Such queries score 0 with every row, so the order of the accounts decides.
            place = candidates.leading(self.k)
            query = np.repeat(self.without_direction, len(place))
            self._keep(query, np.tile(place, len(self.without_direction)), np.zeros(len(query)), candidates)
        if self.pending > 2 * self.k * len(self.ids):
            self.found = [_best(self.found, self.k)]
            self.pending = len(self.found[0][0])

    def _near(self, rows: np.ndarray, candidates: _Candidates) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query in ``rows`` and a vector that hold all of the top-k matches."""
        queries, best = self.unit[rows], self.best[rows]
        coarse, turned = queries.astype(np.float32), queries @ candidates.axes
        # Unit vectors with cosine s are sqrt(2 - 2 s) apart.
        least = (best[:, 0] - self.error).astype(np.float32)
        reach = np.sqrt(np.maximum(2.0 - 2.0 * least, 0.0))
        query, vector, scores = [], [], []

        def compare(group: int, open_rows: np.ndarray) -> None:
            score = coarse[open_rows] @ candidates.units[group].T
            hit = score.max(axis=1) >= least[open_rows]
            open_rows, score = open_rows[hit], score[hit]
            if not len(open_rows):
                return
            counted = score if candidates.counted[group].all() else score[:, candidates.counted[group]]
            top = np.sort(np.concatenate([best[open_rows], _high_scores(counted, self.k)], axis=1), axis=1)[:, -self.k - 1 :]
            if candidates.enough[group].any():
                top = np.maximum(top, score[:, candidates.enough[group]].max(axis=1, keepdims=True))
            best[open_rows] = top
            least[open_rows] = top[:, 0] - self.error
            reach[open_rows] = np.sqrt(np.maximum(2.0 - 2.0 * least[open_rows], 0.0))
            at, column = np.nonzero(score >= least[open_rows, None])
            query.append(open_rows[at])
            vector.append(candidates.groups[group][column])
            scores.append(score[at, column])

        if candidates.groups:
            # The group around a query comes first, since its matches rule out most others.
            middles = (candidates.low + candidates.high) / 2
            home = ((middles**2).sum(axis=1) / 2 - turned @ middles.T).argmin(axis=1)
            for group in np.unique(home):
                compare(group, np.flatnonzero(home == group))
            nearest = _gaps(turned.min(axis=0), turned.max(axis=0), candidates.low, candidates.high)
            for group in np.argsort(nearest):
                open_rows = np.flatnonzero((reach >= nearest[group]) & (home != group))
                own = turned[open_rows]
                open_rows = open_rows[_gaps(own, own, candidates.low[group], candidates.high[group]) <= reach[open_rows]]
                if len(open_rows):
                    compare(group, open_rows)
        self.best[rows] = best
        if not query:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        query, vector = np.concatenate(query), np.concatenate(vector)
        still = np.concatenate(scores) >= least[query]
        return rows[query[still]], vector[still]

    def _keep(self, query: np.ndarray, place: np.ndarray, score: np.ndarray, candidates: _Candidates) -> None:
        ids, account = self.ids[query], candidates.account[place]
        other = ids != account
        matches = ids[other], account[other], candidates.row[place][other], score[other]
        self.found.append(_best([matches], self.k))
        self.pending += len(self.found[-1][0])

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self.found:
            yield _match_batch(*_best(self.found, self.k))


def grid_of_stripes(queries: int, candidates: int, parallelism: int, stripe_rows: int = STRIPE_ROWS) -> tuple[int, int]:
    """Into how many stripes to deal the queries and the candidates.

    Every pair of stripes is a task, and each row is copied once for each
    stripe of the other side. For a given number of tasks the copies are fewest
    when the stripes of both sides are equally large. No task holds more than
    ``HELD_ROWS`` queries.
    """
    tasks = max(parallelism, math.ceil(queries / stripe_rows))
    across = max(1, round(math.sqrt(tasks * queries / max(candidates, 1))), math.ceil(queries / HELD_ROWS))
    return across, max(1, math.ceil(tasks / across))


def top_k_all(vectors: DataFrame, vector_col: str, k: int = DEFAULT_K,
              query_accounts: DataFrame | None = None, candidates: DataFrame | None = None,
              stripe_rows: int = STRIPE_ROWS, sent_rows: int = SENT_ROWS) -> DataFrame:
    """Top-k look-alikes for every account (its row_no 1 vector) among all rows of other accounts.

    ``query_accounts`` (a DataFrame of ``account_id``) restricts the queries,
    ``candidates`` (rows of ``vectors``) what they are compared with. Up to
    ``sent_rows`` queries are sent to the candidates, which then stay where they are.
    """
    candidates = vectors if candidates is None else candidates
    queries = vectors.where(F.col("row_no") == 1).select("account_id", "row_no", F.col(vector_col).alias("v"))
    if query_accounts is not None:
        queries = queries.join(query_accounts.select("account_id"), "account_id", "left_semi")
    compared = candidates.select("account_id", "row_no", F.col(vector_col).alias("v"))
    n = queries.count()
    if n <= sent_rows:
        return _merge_top_k(_search_in_place(queries, compared, k), k)
    different = compared.select(F.approx_count_distinct("v")).first()[0]
    grid = grid_of_stripes(n, different, vectors.sparkSession.sparkContext.defaultParallelism, stripe_rows)
    return _merge_top_k(_search_on_grid(queries, _distinct_vectors(compared, k), *grid, k), k)


def _distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """``(v, members)``: each vector once, with its first rows by account, enough that ``k`` remain without any one account."""
    of_account = Window.partitionBy("v", "account_id").orderBy("row_no")
    of_vector = Window.partitionBy("v").orderBy("account_id", "row_no")
    few = rows.withColumn("nth", F.row_number().over(of_account)).where(F.col("nth") <= k)
    few = few.withColumn("nth", F.row_number().over(of_vector)).where(F.col("nth") <= 2 * k)
    return few.groupBy("v").agg(F.collect_list(F.struct("account_id", "row_no")).alias("members"))


def _search_in_place(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Matches of few queries: each task compares its candidates with all of them."""
    rows = sorted((int(r["account_id"]), [float(x) for x in r["v"]]) for r in queries.collect())
    ids, vecs = np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=np.float64)
    shared = candidates.sparkSession.sparkContext.broadcast((ids, vecs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _BestMatches(*shared.value, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                best.add(block.column(0).to_numpy(), block.column(1).to_numpy().astype(np.int32), _vectors(block.column(2)))
        yield from best.batches()

    return candidates.mapInArrow(score, MATCH_SCHEMA)


def _search_on_grid(queries: DataFrame, candidates: DataFrame, across: int, down: int, k: int) -> DataFrame:
    """Matches of many queries among distinct vectors: each pair of stripes is one task."""

    def dealt(rows: DataFrame, is_candidate: bool) -> DataFrame:
        """Each row once for every cell of the grid that needs it."""
        own = F.pmod(F.xxhash64("members"), F.lit(down if is_candidate else across))
        others = F.explode(F.sequence(F.lit(0), F.lit((across if is_candidate else down) - 1)))
        placed = rows.select("members", "v", own.alias("own"), others.alias("other"))
        cell = F.col("other") * down + F.col("own") if is_candidate else F.col("own") * down + F.col("other")
        return placed.select(cell.cast("int").alias("cell"), F.lit(is_candidate).alias("is_candidate"), "members", "v")

    def arranged(held: list[pa.RecordBatch]) -> _Candidates:
        rows = pa.Table.from_batches(held).combine_chunks()
        members = rows.column("members").combine_chunks()
        account, row = members.flatten().flatten()
        sizes = members.value_lengths().to_numpy().astype(np.int64)
        return _Candidates(_vectors(rows.column("v")), sizes, account.to_numpy(), row.to_numpy().astype(np.int32), k)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, best, waiting, n = [], [], None, [], 0
        for batch in batches:
            # Queries sort before candidates, so all of them are held when the first candidate comes.
            border = batch.num_rows - batch.column(1).true_count
            if border:
                asked = batch.slice(0, border)
                ids.append(asked.column(2).flatten().flatten()[0].to_numpy())
                held.append(_vectors(asked.column(3)))
            if ids and border < batch.num_rows:
                waiting.append(batch.slice(border))
                n += batch.num_rows - border
                if n >= ARRANGED_ROWS:
                    best = best or _NearestMatches(np.concatenate(ids), np.vstack(held), k)
                    best.add(arranged(waiting))
                    waiting, n = [], 0
        if waiting:
            best = best or _NearestMatches(np.concatenate(ids), np.vstack(held), k)
            best.add(arranged(waiting))
        if best:
            yield from best.batches()

    asked = queries.select(F.array(F.struct("account_id", "row_no")).alias("members"), "v")
    grid = dealt(asked, False).union(dealt(candidates, True)).repartitionById(across * down, "cell")
    return grid.sortWithinPartitions("is_candidate").mapInArrow(score, MATCH_SCHEMA)


# ---------------------------------------------------------------------------
# Approximate search for every account.
# ---------------------------------------------------------------------------

SIMHASH_BITS = 62


def _simhash_planes(width: int, tables: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, 0x51A5])
    return rng.normal(size=(tables, width, SIMHASH_BITS))


def top_k_all_approx(vectors: DataFrame, vector_col: str, k: int = DEFAULT_K, tables: int = 8,
                     block_rows: int = 1024, seed: int = 42) -> DataFrame:
    """Approximate top-k look-alikes for every account, in time linear in the row count.

    Sorted SimHash neighbourhoods (Charikar, STOC 2002): for each of
    ``tables`` independent sets of random hyperplanes a row gets a 62-bit
    sign key, so rows at a small angle tend to share long key prefixes. Rows
    are range-partitioned on (table, key, row hash) and every partition is
    cut into consecutive blocks of ``block_rows`` rows, once aligned and once
    shifted by half a block; each block is scored exactly with the same
    kernel as the exact search. A query's candidates are the union over
    tables and offsets, so each score is the exact cosine and only recall is
    approximate. The row-hash tiebreak spreads rows with identical vectors
    over many blocks, so a heavily repeated profile cannot form a hot block.
    """
    width = len(vectors.select(vector_col).first()[0])
    planes = _simhash_planes(width, tables, seed)
    n = vectors.count()
    partitions = max(1, math.ceil(n * tables / (8 * block_rows)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (1 << np.arange(SIMHASH_BITS, dtype=np.int64)).astype(np.int64)
        for b in batches:
            if b.num_rows == 0:
                continue
            v = _vectors(b.column(2))
            acc = b.column(0)
            row = b.column(1)
            for t in range(tables):
                bits = (v @ planes[t]) > 0
                key = (bits.astype(np.int64) * weights).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(b.num_rows, t, dtype=np.int32)), pa.array(key, pa.int64()), acc, row, b.column(2)],
                    names=["tbl", "key", "account_id", "row_no", "v"],
                )

    vec_type = vectors.schema[vector_col].dataType.simpleString()
    keyed = vectors.select("account_id", "row_no", vector_col).mapInArrow(
        keys, f"tbl int, key long, account_id long, row_no int, v {vec_type}"
    ).withColumn("tie", F.xxhash64(F.lit(seed), "account_id", "row_no"))
    ranged = keyed.repartitionByRange(partitions, "tbl", "key", "tie")

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        tbl = table.column("tbl").to_numpy()
        key = table.column("key").to_numpy()
        tie = table.column("tie").to_numpy()
        acc = table.column("account_id").to_numpy()
        row = table.column("row_no").to_numpy().astype(np.int32)
        vec = _vectors(table.column("v"))
        order = np.lexsort((tie, key, tbl))
        for t in np.unique(tbl):
            idx = order[tbl[order] == t]
            for offset in (0, block_rows // 2):
                starts = list(range(offset, len(idx), block_rows)) if offset < len(idx) else []
                cuts = [0] + starts if offset else starts
                cuts = sorted(set(c for c in cuts if c < len(idx)))
                bounds = cuts + [len(idx)]
                blocks = [(bounds[i], bounds[i + 1]) for i in range(len(cuts))]
                if len(blocks) > 1 and blocks[-1][1] - blocks[-1][0] < block_rows // 2:
                    blocks[-2] = (blocks[-2][0], blocks[-1][1])
                    blocks.pop()
                for lo, hi in blocks:
                    sel = idx[lo:hi]
                    qsel = sel[row[sel] == 1]
                    if len(qsel) == 0:
                        continue
                    yield _match_batch(*block_top_k(acc[qsel], vec[qsel], acc[sel], row[sel], vec[sel], k))

    matches = ranged.mapInArrow(score_blocks, MATCH_SCHEMA).dropDuplicates(["query_id", "account_id", "row_no"])
    return _merge_top_k(matches, k)


def recall_report(exact: DataFrame, approx: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per query: how many of the exact top-k rows the approximate search found.

    A returned row counts as a hit when it is one of the exact rows or its
    score is within ``tolerance`` of (or above) the exact k-th score, since
    rows tied with the k-th are equally correct answers.
    """
    per_query = exact.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.min("similarity_score").alias("kth_score")
    )
    keys = ["query_id", "account_id", "row_no"]
    marked = approx.select(*keys, "similarity_score").join(
        exact.select(*keys, F.lit(True).alias("in_exact")), keys, "left"
    ).join(per_query, "query_id", "left")
    hit = F.coalesce(F.col("in_exact"), F.lit(False)) | (F.col("similarity_score") >= F.col("kth_score") - tolerance)
    found = marked.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("approx_rows"), F.count_if(hit).alias("hits")
    )
    return per_query.join(found, "query_id", "left").select(
        "query_id",
        F.col("exact_rows").cast("long"),
        F.coalesce(F.col("approx_rows"), F.lit(0)).cast("long").alias("approx_rows"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("exact_rows")).alias("recall"),
    )
