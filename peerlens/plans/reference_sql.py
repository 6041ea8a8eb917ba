"""Reference SQL (DuckDB) for the jobs built on the account profile.

Each statement restates a job's result over the raw tables, registered as
views under their own names, starting from the profile's CTE chain. The
test suite compares the Spark jobs' rows with these.
"""

from __future__ import annotations

from peerlens.operators import sqltext as S
from peerlens.operators.cleaning import CLEAN_ACCOUNTS_CTE
from peerlens.operators.features import BINARY, LOG_SCALED, MIN_SCALE, NUMERIC, SIZE_BANDS
from peerlens.plans.jobs import DEMO_ACCOUNT, DEMO_ACCOUNTS
from peerlens.plans.profile import PROFILE_COLUMNS, PROFILE_ROWS_CTE

_FITTED = BINARY + NUMERIC + LOG_SCALED

_FILLS = ", ".join(f"avg({c}) AS {c}" for c in _FITTED)
_MOMENTS = ", ".join(
    [f"avg(COALESCE(p.{c}, f.{c})) AS {c}__m, stddev_pop(COALESCE(p.{c}, f.{c})) AS {c}__s" for c in NUMERIC]
    + [f"avg(ln(1 + COALESCE(p.{c}, f.{c}))) AS {c}__m, stddev_pop(ln(1 + COALESCE(p.{c}, f.{c}))) AS {c}__s"
       for c in LOG_SCALED]
)
_SCALES = ", ".join(
    f"CASE WHEN {c}__s IS NULL OR {c}__s < {MIN_SCALE!r} THEN 1.0 ELSE {c}__s END AS {c}__k"
    for c in NUMERIC + LOG_SCALED
)

STATS_CTE = PROFILE_ROWS_CTE + f""",
fills AS (SELECT {_FILLS} FROM profile),
moments AS (SELECT m.*, {_SCALES} FROM (SELECT {_MOMENTS} FROM profile p, fills f) m),
cats AS (SELECT list(DISTINCT since_last_login ORDER BY since_last_login) AS cats FROM profile)
"""

FEATURE_STATISTICS_SQL = STATS_CTE + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, f.{c} AS fill_value, CAST(NULL AS DOUBLE) AS center, "
     f"CAST(NULL AS DOUBLE) AS scale FROM fills f" for c in BINARY]
    + [f"SELECT '{c}', f.{c}, m.{c}__m, m.{c}__k FROM fills f, moments m" for c in NUMERIC + LOG_SCALED]
)

_SIZE_CODE = (
    "CAST(CASE p.company_size " + " ".join(f"WHEN '{b}' THEN {i}" for i, b in enumerate(SIZE_BANDS))
    + " ELSE -1 END AS INTEGER)"
)

COMPANY_SIZE_CODES_SQL = PROFILE_ROWS_CTE + (
    f"SELECT p.account_id, p.company_size, {_SIZE_CODE} AS size_code FROM profile p WHERE p.row_no = 1"
)

RECENCY_ONE_HOT_SQL = STATS_CTE + """
SELECT p.account_id, p.row_no, p.since_last_login,
  list_transform(c.cats, lambda x: CAST(CASE WHEN x = p.since_last_login THEN 1 ELSE 0 END AS INTEGER)) AS one_hot
FROM profile p, cats c
"""

_VECTOR_PARTS = (
    [f"CAST({_SIZE_CODE} AS DOUBLE)"]
    + [f"CAST(COALESCE(p.{c}, f.{c}) AS DOUBLE)" for c in BINARY]
    + [f"(COALESCE(p.{c}, f.{c}) - m.{c}__m) / m.{c}__k" for c in NUMERIC]
    + [f"(ln(1 + COALESCE(p.{c}, f.{c})) - m.{c}__m) / m.{c}__k" for c in LOG_SCALED]
)

FEATURES_CTE = STATS_CTE + f""",
feats AS (
  SELECT p.account_id, p.row_no,
    list_concat(
      list_transform(c.cats, lambda x: CASE WHEN x = p.since_last_login THEN 1.0 ELSE 0.0 END),
      list_value({", ".join(_VECTOR_PARTS)})) AS features
  FROM profile p, fills f, moments m, cats c)
"""

FIT_FEATURES_SQL = FEATURES_CTE + "SELECT account_id, row_no, features FROM feats"

_DEMO_LIST = ", ".join(str(a) for a in DEMO_ACCOUNTS)

APPLY_FEATURES_SQL = FEATURES_CTE + f"SELECT account_id, row_no, features FROM feats WHERE account_id IN ({_DEMO_LIST})"

NORMALIZED_FEATURES_SQL = FEATURES_CTE + """
SELECT account_id, row_no,
  list_transform(features, lambda x: x / greatest(sqrt(list_aggregate(list_transform(features, lambda y: y * y), 'sum')), 1e-12)) AS unit
FROM feats
"""

SCORES_CTE = FEATURES_CTE + """,
norms AS (SELECT account_id, row_no, features, sqrt(list_aggregate(list_transform(features, lambda y: y * y), 'sum')) AS n
          FROM feats),
scored AS (
  SELECT q.account_id AS query_id, c.account_id, c.row_no,
    CASE WHEN q.n = 0 OR c.n = 0 THEN 0.0
         ELSE greatest(-1.0, least(1.0, list_dot_product(q.features, c.features) / (q.n * c.n))) END AS score
  FROM norms q JOIN norms c ON true
  WHERE q.row_no = 1 AND q.account_id IN (SELECT account_id FROM {queries}))
"""


def _scores_cte(queries_sql: str) -> str:
    return SCORES_CTE.replace("{queries}", f"({queries_sql})")


FEATURE_COSINE_SCORES_SQL = _scores_cte(f"SELECT {DEMO_ACCOUNT} AS account_id") + (
    "SELECT query_id, account_id, row_no, score FROM scored"
)

_PROFILE_SELECT = ", ".join(f"p.{c}" for c in PROFILE_COLUMNS)


def _lookalike_sql(queries_sql: str) -> str:
    return _scores_cte(queries_sql) + f""",
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, account_id, row_no) AS INTEGER) AS rank
  FROM scored WHERE account_id <> query_id)
SELECT r.query_id, r.rank, r.row_no, {_PROFILE_SELECT}, round_even(r.score, 4) + 0.0 AS similarity_score
FROM ranked r JOIN profile p ON p.account_id = r.account_id AND p.row_no = r.row_no
WHERE r.rank <= 5
"""


FEATURE_LOOKALIKE_SQL = _lookalike_sql(f"SELECT {DEMO_ACCOUNT} AS account_id")
FEATURE_LOOKALIKE_MANY_SQL = _lookalike_sql(
    " UNION ALL ".join(f"SELECT {a} AS account_id" for a in DEMO_ACCOUNTS)
)
FEATURE_LOOKALIKE_ALL_SQL = _scores_cte("SELECT account_id FROM profile") + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, account_id, row_no) AS INTEGER) AS rank
  FROM scored WHERE account_id <> query_id)
SELECT query_id, rank, account_id, row_no, score AS similarity_score FROM ranked WHERE rank <= 5
"""

ACCOUNT_LOOKUP_SQL = PROFILE_ROWS_CTE + (
    f"SELECT {', '.join(PROFILE_COLUMNS)} FROM profile WHERE account_id = {DEMO_ACCOUNT}"
)

SIBLING_MIN_RECENCY_SQL = f"""
WITH {CLEAN_ACCOUNTS_CTE},
ages AS (SELECT account_id, {S.days_since(S.login_time('last_login'))} AS d FROM logins WHERE account_id IS NOT NULL),
rec AS (SELECT account_id, {S.recency_bucket('min(d)')} AS b FROM ages GROUP BY account_id),
own AS (SELECT v.account_id, v.parent_id, r.b FROM verified v LEFT JOIN rec r ON r.account_id = v.account_id),
sib AS (SELECT parent_id, min(b) AS m FROM own WHERE parent_id IS NOT NULL AND parent_id <> 0 GROUP BY parent_id)
SELECT o.account_id, o.parent_id,
  CAST(CASE WHEN o.parent_id = 0 THEN o.b WHEN o.parent_id IS NULL THEN NULL ELSE s.m END AS INTEGER) AS since_last_login
FROM own o LEFT JOIN sib s ON s.parent_id = o.parent_id
"""

ACTIVITY_COUNTS_SQL = """
WITH k AS (SELECT account_id, count(*) AS n FROM kits WHERE account_id IS NOT NULL GROUP BY account_id),
     p AS (SELECT account_id, count(*) AS n FROM postings WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT COALESCE(k.account_id, p.account_id) AS account_id,
  CAST(COALESCE(k.n, 0) AS BIGINT) AS pre_recorded_kit_counts, CAST(COALESCE(p.n, 0) AS BIGINT) AS jobs_posted
FROM k FULL OUTER JOIN p ON k.account_id = p.account_id
"""
