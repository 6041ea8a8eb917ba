"""Feature transform: fit statistics over the profile, then encode rows as vectors.

Fitting is two global aggregates over the (materialized) profile: the fill
values (means of the non-null values), then the centres and scales of the
filled columns. Both return one small row, so the fitted statistics are
plain numbers; applying them is a single projection with those numbers as
literals, which stays inside whole-stage code generation and needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Company size bands in ordinal order; any other text (or NULL) encodes as -1.
SIZE_BANDS = ("1-25", "26-100", "101-500", "500-1000", "More than 1000")

# Column groups of the feature vector, in vector order.
CATEGORICAL = "since_last_login"
ORDINAL = "company_size"
BINARY = ("is_premium", "is_unlimited", "subscription_status")
NUMERIC = (
    "sub_user",
    "subscription_count",
    "live_interview_count",
    "interview_done",
    "pre_recorded_kit_counts",
    "invites_count",
    "jobs_posted",
)
LOG_SCALED = ("subscription_sum", "wallet_amount")
FITTED_COLUMNS = BINARY + NUMERIC + LOG_SCALED

# A scale below this counts as a constant column and is replaced by 1.
MIN_SCALE = 10 * 2.220446049250313e-16

STATISTICS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("fill_value", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

CATEGORIES_SCHEMA = T.StructType([T.StructField("since_last_login", T.IntegerType())])


@dataclass(frozen=True)
class FittedFeatures:
    """Fitted statistics: per column (fill, center, scale) and the recency categories."""

    statistics: dict[str, tuple[float, float | None, float | None]]
    categories: tuple[int, ...]

    @property
    def width(self) -> int:
        return len(self.categories) + 1 + len(BINARY) + len(NUMERIC) + len(LOG_SCALED)

    def statistics_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *self.statistics[name]) for name in FITTED_COLUMNS]
        return spark.createDataFrame(rows, STATISTICS_SCHEMA)

    def categories_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(c,) for c in self.categories], CATEGORIES_SCHEMA)

    @classmethod
    def from_frames(cls, statistics: DataFrame, categories: DataFrame) -> "FittedFeatures":
        stats = {r["column_name"]: (r["fill_value"], r["center"], r["scale"]) for r in statistics.collect()}
        missing = [c for c in FITTED_COLUMNS if c not in stats]
        if missing:
            raise ValueError(f"stored feature statistics lack columns {missing}")
        cats = tuple(sorted(int(r[CATEGORICAL]) for r in categories.collect()))
        if not cats:
            raise ValueError("stored feature statistics have no recency categories")
        return cls(stats, cats)

    def tag(self) -> str:
        parts = [f"{k}={v!r}" for k, v in sorted(self.statistics.items())]
        return ";".join(parts) + f";cats={self.categories!r}"


def fit_features(profile: DataFrame) -> FittedFeatures:
    """Fit fill values, centres, scales and recency categories over the whole profile.

    Raises on an empty profile and when a money column would leave the domain
    of ln(1 + x) (a value at or below -1 after filling).
    """
    first = profile.agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(F.col(CATEGORICAL).cast("int"))).alias("cats"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in FITTED_COLUMNS],
    ).first()
    if first is None or first["rows"] == 0:
        raise ValueError("cannot fit feature statistics on an empty profile")
    fills = {c: (first[c] if first[c] is not None else 0.0) for c in FITTED_COLUMNS}

    def filled(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(fills[c]))

    moments = []
    for c in NUMERIC:
        moments += [F.avg(filled(c)).alias(f"{c}__mean"), F.stddev_pop(filled(c)).alias(f"{c}__std")]
    for c in LOG_SCALED:
        moments += [
            F.count_if(filled(c) <= -1.0).alias(f"{c}__bad"),
            F.avg(F.log1p(filled(c))).alias(f"{c}__mean"),
            F.stddev_pop(F.log1p(filled(c))).alias(f"{c}__std"),
        ]
    second = profile.agg(*moments).first()
    for c in LOG_SCALED:
        if second[f"{c}__bad"]:
            raise ValueError(
                f"{c} has {second[f'{c}__bad']} values at or below -1; ln(1 + x) is undefined there. "
                "Build the profile with negative balances clipped."
            )

    def scale(value: float | None) -> float:
        return 1.0 if value is None or not math.isfinite(value) or value < MIN_SCALE else float(value)

    stats: dict[str, tuple[float, float | None, float | None]] = {c: (fills[c], None, None) for c in BINARY}
    for c in NUMERIC + LOG_SCALED:
        stats[c] = (fills[c], float(second[f"{c}__mean"]), scale(second[f"{c}__std"]))
    cats = tuple(int(v) for v in (first["cats"] or []))
    return FittedFeatures(stats, cats)


def size_code(col: Column | None = None) -> Column:
    """0..4 for the exact size bands, -1 for anything else or NULL."""
    col = F.col(ORDINAL) if col is None else col
    bands = F.array(*[F.lit(b) for b in SIZE_BANDS])
    return F.coalesce(F.array_position(bands, col).cast("int") - 1, F.lit(-1)).cast("int")


def one_hot(categories: tuple[int, ...], col: Column | None = None, dtype: str = "double") -> list[Column]:
    col = F.col(CATEGORICAL) if col is None else col
    return [F.when(col == F.lit(c), F.lit(1)).otherwise(F.lit(0)).cast(dtype) for c in categories]


def feature_vector(fitted: FittedFeatures) -> Column:
    """The feature vector of a profile row as ``array<double>`` of width c + 13."""
    parts = one_hot(fitted.categories)
    parts.append(size_code().cast("double"))
    for c in BINARY:
        fill, _, _ = fitted.statistics[c]
        parts.append(F.coalesce(F.col(c).cast("double"), F.lit(fill)))
    for c in NUMERIC:
        fill, center, scale = fitted.statistics[c]
        parts.append((F.coalesce(F.col(c).cast("double"), F.lit(fill)) - F.lit(center)) / F.lit(scale))
    for c in LOG_SCALED:
        fill, center, scale = fitted.statistics[c]
        parts.append((F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(fill))) - F.lit(center)) / F.lit(scale))
    return F.array(*parts)


def apply_features(profile_rows: DataFrame, fitted: FittedFeatures) -> DataFrame:
    """Encode profile rows (with ``row_no``) into ``(account_id, row_no, features)``."""
    return profile_rows.select("account_id", "row_no", feature_vector(fitted).alias("features"))


def recency_one_hot(profile_rows: DataFrame, fitted: FittedFeatures) -> DataFrame:
    return profile_rows.select(
        "account_id", "row_no", F.col(CATEGORICAL).cast("int").alias(CATEGORICAL),
        F.array(*one_hot(fitted.categories, dtype="int")).alias("one_hot"),
    )


def company_size_codes(profile_rows: DataFrame) -> DataFrame:
    """One row per profile account: its company size and ordinal code."""
    return profile_rows.where(F.col("row_no") == 1).select("account_id", ORDINAL, size_code().alias("size_code"))


def squared_norm(vec: Column) -> Column:
    """Sum of squares of an array, accumulated left to right."""
    return F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def unit_vector(vec: Column, floor: float = 1e-12) -> Column:
    """``vec`` divided by the larger of its Euclidean norm and ``floor``."""
    norm = F.greatest(F.sqrt(squared_norm(vec)), F.lit(floor))
    return F.transform(vec, lambda x: x.cast("double") / norm)


def normalized_features(features: DataFrame) -> DataFrame:
    return features.select("account_id", "row_no", unit_vector(F.col("features")).alias("unit"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written against the ``profile`` CTE of the profile job.
# ---------------------------------------------------------------------------

COMPANY_SIZE_CODES_SELECT = (
    "SELECT account_id, company_size, CAST(CASE company_size "
    + " ".join(f"WHEN '{b}' THEN {i}" for i, b in enumerate(SIZE_BANDS))
    + " ELSE -1 END AS INTEGER) AS size_code FROM profile WHERE row_no = 1"
)

_FILLS = ", ".join(f"avg({c}) AS {c}" for c in FITTED_COLUMNS)
_MOMENTS = ", ".join(
    [f"avg(COALESCE({c}, f.{c})) AS {c}__m, stddev_pop(COALESCE({c}, f.{c})) AS {c}__s" for c in NUMERIC]
    + [f"avg(ln(1 + COALESCE({c}, f.{c}))) AS {c}__m, stddev_pop(ln(1 + COALESCE({c}, f.{c}))) AS {c}__s"
       for c in LOG_SCALED]
)


def _scale_sql(c: str) -> str:
    return f"CASE WHEN m.{c}__s IS NULL OR m.{c}__s < {MIN_SCALE!r} THEN 1.0 ELSE m.{c}__s END"


FEATURE_STATISTICS_SELECT = (
    f", fills AS (SELECT {_FILLS} FROM profile), "
    f"moments AS (SELECT {_MOMENTS} FROM profile, fills f) "
    + " UNION ALL ".join(
        [f"SELECT '{c}' AS column_name, f.{c} AS fill_value, CAST(NULL AS DOUBLE) AS center, "
         f"CAST(NULL AS DOUBLE) AS scale FROM fills f" for c in BINARY]
        + [f"SELECT '{c}', f.{c}, m.{c}__m, {_scale_sql(c)} FROM fills f, moments m" for c in NUMERIC + LOG_SCALED]
    )
)
