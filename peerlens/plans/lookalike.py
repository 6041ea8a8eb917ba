"""The look-alike pipeline: raw tables to "which accounts are most like this one?".

Each stage is stored under the session's shared checkpoint folder with a
fingerprint of everything it was built from, and reused while complete and
current:

    profile  ->  feature statistics  ->  feature table  ->  model  ->  embeddings

A rerun after a stop redoes only the stages whose stored table is missing,
partial or stale; a rerun with nothing changed trains nothing and returns
identical rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators import features as FE
from peerlens.operators import similarity as SIM
from peerlens.operators import training as TR
from peerlens.plans.profile import PROFILE_COLUMNS, ProfileOptions, profile_rows
from peerlens.sources.store import TableStore, artifact_root, digest, files_fingerprint, rows_fingerprint
from peerlens.sources.tables import TABLE_NAMES, Sources, table_path

def _code_version() -> str:
    """A hash of the source files that the artifacts depend on: changed code never reuses what old code built."""
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    parts = ("functions", "operators", "plans", "sources")
    for path in sorted(path for part in parts for path in (root / part).rglob("*.py")):
        h.update(str(path.relative_to(root)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:16]


PIPELINE_VERSION = _code_version()

RECOMMENDATION_COLUMNS = ("query_id", "rank", "row_no", *PROFILE_COLUMNS, "similarity_score")


def row_hash() -> F.Column:
    """A 64-bit hash of a profile row's values (everything but the key)."""
    return F.xxhash64(*PROFILE_COLUMNS[1:])


@dataclass
class LookalikeJob:
    """One dataset's pipeline state: its sources, options and artifact store."""

    spark: SparkSession
    sources: Sources
    source_fingerprint: str
    store_root: str
    options: ProfileOptions = field(default_factory=ProfileOptions)
    train_settings: TR.TrainSettings = field(default_factory=TR.TrainSettings)

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str, options: ProfileOptions = ProfileOptions(),
                     train_settings: TR.TrainSettings = TR.TrainSettings(), store_root: str | None = None) -> "LookalikeJob":
        """A job over the seven ``<name>.parquet`` tables in ``base_dir``."""
        sources = Sources.from_parquet(spark, base_dir)
        fingerprint = files_fingerprint(spark, [table_path(base_dir, n) for n in TABLE_NAMES])
        root = store_root or f"{artifact_root(spark)}/lookalike-{digest(base_dir)[:16]}"
        return cls(spark, sources, fingerprint, root, options, train_settings)

    @classmethod
    def from_sources(cls, spark: SparkSession, sources: Sources, store_root: str, options: ProfileOptions = ProfileOptions(),
                     train_settings: TR.TrainSettings = TR.TrainSettings()) -> "LookalikeJob":
        """A job over tables from anywhere, such as a database. All their rows are read once to see whether the store is current."""
        return cls(spark, sources, rows_fingerprint(sources.as_dict()), store_root, options, train_settings)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.store_root)

    # -- fingerprints --------------------------------------------------------

    @property
    def _opt(self) -> str:
        return digest(self.options.tag())[:10]

    @property
    def profile_fingerprint(self) -> str:
        return digest("profile", PIPELINE_VERSION, self.source_fingerprint, self.options.tag())

    @property
    def statistics_fingerprint(self) -> str:
        return digest("statistics", self.profile_fingerprint)

    @property
    def model_fingerprint(self) -> str:
        return digest("model", self.statistics_fingerprint, self.train_settings.tag())

    @property
    def embeddings_fingerprint(self) -> str:
        return digest("embeddings", self.model_fingerprint)

    # -- profile -------------------------------------------------------------

    def profile_rows(self, refresh: bool = False) -> DataFrame:
        """The stored profile with ``row_no`` (built once, reused while current)."""
        return self.store.get_or_build(
            f"profile-{self._opt}", self.profile_fingerprint,
            lambda: profile_rows(self.sources, self.options), refresh=refresh,
        )

    def profile(self, refresh: bool = False) -> DataFrame:
        return self.profile_rows(refresh).select(*PROFILE_COLUMNS)

    # -- features ------------------------------------------------------------

    def fit_statistics(self, refresh: bool = False) -> FE.FittedFeatures:
        """Fit the feature statistics once and store them; later calls read the stored values."""
        if not refresh:
            stored = self.stored_statistics(required=False)
            if stored is not None:
                return stored
        fitted = FE.fit_features(self.profile_rows())
        self.store.save(f"statistics-{self._opt}", fitted.statistics_frame(self.spark), self.statistics_fingerprint)
        self.store.save(f"categories-{self._opt}", fitted.categories_frame(self.spark), self.statistics_fingerprint)
        return fitted

    def stored_statistics(self, required: bool = True) -> FE.FittedFeatures | None:
        """Read the stored statistics; with ``required`` a missing or stale store is an error."""
        stats = self.store.load(f"statistics-{self._opt}", self.statistics_fingerprint)
        cats = self.store.load(f"categories-{self._opt}", self.statistics_fingerprint)
        if stats is None or cats is None:
            if required:
                raise FileNotFoundError(
                    f"no current feature statistics under {self.store_root}; fit them first (fit_statistics)"
                )
            return None
        return FE.FittedFeatures.from_frames(stats, cats)

    def features(self, refresh: bool = False) -> DataFrame:
        """The stored feature table ``(account_id, row_no, features)``."""
        fitted = self.fit_statistics()
        return self.store.get_or_build(
            f"features-{self._opt}", digest("features", self.statistics_fingerprint),
            lambda: FE.apply_features(self.profile_rows(), fitted), refresh=refresh,
        )

    # -- model ---------------------------------------------------------------

    def _training_tables(self) -> tuple[DataFrame, DataFrame, int]:
        train, val, shards = TR.training_rows(self.features(), self.train_settings)
        fp = digest("training-rows", self.statistics_fingerprint, self.train_settings.tag())
        train = self.store.get_or_build(f"train-rows-{self._opt}", fp, lambda: train)
        val = self.store.get_or_build(f"val-rows-{self._opt}", fp, lambda: val)
        return train, val, shards

    def model(self, refresh: bool = False) -> list[np.ndarray]:
        """The best-epoch weights: reused when trained on the current features and settings."""
        if not refresh:
            stored = self.store.load(f"model-{self._opt}", self.model_fingerprint)
            if stored is not None:
                return TR.params_from_frame(stored)
        train, val, shards = self._training_tables()
        width = self.fit_statistics().width
        result = TR.train_autoencoder(train, val, width, shards, self.train_settings)
        history = self.spark.createDataFrame(result.history, TR.HISTORY_SCHEMA)
        self.store.save(f"history-{self._opt}", history, self.model_fingerprint)
        self.store.save(f"model-{self._opt}", TR.model_frame(self.spark, result.params), self.model_fingerprint,
                        extra={"best_epoch": result.best_epoch, "shards": result.shards,
                               "settings": self.train_settings.tag(), "width": len(result.params[0][0])})
        return result.params

    def training_history(self) -> DataFrame:
        self.model()
        history = self.store.load(f"history-{self._opt}", self.model_fingerprint)
        if history is None:
            raise RuntimeError("the stored model has no training history; rebuild it with model(refresh=True)")
        return history.orderBy("epoch")

    def model_table(self) -> DataFrame:
        self.model()
        return self.store.load(f"model-{self._opt}", self.model_fingerprint)

    # -- embeddings ----------------------------------------------------------

    def embeddings(self, refresh: bool = False) -> DataFrame:
        """Unit-length 32-value embeddings of every profile row, stored keyed by (account_id, row_no)."""
        if not refresh:
            stored = self.store.load(f"embeddings-{self._opt}", self.embeddings_fingerprint)
            if stored is not None:
                return stored
        params = self.model()
        return self.store.save(
            f"embeddings-{self._opt}", TR.embed_rows(self.features(), params), self.embeddings_fingerprint,
            extra={"model": self.model_fingerprint, "statistics": self.statistics_fingerprint,
                   "profile": self.profile_fingerprint, "settings": self.train_settings.tag()},
        )

    # -- refresh of a deployed embedding table --------------------------------

    def refresh_embeddings(self) -> DataFrame:
        """Bring the live embedding table up to date with the current profile.

        The live table keeps, per profile row, a hash of the row's profile
        values; its commit marker names the statistics and model that built
        it. While those are still stored, only accounts whose rows changed,
        appeared or left are re-embedded (the rest is copied unchanged);
        otherwise every row is rebuilt with the current statistics and model.
        The new table is committed as a whole, so a stopped run leaves the
        previous table in place and a rerun reaches the same result.
        """
        name = f"live-embeddings-{self._opt}"
        meta = self.store.marker(name) or {}
        current = self.profile_rows().select("account_id", "row_no", row_hash().alias("row_hash"),
                                             *PROFILE_COLUMNS[1:])
        fitted, params = None, None
        if meta:
            stats = self.store.load(f"statistics-{self._opt}", meta.get("statistics"))
            cats = self.store.load(f"categories-{self._opt}", meta.get("statistics"))
            model = self.store.load(f"model-{self._opt}", meta.get("model"))
            if stats is not None and cats is not None and model is not None:
                fitted = FE.FittedFeatures.from_frames(stats, cats)
                params = TR.params_from_frame(model)
        stored = self.store.load(name) if fitted is not None else None
        if stored is None:
            fitted, params = self.fit_statistics(), self.model()
            rows = current
        else:
            keys = ["account_id", "row_no"]
            diff = current.select(*keys, F.col("row_hash").alias("new")).join(
                stored.select(*keys, F.col("row_hash").alias("old")), keys, "full"
            )
            changed = diff.where(~F.col("new").eqNullSafe(F.col("old"))).select("account_id").distinct()
            kept = stored.join(changed, "account_id", "left_anti")
            rows = current.join(changed, "account_id", "left_semi")
        fresh = TR.embed_rows(FE.apply_features(rows, fitted), params).join(
            rows.select("account_id", "row_no", "row_hash"), ["account_id", "row_no"]
        ).select("account_id", "row_no", "embedding", "row_hash")
        table = fresh if stored is None else kept.select(*fresh.columns).unionByName(fresh)
        stats_fp = meta.get("statistics") if stored is not None else self.statistics_fingerprint
        model_fp = meta.get("model") if stored is not None else self.model_fingerprint
        saved = self.store.save(name, table, digest("live", stats_fp, model_fp),
                                extra={"statistics": stats_fp, "model": model_fp})
        return saved.select("account_id", "row_no", "embedding")

    # -- answers -------------------------------------------------------------

    def attach_profile(self, matches: DataFrame, round_places: int | None = 4) -> DataFrame:
        """Join ranked matches to the candidates' profile rows (at most k rows per query)."""
        profile = self.profile_rows()
        joined = matches.join(profile, ["account_id", "row_no"], "inner")
        score = F.col("similarity_score")
        if round_places is not None:
            score = F.bround(score, round_places) + F.lit(0.0)
        return joined.select(
            "query_id", "rank", "row_no", *PROFILE_COLUMNS[:], score.alias("similarity_score")
        ).select(*RECOMMENDATION_COLUMNS)

    def feature_lookalike(self, query_ids: list[int], k: int = SIM.DEFAULT_K) -> DataFrame:
        return self.attach_profile(SIM.top_k_for_queries(self.features(), "features", query_ids, k))

    def recommend(self, query_ids: list[int], k: int = SIM.DEFAULT_K) -> DataFrame:
        return self.attach_profile(SIM.top_k_for_queries(self.embeddings(), "embedding", query_ids, k))
