"""Ready-to-run jobs: each takes a SparkSession and the folder of the raw tables.

Every function reads the seven ``<name>.parquet`` tables (or stored
artifacts derived from them) under ``base_dir`` and returns a DataFrame.
Parameterised jobs take their accounts as keyword arguments; the defaults
are the demo accounts the look-alike answers are shown for.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.functions.coerce import REFERENCE_INSTANT
from peerlens.operators import churn as CR
from peerlens.operators import cleaning as C
from peerlens.operators import customers as CU
from peerlens.operators import drift as DR
from peerlens.operators import features as FE
from peerlens.operators import hierarchy as H
from peerlens.operators import similarity as SIM
from peerlens.operators import training as TR
from peerlens.operators import validation as V
from peerlens.plans import advice as AD
from peerlens.plans import changes as CH
from peerlens.plans import profile as P
from peerlens.plans.lookalike import LookalikeJob
from peerlens.session import ship_package
from peerlens.sources import csv as CSV
from peerlens.sources.store import artifact_root, digest, files_fingerprint
from peerlens.sources.tables import TABLE_NAMES, Sources, table_path
from peerlens.streaming import counts as ST
from peerlens.streaming import profile as SP

# Demo accounts the look-alike jobs answer for: one very large customer and three ordinary ones.
DEMO_ACCOUNT = 10042
DEMO_ACCOUNTS = (10042, 10001, 10003, 10010)


def _src(spark: SparkSession, base_dir: str) -> Sources:
    ship_package(spark)
    return Sources.from_parquet(spark, base_dir)


def _job(spark: SparkSession, base_dir: str, **kw) -> LookalikeJob:
    ship_package(spark)
    return LookalikeJob.from_parquet(spark, base_dir, **kw)


# -- per-table cleaning and counts ------------------------------------------


def clean_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified accounts with numeric flags, filled company size and verified sub-account count."""
    return C.clean_accounts(_src(spark, base_dir).accounts)


def clean_wallets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per wallet: numeric balance (negatives floored at 0) and integer unlimited flag."""
    return C.clean_wallets(_src(spark, base_dir).wallets, clip_negative=True)


def clean_wallets_keep_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet rows cleaned as in clean_wallets but keeping negative balances."""
    return C.clean_wallets(_src(spark, base_dir).wallets, clip_negative=False)


def payment_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment converted to the home currency and rounded to one place."""
    return C.payment_amounts(_src(spark, base_dir).subscriptions)


def subscription_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend in home currency and payment count per paying account."""
    return C.subscription_totals(_src(spark, base_dir).subscriptions)


def login_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each login row's parsed time and its whole-day age before the fixed instant."""
    return C.login_ages(_src(spark, base_dir).logins)


def login_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency bucket (0-4) of each account's most recent login."""
    return C.login_recency(_src(spark, base_dir).logins)


def invitation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded, live, invited and done interview counts per inviting account."""
    return C.invitation_counts(_src(spark, base_dir).invitations)


def invitation_counts_recorded_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interview counts kept only for accounts with a recorded interview."""
    return C.invitation_counts(_src(spark, base_dir).invitations, require_recorded=True)


def kit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessment kits per owning account."""
    return C.kit_counts(_src(spark, base_dir).kits)


def posting_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job postings per posting account."""
    return C.posting_counts(_src(spark, base_dir).postings)


def company_size_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company size that fills missing sizes: the most frequent among verified accounts."""
    return C.company_size_mode(_src(spark, base_dir).accounts)


def child_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of verified direct sub-accounts of each verified account."""
    return C.child_count(_src(spark, base_dir).accounts)


# -- validation ---------------------------------------------------------------


def coerced_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coerced source column: NULL, blank and junk values that cleaning turns into defaults."""
    return V.coerced_values(_src(spark, base_dir))


def activity_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity table: rows whose account is NULL, unknown or unverified (they never reach a profile)."""
    return V.activity_coverage(_src(spark, base_dir))


# -- hierarchy ----------------------------------------------------------------


def hierarchy_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified accounts labelled top-level ('root') or sub-account ('child')."""
    return H.hierarchy_roles(_src(spark, base_dir).accounts)


def child_activity_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six activity counts of sub-account rows summed per parent id."""
    return H.child_activity_sums(P.star_rows(_src(spark, base_dir)))


def rollup_to_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each verified top-level account's own six counts plus its direct sub-accounts'."""
    return P.rollup_to_parent(_src(spark, base_dir))


def sibling_min_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each verified sub-account's lowest recency bucket among its siblings (audit; not in the profile)."""
    src = _src(spark, base_dir)
    return H.sibling_min_recency(src.accounts, C.login_recency(src.logins))


def unrolled_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of verified accounts whose activity reaches no profile row, with the reason."""
    return H.unrolled_accounts(_src(spark, base_dir).accounts)


# -- profile ------------------------------------------------------------------


def star_join_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every verified account with its wallet, spend, interview, kit, posting and login data attached."""
    return P.star_join_accounts(_src(spark, base_dir))


def account_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16-column profile of every verified top-level account, sub-account activity rolled up."""
    return P.account_profile(_src(spark, base_dir))


def account_profile_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile with negative balances kept and interview counts only for recorded interviewers."""
    return P.account_profile(_src(spark, base_dir), P.VARIANT_OPTIONS)


def materialize_profile(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """The profile built once and stored; later runs reuse the complete, current table (or rebuild on request)."""
    return _job(spark, base_dir).profile(refresh=refresh)


def account_lookup(spark: SparkSession, base_dir: str, account_id: int = DEMO_ACCOUNT) -> DataFrame:
    """The stored profile rows of one account (none when it is unknown, unverified or a sub-account)."""
    return P.account_lookup(_job(spark, base_dir).profile(), account_id)


# -- features -----------------------------------------------------------------


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted fill values, centres and scales of the feature columns (stored for later encoding)."""
    return _job(spark, base_dir).fit_statistics().statistics_frame(spark)


def recency_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot code of each profile row's recency bucket over the buckets present."""
    job = _job(spark, base_dir)
    return FE.recency_one_hot(job.profile_rows(), job.fit_statistics())


def company_size_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinal code (0-4, else -1) of each profile account's company size band."""
    return FE.company_size_codes(_job(spark, base_dir).profile_rows())


def fit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feature vector of every profile row."""
    return _job(spark, base_dir).features()


def apply_features(spark: SparkSession, base_dir: str, account_ids: tuple[int, ...] = DEMO_ACCOUNTS) -> DataFrame:
    """Encode chosen accounts with the stored statistics (fitted once if none are stored yet)."""
    job = _job(spark, base_dir)
    job.fit_statistics()
    fitted = job.stored_statistics(required=True)
    rows = job.profile_rows().where(F.col("account_id").isin(list(account_ids)))
    return FE.apply_features(rows, fitted)


def normalized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature vector scaled to unit length."""
    return FE.normalized_features(_job(spark, base_dir).features())


def train_val_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded, hash-based 80/20 split of profile accounts for training and validation."""
    job = _job(spark, base_dir)
    s = job.train_settings
    return TR.train_val_split(job.profile_rows(), s.seed, s.validation_share)


# -- similarity on feature vectors ----------------------------------------------


def feature_cosine_scores(spark: SparkSession, base_dir: str, account_id: int = DEMO_ACCOUNT) -> DataFrame:
    """Cosine of one account's feature vector against every profile row."""
    feats = _job(spark, base_dir).features()
    found = SIM.query_vectors(feats, "features", [account_id])
    if not found:
        return spark.createDataFrame([], "query_id bigint, account_id bigint, row_no int, score double")
    return SIM.cosine_scores(feats, "features", account_id, found[0][1])


def feature_lookalike(spark: SparkSession, base_dir: str, account_id: int = DEMO_ACCOUNT) -> DataFrame:
    """The five profile rows most like one account by feature cosine, with their profile columns."""
    return _job(spark, base_dir).feature_lookalike([account_id])


def feature_lookalike_many(spark: SparkSession, base_dir: str,
                           account_ids: tuple[int, ...] = DEMO_ACCOUNTS) -> DataFrame:
    """Feature look-alikes for several accounts in one job."""
    return _job(spark, base_dir).feature_lookalike(list(account_ids))


def feature_lookalike_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact top-5 feature look-alikes for every profile account."""
    return SIM.top_k_all(_job(spark, base_dir).features(), "features")


def approx_feature_lookalike_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate top-5 feature look-alikes for every account, in time linear in the rows."""
    return SIM.top_k_all_approx(_job(spark, base_dir).features(), "features")


def lookalike_recall_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: share of its exact top-5 feature look-alikes that the approximate search returns."""
    feats = _job(spark, base_dir).features()
    return SIM.recall_report(SIM.top_k_all(feats, "features"), SIM.top_k_all_approx(feats, "features"))


# -- model and embeddings -----------------------------------------------------------


def train_autoencoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch training and validation loss of the (reused or newly trained) autoencoder."""
    return _job(spark, base_dir).training_history()


def model_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored model as rows: one per tensor with its shape and values."""
    return _job(spark, base_dir).model_table()


def reconstruct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded vectors of every profile row under the stored model."""
    job = _job(spark, base_dir)
    return TR.reconstruct_rows(job.features(), job.model())


def reconstruction_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconstruction loss of the stored best model on the training and validation accounts."""
    job = _job(spark, base_dir)
    s = job.train_settings
    return TR.reconstruction_loss(job.features(), job.model(), s.seed, s.validation_share)


def encode_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32-value code of every profile row under the stored model."""
    job = _job(spark, base_dir)
    return TR.encode_rows(job.features(), job.model())


def build_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length 32-value embeddings of every profile row, reused or computed and stored."""
    return _job(spark, base_dir).embeddings()


def embedding_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored embedding table read back, rebuilt when stale or partial."""
    return _job(spark, base_dir).embeddings()


def embedding_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the live embedding table against the current profile (built on first use)."""
    return _job(spark, base_dir).refresh_embeddings()


def recommend(spark: SparkSession, base_dir: str, account_id: int = DEMO_ACCOUNT) -> DataFrame:
    """The five accounts most like one account by cosine of learned embeddings, with profile columns."""
    return _job(spark, base_dir).recommend([account_id])


def recommend_many(spark: SparkSession, base_dir: str, account_ids: tuple[int, ...] = DEMO_ACCOUNTS) -> DataFrame:
    """Learned look-alikes for several accounts in one job."""
    return _job(spark, base_dir).recommend(list(account_ids))


def embedding_lookalike_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact top-5 learned look-alikes for every profile account."""
    return SIM.top_k_all(_job(spark, base_dir).embeddings(), "embedding")


def lookalike_end_to_end(spark: SparkSession, base_dir: str, account_ids: tuple[int, ...] = DEMO_ACCOUNTS) -> DataFrame:
    """Raw tables to answers: every stage is reused when complete and current, else (re)built."""
    job = _job(spark, base_dir)
    job.profile_rows()
    job.fit_statistics()
    job.features()
    job.model()
    job.embeddings()
    return job.recommend(list(account_ids))


def premium_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """All non-premium accounts, ranked by how much they resemble a premium account."""
    return CH.ranked_prospects(_job(spark, base_dir))


def account_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight segments of similar accounts by their learned embeddings; their descriptions are stored beside them."""
    return AD.account_segments(_job(spark, base_dir))


def usage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities that an account's look-alikes use and it doesn't: what to offer it next."""
    job = _job(spark, base_dir)
    return AD.usage_gaps(job.profile_rows(), SIM.top_k_all(job.embeddings(), "embedding"))


def unusual_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All profile rows, ranked by how badly the model reproduces them, with the column that stands out most."""
    return AD.unusual_accounts(_job(spark, base_dir))


# -- whole customers and their future -------------------------------------------


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each customer holds, pays and uses, with its sub-accounts of every level."""
    return CU.customer_totals(_src(spark, base_dir))


def churn_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk that active accounts stop logging in during the next 90 days, with a test on the last 90."""
    return CR.churn_forecast(_src(spark, base_dir), REFERENCE_INSTANT)


# -- a week later ---------------------------------------------------------------

# Login ages of the changed tables are measured from a week after the first state's instant.
A_WEEK_LATER = P.ProfileOptions(as_of=REFERENCE_INSTANT + dt.timedelta(days=7))


def profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose profile rows differ after the week's changes."""
    later = P.profile_rows(Sources.after_changes(spark, base_dir), A_WEEK_LATER)
    return CH.profile_changes(P.profile_rows(_src(spark, base_dir)), later)


def weekly_refresh(spark: SparkSession, base_dir: str) -> CH.WeeklyRefresh:
    """The refresh of the stored tables by the ``<name>_changes.parquet`` tables in ``base_dir``."""
    changed = files_fingerprint(spark, [table_path(base_dir, f"{n}_changes") for n in TABLE_NAMES])
    return CH.WeeklyRefresh(_job(spark, base_dir), Sources.after_changes(spark, base_dir), changed, A_WEEK_LATER)


def lookalike_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring profile and embeddings up to date without retraining; answer for every new or changed account."""
    return weekly_refresh(spark, base_dir).lookalikes()


def profile_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each profile column has moved since the stored statistics and model were fitted."""
    return DR.profile_drift(_job(spark, base_dir).profile_rows(), weekly_refresh(spark, base_dir).profile_rows())


# -- streams --------------------------------------------------------------------


def _stream_source(base_dir: str, name: str) -> str:
    """A file-stream path matching exactly the table file ``<name>.parquet`` in ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def _stream_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{artifact_root(spark)}/streams/{name}-{digest(base_dir)[:16]}"


def invitation_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interview counts per account kept up to date from a stream of invitations."""
    ship_package(spark)
    return ST.invitation_counts_stream(spark, _stream_source(base_dir, "invitations"),
                                       _stream_root(spark, base_dir, "invitation_counts"))


def login_recency_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login recency buckets kept up to date from a stream of login records."""
    ship_package(spark)
    return ST.login_recency_stream(spark, _stream_source(base_dir, "logins"),
                                   _stream_root(spark, base_dir, "login_recency"))


def subscription_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and payment counts kept up to date from a stream of payments."""
    ship_package(spark)
    return ST.subscription_totals_stream(spark, _stream_source(base_dir, "subscriptions"),
                                         _stream_root(spark, base_dir, "subscription_totals"))


def activity_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kit and posting counts per account kept up to date from two streams."""
    ship_package(spark)
    return ST.activity_counts_stream(spark, _stream_source(base_dir, "kits"), _stream_source(base_dir, "postings"),
                                     _stream_root(spark, base_dir, "activity_counts"))


def account_profile_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile maintained incrementally from seven source streams."""
    ship_package(spark)
    sources = {name: _stream_source(base_dir, name) for name in TABLE_NAMES}
    return SP.account_profile_incremental(spark, sources, _stream_root(spark, base_dir, "profile"))


# -- exports ------------------------------------------------------------------------


def profile_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the profile as CSV with a header, then read it back with the declared types."""
    folder = f"{artifact_root(spark)}/exports/profile-csv-{digest(base_dir)[:16]}-{uuid.uuid4().hex[:8]}"
    CSV.write_profile_csv(P.account_profile(_src(spark, base_dir)), folder)
    return CSV.read_profile_csv(spark, folder)
