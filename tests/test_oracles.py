"""Each job against its reference SQL, run in DuckDB over the same raw tables."""

import pytest

from peerlens.operators import cleaning as C
from peerlens.operators import customers as CU
from peerlens.operators import hierarchy as H
from peerlens.operators import validation as V
from peerlens.plans import jobs
from peerlens.plans import profile as P
from peerlens.plans import reference_sql as R
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (jobs.clean_accounts, C.CLEAN_ACCOUNTS_SQL),
    (jobs.clean_wallets, C.CLEAN_WALLETS_SQL),
    (jobs.clean_wallets_keep_negative, C.CLEAN_WALLETS_KEEP_NEGATIVE_SQL),
    (jobs.payment_amounts, C.PAYMENT_AMOUNTS_SQL),
    (jobs.subscription_totals, C.SUBSCRIPTION_TOTALS_SQL),
    (jobs.login_ages, C.LOGIN_AGES_SQL),
    (jobs.login_recency, C.LOGIN_RECENCY_SQL),
    (jobs.invitation_counts, C.INVITATION_COUNTS_SQL),
    (jobs.invitation_counts_recorded_only, C.INVITATION_COUNTS_RECORDED_ONLY_SQL),
    (jobs.kit_counts, C.KIT_COUNTS_SQL),
    (jobs.posting_counts, C.POSTING_COUNTS_SQL),
    (jobs.company_size_mode, C.COMPANY_SIZE_MODE_SQL),
    (jobs.child_count, C.CHILD_COUNT_SQL),
    (jobs.coerced_values, V.COERCED_VALUES_SQL),
    (jobs.activity_coverage, V.ACTIVITY_COVERAGE_SQL),
    (jobs.hierarchy_roles, H.HIERARCHY_ROLES_SQL),
    (jobs.customer_totals, CU.CUSTOMER_TOTALS_SQL),
    (jobs.unrolled_accounts, H.UNROLLED_ACCOUNTS_SQL),
    (jobs.sibling_min_recency, R.SIBLING_MIN_RECENCY_SQL),
    (jobs.child_activity_sums, P.CHILD_ACTIVITY_SUMS_SQL),
    (jobs.rollup_to_parent, P.ROLLUP_TO_PARENT_SQL),
    (jobs.star_join_accounts, P.STAR_JOIN_ACCOUNTS_SQL),
    (jobs.account_profile, P.ACCOUNT_PROFILE_SQL),
    (jobs.account_profile_variant, P.ACCOUNT_PROFILE_VARIANT_SQL),
    (jobs.materialize_profile, P.ACCOUNT_PROFILE_SQL),
    (jobs.profile_csv_roundtrip, P.ACCOUNT_PROFILE_SQL),
    (jobs.account_lookup, R.ACCOUNT_LOOKUP_SQL),
    (jobs.feature_statistics, R.FEATURE_STATISTICS_SQL),
    (jobs.company_size_codes, R.COMPANY_SIZE_CODES_SQL),
    (jobs.recency_one_hot, R.RECENCY_ONE_HOT_SQL),
    (jobs.fit_features, R.FIT_FEATURES_SQL),
    (jobs.apply_features, R.APPLY_FEATURES_SQL),
    (jobs.normalized_features, R.NORMALIZED_FEATURES_SQL),
    (jobs.feature_cosine_scores, R.FEATURE_COSINE_SCORES_SQL),
    (jobs.feature_lookalike, R.FEATURE_LOOKALIKE_SQL),
    (jobs.feature_lookalike_many, R.FEATURE_LOOKALIKE_MANY_SQL),
    (jobs.feature_lookalike_all, R.FEATURE_LOOKALIKE_ALL_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base).toPandas(), duckdb_rows(sql, base), rel=1e-7, abs_=1e-9)
