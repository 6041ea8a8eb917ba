"""Physical-plan properties: the profile and feature plans stay JVM-side and prune their scans."""

from peerlens.operators import cleaning
from peerlens.operators import features as FE
from peerlens.plans import profile as P
from peerlens.sources.tables import Sources
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_jvm_side_and_pruned(spark):
    src = Sources.from_parquet(spark, data_dir("sf0.001"))
    plan = plan_text(P.profile_rows(src, size_fill="1-25"))
    assert not any(node in plan for node in PYTHON_NODES)
    for unused in ("company_name", "created_at", "kit_name", "job_title", "posted_at", "invited_at", "paid_at",
                   "updated_at"):
        assert unused not in plan, unused
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("invitations.parquet" in s and "IsNotNull(account_id)" in s for s in scans)
    # Each large side table is scanned once.
    assert sum("invitations.parquet" in s for s in scans) == 1


def test_profile_without_row_numbers_does_not_number_wallets(spark):
    src = Sources.from_parquet(spark, data_dir("sf0.001"))
    plan = plan_text(P.account_profile(src))
    assert "Window" not in plan
    # Once for the balances, once for the accounts without a wallet, once for the number of wallets.
    assert sum("FileScan parquet" in line and "wallets.parquet" in line for line in plan.splitlines()) <= 3


def test_cleaned_accounts_are_built_once_for_the_rows(spark):
    src = Sources.from_parquet(spark, data_dir("sf0.001"))
    scans = lambda df, table: sum("FileScan parquet" in s and f"{table}.parquet" in s for s in plan_text(df).splitlines())
    once = scans(cleaning.clean_accounts(src.accounts, "1-25"), "accounts")
    assert scans(P.star_rows(src, size_fill="1-25"), "accounts") == once
    # A second time for the activity that goes to parents.
    assert scans(P.profile_rows(src, size_fill="1-25", numbered=False), "accounts") <= 2 * once


def test_feature_projection_is_jvm_side(spark):
    src = Sources.from_parquet(spark, data_dir("sf0.001"))
    rows = P.profile_rows(src, size_fill="1-25")
    fitted = FE.fit_features(rows)
    plan = plan_text(FE.apply_features(rows, fitted))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
