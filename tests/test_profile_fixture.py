"""The hand-worked profile: every cleaning and roll-up rule on seven tiny tables."""

from peerlens.operators import features as FE
from peerlens.plans import profile as P
from tests.fixture import hand_sources


def by_account(df):
    return {r["account_id"]: r.asDict() for r in df.collect()}


def test_default_profile(spark):
    rows = by_account(P.account_profile(hand_sources(spark)))
    assert sorted(rows) == [1, 4, 7]
    a1, a4, a7 = rows[1], rows[4], rows[7]
    assert (a1["is_premium"], a4["is_premium"], a7["is_premium"]) == (1, 0, 1)
    assert (a1["subscription_status"], a4["subscription_status"], a7["subscription_status"]) == (0, 0, 1)
    assert (a1["company_size"], a4["company_size"], a7["company_size"]) == ("26-100", "101-500", "unknown")
    assert (a1["sub_user"], a4["sub_user"], a7["sub_user"]) == (1, 0, 0)
    assert (a1["wallet_amount"], a4["wallet_amount"], a7["wallet_amount"]) == (10.2, 0.0, 0.0)
    assert (a1["is_unlimited"], a4["is_unlimited"]) == (1, 0)
    assert (a1["subscription_sum"], a1["subscription_count"]) == (112.2, 4)
    assert a1["recorded_interview_count"] == 3
    assert (a1["live_interview_count"], a1["invites_count"], a1["interview_done"]) == (1, 1, 3)
    assert (a1["pre_recorded_kit_counts"], a1["jobs_posted"]) == (3, 2)
    assert (a4["live_interview_count"], a4["invites_count"], a4["jobs_posted"]) == (1, 1, 1)
    assert (a1["since_last_login"], a4["since_last_login"], a7["since_last_login"]) == (1, 4, 4)


def test_variant_profile(spark):
    rows = by_account(P.account_profile(hand_sources(spark), P.VARIANT_OPTIONS))
    assert rows[4]["wallet_amount"] == -3.0
    assert (rows[4]["live_interview_count"], rows[4]["invites_count"]) == (0, 0)
    default = by_account(P.account_profile(hand_sources(spark)))
    for key in (1, 7):
        assert rows[key] == default[key]


def test_features_of_fixture(spark):
    prof = P.profile_rows(hand_sources(spark))
    fitted = FE.fit_features(prof)
    assert fitted.categories == (1, 4) and fitted.width == 15
    feats = {r["account_id"]: r["features"] for r in FE.apply_features(prof, fitted).collect()}
    assert [feats[a][2] for a in (1, 4, 7)] == [1.0, 2.0, -1.0]
    sub_user = [round(feats[a][6], 4) for a in (1, 4, 7)]
    assert sub_user == [1.4142, -0.7071, -0.7071]


def test_lookup_of_a_child_is_empty(spark):
    prof = P.account_profile(hand_sources(spark))
    assert P.account_lookup(prof, 2).count() == 0
    assert P.account_lookup(prof, 1).count() == 1


def test_numbering_with_a_hot_key_matches_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(7, i) for i in range(0, 600, 2)] + [(k % 40, k) for k in range(1, 600, 2)] + [(3, None), (3, None)]
    df = spark.createDataFrame(rows, "account_id bigint, wallet_id bigint").repartition(5)
    got = P.number_within(df, "account_id", "wallet_id", piece_bits=6)
    w = Window.partitionBy("account_id").orderBy(F.col("wallet_id").asc_nulls_last())
    want = df.withColumn("row_no", F.row_number().over(w))
    key = ["account_id", "row_no"]
    a = sorted((r["account_id"], r["row_no"], r["wallet_id"]) for r in got.select(*key, "wallet_id").collect()
               if r["wallet_id"] is not None)
    b = sorted((r["account_id"], r["row_no"], r["wallet_id"]) for r in want.select(*key, "wallet_id").collect()
               if r["wallet_id"] is not None)
    assert a == b
    assert sorted(r["row_no"] for r in got.where("account_id = 3").collect())[-2:] == [
        r["row_no"] for r in want.where("account_id = 3").orderBy("row_no").collect()][-2:]
    assert got.count() == len(rows)


def test_numbering_does_not_depend_on_the_ranges(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(0, 40_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 997).cast("long").alias("account_id"),
        ((F.col("id") * 7919) % 1_000_003).alias("wallet_id"),
    )
    want = df.withColumn("row_no", F.row_number().over(Window.partitionBy("account_id").orderBy("wallet_id")))
    cols = ["account_id", "wallet_id", "row_no"]
    for piece_bits in (20, 14):
        got = P.number_within(df, "account_id", "wallet_id", piece_bits=piece_bits)
        assert got.count() == 40_000
        assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_numbering_keeps_null_keys_and_null_orders(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(None, 5), (None, 1), (None, None), (2, None), (2, 9), (2, 3)] + [(1, i) for i in range(-100, 100)]
    df = spark.createDataFrame(rows, "account_id bigint, wallet_id bigint").repartition(3)
    got = P.number_within(df, "account_id", "wallet_id", piece_bits=2)
    want = df.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy("account_id").orderBy(F.col("wallet_id").asc_nulls_last())),
    )
    cols = ["account_id", "wallet_id", "row_no"]
    assert got.count() == len(rows)
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
