"""Stored artifacts: reuse when current, rebuild when stale, partial or asked to."""

import os

import pytest
from pyspark.sql import functions as F

from peerlens.plans.lookalike import LookalikeJob
from peerlens.sources.store import TableStore
from peerlens.operators import training as TR
from tests.helpers import data_dir


def test_store_accepts_only_complete_current_tables(spark, scratch):
    store = TableStore(spark, scratch)
    built = []

    def build():
        built.append(1)
        return spark.range(10).withColumnRenamed("id", "x")

    assert store.get_or_build("t", "fp1", build).count() == 10
    assert store.get_or_build("t", "fp1", build).count() == 10
    assert len(built) == 1
    store.get_or_build("t", "fp2", build)
    assert len(built) == 2
    store.get_or_build("t", "fp2", build, refresh=True)
    assert len(built) == 3
    # A write that never committed its marker is invisible to readers.
    spark.range(3).write.parquet(os.path.join(scratch, "u", "data-orphan"))
    assert store.load("u", "fp") is None


def test_materialized_profile_and_fit_once(spark, scratch):
    base = data_dir("sf0.001")
    job = LookalikeJob.from_parquet(spark, base, store_root=scratch)
    first = job.profile().toPandas()
    marker = job.store.marker(f"profile-{job._opt}")
    again = LookalikeJob.from_parquet(spark, base, store_root=scratch)
    assert again.store.marker(f"profile-{again._opt}") == marker
    assert again.profile().count() == len(first)
    with pytest.raises(FileNotFoundError):
        again.stored_statistics(required=True)
    fitted = again.fit_statistics()
    assert again.stored_statistics().statistics == fitted.statistics


def test_refresh_replaces_only_changed_accounts(spark, scratch):
    base = data_dir("sf0.001")
    fast = TR.TrainSettings(max_epochs=3)
    job = LookalikeJob.from_parquet(spark, base, store_root=scratch, train_settings=fast)
    first = {(r["account_id"], r["row_no"]): list(r["embedding"]) for r in job.refresh_embeddings().collect()}
    assert len(first) == job.profile_rows().count()
    # Same profile: the live table is unchanged.
    second = {(r["account_id"], r["row_no"]): list(r["embedding"]) for r in job.refresh_embeddings().collect()}
    assert second == first
    # Change one account's rows and drop another: only those change, the rest is kept.
    rows = job.profile_rows()
    ids = sorted({k[0] for k in first})
    changed, dropped = ids[0], ids[1]
    edited = rows.where(F.col("account_id") != dropped).withColumn(
        "jobs_posted", F.when(F.col("account_id") == changed, F.col("jobs_posted") + 7).otherwise(F.col("jobs_posted")))
    job.profile_rows = lambda refresh=False: edited
    third = {(r["account_id"], r["row_no"]): list(r["embedding"]) for r in job.refresh_embeddings().collect()}
    assert {k[0] for k in third} == set(ids) - {dropped}
    for key, value in third.items():
        if key[0] != changed:
            assert value == first[key]
    assert any(third[k] != first[k] for k in third if k[0] == changed)


def test_changed_source_files_rebuild_the_profile(spark, scratch):
    import shutil

    import pyarrow.parquet as pq

    from peerlens.sources.tables import TABLE_NAMES

    base = f"{scratch}/tables"
    os.makedirs(base)
    for name in TABLE_NAMES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{base}/{name}.parquet")
    store = f"{scratch}/store"
    first = LookalikeJob.from_parquet(spark, base, store_root=store)
    before = first.profile().count()
    kits_before = first.profile().agg(F.sum("pre_recorded_kit_counts")).first()[0]
    marker = first.store.marker(f"profile-{first._opt}")
    kits = pq.read_table(f"{base}/kits.parquet")
    pq.write_table(kits.slice(0, kits.num_rows // 2), f"{base}/kits.parquet")
    second = LookalikeJob.from_parquet(spark, base, store_root=store)
    assert second.source_fingerprint != first.source_fingerprint
    assert second.profile().count() == before
    assert second.store.marker(f"profile-{second._opt}")["seq"] != marker["seq"]
    assert second.profile().agg(F.sum("pre_recorded_kit_counts")).first()[0] < kits_before


def test_only_the_newest_complete_marker_counts(spark, scratch):
    from peerlens.sources.store import MARKER, newest_marker

    assert newest_marker(spark, f"{scratch}/none") is None
    for seq, text in (("01", '{"seq": "01"}'), ("02", '{"seq": "02"}'), ("03", '{"se')):
        os.makedirs(f"{scratch}/{MARKER}-{seq}")
        with open(f"{scratch}/{MARKER}-{seq}/part-0", "w") as out:
            out.write(text)
    os.makedirs(f"{scratch}/{MARKER}-04/_temporary")
    assert newest_marker(spark, scratch) == {"seq": "02"}


def test_any_source_is_reused_while_its_rows_are_the_same(spark, scratch):
    from dataclasses import replace

    from peerlens.sources.tables import Sources

    fast = TR.TrainSettings(max_epochs=2)
    read = Sources.from_parquet(spark, data_dir("sf0.001"))
    first = LookalikeJob.from_sources(spark, read, scratch, train_settings=fast)
    ids = [r[0] for r in first.profile().select("account_id").distinct().orderBy("account_id").limit(3).collect()]
    found = sorted(tuple(r) for r in first.recommend(ids).collect())
    assert found
    moved = replace(read, invitations=read.invitations.repartition(5), kits=read.kits.orderBy("kit_name"))
    again = LookalikeJob.from_sources(spark, moved, scratch, train_settings=fast)
    assert sorted(tuple(r) for r in again.recommend(ids).collect()) == found
    for name in (f"profile-{first._opt}", f"model-{first._opt}", f"embeddings-{first._opt}"):
        assert again.store.marker(name) == first.store.marker(name)
    # A repeated row is another table, though it adds nothing new.
    twice = replace(read, invitations=read.invitations.union(read.invitations.limit(1)))
    assert LookalikeJob.from_sources(spark, twice, scratch).source_fingerprint != first.source_fingerprint


def test_stored_weights_give_equal_codes_in_a_new_store(spark, scratch):
    from peerlens.sources.store import TableStore

    job = LookalikeJob.from_parquet(spark, data_dir("sf0.001"), store_root=scratch, train_settings=TR.TrainSettings(max_epochs=2))
    params, features = job.model(), job.features()
    store = TableStore(spark, scratch)
    stored = TR.params_from_frame(store.load(f"model-{job._opt}", job.model_fingerprint))
    assert len(stored) == len(params) and all((a == b).all() for a, b in zip(stored, params))
    codes = lambda weights: {(r["account_id"], r["row_no"]): r["code"] for r in TR.encode_rows(features, weights).collect()}
    assert codes(stored) == codes(params)
    assert store.load(f"model-{job._opt}", "another fingerprint") is None
