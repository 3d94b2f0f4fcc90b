"""The versioned store, promotion side effects and the streaming jobs."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.plans import backtest_jobs, history_jobs, promotion_jobs, quality_jobs
from vigil.plans.detection_jobs import all_rule_hits
from vigil.session import new_work_dir
from vigil.sources.tables import Tables
from vigil.streaming import jobs as streams


def test_retention_is_idempotent_and_keeps_the_cutoff_day(spark, sf001):
    store = history_jobs.open_store(spark, sf001)
    first = history_jobs.purge(store, dt.date(2026, 10, 1))
    assert first.count() > 0 and all(r["posting_date"] < dt.date(2025, 8, 30) for r in first.collect())
    again = history_jobs.purge(store, dt.date(2026, 10, 1))
    assert again.count() == 0
    before = Tables(spark, sf001).read("mst_txn")
    kept = store.history()
    assert kept.agg(F.min("posting_date")).first()[0] >= dt.date(2025, 8, 30)
    assert kept.count() == before.where(F.col("posting_date") >= F.lit(dt.date(2025, 8, 30))).count()


def test_replacing_a_day_swaps_exactly_that_day(spark, sf001):
    tables = Tables(spark, sf001)
    batch = promotion_jobs.redelivered_batch(tables.read("load_batch"))
    day_rows = promotion_jobs.replace_day(spark, sf001, batch)
    staged = tables.read("stg_txn").where(F.col("batch_id") == batch)
    assert day_rows.count() == staged.count()
    assert {r["batch_id"] for r in day_rows.collect()} == {batch}


def test_backlog_stops_at_the_first_failure(spark, sf001):
    out = promotion_jobs.promote_backlog(spark, sf001).orderBy("business_date", "batch_id").collect()
    outcomes = [r["outcome"] for r in out]
    cut = outcomes.index("FAILED")
    assert all(o == "PROMOTED" for o in outcomes[:cut]) and all(o == "NOT_RUN" for o in outcomes[cut + 1:])


def test_staged_batch_stream_equals_the_batch_query_and_restarts_cleanly(spark, sf001):
    work = new_work_dir(spark, "staged-test")
    first = {r["batch_id"]: (r["staged_rows"], r["rejected_rows"])
             for r in streams.staged_batches(spark, sf001, work).collect()}
    again = streams.staged_batches(spark, sf001, work).collect()
    assert len(again) == len(first)
    loaded = {r["batch_id"] for r in Tables(spark, sf001).read("load_batch").where("status = 'LOADED'").collect()}
    rejects = {}
    for r in quality_jobs.txn_rejects(spark, sf001).collect():
        rejects[r["batch_id"]] = rejects.get(r["batch_id"], 0) + r["reject_count"]
    staged = Tables(spark, sf001).read("stg_txn").groupBy("batch_id").count().collect()
    expected = {r["batch_id"]: (r["count"], rejects.get(r["batch_id"], 0)) for r in staged if r["batch_id"] in loaded}
    assert first == expected


def test_delivery_stream_notifies_each_published_delivery_once(spark, sf001):
    work = new_work_dir(spark, "feed-test")
    once = streams.delivery_notifications(spark, sf001, work).collect()
    twice = streams.delivery_notifications(spark, sf001, work).collect()
    published = Tables(spark, sf001).read("alert_delivery").where("status <> 'OPEN'").count()
    assert len(once) == len(twice) == published


def test_multi_rule_scan_is_stable(spark, sf001):
    a = sorted(tuple(r) for r in all_rule_hits(spark, sf001).collect())
    b = sorted(tuple(r) for r in all_rule_hits(spark, sf001).collect())
    assert a == b and len(a) > 0


def _given(tmp_path, folder, **changed):
    """The folder's tables by link, but for those written anew."""
    import os
    for name in os.listdir(folder):
        if name.endswith(".parquet") and name[:-8] not in changed:
            os.symlink(f"{folder}/{name}", tmp_path / name)
    for name, df in changed.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_a_batch_that_finishes_loading_later_is_judged_by_a_later_run(spark, sf001, tmp_path):
    ledger = Tables(spark, sf001).read("load_batch")
    late = ledger.where("status = 'LOADED'").agg(F.min("batch_id")).first()[0]
    loading = ledger.withColumn("status", F.when(F.col("batch_id") == late, "LOADING").otherwise(F.col("status")))
    before = _given(tmp_path, sf001, load_batch=loading)
    work = new_work_dir(spark, "late-batch")
    first = {r["batch_id"] for r in streams.staged_batches(spark, before, work).collect()}
    # same rows, so the stream itself has nothing new to read
    (tmp_path / "load_batch.parquet").rename(tmp_path / "old_ledger")
    ledger.write.parquet(str(tmp_path / "load_batch.parquet"))
    second = [r["batch_id"] for r in streams.staged_batches(spark, before, work).collect()]
    assert late not in first and sorted(second) == sorted(first | {late})


def test_jobs_that_share_a_store_see_each_others_changes(spark, sf001):
    spark.conf.set("spark.vigil.store", new_work_dir(spark, "shared"))
    try:
        assert history_jobs.retention(spark, sf001).count() > 0
        assert history_jobs.retention(spark, sf001).count() == 0
        batch = promotion_jobs.redelivered_batch(Tables(spark, sf001).read("load_batch"))
        day_rows = promotion_jobs.replace_day(spark, sf001, batch).count()
        now = Tables(spark, sf001)
        assert now.read("mst_txn").where(F.col("batch_id") == batch).count() == day_rows > 0
        assert now.read("stg_txn").where(F.col("batch_id") == batch).count() == 0
        assert now.read("load_batch").where(F.col("batch_id") == batch).first()["status"] == "PROMOTED"
    finally:
        spark.conf.unset("spark.vigil.store")


def test_a_promotion_that_stops_halfway_changes_nothing(spark, sf001, monkeypatch):
    store = history_jobs.open_store(spark, sf001)
    tables = Tables(spark, sf001)
    batch = promotion_jobs.redelivered_batch(tables.read("load_batch"))
    monkeypatch.setattr(store, "clean_staged", lambda ids: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        promotion_jobs.promote_one(store, tables, batch, dt.datetime(2026, 10, 2, 9))
    for seen in (store, history_jobs.open_store(spark, sf001, store.root)):
        assert seen.history().where(F.col("batch_id") == batch).count() == 0
        assert seen.table("load_batch").where(F.col("batch_id") == batch).first()["status"] == "LOADED"


def test_a_stopped_backfill_repeats_and_loses_nothing(spark, sf001):
    out = new_work_dir(spark, "backfill-test")
    first, middle, last = (dt.date(2026, 9, d) for d in (25, 27, 29))
    whole = sorted(tuple(r) for r in backtest_jobs.backfill(spark, sf001, first, last).collect())
    backtest_jobs.backfill(spark, sf001, first, middle, out)
    # what a write leaves behind that stopped before its end: rows without a success marker
    spark.createDataFrame([("X", "X")], "rule_code string, account_id string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/part=2026-09-28_2026-09-29_stopped/business_date=2026-09-29")
    assert sorted(tuple(r) for r in backtest_jobs.backfill(spark, sf001, first, last, out).collect()) == whole
