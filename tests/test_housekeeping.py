"""Cleaning finished batches and reopening crashed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from vigil.plans import history_jobs, reconcile_jobs
from vigil.plans.promotion_jobs import BatchRefused, clean_and_reopen, promote_one, reopen_batches
from vigil.session import new_work_dir
from vigil.sources.tables import Tables

NOW = dt.datetime(2026, 10, 2, 9)

CLEAN_AND_REOPEN_SQL = """
WITH todo AS (
  SELECT batch_id, CASE WHEN status = 'PROMOTING' THEN 'REOPENED' ELSE 'CLEANED' END AS action,
         CASE status WHEN 'PROMOTING' THEN 'LOADED' WHEN 'PROMOTED' THEN 'CLEANED' ELSE status END AS status
  FROM load_batch WHERE cleaned_ts IS NULL AND (status IN ('FAILED', 'PROMOTED')
    OR status = 'PROMOTING' AND loaded_ts < TIMESTAMP '2026-10-02 07:00:00'))
SELECT *, (SELECT count(*) FROM stg_txn s WHERE s.batch_id = t.batch_id AND action = 'CLEANED'),
       (SELECT count(*) FROM stg_account s WHERE s.batch_id = t.batch_id AND action = 'CLEANED'),
       (SELECT count(*) FROM stg_customer s WHERE s.batch_id = t.batch_id AND action = 'CLEANED')
FROM todo t
"""


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    root = new_work_dir(spark, "clean")
    found = sorted(tuple(r) for r in clean_and_reopen(spark, sf001, NOW, root).collect())
    return found, history_jobs.open_store(spark, sf001, root)


def test_finished_batches_lose_their_staged_rows_and_no_others(spark, sf001, cleaned):
    found, store = cleaned
    assert found == sorted(duck(sf001, CLEAN_AND_REOPEN_SQL)[0])
    assert {r[1] for r in found} == {"CLEANED", "REOPENED"} and any(r[3] for r in found)
    gone = [r[0] for r in found if r[1] == "CLEANED"]
    given = Tables(spark, sf001).given("stg_txn")
    left = store.staged(given)
    assert left.where(F.col("batch_id").isin(gone)).isEmpty()
    assert left.count() == given.where(~F.col("batch_id").isin(gone)).count()
    assert clean_and_reopen(spark, sf001, NOW, store.root).collect() == []


def test_a_reopened_batch_can_be_promoted_and_a_cleaned_one_cannot_be_reopened(spark, sf001, cleaned):
    found, store = cleaned
    again = next(r[0] for r in found if r[1] == "REOPENED")
    outcome = promote_one(store, Tables(spark, sf001), again, NOW)
    row = store.table("load_batch").where(F.col("batch_id") == again).first()
    assert outcome.outcome == row["status"] and row["status"] in ("PROMOTED", "FAILED")
    for batch in (next(r[0] for r in found if r[1] == "CLEANED"), "no such batch"):
        with pytest.raises(BatchRefused, match=batch):
            reopen_batches(store, [batch])


def test_reopening_clears_what_the_failed_attempt_left(spark, sf001):
    store = history_jobs.open_store(spark, sf001, new_work_dir(spark, "reopen"))
    tables, batch = Tables(spark, sf001), "B20261003-01"  # far too few transactions
    for _ in range(2):
        assert promote_one(store, tables, batch, NOW).outcome == "FAILED"
        store.add_rows("reject_report", spark.createDataFrame([(batch, "TXN", "TXN-001", 1, ["x"], "made up")],
                                                              store.table("reject_report").schema))
        reopen_batches(store, [batch])
        row = store.table("load_batch").where(F.col("batch_id") == batch).first()
        assert (row["status"], row["error_msg"]) == ("LOADED", None)
        assert store.table("reject_report").where(F.col("batch_id") == batch).isEmpty()


class Killed(BaseException):
    """Stands for the end of the process."""


def test_a_killed_promotion_is_found_given_up_and_promoted_again(spark, sf001, monkeypatch):
    root, batch = new_work_dir(spark, "killed"), "B20260930-02"

    def killed(ids):
        raise Killed

    store, tables = history_jobs.open_store(spark, sf001, root), Tables(spark, sf001)
    before = store.history().count()
    store.clean_staged = killed
    with pytest.raises(Killed):
        promote_one(store, tables, batch, NOW)
    store = history_jobs.open_store(spark, sf001, root)
    assert store.history().count() == before
    assert store.table("load_batch").where(F.col("batch_id") == batch).first()["status"] == "PROMOTING"
    assert store.leftovers(dt.timedelta(minutes=120)).isEmpty()  # it may still run
    monkeypatch.setattr("vigil.operators.health.STUCK_MINUTES", 0)
    spark.conf.set("spark.vigil.store", root)
    try:
        def found():
            return [(r["subject"], r["severity"]) for r in reconcile_jobs.health_report(spark, sf001, NOW).where("check = 'LEFTOVER_DATA'").collect()]

        assert found() == [(batch, "WARN")]
        reopen_batches(store, [batch])
        assert found() == []
        assert promote_one(store, tables, batch, NOW).outcome == "PROMOTED"
        assert found() == []
    finally:
        spark.conf.unset("spark.vigil.store")
    assert not store.history().where(F.col("batch_id") == batch).isEmpty()
