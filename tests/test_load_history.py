"""Loading many days at once against promoting them one by one, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from vigil.plans import load_jobs
from vigil.plans.promotion_jobs import promote_one
from vigil.session import new_work_dir
from vigil.sources.schemas import SCHEMAS
from vigil.sources.store import Store
from vigil.sources.tables import STORED

NOW, DAY = dt.datetime(2026, 10, 2, 9), dt.date(2026, 3, 2)
#: Ids per posting day.  Day 1 repeats an id of day 0 and fails, so day 2 may
#: have one of its ids; day 5 is short; day 6 repeats an id of day 3, day 7 one of day 3 that is too old.
IDS = [["a", "b", "c", "d", "e"], ["f", "g", "h", "a"], ["f", "i", "j", "k"], ["l", "m", "n", "o"], ["p", "q", "r", "s"],
       ["t"], ["u", "v", "w", "x", "l", "l"], ["l", "y", "z", "1", "2"]]


def table(spark, name, rows):
    names = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def feeds(spark, bad_account=False):
    from decimal import Decimal
    batch = [f"H{i}" for i in range(len(IDS))]
    return {
        "stg_txn": table(spark, "stg_txn", [
            {"transaction_id": t, "account_id": "A", "txn_type": "WIRE", "direction": "DEBIT", "amount": Decimal(5), "currency": "EUR",
             "txn_ts": dt.datetime(2026, 3, 1), "posting_date": DAY + dt.timedelta(days=i), "batch_id": batch[i]}
            for i, ids in enumerate(IDS) for t in ids]),
        "stg_account": table(spark, "stg_account", [
            {"stg_id": 1, "account_id": "A", "primary_customer_id": "nobody" if bad_account else "C", "product_type": "CARD",
             "status": "ACTIVE", "open_date": DAY, "batch_id": batch[0]}]),
        "stg_customer": table(spark, "stg_customer", [
            {"stg_id": 1, "customer_id": "C", "customer_type": "INDIVIDUAL", "full_name": "Made Up", "batch_id": batch[0]}]),
        "load_batch": table(spark, "load_batch", [
            {"batch_id": b, "business_date": DAY + dt.timedelta(days=i + 1), "status": "LOADED"} for i, b in enumerate(batch)]),
        "ref_txn_type": spark.createDataFrame([("WIRE", "N", None)], SCHEMAS["ref_txn_type"])}


def store_with(spark, **tables):
    base = {name: tables.get(name, spark.createDataFrame([], SCHEMAS[name])) for name in STORED}
    return Store(spark, new_work_dir(spark, "load"), spark.createDataFrame([], SCHEMAS["mst_txn"]), base)


def content(store):
    ledger = store.table("load_batch").where("status != 'LOADED'").select("batch_id", "business_date", "status", "error_msg", "txn_promoted_cnt")
    return [sorted(map(str, map(tuple, df.collect()))) for df in (
        ledger, store.history().select("transaction_id", "posting_date", "batch_id"), store.table("mst_account"),
        store.table("mst_customer"), store.table("reject_report"))]


@pytest.fixture(scope="module")
def one_by_one(spark):
    given = feeds(spark)
    store, seen = store_with(spark, load_batch=given["load_batch"]), SimpleNamespace(read=given.__getitem__)
    return [promote_one(store, seen, f"H{i}", NOW) for i in range(len(IDS))], content(store)


def test_all_days_at_once_end_like_one_after_another(spark, one_by_one):
    expected, stored = one_by_one
    store = store_with(spark)
    found = load_jobs.load_history(store, feeds(spark), ("WIRE",), NOW).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["outcome"], r["reason"]) for r in found] == [(o.batch_id, o.outcome, o.reason) for o in expected]
    assert [r["reason"] for r in found] == [None, "REJECTS", None, None, None, "VOLUME", "REJECTS", None]
    assert [r["rejected_rows"] for r in found] == [0, 1, 0, 0, 0, 0, 4, 0]
    assert content(store) == stored
    staged = store.staged(feeds(spark)["stg_txn"]).select("batch_id").distinct().collect()
    assert {r[0] for r in staged} == {"H1", "H5", "H6"}


def test_days_with_missing_and_blank_ids_end_like_one_after_another(spark, monkeypatch):
    monkeypatch.setitem(globals(), "IDS", [["a", "b"], ["c", None, None, "", ""], ["", "a", "d"], ["e", "f"]])
    given = feeds(spark)
    alone, seen = store_with(spark, load_batch=given["load_batch"]), SimpleNamespace(read=given.__getitem__)
    expected = [promote_one(alone, seen, f"H{i}", NOW) for i in range(len(IDS))]
    store = store_with(spark)
    found = load_jobs.load_history(store, given, ("WIRE",), NOW).orderBy("batch_id").collect()
    assert [(r["outcome"], r["reason"]) for r in found] == [(o.outcome, o.reason) for o in expected]
    assert content(store) == content(alone)


def test_only_ids_on_several_rows_are_grouped_by_batch(spark, monkeypatch):
    group, given = load_jobs.repeated_ids, []
    monkeypatch.setattr(load_jobs, "repeated_ids", lambda txn, days: given.append(txn) or group(txn, days))
    load_jobs.load_history(store_with(spark), feeds(spark), ("WIRE",), NOW)
    assert sorted(r["transaction_id"] for r in given[0].collect()) == ["a", "a", "f", "f", "l", "l", "l", "l"]


def test_rows_are_not_shuffled_to_look_up_their_posting_day(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(load_jobs, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or 1 / 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        with pytest.raises(ZeroDivisionError):
            load_jobs.load_history(store_with(spark), feeds(spark), ("WIRE",), NOW)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.findall(r"(\w+) \[batch_id#\d+\], \[batch_id#\d+\], LeftOuter", plans[0]) == ["BroadcastHashJoin"]


def test_a_stopped_load_goes_on_with_the_days_left(spark, one_by_one, monkeypatch):
    store = store_with(spark)
    monkeypatch.setattr(load_jobs, "COMMIT_DAYS", 2)
    write, calls = store.write_days, []
    monkeypatch.setattr(store, "write_days", lambda *a: calls.append(a) or (write(*a) if len(calls) != 2 else 1 / 0))
    with pytest.raises(ZeroDivisionError):
        load_jobs.load_history(store, feeds(spark), ("WIRE",), NOW)
    assert {r[0] for r in store.history().select("batch_id").distinct().collect()} == {"H0", "H2"}
    load_jobs.load_history(store, feeds(spark), ("WIRE",), NOW)
    assert content(store) == one_by_one[1]


def test_nothing_is_tried_if_the_batch_with_the_masters_fails(spark):
    store = store_with(spark)
    found = load_jobs.load_history(store, feeds(spark, bad_account=True), ("WIRE",), NOW).orderBy("batch_id").collect()
    assert [r["outcome"] for r in found] == ["FAILED"] + ["NOT_RUN"] * 7 and found[0]["rejected_rows"] == 1
    assert store.history().where(F.lit(True)).isEmpty()
    assert store.table("reject_report").select("entity", "rule_id").collect() == [("ACCOUNT", "ACC-003")]
