"""Validation rules, the reject report and the batch verdict on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vigil.operators import quality as q
from vigil.sources.schemas import SCHEMAS

DAY = dt.date(2026, 5, 4)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def txn(transaction_id, **changes):
    return {"transaction_id": transaction_id, "account_id": "held", "txn_type": "FEE", "direction": "DEBIT",
            "amount": Decimal("0.01"), "currency": "EUR", "txn_ts": dt.datetime(2026, 5, 4, 23), "posting_date": DAY,
            "batch_id": "one"} | changes


def txn_violations(spark, rows, with_keys=True):
    days = spark.createDataFrame([("one", DAY), ("two", DAY), ("idle", DAY + dt.timedelta(days=1))],
                                 "batch_id string, p date")
    history = [{"transaction_id": f"back-{k}", "posting_date": DAY - dt.timedelta(days=k)} for k in range(5)]
    return q.txn_violations(table(spark, "stg_txn", rows),
                            table(spark, "stg_account", [{"account_id": "fresh", "batch_id": "one"}]),
                            table(spark, "mst_account", [{"account_id": "held"}]), table(spark, "mst_txn", history),
                            ["FEE"], days, with_keys=with_keys)


def counts(violations):
    return {(r["batch_id"], r["rule_id"]): r["reject_count"] for r in q.reject_counts(violations).collect()}


@pytest.mark.parametrize("with_keys", [True, False])
def test_transaction_rules(spark, with_keys):
    rows = [
        txn("fine"), txn("new account", account_id="fresh"),
        txn("account of another batch", account_id="fresh", batch_id="two"),
        txn(None, amount=None), txn(None), txn("  "),
        txn("no time", txn_ts=None), txn("no day", posting_date=None),
        txn("nothing", amount=Decimal(0)), txn("negative", amount=Decimal(-1)),
        txn("case", direction="debit"), txn("type", txn_type="fee"), txn("no type", txn_type=None),
        txn("currency", currency=" "), txn("late", posting_date=DAY - dt.timedelta(days=1)),
        txn("nobody", account_id=None), txn("stranger", account_id="x"), txn("stranger too", account_id="x"),
        txn("thrice"), txn("thrice"), txn("thrice"), txn("thrice", batch_id="two"),
        *(txn(f"back-{k}") for k in range(5)),
    ]
    assert counts(txn_violations(spark, rows, with_keys)) == {
        ("one", "TXN-001"): 3, ("one", "TXN-002"): 3, ("one", "TXN-003"): 2, ("one", "TXN-004"): 2,
        ("one", "TXN-005"): 1, ("one", "TXN-006"): 2, ("one", "TXN-007"): 1, ("one", "TXN-008"): 3,
        ("one", "TXN-009"): 3, ("one", "TXN-010"): 1, ("two", "TXN-002"): 1}


def test_customer_and_account_rules(spark):
    customers = table(spark, "stg_customer", [
        {"batch_id": "one", "customer_id": i, "customer_type": kind, "full_name": name}
        for i, kind, name in [("c1", "INDIVIDUAL", "Ada"), (" ", "?", None), ("c2", "person", "Bo"),
                              ("c3", "ORGANIZATION", " ")]])
    assert counts(q.customer_violations(customers)) == {
        ("one", "CUS-001"): 1, ("one", "CUS-002"): 1, ("one", "CUS-003"): 1}
    fine = {"batch_id": "one", "account_id": "a", "product_type": "CARD", "primary_customer_id": "c1",
            "open_date": DAY, "status": "ACTIVE"}
    accounts = table(spark, "stg_account", [
        fine, fine | {"primary_customer_id": "old"}, fine | {"account_id": None}, fine | {"product_type": "card"},
        fine | {"open_date": None, "status": None}, fine | {"status": "open"},
        fine | {"primary_customer_id": None}, fine | {"batch_id": "two"}])
    assert counts(q.account_violations(accounts, customers, table(spark, "mst_customer", [{"customer_id": "old"}]))) == {
        ("one", "ACC-001"): 1, ("one", "ACC-002"): 1, ("one", "ACC-003"): 1, ("one", "ACC-004"): 1,
        ("one", "ACC-005"): 1, ("two", "ACC-003"): 1}


def test_report_counts_all_rows_and_samples_the_smallest_keys(spark):
    rows = [txn(f"k{i:03}", currency=None) for i in range(120)] + [txn("k000", currency=None)] \
        + [txn(None)] + [txn("s2", account_id="x"), txn("s1", account_id="x")]
    report = {r["rule_id"]: r for r in q.reject_report(txn_violations(spark, rows), "TXN").collect()}
    assert {k: r["reject_count"] for k, r in report.items()} == {"TXN-001": 1, "TXN-002": 2, "TXN-007": 121, "TXN-008": 2}
    assert report["TXN-007"]["sample"] == [f"k{i:03}" for i in range(100)]
    assert report["TXN-001"]["sample"] == []
    assert report["TXN-002"]["sample"] == ["s1", "s2"]


def test_verdict_names_the_first_reason(spark):
    volume = spark.createDataFrame([("empty", 0, "FAIL"), ("bad", 9, "FAIL"), ("small", 9, "FAIL"), ("big", 9, "WARN")],
                                   "batch_id string, staged_txn long, verdict string")
    rejected = spark.createDataFrame([("bad", 2), ("empty", 1)], "batch_id string, rejected_rows long")
    assert {tuple(r) for r in q.batch_verdicts(volume, rejected).collect()} == {
        ("empty", "FAILED", "EMPTY", 1), ("bad", "FAILED", "REJECTS", 2), ("small", "FAILED", "VOLUME", 0),
        ("big", "PROMOTED", None, 0)}
