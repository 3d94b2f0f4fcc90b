"""Alerts, suppression, re-runs and withdrawals on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

from vigil.operators import alerts as a
from vigil.operators.payload import payload_violations
from vigil.operators.reconcile import hours_since
from vigil.plans import rule_jobs

DAY = dt.date(2026, 5, 4)
RULES = [SimpleNamespace(rule_code="R", rule_id=7, version=3, name="Rule R", suppress_days=5),
         SimpleNamespace(rule_code="S", rule_id=8, version=1, name="Rule S", suppress_days=0)]


def hits(spark, *pairs):
    return spark.createDataFrame([(*p, "c1" if p[1] == "a" else "gone", "CARD") for p in pairs],
                                 "rule_code string, account_id string, customer_id string, product_type string")


def alerts(spark, *rows):
    return spark.createDataFrame(list(rows), "alert_id long, rule_code string, account_id string, "
                                             "business_date date, delivery_id long")


def deliveries(spark, *rows):
    return spark.createDataFrame(list(rows), "delivery_id long, business_date date, revision int, status string")


def test_alerts_freeze_the_customer_and_name_the_rule_version(spark):
    customer = spark.createDataFrame([("c1", "Ada", "INDIVIDUAL", "FI", None)],
                                     "customer_id string, full_name string, customer_type string, country_code string, "
                                     "state_code string")
    rows = {r["account_id"]: r for r in a.build_alerts(hits(spark, ("R", "a"), ("S", "b")), RULES, customer, DAY).collect()}
    assert (rows["a"]["rule_id"], rows["a"]["rule_version"], rows["a"]["summary"]) == (7, 3, "Rule R")
    assert (rows["a"]["customer_name"], rows["a"]["customer_country"]) == ("Ada", "FI")
    assert rows["b"]["customer_name"] is None and rows["b"]["customer_id"] == "gone"


def test_suppression_covers_exactly_the_days_of_the_rule(spark):
    earlier = alerts(spark, *((i, rule, account, DAY - dt.timedelta(days=back), 1) for i, (rule, account, back) in
                              enumerate([("R", "first", 5), ("R", "before", 6), ("R", "same", 0), ("S", "off", 1)])))
    marked = a.mark_suppressed(hits(spark, ("R", "first"), ("R", "before"), ("R", "same"), ("S", "off"), ("S", "first")),
                               earlier, RULES, DAY)
    assert [(r["rule_code"], r["account_id"]) for r in marked.where("suppressed").collect()] == [("R", "first")]


def test_rerun_adds_only_what_was_not_published(spark):
    known = alerts(spark, (10, "R", "a", DAY, 1), (11, "R", "b", DAY, 2))
    sent = deliveries(spark, (1, DAY, 1, "READY"), (2, DAY, 2, "OPEN"))
    found = hits(spark, ("R", "a"), ("R", "b"), ("S", "a"))
    fresh = a.new_alerts(found, known, sent, DAY).orderBy("alert_id").collect()
    assert [(r["alert_id"], r["rule_code"], r["account_id"], r["delivery_id"], r["revision"]) for r in fresh] == [
        (12, "R", "b", 2, 2), (13, "S", "a", 2, 2)]
    closed = deliveries(spark, (1, DAY, 1, "CONFIRMED"), (2, DAY, 2, "MISMATCH"))
    assert [(r["alert_id"], r["delivery_id"], r["revision"]) for r in a.new_alerts(found, known, closed, DAY).collect()] \
        == [(12, 3, 3)]


def test_withdrawal_needs_a_published_alert_of_a_rule_that_ran(spark):
    known = alerts(spark, (1, "R", "gone", DAY, 1), (2, "R", "still", DAY, 1), (3, "T", "gone", DAY, 1),
                   (4, "R", "unsent", DAY, 2), (5, "R", "gone", DAY - dt.timedelta(days=1), 1))
    sent = deliveries(spark, (1, DAY, 1, "READY"), (2, DAY, 2, "OPEN"))
    events = a.withdrawals(hits(spark, ("R", "still")), known, sent, RULES, DAY)
    assert [r["alert_id"] for r in events.collect()] == [1]
    assert a.withdrawals(hits(spark, ("R", "still")), known, sent, RULES, DAY, events).count() == 0


def test_a_nested_key_does_not_stand_in_for_a_missing_one(spark):
    payload = json.dumps({"alert_id": 1, "evidence": {"summary": "x"}})
    found = {r["check"]: r["violations"] for r in
             payload_violations(spark.createDataFrame([(payload,), ("{",)], "payload string")).collect()}
    assert (found["missing_summary"], found["missing_evidence"], found["missing_alert_id"]) == (2, 1, 1)


def test_ages_ignore_changes_of_the_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(dt.datetime(2026, 10, 31, 12),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert float(rows.select(hours_since(dt.datetime(2026, 11, 1, 12), rows["t"])).first()[0]) == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def exported(transactions, **changes):
    """A payload without faults, made up for the tests."""
    payload = {"alert_id": 1, "business_date": "2026-05-04", "summary": "s", "delivery": {"id": 1, "revision": 1},
               "rule": {"code": "R", "name": "Rule", "version": 1}, "account": {"id": "a", "product_type": "CARD"},
               "customer": {"id": "c", "name": None}, "evidence": {}, "transactions": transactions}
    return json.dumps(payload | changes)


def test_every_check_of_transactions_counts(spark):
    good = {"transaction_id": "t", "posting_date": "2026-05-03", "txn_ts": None, "txn_type": "WIRE", "direction": "DEBIT", "amount": 1.5}
    payloads = [exported([good]), exported([]), exported([good] * 200), exported([good] * 201), exported([good, good | {"amount": 0}]),
                exported([good | {"direction": "debit"}]), exported([{k: v for k, v in good.items() if k != "txn_type"}]),
                exported([good], evidence=None)]
    found = {r["check"]: r["violations"] for r in payload_violations(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()}
    assert {c: n for c, n in found.items() if n} == {
        "too_many_transactions": 1, "transaction_amount_not_positive": 1, "transaction_direction_unknown": 1,
        "transaction_incomplete": 1, "evidence_not_object": 1}


def test_the_payload_check_reads_what_the_export_writes(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(rule_jobs, "payload_violations", lambda df: seen.extend(df.collect()))
    rule_jobs.payload_check(spark, sf001)
    linked = [json.loads(r["payload"])["transactions"] for r in seen]
    assert any(linked) and "revision" not in seen[0].asDict()
