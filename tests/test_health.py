"""Health findings and the night overview on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
from vigil.operators.health import failed_rules, health_findings, night_status

D1, D2, D3 = (dt.date(2026, 9, d) for d in (28, 29, 30))
T = dt.datetime(2026, 9, 30, 1)


def logs(spark):
    runs = spark.createDataFrame([(1, "A", D1, "FAILED", T), (2, "A", D1, "SUCCESS", T), (3, "B", D1, "SUCCESS", T),
                                  (4, "B", D1, "FAILED", T), (5, "C", D2, "FAILED", T), (6, "C", D2, "RUNNING", T)],
                                 "run_id long, rule_code string, business_date date, status string, started_ts timestamp_ntz")
    nights = spark.createDataFrame([(1, D1, "PROMOTE", "FAILED"), (2, D1, "PROMOTE", "SKIPPED"), (3, D1, "DETECT", "SUCCESS"),
                                    (4, D2, "PROMOTE", "SUCCESS"), (5, D2, "DETECT", "SUCCESS"), (6, D2, "DETECT", "FAILED")],
                                   "run_id long, business_date date, step string, status string")
    return runs, nights


def test_only_rules_without_a_later_success_are_failed(spark):
    assert sorted(r["run_id"] for r in failed_rules(logs(spark)[0]).collect()) == [4, 5]


def test_night_status(spark):
    runs, nights = logs(spark)
    ledger = spark.createDataFrame([(D1,), (D1,), (D2,), (D3,), (dt.date(2026, 8, 1),)], "business_date date")
    deliveries = spark.createDataFrame([(7, D1, 1, "CONFIRMED"), (8, D1, 2, "OPEN")],
                                       "delivery_id long, business_date date, revision int, status string")
    got = sorted(tuple(r) for r in night_status(ledger, nights, runs, deliveries, D3).collect())
    assert got == [(D1, "SKIPPED", "SUCCESS", None, True, ["B"], "OPEN"), (D2, "SUCCESS", "FAILED", None, False, ["C"], None),
                   (D3, None, None, None, False, [], None)]


def test_every_health_check_at_its_limit(spark):
    now = dt.datetime(2026, 10, 1, 9)

    def ago(**kw):
        return now - dt.timedelta(**kw)

    def findings(business_date, **changed):
        given = {
            "ledger": ([("B1", "PROMOTING", ago(minutes=121)), ("B2", "PROMOTING", ago(minutes=120)), ("B3", "LOADED", ago(days=9))],
                       "batch_id string, status string, loaded_ts timestamp_ntz"),
            "alerts": ([(1, 10, None, ago(hours=25)), (2, 11, None, ago(hours=25)), (3, 10, now, ago(hours=25)), (4, 10, None, ago(hours=24)),
                        (5, 12, None, ago(hours=25)), (6, 13, None, ago(hours=25))],
                       "alert_id long, delivery_id long, handed_off_ts timestamp_ntz, created_ts timestamp_ntz"),
            "deliveries": ([(10, D1, "MISMATCH", ago(days=2)), (11, D1, "READY", ago(hours=13)), (14, D1, "READY", ago(hours=12)),
                            (12, D2, "OPEN", None), (13, D1, "CONFIRMED", ago(days=2))],
                           "delivery_id long, business_date date, status string, ready_ts timestamp_ntz"),
            "notices": ([(20, 10, 2, "OPEN", ago(hours=25), "x"), (21, 10, 1, "OPEN", ago(hours=24), "x"), (22, 10, 1, "RESOLVED", ago(days=3), "x")],
                        "action_id long, delivery_id long, alert_count int, status string, rejected_ts timestamp_ntz, reason string"),
            "gaps": ([(D1,), (D3,)], "posting_date date")} | changed
        frames = {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in given.items()}
        runs, nights = logs(spark)
        return sorted((r["check"], r["subject"], r["severity"]) for r in health_findings(
            **frames, runs=runs, nights=nights, business_date=business_date, now=now).collect())

    open_ = [("ALERT_BACKLOG", "2", "WARN"), ("ALERT_REJECTED", "20:10", "CRITICAL"), ("ALERT_REJECTED", "21:10", "WARN"),
             ("DELIVERY_MISMATCH", "10", "CRITICAL"), ("DELIVERY_NOT_CONFIRMED", "11", "CRITICAL"),
             ("MISSING_POSTING_DAYS", "2", "WARN"), ("RULE_FAILED", "B:2026-09-28", "CRITICAL"),
             ("RULE_FAILED", "C:2026-09-29", "CRITICAL"), ("STUCK_BATCH", "B1", "CRITICAL")]
    assert findings(D1) == open_
    missing = [("DELIVERY_NOT_PUBLISHED", "2026-09-29", "CRITICAL"), ("NIGHTLY_INCOMPLETE", "2026-09-29", "CRITICAL")]
    assert findings(D2) == sorted(open_ + missing)
    quiet = findings(D1, gaps=([], "posting_date date"), notices=([], "action_id long, delivery_id long, alert_count int, status string, "
                                                                      "rejected_ts timestamp_ntz, reason string"))
    assert quiet == [f for f in open_ if f[0] not in ("MISSING_POSTING_DAYS", "ALERT_REJECTED")]
