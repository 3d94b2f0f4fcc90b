"""Nights and re-runs on stored state: what one run stores, the next one sees."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from vigil.operators.alerts import fold_new_alerts, published_alerts

NOW = dt.datetime(2026, 10, 2, 9)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def steps(store):
    log = store.added("nightly_run").orderBy("run_id").collect()
    assert len({r["run_id"] for r in log}) == len(log)
    return [(r["batch_id"], r["step"], r["status"]) for r in log]


def test_an_alert_added_for_one_date_suppresses_the_next(spark):
    day = dt.date(2026, 5, 4)
    rules = [SimpleNamespace(rule_code="R", suppress_days=3), SimpleNamespace(rule_code="S", suppress_days=0)]
    hits = spark.createDataFrame([(r, a, day + dt.timedelta(days=k)) for r, a, days in [
        ("R", "often", range(8)), ("S", "often", range(3)), ("R", "before", range(3)), ("R", "known", range(3))] for k in days],
        "rule_code string, account_id string, business_date date")
    alerts = spark.createDataFrame([(1, "R", "before", day - dt.timedelta(days=2), 9), (2, "R", "known", day, 9)],
                                   "alert_id long, rule_code string, account_id string, business_date date, delivery_id long")
    sent = spark.createDataFrame([(9, "READY")], "delivery_id long, status string")
    found = {(r["rule_code"], r["account_id"], (r["business_date"] - day).days) for r in fold_new_alerts(hits, alerts, sent, rules).collect()}
    assert found == {("R", "often", 0), ("R", "often", 4), ("S", "often", 0), ("S", "often", 1), ("S", "often", 2), ("R", "before", 2)}
