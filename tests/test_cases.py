"""Case files on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.test_store_and_streams import _given
from vigil.operators.cases import case_summary, case_timeline
from vigil.plans import case_jobs
from vigil.session import new_work_dir
from vigil.sources.tables import Tables

DAY = dt.date(2026, 5, 4)
AT = dt.datetime(2026, 5, 4, 9)


def test_a_transaction_of_several_alerts_is_in_the_case_once(spark):
    alerts = spark.createDataFrame(
        [(1, "c1", "R", "a", "CARD", AT), (2, "c1", "S", "b", "LOAN", AT + dt.timedelta(days=1)), (3, "c2", "R", "b", "LOAN", AT),
         (4, "c3", "R", "d", "CARD", AT)],
        "alert_id long, customer_id string, rule_code string, account_id string, product_type string, added_ts timestamp_ntz")
    links = spark.createDataFrame([(2, "t1", DAY), (1, "t1", DAY), (1, "t0", DAY), (3, "t1", DAY), (1, "purged", DAY), (1, "t0", DAY)],
                                  "alert_id long, transaction_id string, posting_date date")
    txn = spark.createDataFrame(
        [("t1", DAY, AT, "a", "WIRE", "DEBIT", Decimal(5), "EUR", None), ("t0", DAY, AT, "a", "WIRE", "CREDIT", Decimal(7), "EUR", "x"),
         ("t0", DAY + dt.timedelta(days=1), AT, "a", "WIRE", "CREDIT", Decimal(9), "EUR", "x")],
        "transaction_id string, posting_date date, txn_ts timestamp_ntz, account_id string, txn_type string, direction string, "
        "amount decimal(19,4), currency string, counterparty_name string")
    timeline = case_timeline(alerts, links, txn)
    assert sorted((r["customer_id"], r["position"], r["transaction_id"], r["alert_ids"], r["rule_codes"]) for r in timeline.collect()) == [
        ("c1", 1, "t0", [1], ["R"]), ("c1", 2, "t1", [1, 2], ["R", "S"]), ("c2", 1, "t1", [3], ["R"])]
    cases = {r["customer_id"]: r for r in case_summary(alerts, timeline).collect()}
    one, bare = cases["c1"], cases["c3"]
    assert (one["opened_ts"], one["alert_count"], one["account_ids"], one["product_types"], one["txn_count"]) == (
        AT, 2, ["a", "b"], ["CARD", "LOAN"], 2)
    assert (one["first_day"], one["last_day"], one["total_in"], one["total_out"]) == (DAY, DAY, 7, 5)
    assert (bare["alert_count"], bare["txn_count"], bare["first_day"], bare["total_in"]) == (1, 0, None, 0)


def test_later_deliveries_join_the_cases_and_nothing_is_added_twice(spark, sf001, tmp_path):
    root = new_work_dir(spark, "cases")
    deliveries = Tables(spark, sf001).read("alert_delivery")
    alerts = Tables(spark, sf001).read("alert")
    late = alerts.join(deliveries.where("status = 'READY'"), "delivery_id").agg({"delivery_id": "max"}).first()[0]
    early = _given(tmp_path, sf001, alert_delivery=deliveries.where(f"delivery_id != {late}"))
    first, second = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 2)
    before = {r["customer_id"]: r for r in case_jobs.case_summaries(spark, early, first, root).collect()}
    after = {r["customer_id"]: r for r in case_jobs.case_summaries(spark, sf001, second, root).collect()}
    assert case_jobs.file_alerts(case_jobs.open_store(spark, sf001, root), second).count() == 0
    added = alerts.where(f"delivery_id = {late}").count()
    assert added > 0 and sum(r["alert_count"] for r in after.values()) == sum(r["alert_count"] for r in before.values()) + added
    assert all(after[c]["opened_ts"] == first for c in before)
