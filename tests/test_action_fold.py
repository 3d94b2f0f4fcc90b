"""The stream of case-system actions against one reconciliation of them all."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.test_reconcile import action, tables
from tests.test_store_and_streams import _given
from vigil.operators import reconcile as r
from vigil.plans import reconcile_jobs
from vigil.session import new_work_dir
from vigil.sources.files import subfolders
from vigil.sources.schemas import SCHEMAS
from vigil.sources.tables import Tables
from vigil.streaming.action_fold import action_outcomes, consumer_action_fold, filed


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_split_late_and_repeated_actions_end_where_one_reconciliation_is(spark, sf001, tmp_path):
    actions = Tables(spark, sf001).read("consumer_action")
    whole = _rows(reconcile_jobs.delivery_reconciliation(spark, sf001))
    folder = _given(tmp_path, sf001, consumer_action=actions.where("action_id % 3 = 2"))
    work = new_work_dir(spark, "split-actions")
    consumer_action_fold(spark, folder, work_dir=work)
    # the earliest actions come last, and some come twice
    for part in ("action_id % 3 != 0", "action_id % 3 = 0"):
        actions.where(part).write.mode("append").parquet(f"{folder}/consumer_action.parquet")
        last = consumer_action_fold(spark, folder, work_dir=work)
    assert _rows(last) == whole
    assert _rows(consumer_action_fold(spark, folder, work_dir=work)) == whole

    seen = {row["action_id"]: row for row in action_outcomes(spark, work).collect()}
    alerts, deliveries = Tables(spark, sf001).read("alert"), Tables(spark, sf001).read("alert_delivery")
    pieces = r.fold_pieces(deliveries, alerts, actions)
    acks = {row["action_id"]: row["newly_marked"] for row in pieces["per_ack"].collect()}
    judged = {row["action_id"]: row["outcome"] for k in ("resolved", "confirmed") for row in pieces[k].collect()}
    assert acks and judged
    assert {i: seen[i]["newly_marked"] for i in acks} == acks and {i: seen[i]["outcome"] for i in judged} == judged


def test_only_touched_deliveries_are_folded_again(spark, tmp_path):
    alerts, deliveries, first = tables(spark, [action(1, 3, "ACK", alert_ids=[16, 30, 99])])
    for name, df in (("alert", alerts), ("alert_delivery", deliveries), ("consumer_action", first)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    work = new_work_dir(spark, "touched")

    def state():
        return {row["delivery_id"]: tuple(row)[1:7] for row in consumer_action_fold(spark, str(tmp_path), work_dir=work).collect()}

    assert state() == {1: (3, 1, 2, 0, 0, "READY"), 2: (1, 1, 0, 0, 0, "CONFIRMED")}
    before = set(subfolders(spark, f"{work}/state"))
    # a resolution that arrives before its rejection waits for it
    later = [action(3, 5, "RESOLVE", ref_action_id=2, resolution="HANDLED_MANUALLY", note="done by hand")]
    spark.createDataFrame(later, SCHEMAS["consumer_action"]).write.mode("append").parquet(str(tmp_path / "consumer_action.parquet"))
    assert state()[1] == (3, 1, 2, 0, 0, "READY")
    assert {x["action_id"]: x["outcome"] for x in action_outcomes(spark, work).collect()}[3] == "UNKNOWN_NOTICE"
    later = [action(2, 4, "REJECT", alert_ids=[20], reason="no customer")]
    spark.createDataFrame(later, SCHEMAS["consumer_action"]).write.mode("append").parquet(str(tmp_path / "consumer_action.parquet"))
    assert state()[1] == (3, 1, 2, 0, 1, "READY")
    assert {x["action_id"]: x["outcome"] for x in action_outcomes(spark, work).collect()}[3] == "RESOLVED"
    new = [p for p in subfolders(spark, f"{work}/state") if p not in before]
    assert {x["delivery_id"] for x in spark.read.parquet(*[f"{work}/state/{p}" for p in new]).collect()} == {1}


def test_an_action_is_filed_once_per_delivery_with_its_alerts(spark):
    alerts, _, actions = tables(spark, [action(1, 3, "REJECT", alert_ids=[16, 24, 30, 30, None], reason="x"),
                                        action(2, 4, "ACK", alert_ids=[99]), action(3, 4, "ACK"),
                                        action(4, 5, "CONFIRM", channel="FILE", raw_line="1,2,abc"),
                                        action(5, 5, "CONFIRM", channel="FILE", raw_line="no line")])
    nothing = actions.limit(0).withColumn("home", F.lit(0).cast("bigint"))
    rows = {(x["action_id"], x["home"]): sorted(x["alert_ids"] or []) for x in filed(actions, alerts, nothing).collect()}
    assert rows == {(1, 1): [16, 24], (1, 2): [30], (2, -1): [], (3, -1): [], (4, 1): [], (5, -1): []}
