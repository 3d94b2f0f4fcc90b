"""Reconciliation jobs: what the case system acknowledged, rejected,
resolved and confirmed, folded into delivery state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import reconcile as r
from vigil.plans.clock import report_time
from vigil.plans.history_jobs import open_store
from vigil.session import checkpointed
from vigil.sources.confirmations import read_confirmation_files
from vigil.sources.store import Store
from vigil.sources.tables import STORE, Tables


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.read("consumer_action"), t.read("alert"), t.read("alert_delivery")


def _hand_off(store: Store, sent: DataFrame) -> None:
    """Marks alerts (``alert_id``, ``ts``, ``actor``) as handed off unless they are already."""
    alerts = store.table("alert")
    open_ = F.col("handed_off_ts").isNull() & F.col("ts").isNotNull()
    if not sent.join(alerts.where("handed_off_ts IS NULL"), "alert_id", "left_semi").isEmpty():
        store.put_table("alert", alerts.join(sent, "alert_id", "left").withColumns({
            "handed_off_by": F.when(open_, F.col("actor")).otherwise(F.col("handed_off_by")),
            "handed_off_ts": F.coalesce("handed_off_ts", "ts")}).select(*alerts.columns))


def acks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Alerts each acknowledgement newly handed off; the store keeps the hand-off."""
    store = open_store(spark, data_dir, root)
    actions, alerts = store.table("consumer_action"), store.table("alert")
    outcomes, acked = r.ack_outcomes(actions, alerts)
    by = actions.where("kind = 'ACK'").select(F.explode("alert_ids").alias("alert_id"), F.col("action_ts").alias("acked_ts"), "actor")
    actors = by.join(acked, ["alert_id", "acked_ts"]).groupBy("alert_id", F.col("acked_ts").alias("ts")).agg(F.min("actor").alias("actor"))
    _hand_off(store, checkpointed(actors))
    return outcomes


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection notices made from the case system's rejection requests."""
    actions, alerts, _ = _inputs(spark, data_dir)
    return r.rejection_notices(actions, alerts)[0]


def resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every resolution request."""
    actions, alerts, _ = _inputs(spark, data_dir)
    made, _ = r.rejection_notices(actions, alerts)
    return r.resolution_outcomes(actions, made)[0]


def notice_report(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Every rejection notice with delivery, status, resolution and hours open."""
    now = report_time(spark, now)
    actions, alerts, deliveries = _inputs(spark, data_dir)
    made, _ = r.rejection_notices(actions, alerts)
    _, applied = r.resolution_outcomes(actions, made)
    status = r.notice_status(made, applied)
    return (status.join(deliveries.select("delivery_id", "business_date", "revision"), "delivery_id", "left")
            .select("action_id", "delivery_id", "business_date", "revision", "alert_count", "reason", "rejected_ts",
                    "status", "resolution_action", "resolution_note", "resolved_ts",
                    F.when(F.col("status") == "OPEN", r.hours_since(now, F.col("rejected_ts"))).alias("hours_open")))


def notice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rejected alert with the notice's reason and resolution time."""
    actions, alerts, _ = _inputs(spark, data_dir)
    made, items = r.rejection_notices(actions, alerts)
    _, applied = r.resolution_outcomes(actions, made)
    status = r.notice_status(made, applied).select("action_id", "delivery_id", "reason", "rejected_ts", "resolved_ts")
    details = alerts.select("alert_id", "rule_code", "account_id", "customer_id", "business_date")
    return (items.join(status, ["action_id", "delivery_id"]).join(details, "alert_id")
            .select("action_id", "delivery_id", "alert_id", "rule_code", "account_id", "customer_id", "business_date",
                    "reason", "rejected_ts", "resolved_ts"))


def consumer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals a consumer should report, less manually handled alerts."""
    actions, alerts, deliveries = _inputs(spark, data_dir)
    made, items = r.rejection_notices(actions, alerts)
    _, applied = r.resolution_outcomes(actions, made)
    return r.effective_totals(deliveries, alerts, r.exclusions(items, applied))


def _confirm(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    """Applies all confirmations to the store: the status of deliveries, who
    confirmed a newly confirmed one and how, and the hand-off of its alerts."""
    store = open_store(spark, data_dir, root)
    actions = store.table("consumer_action")
    alerts, deliveries = store.table("alert"), store.table("alert_delivery")
    made, items = r.rejection_notices(actions, alerts)
    _, applied = r.resolution_outcomes(actions, made)
    results, state = r.confirm(deliveries, alerts, actions, r.exclusions(items, applied))
    results, state = checkpointed(results), checkpointed(state)
    ledger = deliveries.select("delivery_id", F.col("status").alias("before"))
    changed = state.join(ledger, "delivery_id").where("status != before").drop("before")
    if not changed.isEmpty():
        new = ["status", "confirmed_ts", "confirmed_by", "confirmation_channel", "confirmation_reference"]
        kept = deliveries.join(changed.select("delivery_id"), "delivery_id", "left_anti").select(*deliveries.columns)
        confirmed = changed.where("newly_confirmed").select(
            "delivery_id", F.col("confirmed_ts").alias("ts"), F.col("confirmed_by").alias("actor"))
        with store.change():
            store.put_table("alert_delivery", kept.unionByName(
                deliveries.drop(*new).join(changed.select("delivery_id", *new), "delivery_id").select(*deliveries.columns)))
            _hand_off(store, alerts.join(confirmed, "delivery_id").select("alert_id", "ts", "actor"))
    return results


def confirmation_outcomes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every confirmation classified as CONFIRMED, MISMATCH or ERROR, and applied."""
    results = _confirm(spark, data_dir, root)
    return results.select("action_id", "line_no", "delivery_id", "outcome")


def _file_outcomes(actions: DataFrame, results: DataFrame) -> DataFrame:
    lines = r.parse_confirmation_lines(actions).select("action_id", "file_name", "line_no", "delivery_id",
                                                       "received_count", "reference")
    return (lines.join(results.select("action_id", "outcome"), "action_id", "left")
            .select("file_name", "line_no", "delivery_id", "received_count", "reference", "outcome"))


def confirmation_file_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Outcome of every non-blank, non-header line of the confirmation files in the action log."""
    return _file_outcomes(Tables(spark, data_dir).read("consumer_action"), _confirm(spark, data_dir, root))


def import_confirmations(spark: SparkSession, data_dir: str, folder: str, now: dt.datetime | None = None,
                         root: str | None = None) -> DataFrame:
    """Take the new confirmation files of a folder, each once, apply them and
    return the outcome of their lines."""
    store = open_store(spark, data_dir, root)
    known = store.table("consumer_action")
    last = known.agg(F.max("action_id")).first()[0] or 0
    added = store.add_rows("consumer_action", read_confirmation_files(spark, folder, known, report_time(spark, now), last))
    return _file_outcomes(added, _confirm(spark, data_dir, store.root))


def delivery_reconciliation(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Per published delivery: sent, acknowledged, rejected, excluded, confirmed."""
    actions, alerts, deliveries = _inputs(spark, data_dir)
    return r.reconciliation(deliveries, alerts, actions, report_time(spark, now))


def health_report(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Operational health findings as of ``now`` for the business date before
    it, with leftovers of stopped promotions if the session names a store."""
    from vigil.operators.health import STUCK_MINUTES, health_findings
    from vigil.operators.history import calendar_gaps

    now = report_time(spark, now)
    t = Tables(spark, data_dir)
    actions, alerts, deliveries = t.read("consumer_action"), t.read("alert"), t.read("alert_delivery")
    folded = r.fold_pieces(deliveries, alerts, actions)
    handed = alerts.join(folded["acked"], "alert_id", "left").withColumn("handed_off_ts", F.coalesce("handed_off_ts", "acked_ts"))
    return health_findings(t.read("load_batch"), handed, folded["state"], r.notice_status(folded["notices"], folded["applied"]),
                           calendar_gaps(t.read("mst_txn")), t.read("rule_run"), t.read("nightly_run"),
                           now.date() - dt.timedelta(days=1), now,
                           open_store(spark, data_dir).leftovers(dt.timedelta(minutes=STUCK_MINUTES)) if spark.conf.get(STORE, None) else None)


def nights(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Whether the night of each recent business date completed."""
    from vigil.operators.health import night_status

    t = Tables(spark, data_dir)
    return night_status(t.read("load_batch"), t.read("nightly_run"), t.read("rule_run"), t.read("alert_delivery"),
                        report_time(spark, now).date())
