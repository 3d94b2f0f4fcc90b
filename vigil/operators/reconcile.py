"""Reconciliation with the case system, as folds over its append-only actions.

The case system sends acknowledgements, rejections, resolutions of
rejections and confirmations of delivery totals.  Instead of mutating one
delivery per call, each operator computes the resulting state of every
delivery from the whole action table.  Order-dependent rules ("the first
valid resolution wins", "after the first matching confirmation ...") become
window functions over the few actions of one notice or delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.checksum import ids_checksum
from vigil.functions.sql import wall_clock
from vigil.operators.quality import blank
from vigil.session import checkpointed

RESOLUTIONS = ("FIXED_REREAD", "HANDLED_MANUALLY")
REASON_LIMIT = 400
NOTE_LIMIT = 1000


def hours_since(now: dt.datetime, ts: Column) -> Column:
    """(now - ts) in hours, rounded half up to one decimal.  Both are wall-clock
    times, so a change of the session's clock between them does not count."""
    seconds = (wall_clock(now) - ts.cast("timestamp_ntz")).cast("interval second").cast("long")
    return F.round(seconds.cast("decimal(20,0)") / F.lit(3600), 1).cast("decimal(10,1)")


def hours_unconfirmed(now: dt.datetime) -> Column:
    """Hours since a delivery was published, while its totals are not confirmed."""
    return F.when(F.col("status").isin("READY", "MISMATCH"), hours_since(now, F.col("ready_ts")))


# acknowledgements ----------------------------------------------------------
def ack_outcomes(actions: DataFrame, alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per ACK row the number of alerts it newly handed off, and per alert
    the acknowledgement that handed it off and its time.

    An alert already handed off, or listed by an earlier ACK, is not counted
    again; unknown ids and repeats inside one row are ignored.
    """
    acks = actions.where(F.col("kind") == "ACK").select("action_id", "action_ts", "alert_ids")
    listed = (acks.select("action_id", "action_ts", F.explode_outer("alert_ids").alias("alert_id"))
              .where(F.col("alert_id").isNotNull()).distinct())
    known = alerts.select("alert_id", "handed_off_ts")
    first = (listed.join(known, "alert_id")
             .groupBy("alert_id", "handed_off_ts")
             .agg(F.min_by(F.struct("action_ts", "action_id"), F.struct("action_ts", "action_id")).alias("f"))
             .where(F.col("handed_off_ts").isNull())
             .select("alert_id", F.col("f.action_id").alias("action_id"), F.col("f.action_ts").alias("acked_ts")))
    counts = first.groupBy("action_id").agg(F.count(F.lit(1)).alias("newly_marked"))
    per_ack = (acks.select("action_id").join(counts, "action_id", "left")
               .select("action_id", F.coalesce("newly_marked", F.lit(0)).cast("bigint").alias("newly_marked")))
    return per_ack, first.select("alert_id", "action_id", "acked_ts")


# rejections ----------------------------------------------------------------
def rejection_notices(actions: DataFrame, alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Notices (one per REJECT action and delivery of its known alerts) and
    their items (one per known alert).  Requests without a reason are
    refused and make nothing."""
    requests = (actions.where((F.col("kind") == "REJECT") & ~blank(F.col("reason")))
                .select("action_id", "action_ts", "actor", "reason", "alert_ids"))
    items = (requests.select("action_id", F.explode_outer("alert_ids").alias("alert_id"))
             .where(F.col("alert_id").isNotNull()).distinct()
             .join(alerts.where(F.col("delivery_id").isNotNull()).select("alert_id", "delivery_id"), "alert_id"))
    notices = (items.groupBy("action_id", "delivery_id").agg(F.count(F.lit(1)).cast("int").alias("alert_count"))
               .join(requests, "action_id")
               .select("action_id", "delivery_id", "alert_count",
                       F.substring("reason", 1, REASON_LIMIT).alias("reason"),
                       F.col("action_ts").alias("rejected_ts"), F.col("actor").alias("rejected_by")))
    return notices, items.select("action_id", "delivery_id", "alert_id")


def resolution_outcomes(actions: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of every RESOLVE request and the resolution that applies to
    each resolved REJECT action (first valid one, by action_ts then id)."""
    requests = actions.where(F.col("kind") == "RESOLVE").select(
        "action_id", "action_ts", "ref_action_id", "resolution", "note")
    made = notices.select(F.col("action_id").alias("ref_action_id")).distinct().withColumn("_made", F.lit(True))
    rows = requests.join(made, "ref_action_id", "left")
    problem = (F.when(F.col("resolution").isNull() | ~F.col("resolution").isin(list(RESOLUTIONS)), "BAD_ACTION")
               .when(blank(F.col("note")), "NOTE_REQUIRED")
               .when(F.col("_made").isNull(), "UNKNOWN_NOTICE"))
    rows = rows.withColumn("_problem", problem)
    order = Window.partitionBy("ref_action_id").orderBy("action_ts", "action_id")
    valid_rank = F.sum(F.when(F.col("_problem").isNull(), 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_rank", valid_rank)
    outcome = F.coalesce(F.col("_problem"), F.when(F.col("_rank") == 1, "RESOLVED").otherwise("ALREADY_RESOLVED"))
    rows = rows.withColumn("outcome", outcome)
    applied = (rows.where(F.col("outcome") == "RESOLVED")
               .select("ref_action_id", F.col("resolution").alias("resolution_action"),
                       F.substring("note", 1, NOTE_LIMIT).alias("resolution_note"),
                       F.col("action_ts").alias("resolved_ts")))
    return rows.select("action_id", "ref_action_id", "outcome"), applied


def notice_status(notices: DataFrame, applied: DataFrame) -> DataFrame:
    """Notices with status RESOLVED or OPEN and the applied resolution."""
    return (notices.join(applied.withColumnRenamed("ref_action_id", "action_id"), "action_id", "left")
            .withColumn("status", F.when(F.col("resolved_ts").isNotNull(), "RESOLVED").otherwise("OPEN")))


def exclusions(items: DataFrame, applied: DataFrame) -> DataFrame:
    """(delivery_id, alert_id, resolved_ts) of alerts in notices resolved as
    HANDLED_MANUALLY; such alerts leave the consumer's control totals."""
    manual = applied.where(F.col("resolution_action") == "HANDLED_MANUALLY").select(
        F.col("ref_action_id").alias("action_id"), "resolved_ts")
    return items.join(manual, "action_id").select("delivery_id", "alert_id", "resolved_ts")


# control totals as the consumer should report them --------------------------
def delivery_ids(alerts: DataFrame) -> DataFrame:
    """All alert ids of each delivery (a day's alerts, gathered once)."""
    return (alerts.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id")
            .agg(F.collect_list("alert_id").alias("ids")))


def effective_totals(deliveries: DataFrame, alerts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Totals of every published delivery less its manually handled alerts."""
    shown = deliveries.where(F.col("status") != "OPEN").select("delivery_id")
    gone = excluded.groupBy("delivery_id").agg(F.collect_set("alert_id").alias("gone"))
    rows = shown.join(delivery_ids(alerts), "delivery_id", "left").join(gone, "delivery_id", "left")
    ids = F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))
    left = F.array_except(ids, F.coalesce(F.col("gone"), F.array().cast("array<bigint>")))
    return rows.select(
        "delivery_id", F.size(ids).cast("bigint").alias("alert_count"),
        (F.size(ids) - F.size(left)).cast("bigint").alias("excluded_count"),
        F.size(left).cast("bigint").alias("effective_count"),
        ids_checksum(left).alias("effective_checksum"))


# confirmations -------------------------------------------------------------
def parse_confirmation_lines(actions: DataFrame) -> DataFrame:
    """FILE confirmation lines as (action_id, action_ts, file_name, line_no,
    delivery_id, received_count, checksum, reference, parse_ok).  Blank lines
    and header lines are skipped."""
    lines = actions.where((F.col("kind") == "CONFIRM") & (F.col("channel") == "FILE")).select(
        "action_id", "action_ts", "actor", "file_name", "line_no", F.trim(F.coalesce("raw_line", F.lit(""))).alias("line"))
    lines = lines.where((F.col("line") != "") & ~F.lower(F.col("line")).startswith("delivery_id"))
    parts = F.split(F.col("line"), ",", -1)
    first, second = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    integer = "^[+-]?[0-9]+$"
    ok = (F.size(parts) >= 3) & first.rlike(integer) & second.rlike(integer)
    ref = F.trim(F.get(parts, 3))
    return lines.select(
        "action_id", "action_ts", "actor", "file_name", "line_no",
        F.when(ok, first.try_cast("bigint")).alias("delivery_id"),
        F.when(ok, second.try_cast("bigint")).alias("received_count"),
        F.when(ok, F.trim(F.get(parts, 2))).alias("received_checksum"),
        F.when(ok, F.when(ref.isNotNull() & (ref != ""), ref).otherwise(F.col("file_name"))).alias("reference"),
        ok.alias("parse_ok"))


def confirmations(actions: DataFrame) -> DataFrame:
    """All confirmations: DB and OPERATOR rows plus parsed FILE lines."""
    direct = actions.where((F.col("kind") == "CONFIRM") & F.col("channel").isin("DB", "OPERATOR")).select(
        "action_id", "action_ts", F.lit(None).cast("int").alias("line_no"), "delivery_id", "received_count",
        "received_checksum", "reference", "channel", "actor", F.lit(True).alias("parse_ok"))
    files = parse_confirmation_lines(actions).select(
        "action_id", "action_ts", "line_no", "delivery_id", "received_count", "received_checksum", "reference",
        F.lit("FILE").alias("channel"), "actor", "parse_ok")
    return direct.unionByName(files)


def confirm(deliveries: DataFrame, alerts: DataFrame, actions: DataFrame, excluded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply confirmations in arrival order.

    Returns (outcome per confirmation, final state per delivery).  A
    confirmation matches when its count and lower-cased checksum equal the
    delivery's effective totals counting only resolutions made before it.
    The first match of a delivery confirms it; earlier non-matching ones are
    MISMATCH; later ones must repeat the confirmed values or are errors.
    """
    conf = confirmations(actions)
    ledger = deliveries.select("delivery_id", F.col("status").alias("ledger_status"))
    rows = conf.join(ledger, "delivery_id", "left")
    error = (~F.col("parse_ok") | F.col("ledger_status").isNull() | (F.col("ledger_status") == "OPEN") |
             ((F.col("channel") == "OPERATOR") & blank(F.col("reference"))))
    rows = rows.withColumn("_error", error)
    ids = delivery_ids(alerts)
    candidates = rows.where(~F.col("_error")).select("action_id", "line_no", "delivery_id", "action_ts")
    gone = (candidates.join(excluded.select("delivery_id", "alert_id", "resolved_ts"), "delivery_id")
            .where((F.col("resolved_ts") < F.col("action_ts")) | F.col("action_ts").isNull())
            .groupBy("action_id").agg(F.collect_set("alert_id").alias("gone")))
    all_gone = excluded.groupBy("delivery_id").agg(F.collect_set("alert_id").alias("all_gone"))
    empty = F.array().cast("array<bigint>")
    expected = (candidates.join(ids, "delivery_id", "left").join(gone, "action_id", "left")
                .join(all_gone, "delivery_id", "left")
                .select("action_id",
                        F.array_except(F.coalesce("ids", empty), F.coalesce("gone", empty)).alias("_left"),
                        F.array_except(F.coalesce("ids", empty), F.coalesce("all_gone", empty)).alias("_left_all"))
                .select("action_id",
                        F.size("_left").alias("exp_count"), ids_checksum(F.col("_left")).alias("exp_checksum"),
                        F.size("_left_all").alias("full_count"), ids_checksum(F.col("_left_all")).alias("full_checksum")))
    rows = rows.join(expected, "action_id", "left")
    got = F.lower(F.col("received_checksum"))
    rows = rows.withColumn("_match", ~F.col("_error") & (F.col("received_count") == F.col("exp_count")) &
                           (got == F.col("exp_checksum")))
    order = Window.partitionBy("delivery_id").orderBy("action_ts", "action_id", F.col("line_no").asc_nulls_first())
    pos = F.row_number().over(order)
    rows = rows.withColumn("_pos", pos)
    first_match = Window.partitionBy("delivery_id")
    rows = rows.withColumn("_confirm_pos", F.min(F.when(F.col("_match") & (F.col("ledger_status") != "CONFIRMED"),
                                                        F.col("_pos"))).over(first_match))
    confirmer = (rows.where(F.col("_pos") == F.col("_confirm_pos"))
                 .select("delivery_id", F.col("received_count").alias("c_count"), got.alias("c_checksum")))
    rows = rows.join(confirmer, "delivery_id", "left")
    already = F.col("ledger_status") == "CONFIRMED"
    same_as_ledger = (F.col("received_count") == F.col("full_count")) & (got == F.col("full_checksum"))
    same_as_confirmer = (F.col("received_count") == F.col("c_count")) & (got == F.col("c_checksum"))
    outcome = (F.when(F.col("_error"), "ERROR")
               .when(already, F.when(same_as_ledger, "CONFIRMED").otherwise("ERROR"))
               .when(F.col("_confirm_pos").isNull() | (F.col("_pos") < F.col("_confirm_pos")), "MISMATCH")
               .when(F.col("_pos") == F.col("_confirm_pos"), "CONFIRMED")
               .when(same_as_confirmer, "CONFIRMED")
               .otherwise("ERROR"))
    rows = rows.withColumn("outcome", outcome)
    results = rows.select("action_id", "line_no", "delivery_id", "outcome", "channel", "reference", "actor", "action_ts",
                          "received_count", "_pos", "_confirm_pos")
    newly = (results.where(F.col("_pos") == F.col("_confirm_pos"))
             .select("delivery_id", F.col("action_ts").alias("n_ts"), F.col("channel").alias("n_channel"),
                     F.col("reference").alias("n_reference"), F.col("actor").alias("n_actor")))
    mismatched = results.where(F.col("outcome") == "MISMATCH").select("delivery_id").distinct() \
        .withColumn("_mismatch", F.lit(True))
    state = (deliveries.join(newly, "delivery_id", "left").join(mismatched, "delivery_id", "left")
             .select("delivery_id", "business_date", "revision", "ready_ts",
                     F.when(F.col("n_channel").isNotNull(), "CONFIRMED")
                     .when((F.col("status") != "CONFIRMED") & F.col("_mismatch").isNotNull(), "MISMATCH")
                     .otherwise(F.col("status")).alias("status"),
                     F.col("n_channel").isNotNull().alias("newly_confirmed"),
                     F.coalesce("n_ts", "confirmed_ts").alias("confirmed_ts"), F.coalesce("n_actor", "confirmed_by").alias("confirmed_by"),
                     F.coalesce("n_channel", "confirmation_channel").alias("confirmation_channel"),
                     F.coalesce("n_reference", "confirmation_reference").alias("confirmation_reference")))
    return results.drop("_pos", "_confirm_pos"), state


def fold_pieces(deliveries: DataFrame, alerts: DataFrame, actions: DataFrame) -> dict:
    """The folds reconciliation builds on: notices and their items, applied
    resolutions with all resolution outcomes, acknowledgement outcomes, and
    confirmation outcomes with the resulting delivery states.  The pieces
    read by several branches are checkpointed once."""
    notices, items = rejection_notices(actions, alerts)
    notices, items = checkpointed(notices), checkpointed(items)
    resolved, applied = resolution_outcomes(actions, notices)
    applied = checkpointed(applied)
    per_ack, acked = ack_outcomes(actions, alerts)
    confirmed, state = confirm(deliveries, alerts, actions, exclusions(items, applied))
    state = checkpointed(state)
    return {"notices": notices, "items": items, "resolved": resolved, "applied": applied, "per_ack": per_ack,
            "acked": acked, "confirmed": confirmed, "state": state}


def reconciliation(deliveries: DataFrame, alerts: DataFrame, actions: DataFrame, now: dt.datetime,
                   pieces: dict | None = None) -> DataFrame:
    """Per published delivery: expected, acknowledged, pending, rejected and
    unresolved, excluded, final status and hours unconfirmed.

    The notices, applied resolutions and delivery states feed several
    branches; they are small and are checkpointed once, so each branch reads
    them instead of recomputing them."""
    pieces = pieces if pieces is not None else fold_pieces(deliveries, alerts, actions)
    notices, items, applied, acked, state = (pieces[k] for k in ("notices", "items", "applied", "acked", "state"))
    excluded = exclusions(items, applied)
    totals = effective_totals(deliveries, alerts, excluded)
    confirmed_now = state.where(F.col("newly_confirmed")).select("delivery_id").withColumn("_c", F.lit(True))
    handed = (alerts.where(F.col("delivery_id").isNotNull()).select("alert_id", "delivery_id", "handed_off_ts")
              .join(acked, "alert_id", "left").join(confirmed_now, "delivery_id", "left")
              .where(F.col("handed_off_ts").isNotNull() | F.col("acked_ts").isNotNull() | F.col("_c").isNotNull())
              .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("acknowledged")))
    open_notices = notice_status(notices, applied).where(F.col("status") == "OPEN").select("action_id")
    unresolved = (items.join(open_notices, "action_id").groupBy("delivery_id")
                  .agg(F.countDistinct("alert_id").alias("rejected_unresolved")))
    shown = state.where(F.col("status") != "OPEN")
    rows = (shown.join(totals, "delivery_id").join(handed, "delivery_id", "left").join(unresolved, "delivery_id", "left"))
    ack = F.coalesce("acknowledged", F.lit(0)).cast("bigint")
    return rows.select(
        "delivery_id", F.col("alert_count").alias("expected_count"), ack.alias("acknowledged"),
        (F.col("alert_count") - ack).cast("bigint").alias("pending"),
        F.coalesce("rejected_unresolved", F.lit(0)).cast("bigint").alias("rejected_unresolved"),
        "excluded_count", "status",
        hours_unconfirmed(now).alias("hours_unconfirmed"))
