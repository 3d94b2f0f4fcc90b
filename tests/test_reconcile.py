"""Reconciliation folds on small action logs built here (all rows are made
up for the tests), including out-of-order arrival and malformed lines."""

from __future__ import annotations

import datetime as dt

from tests.test_store_and_streams import _given
from vigil.operators import reconcile as r
from vigil.plans import history_jobs, reconcile_jobs
from vigil.session import new_work_dir

ALERT = ("alert_id bigint, rule_code string, account_id string, customer_id string, business_date date, "
         "handed_off_ts timestamp_ntz, delivery_id bigint, created_ts timestamp_ntz")
DELIVERY = ("delivery_id bigint, business_date date, revision int, status string, created_ts timestamp_ntz, "
            "ready_ts timestamp_ntz, confirmed_ts timestamp_ntz, confirmed_by string, confirmation_channel string, "
            "confirmation_reference string")
ACTION = ("action_id bigint, action_ts timestamp_ntz, kind string, actor string, delivery_id bigint, "
          "alert_ids array<bigint>, reason string, ref_action_id bigint, resolution string, note string, "
          "channel string, received_count bigint, received_checksum string, reference string, file_name string, "
          "line_no int, raw_line string")
DAY = dt.date(2026, 9, 20)
CHECK_16_20_24 = "b635c9582b4ea4f3c10345bb124db5ef7186def6cda8308f9aac917bb175bae6"


def ts(hour: int, day: int = 21) -> dt.datetime:
    return dt.datetime(2026, 9, day, hour, 0)


def action(aid, hour, kind, **kw):
    row = dict(action_id=aid, action_ts=ts(hour, kw.pop("day", 21)), kind=kind, actor="case", delivery_id=None,
               alert_ids=None, reason=None, ref_action_id=None, resolution=None, note=None, channel=None,
               received_count=None, received_checksum=None, reference=None, file_name=None, line_no=None,
               raw_line=None)
    row.update(kw)
    return tuple(row.values())


def tables(spark, actions):
    alerts = spark.createDataFrame(
        [(i, "R1", f"A{i}", "C1", DAY, None, 1, ts(1, 20)) for i in (16, 20, 24)] +
        [(30, "R2", "A30", "C2", DAY, ts(5), 2, ts(1, 20))], ALERT)
    deliveries = spark.createDataFrame(
        [(1, DAY, 1, "READY", ts(1, 20), ts(2, 20), None, None, None, None),
         (2, DAY, 2, "CONFIRMED", ts(1, 20), ts(2, 20), ts(3, 20), "case", "DB", "X"),
         (3, DAY, 3, "OPEN", ts(1, 20), None, None, None, None, None)], DELIVERY)
    return alerts, deliveries, spark.createDataFrame(actions, ACTION)


def outcomes(spark, actions):
    alerts, deliveries, acts = tables(spark, actions)
    made, items = r.rejection_notices(acts, alerts)
    _, applied = r.resolution_outcomes(acts, made)
    results, state = r.confirm(deliveries, alerts, acts, r.exclusions(items, applied))
    got = {(x["action_id"], x["line_no"]): x["outcome"] for x in results.collect()}
    return got, {x["delivery_id"]: x["status"] for x in state.collect()}


def test_confirmation_arriving_late_is_still_ordered_by_its_timestamp(spark):
    got, state = outcomes(spark, [
        action(9, 8, "CONFIRM", channel="DB", delivery_id=1, received_count=3, received_checksum=CHECK_16_20_24),
        action(2, 10, "CONFIRM", channel="DB", delivery_id=1, received_count=1, received_checksum="x"),
    ])
    assert got == {(9, None): "CONFIRMED", (2, None): "ERROR"}


def test_file_lines_skip_headers_and_blanks_and_isolate_bad_lines(spark):
    lines = ["delivery_id,received_count,received_checksum", "", f" 1 , 3 ,{CHECK_16_20_24}", "1;3", "x,1,y"]
    acts = [action(10 + i, 9, "CONFIRM", channel="FILE", file_name="c.csv", line_no=i + 1, raw_line=line)
            for i, line in enumerate(lines)]
    alerts, deliveries, frame = tables(spark, acts)
    parsed = {x["line_no"]: x for x in r.parse_confirmation_lines(frame).collect()}
    assert sorted(parsed) == [3, 4, 5]
    assert parsed[3]["delivery_id"] == 1 and parsed[3]["reference"] == "c.csv" and parsed[3]["parse_ok"]
    assert not parsed[4]["parse_ok"] and not parsed[5]["parse_ok"]
    got, _ = outcomes(spark, acts)
    assert got == {(12, 3): "CONFIRMED", (13, 4): "ERROR", (14, 5): "ERROR"}


def test_manual_handling_changes_the_totals_only_after_it_is_resolved(spark):
    acts = [
        action(1, 8, "REJECT", delivery_id=1, alert_ids=[20, 20, 999], reason="bad payload"),
        action(2, 9, "REJECT", delivery_id=1, alert_ids=[24], reason="   "),
        action(3, 10, "RESOLVE", ref_action_id=1, resolution="handled_manually", note="x"),
        action(4, 11, "RESOLVE", ref_action_id=1, resolution="HANDLED_MANUALLY", note=" "),
        action(5, 12, "RESOLVE", ref_action_id=2, resolution="FIXED_REREAD", note="x"),
        action(6, 13, "RESOLVE", ref_action_id=1, resolution="HANDLED_MANUALLY", note="done"),
        action(7, 14, "RESOLVE", ref_action_id=1, resolution="FIXED_REREAD", note="again"),
        action(8, 12, "CONFIRM", channel="DB", delivery_id=1, received_count=2, received_checksum="nope"),
    ]
    alerts, deliveries, frame = tables(spark, acts)
    made, items = r.rejection_notices(frame, alerts)
    assert [(x["action_id"], x["delivery_id"], x["alert_count"]) for x in made.collect()] == [(1, 1, 1)]
    resolved, applied = r.resolution_outcomes(frame, made)
    assert {x["action_id"]: x["outcome"] for x in resolved.collect()} == {
        3: "BAD_ACTION", 4: "NOTE_REQUIRED", 5: "UNKNOWN_NOTICE", 6: "RESOLVED", 7: "ALREADY_RESOLVED"}
    totals = {x["delivery_id"]: x for x in r.effective_totals(deliveries, alerts, r.exclusions(items, applied)).collect()}
    assert totals[1]["excluded_count"] == 1 and totals[1]["effective_count"] == 2
    got, _ = outcomes(spark, acts)
    assert got[(8, None)] == "MISMATCH"


def test_acknowledging_twice_marks_nothing_the_second_time(spark):
    acts = [action(1, 8, "ACK", alert_ids=[16, 20, 20, 999]), action(2, 9, "ACK", alert_ids=[16, 24]),
            action(3, 10, "ACK", alert_ids=[30]), action(4, 11, "ACK", alert_ids=None)]
    alerts, _, frame = tables(spark, acts)
    per_ack, _ = r.ack_outcomes(frame, alerts)
    assert {x["action_id"]: x["newly_marked"] for x in per_ack.collect()} == {1: 2, 2: 1, 3: 0, 4: 0}


def folder_with(spark, tmp_path, sf001, actions):
    """The given tables with the small alerts, deliveries and actions of these tests."""
    alerts, deliveries, acts = tables(spark, actions)
    return _given(tmp_path, sf001, alert=alerts, alert_delivery=deliveries, consumer_action=acts)


def test_hand_offs_are_kept(spark, tmp_path, sf001):
    folder, root = folder_with(spark, tmp_path, sf001, [
        action(2, 9, "ACK", alert_ids=[16, 30]), action(1, 8, "ACK", alert_ids=[16, 999])]), new_work_dir(spark, "acks")
    assert {x["action_id"]: x["newly_marked"] for x in reconcile_jobs.acks(spark, folder, root).collect()} == {1: 1, 2: 0}
    stored = {x["alert_id"]: (x["handed_off_ts"], x["handed_off_by"]) for x in history_jobs.open_store(spark, folder, root).table("alert").collect()}
    assert stored == {16: (ts(8), "case"), 20: (None, None), 24: (None, None), 30: (ts(5), None)}
    assert {x["newly_marked"] for x in reconcile_jobs.acks(spark, folder, root).collect()} == {0}


def test_confirmation_files_are_taken_once_and_applied(spark, tmp_path, sf001):
    (tmp_path / "tables").mkdir(), (tmp_path / "in").mkdir()
    folder, root = folder_with(spark, tmp_path / "tables", sf001, [action(7, 8, "ACK", alert_ids=[16])]), new_work_dir(spark, "files")
    (tmp_path / "in" / "b + 1%.csv").write_bytes(b"delivery_id,count,checksum\r\n\r\n1,3," + CHECK_16_20_24.encode() + b",ref 9\r\n1;3\r\n")
    (tmp_path / "in" / "a.csv").write_text("1,2,abc\n99,0,x")
    (tmp_path / "in" / "notes.txt").write_text("1,3,not a confirmation file")

    def imported():
        found = reconcile_jobs.import_confirmations(spark, folder, str(tmp_path / "in"), ts(12), root).collect()
        return sorted(((x["file_name"], x["line_no"], x["outcome"], x["reference"]) for x in found), key=str)

    assert imported() == [("a.csv", 1, "MISMATCH", "a.csv"), ("a.csv", 2, "ERROR", "a.csv"),
                          ("b + 1%.csv", 3, "CONFIRMED", "ref 9"), ("b + 1%.csv", 4, "ERROR", None)]
    store = history_jobs.open_store(spark, folder, root)
    state = store.table("alert_delivery").where("delivery_id = 1").first()
    assert (state["status"], state["confirmed_ts"], state["confirmed_by"], state["confirmation_channel"], state["confirmation_reference"]) == (
        "CONFIRMED", ts(12), "file import", "FILE", "ref 9")
    assert {x["alert_id"]: x["handed_off_ts"] for x in store.table("alert").collect()} == {16: ts(12), 20: ts(12), 24: ts(12), 30: ts(5)}
    ids = [x["action_id"] for x in store.table("consumer_action").where("kind = 'CONFIRM'").orderBy("file_name", "line_no").collect()]
    assert ids == list(range(8, 8 + len(ids)))
    (tmp_path / "in" / "c.csv").write_text(f"1,3,{CHECK_16_20_24.upper()}")
    assert imported() == [("c.csv", 1, "CONFIRMED", "c.csv")]
