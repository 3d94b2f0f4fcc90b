"""Back-testing jobs: every ACTIVE rule over every day of a month."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.ids import with_dense_ids
from vigil.functions.rules import check_config, rule_from_row
from vigil.functions.sql import case_by_rule, wall_clock
from vigil.operators.alerts import fold_new_alerts, withdrawals_of
from vigil.operators.backtest import detect_days, evidence_days
from vigil.operators.delivery import control_totals
from vigil.plans.clock import latest_published_date, report_time
from vigil.plans.detection_jobs import load_inputs
from vigil.plans.history_jobs import open_store
from vigil.plans.nightly_jobs import alert_rows, largest, store_events
from vigil.session import checkpointed, new_work_dir
from vigil.sources.files import add_part, finished, read_parts
from vigil.sources.schemas import SCHEMAS
from vigil.sources.tables import Tables

log = logging.getLogger(__name__)
CHUNK_DAYS = 16
DRAFT = "draft/"  # in front of the code of a draft that runs next to its ACTIVE version


def month_range(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """From the first day of the as-of day's month to the as-of day."""
    return as_of.replace(day=1), as_of


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]


def _chunks(days: list[dt.date]) -> list[list[dt.date]]:
    """Runs of consecutive days, at most CHUNK_DAYS long."""
    chunks: list[list[dt.date]] = []
    for day in days:
        if chunks and len(chunks[-1]) < CHUNK_DAYS and day - chunks[-1][-1] == dt.timedelta(days=1):
            chunks[-1].append(day)
        else:
            chunks.append([day])
    return chunks


def backfill(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None,
             out_dir: str | None = None) -> DataFrame:
    """Hits of all ACTIVE rules for every as-of day of the range, each day
    using only rows up to that day, stored per business date.

    Days are processed in chunks.  A chunk's folder names its days and counts
    once it is whole, so hits and progress can't disagree.  Calls without
    ``out_dir`` start afresh; with the folder of a stopped run, which belongs
    to one history and set of rules, only the missing days are computed.
    """
    inputs = load_inputs(spark, data_dir)
    if start is None or end is None:
        start, end = month_range(inputs.as_of)
    out = out_dir or new_work_dir(spark, "backfill")
    done: set[dt.date] = set()
    for name in finished(spark, out):
        first, last = name.removeprefix("part=").split("_")[:2]
        done.update(_days(dt.date.fromisoformat(first), dt.date.fromisoformat(last)))
    for chunk in _chunks([d for d in _days(start, end) if d not in done]):
        lo, hi = chunk[0], chunk[-1]
        hits = detect_days(inputs.txn.where(F.col("posting_date") <= F.lit(hi)), inputs.account, inputs.rules,
                           lo, hi, inputs.cash)
        add_part(hits.select(F.date_add("as_of", 1).alias("business_date"), "rule_code", "account_id"), out,
                 f"{lo}_{hi}", ("business_date",))
    stored = read_parts(spark, out, "rule_code string, account_id string, business_date date")
    lo_b, hi_b = start + dt.timedelta(days=1), end + dt.timedelta(days=1)
    return (stored.where((F.col("business_date") >= F.lit(lo_b)) & (F.col("business_date") <= F.lit(hi_b)))
            .select("business_date", "rule_code", "account_id"))


def hit_rates(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily hits per ACTIVE rule over the month, and how many of them an
    earlier alert would have suppressed; every day and rule appears."""
    inputs = load_inputs(spark, data_dir)
    if start is None or end is None:
        start, end = month_range(inputs.as_of)
    hits = detect_days(inputs.txn.where(F.col("posting_date") <= F.lit(end)), inputs.account, inputs.rules,
                       start, end, inputs.cash).select(F.date_add("as_of", 1).alias("business_date"), "rule_code",
                                                      "account_id")
    days = F.lit(0)
    for r in inputs.rules:
        days = F.when(F.col("rule_code") == r.rule_code, F.lit(r.suppress_days)).otherwise(days)
    alerts = Tables(spark, data_dir).read("alert").select(
        "rule_code", "account_id", F.col("business_date").alias("alert_date"))
    longest = max([r.suppress_days for r in inputs.rules] + [0])
    alerts = alerts.where((F.col("alert_date") >= F.lit(start + dt.timedelta(days=1 - longest))) &
                          (F.col("alert_date") <= F.lit(end)))
    covered = (hits.withColumn("n", days).join(alerts, ["rule_code", "account_id"])
               .where((F.col("n") > 0) & (F.col("alert_date") < F.col("business_date")) &
                      (F.col("alert_date") >= F.date_sub("business_date", F.col("n"))))
               .select("business_date", "rule_code", "account_id").distinct()
               .withColumn("suppressed", F.lit(1)))
    counted = (hits.join(covered, ["business_date", "rule_code", "account_id"], "left")
               .groupBy("business_date", "rule_code")
               .agg(F.count(F.lit(1)).alias("hits"), F.count("suppressed").alias("suppressed")))
    grid = spark.createDataFrame([(d + dt.timedelta(days=1), r.rule_code) for d in _days(start, end)
                                  for r in inputs.rules], "business_date date, rule_code string")
    return (grid.join(counted, ["business_date", "rule_code"], "left")
            .select("business_date", "rule_code", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("suppressed", F.lit(0)).cast("bigint").alias("suppressed")))


def compare_drafts(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Hits of every draft rule version next to those of the ACTIVE version of
    its code, over a month of daily detection.  Both run in one scan, each as
    if it were alone; drafts are neither activated nor stored.  The hits kept,
    gained and lost per rule are logged."""
    inputs = load_inputs(spark, data_dir)
    if start is None or end is None:
        start, end = month_range(inputs.as_of)
    rows = Tables(spark, data_dir).read("rule_draft").withColumns({"rule_id": F.lit(0), "status": F.lit("DRAFT")}).collect()
    drafts = {r.rule_code: r for r in map(rule_from_row, rows)}
    for draft in drafts.values():
        check_config(draft)
    active = {r.rule_code: r for r in inputs.rules if r.rule_code in drafts}
    columns = {"business_date": "date", "rule_code": "string", "account_id": "string", "active_version": "int", "draft_version": "int",
               "active_hit": "boolean", "draft_hit": "boolean"}
    if not drafts:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    marked = [replace(r, rule_code=DRAFT + r.rule_code) for r in drafts.values()]
    hits = detect_days(inputs.txn.where(F.col("posting_date") <= F.lit(end)), inputs.account, [*active.values(), *marked], start, end,
                       inputs.cash)
    is_draft = F.col("rule_code").startswith(DRAFT)
    both = checkpointed(hits.select(F.date_add("as_of", 1).alias("business_date"), is_draft.alias("draft"), "account_id",
                                    F.when(is_draft, F.substr("rule_code", F.lit(len(DRAFT) + 1))).otherwise(F.col("rule_code")).alias("rule_code"))
                        .groupBy("business_date", "rule_code", "account_id")
                        .agg(F.bool_or(~F.col("draft")).alias("active_hit"), F.bool_or("draft").alias("draft_hit")))
    for r in both.groupBy("rule_code").agg(F.count_if(F.expr("active_hit AND draft_hit")).alias("kept"), F.count_if(~F.col("active_hit")).alias("gained"),
                                           F.count_if(~F.col("draft_hit")).alias("lost")).orderBy("rule_code").collect():
        log.info("draft of %s: %d hits kept, %d gained, %d lost", r["rule_code"], r["kept"], r["gained"], r["lost"])
    for name, versions in (("active_version", active), ("draft_version", drafts)):
        both = both.withColumn(name, F.expr(case_by_rule({code: str(r.version) for code, r in versions.items()})).cast("int"))
    return both.select(*columns)


def party_rollup(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Alerts of a month of daily detection rolled up to the primary
    customer, each linked transaction counted once."""
    inputs = load_inputs(spark, data_dir)
    if start is None or end is None:
        start, end = month_range(inputs.as_of)
    txn = inputs.txn.where(F.col("posting_date") <= F.lit(end))
    hits = checkpointed(detect_days(txn, inputs.account, inputs.rules, start, end, inputs.cash))
    links = evidence_days(txn, hits, inputs.rules, start, end, inputs.cash)
    per_alert = hits.select("as_of", "rule_code", "account_id", "customer_id")
    txns = (links.join(per_alert, ["as_of", "rule_code", "account_id"])
            .select("customer_id", "transaction_id", "posting_date", "amount", "direction")
            .dropDuplicates(["customer_id", "transaction_id", "posting_date"])
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("txn_count"),
                F.sum(F.when(F.col("direction") == "CREDIT", F.col("amount"))).alias("total_in"),
                F.sum(F.when(F.col("direction") == "DEBIT", F.col("amount"))).alias("total_out")))
    alerts = per_alert.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("alert_count"), F.countDistinct("account_id").alias("account_count"),
        F.array_sort(F.collect_set("rule_code")).alias("rule_codes"),
        F.date_add(F.min("as_of"), 1).alias("first_business_date"),
        F.date_add(F.max("as_of"), 1).alias("last_business_date"))
    return (alerts.join(txns, "customer_id", "left")
            .select("customer_id", "alert_count", "account_count", "rule_codes",
                    F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
                    F.col("total_in").cast("decimal(29,4)").alias("total_in"),
                    F.col("total_out").cast("decimal(29,4)").alias("total_out"),
                    "first_business_date", "last_business_date"))


def rerun_month(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Re-run the published business dates of a month (by default that of the
    latest one) after a correction, and store what changes: new alerts in a new
    revision per date, and a withdrawal event per published alert that no
    longer hits.

    All dates run in one job and give what they would one after another, each
    suppressed by the alerts that earlier dates added.  Dates with an OPEN
    delivery are left to the nightly run.  On the same store (``root`` or the
    session's) a second run changes nothing.
    """
    now, store, inputs = report_time(spark, now), open_store(spark, data_dir, root), load_inputs(spark, data_dir)
    alerts, deliveries = store.table("alert"), store.table("alert_delivery")
    last = last or latest_published_date(deliveries)
    first = first or last.replace(day=1)
    begin, end = (d - dt.timedelta(days=1) for d in (first, last))
    rules, txn = inputs.rules, store.history().where(F.col("posting_date") <= F.lit(end))
    opened = deliveries.where("status = 'OPEN'").select("business_date")
    hits = checkpointed(detect_days(txn, store.table("mst_account"), rules, begin, end, inputs.cash)
                        .withColumn("business_date", F.date_add("as_of", 1)).join(opened, "business_date", "left_anti"))
    keys = ["rule_code", "account_id", "business_date"]
    fresh = hits.join(fold_new_alerts(hits, alerts.where(F.col("business_date") <= F.lit(last)), deliveries, rules), keys, "left_semi")
    fresh = with_dense_ids(fresh, "alert_id", ["business_date", "rule_code", "account_id"], largest(alerts, "alert_id"))

    # One small row per date that gains alerts.
    revisions = {r["business_date"]: r["n"] for r in deliveries.groupBy("business_date").agg(F.max("revision").alias("n")).collect()}
    dates, next_id = sorted(r[0] for r in fresh.select("business_date").distinct().collect()), largest(deliveries, "delivery_id") + 1
    added = spark.createDataFrame([(next_id + i, d, revisions.get(d, 0) + 1, "READY", now, now, None, None, None, None)
                                   for i, d in enumerate(dates)], SCHEMAS["alert_delivery"])
    placed = fresh.join(F.broadcast(added.select("business_date", "delivery_id", "revision")), "business_date")
    first_run, order = largest(store.table("rule_run"), "run_id") + 1, F.expr(case_by_rule({r.rule_code: str(i) for i, r in enumerate(rules)}))
    run_id = first_run + F.datediff("business_date", F.lit(first)) * len(rules) + order
    in_range = alerts.where(F.col("business_date").between(F.lit(first), F.lit(last))).join(opened, "business_date", "left_anti")
    gone = withdrawals_of(hits, in_range, deliveries, rules, store.table("alert_event"))
    with store.change():
        stored = store.add_rows("alert", alert_rows(placed, rules, store.table("mst_customer"), run_id, now))
        links = evidence_days(txn, fresh.select("as_of", "rule_code", "account_id"), rules, begin, end, inputs.cash)
        store.add_rows("alert_txn", links.join(fresh.select("as_of", "rule_code", "account_id", "alert_id"),
                                               ["as_of", "rule_code", "account_id"]).select("alert_id", "transaction_id", "posting_date"))
        events = store_events(store, gone, f"no longer hit by the re-run of {first} to {last}", now)
        store.add_rows("alert_delivery", added)
        store.add_rows("delivery_total", control_totals(stored, added).withColumn("published_ts", wall_clock(now)))
        counts = {(r["business_date"], r["rule_code"]): r["count"] for r in stored.groupBy("business_date", "rule_code").count().collect()}
        store.add_rows("rule_run", spark.createDataFrame(
            [(first_run + k * len(rules) + i, r.rule_id, r.rule_code, d, "SUCCESS", now, now, counts.get((d, r.rule_code), 0), None)
             for k, d in enumerate(_days(first, last)) for i, r in enumerate(rules)], SCHEMAS["rule_run"]))
    columns = ["rule_code", "account_id", "alert_id", "delivery_id"]
    changes = (stored.select("business_date", F.lit("NEW").alias("change"), *columns, F.lit(None).cast("bigint").alias("event_id"))
               .unionByName(events.select("business_date", F.lit("WITHDRAWN").alias("change"), *columns, "event_id")))
    return changes.join(store.table("alert_delivery").select("delivery_id", "revision"), "delivery_id", "left").select(
        "business_date", "change", *columns, "revision", "event_id")
