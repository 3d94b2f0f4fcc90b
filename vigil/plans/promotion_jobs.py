"""Promotion of staged daily batches into the history and masters.

A batch is promoted all or nothing: every staged row is validated, the
reject report is stored, the volume is checked, and only a clean batch
replaces its posting day in the history, upserts the masters and becomes
the live batch of its business date (superseding an earlier one).  All
changes of one promotion are committed together through the store.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.sql import wall_clock
from vigil.operators import history as h
from vigil.operators import quality as q
from vigil.operators.activity import listed_days
from vigil.plans.clock import next_business_date, report_time
from vigil.plans.history_jobs import open_store, purge
from vigil.plans.quality_jobs import known_txn_types, staged_txn_counts
from vigil.sources.schemas import SCHEMAS
from vigil.sources.store import Store
from vigil.sources.tables import Tables
from vigil.session import checkpointed

log = logging.getLogger(__name__)

ENTITIES = (("CUSTOMER", "stg_customer", "customer_id"), ("ACCOUNT", "stg_account", "account_id"),
            ("TXN", "stg_txn", "transaction_id"))


@dataclass
class Outcome:
    batch_id: str
    business_date: dt.date
    outcome: str
    reason: str | None


def _staged(tables: Tables, batch_id: str) -> dict[str, DataFrame]:
    return {name: tables.read(name).where(F.col("batch_id") == batch_id)
            for name in ("stg_customer", "stg_account", "stg_txn")}


def commit_batch(store: Store, tables: Tables, batch_id: str, business_date: dt.date, staged_rows: int,
                 now: dt.datetime) -> None:
    """Commit a validated batch: replace its posting day, upsert both masters
    and make it the live batch of its business date."""
    posting_day = business_date - dt.timedelta(days=1)
    ts = wall_clock(now)
    txn_cols = [f.name for f in SCHEMAS["mst_txn"].fields if f.name != "created_ts"]
    rows = tables.read("stg_txn").where(F.col("batch_id") == batch_id).select(*txn_cols).withColumn("created_ts", ts)
    with store.change():
        store.write_days(rows, [posting_day], {posting_day: staged_rows})
        store.put_table("mst_account", h.upsert(store.table("mst_account"), tables.read("stg_account"), "account_id",
                                                batch_id, now))
        store.put_table("mst_customer", h.upsert(store.table("mst_customer"), tables.read("stg_customer"), "customer_id",
                                                 batch_id, now))
        ledger = store.table("load_batch")
        same_day_live = (F.col("business_date") == F.lit(business_date)) & F.col("status").isin("PROMOTED", "CLEANED") & \
            (F.col("batch_id") != batch_id)
        me = F.col("batch_id") == batch_id
        store.put_table("load_batch", ledger
                        .withColumn("superseded_by", F.when(same_day_live, F.lit(batch_id)).otherwise(F.col("superseded_by")))
                        .withColumn("promoted_ts", F.when(me, ts).otherwise(F.col("promoted_ts")))
                        .withColumn("txn_promoted_cnt", F.when(me, F.lit(staged_rows)).otherwise(F.col("txn_promoted_cnt")))
                        .withColumn("status", F.when(same_day_live, "SUPERSEDED").when(me, "PROMOTED")
                                    .otherwise(F.col("status"))))
        store.clean_staged([batch_id])


def commit_batches(store: Store, tables: Tables, batches: list[tuple[str, dt.date, int]], now: dt.datetime) -> None:
    """Commit several validated batches of different posting days together:
    one history write for all their days, one upsert per master (the last
    batch wins per key) and one ledger update."""
    days = [b - dt.timedelta(days=1) for _, b, _ in batches]
    if len(set(days)) < len(days):
        for batch_id, business_date, staged_rows in batches:
            commit_batch(store, tables, batch_id, business_date, staged_rows, now)
        return
    ids = [b for b, _, _ in batches]
    ts = wall_clock(now)
    txn_cols = [f.name for f in SCHEMAS["mst_txn"].fields if f.name != "created_ts"]
    rows = tables.read("stg_txn").where(F.col("batch_id").isin(ids)).select(*txn_cols).withColumn("created_ts", ts)
    with store.change():
        store.write_days(rows, days, {d: n for d, (_, _, n) in zip(days, batches)})
        store.put_table("mst_account", h.upsert_batches(store.table("mst_account"), tables.read("stg_account"),
                                                        "account_id", ids, now))
        store.put_table("mst_customer", h.upsert_batches(store.table("mst_customer"), tables.read("stg_customer"),
                                                         "customer_id", ids, now))
        by_date = {business_date: batch_id for batch_id, business_date, _ in batches}
        winner = F.lit(None).cast("string")
        count = F.lit(None).cast("bigint")
        for batch_id, business_date, staged_rows in batches:
            winner = F.when(F.col("business_date") == F.lit(business_date), F.lit(batch_id)).otherwise(winner)
            count = F.when(F.col("batch_id") == batch_id, F.lit(staged_rows)).otherwise(count)
        ledger = store.table("load_batch")
        mine = F.col("batch_id").isin(ids)
        superseded = F.col("business_date").isin(list(by_date)) & F.col("status").isin("PROMOTED", "CLEANED") & ~mine
        store.put_table("load_batch", ledger
                        .withColumn("superseded_by", F.when(superseded, winner).otherwise(F.col("superseded_by")))
                        .withColumn("promoted_ts", F.when(mine, ts).otherwise(F.col("promoted_ts")))
                        .withColumn("txn_promoted_cnt", F.when(mine, count).otherwise(F.col("txn_promoted_cnt")))
                        .withColumn("status", F.when(superseded, "SUPERSEDED").when(mine, "PROMOTED")
                                    .otherwise(F.col("status"))))
        store.clean_staged(ids)


FAILURE_MESSAGES = {"EMPTY": "Batch has no transactions", "REJECTS": "Batch rejected: {n} rows failed validation",
                    "VOLUME": "Too few transactions: {s} staged, under half of the average of the {d} latest live batches"}


def fail_batches(store: Store, failures: dict[str, str]) -> None:
    """Mark batches FAILED with their messages; staged rows stay."""
    if not failures:
        return
    message = F.lit(None).cast("string")
    for batch_id, text in failures.items():
        message = F.when(F.col("batch_id") == batch_id, F.lit(text)).otherwise(message)
    failed = F.col("batch_id").isin(list(failures))
    store.put_table("load_batch", store.table("load_batch")
                    .withColumn("error_msg", F.when(failed, message).otherwise(F.col("error_msg")))
                    .withColumn("status", F.when(failed, F.lit("FAILED")).otherwise(F.col("status"))))


def promote_one(store: Store, tables: Tables, batch_id: str, now: dt.datetime) -> Outcome:
    """Validate one batch against the store's current state and, when clean,
    commit it.  The reject report and the ledger change are stored either way."""
    ledger = store.table("load_batch")
    business_date = ledger.where(F.col("batch_id") == batch_id).select("business_date").first()["business_date"]
    posting_day = business_date - dt.timedelta(days=1)
    staged = _staged(tables, batch_id)
    lookback = [posting_day - dt.timedelta(days=k) for k in range(1, q.DUPLICATE_LOOKBACK_DAYS + 1)]
    days = q.posting_days(ledger.where(F.col("batch_id") == batch_id))
    report = (q.reject_report(q.customer_violations(staged["stg_customer"]), "CUSTOMER")
              .unionByName(q.reject_report(q.account_violations(staged["stg_account"], staged["stg_customer"],
                                                                store.table("mst_customer")), "ACCOUNT"))
              .unionByName(q.reject_report(q.txn_violations(staged["stg_txn"], staged["stg_account"],
                                                            store.table("mst_account"), store.history(),
                                                            known_txn_types(tables.read("ref_txn_type")), days,
                                                            lookback), "TXN")))
    rejected = store.add_rows("reject_report", report).agg(F.sum("reject_count").alias("n")).first()["n"] or 0
    volume = q.volume_check(ledger, staged_txn_counts(staged["stg_txn"])).where(F.col("batch_id") == batch_id).first()
    staged_rows = volume["staged_txn"]
    reason = "EMPTY" if staged_rows == 0 else "REJECTS" if rejected > 0 else \
        "VOLUME" if volume["verdict"] == "FAIL" else None
    if reason is not None:
        fail_batches(store, {batch_id: FAILURE_MESSAGES[reason].format(
            n=rejected, s=staged_rows, d=volume["trailing_days"])})
        return Outcome(batch_id, business_date, "FAILED", reason)
    _set_status(store, batch_id, "PROMOTING")  # what a crash leaves, for the health check to find
    try:
        commit_batch(store, tables, batch_id, business_date, staged_rows, now)
    except Exception:
        _set_status(store, batch_id, "LOADED")
        raise
    return Outcome(batch_id, business_date, "PROMOTED", None)


def _set_status(store: Store, batch_id: str, status: str) -> None:
    store.put_table("load_batch", store.table("load_batch").withColumn(
        "status", F.when(F.col("batch_id") == batch_id, status).otherwise(F.col("status"))))


def loaded_batches(ledger: DataFrame) -> list[tuple[str, dt.date]]:
    """LOADED batches in promotion order (business date, then batch id); one
    entry per pending daily feed."""
    rows = (ledger.where(F.col("status") == "LOADED").select("batch_id", "business_date")
            .orderBy("business_date", "batch_id").collect())
    return [(r["batch_id"], r["business_date"]) for r in rows]


def promote_backlog(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Promote all loaded batches earliest first, each seeing the effects of
    the ones before; the first failure stops the run."""
    now = report_time(spark, now)
    tables = Tables(spark, data_dir)
    store = open_store(spark, data_dir, root)
    out, stopped = [], False
    for batch_id, business_date in loaded_batches(tables.read("load_batch")):
        if stopped:
            out.append((batch_id, business_date, "NOT_RUN", None))
            continue
        result = promote_one(store, tables, batch_id, now)
        out.append((batch_id, business_date, result.outcome, result.reason))
        stopped = result.outcome == "FAILED"
    return spark.createDataFrame(out, "batch_id string, business_date date, outcome string, reason string")


def account_activity(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Each account's active days per month, after the loaded batches are
    promoted and expired days purged.  The calendar is built from the history
    once; every change then touches only the months it is about."""
    store = open_store(spark, data_dir, root)
    store.start_activity()
    business_date = next_business_date(store.table("load_batch"))
    promote_backlog(spark, data_dir, now, store.root)
    store = open_store(spark, data_dir, store.root)
    purge(store, business_date)
    return listed_days(store.activity())


def promote_batches(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Per LOADED batch, judged alone against the given tables, and per
    entity: staged, rejected and promoted rows and the batch status.  The
    reject report is stored for every batch; clean batches are then committed
    to a store in promotion order and failed ones marked with their reason."""
    now = report_time(spark, now)
    tables = Tables(spark, data_dir)
    from vigil.plans import quality_jobs as qj
    violations = {"CUSTOMER": checkpointed(qj.customer_violations(tables)),
                  "ACCOUNT": checkpointed(qj.account_violations(tables)),
                  "TXN": checkpointed(qj.txn_violations(tables))}
    rejected = (violations["CUSTOMER"].unionByName(violations["ACCOUNT"]).unionByName(violations["TXN"])
                .groupBy("batch_id").agg(F.sum("n").alias("rejected_rows")))
    volume = q.volume_check(tables.read("load_batch"), staged_txn_counts(tables.read("stg_txn")))
    verdict = checkpointed(q.batch_verdicts(volume, rejected))
    parts = []
    for entity, table, key in ENTITIES:
        staged = tables.read(table).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("staged_cnt"), F.countDistinct(key).alias("keys"))
        rej = violations[entity].groupBy("batch_id").agg(F.sum("n").alias("rejected_cnt"))
        parts.append(verdict.join(staged, "batch_id", "left").join(rej, "batch_id", "left")
                     .select("batch_id", F.lit(entity).alias("entity"),
                             F.coalesce("staged_cnt", F.lit(0)).cast("bigint").alias("staged_cnt"),
                             F.coalesce("rejected_cnt", F.lit(0)).cast("bigint").alias("rejected_cnt"),
                             F.when(F.col("outcome") == "FAILED", F.lit(0))
                             .otherwise(F.coalesce(F.col("staged_cnt") if entity == "TXN" else F.col("keys"), F.lit(0)))
                             .cast("bigint").alias("promoted_cnt"),
                             F.col("outcome").alias("status")))
    result = checkpointed(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    store = open_store(spark, data_dir)
    store.add_rows("reject_report", q.reject_report(violations["CUSTOMER"], "CUSTOMER")
                   .unionByName(q.reject_report(violations["ACCOUNT"], "ACCOUNT"))
                   .unionByName(q.reject_report(violations["TXN"], "TXN")))
    outcomes = {r["batch_id"]: r for r in verdict.join(volume.select("batch_id", "staged_txn", "trailing_days"), "batch_id").collect()}
    failures, clean = {}, []
    for batch_id, business_date in loaded_batches(tables.read("load_batch")):
        row = outcomes.get(batch_id)
        if row is None:
            continue
        if row["outcome"] == "PROMOTED":
            clean.append((batch_id, business_date, row["staged_txn"]))
        else:
            failures[batch_id] = FAILURE_MESSAGES[row["reason"]].format(
                n=row["rejected_rows"], s=row["staged_txn"], d=row["trailing_days"])
    if clean:
        commit_batches(store, tables, clean, now)
    fail_batches(store, failures)
    return result


def redelivered_batch(ledger: DataFrame) -> str:
    """The LOADED batch that re-delivers a business date which already has a
    live batch (the latest such batch)."""
    live = ledger.where(F.col("status").isin("PROMOTED", "CLEANED")).select("business_date").distinct()
    row = (ledger.where(F.col("status") == "LOADED").join(live, "business_date", "left_semi")
           .agg(F.max("batch_id").alias("b")).first())
    if row["b"] is None:
        raise ValueError("no LOADED batch re-delivers a promoted business date")
    return row["b"]


def replace_day(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                now: dt.datetime | None = None) -> DataFrame:
    """Promote a corrected re-delivery of a promoted business date and return
    the rows of its posting day afterwards.  A re-delivery that fails its
    checks is marked FAILED and leaves the day as it was."""
    now = report_time(spark, now)
    tables = Tables(spark, data_dir)
    ledger = tables.read("load_batch")
    batch_id = batch_id or redelivered_batch(ledger)
    store = open_store(spark, data_dir)
    result = promote_one(store, tables, batch_id, now)
    if result.outcome != "PROMOTED":
        log.warning("re-delivery %s failed (%s); its posting day stays as it was", batch_id, result.reason)
    day = result.business_date - dt.timedelta(days=1)
    return (store.history().where(F.col("posting_date") == F.lit(day))
            .select("transaction_id", "posting_date", "account_id", "txn_type", "direction", "amount", "txn_ts",
                    "batch_id"))


# Housekeeping

STUCK_MINUTES = 120


class BatchRefused(ValueError):
    """A batch isn't in a state that allows what was asked for."""


def reopen_batches(store: Store, batch_ids: list[str]) -> None:
    """Return batches whose promotion crashed, or that failed, to the queue.
    What their last attempt left in the ledger and the reject report is
    cleared, and history rows that it wrote without committing are given up.  A batch whose staged rows are cleaned can't be promoted again."""
    mine = F.col("batch_id").isin(batch_ids)
    state = {r["batch_id"]: r for r in store.table("load_batch").where(mine).collect()}
    for batch_id in batch_ids:
        row = state.get(batch_id)
        if row is None or row["cleaned_ts"] is not None or row["status"] not in ("PROMOTING", "FAILED"):
            raise BatchRefused(f"batch {batch_id} can't be reopened: " + (
                "unknown" if row is None else "its staged rows are cleaned" if row["cleaned_ts"] else f"it is {row['status']}"))
    cleared = {c: F.when(mine, None).otherwise(F.col(c)) for c in ("error_msg", "promoted_ts", "superseded_by", "txn_promoted_cnt")}
    with store.change():
        store.put_table("load_batch", store.table("load_batch").withColumns(
            cleared | {"status": F.when(mine, "LOADED").otherwise(F.col("status"))}))
        lost = store.leftovers().where(mine).collect()
        if lost:
            store.abandon(r["version"] for r in lost)
        report = store.table("reject_report")
        if not report.where(mine).isEmpty():
            store.put_table("reject_report", report.where(~mine))


def clean_and_reopen(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Drop the staged rows of finished batches and return crashed promotions
    to the queue.  A promotion counts as crashed if its batch was loaded over
    two hours ago.  Returns one row per batch with the staged rows removed; a
    second run on the same store finds nothing to do."""
    now, tables, store = report_time(spark, now), Tables(spark, data_dir), open_store(spark, data_dir, root)
    ledger = store.table("load_batch").where("cleaned_ts IS NULL")
    finished = ledger.where(F.col("status").isin("FAILED", "PROMOTED")).select(
        "batch_id", F.lit("CLEANED").alias("action"), F.when(F.col("status") == "PROMOTED", "CLEANED").otherwise("FAILED").alias("status"))
    crashed = ledger.where((F.col("status") == "PROMOTING") & (F.col("loaded_ts") < wall_clock(now - dt.timedelta(minutes=STUCK_MINUTES)))) \
        .select("batch_id", F.lit("REOPENED").alias("action"), F.lit("LOADED").alias("status"))
    todo = checkpointed(finished.unionByName(crashed))
    clean, reopen = ([r["batch_id"] for r in todo.where(F.col("action") == a).collect()] for a in ("CLEANED", "REOPENED"))
    result = todo
    for _, table, _ in ENTITIES:
        name = "removed_" + table.removeprefix("stg_")
        removed = store.staged(tables.given(table)).where(F.col("batch_id").isin(clean)).groupBy("batch_id").agg(F.count("*").alias(name))
        result = result.join(removed, "batch_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    result = checkpointed(result.select("batch_id", "action", "status", "removed_txn", "removed_account", "removed_customer"))
    with store.change():
        if clean:
            mine = F.col("batch_id").isin(clean)
            store.clean_staged(clean)
            store.put_table("load_batch", store.table("load_batch").withColumns({
                "cleaned_ts": F.when(mine, wall_clock(now)).otherwise(F.col("cleaned_ts")),
                "status": F.when(mine & (F.col("status") == "PROMOTED"), "CLEANED").otherwise(F.col("status"))}))
        if reopen:
            reopen_batches(store, reopen)
    return result
