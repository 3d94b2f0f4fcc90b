"""Loading months of history into an empty store in one go.

Every posting day is a batch that must be judged against the days before it.
Only two checks depend on how those days fared: ids already seen in the three
days before, and the volume of the week before.  So one job counts all other
violations for every batch, and finds for each repeated id the days that have
it; what is left to decide in date order is a few numbers per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.sql import wall_clock
from vigil.operators import history as h
from vigil.operators import quality as q
from vigil.plans.promotion_jobs import FAILURE_MESSAGES
from vigil.session import checkpointed, new_work_dir
from vigil.sources.schemas import SCHEMAS
from vigil.sources.store import Store

#: Posting days written and committed together; a restart repeats at most these.
COMMIT_DAYS = 62
VOLUME_DAYS, MIN_DAYS, LOW_PCT = 7, 3, 50


def rows_with_repeated_ids(txn: DataFrame) -> DataFrame:
    """(batch_id, transaction_id) of all rows whose id other rows have too, and
    of a few more.  Nearly every id is on one row only, so ids are first counted
    by an 8-byte hash, which leaves little to group by id and batch."""
    spark, path = txn.sparkSession, new_work_dir(txn.sparkSession, "repeated-ids")
    ids = txn.where(F.col("transaction_id").isNotNull()).select("batch_id", "transaction_id", F.xxhash64("transaction_id").alias("hash"))
    ids.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("hash").write.parquet(path)
    return ids.join(spark.read.parquet(path), "hash", "left_semi").drop("hash")


def repeated_ids(txn: DataFrame, posting_days: DataFrame) -> DataFrame:
    """(batch_id, transaction_id, n, earlier): ids that batches of the look-back
    days before have too, with those days.  Ids are reduced to one row per day
    first, so a window holds as many rows as there are days."""
    per_day = (txn.where(F.col("transaction_id").isNotNull()).groupBy("batch_id", "transaction_id").agg(F.count("*").alias("n"))
               .join(F.broadcast(posting_days), "batch_id"))
    before = Window.partitionBy("transaction_id").orderBy(F.unix_date("p")).rangeBetween(-q.DUPLICATE_LOOKBACK_DAYS, -1)
    return per_day.withColumn("earlier", F.collect_set("p").over(before)).where(F.size("earlier") > 0).drop("p")


def judge_in_order(batches: list, repeats: dict[str, list[tuple[set[dt.date], int]]]) -> list[dict]:
    """Outcome per batch, earliest first.  ``batches`` are rows with batch_id,
    business_date, staged_txn and the rejected rows that no other batch has a
    part in; ``repeats`` gives per batch how often ids repeat, with the days.
    If the first batch fails, which brings the masters, no other is tried."""
    out, promoted = [], {}
    for b in batches:
        row = {"batch_id": b["batch_id"], "business_date": b["business_date"], "staged_txn": b["staged_txn"],
               "rejected_rows": None, "outcome": "NOT_RUN", "reason": None, "days": 0}
        out.append(row)
        if out[0]["outcome"] == "FAILED":
            continue
        rejected = b["rejected"] + sum(n for days, n in repeats.get(b["batch_id"], []) if days & promoted.keys())
        week = [promoted[d] for k in range(1, VOLUME_DAYS + 1) if (d := b["business_date"] - dt.timedelta(days=k + 1)) in promoted]
        short = len(week) >= MIN_DAYS and b["staged_txn"] * 100 * len(week) < sum(week) * LOW_PCT
        reason = "EMPTY" if not b["staged_txn"] else "REJECTS" if rejected else "VOLUME" if short else None
        row.update(rejected_rows=rejected, reason=reason, outcome="FAILED" if reason else "PROMOTED", days=len(week))
        if not reason:
            promoted[b["business_date"] - dt.timedelta(days=1)] = b["staged_txn"]
    return out


def load_history(store: Store, feeds: Mapping[str, DataFrame], txn_types: tuple[str, ...], now: dt.datetime) -> DataFrame:
    """Judge and load one batch per posting day into a store without history.

    ``feeds`` holds ``load_batch`` (the LOADED batches, one per business date),
    ``stg_txn``, and ``stg_account`` and ``stg_customer``, which come with the
    earliest batch.  A failed day stays out of the history and doesn't count
    for later ones; its staged rows are kept and its rejects reported.  Called
    again after a stop, the load goes on with the days not yet committed.
    """
    spark, txn, accounts, customers = store.spark, feeds["stg_txn"], feeds["stg_account"], feeds["stg_customer"]
    ledger = feeds["load_batch"]
    days = F.broadcast(q.posting_days(ledger))  # one row per batch
    nothing, twice = txn.where("false"), rows_with_repeated_ids(txn)
    found = checkpointed(
        q.txn_violations(txn, accounts, accounts, nothing, txn_types, days, ids=twice)
        .unionByName(q.account_violations(accounts, customers, customers.where("false")))
        .unionByName(q.customer_violations(customers)).groupBy("batch_id", "rule_id", "key").agg(F.sum("n").alias("n")))
    repeats = checkpointed(repeated_ids(twice, days))
    staged = txn.groupBy("batch_id").agg(F.count("*").alias("staged_txn"))
    rejected = found.groupBy("batch_id").agg(F.sum("n").alias("rejected"))
    batches = (ledger.select("batch_id", "business_date").join(staged, "batch_id", "left").join(rejected, "batch_id", "left")
               .na.fill(0).orderBy("business_date", "batch_id").collect())
    seen: dict[str, list] = {}
    for r in repeats.groupBy("batch_id", F.array_sort("earlier").alias("earlier")).agg(F.sum("n").alias("n")).collect():
        seen.setdefault(r["batch_id"], []).append((set(r["earlier"]), r["n"]))
    outcomes = judge_in_order(batches, seen)
    good, bad = ([o for o in outcomes if o["outcome"] == wanted] for wanted in ("PROMOTED", "FAILED"))

    ts, columns = wall_clock(now), [c for c in SCHEMAS["mst_txn"].names if c != "created_ts"]
    known = {r["batch_id"] for r in store.table("load_batch").select("batch_id").collect()}
    todo = [o for o in good if o["batch_id"] not in known]
    for start in range(0, len(todo), COMMIT_DAYS):
        part = todo[start:start + COMMIT_DAYS]
        ids = [o["batch_id"] for o in part]
        counts = {o["business_date"] - dt.timedelta(days=1): o["staged_txn"] for o in part}
        with store.change():
            if part[0] is good[0]:
                for name, rows, key in (("mst_account", accounts, "account_id"), ("mst_customer", customers, "customer_id")):
                    store.put_table(name, h.upsert(store.table(name), rows, key, ids[0], now))
            store.write_days(txn.where(F.col("batch_id").isin(ids)).select(*columns).withColumn("created_ts", ts), counts, counts)
            done = spark.createDataFrame([(o["batch_id"], o["staged_txn"]) for o in part], "batch_id string, n bigint")
            store.add_rows("load_batch", ledger.join(F.broadcast(done), "batch_id").withColumns(
                {"status": F.lit("PROMOTED"), "promoted_ts": ts, "txn_promoted_cnt": F.col("n")}).select(*SCHEMAS["load_batch"].names))
            store.clean_staged(ids)
    failed = [o for o in bad if o["batch_id"] not in known]
    if failed:
        messages = spark.createDataFrame([(o["batch_id"], FAILURE_MESSAGES[o["reason"]].format(
            n=o["rejected_rows"], s=o["staged_txn"], d=o["days"])) for o in failed], "batch_id string, message string")
        loaded = F.lit([o["business_date"] - dt.timedelta(days=1) for o in good]).cast("array<date>")
        again = repeats.where(F.arrays_overlap("earlier", loaded)).select(
            "batch_id", F.lit("TXN-009").alias("rule_id"), F.col("transaction_id").alias("key"), "n")
        entity = F.element_at(F.create_map(*map(F.lit, ("CUS", "CUSTOMER", "ACC", "ACCOUNT", "TXN", "TXN"))), F.substring("rule_id", 1, 3))
        rejects = found.unionByName(again).join(F.broadcast(messages), "batch_id", "left_semi")
        with store.change():
            store.add_rows("reject_report", q.reject_report(rejects, "").withColumn("entity", entity))
            store.add_rows("load_batch", ledger.join(F.broadcast(messages), "batch_id").withColumns(
                {"status": F.lit("FAILED"), "error_msg": F.col("message")}).select(*SCHEMAS["load_batch"].names))
    names = ["batch_id", "business_date", "staged_txn", "rejected_rows", "outcome", "reason"]
    return spark.createDataFrame([tuple(o[c] for c in names) for o in outcomes],
                                 "batch_id string, business_date date, staged_txn bigint, rejected_rows bigint, outcome string, reason string")
