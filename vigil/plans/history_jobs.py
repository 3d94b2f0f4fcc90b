"""History and ledger jobs: masters after an upsert, the batch ledger,
calendar gaps, retention and the operations views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.sql import wall_clock
from vigil.operators import history as h
from vigil.plans.clock import next_business_date, report_time
from vigil.plans.quality_jobs import staged_txn_counts, txn_violations
from vigil.sources.store import Store
from vigil.sources.tables import STORE, STORED, Tables
from vigil.session import new_work_dir


def next_batch(ledger: DataFrame) -> str:
    """The LOADED batch of the next business date to promote (the latest
    loaded one when a date has several)."""
    day = next_business_date(ledger)
    row = (ledger.where((F.col("status") == "LOADED") & (F.col("business_date") == F.lit(day)))
           .agg(F.max("batch_id").alias("b")).first())
    if row is None or row["b"] is None:
        raise ValueError(f"no LOADED batch for business date {day}")
    return row["b"]


def upserted_accounts(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                      now: dt.datetime | None = None) -> DataFrame:
    """Account master after upserting the next batch to promote."""
    tables = Tables(spark, data_dir)
    batch_id = batch_id or next_batch(tables.read("load_batch"))
    return h.upsert(tables.read("mst_account"), tables.read("stg_account"), "account_id", batch_id,
                    report_time(spark, now))


def upserted_customers(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    """Customer master after upserting the next batch to promote."""
    tables = Tables(spark, data_dir)
    batch_id = batch_id or next_batch(tables.read("load_batch"))
    return h.upsert(tables.read("mst_customer"), tables.read("stg_customer"), "customer_id", batch_id,
                    report_time(spark, now))


def ledger_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live, superseded, failed and pending batches per business date."""
    return h.batch_status_fold(Tables(spark, data_dir).read("load_batch"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting days missing between the first and last loaded day."""
    return h.calendar_gaps(Tables(spark, data_dir).read("mst_txn"))


def expired(spark: SparkSession, data_dir: str, business_date: dt.date | None = None) -> DataFrame:
    """Posting days past the 13-month retention of the next business date."""
    tables = Tables(spark, data_dir)
    business_date = business_date or next_business_date(tables.read("load_batch"))
    return h.expired_days(tables.read("mst_txn"), business_date)


def open_store(spark: SparkSession, data_dir: str, root: str | None = None) -> Store:
    """A store over the given history, masters and ledger.  Its changes are
    recorded in ``root``, else in the store that the session names, else in a
    fresh folder.  Nothing is copied: the given tables are the base."""
    tables = Tables(spark, data_dir)
    return Store(spark, root or spark.conf.get(STORE, None) or new_work_dir(spark, "store"), tables.given("mst_txn"),
                 {name: tables.given(name) for name in STORED})


def purge(store: Store, business_date: dt.date, months: int = 13) -> DataFrame:
    """Drop expired posting days from the store; returns what was removed."""
    cutoff = h.retention_cutoff(business_date, months)
    gone = (store.live_days().where(F.col("posting_date") < F.lit(cutoff))
            .select("posting_date", F.col("rows").alias("removed_rows")).collect())
    store.drop_days([r["posting_date"] for r in gone])
    schema = "posting_date date, removed_rows bigint"
    return store.spark.createDataFrame([(r["posting_date"], r["removed_rows"]) for r in gone], schema)


def retention(spark: SparkSession, data_dir: str, business_date: dt.date | None = None) -> DataFrame:
    """Drop the posting days past retention of the next business date from
    the stored history and report the removed days with their row counts."""
    tables = Tables(spark, data_dir)
    business_date = business_date or next_business_date(tables.read("load_batch"))
    return purge(open_store(spark, data_dir), business_date)


def ops_batches(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, days: int = 45) -> DataFrame:
    """Recent batches with transactions staged, rejected and promoted."""
    tables = Tables(spark, data_dir)
    today = report_time(spark, now).date()
    ledger = tables.read("load_batch").where(
        (F.col("business_date") >= F.lit(today - dt.timedelta(days=days))) & (F.col("business_date") <= F.lit(today)))
    rejected = txn_violations(tables, with_keys=False).groupBy("batch_id").agg(F.sum("n").alias("rejected_txn"))
    return (ledger.join(staged_txn_counts(tables.read("stg_txn")), "batch_id", "left")
            .join(rejected, "batch_id", "left")
            .select("batch_id", "business_date", "status",
                    F.coalesce("staged_txn", F.lit(0)).cast("bigint").alias("staged_txn"),
                    F.coalesce("rejected_txn", F.lit(0)).cast("bigint").alias("rejected_txn"),
                    F.col("txn_promoted_cnt").alias("promoted_txn")))


def ops_failures(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Failed batches of the last seven days with their messages."""
    since = report_time(spark, now) - dt.timedelta(days=7)
    ledger = Tables(spark, data_dir).read("load_batch")
    return ledger.where((F.col("status") == "FAILED") & (F.col("registered_ts") >= wall_clock(since))) \
        .select(F.lit("BATCH").alias("kind"), F.col("batch_id").alias("ref"), "business_date",
                F.col("error_msg").alias("message"))

