"""Case jobs: one case file per customer, kept in the store as deliveries are published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.sql import wall_clock
from vigil.operators import cases as c
from vigil.plans.clock import report_time
from vigil.plans.history_jobs import open_store
from vigil.sources.store import Store


def file_alerts(store: Store, now: dt.datetime) -> DataFrame:
    """Adds published alerts that are in no case yet to their customer's case,
    and returns what was added.  A customer's first alert opens the case."""
    published = c.published_alerts(store.table("alert"), store.table("alert_delivery"))
    fresh = published.join(store.table("case_alert"), "alert_id", "left_anti")
    return store.add_rows("case_alert", fresh.select("customer_id", "alert_id", wall_clock(now).alias("added_ts")))


def _filed(spark: SparkSession, data_dir: str, now: dt.datetime | None, root: str | None) -> tuple[DataFrame, DataFrame]:
    """All alerts in cases, with the time they were added, and the timelines."""
    store = open_store(spark, data_dir, root)
    file_alerts(store, report_time(spark, now))
    alerts = store.table("alert").join(store.table("case_alert").select("alert_id", "added_ts"), "alert_id")
    return alerts, c.case_timeline(alerts, store.table("alert_txn"), store.history())


def case_files(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Timeline of every customer's case: each transaction once, with the alerts behind it."""
    return _filed(spark, data_dir, now, root)[1]


def case_summaries(spark: SparkSession, data_dir: str, now: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Every case in one row: accounts, products, rules, alerts, days and totals."""
    alerts, timeline = _filed(spark, data_dir, now, root)
    return c.case_summary(alerts, timeline)
