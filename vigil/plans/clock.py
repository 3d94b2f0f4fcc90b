"""Dates every job agrees on, derived from the ledgers where they can be.

Operational reports need a clock.  Jobs take ``now`` explicitly; without one
they use the session setting ``spark.vigil.report_time`` and otherwise the
reporting time of the cycle these tables describe: the morning after the
nightly run of business date 2026-10-01, when operations read the reports.
Pinning it keeps a re-run of a report reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_TIME = dt.datetime(2026, 10, 2, 9, 0, 0)
LIVE = ("PROMOTED", "CLEANED")


def report_time(spark: SparkSession, now: dt.datetime | None = None) -> dt.datetime:
    if now is not None:
        return now
    setting = spark.conf.get("spark.vigil.report_time", None)
    return dt.datetime.fromisoformat(setting) if setting else REPORT_TIME


def latest_published_date(deliveries: DataFrame) -> dt.date:
    """Latest business date with a published delivery (the date a re-run
    of published output refers to by default)."""
    return (deliveries.where(F.col("status").isin("READY", "CONFIRMED", "MISMATCH"))
            .agg(F.max("business_date")).first()[0])


def next_business_date(ledger: DataFrame) -> dt.date:
    """The business date after the latest one with a live batch."""
    latest = ledger.where(F.col("status").isin(*LIVE)).agg(F.max("business_date")).first()[0]
    return latest + dt.timedelta(days=1)
