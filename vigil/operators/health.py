"""Operational health findings, each with a check name, subject and severity.

Every check is a small filter or aggregate over a ledger; the report is
their union.  All time thresholds are measured from an explicit ``now`` so a
report is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.alerts import PUBLISHED, VISIBLE

STUCK_MINUTES = 120
CONFIRM_HOURS = 12
REJECTION_HOURS = 24
BACKLOG_HOURS = 24
RULE_DAYS = 2


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def _finding(df: DataFrame, check: str, subject, severity, message) -> DataFrame:
    return df.select(F.lit(check).alias("check"), subject.cast("string").alias("subject"),
                     severity.alias("severity"), message.cast("string").alias("message"))


def failed_rules(runs: DataFrame) -> DataFrame:
    """FAILED rule runs that no later run of the same rule and date made good."""
    good = runs.where(F.col("status") == "SUCCESS").groupBy("rule_code", "business_date").agg(F.max("run_id").alias("_good"))
    return (runs.where(F.col("status") == "FAILED").join(good, ["rule_code", "business_date"], "left")
            .where(F.col("_good").isNull() | (F.col("_good") < F.col("run_id"))).drop("_good"))


def last_steps(runs: DataFrame) -> DataFrame:
    """Status of the last run of each nightly step per business date, and
    whether the night is complete."""
    def last(step: str):
        return F.max_by("status", F.when(F.col("step") == step, F.col("run_id"))).alias(step.lower()[:7])

    steps = runs.groupBy("business_date").agg(last("PROMOTE"), last("DETECT"), last("RETAIN"))
    done = F.col("promote").isin("SUCCESS", "SKIPPED") & (F.col("detect") == "SUCCESS")
    return steps.withColumn("completed", F.coalesce(done, F.lit(False)))


def night_status(ledger: DataFrame, nights: DataFrame, runs: DataFrame, deliveries: DataFrame, today: dt.date,
                 days: int = 45) -> DataFrame:
    """One row per business date of the last ``days`` days in the batch ledger:
    its nightly steps, the rules still failed and the latest delivery's status."""
    dates = ledger.where((F.col("business_date") >= F.lit(today - dt.timedelta(days=days)))
                         & (F.col("business_date") <= F.lit(today))).select("business_date").distinct()
    failed = failed_rules(runs).groupBy("business_date").agg(F.array_sort(F.collect_set("rule_code")).alias("failed_rules"))
    latest = deliveries.groupBy("business_date").agg(
        F.max_by("status", F.struct("revision", "delivery_id")).alias("delivery_status"))
    return (dates.join(last_steps(nights), "business_date", "left").join(failed, "business_date", "left")
            .join(latest, "business_date", "left")
            .select("business_date", "promote", "detect", "retain", F.coalesce("completed", F.lit(False)).alias("completed"),
                    F.coalesce("failed_rules", F.array().cast("array<string>")).alias("failed_rules"), "delivery_status"))


def health_findings(ledger: DataFrame, alerts: DataFrame, deliveries: DataFrame, notices: DataFrame,
                    gaps: DataFrame, runs: DataFrame, nights: DataFrame, business_date: dt.date,
                    now: dt.datetime, leftovers: DataFrame | None = None) -> DataFrame:
    """``notices`` carries the rejection notices with their status, ``runs``
    and ``nights`` are the logs of rule runs and nightly steps, ``leftovers``
    the data of promotions that stopped (version, batch_id)."""
    crit, warn = F.lit("CRITICAL"), F.lit("WARN")
    stuck = ledger.where((F.col("status") == "PROMOTING") &
                         (F.col("loaded_ts") < _ts(now - dt.timedelta(minutes=STUCK_MINUTES))))
    parts = [
        _finding(stuck, "STUCK_BATCH", F.col("batch_id"), crit,
                 F.concat(F.lit("batch "), F.col("batch_id"), F.lit(" promoting since "),
                          F.col("loaded_ts").cast("string"))),
        _finding(deliveries.where(F.col("status") == "MISMATCH"), "DELIVERY_MISMATCH", F.col("delivery_id"), crit,
                 F.concat(F.lit("delivery "), F.col("delivery_id").cast("string"),
                          F.lit(" was confirmed with other totals"))),
        _finding(deliveries.where((F.col("status") == "READY") &
                                  (F.col("ready_ts") < _ts(now - dt.timedelta(hours=CONFIRM_HOURS)))),
                 "DELIVERY_NOT_CONFIRMED", F.col("delivery_id"), crit,
                 F.concat(F.lit("delivery "), F.col("delivery_id").cast("string"), F.lit(" ready since "),
                          F.col("ready_ts").cast("string"))),
    ]
    parts.append(_finding(
        failed_rules(runs).where(F.col("started_ts") > _ts(now - dt.timedelta(days=RULE_DAYS))).select("rule_code", "business_date").distinct(),
        "RULE_FAILED", F.concat(F.col("rule_code"), F.lit(":"), F.col("business_date").cast("string")), crit,
        F.concat(F.lit("rule "), F.col("rule_code"), F.lit(" has no successful run after its failure"))))
    complete = last_steps(nights).where((F.col("business_date") == F.lit(business_date)) & F.col("completed")).agg(
        F.count(F.lit(1)).alias("n"))
    parts.append(_finding(complete.where(F.col("n") == 0), "NIGHTLY_INCOMPLETE", F.lit(business_date.isoformat()), crit,
                          F.lit(f"promotion or detection of {business_date.isoformat()} has not succeeded")))
    published = (deliveries.where((F.col("business_date") == F.lit(business_date)) &
                                  F.col("status").isin(list(PUBLISHED)))
                 .agg(F.count(F.lit(1)).alias("n")))
    parts.append(_finding(published.where(F.col("n") == 0), "DELIVERY_NOT_PUBLISHED",
                          F.lit(business_date.isoformat()), crit,
                          F.lit(f"no published delivery for business date {business_date.isoformat()}")))
    open_notices = notices.where(F.col("status") == "OPEN")
    parts.append(_finding(
        open_notices, "ALERT_REJECTED",
        F.concat(F.col("action_id").cast("string"), F.lit(":"), F.col("delivery_id").cast("string")),
        F.when(F.col("rejected_ts") < _ts(now - dt.timedelta(hours=REJECTION_HOURS)), "CRITICAL").otherwise("WARN"),
        F.concat(F.lit("rejection of "), F.col("alert_count").cast("string"), F.lit(" alert(s) open: "),
                 F.col("reason"))))
    visible = deliveries.where(F.col("status").isin(list(VISIBLE))).select("delivery_id")
    backlog = (alerts.where(F.col("handed_off_ts").isNull() &
                            (F.col("created_ts") < _ts(now - dt.timedelta(hours=BACKLOG_HOURS))))
               .join(visible, "delivery_id", "left_semi").agg(F.count(F.lit(1)).alias("n")))
    parts.append(_finding(backlog.where(F.col("n") > 0), "ALERT_BACKLOG", F.col("n"), warn,
                          F.concat(F.col("n").cast("string"), F.lit(" unsent alert(s) older than 24 hours"))))
    missing = gaps.agg(F.count(F.lit(1)).alias("n"))
    parts.append(_finding(missing.where(F.col("n") > 0), "MISSING_POSTING_DAYS", F.col("n"), warn,
                          F.concat(F.col("n").cast("string"), F.lit(" posting day(s) missing from the history"))))
    if leftovers is not None:
        parts.append(_finding(leftovers, "LEFTOVER_DATA", F.coalesce("batch_id", "version"), warn,
                              F.concat(F.lit("history rows of version "), F.col("version"), F.lit(" were never committed"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
