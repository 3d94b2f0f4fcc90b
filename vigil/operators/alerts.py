"""From rule hits to alerts: suppression, diffing against published alerts,
new delivery revisions and withdrawals.

Published alerts never change.  A re-run of a business date only adds alerts
the earlier runs did not publish, in the still-open delivery of that date or
in a new revision, and withdraws published alerts the rules no longer hit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.ids import with_dense_ids
from vigil.functions.rules import Rule

PUBLISHED = ("READY", "CONFIRMED", "MISMATCH")
VISIBLE = ("READY", "MISMATCH")


def _per_rule(rules: Sequence[Rule], value, otherwise=None) -> Column:
    expr = F.lit(otherwise)
    for r in rules:
        expr = F.when(F.col("rule_code") == r.rule_code, F.lit(value(r))).otherwise(expr)
    return expr


def build_alerts(hits: DataFrame, rules: Sequence[Rule], customer: DataFrame, business_date: dt.date | Column) -> DataFrame:
    """Alert rows for hits: rule id and version of the ACTIVE rule, the rule
    name as summary, and the primary customer's details frozen as a snapshot
    (all null when the customer is unknown)."""
    snap = customer.select("customer_id", F.col("full_name").alias("customer_name"), "customer_type",
                           F.col("country_code").alias("customer_country"),
                           F.col("state_code").alias("customer_state"))
    return (hits.join(snap, "customer_id", "left")
            .select(_per_rule(rules, lambda r: r.rule_id).cast("bigint").alias("rule_id"), "rule_code",
                    _per_rule(rules, lambda r: r.version).cast("int").alias("rule_version"),
                    F.lit(business_date).cast("date").alias("business_date"), "account_id", "customer_id",
                    "product_type", _per_rule(rules, lambda r: r.name).cast("string").alias("summary"),
                    "customer_name", "customer_type", "customer_country", "customer_state"))


def mark_suppressed(hits: DataFrame, alerts: DataFrame, rules: Sequence[Rule], business_date: dt.date) -> DataFrame:
    """Add ``suppressed``: an alert of the same rule and account raised within
    the rule's suppression days before the business date covers the hit."""
    longest = max([r.suppress_days for r in rules] + [0])
    d = F.lit(business_date).cast("date")
    days = _per_rule(rules, lambda r: r.suppress_days, 0)
    recent = (alerts.where((F.col("business_date") < d) &
                           (F.col("business_date") >= F.lit(business_date - dt.timedelta(days=longest))))
              .select("rule_code", "account_id", "business_date")
              .where((days > 0) & (F.col("business_date") >= F.date_sub(d, days)))
              .select("rule_code", "account_id").distinct()
              .withColumn("suppressed", F.lit(True)))
    return (hits.join(recent, ["rule_code", "account_id"], "left")
            .withColumn("suppressed", F.coalesce(F.col("suppressed"), F.lit(False))))


def published_alerts(alerts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Alerts whose delivery was published (READY, CONFIRMED or MISMATCH)."""
    live = deliveries.where(F.col("status").isin(list(PUBLISHED))).select("delivery_id")
    return alerts.join(live, "delivery_id", "left_semi")


def target_delivery(deliveries: DataFrame, business_date: dt.date) -> DataFrame:
    """One row (delivery_id, revision, is_open): the OPEN delivery of the date,
    or the next delivery id with the next revision of the date."""
    d = F.lit(business_date).cast("date")
    summary = deliveries.agg(
        F.max("delivery_id").alias("max_id"),
        F.max(F.when(F.col("business_date") == d, F.col("revision"))).alias("max_rev"),
        F.max(F.when((F.col("business_date") == d) & (F.col("status") == "OPEN"),
                     F.col("delivery_id"))).alias("open_id"),
        F.max(F.when((F.col("business_date") == d) & (F.col("status") == "OPEN"),
                     F.col("revision"))).alias("open_rev"))
    return summary.select(
        F.coalesce(F.col("open_id"), F.coalesce(F.col("max_id"), F.lit(0)) + 1).cast("bigint").alias("delivery_id"),
        F.coalesce(F.col("open_rev"), F.coalesce(F.col("max_rev"), F.lit(0)) + 1).cast("int").alias("revision"),
        F.col("open_id").isNotNull().alias("is_open"))


def new_alerts(candidates: DataFrame, alerts: DataFrame, deliveries: DataFrame, business_date: dt.date) -> DataFrame:
    """Unsuppressed hits without a published alert of the same rule, account
    and business date, placed in the target delivery with fresh alert ids
    above every existing id."""
    d = F.lit(business_date).cast("date")
    done = (published_alerts(alerts, deliveries).where(F.col("business_date") == d)
            .select("rule_code", "account_id"))
    fresh = candidates.join(done, ["rule_code", "account_id"], "left_anti")
    target = target_delivery(deliveries, business_date).first()
    base = alerts.agg(F.max("alert_id")).first()[0] or 0
    placed = (fresh.withColumn("delivery_id", F.lit(target["delivery_id"]).cast("bigint"))
              .withColumn("revision", F.lit(target["revision"]).cast("int")))
    return with_dense_ids(placed, "alert_id", ["rule_code", "account_id"], base).withColumn("business_date", d)


def fold_new_alerts(hits: DataFrame, alerts: DataFrame, deliveries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Which hits (``business_date``, ``rule_code``, ``account_id``) of many
    dates become alerts if the dates run one after another, each suppressed by
    the alerts that those before it added.

    Whether a hit is suppressed depends on the last alert before it alone, so
    the days of one rule and account are folded in order.  Such a group has at
    most one entry per day.
    """
    keys = ["rule_code", "account_id", "business_date"]
    no = F.lit(False)
    published = published_alerts(alerts, deliveries).select(*keys, no.alias("hit"), F.lit(True).alias("known"))
    other = alerts.select(*keys, no.alias("hit"), no.alias("known"))
    involved = hits.select("rule_code", "account_id").distinct()
    known = published.unionByName(other).join(involved, ["rule_code", "account_id"], "left_semi").withColumn("alert", F.lit(True))
    days = (hits.select(*keys, F.lit(True).alias("hit"), no.alias("known"), no.alias("alert")).unionByName(known)
            .groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("hit", "known", "alert")])
            .groupBy("rule_code", "account_id").agg(F.array_sort(F.collect_list(F.struct("business_date", "hit", "known", "alert"))).alias("days")))
    quiet = _per_rule(rules, lambda r: r.suppress_days, 0)
    fresh = """day.hit AND NOT day.known AND (quiet = 0 OR seen.last IS NULL OR seen.last < date_sub(day.business_date, quiet))"""
    folded = F.expr(f"""aggregate(days, named_struct('last', CAST(NULL AS DATE), 'new', CAST(array() AS array<date>)),
        (seen, day) -> named_struct('last', if(day.alert OR ({fresh}), day.business_date, seen.last),
                                    'new', if({fresh}, array_append(seen.new, day.business_date), seen.new)), seen -> seen.new)""")
    return (days.withColumn("quiet", quiet.cast("int")).select("rule_code", "account_id", F.explode(folded).alias("business_date")))


def withdrawals_of(hits: DataFrame, alerts: DataFrame, deliveries: DataFrame, rules: Sequence[Rule],
                   events: DataFrame | None = None) -> DataFrame:
    """Published alerts whose rule ran for their business date and no longer
    hits the account, one WITHDRAWN event each, never repeated.  ``hits`` and
    ``alerts`` carry a ``business_date``; alerts of other dates are left out
    by the caller."""
    out = (published_alerts(alerts, deliveries).where(F.col("rule_code").isin([r.rule_code for r in rules]))
           .join(hits.select("rule_code", "account_id", "business_date"), ["rule_code", "account_id", "business_date"], "left_anti"))
    if events is not None:
        out = out.join(events.where(F.col("event_type") == "WITHDRAWN").select("alert_id"), "alert_id", "left_anti")
    return out.select("alert_id", "rule_code", "account_id", "business_date", "delivery_id",
                      F.lit("WITHDRAWN").alias("event_type"))


def withdrawals(hits: DataFrame, alerts: DataFrame, deliveries: DataFrame, rules: Sequence[Rule],
                business_date: dt.date, events: DataFrame | None = None) -> DataFrame:
    """Withdrawals of a run for one business date."""
    d = F.lit(business_date).cast("date")
    return withdrawals_of(hits.withColumn("business_date", d), alerts.where(F.col("business_date") == d), deliveries, rules, events)


def event_feed(events: DataFrame, alerts: DataFrame, deliveries: DataFrame, after_id: int = 0) -> DataFrame:
    """Events after the last one that a consumer has seen, oldest first, with
    the alert, rule, account and delivery they are about."""
    details = alerts.select("alert_id", "rule_version", "customer_id", "product_type", "summary")
    return (events.where(F.col("event_id") > after_id).join(details, "alert_id", "left")
            .join(deliveries.select("delivery_id", "revision"), "delivery_id", "left")
            .select("event_id", "event_type", "created_ts", "reason", "alert_id", "business_date", "rule_code", "rule_version",
                    "account_id", "customer_id", "product_type", "summary", "delivery_id", "revision").orderBy("event_id"))
