"""Case files: everything that alerted about one customer, with each transaction once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.ids import with_dense_ids
from vigil.operators.alerts import PUBLISHED

TXN = ("txn_ts", "account_id", "txn_type", "direction", "amount", "currency", "counterparty_name")


def published_alerts(alerts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Alerts of deliveries that were published, handed off or not."""
    return alerts.join(deliveries.where(F.col("status").isin(list(PUBLISHED))).select("delivery_id"), "delivery_id", "left_semi")


def case_timeline(alerts: DataFrame, links: DataFrame, txn: DataFrame) -> DataFrame:
    """The transactions behind a customer's alerts in order of time, each once
    with all alerts and rules that link it.

    Only posting days with links are read.  Positions come from one numbering
    of all rows, so a customer with very many transactions is no single task's work.
    """
    linked = (links.join(alerts.select("alert_id", "customer_id", "rule_code"), "alert_id")
              .groupBy("customer_id", "transaction_id", "posting_date")
              .agg(F.sort_array(F.collect_set("alert_id")).alias("alert_ids"), F.sort_array(F.collect_set("rule_code")).alias("rule_codes")))
    read = txn.join(links.select("posting_date").distinct(), "posting_date", "left_semi").select("transaction_id", "posting_date", *TXN)
    rows = with_dense_ids(linked.join(read, ["transaction_id", "posting_date"]), "place",
                          ["customer_id", "txn_ts", "transaction_id", "posting_date"], 0)
    first = rows.groupBy("customer_id").agg(F.min("place").alias("first"))
    return rows.join(first, "customer_id").select(
        "customer_id", (F.col("place") - F.col("first") + 1).alias("position"), "transaction_id", "posting_date", *TXN,
        "alert_ids", "rule_codes")


def case_summary(alerts: DataFrame, timeline: DataFrame) -> DataFrame:
    """One row per customer with alerts: when the first was added to the case
    (``added_ts``), what they are about, the days of the transactions behind
    them and the money that came in and went out.  A case
    whose alerts have no transactions has zeros and no days."""
    def listed(name):
        return F.sort_array(F.collect_set(name))

    about = alerts.groupBy("customer_id").agg(
        F.min("added_ts").alias("opened_ts"), F.count(F.lit(1)).alias("alert_count"), listed("account_id").alias("account_ids"),
        listed("product_type").alias("product_types"), listed("rule_code").alias("rule_codes"))
    amount = F.col("amount").cast("decimal(29,4)")

    def total(direction):
        return F.sum(F.when(F.col("direction") == direction, amount).otherwise(0)).cast("decimal(29,4)")

    money = timeline.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.min("posting_date").alias("first_day"), F.max("posting_date").alias("last_day"),
        total("CREDIT").alias("total_in"), total("DEBIT").alias("total_out"))
    return about.join(money, "customer_id", "left").fillna(0, ["txn_count", "total_in", "total_out"])
