"""Batch-quality jobs over the staged tables, judged against the masters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import quality as q
from vigil.sources.tables import Tables


def known_txn_types(ref_txn_type: DataFrame) -> tuple[str, ...]:
    """Transaction type codes of the type table (a short code list)."""
    return tuple(r["txn_type"] for r in ref_txn_type.select("txn_type").collect())


def lookback_days(ledger: DataFrame, stg_txn: DataFrame) -> list[dt.date]:
    """History days the duplicate look-back of the staged batches can touch;
    one entry per batch and look-back day, so the scan prunes to them."""
    batches = stg_txn.select("batch_id").distinct()
    days = (q.posting_days(ledger).join(batches, "batch_id", "left_semi")
            .select(F.explode(F.sequence(F.date_sub("p", q.DUPLICATE_LOOKBACK_DAYS), F.date_sub("p", 1))).alias("d"))
            .distinct().collect())
    return sorted(r["d"] for r in days)


def customer_violations(tables: Tables) -> DataFrame:
    return q.customer_violations(tables.read("stg_customer"))


def account_violations(tables: Tables) -> DataFrame:
    return q.account_violations(tables.read("stg_account"), tables.read("stg_customer"), tables.read("mst_customer"))


def txn_violations(tables: Tables, with_keys: bool = True) -> DataFrame:
    ledger, stg = tables.read("load_batch"), tables.read("stg_txn")
    return q.txn_violations(stg, tables.read("stg_account"), tables.read("mst_account"), tables.read("mst_txn"),
                            known_txn_types(tables.read("ref_txn_type")), q.posting_days(ledger),
                            lookback_days(ledger, stg), with_keys)


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customer rows breaking the customer rules, per batch and rule."""
    return q.reject_counts(customer_violations(Tables(spark, data_dir)))


def account_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged account rows breaking the account rules, per batch and rule."""
    return q.reject_counts(account_violations(Tables(spark, data_dir)))


def txn_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction rows breaking the transaction rules, per batch and rule."""
    return q.reject_counts(txn_violations(Tables(spark, data_dir), with_keys=False))


def rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject report per batch, entity and rule with a sorted key sample."""
    tables = Tables(spark, data_dir)
    return (q.reject_report(customer_violations(tables), "CUSTOMER")
            .unionByName(q.reject_report(account_violations(tables), "ACCOUNT"))
            .unionByName(q.reject_report(txn_violations(tables), "TXN")))


def staged_txn_counts(stg_txn: DataFrame) -> DataFrame:
    return stg_txn.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_txn"))


def volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded batch's size against the trailing average of promoted days."""
    tables = Tables(spark, data_dir)
    return q.volume_check(tables.read("load_batch"), staged_txn_counts(tables.read("stg_txn")))


def rejected_rows(tables: Tables) -> DataFrame:
    """Sum of all reject counts per batch over the three entities."""
    allv = (customer_violations(tables).select("batch_id", "n")
            .unionByName(account_violations(tables).select("batch_id", "n"))
            .unionByName(txn_violations(tables, with_keys=False).select("batch_id", "n")))
    return allv.groupBy("batch_id").agg(F.sum("n").alias("rejected_rows"))


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each loaded batch, taken alone, may be promoted, and why not."""
    tables = Tables(spark, data_dir)
    vol = q.volume_check(tables.read("load_batch"), staged_txn_counts(tables.read("stg_txn")))
    return q.batch_verdicts(vol, rejected_rows(tables))
