"""Synthetic staged batches for benchmarking promotion and detection.

Everything is derived deterministically from the account master with
``xxhash64(seed, ...)``, so the same seed gives the same batch and the batch
grows with the number of accounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.ids import with_dense_ids


def _h(seed: int, *parts) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def synthetic_batch(accounts: DataFrame, txn_types: Sequence[str], business_date: dt.date, per_account: int = 10,
                    seed: int = 42, batch_id: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stg_txn, stg_account, stg_customer) of one generated daily batch:
    ``per_account`` transactions per account on the batch's posting day,
    every account re-staged and one customer row per primary customer."""
    batch_id = batch_id or f"B{business_date.strftime('%Y%m%d')}-90"
    day = business_date - dt.timedelta(days=1)
    types = F.array(*[F.lit(t) for t in txn_types])
    k = F.col("k")
    rows = accounts.select("account_id", "currency", F.explode(F.sequence(F.lit(1), F.lit(per_account))).alias("k"))
    txn = rows.select(
        F.concat(F.lit(f"SY{day.strftime('%y%m%d')}-"), F.col("account_id"), F.lit("-"), k.cast("string"))
        .alias("transaction_id"),
        "account_id",
        F.element_at(types, (F.pmod(_h(seed, F.col("account_id"), k, F.lit("type")), F.lit(len(txn_types))) + 1)
                     .cast("int")).alias("txn_type"),
        F.when(F.pmod(_h(seed, F.col("account_id"), k, F.lit("dir")), F.lit(2)) == 0, "CREDIT").otherwise("DEBIT")
        .alias("direction"),
        ((F.pmod(_h(seed, F.col("account_id"), k, F.lit("amt")), F.lit(500000)) + 1) / 100).cast("decimal(19,4)")
        .alias("amount"),
        F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"),
        (F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz") +
         F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                            F.pmod(_h(seed, F.col("account_id"), k, F.lit("ts")), F.lit(86400)).cast("decimal(18,6)")))
        .cast("timestamp_ntz").alias("txn_ts"),
        F.lit(day).cast("date").alias("posting_date"),
        F.lit("BRANCH").alias("channel"), F.lit(None).cast("string").alias("counterparty_name"),
        F.lit(None).cast("string").alias("counterparty_account"), F.lit(None).cast("string").alias("counterparty_country"),
        F.lit(None).cast("string").alias("merchant_category_code"), F.lit(None).cast("string").alias("description"),
        F.lit(batch_id).alias("batch_id"))
    acc_cols = ["account_id", "primary_customer_id", "product_type", "product_subtype", "status", "open_date",
                "close_date", "currency", "branch_code", "credit_limit"]
    staged_accounts = with_dense_ids(accounts.select(*acc_cols), "stg_id", ["account_id"], 0) \
        .withColumn("batch_id", F.lit(batch_id)).select("stg_id", *acc_cols, "batch_id")
    customers = accounts.select(F.col("primary_customer_id").alias("customer_id")).distinct()
    staged_customers = with_dense_ids(customers, "stg_id", ["customer_id"], 0).select(
        "stg_id", "customer_id",
        F.when(F.pmod(_h(seed, F.col("customer_id")), F.lit(5)) == 0, "ORGANIZATION").otherwise("INDIVIDUAL")
        .alias("customer_type"),
        F.concat(F.lit("Customer "), F.col("customer_id")).alias("full_name"),
        F.lit(None).cast("date").alias("birth_or_formation_dt"), F.lit(None).cast("date").alias("customer_since"),
        F.lit("US").alias("country_code"), F.lit(None).cast("string").alias("state_code"),
        F.lit("ACTIVE").alias("status"), F.lit(batch_id).alias("batch_id"))
    return txn, staged_accounts, staged_customers
