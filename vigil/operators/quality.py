"""Data-quality gates for staged batches.

Every entity's rules yield a long table of violations (batch_id, rule_id,
key, n), where ``n`` staged rows with that key count under the rule.  Row-local rules count a row once, under the first rule it
breaks; rules that look at other tables (parents, reference codes,
duplicates) count on their own, so a row may count under several rules.
Counts, the reject report and the batch verdict all derive from that table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_TYPES = ("INDIVIDUAL", "ORGANIZATION")
PRODUCT_TYPES = ("CARD", "LOAN", "DEPOSIT")
ACCOUNT_STATUSES = ("ACTIVE", "DORMANT", "FROZEN", "CLOSED")
DIRECTIONS = ("DEBIT", "CREDIT")
DUPLICATE_LOOKBACK_DAYS = 3

# Readable reason per rule id, for the reject report.
REASONS = {
    "CUS-001": "customer_id is missing or blank",
    "CUS-002": "customer_type is missing or not INDIVIDUAL/ORGANIZATION",
    "CUS-003": "full_name is missing or blank",
    "ACC-001": "account_id is missing or blank",
    "ACC-002": "product_type is missing or not CARD/LOAN/DEPOSIT",
    "ACC-003": "primary customer is unknown in the master and the batch",
    "ACC-004": "open_date is missing",
    "ACC-005": "status is missing or not ACTIVE/DORMANT/FROZEN/CLOSED",
    "TXN-001": "transaction_id is missing or blank",
    "TXN-002": "account is unknown in the master and the batch",
    "TXN-003": "txn_ts or posting_date is missing",
    "TXN-004": "amount is missing, zero or negative",
    "TXN-005": "direction is missing or not DEBIT/CREDIT",
    "TXN-006": "txn_type is missing or not a known type",
    "TXN-007": "currency is missing or blank",
    "TXN-008": "transaction_id appears on more than one row of the batch",
    "TXN-009": "transaction_id already promoted in the previous three posting days",
    "TXN-010": "posting_date is not the batch's posting day",
}


def blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def _not_in(col: Column, values: Iterable[str]) -> Column:
    return col.isNull() | ~col.isin(list(values))


def _first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for rule_id, cond in reversed(checks):
        expr = F.when(cond, F.lit(rule_id)).otherwise(expr)
    return expr


def _explode(rows: DataFrame, key: str, rule_cols: Sequence[Column]) -> DataFrame:
    n = F.col("n") if "n" in rows.columns else F.lit(1).cast("bigint").alias("n")
    return (rows.select("batch_id", F.col(key).alias("key"), n,
                        F.explode(F.array_compact(F.array(*rule_cols))).alias("rule_id")))


def customer_violations(stg_customer: DataFrame) -> DataFrame:
    row_rule = _first_failing([
        ("CUS-001", blank(F.col("customer_id"))),
        ("CUS-002", _not_in(F.col("customer_type"), CUSTOMER_TYPES)),
        ("CUS-003", blank(F.col("full_name"))),
    ])
    return _explode(stg_customer, "customer_id", [row_rule])


def account_violations(stg_account: DataFrame, stg_customer: DataFrame, mst_customer: DataFrame) -> DataFrame:
    row_rule = _first_failing([
        ("ACC-001", blank(F.col("account_id"))),
        ("ACC-002", _not_in(F.col("product_type"), PRODUCT_TYPES)),
        ("ACC-004", F.col("open_date").isNull()),
        ("ACC-005", _not_in(F.col("status"), ACCOUNT_STATUSES)),
    ])
    in_master = mst_customer.select(F.col("customer_id").alias("primary_customer_id")).distinct() \
        .withColumn("_in_master", F.lit(True))
    in_batch = stg_customer.where(F.col("customer_id").isNotNull()) \
        .select("batch_id", F.col("customer_id").alias("primary_customer_id")).distinct() \
        .withColumn("_in_batch", F.lit(True))
    rows = (stg_account.join(in_master, "primary_customer_id", "left")
            .join(in_batch, ["batch_id", "primary_customer_id"], "left"))
    orphan = F.col("primary_customer_id").isNull() | (F.col("_in_master").isNull() & F.col("_in_batch").isNull())
    return _explode(rows, "account_id", [row_rule, F.when(orphan, F.lit("ACC-003"))])


def _unknown_accounts(stg_txn: DataFrame, stg_account: DataFrame, mst_account: DataFrame) -> DataFrame:
    """(batch_id, account_id, n) of accounts that neither the master nor the
    batch has.  Rows are counted per account before the look-ups, so an
    account with very many rows costs no more than any other."""
    return (stg_txn.where(F.col("account_id").isNotNull())
            .groupBy("batch_id", "account_id").agg(F.count(F.lit(1)).alias("n"))
            .join(stg_account.select("batch_id", "account_id"), ["batch_id", "account_id"], "left_anti")
            .join(mst_account.select("account_id"), "account_id", "left_anti"))


def _repeated_ids(stg_txn: DataFrame, mst_txn: DataFrame, posting_days: DataFrame,
                  lookback_days: Sequence[dt.date] | None) -> DataFrame:
    """(batch_id, transaction_id, n, seen) of ids on several rows of a batch,
    or seen in the history days before it.  Both questions are answered by one
    grouping of staged and earlier ids."""
    looks_at = (posting_days.join(stg_txn.select("batch_id").distinct(), "batch_id", "left_semi")
                .select("batch_id", F.explode(F.sequence(F.date_sub("p", DUPLICATE_LOOKBACK_DAYS), F.date_sub("p", 1)))
                        .alias("posting_date")))
    history = mst_txn.select("transaction_id", "posting_date")
    if lookback_days is not None:
        history = history.where(F.col("posting_date").isin(list(lookback_days)))
    earlier = history.join(looks_at, "posting_date").select(
        "batch_id", "transaction_id", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("seen"))
    return (stg_txn.select("batch_id", "transaction_id", F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("seen"))
            .unionByName(earlier).where(F.col("transaction_id").isNotNull())
            .groupBy("batch_id", "transaction_id").agg(F.sum("n").alias("n"), F.max("seen").alias("seen"))
            .where((F.col("n") > 1) | (F.col("seen") & (F.col("n") > 0))))


def txn_violations(stg_txn: DataFrame, stg_account: DataFrame, mst_account: DataFrame, mst_txn: DataFrame,
                   txn_types: Iterable[str], posting_days: DataFrame,
                   lookback_days: Sequence[dt.date] | None = None, with_keys: bool = True,
                   ids: DataFrame | None = None) -> DataFrame:
    """Violations of staged transactions.

    ``posting_days`` maps batch_id to its expected posting day ``p``.
    ``lookback_days`` lists the history days the duplicate look-back may
    touch, so the history scan reads only those partitions.  Callers that only
    count pass ``with_keys=False``: rows of unknown accounts then come as one
    count per account with a null key, which saves a join of all rows.
    Callers that know which staged rows may have a repeated id pass them as
    ``ids``; the ids of other rows are then not looked at.
    """
    row_rule = _first_failing([
        ("TXN-001", blank(F.col("transaction_id"))),
        ("TXN-003", F.col("txn_ts").isNull() | F.col("posting_date").isNull()),
        ("TXN-004", F.col("amount").isNull() | (F.col("amount") <= 0)),
        ("TXN-005", _not_in(F.col("direction"), DIRECTIONS)),
        ("TXN-007", blank(F.col("currency"))),
        ("TXN-010", F.col("posting_date").isNotNull() & ~F.col("posting_date").eqNullSafe(F.col("p"))),
    ])
    in_row = _explode(stg_txn.join(posting_days.select("batch_id", "p"), "batch_id", "left"), "transaction_id", [
        row_rule,
        F.when(F.col("account_id").isNull(), F.lit("TXN-002")),
        F.when(_not_in(F.col("txn_type"), txn_types), F.lit("TXN-006")),
    ])
    orphans = _unknown_accounts(stg_txn, stg_account, mst_account)
    if with_keys:
        orphans = stg_txn.select("batch_id", "account_id", "transaction_id").join(
            orphans.drop("n"), ["batch_id", "account_id"], "left_semi")
    else:
        orphans = orphans.withColumn("transaction_id", F.lit(None).cast("string"))
    repeated = _repeated_ids(stg_txn if ids is None else ids, mst_txn, posting_days, lookback_days)
    return (in_row.unionByName(_explode(orphans, "transaction_id", [F.lit("TXN-002")]))
            .unionByName(_explode(repeated, "transaction_id", [F.when(F.col("n") > 1, F.lit("TXN-008")),
                                                               F.when(F.col("seen"), F.lit("TXN-009"))])))


def reject_counts(violations: DataFrame) -> DataFrame:
    """(batch_id, rule_id, reject_count) with reject_count > 0."""
    return violations.groupBy("batch_id", "rule_id").agg(F.sum("n").alias("reject_count"))


def reject_report(violations: DataFrame, entity: str, sample_size: int = 100) -> DataFrame:
    """Per (batch, rule): count, readable reason and the smallest
    ``sample_size`` distinct non-null keys, ascending.  The sample is a
    per-group top-N, applied inside each task before the shuffle.  Counts and
    sample start from the same grouping by key, so the rules run once."""
    keys = violations.groupBy("batch_id", "rule_id", "key").agg(F.sum("n").alias("n"))
    counts = reject_counts(keys)
    by_key = Window.partitionBy("batch_id", "rule_id").orderBy(F.col("key").asc_nulls_last())
    samples = (keys.withColumn("_r", F.row_number().over(by_key)).where(F.col("_r") <= sample_size)
               .groupBy("batch_id", "rule_id")
               .agg(F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.col("key")))).alias("sample")))
    reason = F.lit(None).cast("string")
    for rule_id, text in REASONS.items():
        reason = F.when(F.col("rule_id") == rule_id, F.lit(f"{rule_id}: {text}")).otherwise(reason)
    return (counts.join(samples, ["batch_id", "rule_id"], "left")
            .select("batch_id", F.lit(entity).alias("entity"), "rule_id", "reject_count",
                    F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample"),
                    reason.alias("reason")))


def posting_days(ledger: DataFrame) -> DataFrame:
    """Expected posting day of every batch: its business date minus one."""
    return ledger.select("batch_id", F.date_sub("business_date", 1).alias("p"))


def volume_check(ledger: DataFrame, staged_counts: DataFrame, window_days: int = 7, min_days: int = 3,
                 low_pct: int = 50, high_pct: int = 200) -> DataFrame:
    """Staged transaction count of every LOADED batch against the average
    promoted count of live batches in the ``window_days`` before its date.

    Each batch is expanded to its trailing dates and equi-joined with the
    live batches of those dates, so no range join is needed.
    """
    loaded = ledger.where(F.col("status") == "LOADED").select("batch_id", "business_date")
    live = (ledger.where(F.col("status").isin("PROMOTED", "CLEANED"))
            .select(F.col("business_date").alias("day"), "txn_promoted_cnt"))
    trailing = (loaded.select("batch_id", F.explode(F.sequence(F.date_sub("business_date", window_days),
                                                               F.date_sub("business_date", 1))).alias("day"))
                .join(live, "day")
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("trailing_days"),
                                         F.avg("txn_promoted_cnt").alias("trailing_avg")))
    out = (loaded.join(staged_counts, "batch_id", "left").join(trailing, "batch_id", "left")
           .select("batch_id", F.coalesce("staged_txn", F.lit(0)).cast("bigint").alias("staged_txn"),
                   F.coalesce("trailing_days", F.lit(0)).cast("bigint").alias("trailing_days"),
                   F.col("trailing_avg").cast("double").alias("trailing_avg")))
    staged, avg = F.col("staged_txn"), F.col("trailing_avg")
    verdict = (F.when((F.col("trailing_days") < min_days) | avg.isNull() | (avg <= 0), "QUIET")
               .when(staged * 100 < avg * low_pct, "FAIL")
               .when(staged * 100 > avg * high_pct, "WARN")
               .otherwise("PASS"))
    return out.withColumn("verdict", verdict)


def batch_verdicts(volume: DataFrame, rejected: DataFrame) -> DataFrame:
    """All or nothing: empty batches fail, any reject fails the whole batch,
    then a volume FAIL stops it; otherwise it may be promoted."""
    rows = volume.join(rejected, "batch_id", "left").withColumn(
        "rejected_rows", F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint"))
    reason = (F.when(F.col("staged_txn") == 0, "EMPTY")
              .when(F.col("rejected_rows") > 0, "REJECTS")
              .when(F.col("verdict") == "FAIL", "VOLUME"))
    return rows.select("batch_id", F.when(reason.isNull(), "PROMOTED").otherwise("FAILED").alias("outcome"),
                       reason.alias("reason"), "rejected_rows")
