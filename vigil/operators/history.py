"""History and master data: upserts, the batch ledger, calendar gaps and
retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sql import wall_clock

LIVE = ("PROMOTED", "CLEANED")
PENDING = ("LOADING", "LOADED", "PROMOTING")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per key ("latest wins").

    A grouped max_by keeps partial aggregation, so a key repeated many times
    in one batch is reduced inside each task before the shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def upsert(master: DataFrame, staged: DataFrame, key: str, batch_id: str, now: dt.datetime) -> DataFrame:
    """Master after upserting one batch: the latest staged row per key
    replaces the master row (created_ts kept) or is added (created_ts =
    now); batch_id and updated_ts mark the change."""
    rows = latest_per_key(staged.where(F.col("batch_id") == batch_id), [key], "stg_id")
    payload = [c for c in master.columns if c not in (key, "batch_id", "created_ts", "updated_ts")]
    created = master.select(key, F.col("created_ts").alias("_old_created"))
    changed = (rows.join(created, key, "left")
               .select(key, *payload, F.lit(batch_id).alias("batch_id"),
                       F.coalesce(F.col("_old_created"), wall_clock(now)).alias("created_ts"),
                       wall_clock(now).alias("updated_ts")))
    kept = master.join(rows.select(key), key, "left_anti")
    return kept.select(*master.columns).unionByName(changed.select(*master.columns))


def upsert_batches(master: DataFrame, staged: DataFrame, key: str, batch_order: Sequence[str],
                   now: dt.datetime) -> DataFrame:
    """Master after upserting several batches in the given order, as one
    step: per key the row of the last batch wins (then the largest stg_id),
    and keeps that batch as its batch_id."""
    rank = F.lit(None).cast("int")
    for i, batch_id in enumerate(batch_order):
        rank = F.when(F.col("batch_id") == batch_id, F.lit(i)).otherwise(rank)
    rows = staged.where(F.col("batch_id").isin(list(batch_order))).withColumn("_order", F.struct(rank, F.col("stg_id")))
    latest = latest_per_key(rows, [key], "_order").drop("_order")
    payload = [c for c in master.columns if c not in (key, "batch_id", "created_ts", "updated_ts")]
    created = master.select(key, F.col("created_ts").alias("_old_created"))
    changed = (latest.join(created, key, "left")
               .select(key, *payload, "batch_id",
                       F.coalesce(F.col("_old_created"), wall_clock(now)).alias("created_ts"),
                       wall_clock(now).alias("updated_ts")))
    kept = master.join(latest.select(key), key, "left_anti")
    return kept.select(*master.columns).unionByName(changed.select(*master.columns))


def batch_status_fold(ledger: DataFrame) -> DataFrame:
    """Per business date: the live batch and the superseded, failed and
    pending ones.  live_count above one flags a broken ledger."""
    def ids(statuses: Sequence[str]):
        return F.array_sort(F.coalesce(F.collect_list(F.when(F.col("status").isin(list(statuses)), F.col("batch_id"))),
                                       F.array().cast("array<string>")))
    return ledger.groupBy("business_date").agg(
        F.min(F.when(F.col("status").isin(list(LIVE)), F.col("batch_id"))).alias("live_batch_id"),
        F.count(F.when(F.col("status").isin(list(LIVE)), 1)).alias("live_count"),
        ids(("SUPERSEDED",)).alias("superseded"),
        ids(("FAILED",)).alias("failed"),
        ids(PENDING).alias("pending"))


def calendar_gaps(days: DataFrame) -> DataFrame:
    """Calendar days between the first and last loaded posting day that
    have no rows.  ``days`` holds one posting_date per loaded day."""
    distinct = days.select("posting_date").distinct()
    span = distinct.agg(F.min("posting_date").alias("first"), F.max("posting_date").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("posting_date"))
    return calendar.join(distinct, "posting_date", "left_anti")


def retention_cutoff(business_date: dt.date, months: int = 13, offset_days: int = 1) -> dt.date:
    """First posting day kept: (business date - offset) minus ``months``
    calendar months, clamped to the end of a shorter month."""
    anchor = business_date - dt.timedelta(days=offset_days)
    month = anchor.month - 1 - months
    year = anchor.year + month // 12
    month = month % 12 + 1
    for day in range(anchor.day, 0, -1):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(anchor)


def expired_days(txn: DataFrame, business_date: dt.date, months: int = 13, offset_days: int = 1) -> DataFrame:
    """Posting days older than the retention window, with their row counts."""
    cutoff = retention_cutoff(business_date, months, offset_days)
    return (txn.where(F.col("posting_date") < F.lit(cutoff))
            .groupBy("posting_date").agg(F.count(F.lit(1)).alias("rows")))
