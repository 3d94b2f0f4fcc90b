"""Streaming jobs: staged batch pick-up and delivery notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import quality as q
from vigil.operators.alerts import PUBLISHED
from vigil.operators.delivery import control_totals
from vigil.plans.quality_jobs import known_txn_types, lookback_days
from vigil.session import new_work_dir
from vigil.sources.files import add_part, exists, read_parts
from vigil.sources.tables import Tables


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hands everything that has arrived to ``handler``, then returns."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


PROCESSED = "batch_id string, staged_rows bigint, rejected_rows bigint"


def staged_batches(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate each staged batch exactly once, when it has finished loading.

    The stream tells which batches have rows and notes them durably.  Once
    the available rows are read, every noted batch that is LOADED and not
    judged yet is validated as a whole.  A batch still loading stays noted,
    so a later run judges it even if no further rows arrive.
    """
    tables = Tables(spark, data_dir)
    work = work_dir or new_work_dir(spark, "staged-batches")

    def note(micro: DataFrame, epoch: int) -> None:
        add_part(micro.select("batch_id").distinct(), f"{work}/arrived")

    run_available(tables.stream("stg_txn"), note, f"{work}/checkpoint")
    ledger = tables.read("load_batch")
    ready = (read_parts(spark, f"{work}/arrived", "batch_id string").distinct()
             .join(ledger.where(F.col("status") == "LOADED").select("batch_id"), "batch_id", "left_semi")
             .join(read_parts(spark, f"{work}/processed", PROCESSED), "batch_id", "left_anti"))
    ids = [row["batch_id"] for row in ready.collect()]
    if ids:
        stg = tables.read("stg_txn").where(F.col("batch_id").isin(ids))
        violations = q.txn_violations(stg, tables.read("stg_account"), tables.read("mst_account"), tables.read("mst_txn"),
                                      known_txn_types(tables.read("ref_txn_type")), q.posting_days(ledger),
                                      lookback_days(ledger, stg), with_keys=False)
        rejected = violations.groupBy("batch_id").agg(F.sum("n").alias("rejected_rows"))
        add_part(stg.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows")).join(rejected, "batch_id", "left")
                 .select("batch_id", "staged_rows", F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")),
                 f"{work}/processed")
    return read_parts(spark, f"{work}/processed", PROCESSED)


NOTIFIED = "delivery_id bigint, business_date date, revision int, alert_count bigint"


def delivery_notifications(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One notification per published delivery, read from the delivery
    ledger as a stream; a delivery seen again is not notified twice."""
    tables = Tables(spark, data_dir)
    work = work_dir or new_work_dir(spark, "delivery-feed")
    out = f"{work}/notified"

    def handle(micro: DataFrame, epoch: int) -> None:
        sent = _read_or_empty(spark, out, NOTIFIED).select("delivery_id")
        published = (micro.where(F.col("status").isin(list(PUBLISHED)))
                     .select("delivery_id", "business_date", "revision").dropDuplicates(["delivery_id"])
                     .join(sent, "delivery_id", "left_anti"))
        totals = control_totals(tables.read("alert"), published.select("delivery_id"))
        (published.join(totals.select("delivery_id", "alert_count"), "delivery_id")
         .select("delivery_id", "business_date", "revision", "alert_count").write.mode("append").parquet(out))

    run_available(tables.stream("alert_delivery"), handle, f"{work}/checkpoint")
    return _read_or_empty(spark, out, NOTIFIED)
