"""The case system's actions, folded into delivery state as they arrive.

An action is filed under every delivery it concerns, in folders by kind and
delivery.  New actions then cost a fold of the deliveries they touch, from those
deliveries' own actions; the rest of the log is not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import reconcile as r
from vigil.plans.clock import report_time
from vigil.session import checkpointed, new_work_dir
from vigil.sources.files import add_part, read_parts
from vigil.sources.schemas import SCHEMAS
from vigil.sources.tables import Tables
from vigil.streaming.jobs import run_available

#: Stands for "no delivery": unknown alerts, unreadable lines, resolutions of unknown notices.
NOWHERE = -1
FILED = T.StructType([*SCHEMAS["consumer_action"].fields, T.StructField("home", T.LongType())])
STATE = ("delivery_id bigint, expected_count bigint, acknowledged bigint, pending bigint, rejected_unresolved bigint, "
         "excluded_count bigint, status string, ledger_status string, part string")
OUTCOMES = "home bigint, action_id bigint, kind string, outcome string, newly_marked bigint, part string"


def filed(actions: DataFrame, alerts: DataFrame, log: DataFrame) -> DataFrame:
    """The actions, once for each delivery (``home``) that they concern, with
    only its alerts.

    A resolution belongs to the deliveries of the notices it resolves.  One that
    came before its rejection is filed again as soon as the rejection is there.
    """
    columns = FILED.fieldNames()
    homes = alerts.select("alert_id", F.coalesce("delivery_id", F.lit(NOWHERE)).alias("home"))
    listing = actions.where(F.col("kind").isin("ACK", "REJECT"))
    listed = (listing.select("action_id", F.explode("alert_ids").alias("alert_id")).distinct().join(homes, "alert_id")
              .groupBy("action_id", "home").agg(F.collect_list("alert_id").alias("alert_ids")))
    by_alert = listing.drop("alert_ids").join(listed, "action_id", "left")

    rejected = by_alert.where("kind = 'REJECT'").select(F.col("action_id").alias("ref_action_id"), "home").where("home IS NOT NULL")
    earlier = log.where("kind = 'REJECT'").select(F.col("action_id").alias("ref_action_id"), "home")
    waiting = log.where(f"kind = 'RESOLVE' AND home = {NOWHERE}").drop("home")
    resolving = (actions.where("kind = 'RESOLVE'").join(rejected.unionByName(earlier).distinct(), "ref_action_id", "left")
                 .unionByName(waiting.join(rejected, "ref_action_id")))

    stated = r.confirmations(actions).select("action_id", F.col("delivery_id").alias("home"))
    confirming = actions.where("kind = 'CONFIRM'").join(stated, "action_id", "left")
    rows = by_alert.select(*columns).unionByName(resolving.select(*columns)).unionByName(confirming.select(*columns))
    return rows.withColumn("home", F.coalesce("home", F.lit(NOWHERE)))


def whole_actions(log: DataFrame) -> DataFrame:
    """One row per action again, with the alerts of all its rows in ``log``."""
    rest = [c for c in FILED.fieldNames() if c not in ("action_id", "alert_ids", "home")]
    return (log.groupBy("action_id").agg(F.any_value(F.struct(*rest)).alias("a"),
                                         F.array_distinct(F.flatten(F.collect_list("alert_ids"))).alias("alert_ids"))
            .select("action_id", "alert_ids", "a.*"))


def _of(homes: list[int]) -> Column:
    found = F.col("delivery_id").isin(homes)
    return found | F.col("delivery_id").isNull() if NOWHERE in homes else found


def _fold(tables: Tables, work: str, homes: list[int], now: dt.datetime) -> None:
    """Folds all actions of some deliveries and stores the new state of these
    deliveries and the outcomes of their actions."""
    log = read_parts(tables.spark, f"{work}/actions", FILED).where(F.col("home").isin(homes))
    actions = checkpointed(whole_actions(log))
    alerts, deliveries = tables.read("alert").where(_of(homes)), tables.read("alert_delivery").where(_of(homes))
    pieces = r.fold_pieces(deliveries, alerts, actions)
    marked = (pieces["acked"].join(alerts.select("alert_id", F.coalesce("delivery_id", F.lit(NOWHERE)).alias("home")), "alert_id")
              .groupBy("home", "action_id").agg(F.count(F.lit(1)).alias("newly_marked")))
    judged = pieces["resolved"].select("action_id", "outcome").unionByName(pieces["confirmed"].select("action_id", "outcome"))
    outcomes = (log.select("home", "action_id", "kind").distinct().join(judged, "action_id", "left")
                .join(marked, ["home", "action_id"], "left")
                .withColumn("newly_marked", F.when(F.col("kind") == "ACK", F.coalesce("newly_marked", F.lit(0)))))
    label = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")  # the latest part counts
    add_part(outcomes.select("home", "action_id", "kind", "outcome", "newly_marked"), f"{work}/outcomes", label)
    state = r.reconciliation(deliveries, alerts, actions, now, pieces).drop("hours_unconfirmed")
    add_part(state.join(deliveries.select("delivery_id", F.col("status").alias("ledger_status")), "delivery_id"), f"{work}/state", label)


def _latest(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in key]), "part").alias("row")).select(*key, "row.*")


def consumer_action_fold(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Fold the case system's actions into delivery state as they arrive.

    The result is that of one reconciliation of all actions so far: they count
    in the order of their timestamps, however late they arrive.  An action that
    arrives again, or whose micro-batch is repeated after a stop, changes
    nothing.  A published delivery without actions, or whose status another job
    has changed, is folded at the end of the run.
    """
    now = report_time(spark, now)
    tables = Tables(spark, data_dir)
    work = work_dir or new_work_dir(spark, "consumer-actions")

    def handle(micro: DataFrame, epoch: int) -> None:
        log = read_parts(spark, f"{work}/actions", FILED)
        rows = checkpointed(filed(micro.dropDuplicates(["action_id"]), tables.read("alert"), log))
        add_part(rows, f"{work}/actions", by=("kind", "home"))
        homes = [row["home"] for row in rows.select("home").distinct().collect()]
        if homes:
            _fold(tables, work, homes, now)

    run_available(tables.stream("consumer_action"), handle, f"{work}/checkpoint")
    published = tables.read("alert_delivery").where("status != 'OPEN'").select(
        "delivery_id", "ready_ts", F.col("status").alias("ledger_status"))
    known = _latest(read_parts(spark, f"{work}/state", STATE), "delivery_id")
    stale = [row["delivery_id"] for row in published.join(known, ["delivery_id", "ledger_status"], "left_anti").collect()]
    if stale:
        _fold(tables, work, stale, now)
        known = _latest(read_parts(spark, f"{work}/state", STATE), "delivery_id")
    return known.join(published.drop("ledger_status"), "delivery_id").select(
        "delivery_id", "expected_count", "acknowledged", "pending", "rejected_unresolved", "excluded_count", "status",
        r.hours_unconfirmed(now).alias("hours_unconfirmed"))


def action_outcomes(spark: SparkSession, work_dir: str) -> DataFrame:
    """What became of every action so far: ``newly_marked`` alerts of an
    acknowledgement over all deliveries, ``outcome`` of a resolution or confirmation."""
    rows = _latest(read_parts(spark, f"{work_dir}/outcomes", OUTCOMES), "home", "action_id")
    return rows.groupBy("action_id", "kind").agg(F.max_by("outcome", "home").alias("outcome"), F.sum("newly_marked").alias("newly_marked"))
