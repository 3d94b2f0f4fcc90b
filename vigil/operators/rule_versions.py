"""The versioned rule table: loading specifications and checking configs."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.ids import with_dense_ids
from vigil.functions.rules import config_problems
from vigil.functions.sql import wall_clock
from vigil.session import ship_package

CONTENT = ("name", "description", "template_code", "status", "suppress_days")


def canonical_json(col: Column) -> Column:
    """JSON text in a canonical form (sorted keys, normalised numbers), so
    configurations compare as parsed JSON."""
    return F.to_json(F.parse_json(col))


def load_specs(rule_def: DataFrame, specs: DataFrame, now: dt.datetime, loaded_by: str = "rule-loader") -> DataFrame:
    """Rule table after loading specifications.

    A spec equal to the latest version of its code (configuration compared
    as parsed JSON) changes nothing.  Otherwise it becomes version
    ``highest + 1`` with the spec's content and status, and when that status
    is ACTIVE the code's previous ACTIVE version is RETIRED.  DRAFT versions
    stay as they are; codes without a spec are untouched.  Loading the same
    specs twice changes nothing the second time.
    """
    cols = [c for c in rule_def.columns if c not in ("rule_code", "version")]
    latest = rule_def.groupBy("rule_code").agg(
        F.max_by(F.struct(*cols), F.col("version")).alias("l"), F.max("version").alias("top"))
    joined = specs.join(latest, "rule_code", "left")
    same = F.col("l").isNotNull()
    for c in ("name", "template_code", "status", "suppress_days"):
        same = same & F.col(c).eqNullSafe(F.col(f"l.{c}"))
    same = same & canonical_json(F.col("config")).eqNullSafe(canonical_json(F.col("l.config")))
    changed = joined.where(~same)
    base = rule_def.agg(F.max("rule_id")).first()[0] or 0
    new_rows = with_dense_ids(
        changed.select("rule_code", (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("int").alias("version"),
                       "name", F.col("description") if "description" in specs.columns else F.lit(None).cast("string").alias("description"),
                       "template_code", "status", F.col("suppress_days").cast("int").alias("suppress_days"), "config"),
        "rule_id", ["rule_code"], base)
    new_rows = (new_rows.withColumn("created_ts", wall_clock(now))
                .withColumn("created_by", F.lit(loaded_by)).select(*rule_def.columns))
    activated = changed.where(F.col("status") == "ACTIVE").select("rule_code").withColumn("_retire", F.lit(True))
    kept = (rule_def.join(activated, "rule_code", "left")
            .withColumn("status", F.when(F.col("_retire").isNotNull() & (F.col("status") == "ACTIVE"), "RETIRED")
                        .otherwise(F.col("status")))
            .select(*rule_def.columns))
    return kept.unionByName(new_rows)


def _check_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        problems = []
        for template, config in zip(pdf["template_code"], pdf["config"]):
            try:
                parsed = json.loads(config) if config is not None else None
            except ValueError:
                problems.append(["config is not valid JSON"])
                continue
            problems.append(config_problems(template, parsed) if parsed is not None else ["config is missing"])
        yield pd.DataFrame({"rule_id": pdf["rule_id"], "problems": problems})


def config_report(rule_def: DataFrame) -> DataFrame:
    """Every rule version with the problems its configuration has for its
    template (empty when valid).  The check is a short Python routine applied
    to Arrow batches of rule rows."""
    ship_package(rule_def.sparkSession)
    checked = rule_def.select("rule_id", "template_code", "config").mapInPandas(
        _check_batches, "rule_id bigint, problems array<string>")
    return (rule_def.select("rule_id", "rule_code", "version", "status", "template_code")
            .join(checked, "rule_id")
            .select("rule_code", "version", "status", "template_code", "problems",
                    (F.size("problems") == 0).alias("valid")))
