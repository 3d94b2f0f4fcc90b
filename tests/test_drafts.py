"""Draft rule versions next to the active ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.test_store_and_streams import _given
from vigil.plans import backtest_jobs
from vigil.sources.tables import Tables

START, END = dt.date(2026, 9, 20), dt.date(2026, 9, 29)


def test_drafts_run_next_to_the_active_versions(spark, sf001, tmp_path):
    rules = Tables(spark, sf001).read("rule_def").where("status = 'ACTIVE'")
    drafts = rules.select("rule_code", (F.col("version") + 1).alias("version"), "name", "template_code", "suppress_days", "config",
                          "created_ts", "created_by")
    config = {r["rule_code"]: json.loads(r["config"]) for r in rules.collect()}
    config["DEBIT_SPIKE_VS_BASELINE"]["min_value"] = 50_000
    config["LARGE_CASH_DAILY"]["min_sum"] = 100
    changed = F.lit(None).cast("string")
    for code, value in config.items():
        changed = F.when(F.col("rule_code") == code, F.lit(json.dumps(value))).otherwise(changed)
    new = drafts.where("rule_code = 'LARGE_CASH_DAILY'").withColumn("rule_code", F.lit("NOT_ACTIVE_YET"))
    folder = _given(tmp_path, sf001, rule_draft=drafts.withColumn("config", changed).unionByName(new))
    found = backtest_jobs.compare_drafts(spark, folder, START, END).collect()
    assert {r["active_version"] for r in found if r["rule_code"] == "NOT_ACTIVE_YET"} == {None}

    def hits(column):
        return sorted((r["business_date"], r["rule_code"], r["account_id"]) for r in found if r[column] and r["rule_code"] != "NOT_ACTIVE_YET")

    assert hits("active_hit") == sorted(tuple(r) for r in backtest_jobs.backfill(spark, sf001, START, END).collect())
    for code in config:
        active, draft = ({h for h in hits(c) if h[1] == code} for c in ("active_hit", "draft_hit"))
        assert draft < active if code == "DEBIT_SPIKE_VS_BASELINE" else draft > active if code == "LARGE_CASH_DAILY" else draft == active
