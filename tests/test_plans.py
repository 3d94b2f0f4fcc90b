"""Physical plans: pruning reaches the scan and no join degenerates into a
nested loop or a Cartesian product."""

from __future__ import annotations

import datetime as dt
import tempfile

from vigil.functions.filters import cash_types
from vigil.functions.rules import active_rules
from vigil.operators.detection import detect, evidence_links
from vigil.plans import detection_jobs, quality_jobs
from vigil.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plans_have_no_nested_loops_and_push_day_filters(spark, sf001):
    for df in (detection_jobs.all_rule_hits(spark, sf001), detection_jobs.hit_evidence(spark, sf001),
               quality_jobs.txn_rejects(spark, sf001)):
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "GreaterThanOrEqual(posting_date" in plan_text(detection_jobs.all_rule_hits(spark, sf001))


def test_evidence_cap_is_applied_before_the_shuffle(spark, sf001):
    tables = Tables(spark, sf001)
    rules = active_rules(tables.read("rule_def"))
    txn = tables.read("mst_txn")
    as_of = dt.date(2026, 9, 29)
    cash = cash_types(tables.read("ref_txn_type"))
    links = evidence_links(txn, detect(txn, tables.read("mst_account"), rules, as_of, cash), rules, as_of, cash)
    links.collect()
    assert "WindowGroupLimit" in plan_text(links)
