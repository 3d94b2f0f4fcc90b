"""Templates that a user adds: their rules run with all others, and a broken one harms none."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json

import pytest

from tests.conftest import duck
from vigil.functions.rules import Rule, RuleConfigError, check_config
from vigil.functions.templates import AddedTemplate, add_template, remove_template
from vigil.plans import detection_jobs

#: Accounts paid through many different channels and counterparties, made up for the tests.
PARTIES = AddedTemplate(
    "PARTIES", keys=("window_days", "min_parties"), lookback=lambda r: r.int_param("window_days") - 1,
    days=lambda r: {"names": "theta_sketch_agg(CASE WHEN trim(counterparty_name) <> '' THEN counterparty_name END, 12)", "top": "max(amount)"},
    accounts=lambda r: {"parties": "theta_sketch_estimate(theta_union_agg({names}, 12))", "largest": "max({top})"},
    hit=lambda r: f"{{parties}} >= {r.int_param('min_parties')}",
    problems=lambda c: [] if c.get("min_parties", 0) > 0 else ["min_parties must be above 0"])
RULE = Rule(900, "MANY_PARTIES", 2, "Many parties", "PARTIES", "ACTIVE", 3,
            {"window_days": 30, "min_parties": 4, "filter": {"direction": "CREDIT"}, "product_types": ["DEPOSIT"]})

PARTIES_SQL = """
WITH rows AS (SELECT *, (SELECT max(posting_date) FROM mst_txn) AS d FROM mst_txn WHERE direction = 'CREDIT')
SELECT t.account_id, count(DISTINCT CASE WHEN trim(counterparty_name, ' ') <> '' THEN counterparty_name END) AS parties,
       max(amount) AS largest, count(*) AS txn_count
FROM rows t JOIN mst_account a ON a.account_id = t.account_id AND a.product_type = 'DEPOSIT'
WHERE posting_date BETWEEN d - 29 AND d
GROUP BY t.account_id HAVING parties >= 4 AND bool_or(posting_date = d)
"""


@pytest.fixture(autouse=True)
def template():
    add_template(PARTIES)
    yield
    remove_template("PARTIES")


def hits(df):
    return sorted(tuple(r) for r in df.collect())


def test_an_added_rule_runs_with_all_others_in_one_scan(spark, sf001):
    found = hits(detection_jobs.scan_with(spark, sf001, [RULE]))
    expected = sorted(r[0] for r in duck(sf001, PARTIES_SQL)[0])
    assert expected and [r[2] for r in found if r[0] == "MANY_PARTIES"] == expected
    assert [r for r in found if r[0] != "MANY_PARTIES"] == hits(detection_jobs.all_rule_hits(spark, sf001))


@pytest.mark.parametrize("change", [{"hit": lambda r: "no_such_column > 1"}, {"hit": lambda r: "assert_true({parties} < 0) IS NULL"},
                                    {"days": lambda r: 1 / 0}, {"problems": lambda c: ["never right"]}])
def test_a_broken_template_leaves_the_other_rules_alone(spark, sf001, change):
    add_template(dataclasses.replace(PARTIES, **change))
    assert hits(detection_jobs.scan_with(spark, sf001, [RULE])) == hits(detection_jobs.all_rule_hits(spark, sf001))


def test_its_configuration_is_checked_by_name():
    check_config(RULE)
    with pytest.raises(RuleConfigError, match="MANY_PARTIES v2: unknown key size; min_parties must be above 0"):
        check_config(dataclasses.replace(RULE, config={"window_days": 30, "size": 1}))
