"""Filters, checksums, rule configuration checks and retention dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from vigil.functions.filters import filter_column
from vigil.functions.rules import TxnFilter, config_problems
from vigil.operators.history import retention_cutoff

ROWS = [
    # made-up transactions: boundary amounts, null channel, unknown type
    ("1", "CASH_DEPOSIT", "CREDIT", Decimal("3000.0000"), "BRANCH"),
    ("2", "CASH_DEPOSIT", "CREDIT", Decimal("10000.0000"), None),
    ("3", "WIRE_OUT", "DEBIT", Decimal("9999.9999"), "WIRE_DESK"),
    ("4", "MYSTERY", "DEBIT", Decimal("1.0000"), "wire_desk "),
]
SCHEMA = "transaction_id string, txn_type string, direction string, amount decimal(19,4), channel string"
CASH = ("CASH_DEPOSIT", "CASH_WITHDRAWAL", "CARD_CASH_ADVANCE")


def matched(spark, raw):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return sorted(r["transaction_id"] for r in df.where(filter_column(TxnFilter.parse(raw), CASH)).collect())


def test_empty_filter_matches_everything(spark):
    assert matched(spark, None) == ["1", "2", "3", "4"]


def test_amount_bounds_are_inclusive_then_exclusive(spark):
    assert matched(spark, {"min_amount": 3000, "max_amount": 10000}) == ["1", "3"]


def test_cash_flag_and_unknown_types(spark):
    assert matched(spark, {"cash": True}) == ["1", "2"]
    assert matched(spark, {"cash": False}) == ["3", "4"]


def test_channels_are_exact_and_null_never_matches(spark):
    assert matched(spark, {"channels": ["WIRE_DESK", "BRANCH"]}) == ["1", "3"]


def test_direction_any_is_no_condition(spark):
    assert matched(spark, {"direction": "ANY"}) == ["1", "2", "3", "4"]
    assert matched(spark, {"direction": "DEBIT", "txn_types": ["WIRE_OUT"]}) == ["3"]


def test_config_problems_name_the_issue():
    assert config_problems("AGGREGATE", {"window_days": 1, "min_sum": 10000.01, "filter": {"cash": True}}) == []
    assert "needs min_count above 1 or min_sum above 0" in config_problems("AGGREGATE", {"window_days": 3})
    assert "unknown key colour" in config_problems("AGGREGATE", {"window_days": 3, "min_count": 2, "colour": 1})
    assert any("direction" in p for p in config_problems("FLOW_THROUGH", {
        "window_days": 3, "in": {"direction": "UP"}, "out": {}, "min_in": 1, "min_out_pct": 80}))
    assert config_problems("NOPE", {}) == ["unknown template NOPE"]
    assert "attribute must be one of" in config_problems("NEW_ATTRIBUTE", {"attribute": "x", "baseline_days": 3})[0]


def test_retention_cutoff_keeps_thirteen_months():
    assert retention_cutoff(dt.date(2026, 10, 1)) == dt.date(2025, 8, 30)
    assert retention_cutoff(dt.date(2026, 4, 1)) == dt.date(2025, 2, 28)
