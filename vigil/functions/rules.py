"""Rule versions as Python objects.

A rule is a template code plus a JSON configuration.  The rule table holds
every version; only the single ACTIVE version of a code runs.  Parsing happens
on the driver over a handful of small configuration rows, never over data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.templates import ADDED

TEMPLATES = (
    "AGGREGATE", "FLOW_THROUGH", "SEQUENCE", "DORMANT_REACTIVATION", "BASELINE_DEVIATION", "NEW_ATTRIBUTE",
)
PRODUCT_TYPES = ("CARD", "LOAN", "DEPOSIT")
DIRECTIONS = ("CREDIT", "DEBIT", "ANY")
ATTRIBUTES = ("counterparty_country", "counterparty_account", "counterparty_name",
              "merchant_category_code", "channel")
FILTER_KEYS = ("txn_types", "cash", "direction", "channels", "min_amount", "max_amount")

# Filter roles each template reads, and the numeric and other keys it accepts.
ROLES = {
    "AGGREGATE": ("filter",),
    "FLOW_THROUGH": ("in", "out"),
    "SEQUENCE": ("first", "then"),
    "DORMANT_REACTIVATION": ("filter",),
    "BASELINE_DEVIATION": ("filter",),
    "NEW_ATTRIBUTE": ("filter",),
}
KEYS = {
    "AGGREGATE": {"product_types", "window_days", "filter", "min_count", "min_sum"},
    "FLOW_THROUGH": {"product_types", "window_days", "in", "out", "min_in", "min_out_pct"},
    "SEQUENCE": {"product_types", "within_days", "first", "then", "first_min_total",
                 "then_min_total", "then_min_pct_of_first"},
    "DORMANT_REACTIVATION": {"product_types", "dormant_days", "filter", "min_total"},
    "BASELINE_DEVIATION": {"product_types", "baseline_days", "filter", "metric", "multiplier",
                           "min_value", "min_active_days"},
    "NEW_ATTRIBUTE": {"product_types", "attribute", "baseline_days", "filter", "min_active_days"},
}


class RuleConfigError(ValueError):
    """A rule configuration that its template cannot run."""


def _decimal(value: Any) -> Decimal:
    if isinstance(value, bool) or value is None:
        raise TypeError(value)
    return Decimal(str(value))


@dataclass(frozen=True)
class TxnFilter:
    """AND of optional parts; an empty filter matches every row."""

    txn_types: tuple[str, ...] | None = None
    cash: bool | None = None
    direction: str | None = None
    channels: tuple[str, ...] | None = None
    min_amount: Decimal | None = None
    max_amount: Decimal | None = None

    @staticmethod
    def parse(raw: dict | None) -> "TxnFilter":
        raw = raw or {}
        direction = raw.get("direction")
        return TxnFilter(
            txn_types=tuple(raw["txn_types"]) if raw.get("txn_types") is not None else None,
            cash=raw.get("cash"),
            direction=None if direction in (None, "ANY") else direction,
            channels=tuple(raw["channels"]) if raw.get("channels") is not None else None,
            min_amount=_decimal(raw["min_amount"]) if raw.get("min_amount") is not None else None,
            max_amount=_decimal(raw["max_amount"]) if raw.get("max_amount") is not None else None,
        )


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_code: str
    version: int
    name: str
    template: str
    status: str
    suppress_days: int
    config: dict = field(hash=False, compare=False)

    @property
    def product_types(self) -> tuple[str, ...] | None:
        value = self.config.get("product_types")
        return tuple(value) if value else None

    def filter(self, role: str = "filter") -> TxnFilter:
        return TxnFilter.parse(self.config.get(role))

    def int_param(self, key: str, default: int | None = None) -> int:
        value = self.config.get(key, default)
        if value is None:
            raise RuleConfigError(f"rule {self.rule_code} v{self.version}: {key} is required")
        return int(value)

    def dec_param(self, key: str, default: Any = 0) -> Decimal:
        value = self.config.get(key, default)
        return _decimal(value)

    def lookback_days(self) -> int:
        """How many posting days before the as-of day the rule reads."""
        t = self.template
        if t in ADDED:
            return ADDED[t].lookback(self)
        if t in ("AGGREGATE", "FLOW_THROUGH"):
            return self.int_param("window_days") - 1
        if t == "SEQUENCE":
            return self.int_param("within_days")
        if t == "DORMANT_REACTIVATION":
            return self.int_param("dormant_days")
        return self.int_param("baseline_days")


def rule_from_row(row: Any) -> Rule:
    return Rule(
        rule_id=int(row["rule_id"]), rule_code=row["rule_code"], version=int(row["version"]),
        name=row["name"], template=row["template_code"], status=row["status"],
        suppress_days=int(row["suppress_days"] or 0), config=json.loads(row["config"] or "{}"),
    )


def active_rules(rule_def: DataFrame) -> list[Rule]:
    """ACTIVE versions, one per code, ordered by code.

    The rule table is configuration (tens of rows), so it is read to the
    driver to shape the plan.
    """
    rows = (rule_def.where(F.col("status") == "ACTIVE")
            .select("rule_id", "rule_code", "version", "name", "template_code", "status",
                    "suppress_days", "config")
            .collect())
    rules = sorted((rule_from_row(r) for r in rows), key=lambda r: r.rule_code)
    codes = [r.rule_code for r in rules]
    if len(codes) != len(set(codes)):
        raise RuleConfigError("more than one ACTIVE version for a rule code")
    return rules


def config_problems(template: str, config: Any) -> list[str]:
    """Plain-language problems of one configuration for its template."""
    problems: list[str] = []
    added = ADDED.get(template)
    if template not in TEMPLATES and added is None:
        return [f"unknown template {template}"]
    if not isinstance(config, dict):
        return ["config is not a JSON object"]
    keys = KEYS[template] if added is None else {"product_types", "filter", *added.keys}
    for key in sorted(set(config) - keys):
        problems.append(f"unknown key {key}")
    products = config.get("product_types")
    if products is not None:
        if not isinstance(products, list) or not products:
            problems.append("product_types must be a non-empty list")
        else:
            for p in products:
                if p not in PRODUCT_TYPES:
                    problems.append(f"unknown product type {p}")
    for role in ROLES.get(template, ("filter",)):
        raw = config.get(role)
        if raw is None:
            if role != "filter":
                problems.append(f"{role} filter is required")
            continue
        if not isinstance(raw, dict):
            problems.append(f"{role} must be an object")
            continue
        for key in sorted(set(raw) - set(FILTER_KEYS)):
            problems.append(f"{role}: unknown filter key {key}")
        for key in ("txn_types", "channels"):
            if key in raw and (not isinstance(raw[key], list) or not raw[key]):
                problems.append(f"{role}: {key} must be a non-empty list")
        if "cash" in raw and not isinstance(raw["cash"], bool):
            problems.append(f"{role}: cash must be true or false")
        if "direction" in raw and raw["direction"] not in DIRECTIONS:
            problems.append(f"{role}: direction must be CREDIT, DEBIT or ANY")
        for key in ("min_amount", "max_amount"):
            if key in raw:
                problems.extend(_number_problem(f"{role}: {key}", raw[key], minimum=0))
        if "min_amount" in raw and "max_amount" in raw and not _number_problem("", raw["min_amount"]) \
                and not _number_problem("", raw["max_amount"]) \
                and _decimal(raw["min_amount"]) >= _decimal(raw["max_amount"]):
            problems.append(f"{role}: min_amount must be below max_amount")

    def need_int(key: str, minimum: int, required: bool = True) -> None:
        if key not in config:
            if required:
                problems.append(f"{key} is required")
            return
        value = config[key]
        if isinstance(value, bool) or not isinstance(value, int):
            problems.append(f"{key} must be a whole number")
        elif value < minimum:
            problems.append(f"{key} must be at least {minimum}")

    if added is not None:
        problems.extend(added.problems(config))
    elif template == "AGGREGATE":
        need_int("window_days", 1)
        need_int("min_count", 1, required=False)
        problems.extend(_number_problem("min_sum", config.get("min_sum", 0), minimum=0))
        count_ok = isinstance(config.get("min_count", 1), int) and config.get("min_count", 1) > 1
        sum_ok = not _number_problem("", config.get("min_sum", 0)) and _decimal(config.get("min_sum", 0)) > 0
        if not (count_ok or sum_ok):
            problems.append("needs min_count above 1 or min_sum above 0")
    elif template == "FLOW_THROUGH":
        need_int("window_days", 1)
        for key in ("min_in", "min_out_pct"):
            if key not in config:
                problems.append(f"{key} is required")
            else:
                problems.extend(_number_problem(key, config[key], minimum=0))
    elif template == "SEQUENCE":
        need_int("within_days", 0)
        for key in ("first_min_total", "then_min_total", "then_min_pct_of_first"):
            if key in config:
                problems.extend(_number_problem(key, config[key], minimum=0))
    elif template == "DORMANT_REACTIVATION":
        need_int("dormant_days", 1)
        if "min_total" not in config:
            problems.append("min_total is required")
        else:
            problems.extend(_number_problem("min_total", config["min_total"], minimum=0))
    elif template == "BASELINE_DEVIATION":
        need_int("baseline_days", 1)
        if config.get("metric", "SUM") not in ("SUM", "COUNT"):
            problems.append("metric must be SUM or COUNT")
        if "multiplier" not in config:
            problems.append("multiplier is required")
        else:
            problems.extend(_number_problem("multiplier", config["multiplier"], minimum=0, strict=True))
        if "min_value" in config:
            problems.extend(_number_problem("min_value", config["min_value"], minimum=0))
        need_int("min_active_days", 1, required=False)
    elif template == "NEW_ATTRIBUTE":
        if config.get("attribute") not in ATTRIBUTES:
            problems.append(f"attribute must be one of {', '.join(ATTRIBUTES)}")
        need_int("baseline_days", 1)
        need_int("min_active_days", 1, required=False)
    return problems


def check_config(rule: Rule) -> None:
    """Refuses a rule that its template cannot run, naming the rule."""
    problems = config_problems(rule.template, rule.config)
    if problems:
        raise RuleConfigError(f"rule {rule.rule_code} v{rule.version}: {'; '.join(problems)}")


def _number_problem(key: str, value: Any, minimum: float | None = None, strict: bool = False) -> list[str]:
    try:
        number = _decimal(value)
    except (TypeError, ArithmeticError, ValueError):
        return [f"{key} must be a number"]
    if not number.is_finite():
        return [f"{key} must be a number"]
    if minimum is not None and (number <= minimum if strict else number < minimum):
        return [f"{key} must be {'above' if strict else 'at least'} {minimum}"]
    return []
