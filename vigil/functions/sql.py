"""Spark SQL expression text for values and common pieces.

Rule plans are assembled as SQL expression strings and handed to Spark in
one call per expression (``F.expr``), instead of one call per Column
operation; the plans are the same, only cheaper to build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(value) -> str:
    """A SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (Decimal, float)):
        text = format(Decimal(str(value)), "f")
        return f"{text}BD"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def in_list(column: str, values: Iterable) -> str:
    """``column IN (...)``; an empty list never matches."""
    items = [q(v) for v in values]
    return f"{column} IN ({', '.join(items)})" if items else "false"


def case_by_rule(values: dict[str, str], otherwise: str = "NULL", key: str = "rule_code") -> str:
    """CASE over rule codes, each branch an SQL expression."""
    if not values:
        return otherwise
    branches = " ".join(f"WHEN {key} = {q(code)} THEN {expr}" for code, expr in values.items())
    return f"CASE {branches} ELSE {otherwise} END"


def wall_clock(ts: dt.datetime) -> Column:
    """A zone-less timestamp literal that reads as given in any session time zone."""
    return F.expr(q(ts))
