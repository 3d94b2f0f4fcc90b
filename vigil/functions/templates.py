"""Detection templates that a user of the library adds.

A template says which aggregates it needs over the rows that a rule's filter
selects, first per account and posting day, then per account over the days.
They become part of the one scan that all rules share, so they must merge:
sums of sums, the maximum of maxima, or for distinct values

    days:     theta_sketch_agg(counterparty_name, 12)
    accounts: theta_sketch_estimate(theta_union_agg({names}, 12))

whose size is fixed and whose count is exact up to 2^12 values.

    add_template(AddedTemplate("MANY_NAMES", ...))

makes the code usable in rule versions; evidence, alerts and the check of
configurations then work as for the other templates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class AddedTemplate:
    """``days`` and ``accounts`` give SQL aggregates by name; ``accounts`` and
    ``hit`` refer to those of the level before as ``{name}``.  ``lookback`` is
    the number of posting days read before the as-of day.  An account is only
    judged if a row of the as-of day passes the filter."""

    code: str
    keys: Iterable[str]
    lookback: Callable[[Any], int]
    days: Callable[[Any], dict[str, str]]
    accounts: Callable[[Any], dict[str, str]]
    hit: Callable[[Any], str]
    problems: Callable[[dict], list[str]] = lambda config: []


ADDED: dict[str, AddedTemplate] = {}


def add_template(template: AddedTemplate) -> None:
    """Makes a template known; one of the same code is replaced."""
    ADDED[template.code] = template


def remove_template(code: str) -> None:
    ADDED.pop(code, None)
