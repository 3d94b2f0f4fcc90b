"""On which days each account was active: one row per account and month with a
bit per day.  Small enough to answer "when was this account last active" without
reading the transaction history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.sql import q


def activity_calendar(txn: DataFrame) -> DataFrame:
    """``account_id``, ``month`` (its first day) and ``days``, whose bit n - 1 stands for day n."""
    bit = F.expr("shiftleft(1, day(posting_date) - 1)")
    return txn.groupBy("account_id", F.trunc("posting_date", "month").alias("month")).agg(F.bit_or(bit).alias("days"))


def with_changed_days(calendar: DataFrame, changed: Iterable[dt.date], txn: DataFrame) -> DataFrame:
    """The calendar after the rows of some posting days were replaced by those
    in ``txn``, or removed.  Months without an active day have no row."""
    masks: dict[dt.date, int] = {}
    for day in changed:
        masks[day.replace(day=1)] = masks.get(day.replace(day=1), 0) | 1 << (day.day - 1)
    mask = "CASE " + " ".join(f"WHEN month = {q(m)} THEN {bits}" for m, bits in masks.items()) + " ELSE 0 END"
    kept = calendar.withColumn("days", F.expr(f"days & ~({mask})"))
    return kept.unionByName(activity_calendar(txn)).groupBy("account_id", "month").agg(F.bit_or("days").alias("days")).where("days != 0")


def last_activity(calendar: DataFrame, before: dt.date) -> DataFrame:
    """``account_id`` and ``last_day``, its latest active day before a date."""
    first = before.replace(day=1)
    seen = f"IF(month = {q(first)}, days & {(1 << (before.day - 1)) - 1}, days)"
    return (calendar.where(F.col("month") <= F.lit(first)).withColumn("seen", F.expr(seen)).where("seen != 0")
            .groupBy("account_id").agg(F.expr("max(date_add(month, length(bin(seen)) - 1))").alias("last_day")))


def listed_days(calendar: DataFrame) -> DataFrame:
    """The calendar with the days of each month as a list of numbers."""
    return calendar.withColumn("days", F.expr("filter(sequence(1, 31), d -> getbit(days, d - 1) = 1)"))
