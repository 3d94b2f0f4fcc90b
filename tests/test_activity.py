"""The calendar of active days stays equal to one made anew, and dormancy reads it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators.activity import activity_calendar, last_activity, listed_days
from vigil.operators.detection import detect
from vigil.plans import detection_jobs, history_jobs, promotion_jobs
from vigil.session import new_work_dir

NOW = dt.datetime(2026, 10, 2, 9)


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def kept(spark, sf001):
    root = new_work_dir(spark, "activity")
    found = rows(promotion_jobs.account_activity(spark, sf001, NOW, root))
    return found, history_jobs.open_store(spark, sf001, root)


def test_promotions_replaced_days_and_purges_keep_the_calendar_right(kept):
    found, store = kept
    days = (store.history().select("account_id", "posting_date").distinct()
            .groupBy("account_id", F.trunc("posting_date", "month").alias("month"))
            .agg(F.array_sort(F.collect_list(F.dayofmonth("posting_date"))).alias("days")))
    assert found == rows(days)
    changed = {e[1] for e in store._manifest_rows() if e[0] == "txn" and e[4]}
    assert changed, "no day was promoted"


def test_a_day_that_disappears_leaves_no_trace(kept):
    _, store = kept
    last = store.history().agg(F.max("posting_date")).first()[0]
    month = store.history().where(F.col("posting_date") >= F.lit(last.replace(day=1))).select("posting_date").distinct().collect()
    store.drop_days([r[0] for r in month])
    assert store.activity().where(F.col("month") == F.lit(last.replace(day=1))).isEmpty()
    assert rows(store.activity()) == rows(activity_calendar(store.history()))


def test_the_last_day_before_a_date(spark):
    d = dt.date
    txn = spark.createDataFrame([("a", d(2026, 1, 31)), ("a", d(2026, 3, 1)), ("a", d(2026, 3, 5)), ("b", d(2026, 3, 31)),
                                 ("c", d(2025, 12, 31)), ("c", d(2026, 4, 1))], "account_id string, posting_date date")
    calendar = activity_calendar(txn)
    for before in (d(2026, 1, 1), d(2026, 3, 1), d(2026, 3, 5), d(2026, 3, 31), d(2026, 4, 1), d(2027, 1, 1)):
        plain = txn.where(F.col("posting_date") < F.lit(before)).groupBy("account_id").agg(F.max("posting_date"))
        assert rows(last_activity(calendar, before)) == rows(plain)
    assert rows(listed_days(calendar).where("account_id = 'a' AND month = DATE'2026-03-01'")) == ["('a', datetime.date(2026, 3, 1), [1, 5])"]


def test_dormancy_gives_the_same_with_the_calendar_and_reads_less(spark, sf001):
    inputs = detection_jobs.load_inputs(spark, sf001, ("DORMANT_REACTIVATION",))
    calendar = activity_calendar(inputs.txn)
    found = 0
    for back in range(0, 60, 12):
        day = inputs.as_of - dt.timedelta(days=back)
        plain, fast = (detect(inputs.txn, inputs.account, inputs.rules, day, inputs.cash, a) for a in (None, calendar))
        assert rows(plain) == rows(fast)
        found += plain.count()
    assert found
    store = history_jobs.open_store(spark, sf001)
    store.start_activity()
    plan = detect(inputs.txn, inputs.account, inputs.rules, inputs.as_of, inputs.cash, store.activity())._jdf.queryExecution().toString()
    scans = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "mst_txn" in line]
    assert scans and all("EqualTo(posting_date" in line for line in scans)
