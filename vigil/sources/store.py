"""A versioned store for the promoted history, the masters and the ledger.

No transactional table format is assumed.  The store starts from a base
history (the promoted table as it is) and records every change as data
written once into an immutable version folder plus a row appended to the
store's manifest.  That append is the commit: readers resolve, per posting
day, whether the base rows or the latest committed version are live, so they
see either the old or the new rows of a day, never a mix.  Dropping a day
appends a tombstone; files of versions no longer live are left for an
operator to reclaim, the store never deletes data.

Layout under the store root::

    manifest/                          append-only: table, posting_date, version, dropped, rows, committed_ts
    txn/v=<n>/posting_date=<day>/...   history rows written by one change
    <table>/v=<n>/...                  a full snapshot of a table, or rows added to it
    activity/v=<n>/month=<first>/...   months of the activity calendar that one change touched
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.activity import activity_calendar, with_changed_days
from vigil.sources.files import exists, finished, subfolders

MANIFEST = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("posting_date", T.DateType()),
    T.StructField("version", T.StringType()), T.StructField("dropped", T.BooleanType()),
    T.StructField("rows", T.LongType()), T.StructField("committed_ts", T.TimestampNTZType()),
])
HISTORY = "txn"
CLEANED = "cleaned/"  # followed by the id of a batch whose staged rows are no longer live
ADDED = "added/"  # followed by the name of a table that got more rows
ACTIVITY = "activity"
ABANDONED = "abandoned"  # a version that was written but never committed, and won't be


class Store:
    def __init__(self, spark: SparkSession, root: str, base_history: DataFrame,
                 base_tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_history = base_history
        self.base_tables = dict(base_tables or {})
        self._seq = 0
        self._changing = False
        self._entries: list[tuple] | None = None

    # manifest --------------------------------------------------------------
    def _manifest_rows(self) -> list[tuple]:
        """Manifest entries (a short list: one per committed change).  Read
        once per store object; this object's own commits are added as they
        are made."""
        if self._entries is None:
            path = f"{self.root}/manifest"
            rows = self.spark.read.schema(MANIFEST).parquet(path).collect() if exists(self.spark, path) else []
            self._entries = [tuple(r) for r in rows]
        return self._entries

    def _commit(self, rows: list[tuple]) -> None:
        now = dt.datetime.now()
        entries = [(*r, now) for r in rows]
        if not self._changing:
            self._append(entries)
        self._manifest_rows().extend(entries)

    def _append(self, entries: list[tuple]) -> None:
        if entries:
            self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    @contextmanager
    def change(self):
        """Makes all changes inside visible to readers together, by one
        manifest file; an error leaves the store as it was.  A change within
        another one becomes visible with the outer one."""
        if self._changing:
            yield
            return
        entries = self._manifest_rows()
        before = len(entries)
        self._changing = True
        try:
            yield
            self._append(entries[before:])
        except BaseException:
            del entries[before:]
            raise
        finally:
            self._changing = False

    def new_version(self) -> str:
        """Versions sort in commit order within a store."""
        self._seq += 1
        return dt.datetime.now().strftime("%Y%m%d%H%M%S%f") + f"-{self._seq:06d}-" + uuid.uuid4().hex[:6]

    # history ---------------------------------------------------------------
    def _overrides(self) -> list[dict]:
        """Latest committed change per changed posting day."""
        latest: dict = {}
        for table, day, version, dropped, rows, _ in self._manifest_rows():
            if table == HISTORY and (day not in latest or version > latest[day]["version"]):
                latest[day] = {"posting_date": day, "version": version, "dropped": dropped, "rows": rows}
        return list(latest.values())

    def history(self) -> DataFrame:
        """Rows of all live posting days."""
        changes = self._overrides()
        changed = [c["posting_date"] for c in changes]
        base = self.base_history
        if changed:
            base = base.where(~F.col("posting_date").isin(changed))
        paths = [f"{self.root}/{HISTORY}/v={c['version']}/posting_date={c['posting_date'].isoformat()}"
                 for c in changes if not c["dropped"] and c["rows"]]
        if not paths:
            return base
        schema = base.schema
        data_schema = T.StructType([f for f in schema.fields if f.name != "posting_date"] +
                                   [T.StructField("v", T.StringType()), T.StructField("posting_date", T.DateType())])
        written = (self.spark.read.schema(data_schema).option("basePath", f"{self.root}/{HISTORY}")
                   .parquet(*paths).select(*schema.fieldNames()))
        return base.unionByName(written)

    def live_days(self) -> DataFrame:
        """(posting_date, rows) of every live posting day with rows."""
        return self.history().groupBy("posting_date").agg(F.count(F.lit(1)).alias("rows"))

    def write_days(self, rows: DataFrame, days: Iterable[dt.date], counts: dict | None = None) -> str:
        """Replace the listed posting days by ``rows`` in one commit; a
        listed day without rows becomes an empty live day.  ``counts`` gives
        the rows per day when the caller already knows them."""
        version = self.new_version()
        path = f"{self.root}/{HISTORY}/v={version}"
        # range partitioning spreads one day, and one busy account, over many tasks
        # and keeps accounts together for row-group skipping
        (rows.repartitionByRange("posting_date", "account_id", "transaction_id").sortWithinPartitions("posting_date", "account_id")
         .write.partitionBy("posting_date").parquet(path))
        if counts is None:
            counts = {r["posting_date"]: r["n"] for r in self.spark.read.parquet(path).groupBy("posting_date")
                      .agg(F.count(F.lit(1)).alias("n")).collect()}
        entries = [(HISTORY, day, version, False, int(counts.get(day, 0))) for day in sorted(set(days) | set(counts))]
        with self.change():
            self._commit(entries)
            self._update_activity([day for _, day, *_ in entries])
        return version

    def drop_days(self, days: Iterable[dt.date]) -> None:
        """Tombstone posting days: readers no longer see them."""
        version = self.new_version()
        rows = [(HISTORY, day, version, True, 0) for day in sorted(set(days))]
        if rows:
            with self.change():
                self._commit(rows)
                self._update_activity([day for _, day, *_ in rows])

    # leftovers -------------------------------------------------------------
    def leftovers(self, min_age: dt.timedelta = dt.timedelta()) -> DataFrame:
        """``version`` and ``batch_id`` of history rows that were written but
        never committed, because their promotion stopped.  The batch is null if
        the write itself didn't end.  ``min_age`` leaves out promotions that may
        still be running."""
        known = {e[2] for e in self._manifest_rows() if e[0] in (HISTORY, ABANDONED)}
        limit, folder = (dt.datetime.now() - min_age).strftime("%Y%m%d%H%M%S%f"), f"{self.root}/{HISTORY}"
        lost = [n for n in subfolders(self.spark, folder) if (v := n.removeprefix("v=")) not in known and v[:20] <= limit]
        whole = [n for n in finished(self.spark, folder) if n in lost]
        rows = self.spark.createDataFrame([(n.removeprefix("v="), None) for n in lost if n not in whole], "version string, batch_id string")
        for name in whole:
            batches = self.spark.read.schema("batch_id string").parquet(f"{folder}/{name}").distinct()
            rows = rows.unionByName(batches.select(F.lit(name.removeprefix("v=")).alias("version"), "batch_id"))
        return rows

    def abandon(self, versions: Iterable[str]) -> None:
        """Give up uncommitted versions: they are no longer reported.  Their
        files stay, like all others, until an operator reclaims them."""
        self._commit([(ABANDONED, None, v, True, None) for v in sorted(set(versions))])

    # activity calendar -----------------------------------------------------
    def start_activity(self) -> None:
        """Build the calendar of active days from the whole history, once.
        From then on every change of the history keeps it up to date."""
        if not self._versions(ACTIVITY):
            self._write_activity(activity_calendar(self.history().select("account_id", "posting_date")), None)

    def activity(self) -> DataFrame | None:
        """The calendar (account_id, month, days), None if it was never started."""
        latest = {month: (version, dropped) for table, month, version, dropped, *_ in sorted(self._manifest_rows(), key=lambda e: e[2])
                  if table == ACTIVITY}
        if not latest:
            return None
        schema = "account_id string, days int, v string, month date"
        paths = [f"{self.root}/{ACTIVITY}/v={version}/month={month}" for month, (version, dropped) in latest.items() if not dropped]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{ACTIVITY}").parquet(*paths) if paths else \
            self.spark.createDataFrame([], schema)
        return rows.select("account_id", "month", "days")

    def _update_activity(self, days: list[dt.date]) -> None:
        calendar, months = self.activity(), {day.replace(day=1) for day in days}
        if calendar is not None and days:
            rows = self.history().where(F.col("posting_date").isin(days)).select("account_id", "posting_date")
            self._write_activity(with_changed_days(calendar.where(F.col("month").isin(list(months))), days, rows), months)

    def _write_activity(self, calendar: DataFrame, months: set[dt.date] | None) -> None:
        """Writes whole months; those of ``months`` that have no rows are dropped."""
        version = self.new_version()
        path = f"{self.root}/{ACTIVITY}/v={version}"
        calendar.write.partitionBy("month").parquet(path)
        if months is None:
            months = {r["month"] for r in self.spark.read.schema("account_id string, days int, month date").parquet(path)
                      .select("month").distinct().collect()}
        self._commit([(ACTIVITY, m, version, not exists(self.spark, f"{path}/month={m}"), None) for m in sorted(months)])

    # staging ---------------------------------------------------------------
    def clean_staged(self, batch_ids: Iterable[str]) -> None:
        """Take the staged rows of promoted batches out of the readers' sight."""
        version = self.new_version()
        self._commit([(CLEANED + b, None, version, True, 0) for b in batch_ids])

    def staged(self, rows: DataFrame) -> DataFrame:
        """Staged rows without those of cleaned batches."""
        gone = [e[0].removeprefix(CLEANED) for e in self._manifest_rows() if e[0].startswith(CLEANED)]
        return rows.where(F.col("batch_id").isNull() | ~F.col("batch_id").isin(gone)) if gone else rows

    # whole tables ----------------------------------------------------------
    def put_table(self, name: str, df: DataFrame) -> None:
        """Replace a table by a new snapshot."""
        self._write(name, df, name)

    def add_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table; returns them as they were written."""
        return self._write(name, df, ADDED + name)

    def _write(self, name: str, df: DataFrame, entry: str) -> DataFrame:
        version = self.new_version()
        path = f"{self.root}/{name}/v={version}"
        df.write.parquet(path)
        self._commit([(entry, None, version, False, None)])
        return self.spark.read.schema(df.schema).parquet(path)

    def _versions(self, entry: str) -> list[str]:
        return sorted(e[2] for e in self._manifest_rows() if e[0] == entry)

    def added(self, name: str) -> DataFrame:
        """Rows appended since the last snapshot of a table, or since its base."""
        schema, snapshots = self.base_tables[name].schema, self._versions(name)
        paths = [f"{self.root}/{name}/v={v}" for v in self._versions(ADDED + name) if not snapshots or v > snapshots[-1]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        """Latest committed snapshot of a table, else its base, with all rows added since."""
        base, snapshots = self.base_tables[name], self._versions(name)
        if snapshots:
            base = self.spark.read.schema(base.schema).parquet(f"{self.root}/{name}/v={snapshots[-1]}")
        since = [v for v in self._versions(ADDED + name) if not snapshots or v > snapshots[-1]]
        return base.unionByName(self.added(name)) if since else base
