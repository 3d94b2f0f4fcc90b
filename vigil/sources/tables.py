"""Table catalog: every job reads its inputs through one of these."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.files import exists
from vigil.sources.schemas import MADE_HERE, SCHEMAS
from vigil.sources.store import Store

#: Session setting with the folder of the store that jobs share.
STORE = "spark.vigil.store"
STORED = ("mst_account", "mst_customer", "load_batch", "alert", "alert_delivery", "alert_txn", "alert_event",
          "delivery_total", "case_alert", "rule_run", "nightly_run", "reject_report", "consumer_action")


@dataclass(frozen=True)
class Tables:
    """Parquet tables under one folder, ``<root>/<name>.parquet``.

    A table may be one file or a folder of files partitioned by a column
    (the history by ``posting_date``); both read the same way and filters on
    the partition column prune whole folders.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as it is now: as given, or, if the session names a shared
        store, with the changes that promotion and retention made there."""
        given, root = self.given(name), self.spark.conf.get(STORE, None)
        if root is None:
            return given
        store = Store(self.spark, root, given, {name: given})
        if name == "mst_txn":
            return store.history()
        if name.startswith("stg_"):
            return store.staged(given)
        return store.table(name) if name in STORED else given

    def given(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name)
        if name in MADE_HERE and not exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """The table as a file stream with its declared schema.  A folder is
        watched as it is; a single file is named by a glob matching only it,
        because a file stream watches a folder or a glob."""
        path = self.path(name)
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            path = f"{path[:-1]}[{path[-1]}]"
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
