"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "vigil", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the library assumes (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep state and cut lineage.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own, because on a
    cluster a machine-local folder would not be visible to the executors.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="vigil-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared root that no other run uses; whoever writes
    there first creates it."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (what
    ``--py-files`` does at submit time), once per session."""
    if spark.conf.get("spark.vigil.shipped", "false") == "true":
        return
    import shutil

    import vigil

    package_dir = os.path.dirname(os.path.abspath(vigil.__file__))
    folder = tempfile.mkdtemp(prefix="vigil-")  # read by the driver alone, which hands the archive to the executors
    archive = shutil.make_archive(os.path.join(folder, "vigil"), "zip", os.path.dirname(package_dir), "vigil")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.vigil.shipped", "true")


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder, resolving that folder
    first so the call also works in a local session that has none set."""
    shared_root(df.sparkSession)
    return df.checkpoint()
