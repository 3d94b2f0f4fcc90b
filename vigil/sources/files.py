"""Written folders: which exist, and which were written to their end."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names, ascending, of the subfolders."""
    fs, p = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def finished(spark: SparkSession, folder: str) -> list[str]:
    """Names, ascending, of the subfolders whose write ended with a success
    marker.  What a stopped write left behind is not among them."""
    return [n for n in subfolders(spark, folder) if exists(spark, f"{folder}/{n}/_SUCCESS")]


def add_part(df: DataFrame, folder: str, label: str = "", by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as one more part of a growing result, which counts once it is whole."""
    df.write.partitionBy(*by).parquet(f"{folder}/part={label}_{uuid.uuid4().hex[:8]}")


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All finished parts of a growing result."""
    paths = [f"{folder}/{n}" for n in finished(spark, folder)]
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*empty.columns) if paths else empty
