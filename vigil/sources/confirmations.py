"""Confirmation files that the case system drops into a folder.

A file is a short CSV list: ``delivery_id,count,checksum[,reference]``.  Each
file is taken once, by its name; its lines become confirmation actions with
file name and line number, so they pass the same checks as all others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.sql import wall_clock
from vigil.sources.schemas import SCHEMAS


def read_confirmation_files(spark: SparkSession, folder: str, known: DataFrame, received: dt.datetime,
                            last_action: int) -> DataFrame:
    """Lines of the ``*.csv`` files in ``folder`` as rows of the action log,
    without the files that ``known`` actions name.  Action ids go on from
    ``last_action`` by file name and line.

    Files are read whole, one row each, which keeps the number of every line;
    a file lists the deliveries of some days, so it is small.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True).select(
        "value", F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")).alias("file_name"))
    new = files.join(known.where("file_name IS NOT NULL").select("file_name").distinct(), "file_name", "left_anti")
    lines = new.select("file_name", F.posexplode(F.split("value", r"\r\n|\r|\n")).alias("at", "raw_line"))
    count = new.select("file_name", F.size(F.split("value", r"\r\n|\r|\n")).alias("n"))
    before = count.select("file_name", F.coalesce(F.sum("n").over(
        Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    values = {"action_id": last_action + F.col("before") + F.col("at") + 1, "action_ts": wall_clock(received), "kind": F.lit("CONFIRM"),
              "actor": F.lit("file import"), "channel": F.lit("FILE"), "file_name": F.col("file_name"), "line_no": F.col("at") + 1,
              "raw_line": F.col("raw_line")}
    return lines.join(before, "file_name").select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["consumer_action"].fields])
