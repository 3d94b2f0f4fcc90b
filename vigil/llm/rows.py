"""Small column helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as a regular-expression class body.
SPACES = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body or a lambda inside it reads it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``row`` (all columns of ``docs`` as one struct, so that no name can
    clash), ``doc``, ``text`` (null: empty) and ``key``, which tells apart
    different texts under one id; repeated rows share their key."""
    row = docs.select(F.struct("*").alias("row"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    return row.select("row", F.col("row")[doc_id].alias("doc"), body.alias("text"),
                      F.xxhash64(F.col("row")[doc_id], body).alias("key"))
