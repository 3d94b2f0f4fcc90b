"""The corpus pipeline: raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept, and returns a DataFrame; all but the last return the columns of
``documents``.  Between stages the documents are written and read again, so a
lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import jobs
from vigil.llm.bpe import encode_texts
from vigil.llm.decontaminate import find_passages
from vigil.llm.line_dedup import drop_repeated_lines
from vigil.llm.quality_classifier import score_quality, train_quality
from vigil.llm.simhash import near_duplicates
from vigil.session import new_work_dir


def _with_text(docs: DataFrame, row: str, text) -> list:
    """The columns of ``docs`` out of struct ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(row)[c]).alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = jobs.table(spark, folder, "labels").filter(jobs.remainder("doc_id", 5) != 0)
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), train_quality(docs, labels), ["row"])
    return scored.filter(F.col("score") >= jobs.GOOD).select("row.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages that an earlier document has; every document stays."""
    return drop_repeated_lines(docs).select(*_with_text(docs, "row", F.col("kept_text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of every near-duplicate group: one with the smallest id,
    or with a null id if the group has no other.

    Rows are told apart by a key of their own, since ids may be null, shared by
    different texts or repeated.  The keys are written with the rows, because
    Spark may number them differently when it reads the input again.
    """
    path = new_work_dir(spark, "keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select("key", "row.text"), "key", shingle=4, distance=4)
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    kept = groups.join(ids, F.col("doc") == F.col("key")).groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with a passage of a benchmark item."""
    return find_passages(docs, jobs.table(spark, folder, "benchmark")).filter(F.size("hit") == 0).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left."""
    return encode_texts(docs, jobs.vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs, work = jobs.table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
