"""Corpus jobs over a folder of tables: each applies one operator, with
production settings, to a whole table and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe import encode_texts, read_vocabulary
from vigil.llm.decontaminate import contamination
from vigil.llm.fill_middle import fill_in_middle
from vigil.llm.filter_audit import audit_orders, failure_masks
from vigil.llm.language_id import identify, train_languages
from vigil.llm.licenses import scan_licenses
from vigil.llm.line_dedup import drop_repeated_lines
from vigil.llm.quality_classifier import score_quality, train_quality
from vigil.llm.quality_rules import judge_quality
from vigil.llm.simhash import near_duplicates
from vigil.llm.substring_dedup import drop_repeated_passages
from vigil.llm.url_filter import Rule, judge_urls

#: Site policy: English pages of example.com are blocked except on its main
#: host, Spanish and French sections of .net hosts are blocked.
URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
#: Score from which a document counts as good.
GOOD = 0.3
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(doc_id: str, parts: int) -> F.Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        "row.doc_id", "n_removed", F.col("kept_text").alias("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_quality(docs, labels.filter(remainder("doc_id", 5) != 0))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4).select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site policy on every page's URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, and its text
    without the lines that many documents of its host share."""
    return judge_quality(table(spark, folder, "documents")).withColumnRenamed("kept_text", "text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    model = train_languages(docs.filter("NOT held_out").select("doc_id", "text", "lang"))
    return identify(docs, model, ["doc_id", "held_out"])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return encode_texts(table(spark, folder, "documents"), vocabulary(), digests=True)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or consists of."""
    return scan_licenses(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, per language."""
    return audit_orders(failure_masks(table(spark, folder, "documents"), table(spark, folder, "labels")))


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and rearranged for fill-in-the-middle training, as
    digests of the output and of the text rebuilt from it."""
    return fill_in_middle(table(spark, folder, "documents"), digests=True)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of any passage of 35 words that occurs
    anywhere else, as a digest."""
    return drop_repeated_passages(table(spark, folder, "documents"), digests=True)
