"""Rule-based quality filter with cross-document line frequencies.

Boilerplate such as menus and notices repeats over the documents of one host.
Lines are normalised and hashed, the distinct documents per host and line are
counted, and lines above the limit are taken out of the text; a document of
which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import SPACES, keyed, let
from vigil.session import new_work_dir

_BLANKS = " \t\n\x0b\f\r"
#: Bits of the table that tells which texts may lose lines (16 MB).
MARKS = 1 << 27


def repeated_words(words: Column, size: int = 8) -> Column:
    """How many words lie in windows of ``size`` words that the text has twice
    or more.  Sorts the windows, so the cost doesn't grow with their number squared."""
    grams = F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))

    def marked(g: Column) -> Column:
        placed = F.array_sort(F.transform(g, lambda x, i: F.struct(x.alias("gram"), i.alias("at"))))
        return let(placed, lambda p: F.array_sort(F.transform(F.filter(F.transform(p, lambda x, i: F.struct(
            x["at"].alias("at"), ((x["gram"] == F.get(p, i - 1)["gram"]) | (x["gram"] == F.get(p, i + 1)["gram"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["at"])))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size)))),
                           F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) < size, 0).otherwise(let(grams, lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(let(marked(g), covered))))


def _line_hash(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.lower(F.btrim(line, F.lit(_BLANKS))))


def line_profile(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the counts of every text and, per line with
    a word, the hash of host and normalised line, its number of word characters
    and its place in the text."""
    def solid(x: Column) -> Column:
        return F.length(F.translate(x, _BLANKS, ""))

    at = F.filter(F.transform(F.split(F.col("text"), "\n"), lambda x, i: F.struct(x.alias("line"), i.alias("at"))),
                  lambda x: F.btrim(x["line"], F.lit(_BLANKS)) != "")
    words = F.split(F.btrim("text", F.lit(_BLANKS)), f"[{SPACES}]+")
    shared = F.transform("lines", lambda x: F.struct(_line_hash(F.col("host"), x["line"]).alias("line"),
                                                     solid(x["line"]).alias("chars"), x["at"].alias("at")))
    return (docs.select("*", at.alias("lines"),
                        F.when(F.btrim("text", F.lit(_BLANKS)) == "", F.array().cast("array<string>"))
                        .otherwise(words).alias("words"))
            .select(*docs.columns, F.size("words").alias("n_words"), solid(F.col("text")).alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct(F.col("lines")["line"]))).alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words"), shared.alias("lines")))


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with the column ``marked``: true if ``key`` may be one of
    ``keys``, false if it surely isn't.  The table behind it has ``MARKS`` bits
    however many keys there are, so it can be broadcast."""
    slot = F.pmod("key", F.lit(MARKS)) + 1
    table = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8))) == 1, F.lit(False))
    return rows.join(F.broadcast(table), F.bitmap_bucket_number(slot) == F.col("bucket"), "left").select(*rows.columns, marked.alias("marked"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  max_docs: int = 20, least_left: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` (under 20
    words, or over 30 % of them in repeated windows), ``left_share`` (share of
    its characters outside lines that over ``max_docs`` documents of its host
    have), ``kept`` (no base failure and at least ``least_left`` left) and
    ``kept_text`` (the text without those lines).

    Null and blank texts have no words and fail; a null text stays null; a null
    host is a host of its own; copies of one text under several ids count as
    several documents, and repeated rows of one id once.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    site = F.coalesce(F.col("row")[host].cast("string"), F.lit(""))
    rows = keyed(docs, doc_id, text).select("doc", F.xxhash64(site, "key").alias("key"), site.alias("host"), "text",
                                            F.col("row")[text].isNull().alias("no_text"))
    profile = written(line_profile(rows), "profile")
    lines = profile.select("key", "lines").dropDuplicates(["key"])
    per_doc = lines.select(F.explode(F.array_distinct(F.col("lines")["line"])).alias("line"))
    common = written(per_doc.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") > max_docs).select("line"), "common")
    places = lines.select("key", F.explode("lines").alias("found")).select("key", "found.*")
    removed = written(places.join(common, "line").groupBy("key").agg(F.sum("chars").alias("removed"), F.collect_list("at").alias("gone")),
                      "removed")
    # Most texts lose no line; they go straight out instead of through the join.
    marked = _marked(profile.drop("lines", "host"), removed.select("key"))
    whole = marked.filter("NOT marked").withColumns({"removed": F.lit(0).cast("long"), "gone": F.lit(None).cast("array<int>")})
    joined = whole.unionByName(marked.filter("marked").join(removed.hint("merge"), "key", "left"))
    left = 1 - F.coalesce("removed", F.lit(0)) / F.greatest("word_chars", F.lit(1))
    pieces = F.split("text", "\n")
    stay = let(pieces, lambda p: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), F.col("gone")),
                                                          lambda i: F.get(p, i)), "\n"))
    kept_text = F.when(F.col("no_text"), None).when(F.col("gone").isNull(), F.col("text")).otherwise(stay)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (joined.select(F.col("doc").alias("doc_id"), *[F.col(c).cast("long").alias(c) for c in counts],
                          failed.alias("base_failed"), left.alias("left_share"), kept_text.alias("kept_text"))
            .select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("left_share") >= least_left)).alias("kept"),
                    "left_share", "kept_text"))
