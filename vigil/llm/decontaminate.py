"""Removal of benchmark passages from training texts.

Every window of ``size`` consecutive words of the benchmark items goes into a
hash set that all executors hold; all windows of the training texts are
looked up in it, and each hit is verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import ascii_lower, keyed, let

#: Everything but a-z, 0-9 and characters beyond ASCII parts words (after lower-casing A-Z).
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Place between a gap and the next word in a text as written.
WORD_START = r"(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
#: Distinct benchmark windows up to which the hash set is copied to every
#: executor (about 200 bytes each); beyond, the windows are joined by a shuffle.
MAX_COPIED = 500_000


def words_of(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(text), GAPS), lambda w: w != "")


def _windows(words: Column, size: int) -> Column:
    """Hash of the window that starts at each word; none if there are fewer words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size))))


def benchmark_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """``hash``, ``window`` (its words), ``length`` and ``items`` (ids that have
    it).  An item shorter than a window is one window; one without words has none."""
    words = items.select(F.col(item_id).alias("item"), words_of(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    each = words.filter(F.size("words") > 0).select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))).alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("window").alias("hash"), "window", F.size("window").alias("length"), "items")


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """``row`` (the document as it came), ``n_words``, ``hit`` (positions of the
    words inside benchmark windows, from 0) and ``items`` (ids of the items
    whose windows occur) for every row of ``docs``.

    Null and empty texts have no words; an empty benchmark hits nothing; an
    item without an id hits words and is not listed.
    """
    rows = keyed(docs, doc_id, text)
    known = benchmark_windows(items, item_id, item_text, size).persist()
    lengths = sorted((r["length"], r["n"]) for r in known.groupBy("length").agg(F.count("*").alias("n")).collect())
    held = F.broadcast(known) if sum(n for _, n in lengths) <= MAX_COPIED else known
    words = rows.select("key", words_of(F.col("text")).alias("words"))
    hits = None
    for length, _ in lengths or [(size, 0)]:
        found = (words.select("key", F.posexplode(_windows(F.col("words"), length)).alias("at", "hash"))
                 .join(held.filter(F.col("length") == length), "hash")
                 .select("key", F.struct("at", "length", "window", "items").alias("span")))
        hits = found if hits is None else hits.union(found)
    spans = hits.groupBy("key").agg(F.collect_set("span").alias("spans"))
    checked = F.filter("spans", lambda s: F.slice("words", s["at"] + 1, s["length"]) == s["window"])
    none = F.array().cast(spans.schema["spans"].dataType)
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    return (rows.select("row", "key").join(spans, "key", "left")
            .select("row", "spans", words_of(F.coalesce(F.col("row")[text], F.lit(""))).alias("words"))
            .select("row", F.size("words").alias("n_words"), F.coalesce(checked, none).alias("spans"))
            .select("row", "n_words", covered.alias("hit"), F.array_distinct(F.flatten(F.col("spans")["items"])).alias("items")))


def without_passages(text: Column, hit: Column) -> Column:
    """The text less the hit words, each with the gap behind it."""
    def cut(pieces: Column) -> Column:
        lead = F.when(F.regexp_replace(ascii_lower(pieces[0]), GAPS, "") == "", 1).otherwise(0)
        return let(F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.transform(hit, lambda i: i + lead)),
                   lambda left: F.array_join(F.transform(left, lambda i: F.get(pieces, i)), ""))
    return F.when(F.size(hit) == 0, text).otherwise(let(F.split(text, WORD_START), cut))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document the number of words, of hit words and of items found, a
    digest of the item ids, and whether any word was hit."""
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return find_passages(docs, items).select(
        F.col("row.doc_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.size("hit").cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))
