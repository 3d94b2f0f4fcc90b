"""Removal of passages that an earlier document, or the same one, already has.

Winnowing over line hashes.  A line ends at a line break or after a sentence,
so a passage pasted into the middle of a paragraph is found too; blank lines
belong to the line before them.  From every line on, the shortest run of lines
with ``min_words`` words is hashed, however many lines that takes; the smallest
hash of each ``window`` neighbouring runs is a fingerprint, and so is every run
that begins with a line of over 1.5 times ``min_words`` words.  With a window of
two, any repeated passage of whole lines with 2.5 times ``min_words`` words
therefore shares a fingerprint: it holds two runs or begins with such a line.
Equal fingerprints are joined, the match is extended to the equal runs on both
sides, and every run but its first occurrence (by document id, then position)
is deleted.  Only runs near a shared fingerprint are compared, and a run is
held against its first occurrence only, so no pairs of documents arise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import keyed, let
from vigil.session import checkpointed

#: Cuts after a line break or after a sentence, unless only blanks follow on
#: that line; the pieces joined are the text.
LINE_END = r"(?<=[\n ])(?<=\n|[.!?] )(?=[^\S\n]*+\S)"
#: Scripts without spaces between words, of which each character counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
#: Runs are held as first line * _STEP + number of lines.
_STEP = 1 << 32


def _lines(text: Column) -> Column:
    return F.split(text, LINE_END)


def _n_words(line: Column) -> Column:
    """Words of a trimmed line, divided by any white space."""
    return F.when(line == "", 0).when(F.octet_length(line) == F.length(line), F.size(F.split(line, r"\s+"))).otherwise(
        F.regexp_count(line, F.lit(rf"[{_UNSPACED}]|[^\s\p{{Z}}{_UNSPACED}]+")))


def _with_places(words: Column, min_words: int, body: Callable[[Column, Column], Column]) -> Column:
    """``body(line, start)``: the line of every word, and the first word of every
    line.  Of a line only ``min_words`` words count, which ends runs at the same lines."""
    def starts(line: Column) -> Column:
        found = F.filter(F.sequence(F.lit(0), F.greatest(F.size(line) - 1, F.lit(0))),
                         lambda k: F.get(line, k) != F.coalesce(F.get(line, k - 1), F.lit(-1)))
        return F.when(F.get(words, F.lit(0)) == 0, F.concat(F.array(F.lit(0)), found)).otherwise(found)  # a text may begin blank

    each = F.flatten(F.transform(words, lambda n, i: F.array_repeat(i, F.least(n, F.lit(min_words)))))
    return let(each, lambda line: let(starts(line), lambda start: body(line, start)))


def _last(line: Column, start: Column, at: Column, min_words: int) -> Column:
    """Last line of the shortest run with ``min_words`` words that starts at a
    line; null if the text ends before."""
    return F.get(line, F.get(start, at) + (min_words - 1))


def _first(line: Column, start: Column, at: Column, min_words: int) -> Column:
    """First line of the shortest such run that ends at a line."""
    return F.get(line, F.coalesce(F.get(start, at + 1), F.size(line)) - min_words)


def _run_hash(hashes: Column, first: Column, n: Column) -> Column:
    return F.xxhash64(F.slice(hashes, first + 1, n))


def line_prints(docs: DataFrame, min_words: int, window: int) -> DataFrame:
    """``doc``, ``key``, ``hashes`` and ``words`` of every line, and ``prints``:
    line and run hash of every fingerprint."""
    trimmed = F.transform(_lines(F.col("text")), lambda x: F.lower(F.btrim(x, F.lit(" \t\r\n"))))
    lines = docs.select("doc", "key", trimmed.alias("lines")).select(
        "doc", "key", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", _n_words).alias("words"))
    runs = _with_places(F.col("words"), min_words, lambda line, start: F.transform("words", lambda _, i: let(
        _last(line, start, i, min_words), lambda last: F.when(last.isNotNull(), _run_hash(
            F.col("hashes"), i, F.coalesce(last - i + 1, F.lit(1)))))))

    def chosen(r: Column) -> Column:
        def place(_, i: Column) -> Column:
            near = F.slice(r, i + 1, window)
            return i + F.array_position(near, F.array_min(near)).cast("int") - 1
        long = F.transform("words", lambda n, i: F.when(2 * n > 3 * min_words, i))
        return F.transform(F.array_distinct(F.filter(F.concat(F.transform(r, place), long), lambda at: at.isNotNull())),
                           lambda at: F.struct(at.alias("at"), F.get(r, at).alias("run")))
    return lines.select("doc", "key", "hashes", "words", let(runs, chosen).alias("prints"))


def repeated_runs(docs: DataFrame, min_words: int = 20, window: int = 2) -> DataFrame:
    """``key``, ``gone``: the positions of the lines to delete from that text."""
    lines = checkpointed(line_prints(docs, min_words, window))
    prints = lines.select("key", F.explode("prints").alias("print")).select("key", "print.at", "print.run")
    # Written tables on the smaller side let Spark split the tasks of very common runs.
    shared = checkpointed(prints.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run"))
    seeds = prints.join(shared, "run").groupBy("key").agg(F.collect_set("at").alias("seeds"))

    def spans(line: Column, start: Column) -> Column:
        """The runs that start or end at a line near a seed: a repeated passage
        ends before the run does that starts ``window`` lines after its last seed."""
        around = F.array_distinct(F.flatten(F.transform("seeds", lambda at: F.sequence(
            F.greatest(at - (window - 1), F.lit(0)),
            F.coalesce(_last(line, start, at + window, min_words), F.size("hashes") - 1)))))
        return F.array_distinct(F.filter(F.flatten(F.transform(around, lambda at: F.array(
            at.cast("long") * _STEP + (_last(line, start, at, min_words) - at + 1),
            let(_first(line, start, at, min_words), lambda first: first.cast("long") * _STEP + (at - first + 1))))),
            lambda x: x.isNotNull()))

    def first_line(span: Column) -> Column:
        return F.shiftright(span, 32).cast("int")

    def n_lines(span: Column) -> Column:
        return span.bitwiseAND(F.lit(_STEP - 1)).cast("int")

    runs = checkpointed(
        lines.join(seeds, "key").select("doc", "key", "hashes", _with_places(F.col("words"), min_words, spans).alias("spans"))
        .select("doc", "key", F.explode(F.transform("spans", lambda x: F.struct(
            _run_hash(F.col("hashes"), first_line(x), n_lines(x)).alias("run"), x.alias("span")))).alias("at"))
        .select("doc", "key", "at.*"))
    first = checkpointed(runs.groupBy("run").agg(F.min(F.struct("doc", "key", "span")).alias("first"), F.count("*").alias("n"))
                         .filter("n > 1").select("run", "first"))
    later = runs.join(first, "run").filter(F.struct("doc", "key", "span") != F.col("first"))
    return (later.groupBy("key").agg(F.collect_set("span").alias("cuts"))
            .select("key", F.array_distinct(F.flatten(F.transform("cuts", lambda x: F.sequence(
                first_line(x), first_line(x) + n_lines(x) - 1)))).alias("gone")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 20,
                        window: int = 2) -> DataFrame:
    """``row`` (the document as it came), ``kept_text`` and ``n_removed`` (lines
    deleted) for every row of ``docs``.

    A null text counts as empty and stays null; a text shorter than
    ``min_words`` words stays whole; of equal passages the one with the
    smallest id stays; repeated rows of one id and text are one document.
    """
    rows = keyed(docs, doc_id, text)
    cuts = repeated_runs(rows, min_words, window)
    kept = let(_lines(F.col("row")[text]), lambda lines: let(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")),
        lambda left: F.array_join(F.transform(left, lambda i: F.get(lines, i)), "")))
    return rows.select("row", "key").join(cuts, "key", "left").select(
        "row", F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(kept).alias("kept_text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
