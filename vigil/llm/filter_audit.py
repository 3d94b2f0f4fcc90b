"""Which documents a chain of filters removes, for every order of the filters.

A document is reduced to a mask with one bit per filter that it fails.  Masks
are counted per part of the corpus first, so what follows works on at most 32
cells per part, however many documents there are.  Every cell then folds over
all 120 orders of the five filters, which gives 600 weighted steps, and the
steps of a part's cells are added up position by position.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.rows import SPACES
from vigil.session import checkpointed

_BLANKS = " \t\n\x0b\f\r"
FILTERS = "ABCDE"
#: Counts of one step, in the order in which the fold builds them.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _text_mask(text: Column) -> Column:
    """Bits of the filters that look at one text alone: A (0) under 100 words,
    B (1) under 80 % distinct words, C (2) over 10 % capitals, D (3) symbols."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    few = F.size(words) < 100
    same = 100 * F.size(F.array_distinct(words)) < 80 * F.size(words)
    fails = [few, same, 100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_masks(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` (0 or 1) per row of ``docs``.

    Bit 4 (E) marks a text that a smaller id has too.  Null texts count as
    empty, null parts as an empty string.  A row without an id has no smaller
    one and never fails E; rows of one id and text don't fail because of each
    other.  Of several label rows of an id, one that says 1 is enough.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = checkpointed(docs.select(docs[doc_id].alias("id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                                    _text_mask(body).alias("mask"), F.unhex(F.sha2(body, 256)).alias("digest")))
    # Joined on digest and id, so a text with a great many copies is no hot key.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).select("digest", "id", F.lit(True).alias("first"))
    judged = labels.groupBy(labels[doc_id].alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["digest", "id"], "left").join(judged, "id", "left").select(
        "part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def _folded(orders: list[tuple[int, ...]]) -> Column:
    """The steps of all orders for one cell (mask, n, good, toxic): each order is
    folded filter by filter, carrying whether the cell's documents are still in."""
    table = "array(" + ", ".join(f"array({', '.join(map(str, o))})" for o in orders) + ")"
    kind = "array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    fails, out = "getbit(mask, f) = 1", "0L"
    step = f"""named_struct(
        'kept', if(a.present AND NOT {fails}, n, {out}), 'removed', if(a.present AND {fails}, n, {out}),
        'redundant', if(NOT a.present AND {fails}, n, {out}), 'unique_fails', if(mask = shiftleft(1, f), n, {out}),
        'good_lost', if(a.present AND {fails}, good, {out}), 'toxic_lost', if(a.present AND {fails}, toxic, {out}))"""
    return F.expr(f"""flatten(transform({table}, o -> aggregate(o,
        named_struct('present', true, 'steps', cast(array() AS {kind})),
        (a, f) -> named_struct('present', a.present AND NOT {fails}, 'steps', cast(array_append(a.steps, {step}) AS {kind})),
        a -> a.steps)))""")


def audit_orders(masks: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from rows like those of
    ``failure_masks``: documents kept after the step, removed by it, removed
    earlier though its filter fails them too (``redundant``), failing no other
    filter, good and toxic ones lost, and ``shapley``: what the step's filter
    removes, summed over all orders.  No rows give no parts."""
    orders = list(permutations(range(len(FILTERS))))
    names = F.lit([FILTERS[f] for o in orders for f in o])
    spelled = F.lit(["".join(FILTERS[f] for f in o) for o in orders])
    size = len(FILTERS)
    cells = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").cast("long").alias("good"),
                                              F.sum("toxic").cast("long").alias("toxic"))
    steps = cells.select("part", F.posexplode(_folded(orders)).alias("at", "step"))
    merged = steps.groupBy("part", "at").agg(*[F.sum(F.col("step")[c]).alias(c) for c in COUNTS])
    everywhere = Window.partitionBy("part", F.get(names, F.col("at")))
    return merged.select("part", F.get(spelled, F.floor(F.col("at") / size).cast("int")).alias("filter_order"),
                         (F.col("at") % size + 1).cast("int").alias("step"), *COUNTS,
                         F.sum("removed").over(everywhere).alias("shapley"))
