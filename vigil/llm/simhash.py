"""SimHash near-duplicates through an inverted index on byte positions.

Fingerprints of 64 bits that differ in at most ``distance`` bits agree in at
least ``8 - distance`` of their 8 bytes.  So they also agree in a few of any
smaller choice of positions: each fingerprint is listed under every
combination of that many bytes, the bytes that a listed pair shares are
tallied, pairs below the guaranteed minimum are passed over and the rest is
verified bit by bit.

Equal fingerprints enter the index once, and a list returns only the links
that hold its members together, never all pairs.  Groups are the connected
components of all links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import checkpointed

#: Shingles counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if over half of the text's shingle hashes set it.
    Words are split at ASCII white space, A-Z lower-cased; fewer words than a
    shingle make one shingle, no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(len(words) - shingle + 1, 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``doc`` and ``print`` (the fingerprint as a signed long) of whole texts."""
    def of(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["doc", "print"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(docs[doc_id], docs[text]).mapInArrow(of, f"doc {kind}, print bigint")


def list_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of linked pairs that connect the fingerprints of one list as all
    pairs would.  A member leaves the search once it is reached, so a tight
    group costs one comparison per member."""
    left = np.arange(len(prints))
    sources, targets = [], []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            differing = prints[left] ^ prints[at]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            close = shared >= 8 - distance
            close[close] = np.bitwise_count(differing[close]) <= distance
            reached = left[close]
            sources.append(np.full(len(reached), at))
            targets.append(reached)
            front.extend(reached.tolist())
            left = left[~close]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *sources]), np.concatenate([none, *targets])


def linked(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) between the nodes (``print``, ``node``) whose
    fingerprints differ in 1 to ``distance`` bits, enough of them to connect
    whatever all links would connect."""
    if not 0 <= distance <= 6:
        raise ValueError("the byte index is exact for distances of 0 to 6 bits")
    least = 8 - distance
    positions = 7 if least > 1 else 8  # one position may be left out if one match fewer is asked for
    chosen = list(combinations(range(positions), least - (8 - positions)))
    masks = F.array(*[F.lit(int(np.int64(np.uint64(sum(0xFF << 8 * p for p in c))))) for c in chosen])
    lists = prints.select("print", "node", F.posexplode(masks).alias("part", "mask")).select(
        F.xxhash64("part", F.col("print").bitwiseAND(F.col("mask"))).alias("list"), "print", "node")

    def search(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys, found, nodes = (np.concatenate([h, table.column(i).to_numpy()]) if held else table.column(i).to_numpy()
                                  for i, h in enumerate(held or (None,) * 3))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _search(keys[:last], found[:last], nodes[:last], distance)
            held = keys[last:], found[last:], nodes[last:]
        if held:
            yield _search(*held, distance)

    return (lists.repartition("list").sortWithinPartitions("list").mapInArrow(search, "a bigint, b bigint").distinct())


def _search(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links within the complete lists of a sorted block."""
    bounds = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1)) if len(keys) else np.zeros(1, int)
    sizes = np.diff(bounds)
    a, b = [], []
    pairs = bounds[:-1][sizes == 2]  # most lists with more than one member
    close = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance
    a.append(nodes[pairs[close]])
    b.append(nodes[pairs[close] + 1])
    for k in np.flatnonzero(sizes > 2):
        part = slice(bounds[k], bounds[k + 1])
        i, j = list_links(prints[part], distance)
        a.append(nodes[part][i])
        b.append(nodes[part][j])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links (``a``, ``b``)
    but the smallest of each component, which names it.  Alternates joining larger and smaller neighbours to
    the smallest one, which leaves stars; joins and minima only, so a node
    with very many links is never gathered in one place."""
    links = checkpointed(links.select("a", "b"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
        links = checkpointed(least.select("a", F.col("root").alias("b")).union(small).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``doc``, ``print`` and ``component`` (smallest id reachable over links)
    for every row of ``docs``.

    Null and blank texts share fingerprint 0.  Ids must be whole numbers; rows
    with a null id count as id -1.  Repeated rows are equal and stay.
    """
    rows = checkpointed(fingerprints(docs.withColumn(doc_id, F.coalesce(docs[doc_id].cast("long"), F.lit(-1))),
                                     doc_id, text, shingle))
    prints = checkpointed(rows.groupBy("print").agg(F.min("doc").alias("node")))
    groups = components(linked(prints, distance))
    named = prints.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return rows.join(named, "print").select("doc", "print", "component")
