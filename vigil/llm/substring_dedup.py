"""Removes passages of many words that occur anywhere else, also inside one text.

A window is ``size`` consecutive words.  Grouping every window of a corpus
would move several times its size, so a count-min sketch comes first:

1. Every task sketches its windows, and the sketches are merged by adding up.
   A window is counted under the smallest hash among its short grams.  Equal
   windows have equal smallest grams at different places, so the merged counts
   may be too high but never too low.
2. Windows whose count is 2 or more are grouped exactly, by 128-bit hashes of
   their words.  Only those that turn out to occur once go back to their text.
3. Each text drops the words under the windows that are left.

The sketch grows with the corpus up to ``max_bits``.  Beyond that more windows
reach the exact grouping, which is slower but gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import new_work_dir

#: Cells of the sketch for a byte of text, and at most by default (one bit each once merged).
BITS_PER_BYTE, MAX_BITS = 0.125, 1 << 30
#: Cells that one row of a partial sketch covers, and hash functions of the sketch.
CHUNK, DEPTH = 1 << 18, 2
#: Bytes of text worked on at once (one text at least), and cells held before they are handed on.
BLOCK, HELD = 1 << 22, 1 << 22
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _joined(left: np.ndarray, right: np.ndarray, lane: int) -> np.ndarray:
    """Hashes of neighbouring word runs, from the hashes of both."""
    out = left * _ODD[lane] + right
    out ^= out >> np.uint64(32)
    out *= _ODD[lane + 2]
    out ^= out >> np.uint64(29)
    return out


def _extreme(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values


@dataclass
class Words:
    """The words of some texts, one after another; text i has words
    ``ends[i]`` up to ``ends[i + 1]``."""
    words: pa.Array
    ends: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Words:
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        flat, ends = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        real = pc.greater(pc.binary_length(flat), 0)
        before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
        return cls(flat.filter(real), before[ends], size)

    def starts(self) -> np.ndarray:
        """Which words begin a window that lies in one text."""
        ok = np.zeros(len(self.words) + 1, np.int32)
        has = np.diff(self.ends) >= self.size
        np.add.at(ok, self.ends[:-1][has], 1)
        np.add.at(ok, self.ends[1:][has] - self.size + 1, -1)
        return np.cumsum(ok)[:max(len(self.words) - self.size + 1, 0)] > 0

    def _lane(self, lane: int, upto: int) -> Iterator[tuple[int, np.ndarray]]:
        """Hashes of runs of 1, 2, 4, ... and ``upto`` words."""
        coded = self.words.dictionary_encode()
        known = b"".join(xxhash.xxh3_128_digest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist())
        runs, width = np.frombuffer(known, np.uint64)[lane::2][coded.indices.to_numpy()], 1
        while True:
            yield width, runs
            if width == upto:
                return
            step = min(width, upto - width)
            runs, width = _joined(runs[:-step], runs[step:], lane) if len(runs) > step else runs[:0], width + step

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """128-bit hashes of all windows, as two halves."""
        return tuple([runs for _, runs in self._lane(lane, self.size)][-1] for lane in (0, 1))

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Per window the smallest gram in it, and the hashes of all grams that
        are the smallest of some window, once per place."""
        length = 1 << max((self.size // 2).bit_length() - 1, 0)
        *_, (_, grams) = self._lane(0, length)
        reach = self.size - length + 1
        least = _extreme(grams, reach, np.minimum)
        real = np.where(self.starts(), least, np.uint64(0))
        edge = np.zeros(reach - 1, np.uint64)
        chosen = _extreme(np.concatenate([edge, real, edge]), reach, np.maximum) if len(real) else grams[:0]
        return least, grams[:len(chosen)][grams[:len(chosen)] == chosen]


def _cells(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each gram in each row of the sketch."""
    width = np.uint64(bits // DEPTH)
    return [(grams * _ODD[d] >> np.uint64(16)) % width + np.uint64(d) * width for d in range(DEPTH)]


def blocks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``BLOCK`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    edges = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _partial_sketches(size: int, bits: int):
    """Sketches of a partition: per chunk its cells, each twice at most, since
    no more than "once" and "more" matters."""
    def handed_on(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells = np.sort(np.concatenate(held))
        cells = cells[np.concatenate([np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]])]
        chunks, begins = np.unique(cells // CHUNK, return_index=True)
        parts = [part.astype(np.uint32).tobytes() for part in np.split((cells % CHUNK), begins[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(chunks.astype(np.int32)), pa.array(parts, pa.binary())], names=["chunk", "cells"])

    def run(batches):
        held, total = [], 0
        for batch in batches:
            for block in blocks(batch, 0):
                _, chosen = Words.of(block.column(0), size).grams()
                if len(chosen):
                    held.extend(_cells(chosen, bits))
                    total += DEPTH * len(chosen)
                if total > HELD:
                    yield from handed_on(held)
                    held, total = [], 0
        if held:
            yield from handed_on(held)
    return run


def _merged(batches):
    """Adds up partial sketches; a bit per cell says whether its count is 2 or more."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums = counts.setdefault(chunk, np.zeros(CHUNK, np.uint8))
            found, times = np.unique(np.frombuffer(cells.as_buffer(), np.uint32), return_counts=True)
            sums[found] = np.minimum(sums[found] + times, 2)
    for chunk, sums in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([np.packbits(sums > 1).tobytes()], pa.binary())],
                                         names=["chunk", "cells"])


def sketch_windows(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """The merged sketch of the column ``text``, as packed bits.  It is the one
    thing that passes through the driver, ``bits`` / 8 bytes whatever the corpus."""
    kind = "chunk int, cells binary"
    parts = texts.select("text").mapInArrow(_partial_sketches(size, bits), kind)
    merged = parts.repartition("chunk").mapInArrow(_merged, kind)
    sketch = np.zeros(-(-bits // CHUNK) * CHUNK // 8, np.uint8)
    for chunk, cells in merged.toLocalIterator():
        sketch[chunk * CHUNK // 8:(chunk + 1) * CHUNK // 8] = np.frombuffer(cells, np.uint8)
    return sketch


def _suspects(words: Words, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Places of the windows whose estimated count is 2 or more."""
    places = np.flatnonzero(words.starts())
    least = words.grams()[0][places]
    hit = np.ones(len(places), bool)
    for cells in _cells(least, bits):
        hit &= (sketch[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return places[hit]


def _single_windows(texts: DataFrame, sketch, size: int, bits: int) -> DataFrame:
    """``key`` and ``places`` of the windows that the sketch suspects but that
    occur once.  Equal windows of a block are sent on as one row without a key,
    so a passage that most texts share is no hot key."""
    def run(batches):
        for batch in batches:
            for block in blocks(batch, 1):
                words = Words.of(block.column(1), size)
                places = _suspects(words, sketch.value, bits)
                if not len(places):
                    continue
                high, low = (lane[places] for lane in words.hashes())
                order = np.lexsort((low, high))
                high, low, places = high[order].view(np.int64), low[order].view(np.int64), places[order]
                new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
                again = np.concatenate([~new[1:], [False]])[new]
                doc = np.searchsorted(words.ends, places[new], "right") - 1
                keys = pa.array(block.column(0).to_numpy()[doc], mask=again)
                at = (places[new] - words.ends[doc]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(high[new]), pa.array(low[new]), keys, pa.array(at)],
                                                 names=["high", "low", "key", "at"])

    found = texts.select("key", "text").mapInArrow(run, "high bigint, low bigint, key bigint, at int").repartition("high")
    once = found.groupBy("high", "low").agg(F.count("*").alias("n"), F.max("key").alias("key"), F.max("at").alias("at"))
    return once.filter("n = 1 AND key IS NOT NULL").groupBy("key").agg(F.collect_list("at").alias("places"))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 35,
                           digests: bool = False, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    joined by single spaces; with ``digests`` their SHA-256 as ``kept_sha256``)
    per row of ``docs``.

    Every word goes that lies in a window of ``size`` words whose sequence also
    starts at another place of the table, so all copies of a passage go, the
    first one too.  Words are split at ASCII white space and compared as they
    are.  Null texts have no words; texts of fewer than ``size`` words stay
    whole; rows repeated under one id are copies of each other.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    # Keys must not change between the passes, so they are written with the texts.
    (docs.select(F.monotonically_increasing_id().alias("key"), docs[doc_id].alias("doc_id"),
                 F.coalesce(docs[text], F.lit("")).alias("text")).write.parquet(f"{work}/texts"))
    texts = spark.read.parquet(f"{work}/texts")
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(min(max(volume * BITS_PER_BYTE, 2 * CHUNK), max_bits))
    sketch = spark.sparkContext.broadcast(sketch_windows(texts, size, bits))
    _single_windows(texts, sketch, size, bits).write.parquet(f"{work}/single")
    single = spark.read.parquet(f"{work}/single")

    def run(batches):
        for batch in batches:
            for block in blocks(batch, 1):
                words = Words.of(block.column(1), size)
                n, given = len(words.words), block.column(2).fill_null([])
                suspected = np.zeros(n + 1, bool)
                suspected[_suspects(words, sketch.value, bits)] = True
                suspected[np.repeat(words.ends[:-1], given.value_lengths().to_numpy()) + given.flatten().to_numpy()] = False
                places, change = np.flatnonzero(suspected), np.zeros(n + 1, np.int32)
                change[places] += 1
                change[places + size] -= 1
                kept = np.cumsum(change)[:n] == 0
                left = np.concatenate([[0], np.cumsum(kept)])[words.ends].astype(np.int32)
                bodies = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.words.filter(pa.array(kept))), " ")
                if digests:
                    bodies = pa.array([hashlib.sha256(b.as_buffer()).hexdigest() for b in bodies], pa.string())
                total = np.diff(words.ends)
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(total), pa.array(total - np.diff(left)), bodies],
                                                 names=["doc_id", "n_words", "n_removed", names])

    names = "kept_sha256" if digests else "kept_text"
    kind = docs.schema[doc_id].dataType.simpleString()
    return texts.join(single, "key", "left").select("doc_id", "text", "places").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_removed bigint, {names} string")
