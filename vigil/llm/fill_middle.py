"""Fill-in-the-middle training texts through a piece table.

A text is never copied while it is rearranged.  It is a list of pieces, each
naming a buffer that doesn't change (the text itself or the sentinels) with a
start and an end.  Cutting splits a piece, an arrangement is a permutation of
the pieces, and the inverse permutation gives the text back.  Digests read
piece after piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Sentinels of prefix, middle and suffix, and the buffer that holds them.
MARKS = (b"<P>", b"<M>", b"<S>")
SENTINELS = memoryview(b"".join(MARKS))
#: Where each form puts prefix (0), middle (1) and suffix (2).
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Percentages of texts left plain and, of the others, with the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

Piece = tuple[memoryview, int, int]


def cut(piece: Piece, places: Iterable[int]) -> list[Piece]:
    """The piece split at rising offsets."""
    buffer, start, end = piece
    edges = [start, *(start + p for p in places), end]
    return [(buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for i in FORMS[form] for piece in ((SENTINELS, 3 * i, 3 * i + 3), parts[i])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of the original text, from an output and its form alone."""
    if form == "plain":
        return [(memoryview(output), 0, len(output))]
    order = FORMS[form]
    marks = [output.index(MARKS[i]) for i in order]
    found = [(memoryview(output), a + 3, b) for a, b in zip(marks, [*marks[1:], len(output)])]
    return [found[order.index(i)] for i in range(3)]


def joined(pieces: Iterable[Piece]) -> bytes:
    return b"".join(buffer[a:b] for buffer, a, b in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the text that the pieces make, without building it."""
    sha = hashlib.sha256()
    for buffer, a, b in pieces:
        sha.update(buffer[a:b])
    return sha.hexdigest()


def _draws(doc_id, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the id and the seed alone."""
    sha = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(sha[i:i + 4], "big") for i in range(0, 16, 4)]


def transform(text: bytes, doc_id, seed: int = 1) -> tuple[int, str, int | None, int | None, list[Piece]]:
    """Number of units (a run of ASCII letters, or one other character), form,
    characters of prefix and middle, and the pieces of the output."""
    data = np.frombuffer(text, np.uint8)
    letter, head = ((data | 32) - np.uint8(97)) < 26, (data & 0xC0) != 0x80
    begins = head.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    places = np.append(np.flatnonzero(begins), len(data))
    n = len(places) - 1
    first, second, third, fourth = _draws(doc_id, seed)
    whole = (memoryview(text), 0, len(text))
    if not n or third % 100 >= 100 - PLAIN or any(m in text for m in MARKS):
        return n, "plain", None, None, [whole]
    start, end = sorted(int(places[h % (n + 1)]) for h in (first, second))
    form = "spm" if fourth % 100 < SUFFIX_FIRST else "psm"
    sizes = int(np.count_nonzero(head[:start])), int(np.count_nonzero(head[start:end]))
    return n, form, *sizes, arrange(cut(whole, (start, end)), form)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   digests: bool = False) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form`` (plain, psm or spm), ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output`` per row of ``docs``.  With
    ``digests``, instead of the output its SHA-256 and that of the text rebuilt
    from output and form.

    Null texts count as empty and stay plain, as do texts that hold a sentinel.
    Cuts depend on id and seed only, so repeated rows are cut alike; rows
    without an id share one draw.
    """
    def run(batches):
        for batch in batches:
            out = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                *facts, pieces = transform(b"" if not body.is_valid else body.as_buffer().to_pybytes(), key, seed)
                output = joined(pieces)
                out.append((*facts, digest(pieces), digest(restore(output, facts[1]))) if digests else (*facts, output.decode()))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * (2 if digests else 1)]
            columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    names = ["n", "form", "prefix_chars", "middle_chars", *(["output_sha256", "restored_sha256"] if digests else ["output"])]
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = ", ".join(f"{c} {'string' if c in ('form', *names[4:]) else 'bigint'}" for c in names)
    return docs.select(docs[doc_id], docs[text]).mapInArrow(run, f"doc_id {kind}, {schema}")
