"""Hashed byte n-grams of whole texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A text is read in blocks of this many bytes, so memory doesn't follow its length.
BLOCK = 1 << 20
_MIX = np.uint32(2654435761)


def hashed(data: bytes, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers (of ``bits`` bits) of all n-grams of the given orders (at
    most 4 bytes), block by block; n-grams across two blocks are included."""
    shift, longest = np.uint32(32 - bits), max(orders)
    for start in range(0, max(len(data) - 1, 0), BLOCK):
        part = np.frombuffer(data[start:start + BLOCK + longest - 1], np.uint8).astype(np.uint32)
        gram = part
        for n in range(1, longest + 1):
            if n > 1:
                gram = (gram[:-1] << np.uint32(8)) | part[n - 1:]
            if n in orders and len(gram):
                yield ((gram[:BLOCK] + np.uint32(n)) * _MIX) >> shift


def repeats(data: bytes) -> int:
    """How many words equal the word before them."""
    words = data.split()
    return sum(map(bytes.__eq__, words, words[1:]))
