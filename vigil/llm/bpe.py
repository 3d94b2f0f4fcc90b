"""Byte-level BPE encoding and decoding over a trie of distinct words.

The encoding of a text prefix is fixed by its last token and the encoding of
what comes before, so one last token per prefix is all the state there is.
The distinct words of a block of texts are visited in sorted order, which is
the depth-first order of their trie: states of the prefix that a word shares
with the one before it are kept, and each trie node is computed once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Splits text into words the way byte-level BPE vocabularies of 50k tokens are trained.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters encoded at once, and words remembered, per Python worker.
BLOCK_CHARS, MAX_WORDS = 2_000_000, 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encodes and decodes with the vocabulary of a tokenizer file (its JSON text)."""

    def __init__(self, vocabulary: str):
        given = json.loads(vocabulary)
        letters, ids = _byte_letters(), given["model"]["vocab"]
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in given.get("added_tokens", [])}
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for i, token in [*spelled.items(), *((i, t.encode()) for t, i in self.special.items())]:
            self.bytes_of[i] = token
        self.names = [str(i) for i in range(len(self.bytes_of))]
        self.parts, self.merges = {}, {}
        for rank, merge in enumerate(given["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.merges[pair] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        # A token is of use only if its own text is encoded as that token.
        self.ids = {token: i for i, token in spelled.items() if len(token) == 1}
        for i, (left, right, rank) in self.parts.items():
            if self._whole(left) and self._whole(right) and self._stay_apart(left, right, rank):
                self.ids[spelled[i]] = i
        self.starts = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self.forget()
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _whole(self, token: int) -> bool:
        return self.ids.get(self.bytes_of[token]) == token

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge joins the two neighbours before rank ``until``.

        While merges run in rank order, the right edge of ``left`` and the left
        edge of ``right`` grow; a merge across the border happens if both of
        its sides are edges at its rank.  Of equal merges the leftmost is first.
        """
        edges, x, end = [], left, until
        while True:
            edges.append((x, end))
            if x not in self.parts:
                break
            _, x, end = self.parts[x]
        y, end = right, until
        while True:
            for x, x_end in edges:
                rank = self.merges.get((x, y))
                if rank is not None and rank < x_end and rank <= end:
                    return False
            if y not in self.parts:
                return True
            y, _, end = self.parts[y]

    def forget(self) -> None:
        """Drops everything remembered about words, states and token pairs."""
        self.words: dict[str, tuple[int, ...]] = {}
        # A state is the longest ending of a text that starts some token; its
        # endings are the tokens the text may end with, longest first, each
        # with the tokens before it that it is known to stay apart from.
        self.states, self.texts, self.moves, self.endings = {b"": 0}, [b""], [{}], [()]
        self.pairs: dict[int, dict[int, bool]] = {}

    def _move(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        text = self.texts[state] + bytes([byte])
        while text not in self.starts:
            text = text[1:]
        if text not in self.states:
            self.states[text] = len(self.texts)
            self.texts.append(text)
            self.moves.append({})
            tokens = [(len(text) - i, self.ids[text[i:]]) for i in range(len(text)) if text[i:] in self.ids]
            self.endings.append(tuple((size, token, self.pairs.setdefault(token, {})) for size, token in tokens))
        self.moves[state][byte] = self.states[text]
        return self.states[text]

    def _learn(self, words: set[str]) -> None:
        """Encodes new words, depth first along their shared prefixes."""
        moves, endings, bytes_of = self.moves, self.endings, self.bytes_of
        before, last, states = b"", [-1], [0]  # last[i]: the last token of the first i bytes
        for word, text in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared, end = 0, min(len(word), len(before))
            while shared < end and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], states[shared + 1:]
            state = states[shared]
            for i in range(shared, len(word)):
                after = moves[state].get(word[i])
                state = self._move(state, word[i]) if after is None else after
                for size, token, apart in endings[state]:
                    if size > i:
                        break
                    ahead = last[i + 1 - size]
                    if (fits := apart.get(ahead)) is None:
                        fits = apart[ahead] = self._stay_apart(ahead, token)
                    if fits:
                        break
                last.append(token)
                states.append(state)
            found, i = [], len(word)
            while i:
                found.append(last[i])
                i -= len(bytes_of[last[i]])
            self.words[text] = tuple(reversed(found))
            before = word

    def _split(self, text: str) -> list[str]:
        if self.split is None or not self.split.search(text):
            return WORDS.findall(text)
        pieces = self.split.split(text)
        return list(chain.from_iterable([p] if i % 2 else WORDS.findall(p) for i, p in enumerate(pieces)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        split = [self._split(t) for t in texts]
        if len(self.words) > MAX_WORDS:
            self.forget()
        for token, i in self.special.items():
            self.words[token] = (i,)
        self._learn(set(chain.from_iterable(split)) - self.words.keys())
        known = self.words.__getitem__
        return [np.fromiter(chain.from_iterable(map(known, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no text become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(vocabulary: str) -> BytePairCoder:
    return BytePairCoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The JSON text of a tokenizer file on this machine."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _blocks(texts: pa.Array) -> Iterator[slice]:
    """Slices of about ``BLOCK_CHARS`` bytes, one text at least."""
    sizes, start, total = pc.binary_length(texts).fill_null(0).to_pylist(), 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > BLOCK_CHARS:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 digests: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) per row; a null text
    counts as empty and has none.  Special tokens written in a text become
    their ids.  With ``digests``, instead of the ids their number and SHA-256
    digests of the ids (decimal, comma-joined) and of the text decoded from them.

    ``vocabulary`` is the file's content, so executors need no copy of the file.
    """
    import hashlib
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        coder = _coder(shared.value)
        for batch in batches:
            for block in _blocks(batch.column(1)):
                rows = batch.slice(block.start, block.stop - block.start)
                ids = coder.encode([t or "" for t in rows.column(1).to_pylist()])
                if digests:
                    sha = [hashlib.sha256(",".join(map(coder.names.__getitem__, x.tolist())).encode()).hexdigest() for x in ids]
                    back = [hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids]
                    out = [pa.array([len(x) for x in ids], pa.int64()), pa.array(sha, pa.string()), pa.array(back, pa.string())]
                    yield pa.RecordBatch.from_arrays([rows.column(0), *out], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([rows.column(0), lists], names=["doc_id", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    out = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return docs.select(docs[doc_id], docs[text]).mapInArrow(run, f"doc_id {kind}, {out}")
