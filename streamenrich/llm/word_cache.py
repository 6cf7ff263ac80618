"""Encode texts piece by piece, remembering the ids of pieces already seen.

Byte-level BPE splitters part a text into pieces and merge within each. A piece
always begins at a space or line break that a visible character follows, and at
ASCII punctuation, but for the apostrophe, behind an ASCII letter. Texts can be
cut there, and each part encoded once however often it occurs. Arrow finds the
different parts of many texts and puts the ids of the texts together.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 500_000
SLICE_BYTES = 8 << 20
LONGEST_KEPT = 100  # bytes of a part that is remembered

GAP, LETTER, POINT, OTHER = 1, 2, 4, 8
KINDS = np.full(256, OTHER, np.uint8)
KINDS[:33] = 0
KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = 0  # may begin a wide space
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(string.punctuation.replace("'", "").encode())] = POINT
KINDS[list(b" \n")] = GAP


def cuts(text: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes at which a new piece begins whatever stands around."""
    kinds = KINDS[text]
    here, after = kinds[:-1], kinds[1:]
    found = np.zeros(len(text), bool)
    found[:-1] = (here == GAP) & (after > GAP)
    found[1:] |= (here == LETTER) & (after == POINT)
    return np.flatnonzero(found)


def offsets(values: pa.Array) -> np.ndarray:
    """Where each value of a large string or binary array begins, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset :][: len(values) + 1]


class WordCache:
    """``encode_all`` turns a list of texts into their ids, little-endian unsigned 32-bit.

    ``encode_words`` may do the same faster for words that each start with their only space or line break.
    """

    def __init__(
        self,
        encode_all: Callable[[list[str]], list[bytes]],
        never_split: tuple[str, ...] = (),
        encode_words: Callable[[list[str]], list[bytes]] | None = None,
        max_words: int = MAX_WORDS,
    ):
        self.max_words = max_words
        self.encode_all = encode_all
        self.encode_words = encode_words or encode_all
        self.never_split = never_split  # strings with ids of their own, found before any splitting
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        return next(self.encoded(pa.array([text])))[0].as_py()

    def encoded(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of ``texts`` (strings, none null) as binary arrays, each of a slice of bounded size."""
        texts = texts.cast(pa.large_string())
        start = 0
        while start < len(texts):
            bounds = offsets(texts)
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1)
            yield self._slice(texts[start:end])
            start = end

    def _slice(self, texts: pa.Array) -> pa.Array:
        bounds = offsets(texts)
        text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        whole = np.zeros(len(texts), bool)
        for mark in self.never_split:
            whole |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        inside = np.zeros(len(text) + 1, bool)
        inside[cuts(text)] = True
        inside[bounds[1:] - 1] = False  # what follows there is another text
        for i in np.flatnonzero(whole):
            inside[bounds[i] : bounds[i + 1]] = False
        inside[bounds] = True
        starts = np.flatnonzero(inside)
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text)])
        parts = parts.dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        ends = offsets(ids)[np.searchsorted(starts, bounds)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        known = self.known
        new = [part for part in parts if part not in known]
        marks = [mark.encode() for mark in self.never_split]
        words, others = [], []
        for part in new:
            single = part[:1] in (b" ", b"\n") and part.count(b" ") + part.count(b"\n") == 1 and not any(mark in part for mark in marks)
            (words if single else others).append(part)
        for some, encode, at_once in (words, self.encode_words, 4096), (others, self.encode_all, 16):
            for start in range(0, len(some), at_once):
                group = some[start : start + at_once]
                known.update(zip(group, encode([part.decode() for part in group]), strict=True))
        found = [known[part] for part in parts]
        for part in new:
            if len(part) > LONGEST_KEPT:
                del known[part]
        if len(known) > self.max_words:
            # Forget parts that the last texts didn't hold; only speed depends on them.
            self.known = {part: ids for part, ids in zip(parts, found) if len(part) <= LONGEST_KEPT}
        return found
