"""Byte-level BPE encoding and decoding from a tokenizer definition file.

Merges of one piece are taken from a priority queue ordered by rank, then by
position. Symbols form a doubly linked list; a queue entry whose pair no longer
stands at its position is skipped. Encoding a piece of n bytes takes
O(n log n), so a very long run without spaces costs no more per byte.
Decoding concatenates the byte strings of the vocabulary.
"""

from __future__ import annotations

import functools
import heapq
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamenrich.llm.word_cache import MAX_WORDS, WordCache

# How byte-level vocabularies split text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(0x100 + i) for i, byte in enumerate(rest)}


class BytePairCodec:
    """``definition`` is the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, added = parts["model"]["vocab"], parts["added_tokens"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in letters.items()}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *(token["id"] for token in added)]))
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(byte_of[letter] for letter in token if letter in byte_of)
        for token in added:
            self.token_bytes[token["id"]] = token["content"].encode()
        self.byte_ids = [vocabulary[letters[byte]] for byte in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.added = {token["content"]: token["id"] for token in added}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}
        # Merges and pieces take memory too, so fewer words are remembered.
        encode_all = lambda texts: [self._encode_whole(text) for text in texts]
        self.words = WordCache(encode_all, tuple(self.added), self._encode_words, MAX_WORDS // 2)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        return self.words.encode(text)

    def encode_all(self, texts: pd.Series) -> pd.Series:
        found = self.words.encoded(pa.array(texts, pa.large_string()))
        return pd.Series([ids for part in found for ids in part.to_pylist()], texts.index, object)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges to a piece's symbols, lowest rank first, leftmost first among equals."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = self.merges
        queue = [(*merges[pair], left, pair) for left, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, merged, left, pair = heapq.heappop(queue)
            right = after[left]
            if right >= end or (symbols[left], symbols[right]) != pair:
                continue
            symbols[left], symbols[right] = merged, -1
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (pair := (merged, symbols[following])) in merges:
                    heapq.heappush(queue, (*merges[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := (symbols[previous], merged)) in merges:
                heapq.heappush(queue, (*merges[pair], previous, pair))
        return [symbol for symbol in symbols if symbol >= 0]

    def _merged(self, piece: str) -> bytes:
        return array("I", self.merge([self.byte_ids[byte] for byte in piece.encode()])).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [b"".join(map(self._merged, self.pieces.findall(word))) for word in words]

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self._merged(piece)
            if len(piece) < 100:
                if len(self.known) >= MAX_WORDS // 5:
                    self.known.clear()
                self.known[piece] = ids
        return ids

    def _encode_whole(self, text: str) -> bytes:
        parts = self.at_added.split(text) if self.added else [text]
        return b"".join(
            self.added[part].to_bytes(4, "little") if i % 2 else b"".join(map(self._encode_piece, self.pieces.findall(part)))
            for i, part in enumerate(parts)
        )


@functools.lru_cache(1)
def shared_codec(definition: str) -> BytePairCodec:
    """The codec that a Python worker keeps, with the words it has learnt, from task to task."""
    return BytePairCodec(definition)


def encoded(text: Column, definition: str) -> Column:
    """Token ids of a text column, as binary: little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(definition)
        for texts in batches:
            yield codec.encode_all(texts)

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text that a column of token ids stands for; invalid UTF-8 becomes U+FFFD."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(definition)
        for column in batches:
            yield column.map(codec.decode)

    return decode(ids)


def round_trip(text: Column, definition: str) -> Column:
    """Token ids of a text column and the text they stand for (``ids``, ``decoded``), from one pass through Python."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared_codec(definition)
        for texts in batches:
            ids = codec.encode_all(texts)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(codec.decode)})

    return both(text)
