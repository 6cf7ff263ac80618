"""Token-id files: documents in ascending id order, ids packed with Simple-8b.

A folder holds one file per range of document ids. A file is a run of frames,
each followed by the eight bytes of ``FRAME_END``, so all numbers stay aligned:

    uint64 x 3   documents, ids, words
    int64        document ids
    uint64       ids per document; the top bit marks a null document id
    uint64       first word of each block of ids
    uint64       the packed ids of all documents of the frame, one after another

Files are written and committed by Spark itself, into any file system that it
reaches; a task that is retried on another executor leaves no second copy.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.llm import simple8b
from streamenrich.llm.bpe import byte_letters
from streamenrich.llm.tables import stored, whole_text
from streamenrich.llm.word_cache import WordCache, offsets

FRAME_END = "\nframe.\n"
FRAME_IDS = 1 << 19
FILE_TEXT_BYTES = 32 << 20
NULL_ID = np.uint64(1 << 63)


@functools.lru_cache(1)
def library_encoder(definition: str) -> WordCache:
    """Encoding with the tokenizers library, without special tokens around the text.

    A Python worker keeps its encoder, with the words it has learnt, from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    by_word = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    added = tuple(token["content"] for token in parts["added_tokens"])

    def encode_all(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in found]

    if not by_word or parts["normalizer"]:
        return WordCache(encode_all, ("",))  # an empty mark is found in every text, which is then encoded whole
    letters, vocabulary = byte_letters(), parts["model"]["vocab"]
    begins = np.zeros(1 + max(vocabulary.values()), bool)
    begins[[number for token, number in vocabulary.items() if token[0] in (letters[ord(" ")], letters[ord("\n")])]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """One text for all words; each begins at the token that holds its space or line break."""
        ids = encode_all(["".join(words)])[0]
        starts = (4 * np.flatnonzero(begins[np.frombuffer(ids, "<u4")])).tolist()
        return [ids[start:end] for start, end in zip(starts, [*starts[1:], len(ids)])]

    return WordCache(encode_all, added, encode_words)


def frame(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    words, offsets = simple8b.pack(ids)
    head = np.array([len(lengths), len(ids), len(words)], "<u8")
    numbers = doc_ids.fill_null(0).to_numpy().astype("<i8")
    return b"".join(part.tobytes() for part in (head, numbers, lengths.astype("<u8") | null * NULL_ID, offsets.astype("<u8"), words.astype("<u8")))


def frames(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, ids per document and all ids, frame by frame."""
    at = 0

    def take(count: int, kind: str = "<u8") -> np.ndarray:
        nonlocal at
        at += 8 * count
        return np.frombuffer(content, kind, count, at - 8 * count)

    while at < len(content):
        documents, total, words = map(int, take(3))
        numbers, lengths = take(documents, "<i8"), take(documents)
        offsets = take(-(-total // simple8b.BLOCK))
        ids = simple8b.unpack(take(words), offsets.astype(np.int64), total)
        at += len(FRAME_END)
        null = lengths >= NULL_ID
        yield [None if n else int(i) for i, n in zip(numbers, null)], (lengths & ~NULL_ID).astype(np.int64), ids.astype("<u4")


def write(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, each document closed by ``end_id``.

    Null texts count as empty. Documents of equal id stand together, ordered by
    text; those without an id come first. An empty table gives no frames.
    """
    rows = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for found in encoder.encoded(batch.column("text")):
                ends = offsets(found) // 4
                ids = np.insert(np.frombuffer(found.buffers()[2] or b"", "<u4"), ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                start = 0
                while start < len(found):
                    # Each frame closes with the document that fills it.
                    end = min(len(found), int(np.searchsorted(ends, ends[start] + FRAME_IDS)))
                    content = frame(doc_ids[start:end], np.diff(ends[start : end + 1]), ids[ends[start] : ends[end]])
                    yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["frame"])
                    start = end
                doc_ids = doc_ids[len(found) :]

    ordered = rows.repartitionByRange(1 + size // FILE_TEXT_BYTES, "doc_id").sortWithinPartitions("doc_id", "text")
    packed = ordered.mapInArrow(pack, "frame binary")
    packed.select(F.col("frame").cast("string")).write.option("lineSep", FRAME_END).option("compression", "none").text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: file, doc_id, offset (ids before it in its file), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                before = 0
                for doc_ids, lengths, ids in frames(content):
                    ends = np.cumsum(lengths)
                    yield pd.DataFrame({
                        "file": path,
                        "doc_id": pd.array(doc_ids, "Int64"),
                        "offset": before + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [ids[end - length : end].tobytes() for end, length in zip(ends, lengths)],
                    })
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(unpack, "file string, doc_id long, offset long, n_tokens long, ids binary")


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    found = stored(read(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-checksums")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("held"), F.min("doc_id").alias("first"))
    # One row per file: the files follow one another in order of their first document.
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    return found.join(starts, "file").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
