"""Token ids against the tokenizers library, and exact round trips of the packed form."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamenrich import session
from streamenrich.llm import bpe, queries, simple8b, token_files, word_cache

# Made-up texts with odd white space, scripts, controls and very long runs.
TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a b", "it's we'll they'RE 's", "x\n y", "x \ny", "\t\tone\r\n two ",
    "end<|endoftext|> mark <|endoftext|>", "<|endoftext|>", "né à 漢字 😀😀 ١٢٣ ½", "a b   c", "a  b", "x\x1c y\x1fz \x85 w",
    "é ‍ �", "a" * 20_000, "ab" * 5_000 + " " + "?!" * 3_000, "1234567890" * 500, " " * 5_000 + "x", "word " * 3_000,
]


@pytest.fixture(scope="module")
def definition():
    return queries.tokenizer_definition()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.mark.parametrize("encoder", ["own", "library"])
def test_ids_equal_the_library(definition, library, encoder):
    codec = bpe.BytePairCodec(definition) if encoder == "own" else token_files.library_encoder(definition)
    for text in [*TEXTS, *TEXTS]:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("slice_bytes", [50, 1 << 20])
def test_ids_of_many_texts_equal_the_library(definition, library, monkeypatch, slice_bytes):
    # Made-up texts: parts that could join wrongly, also from one text to the next.
    monkeypatch.setattr(word_cache, "SLICE_BYTES", slice_bytes)
    rng = np.random.default_rng(5)
    parts = [*"abzé1٣ \n\t\r\x1c\x85\xa0\u3000.,!'’«漢あ😀-<", " ", " ", "\n", "'s", " the", " of.", "don't", "\n\n", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts[: len(parts) - i % 2], rng.integers(0, 30))) for i in range(3_000)]
    want = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    for encoder in bpe.BytePairCodec(definition).words, token_files.library_encoder(definition):
        got = [ids for part in encoder.encoded(pa.array(["other", *texts])[1:]) for ids in part.to_pylist()]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want
        assert list(encoder.encoded(pa.array([], pa.string()))) == []


def test_a_repeated_part_is_encoded_once():
    asked = []

    def encode_all(texts):
        asked.extend(texts)
        return [np.arange(len(text), dtype="<u4").tobytes() for text in texts]

    words = word_cache.WordCache(encode_all)
    for _ in range(2):
        assert sum(map(len, words.encoded(pa.array(["one word!! one", "a word?? a\n\nword!! one"])))) == 2
    assert sorted(asked) == sorted([" a\n", "\nword", " one", " word", "!!", "??", "a", "one"])


def test_decoding_equals_the_library(definition, library):
    codec = bpe.BytePairCodec(definition)
    rng = np.random.default_rng(3)
    for ids in [*(rng.integers(0, 50257, 40) for _ in range(50)), np.array([], int), np.array([50256, 0, 50256])]:
        assert codec.decode(ids.astype("<u4").tobytes()) == library.decode(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("size", [0, 1, 59, 60, 255, 256, 257, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 50257, 1 << 32, 1 << 60])
def test_packing_round_trip(size, top):
    rng = np.random.default_rng(size)
    values = (rng.random(size) ** 4 * top).astype(np.uint64)
    words, offsets = simple8b.pack(values)
    assert simple8b.unpack(words, offsets.astype(np.int64), size).tolist() == values.tolist()
    if size == 5000 and top == 1:
        assert len(words) == 19 * 5 + 3  # 19 blocks of 256 zeros and one of 136, up to 60 in a word


def test_files_hold_every_document_in_order(spark, library, definition):
    rows = [(i * 7 % 101, text) for i, text in enumerate(TEXTS)] + [(500, None), (None, "no id"), (1 << 60, "large id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).repartition(5)
    path = session.work_dir(spark, "token-files-test")
    token_files.write(docs, path, definition, 2)
    start = 0
    got = {row.doc_id: row for row in token_files.checksums(spark, path).collect()}
    assert len(got) == len(rows)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, definition):
    path = session.work_dir(spark, "token-files-test")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), path, definition, 2)
    assert token_files.checksums(spark, path).count() == 0


def test_a_worker_keeps_one_codec(spark, definition):
    docs = spark.range(0, 400, 1, 40).select(F.concat(F.lit("word "), F.col("id").cast("string")).alias("text"))
    assert docs.select(F.length(bpe.encoded(F.col("text"), definition)).alias("n")).filter("n > 0").count() == 400

    def codecs(batches):
        import gc

        for _ in batches:
            yield pd.DataFrame({"n": [sum(type(thing).__name__ == "BytePairCodec" for thing in gc.get_objects())]})

    assert max(row.n for row in spark.range(0, 40, 1, 40).mapInPandas(codecs, "n int").collect()) == 1


def test_round_trip_over_a_table(spark, data_root):
    got = queries.bpe_round_trip(spark, os.path.join(data_root, "odd"))
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    text = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))
    assert got.select("doc_id", "decoded_sha256").exceptAll(text).count() == 0
    assert got.count() == docs.count()
