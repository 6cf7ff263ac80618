"""Jobs over whole tables of a folder; each returns one DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.llm import bpe, exact_dedup, infill, language, licenses, packing, personal_data, simhash, token_files, toxicity, url_filter
from streamenrich.llm.tables import read, stored, text_key, whole_text

END_OF_DOCUMENT = 2
SHINGLE_WORDS, MAX_BITS = 3, 2
NEW_BATCH = "pmod(xxhash64(doc_id), 2) = 1"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer."""
    return tokenizer_file("byte_bpe_50k.json", folder)


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, read the files back and sum up each document."""
    path = session.work_dir(spark, "token-files")
    token_files.write(read(spark, folder, "documents"), path, tokenizer_definition(), END_OF_DOCUMENT)
    return token_files.checksums(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    definition = tokenizer_definition()
    docs = read(spark, folder, "documents").select("doc_id", bpe.round_trip(whole_text("text"), definition).alias("both"))
    return docs.select("doc_id", "both.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


# Host and path prefix of every rule; the longest that fits a page decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the site rules."""
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts among all documents, half of them taken as a stored snapshot and half as a new batch."""
    found = exact_dedup.duplicates(read(spark, folder, "documents"), F.expr(NEW_BATCH))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their SimHash fingerprints."""
    return simhash.near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS).drop("text_key")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict forms, and all spans."""
    found = personal_data.find(read(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    base, spans = personal_data.as_text(F.col("base")), personal_data.as_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def license_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it is sure enough to keep."""
    return language.identified(language.of_documents(read(spark, folder, "documents"))).drop("text_key")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, lang attribute, address suffix and host."""
    found = language.identified(language.of_pages(read(spark, folder, "pages"), url_filter.host_of(F.coalesce("url", F.lit("")))))
    return found.withColumnRenamed("doc_id", "page_id").drop("text_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, measured in tokens, into training sequences."""
    return packed_documents(read(spark, folder, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    tokens = packing.token_count(whole_text("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("n_tokens")
    return packing.packed(stored(docs.select("doc_id", text_key().alias("text_key"), tokens), "token-counts"))


HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, true)"


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of four fifths of them."""
    learnt = read(spark, folder, "labels").select("doc_id", "toxic").filter(f"not {HELD_OUT}")
    found = toxicity.scored(read(spark, folder, "documents"), learnt)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


INFILL_SEED, INFILL_PERCENT, SUFFIX_FIRST_PERCENT = 42, 50, 80


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as an infilling example, with digests of the example and of the text restored from it."""
    examples = infill.rearranged(read(spark, folder, "documents"), INFILL_SEED, INFILL_PERCENT, SUFFIX_FIRST_PERCENT)
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
