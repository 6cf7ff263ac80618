"""The corpus pipeline: raw documents to packed training sequences.

Each stage gets the documents that the one before kept. All but the last
return documents; the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm import exact_dedup, language, personal_data, queries, simhash
from streamenrich.llm.tables import kept_once, read, stored, text_key, whole_text, without


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    found = language.identified(language.of_documents(docs))
    return without(docs, stored(found.filter("not kept").select("doc_id", "text_key"), "unknown-languages"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    found = exact_dedup.duplicates(docs, F.expr(queries.NEW_BATCH))
    return kept_once(docs, found, F.col("kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep the one with the smallest id."""
    found = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return kept_once(docs, found, F.col("doc_id").eqNullSafe(F.col("component_id")), "near-copies")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.find(docs).filter(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    found = stored(found.dropDuplicates(["_id", "_key"]), "personal-data").hint("merge")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (text_key(docs["text"]) == found["_key"])
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(personal_data.masked(whole_text("text"), F.col("_spans")))
    masked = docs.join(found, same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return queries.packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
