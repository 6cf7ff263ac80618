"""Reading inputs and cutting lineage with written work tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared work folder and read it back.

    Later steps then re-read finished rows when an executor is lost, and the
    planner knows the table's size when it chooses joins.
    """
    spark = df.sparkSession
    path = session.work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: Column | str) -> Column:
    """The text as valid UTF-8; null counts as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column) if isinstance(column, str) else column), F.lit(""))


def text_key(column: Column | str = "text") -> Column:
    """A 64-bit hash of a row's text, which with ``doc_id`` tells the rows of a table apart."""
    return F.xxhash64(whole_text(column))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` (doc_id, text_key) names; null ids compare as equal.

    Rows of equal id and text are treated alike. The removed rows grow with the
    corpus, so they are joined by sorting and merging at every size.
    """
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct().hint("merge")
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (text_key(docs["text"]) == gone["_gone_key"])
    return docs.join(gone, same, "left_anti")


def kept_once(docs: DataFrame, found: DataFrame, kept: Column, name: str) -> DataFrame:
    """``docs`` without the rows that ``found`` (doc_id, text_key, one row per document) doesn't keep, and each kept one once.

    Rows that repeat both id and text, such as those of a file delivered twice,
    are one document; which of them stays is open where other columns differ.
    """
    rows = found.groupBy("doc_id", "text_key").agg(F.max(kept).alias("kept"), F.count("*").alias("rows"))
    rows = stored(rows.filter("not kept or rows > 1"), name)
    others, repeated = without(docs, rows), rows.filter("kept")
    if repeated.isEmpty():
        return others
    repeated = repeated.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).hint("merge")
    keyed = docs.withColumn("_text_key", text_key(docs["text"]))
    same = keyed["doc_id"].eqNullSafe(repeated["_id"]) & (keyed["_text_key"] == repeated["_key"])
    once = keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return others.unionByName(once.drop("_text_key"))
