"""Exact duplicates between a stored snapshot and a new batch of documents.

A snapshot never changes, so its text digests are kept in static filters, one
per range of hashes. Digests of a new batch are first grouped among
themselves, then screened by the filters; only those that pass are joined to
the snapshot's digests. Texts that share a digest are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm import fuse_filter
from streamenrich.llm.tables import stored, text_key, whole_text

FILTER_KEYS = 100_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def screened(new: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``new`` (digest) that may occur in ``known`` (digest): all that do and about one in 256 others.

    Both hold distinct digests, which their hashes spread evenly over the filters.
    """
    parts = 1 + max(new.count(), known.count()) // FILTER_KEYS
    key = F.xxhash64("digest")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(group["key"].to_numpy(np.int64)).view(np.uint64)
        return pd.DataFrame({"part": group["part"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    def screen(group: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or group.empty:
            return group.iloc[:0][["digest"]]
        return group.loc[fuse_filter.contains(filters["filter"].iloc[0], group["key"].to_numpy(np.int64).view(np.uint64)), ["digest"]]

    def parted(rows: DataFrame) -> DataFrame:
        return rows.select("digest", key.alias("key"), F.pmod(key, F.lit(parts)).alias("part"))

    filters = parted(known).drop("digest").groupBy("part").applyInPandas(build, "part long, filter binary")
    filters = stored(filters, "snapshot-filters")
    return parted(new).groupBy("part").cogroup(filters.groupBy("part")).applyInPandas(screen, "digest binary")


def duplicates(docs: DataFrame, is_new: Column, digest=sha256) -> DataFrame:
    """Groups of equal texts among ``docs`` (doc_id, text); the largest doc_id of a group stays.

    ``is_new`` tells the new batch from the snapshot. Returns one row per
    document: doc_id, text_key, digest, keep_id, group_size and kept. Null
    texts count as empty. Rows that repeat the id that stays all stay; a group
    of null ids only keeps all its rows.
    """
    text = whole_text("text")
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), digest(text).alias("digest"), is_new.alias("is_new")), "digests")
    groups = stored(rows.groupBy("is_new", "digest").agg(F.count("*").alias("rows")), "digest-groups")
    snapshot, new = groups.filter("not is_new"), groups.filter("is_new")
    positive = screened(new.select("digest"), snapshot.select("digest"))
    in_both = positive.join(snapshot, "digest").select("digest")
    repeated = stored(groups.filter("rows > 1").select("digest").union(in_both).distinct(), "repeated-digests")

    texts = docs.select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text")))
    # A sort-merge join whatever the size: the repeated digests grow with the corpus.
    alike = texts.join(repeated.hint("merge"), "digest", "left_semi").groupBy("digest", "text")
    alike = stored(alike.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal-texts")
    per_digest = alike.groupBy("digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    per_digest = stored(per_digest, "text-groups")
    clashing = per_digest.filter("texts > 1").select("digest")

    found = rows.drop("is_new").join(per_digest, "digest", "left").filter("texts is null or texts = 1")
    found = found.select("doc_id", "text_key", "digest", F.when(F.col("texts").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
    if not clashing.isEmpty():  # different texts of one digest: tell them apart by the texts themselves
        apart = texts.withColumn("text_key", text_key()).join(alike.join(clashing, "digest", "left_semi"), ["digest", "text"])
        found = found.unionByName(apart.select(*found.columns))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
