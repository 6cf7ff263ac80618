"""The key state: what value each key holds and since when. Nothing ever expires or is deleted.

Batch runs keep it as a plain table with one row per key. Streaming runs append
the keys that each micro-batch changed to a table partitioned by ``batch``; a
key's newest row counts, and a repeated micro-batch writes its partition once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.sources import outputs

CHANGES = "number bigint, guid string, updated_at timestamp, batch bigint"
SEQUENCE = ["arrived_at", "kafka_partition", "kafka_offset"]
START = -1  # the batch number of values in place before the first micro-batch


def latest_per_key(updates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Last update per key by ``order``: ``number, guid, updated_at, updates``.

    Partial aggregation runs on the map side, so a hot key costs one row
    per task before the shuffle.
    """
    seq = F.struct(*[F.col(c) for c in (order or SEQUENCE)])
    return (
        updates.groupBy("number")
        .agg(F.max_by(F.struct("guid", "arrived_at"), seq).alias("_last"), F.count(F.lit(1)).alias("updates"))
        .select("number", F.col("_last.guid").alias("guid"), F.col("_last.arrived_at").alias("updated_at"), "updates")
    )


def merge(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Take keys from ``latest`` (null guid included) unless the state holds a later value; keep the others."""
    incoming = latest.select("number", F.lit(True).alias("_new"), F.col("guid").alias("_guid"), F.col("updated_at").alias("_at"))
    joined = state.select("number", "guid", "updated_at").join(incoming, "number", "full")
    newer = F.col("_new") & (F.col("updated_at").isNull() | (F.col("_at") >= F.col("updated_at")))
    return joined.select(
        "number",
        F.when(newer, F.col("_guid")).otherwise(F.col("guid")).alias("guid"),
        F.when(newer, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def write_changes(latest: DataFrame, folder: str, batch: int) -> None:
    """Append what one micro-batch changed: ``number, guid, updated_at``, one row per key."""
    rows = latest.select("number", "guid", "updated_at")
    outputs.publish_once(latest.sparkSession, rows.write.parquet, os.path.join(folder, f"batch={batch}"))


def held(spark: SparkSession, folder: str, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """``number, guid, updated_at`` of every key, or of ``keys`` (number), as they were before micro-batch ``before``."""
    if not outputs.exists(spark, folder):
        return spark.createDataFrame([], CHANGES).drop("batch")
    rows = spark.read.schema(CHANGES).parquet(folder)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    if keys is not None:
        rows = rows.join(keys, "number", "left_semi")
    newest = F.max_by(F.struct("guid", "updated_at"), F.struct("updated_at", "batch"))
    return rows.groupBy("number").agg(newest.alias("_last")).select("number", "_last.guid", "_last.updated_at")
