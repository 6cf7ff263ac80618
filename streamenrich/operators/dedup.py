"""De-duplication of landed topic records.

A topic record is identified by ``(kafka_partition, kafka_offset)``. It can
land more than once: as an exact copy, or replayed later with a later
arrival time. Each record counts once, at its earliest arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.sources import outputs

RECORD_ID = ["kafka_partition", "kafka_offset"]


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per record, with the content of its earliest copy.

    The aggregation is partial on the map side, so exact copies inside one
    input split collapse before the shuffle; the shuffle key is the record
    id, which no hot message key can skew.
    """
    payload_cols = [c for c in topic.columns if c not in RECORD_ID and c != "arrived_at"]
    earliest = F.min_by(F.struct(*payload_cols), F.col("arrived_at"))
    return (
        topic.groupBy(*RECORD_ID)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            earliest.alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(*RECORD_ID, "arrived_at", "_first.*", "copies", "last_arrived_at")
    )


def unseen(topic: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Distinct records that no earlier run counted; ``seen`` holds the highest offset per partition.

    Offsets rise with arrival inside a partition, so a record at or below its
    partition's mark is a copy of one already counted.
    """
    records = distinct_records(topic)
    if seen is None:
        return records
    # One row per topic partition.
    marked = records.join(F.broadcast(seen), "kafka_partition", "left")
    return marked.where(F.col("max_offset").isNull() | (F.col("kafka_offset") > F.col("max_offset"))).drop("max_offset")


def highest_offsets(topic: DataFrame, seen: DataFrame | None) -> DataFrame:
    """``seen`` brought up to date with the records of ``topic``, valid or not."""
    marks = topic.select("kafka_partition", F.col("kafka_offset").alias("max_offset"))
    marks = marks if seen is None else marks.unionByName(seen)
    return marks.groupBy("kafka_partition").agg(F.max("max_offset").alias("max_offset"))


class SeenOffsets:
    """Highest offset per topic partition after each micro-batch, as numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def before(self, version: int | None) -> DataFrame | None:
        """The marks as they were before ``version``; with None, the newest."""
        path = outputs.newest(self.spark, self.root, version)
        return self.spark.read.parquet(path) if path else None

    def write(self, marks: DataFrame, version: int) -> None:
        outputs.publish_once(self.spark, marks.write.parquet, os.path.join(self.root, f"version={version}"))
