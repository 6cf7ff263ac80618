"""Streaming queries that keep result tables up to date per micro-batch.

* :func:`start_upsert_latest` keeps the latest value per key from the update
  topic with a streaming aggregation; each micro-batch appends the keys that it
  changed, and replays of a record change nothing.
* :func:`start_request_counts` counts deliveries and valid requests per
  minute with a streaming aggregation; each micro-batch's updated minutes
  are merged into a versioned result table.
* :func:`start_answer_totals` keeps running totals of replies, hits and
  misses over the enrich job's answers.

Table versions are named by batch id and published once, so a batch that
is retried leaves the version it completed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import decode, key_state
from streamenrich.sources import outputs


def _versioned_merge(spark: SparkSession, root: str, batch_id: int, changed: DataFrame, key: list[str]) -> None:
    """Write version ``batch_id`` of the table: the previous version with ``changed`` rows replacing theirs."""
    previous = outputs.newest(spark, root, before=batch_id)
    changed = changed.persist()
    merged = changed
    if previous is not None:
        merged = spark.read.parquet(previous).join(changed.select(*key), key, "left_anti").unionByName(changed)
    outputs.publish_once(spark, merged.write.parquet, os.path.join(root, f"version={batch_id}"))
    changed.unpersist()


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version of a result table, or an empty table."""
    path = outputs.newest(spark, root)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


def start_upsert_latest(topic: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True):
    """Maintain the latest value of every key of the update topic under ``table_root``; read it with :func:`latest_values`.

    Offsets rise with arrival inside a topic partition, so the last update of a
    key there is the one of the highest offset, at its earliest arrival. Spark's
    state store holds that one row per key and partition; replays don't change it.
    """
    spark = session.prepare(topic.sparkSession)
    updates = decode.decode_updates(topic).where(F.col("error").isNull())
    last = F.max_by(F.struct("guid", "arrived_at", "kafka_offset"), F.struct("kafka_offset", -F.unix_micros("arrived_at")))
    latest = updates.groupBy("number", "kafka_partition").agg(last.alias("last")).select("number", "kafka_partition", "last.*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outputs.publish_once(spark, batch.write.parquet, os.path.join(table_root, f"batch={batch_id}"))

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with session.shuffle_partitions(spark, None):
        return writer.start()


def latest_values(spark: SparkSession, table_root: str) -> DataFrame:
    """``number, guid, updated_at`` of every key, from what :func:`start_upsert_latest` has written."""
    if not outputs.exists(spark, table_root):
        return spark.createDataFrame([], LATEST_DDL).select("number", "guid", F.col("arrived_at").alias("updated_at"))
    rows = spark.read.schema(LATEST_DDL).parquet(table_root)
    newest = F.max_by(F.struct("guid", "arrived_at", "kafka_offset"), "batch")
    rows = rows.groupBy("number", "kafka_partition").agg(newest.alias("last")).select("number", "kafka_partition", "last.*")
    return key_state.latest_per_key(rows).drop("updates")


def start_request_counts(
    deliveries: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True
):
    """Per UTC minute of arrival: deliveries and valid requests, updated per micro-batch.

    Every delivery counts, however late it lands; the state is one row per minute.
    """
    spark = deliveries.sparkSession
    decoded = decode.decode_requests(deliveries).select("arrived_at", "error")
    counts = (
        decoded.groupBy(F.window("arrived_at", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("error").isNull()).alias("valid"))
        .select(F.col("w.start").alias("minute"), "deliveries", "valid")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _versioned_merge(spark, table_root, batch_id, batch, ["minute"])

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with session.shuffle_partitions(spark, None):
        return writer.start()


def start_answer_totals(answers: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True):
    """Running totals over a stream of answered requests (columns ``hit``, ``guid``)."""
    spark = answers.sparkSession
    totals = answers.agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(~F.col("hit")).alias("misses"),
        F.count_if(F.col("hit") & F.col("guid").isNull()).alias("null_hits"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outputs.publish_once(spark, batch.write.parquet, os.path.join(table_root, f"version={batch_id:012d}"))

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with session.shuffle_partitions(spark, None):
        return writer.start()


LATEST_DDL = "number bigint, kafka_partition int, guid string, arrived_at timestamp, kafka_offset bigint, batch bigint"
COUNTS_DDL = "minute timestamp, deliveries bigint, valid bigint"
TOTALS_DDL = "replies bigint, hits bigint, misses bigint, null_hits bigint"

