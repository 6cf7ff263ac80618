"""The update topic as a stream of landed records, and landing it to files.

Records are read from the earliest offset under a fixed consumer group and
keep their partition, offset, key, value and producer time; ``arrived_at``
is the time the micro-batch read them, the arrival order the enrich job
applies (ties broken by partition, then offset). :func:`land` writes them
with the file sink, whose checkpoint makes the landing exactly once, into a
folder that :func:`streamenrich.sources.landed.stream_table` reads back.
Spark's Kafka connector must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str, max_offsets_per_trigger: int = 1_000_000) -> DataFrame:
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("kafka.group.id", group_id)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").alias("record_key"),
        F.col("value"),
        F.col("timestamp").alias("produced_at"),
        F.current_timestamp().alias("arrived_at"),
    )


def land(records: DataFrame, landing_dir: str, checkpoint_dir: str):
    """Append landed records to ``landing_dir`` as Parquet files, exactly once."""
    return (
        records.writeStream.format("parquet")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
