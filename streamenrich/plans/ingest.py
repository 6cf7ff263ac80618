"""Ingest jobs: landed messages in, typed tables and quarantine out.

Each job reads one input with its fixed schema, decodes and validates every
message once, and writes one table partitioned by ``status``: ``valid`` for
typed rows, or the error kind for quarantined rows, which keep their raw
bytes. Downstream jobs read the ``valid`` partition only, so partition
pruning and column pruning keep them from touching the raw bodies, and a
lost executor costs a re-read of this table rather than a re-decode.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.operators import decode, dedup
from streamenrich.sources import landed

VALID = "valid"

UPDATE_COLUMNS = ["kafka_partition", "kafka_offset", "arrived_at", "number", "guid"]
REQUEST_COLUMNS = ["delivery_id", "arrived_at", "num1", "num2", "corr_id", "timestamp"]
SUM_COLUMNS = ["delivery_id", "arrived_at", "num1", "num2", "corr_id"]


def _status(df: DataFrame, raw: str) -> DataFrame:
    df = df.withColumn("status", F.coalesce(F.col("error"), F.lit(VALID)))
    # Raw bytes are kept only where they are needed: in quarantine.
    return df.withColumn(raw, F.when(F.col("error").isNotNull(), F.col(raw)))


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-bound decoding over every core when the input has fewer splits than cores.

    Large inputs arrive in many splits and are left alone; a few large row
    groups are dealt round-robin so that decoding is not bound to a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def dealt(df: DataFrame) -> DataFrame:
    """Deal the rows of one window of arrival to every core before they are decoded.

    Rows land in order of arrival, so a window often lies in one or two of many files.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def decoded_updates(topic: DataFrame) -> DataFrame:
    """Distinct topic records (earliest copy) with typed fields, error and status."""
    return typed_updates(dedup.distinct_records(topic))


def typed_updates(records: DataFrame) -> DataFrame:
    return _status(decode.decode_updates(records), "value")


def decoded_requests(deliveries: DataFrame) -> DataFrame:
    return _status(decode.decode_requests(spread(deliveries)), "body")


def decoded_sum_requests(deliveries: DataFrame) -> DataFrame:
    return _status(decode.decode_sum_requests(spread(deliveries)), "body")


def write_partitioned(df: DataFrame, path: str) -> str:
    df.write.partitionBy("status").parquet(path)
    return path


def valid_rows(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path).where(F.col("status") == VALID)
    return df.select(*columns) if columns else df


def ingest_updates(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Decode, validate and de-duplicate the landed update topic into ``out_dir/updates``."""
    path = os.path.join(out_dir, "updates")
    return write_partitioned(decoded_updates(landed.topic_updates(spark, tables_dir)), path)


def ingest_requests(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Decode and validate the enrich service's deliveries into ``out_dir/requests``."""
    path = os.path.join(out_dir, "requests")
    return write_partitioned(decoded_requests(landed.request_deliveries(spark, tables_dir)), path)


def ingest_sum_requests(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Decode and validate the adding service's deliveries into ``out_dir/sum_requests``."""
    path = os.path.join(out_dir, "sum_requests")
    return write_partitioned(decoded_sum_requests(landed.sum_deliveries(spark, tables_dir)), path)
