"""Readers for the landed inputs: the update topic, the two request queues and
the saved key-state snapshot.

Every reader applies the fixed schema from :mod:`streamenrich.schemas`, so a
column that changes type upstream fails the read instead of being coerced.
Tables are Parquet folders or files named ``<table>.parquet`` under one base
folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamenrich import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def topic_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_updates")


def request_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_deliveries")


def sum_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sum_deliveries")


def state_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_snapshot")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Read a landing folder of one input as a stream.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, so a
    folder that receives one file per arrival window is replayed in arrival
    order and every micro-batch stays bounded however large the input grows.
    ``None`` takes all files that have landed in one micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
