"""Decoding quarantined messages again once the decoders have been mended.

The mended formats give each service the other's tolerance: unknown fields are
ignored, and integers and texts are read leniently by both. What they accept is
answered as if it had been accepted all along, so recovered updates take their
place in the sequence too; what they still reject goes back to quarantine.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import formats
from streamenrich.plans import enrich, ingest, sum as sum_jobs

MENDED_UPDATE = replace(formats.UPDATE, closed=False)
MENDED_REQUEST = replace(formats.REQUEST, closed=False)
MENDED_SUM_REQUEST = replace(formats.SUM_REQUEST, lenient=True)

MESSAGE = [
    ("delivery_id", "bigint"), ("kafka_partition", "int"), ("kafka_offset", "bigint"), ("arrived_at", "timestamp"),
    ("error", "string"), ("new_error", "string"), ("value", "string"), ("payload", "binary"),
]


def decoded_again(ingested: DataFrame, payload: str, form: formats.Format) -> DataFrame:
    """The quarantined rows of an ingest table with the fields and ``new_error`` that ``form`` gives them."""
    quarantined = ingested.where(F.col("status") != ingest.VALID).withColumnRenamed("error", "old_error")
    replaced = [c for name in form.fields for c in (name, f"{name}_form") if c in quarantined.columns]
    again = formats.decode(quarantined.drop(*replaced), payload, form)
    return again.withColumnRenamed("error", "new_error").withColumnRenamed("old_error", "error")


def run(spark: SparkSession, work: str, updates_path: str, requests_path: str, sums_path: str) -> str:
    """Decode the quarantine of three ingest tables again; return a table of its messages.

    The table is partitioned by ``status``: ``valid`` holds recovered messages
    with their reply (``value``), the other partitions what stays in quarantine.
    """
    tables = {
        "update": (updates_path, "value", MENDED_UPDATE),
        "request": (requests_path, "body", MENDED_REQUEST),
        "sum": (sums_path, "body", MENDED_SUM_REQUEST),
    }
    again = {}
    for source, (path, payload, form) in tables.items():
        decoded = decoded_again(spark.read.parquet(path), payload, form).withColumnRenamed(payload, "payload")
        again[source] = session.written(decoded, f"{source}-decoded-again")

    recovered = {source: rows.where(F.col("new_error").isNull()) for source, rows in again.items()}
    updates = ingest.valid_rows(spark, updates_path, enrich.UPDATE_COLUMNS).unionByName(recovered["update"].select(*enrich.UPDATE_COLUMNS))
    replies = {
        "request": enrich.answer(updates, recovered["request"].select(*enrich.REQUEST_COLUMNS)).select("delivery_id", "value"),
        "sum": sum_jobs.answer(recovered["sum"]),
    }

    found = None
    for source, rows in again.items():
        if source in replies:
            rows = rows.join(replies[source], "delivery_id", "left")
        columns = [F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in MESSAGE]
        rows = rows.select(F.lit(source).alias("source"), *columns)
        found = rows if found is None else found.unionByName(rows)
    path = os.path.join(work, "messages")
    found.withColumn("status", F.coalesce("new_error", F.lit(ingest.VALID))).write.partitionBy("status").parquet(path)
    return path


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined message with its old and new error, and the reply it would get."""
    session.prepare(spark)
    work = session.work_dir(spark, "quarantine_replay")
    ingested = [job(spark, tables_dir, work) for job in (ingest.ingest_updates, ingest.ingest_requests, ingest.ingest_sum_requests)]
    return spark.read.parquet(run(spark, work, *ingested)).select(
        "source", "delivery_id", "kafka_partition", "kafka_offset", "error", "new_error", "value"
    )
