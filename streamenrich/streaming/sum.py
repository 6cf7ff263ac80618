"""The adding service as a stateless streaming query.

Each micro-batch decodes its deliveries, writes the reply texts of the
valid ones and quarantines the rest, all by ``foreachBatch`` into folders
keyed by batch id (each published once, so a retried batch is written once),
and records per-batch metrics: rows read, replies written and the
wall-clock milliseconds spent on the batch. Without state, a restart on the
same checkpoint continues with the next unprocessed input file.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import decode
from streamenrich.plans import failfast, sum as sum_jobs
from streamenrich.sources import outputs


def start(
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    decode_partitions: int | None = None,
    fail_fast: bool = False,
):
    """Start the streaming adding job over a stream of landed deliveries.

    ``decode_partitions`` spreads decoding when micro-batches arrive as few
    large files. With ``fail_fast`` the job answers what came before the first
    invalid delivery and then stops with an error that names it.
    """
    spark = session.prepare(deliveries.sparkSession)
    if decode_partitions:
        deliveries = deliveries.repartition(decode_partitions)
    decoded = decode.decode_sum_requests(deliveries)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        batch = batch.persist()
        name = f"batch={batch_id}"
        stop = failfast.first_invalid(batch, sum_jobs.ORDER, []) if fail_fast else None
        valid = batch.where(F.col("error").isNull() & failfast.before(sum_jobs.ORDER, stop))
        outputs.publish_once(spark, sum_jobs.answer(valid).write.parquet, os.path.join(out_dir, "replies", name))
        quarantine = batch.where(F.col("error").isNotNull()).select("delivery_id", "arrived_at", "error", "body")
        outputs.publish_once(spark, quarantine.write.parquet, os.path.join(out_dir, "quarantine", name))
        if stop is not None:
            batch.unpersist()
            raise failfast.JobStopped("sum", stop, os.path.join(out_dir, "replies"))
        stats = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("error").isNull()).alias("replies"),
            F.to_date(F.min("arrived_at")).alias("batch_day"),
        ).first()
        batch.unpersist()
        elapsed = int((time.monotonic() - started) * 1000)
        metrics = spark.createDataFrame(
            [(batch_id, stats["batch_day"], stats["rows"], stats["replies"], elapsed)],
            "batch_id bigint, batch_day date, rows bigint, replies bigint, duration_ms bigint",
        )
        outputs.publish_once(spark, metrics.write.parquet, os.path.join(out_dir, "metrics", name))

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(
    spark: SparkSession,
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    decode_partitions: int | None = None,
    fail_fast: bool = False,
):
    session.prepare(spark)
    query = start(deliveries, out_dir, checkpoint_dir, decode_partitions=decode_partitions, fail_fast=fail_fast)
    query.awaitTermination()
    return query
