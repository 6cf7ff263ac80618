"""The adding service as batch jobs.

Each valid delivery is answered with ``{"corr_id":C,"result":R}`` where R is
``num1 + num2`` wrapped to signed 32 bits. The job is stateless: every reply
depends on its own delivery only, so the plan has no shuffle at all.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.functions import arithmetic, replies
from streamenrich.operators import decode
from streamenrich.plans import failfast, ingest
from streamenrich.sources import landed

ORDER = ["arrived_at", "delivery_id"]


def answer(valid: DataFrame) -> DataFrame:
    """``delivery_id, value`` for valid typed sum requests."""
    result = arithmetic.sum_int32(F.col("num1"), F.col("num2"))
    return valid.select("delivery_id", replies.sum_reply(F.col("corr_id"), result).alias("value"))


def write_replies(answers: DataFrame, out_dir: str) -> str:
    path = os.path.join(out_dir, "replies")
    answers.write.parquet(path)
    return path


def run_batch(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Ingest with quarantine, answer, and write the reply folder and the run's row counts and processing time."""
    session.prepare(spark)
    started = time.monotonic()
    path = ingest.ingest_sum_requests(spark, tables_dir, work)
    written = write_replies(answer(ingest.valid_rows(spark, path)), work)
    elapsed = int((time.monotonic() - started) * 1000)
    counts = spark.read.parquet(path).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == ingest.VALID).alias("replies")
    )
    counts.withColumn("duration_ms", F.lit(elapsed).cast("bigint")).write.parquet(os.path.join(work, "metrics"))
    return written


def run_fail_fast(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Answer deliveries in arrival order until the first invalid one, then stop.

    Raises :class:`~streamenrich.plans.failfast.JobStopped` after writing the
    replies that precede the failing delivery; returns the reply folder when
    every delivery is valid.
    """
    session.prepare(spark)
    path = ingest.ingest_sum_requests(spark, tables_dir, work)
    decoded = spark.read.parquet(path)
    stop = failfast.first_invalid(decoded, ORDER, [])
    valid = decoded.where(F.col("status") == ingest.VALID).where(failfast.before(ORDER, stop))
    out = write_replies(answer(valid), work)
    if stop is not None:
        raise failfast.JobStopped("sum", stop, out)
    return out


def sum_job_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text for every valid delivery of the adding service."""
    return spark.read.parquet(run_batch(spark, tables_dir, session.work_dir(spark, "sum_job_batch")))


def service_upgrade_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of the adding service whose outcome would change if the enrich service answered them."""
    session.prepare(spark)
    old = decode.decode_sum_requests(ingest.spread(landed.sum_deliveries(spark, tables_dir))).select(
        "delivery_id", "body", F.col("error").alias("old_error"), arithmetic.sum_int32(F.col("num1"), F.col("num2")).alias("old_result")
    )
    both = decode.decode_requests(old).select(
        "delivery_id", "old_error", F.col("error").alias("new_error"), "old_result", arithmetic.sum_int64(F.col("num1"), F.col("num2")).alias("new_result")
    )
    # Written first: a filter on decoded columns would otherwise decode every body again.
    both = session.written(both, "judged-twice")
    one_accepts = F.col("old_error").isNull() != F.col("new_error").isNull()
    return both.where(one_accepts | (F.col("old_result") != F.col("new_result")))


def sum_job_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replies the adding service publishes before it stops at the first invalid delivery."""
    try:
        out = run_fail_fast(spark, tables_dir, session.work_dir(spark, "sum_job_fail_fast"))
    except failfast.JobStopped as stopped:
        out = stopped.replies_path
    return spark.read.parquet(out)


def sum_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid requests of the adding service; invalid ones go to quarantine."""
    session.prepare(spark)
    path = ingest.ingest_sum_requests(spark, tables_dir, session.work_dir(spark, "sum_request_ingest"))
    return ingest.valid_rows(spark, path, ingest.SUM_COLUMNS)


def int32_overflow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adding-service requests whose sum leaves 32 bits and is answered wrapped."""
    session.prepare(spark)
    path = ingest.ingest_sum_requests(spark, tables_dir, session.work_dir(spark, "int32_overflow"))
    valid = ingest.valid_rows(spark, path)
    a, b = F.col("num1"), F.col("num2")
    return valid.where(arithmetic.overflows_int32(a, b)).select(
        "delivery_id",
        "num1",
        "num2",
        arithmetic.exact_sum_int32(a, b).alias("exact_sum"),
        arithmetic.sum_int32(a, b).alias("result"),
    )


def sum_duplicate_corr_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation ids repeated among the adding service's valid deliveries.

    The service answers every delivery, so a client retry or a broker
    redelivery yields several replies with one corr_id; ``results`` tells
    whether those replies even agree.
    """
    session.prepare(spark)
    path = ingest.ingest_sum_requests(spark, tables_dir, session.work_dir(spark, "sum_duplicate_corr_ids"))
    valid = ingest.valid_rows(spark, path).where(F.col("corr_id").isNotNull())
    result = arithmetic.sum_int32(F.col("num1"), F.col("num2"))
    return (
        valid.groupBy("corr_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("redelivered")).alias("redelivered"),
            F.countDistinct(result).alias("results"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
