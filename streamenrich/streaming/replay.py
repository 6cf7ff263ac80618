"""Replaying landed tables through the streaming jobs, to rebuild their outputs or try a new version.

The rows of each table are dealt to windows of arrival in one parallel write.
Windows then move into the landing folders that the jobs read, oldest first
and at the same instants on all inputs, and a run on the same checkpoint takes
each as one micro-batch of many files. So a replay of any length needs no
sort of a whole window and may be stopped between windows.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.plans import enrich as enrich_batch, failfast
from streamenrich.plans.ingest import spread
from streamenrich.sources import landed, outputs
from streamenrich.streaming import enrich, sum as sum_stream, tables

BY_DAY = "date_format(arrived_at, 'yyyy-MM-dd')"
# A single stop at this instant, with all that arrived before it in the first window.
STOP = "arrived_at < timestamp'2026-03-05 00:00:00'"
ONE_STOP = f"if({STOP}, 'before', 'from')"

EMPTY = {
    "replies": "delivery_id bigint, value string",
    "audit": "kind string, arrived_at timestamp, delivery_id bigint, kafka_partition int, kafka_offset bigint, number bigint, corr_id string, guid string",
    "delays": "batch_day date, replies bigint, first_arrived_at timestamp, last_arrived_at timestamp, written_at timestamp, min_delay_us bigint, p50_delay_us bigint, max_delay_us bigint",
    "metrics": "batch_day date, rows bigint, replies bigint, duration_ms bigint",
}


def windows(spark: SparkSession, folder: str, names: list[str], work: str, window: str = BY_DAY, only: str | None = None) -> Iterator[str]:
    """Land one window of every table under ``work`` at each step, in order of the windows' names; with ``only``, just that one."""
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    for name in names:
        rows = spread(landed.read_table(spark, folder, name)).withColumn("window", F.expr(window))
        rows.write.partitionBy("window").parquet(os.path.join(staged, name))
    for one in sorted({one for name in names for one in outputs.folders(spark, os.path.join(staged, name))}):
        if only not in (None, one.removeprefix("window=")):
            continue
        for name in names:
            outputs.move(spark, os.path.join(staged, name, one), os.path.join(landing, name, one.removeprefix("window=")))
        yield one


def stream(spark: SparkSession, work: str, name: str) -> DataFrame:
    """The landed windows of a table as a stream."""
    return landed.stream_table(spark, os.path.join(work, "landing", name, "*"), name, files_per_batch=None)


def batches(spark: SparkSession, work: str, kind: str) -> DataFrame:
    """What the jobs wrote, on any file system: nothing if no window was landed, else it must be there."""
    if not outputs.exists(spark, os.path.join(work, "landing")):
        return spark.createDataFrame([], EMPTY[kind])
    return spark.read.parquet(os.path.join(work, "out", kind, "batch=*"))


def replay_enrich(spark: SparkSession, folder: str, window: str = BY_DAY, after: Callable[[str], None] | None = None, only: str | None = None, **options) -> str:
    """Run the enrich job over the windows, calling ``after`` with the work folder at the end of each; return that folder.

    ``options`` are those of :func:`streamenrich.streaming.enrich.start`.
    """
    session.prepare(spark)
    work = session.work_dir(spark, "enrich-replay")
    for _ in windows(spark, folder, ["topic_updates", "request_deliveries"], work, window, only):
        topic, deliveries = stream(spark, work, "topic_updates"), stream(spark, work, "request_deliveries")
        enrich.run_until_done(spark, topic, deliveries, os.path.join(work, "out"), os.path.join(work, "checkpoint"), **options)
        if after:
            after(work)
    return work


def replay_sum(spark: SparkSession, folder: str, window: str = BY_DAY) -> str:
    """Run the adding job over all windows and return the work folder."""
    session.prepare(spark)
    work = session.work_dir(spark, "sum-replay")
    for _ in windows(spark, folder, ["sum_deliveries"], work, window):
        sum_stream.run_until_done(
            spark, stream(spark, work, "sum_deliveries"), os.path.join(work, "out"), os.path.join(work, "checkpoint")
        )
    return work


def replay_table(spark: SparkSession, folder: str, name: str, start: Callable) -> str:
    """Run a job that keeps a result table over all windows of one input; return the table's folder."""
    session.prepare(spark)
    work = session.work_dir(spark, f"{name}-replay")
    table = os.path.join(work, "table")
    for _ in windows(spark, folder, [name], work):
        start(stream(spark, work, name), table, os.path.join(work, "checkpoint")).awaitTermination()
    return table


def enrich_job_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of the streaming enrich job, one micro-batch per day of arrival."""
    return batches(spark, replay_enrich(spark, folder), "replies")


def resume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of the streaming enrich job stopped once and restarted on its checkpoint."""
    return batches(spark, replay_enrich(spark, folder, ONE_STOP), "replies")


def reply_latency_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Time from a request's arrival to the writing of its reply, per micro-batch of the streaming enrich job."""
    return batches(spark, replay_enrich(spark, folder, delays=True), "delays")


def stream_state_export(spark: SparkSession, folder: str) -> DataFrame:
    """The key state of the streaming enrich job, stopped midway, as a snapshot for a job without its checkpoint."""
    work = replay_enrich(spark, folder, ONE_STOP, only="before")
    held, _ = enrich.saved_state(spark, os.path.join(work, "checkpoint"))
    return session.written(held.withColumnRenamed("updated_at", "saved_at"), "exported-state")


def enrich_stream_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of a batch run over the retained history and of the streaming job that takes over from its key state."""
    session.prepare(spark)
    history = session.work_dir(spark, "enrich-history")
    topic, deliveries = (landed.read_table(spark, folder, name).where(STOP) for name in ("topic_updates", "request_deliveries"))
    snapshot = landed.state_snapshot(spark, folder).withColumnRenamed("saved_at", "updated_at")
    enrich_batch.run_part(spark, topic, deliveries, history, initial=snapshot)
    state, offsets, replies = (spark.read.parquet(os.path.join(history, name)) for name in ("state", "offsets", "replies"))
    work = replay_enrich(spark, folder, ONE_STOP, only="from", initial=state, seen=offsets)
    return replies.unionByName(batches(spark, work, "replies"))


def audit_trail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Updates, searches and responses as the streaming enrich job logs them."""
    return batches(spark, replay_enrich(spark, folder), "audit")


def hit_miss_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of replies, hits and misses, brought up to date after every micro-batch of the enrich job."""

    def count(work: str) -> None:
        answers = os.path.join(work, "out", "answers", "batch=*")
        rows = spark.readStream.schema(spark.read.parquet(answers).schema).parquet(answers)
        tables.start_answer_totals(rows, os.path.join(work, "totals"), os.path.join(work, "checkpoint-totals")).awaitTermination()

    work = replay_enrich(spark, folder, after=count)
    totals = tables.read_latest(spark, os.path.join(work, "totals"), tables.TOTALS_DDL)
    # There is one row of totals also before the first micro-batch.
    return totals.agg(*(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in totals.columns))


def replies_until_stopped(spark: SparkSession, folder: str, names: list[str], run: Callable) -> DataFrame:
    """Run a strict job over all windows until an invalid message stops it; return the replies it wrote."""
    work = session.work_dir(spark, "strict-replay")
    for _ in windows(spark, folder, names, work):
        inputs = [stream(spark, work, name) for name in names]
        try:
            run(spark, *inputs, os.path.join(work, "out"), os.path.join(work, "checkpoint"), fail_fast=True)
        except StreamingQueryException as error:
            if failfast.JobStopped.__name__ not in str(error):
                raise
            logging.getLogger(__name__).warning("%s", error)
            break
    return batches(spark, work, "replies")


def stream_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """What both streaming jobs answer before each stops at its first invalid message."""
    session.prepare(spark)
    enriched = replies_until_stopped(spark, folder, ["topic_updates", "request_deliveries"], enrich.run_until_done)
    added = replies_until_stopped(spark, folder, ["sum_deliveries"], sum_stream.run_until_done)
    named = [rows.select(F.lit(name).alias("service"), "delivery_id", "value") for name, rows in (("enrich", enriched), ("sum", added))]
    return named[0].unionByName(named[1])


def sum_job_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of the streaming adding job, one micro-batch per day of arrival."""
    return batches(spark, replay_sum(spark, folder), "replies")


def sum_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of the streaming adding job stopped once and restarted on its checkpoint."""
    return batches(spark, replay_sum(spark, folder, ONE_STOP), "replies")


def processing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, replies and wall-clock time of every micro-batch of the adding job."""
    return batches(spark, replay_sum(spark, folder), "metrics").select("batch_day", "rows", "replies", "duration_ms")


def upsert_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value per key, kept by a streaming job over the update topic."""
    return tables.latest_values(spark, replay_table(spark, folder, "topic_updates", tables.start_upsert_latest))


def requests_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and valid requests per minute, kept by a streaming job over the request queue."""
    table = replay_table(spark, folder, "request_deliveries", tables.start_request_counts)
    return tables.read_latest(spark, table, tables.COUNTS_DDL)
