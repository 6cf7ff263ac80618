"""The enrich service as a checkpointed Structured Streaming query.

Both inputs arrive as streams of landed rows (the update topic and the request
queue). The query decodes and validates them once; every micro-batch then runs
the batch job's own lookup on what has arrived, with the key state that earlier
micro-batches left as its starting point. The state is a table of changed keys
beside the query's checkpoint (:mod:`streamenrich.operators.key_state`) and the
highest offset seen per topic partition, so replays of a record change nothing.
Keys that only miss keep no state. Lookups read the changes of all micro-batches
since the job's first start; :func:`saved_state` reduces them to one row per key,
from which a new job can start.

Every output is a folder per micro-batch and is written once, also when a
micro-batch is repeated after a failure: ``messages`` (typed, by input and
validity), ``quarantine`` (invalid messages with their error kind), ``answers``
(per-request outcome, for monitoring queries that follow the job), ``replies``
(delivery id and reply text) and ``audit`` (update, search and response rows).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import decode, dedup, key_state, ranks
from streamenrich.plans import enrich, failfast, ingest, reports
from streamenrich.sources import outputs, queue

UPDATE_SIDE, REQUEST_SIDE = 0, 1
KEYS, OFFSETS = "keys", "offsets-seen"
MESSAGE_ID = ["delivery_id", "kafka_partition", "kafka_offset", "arrived_at", "error"]


def messages(topic: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Decode both inputs into common columns; ``payload`` keeps the bytes of invalid messages only."""

    def typed(rows: DataFrame, side: int, raw: str, *columns: str) -> DataFrame:
        invalid = F.col("error").isNotNull()
        payload = F.when(invalid, F.col(raw)).alias("payload")
        return rows.select(F.lit(side).alias("side"), (~invalid).alias("valid"), "error", payload, "arrived_at", *columns)

    updates = typed(decode.decode_updates(ingest.dealt(topic)), UPDATE_SIDE, "value", "kafka_partition", "kafka_offset", "number", "guid")
    requests = typed(decode.decode_requests(ingest.dealt(deliveries)), REQUEST_SIDE, "body", "delivery_id", "redelivered", "num1", "num2", "corr_id")
    return updates.unionByName(requests, allowMissingColumns=True)


def start(
    topic: DataFrame,
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    initial: DataFrame | None = None,
    seen: DataFrame | None = None,
    fail_fast: bool = False,
    reply_queue: dict | None = None,
    delays: bool = False,
):
    """Start the streaming enrich job over streams of landed rows; returns its ``StreamingQuery``.

    A new checkpoint starts from the key state ``initial`` (``number, guid,
    updated_at``) and the topic positions ``seen`` (``kafka_partition,
    max_offset``) of an earlier run, by default from none. With ``fail_fast``
    the job answers what came before the first invalid message and then stops
    with an error that names it. ``reply_queue`` holds connection options of
    :func:`streamenrich.sources.queue.publish`; replies are then also sent there,
    again if the job fails between sending a micro-batch and noting it as sent.
    With ``delays`` the job also records how long each micro-batch's requests
    waited for their replies (:func:`reply_delays`).
    """
    spark = session.prepare(topic.sparkSession)
    keys = os.path.join(checkpoint_dir, KEYS)
    offsets = dedup.SeenOffsets(spark, os.path.join(checkpoint_dir, OFFSETS))
    # Version 1 of the offsets is the starting point; micro-batch n writes version n + 2.
    if initial is not None:
        key_state.write_changes(initial, keys, key_state.START)
    if seen is not None:
        offsets.write(seen, 1)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2

        def write(rows: DataFrame, kind: str, by: tuple[str, ...] = ()) -> DataFrame:
            path = os.path.join(out_dir, kind, f"batch={batch_id}")
            outputs.publish_once(spark, rows.write.partitionBy(*by).parquet, path)
            return spark.read.schema(rows.schema).parquet(path)

        rows = write(batch, "messages", ("side", "valid"))
        write(rows.where(~F.col("valid")).select(source_name(), *MESSAGE_ID, "payload"), "quarantine")
        known = offsets.before(version)
        topic_rows, requests = rows.where(F.col("side") == UPDATE_SIDE), rows.where(F.col("side") == REQUEST_SIDE)
        records = dedup.unseen(topic_rows, known)
        stop = None
        if fail_fast:
            invalid = records.select(*requests.columns).unionByName(requests).where(~F.col("valid"))
            stop = failfast.first_invalid(invalid, enrich.MESSAGE_ORDER, [])
        in_time = F.col("valid") & failfast.before(enrich.MESSAGE_ORDER, stop)
        updates, requests = records.where(in_time), requests.where(in_time)

        asked = requests.select(F.col("num1").alias("number")).distinct()
        held = key_state.held(spark, keys, batch_id, asked).withColumnRenamed("updated_at", "arrived_at")
        answers = write(enrich.answer(updates, requests, initial=held), "answers")
        replies = write(answers.select("delivery_id", "value"), "replies")
        if delays:
            write(reply_delays(answers, datetime.now(timezone.utc)), "delays")
        write(reports.audit_rows(updates, answers), "audit")
        if reply_queue is not None and not outputs.exists(spark, os.path.join(out_dir, "sent", f"batch={batch_id}")):
            queue.publish(replies, **reply_queue)
            write(replies.agg(F.count("value").alias("replies")), "sent")
        if stop is not None:
            raise failfast.JobStopped("update" if stop["side"] == UPDATE_SIDE else "request", stop, os.path.join(out_dir, "replies"))
        key_state.write_changes(key_state.latest_per_key(updates), keys, batch_id)
        offsets.write(dedup.highest_offsets(topic_rows, known), version)

    decoded = messages(topic, deliveries)
    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def reply_delays(answers: DataFrame, written_at: datetime) -> DataFrame:
    """One row on the time from arrival to ``written_at`` of a micro-batch's answers; none if there are no answers."""
    delay = F.unix_micros(F.lit(written_at)) - F.unix_micros("arrived_at")
    rows = answers.select("arrived_at", delay.alias("delay_us"), F.lit(0).alias("batch"))
    totals = rows.groupBy("batch").agg(
        F.count(F.lit(1)).alias("replies"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min("delay_us").alias("min_delay_us"),
        F.max("delay_us").alias("max_delay_us"),
    )
    # Buckets of a second: a day has few of them, and each few distinct delays.
    both = totals.join(ranks.nearest_ranks(rows, "batch", "delay_us", {"p50_delay_us": 0.5}, bucket=1_000_000), "batch")
    return both.select(
        F.to_date("first_arrived_at").alias("batch_day"), "replies", "first_arrived_at", "last_arrived_at",
        F.lit(written_at).alias("written_at"), "min_delay_us", "p50_delay_us", "max_delay_us",
    )


def saved_state(spark: SparkSession, checkpoint_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """Key state and topic positions of a stopped job, as :func:`start` takes them for ``initial`` and ``seen``."""
    offsets = dedup.SeenOffsets(spark, os.path.join(checkpoint_dir, OFFSETS)).before(None)
    return key_state.held(spark, os.path.join(checkpoint_dir, KEYS)), offsets


def source_name() -> F.Column:
    return F.when(F.col("side") == UPDATE_SIDE, "update").otherwise("request").alias("source")


def run_until_done(spark: SparkSession, topic: DataFrame, deliveries: DataFrame, out_dir: str, checkpoint_dir: str, **options):
    """Process everything available now, then stop (one restartable run); ``options`` as for :func:`start`."""
    query = start(topic, deliveries, out_dir, checkpoint_dir, **options)
    query.awaitTermination()
    return query
