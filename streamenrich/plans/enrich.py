"""The enrich service as batch jobs.

For every valid request delivery the service replies with the wrapped
64-bit sum ``num1 + num2`` and the guid that key ``num1`` held when the
request arrived: the last valid update of that number before it, a null
guid included, or ``""`` when there was none. Events of a key apply in
sequence: by arrival time; at equal times updates precede requests and
updates order by topic partition, then offset. Later updates never revise
a reply; redeliveries and repeated correlation ids are answered again.

The jobs here ingest both inputs (typed tables plus quarantine), run the
keyed as-of lookup of :mod:`streamenrich.operators.asof`, and write reply
texts to a reply folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import schemas, session
from streamenrich.functions import arithmetic, replies
from streamenrich.operators import asof, dedup, key_state
from streamenrich.plans import failfast, ingest
from streamenrich.sources import landed

UPDATE_COLUMNS = ["kafka_partition", "kafka_offset", "arrived_at", "produced_at", "number", "guid"]
REQUEST_COLUMNS = ["delivery_id", "arrived_at", "redelivered", "num1", "num2", "corr_id"]


@dataclass
class Inputs:
    """Valid typed inputs of one run and where their ingest tables live."""

    updates: DataFrame
    requests: DataFrame
    updates_path: str
    requests_path: str


def load_inputs(spark: SparkSession, tables_dir: str, work: str) -> Inputs:
    """Ingest both inputs into ``work`` and return their valid rows."""
    session.prepare(spark)
    up = ingest.ingest_updates(spark, tables_dir, work)
    rq = ingest.ingest_requests(spark, tables_dir, work)
    return Inputs(
        ingest.valid_rows(spark, up, UPDATE_COLUMNS),
        ingest.valid_rows(spark, rq, REQUEST_COLUMNS),
        up,
        rq,
    )


def answer(
    updates: DataFrame,
    requests: DataFrame,
    initial: DataFrame | None = None,
    by_produced: bool = False,
    split_rows: int = asof.DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Look up every request and build its reply.

    Returns one row per request: ``delivery_id, arrived_at, redelivered,
    number, num2, corr_id, hit, guid, update_arrived_at, value`` and, with
    ``by_produced``, ``produced_guid``/``produced_hit``: the answer if updates
    were ranked by producer time instead of arrival. ``initial`` holds
    ``number, guid, arrived_at`` values in place before every update.
    """
    timeline = asof.Timeline(
        payload=["guid", "arrived_at"],
        by=["produced_at", "kafka_partition", "kafka_offset"] if by_produced else None,
    )
    looked = asof.lookup_latest(requests, updates, timeline, initial=initial, split_rows=split_rows)
    hit = F.col("match").isNotNull()
    guid = replies.served_guid(hit, F.col("match.guid"))
    cols = [
        "delivery_id",
        "arrived_at",
        "redelivered",
        F.col("num1").alias("number"),
        "num2",
        "corr_id",
        hit.alias("hit"),
        guid.alias("guid"),
        F.col("match.arrived_at").alias("update_arrived_at"),
        replies.enriched_reply(arithmetic.sum_int64(F.col("num1"), F.col("num2")), F.col("num1"), F.col("corr_id"), guid).alias(
            "value"
        ),
    ]
    if by_produced:
        cols.append(F.col("match_by").isNotNull().alias("produced_hit"))
        cols.append(replies.served_guid(F.col("match_by").isNotNull(), F.col("match_by.guid")).alias("produced_guid"))
    return looked.select(*cols)


def snapshot_as_initial(snapshot: DataFrame) -> DataFrame:
    """A saved key-state snapshot as initial values: a null guid stays a stored null."""
    return snapshot.select("number", "guid", F.col("saved_at").alias("arrived_at"))


def write_replies(answers: DataFrame, out_dir: str) -> str:
    """Write reply texts, one row per answered delivery, to ``out_dir/replies``."""
    path = os.path.join(out_dir, "replies")
    answers.select("delivery_id", "value").write.parquet(path)
    return path


def run_batch(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    warm_start: bool = False,
    split_rows: int = asof.DEFAULT_SPLIT_ROWS,
) -> str:
    """The whole batch job: ingest, quarantine, look up, reply. Returns the reply folder."""
    inputs = load_inputs(spark, tables_dir, work)
    initial = snapshot_as_initial(landed.state_snapshot(spark, tables_dir)) if warm_start else None
    answers = answer(inputs.updates, inputs.requests, initial=initial, split_rows=split_rows)
    return write_replies(answers, work)


def enrich_job_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text for every valid request delivery, from an empty initial state."""
    work = session.work_dir(spark, "enrich_job_batch")
    return spark.read.parquet(run_batch(spark, tables_dir, work))


def enrich_warm_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text for every valid request delivery, starting from the saved snapshot."""
    work = session.work_dir(spark, "enrich_warm_start")
    return spark.read.parquet(run_batch(spark, tables_dir, work, warm_start=True))


# Fail-fast mode -------------------------------------------------------------

MESSAGE_ORDER = ["arrived_at", "side", "kafka_partition", "kafka_offset", "delivery_id"]


def _all_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Every distinct topic record and every request delivery, with its error, in one ordering."""

    def null(t):
        return F.lit(None).cast(t)

    updates = spark.read.parquet(inputs.updates_path).select(
        "arrived_at", F.lit(0).alias("side"), "kafka_partition", "kafka_offset", null("bigint").alias("delivery_id"), "error"
    )
    requests = spark.read.parquet(inputs.requests_path).select(
        "arrived_at", F.lit(1).alias("side"), null("int").alias("kafka_partition"), null("bigint").alias("kafka_offset"),
        "delivery_id", "error",
    )
    return updates.unionByName(requests)


def run_fail_fast(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Answer requests until the first invalid update or request, then stop.

    Requests before the failing message are answered with the state built
    from the valid updates before it. Raises
    :class:`~streamenrich.plans.failfast.JobStopped` naming the message after
    writing those replies; returns the reply folder when nothing is invalid.
    """
    inputs = load_inputs(spark, tables_dir, work)
    stop = failfast.first_invalid(_all_messages(spark, inputs), MESSAGE_ORDER, [])
    if stop is None:
        return write_replies(answer(inputs.updates, inputs.requests), work)
    updates = inputs.updates.withColumn("side", F.lit(0)).withColumn("delivery_id", F.lit(None).cast("bigint"))
    requests = inputs.requests.withColumn("side", F.lit(1))
    requests = requests.withColumn("kafka_partition", F.lit(None).cast("int")).withColumn(
        "kafka_offset", F.lit(None).cast("bigint")
    )
    updates = updates.where(failfast.before(MESSAGE_ORDER, stop)).select(*UPDATE_COLUMNS)
    requests = requests.where(failfast.before(MESSAGE_ORDER, stop)).select(*REQUEST_COLUMNS)
    out = write_replies(answer(updates, requests), work)
    kind = "update" if stop["side"] == 0 else "request"
    raise failfast.JobStopped(kind, stop, out)


def enrich_job_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replies the enrich service publishes before it stops at the first invalid message."""
    try:
        out = run_fail_fast(spark, tables_dir, session.work_dir(spark, "enrich_job_fail_fast"))
    except failfast.JobStopped as stopped:
        out = stopped.replies_path
    return spark.read.parquet(out)


# Daily incremental runs -----------------------------------------------------


def _day_bounds(day):
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def run_part(
    spark: SparkSession,
    topic: DataFrame,
    deliveries: DataFrame,
    out_dir: str,
    previous: str | None = None,
    initial: DataFrame | None = None,
) -> str:
    """Answer one part of the messages in arrival order, continuing the run in the folder ``previous``.

    The first part starts from the key state ``initial`` (``number, guid,
    updated_at``), by default from none. Topic records whose offset is not above
    the highest offset already seen in their partition are copies of records
    counted before (offsets rise with arrival inside a partition), so a run
    hands on its key state and one high-water mark per partition. Writes typed
    messages with their quarantine, ``replies``, ``state`` and ``offsets`` into
    ``out_dir`` and returns it.
    """
    seen = spark.read.parquet(os.path.join(previous, "offsets")) if previous else None
    if previous:
        initial = spark.read.parquet(os.path.join(previous, "state"))
    elif initial is None:
        initial = spark.createDataFrame([], schemas.STATE)
    up = ingest.write_partitioned(ingest.typed_updates(ingest.dealt(dedup.unseen(topic, seen))), os.path.join(out_dir, "updates"))
    rq = ingest.write_partitioned(ingest.decoded_requests(ingest.dealt(deliveries)), os.path.join(out_dir, "requests"))
    updates = ingest.valid_rows(spark, up, UPDATE_COLUMNS)
    requests = ingest.valid_rows(spark, rq, REQUEST_COLUMNS)

    keys = requests.select(F.col("num1").alias("number")).distinct()
    held = initial.join(keys, "number", "left_semi").select("number", "guid", F.col("updated_at").alias("arrived_at"))
    write_replies(answer(updates, requests, initial=held), out_dir)
    key_state.merge(initial, key_state.latest_per_key(updates)).write.parquet(os.path.join(out_dir, "state"))
    dedup.highest_offsets(spark.read.parquet(up), seen).write.parquet(os.path.join(out_dir, "offsets"))
    return out_dir


def run_daily(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Run the enrich job once per UTC day of arrival, in day order, carrying the key state."""
    session.prepare(spark)
    topic = landed.topic_updates(spark, tables_dir)
    deliveries = landed.request_deliveries(spark, tables_dir)
    day_col = F.to_date("arrived_at").alias("day")
    days = sorted(
        r["day"] for r in topic.select(day_col).unionByName(deliveries.select(day_col)).distinct().collect()
    )
    previous = None
    for day in days:
        start, end = _day_bounds(day)
        in_day = (F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end))
        out_dir = os.path.join(work, f"day={day.isoformat()}")
        previous = run_part(spark, topic.where(in_day), deliveries.where(in_day), out_dir, previous)
    return work


def enrich_daily_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The union of the replies of all daily runs."""
    work = run_daily(spark, tables_dir, session.work_dir(spark, "enrich_daily_incremental"))
    return spark.read.parquet(os.path.join(work, "day=*", "replies")).select("delivery_id", "value")
