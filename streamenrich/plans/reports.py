"""Reports on the enrich service's answers: hits and misses, staleness,
what other join rules would have answered, and the audit trail.

Every report starts from the looked-up requests of
:func:`streamenrich.plans.enrich.answer` (one row per valid request delivery
with its hit flag, served guid and the arrival of the update that supplied
it) and adds aggregations or joins keyed by number, hour or delivery.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import sequence
from streamenrich.plans import enrich, ingest
from streamenrich.sources import landed


def _answers(spark: SparkSession, tables_dir: str, name: str, **kwargs) -> tuple[enrich.Inputs, DataFrame]:
    inputs = enrich.load_inputs(spark, tables_dir, session.work_dir(spark, name))
    return inputs, enrich.answer(inputs.updates, inputs.requests, **kwargs)


def hit_miss_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested key: requests answered from a stored value and requests that missed."""
    _, answers = _answers(spark, tables_dir, "hit_miss_by_key")
    return answers.groupBy("number").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(~F.col("hit")).alias("misses"),
        F.count_if(F.col("hit") & F.col("guid").isNull()).alias("null_hits"),
    )


def miss_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of valid requests that found no stored value."""
    _, answers = _answers(spark, tables_dir, "miss_rate_by_hour")
    per_hour = answers.groupBy(F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("hit")).alias("misses")
    )
    return per_hour.withColumn("miss_rate", F.col("misses") / F.col("requests"))


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: all deliveries, valid requests and misses."""
    inputs, answers = _answers(spark, tables_dir, "requests_per_minute")
    minute = F.date_trunc("minute", "arrived_at").alias("minute")
    deliveries = landed.request_deliveries(spark, tables_dir).groupBy(minute).agg(F.count(F.lit(1)).alias("deliveries"))
    valid = answers.groupBy(minute).agg(
        F.count(F.lit(1)).alias("valid"), F.count_if(~F.col("hit")).alias("misses")
    )
    return deliveries.join(valid, "minute", "left").select(
        "minute",
        "deliveries",
        F.coalesce("valid", F.lit(0)).alias("valid"),
        F.coalesce("misses", F.lit(0)).alias("misses"),
    )


def lookup_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hit: when the served value was stored and how old it was."""
    _, answers = _answers(spark, tables_dir, "lookup_staleness")
    age = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("update_arrived_at"))
    return answers.where(F.col("hit")).select("delivery_id", "number", "update_arrived_at", age.alias("age_us"))


def _latest_guid(updates: DataFrame) -> DataFrame:
    """Last valid update per key in sequence order: ``number, guid, updated_at, updates``."""
    order = F.struct("arrived_at", "kafka_partition", "kafka_offset")
    return updates.groupBy("number").agg(
        F.max_by(F.struct("guid", "arrived_at"), order).alias("_last"),
        F.count(F.lit(1)).alias("updates"),
    ).select("number", F.col("_last.guid").alias("guid"), F.col("_last.arrived_at").alias("updated_at"), "updates")


def later_update_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose served guid differs from the key's final value.

    The final value per key is one row per key; the join is keyed by number
    and adaptive execution splits the partition of a hot key.
    """
    inputs, answers = _answers(spark, tables_dir, "later_update_disagreement")
    final = _latest_guid(inputs.updates).select("number", F.lit(True).alias("_has"), F.col("guid").alias("_final"))
    joined = answers.join(final, "number", "left")
    final_guid = F.when(F.col("_has"), F.col("_final")).otherwise(F.lit(""))
    return joined.where(~F.col("guid").eqNullSafe(final_guid)).select(
        "delivery_id", "number", F.col("guid").alias("served_guid"), final_guid.alias("final_guid")
    )


def produce_order_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose answer changes when updates are ranked by producer time instead of arrival."""
    _, answers = _answers(spark, tables_dir, "produce_order_disagreement", by_produced=True)
    return answers.where(~F.col("guid").eqNullSafe(F.col("produced_guid"))).select(
        "delivery_id", "number", F.col("guid").alias("arrival_guid"), "produced_guid"
    )


def arrival_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that arrived in the same microsecond as updates of their key."""
    inputs, answers = _answers(spark, tables_dir, "arrival_ties")
    tied = inputs.updates.groupBy("number", "arrived_at").agg(F.count(F.lit(1)).alias("tied_updates"))
    return answers.join(tied, ["number", "arrived_at"], "inner").select(
        "delivery_id", "number", "arrived_at", "tied_updates", F.col("guid").alias("served_guid")
    )


def client_dedup_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply a client keeps per corr_id: that of the earliest delivery."""
    _, answers = _answers(spark, tables_dir, "client_dedup_replies")
    first = F.min_by(F.struct("delivery_id", "value"), F.struct("arrived_at", "delivery_id"))
    return (
        answers.where(F.col("corr_id").isNotNull())
        .groupBy("corr_id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("corr_id", "_first.delivery_id", "_first.value", "copies")
    )


def cold_start_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misses that a warmer state would have avoided.

    A miss has no update of its key before it, so the key's first update
    overall is its first update after the request.
    """
    inputs, answers = _answers(spark, tables_dir, "cold_start_misses")
    first_update = inputs.updates.groupBy("number").agg(F.min("arrived_at").alias("first_update_after"))
    snapshot = landed.state_snapshot(spark, tables_dir).select("number", F.lit(True).alias("in_snapshot"))
    misses = answers.where(~F.col("hit")).select("delivery_id", "number")
    joined = misses.join(first_update, "number", "left").join(snapshot, "number", "left")
    return joined.where(F.col("first_update_after").isNotNull() | F.col("in_snapshot").isNotNull()).select(
        "delivery_id", "number", "first_update_after", F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")
    )


def warm_vs_cold_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose reply changes when the job starts from the saved snapshot.

    Only a cold miss can change: a warm start differs from a cold one only
    by values in place before the first topic record, which a request sees
    exactly when no topic update of its key came before it.
    """
    _, answers = _answers(spark, tables_dir, "warm_vs_cold_diff")
    snapshot = landed.state_snapshot(spark, tables_dir).select("number", F.col("guid").alias("warm_guid"))
    misses = answers.where(~F.col("hit")).select("delivery_id", "number", F.col("guid").alias("cold_guid"))
    joined = misses.join(snapshot, "number", "inner")
    return joined.where(~F.col("cold_guid").eqNullSafe(F.col("warm_guid"))).select(
        "delivery_id", "number", "cold_guid", "warm_guid"
    )


AUDIT_COLUMNS = ["kind", "arrived_at", "delivery_id", "kafka_partition", "kafka_offset", "number", "corr_id", "guid"]


def audit_rows(updates: DataFrame, answers: DataFrame) -> DataFrame:
    """The enrich job's log as rows: every stored update, every search, every response from a stored value."""

    def null(t):
        return F.lit(None).cast(t)

    stored = updates.select(
        F.lit("update").alias("kind"),
        "arrived_at",
        null("bigint").alias("delivery_id"),
        "kafka_partition",
        "kafka_offset",
        "number",
        null("string").alias("corr_id"),
        "guid",
    )
    searches = answers.select(
        F.lit("search").alias("kind"),
        "arrived_at",
        "delivery_id",
        null("int").alias("kafka_partition"),
        null("bigint").alias("kafka_offset"),
        "number",
        "corr_id",
        null("string").alias("guid"),
    )
    responses = answers.where(F.col("hit")).select(
        F.lit("response").alias("kind"),
        "arrived_at",
        "delivery_id",
        null("int").alias("kafka_partition"),
        null("bigint").alias("kafka_offset"),
        null("bigint").alias("number"),
        "corr_id",
        "guid",
    )
    return stored.unionByName(searches).unionByName(responses)


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enrich job's audit rows to a table and return it."""
    work = session.work_dir(spark, "audit_trail")
    inputs = enrich.load_inputs(spark, tables_dir, work)
    answers = enrich.answer(inputs.updates, inputs.requests)
    path = os.path.join(work, "audit")
    audit_rows(inputs.updates, answers).write.partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select(*AUDIT_COLUMNS)


def key_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and requests merged into one ordered timeline per key, with positions."""
    inputs = enrich.load_inputs(spark, tables_dir, session.work_dir(spark, "key_timeline"))

    def null(t):
        return F.lit(None).cast(t)

    updates = inputs.updates.select(
        "number",
        F.lit(0).alias("side"),
        "arrived_at",
        "kafka_partition",
        "kafka_offset",
        null("bigint").alias("delivery_id"),
        "guid",
        null("bigint").alias("num2"),
        null("string").alias("corr_id"),
    )
    requests = ingest.valid_rows(spark, inputs.requests_path).select(
        F.col("num1").alias("number"),
        F.lit(1).alias("side"),
        "arrived_at",
        null("int").alias("kafka_partition"),
        null("bigint").alias("kafka_offset"),
        "delivery_id",
        null("string").alias("guid"),
        "num2",
        "corr_id",
    )
    merged = updates.unionByName(requests)
    order = ["arrived_at", "side", "kafka_partition", "kafka_offset", "delivery_id"]
    return sequence.order_within_key(merged, "number", order, "arrived_at").drop("next_ts")
