"""Jobs and reports on the key state: the latest value per key, its history,
its growth, and how it differs from a saved snapshot.

The key state never expires: every number that ever received a valid
update keeps its last value, a null guid included.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich import schemas, session
from streamenrich.functions import replies
from streamenrich.operators import key_state, sequence
from streamenrich.plans import ingest
from streamenrich.sources import landed

AS_OF = datetime(2026, 3, 5, 12, 0, 0, tzinfo=timezone.utc)


def _updates(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    session.prepare(spark)
    work = session.work_dir(spark, name)
    path = ingest.ingest_updates(spark, tables_dir, work)
    return work, ingest.valid_rows(spark, path, ["kafka_partition", "kafka_offset", "arrived_at", "number", "guid"])


def _snapshot_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.state_snapshot(spark, tables_dir).select("number", "guid", F.col("saved_at").alias("updated_at"))


def upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per key from the topic alone, with its time and the key's update count."""
    _, updates = _updates(spark, tables_dir, "upsert_latest")
    return key_state.latest_per_key(updates)


def state_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all valid updates into a stored state table that starts as the saved snapshot."""
    _, updates = _updates(spark, tables_dir, "state_table_upsert")
    merged = key_state.merge(_snapshot_state(spark, tables_dir), key_state.latest_per_key(updates))
    return session.written(merged, "key-state")


def state_topic_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole key state as records of a new update topic, from which a fresh start needs nothing else."""
    number = F.col("number")
    records = state_table_upsert(spark, tables_dir).select(number.cast("string").alias("record_key"), replies.update_message(number, F.col("guid")).alias("value"))
    return session.written(records, "rebuilt-topic")


def state_as_of(spark: SparkSession, tables_dir: str, instant: datetime = AS_OF) -> DataFrame:
    """The value each key held at ``instant``, starting from the saved snapshot."""
    _, updates = _updates(spark, tables_dir, "state_as_of")
    before = updates.where(F.col("arrived_at") < F.lit(instant))
    merged = key_state.merge(_snapshot_state(spark, tables_dir), key_state.latest_per_key(before))
    return merged.select("number", "guid", F.col("updated_at").alias("set_at"))


def state_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the topic added to, or changed in, the saved snapshot."""
    _, updates = _updates(spark, tables_dir, "state_diff")
    snapshot = _snapshot_state(spark, tables_dir).select("number", F.lit(True).alias("_old"), F.col("guid").alias("old_guid"))
    latest = key_state.latest_per_key(updates).select("number", F.col("guid").alias("new_guid"))
    joined = latest.join(snapshot, "number", "left")
    changed = F.col("_old").isNull() | ~F.col("old_guid").eqNullSafe(F.col("new_guid"))
    return joined.where(changed).select(
        "number",
        F.when(F.col("_old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        "old_guid",
        "new_guid",
    )


def state_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: valid updates, keys first seen, and keys held so far."""
    _, updates = _updates(spark, tables_dir, "state_growth_by_day")
    dated = updates.withColumn("day", F.to_date("arrived_at"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("updates"))
    first_days = dated.groupBy("number").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_keys")
    )
    days = per_day.join(first_days, "day", "left").withColumn("new_keys", F.coalesce("new_keys", F.lit(0)))
    # One row per day: the running total needs no partitioning.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("keys_total", F.sum("new_keys").over(running).cast("bigint")).select(
        "day", "updates", "new_keys", "keys_total"
    )


def daily_changes(updates: DataFrame) -> DataFrame:
    """Per day and key: the key's last value that day and its update count."""
    dated = updates.withColumn("day", F.to_date("arrived_at"))
    order = F.struct("arrived_at", "kafka_partition", "kafka_offset")
    return dated.groupBy("day", "number").agg(
        F.max_by(F.struct("guid", "arrived_at"), order).alias("_last"),
        F.count(F.lit(1)).alias("updates"),
    ).select("day", "number", F.col("_last.guid").alias("guid"), "updates", F.col("_last.arrived_at").alias("updated_at"))


def daily_state_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the state table forward a day at a time; return each day's changed keys.

    The per-day changes are computed in one job and then merged into the state
    in day order. Each day's state is a table of its own, ``state/day=...``.
    """
    work, updates = _updates(spark, tables_dir, "daily_state_rollforward")
    changes_path = os.path.join(work, "changes")
    daily_changes(updates).write.partitionBy("day").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    state = spark.createDataFrame([], schemas.STATE)
    days = [r["day"] for r in changes.select("day").distinct().orderBy("day").collect()]
    for day in days:
        day_rows = changes.where(F.col("day") == F.lit(day)).select("number", "guid", "updated_at")
        path = os.path.join(work, "state", f"day={day.isoformat()}")
        key_state.merge(state, day_rows).write.parquet(path)
        state = spark.read.parquet(path)
    return changes.select("day", "number", "guid", "updates")


def guid_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each key's values."""
    _, updates = _updates(spark, tables_dir, "guid_history")
    ordered = sequence.order_within_key(updates, "number", ["arrived_at", "kafka_partition", "kafka_offset"], "arrived_at")
    return ordered.select(
        "number",
        F.col("position").cast("bigint").alias("version"),
        "guid",
        F.col("arrived_at").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
    )


def null_guid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest stored value is a null guid, with the value it replaced."""
    _, updates = _updates(spark, tables_dir, "null_guid_keys")
    ordered = sequence.order_within_key(
        updates, "number", ["arrived_at", "kafka_partition", "kafka_offset"], "arrived_at", carry=["guid"]
    )
    last = ordered.where(F.col("next_ts").isNull() & F.col("guid").isNull())
    return last.select("number", F.col("arrived_at").alias("nulled_at"), F.col("prev.guid").alias("previous_guid"))


def keys_never_requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys that no valid request ever read."""
    work, updates = _updates(spark, tables_dir, "keys_never_requested")
    requests = ingest.valid_rows(spark, ingest.ingest_requests(spark, tables_dir, work), ["num1"])
    requested = requests.select(F.col("num1").alias("number")).distinct()
    latest = key_state.latest_per_key(updates)
    return latest.join(requested, "number", "left_anti").select(
        "number", "updates", F.col("guid").alias("last_guid"), F.col("updated_at").alias("last_arrived_at")
    )


def keys_never_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested keys the topic never supplied."""
    work, updates = _updates(spark, tables_dir, "keys_never_updated")
    requests = ingest.valid_rows(spark, ingest.ingest_requests(spark, tables_dir, work), ["num1", "arrived_at"])
    per_key = requests.groupBy(F.col("num1").alias("number")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    updated = updates.select("number").distinct()
    return per_key.join(updated, "number", "left_anti")


def guid_shared_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """guid values assigned to more than one key."""
    _, updates = _updates(spark, tables_dir, "guid_shared_by_keys")
    present = updates.where(F.col("guid").isNotNull() & (F.col("guid") != ""))
    return (
        present.groupBy("guid")
        .agg(
            F.countDistinct("number").alias("numbers"),
            F.count(F.lit(1)).alias("updates"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .where(F.col("numbers") >= 2)
    )


def compacted(records: DataFrame) -> DataFrame:
    """The topic records (of an ingest table) that log compaction keeps.

    Of all records with the same partition and key bytes the latest stays,
    valid or not, unless it is a tombstone. Records without a key go.
    """
    columns = ["arrived_at", "number", "guid", "error", "tombstone"]
    keyed = records.where(F.col("record_key").isNotNull())
    last = keyed.groupBy("kafka_partition", "record_key").agg(F.max_by(F.struct("kafka_offset", *columns), "kafka_offset").alias("r"))
    return last.select("kafka_partition", "r.*").where(~F.col("tombstone"))


def topic_compaction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose value a replay of the topic would lose or get wrong if the topic were compacted."""
    session.prepare(spark)
    records = spark.read.parquet(ingest.ingest_updates(spark, tables_dir, session.work_dir(spark, "topic_compaction_impact")))
    # Ingest keeps the bytes of invalid records, so those without any are tombstones.
    records = records.withColumn("tombstone", F.col("error").isNotNull() & F.col("value").isNull())
    full, kept = (key_state.latest_per_key(rows.where(F.col("error").isNull())) for rows in (records, compacted(records)))
    kept = kept.select("number", F.col("guid").alias("compacted_guid"), F.lit(True).alias("_kept"))
    lost = F.col("_kept").isNull()
    changed = full.join(kept, "number", "left").where(lost | ~F.col("guid").eqNullSafe(F.col("compacted_guid")))
    return changed.select("number", "guid", "compacted_guid", lost.alias("lost"))
