"""Putting right what an earlier run of the enrich job could not know or could not send.

* :func:`correct` takes in topic records that landed only after a run, and
  mends that run's replies and key state for the keys they touch.
* :func:`missing_replies` compares expected replies with a log of published
  ones, and :func:`messages` lists what is still to be sent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import dedup, key_state
from streamenrich.plans import enrich, ingest


def correct(spark: SparkSession, run: str, late: DataFrame, out_dir: str) -> str:
    """Correct the run in the folder ``run`` (see :func:`enrich.run_part`) by the ``late`` topic rows.

    Late records take their place by their own arrival times; one that the run
    counted at a later copy moves to its earlier place. Only requests for keys
    with such records are answered again. Writes typed late records with their
    quarantine (``late``), ``changes`` (delivery_id, old_value, new_value), and
    all ``replies`` and the whole ``state`` as they should have been.
    """
    landed_late = ingest.write_partitioned(ingest.decoded_updates(late), os.path.join(out_dir, "late"))
    counted = ingest.valid_rows(spark, os.path.join(run, "updates"), enrich.UPDATE_COLUMNS)
    known = counted.select(*dedup.RECORD_ID, F.col("arrived_at").alias("_known_at"))
    new = ingest.valid_rows(spark, landed_late, enrich.UPDATE_COLUMNS).join(known, dedup.RECORD_ID, "left")
    new = session.written(new.where("_known_at is null or arrived_at < _known_at").select(*enrich.UPDATE_COLUMNS), "late-updates")
    keys = session.written(new.select("number").distinct(), "late-keys")

    updates = counted.join(keys, "number", "left_semi").join(new, dedup.RECORD_ID, "left_anti").unionByName(new)
    requests = ingest.valid_rows(spark, os.path.join(run, "requests"), enrich.REQUEST_COLUMNS)
    requests = requests.join(keys, requests["num1"] == keys["number"], "left_semi")
    again = enrich.answer(updates, requests).select("delivery_id", F.col("value").alias("new_value"))
    replies = spark.read.parquet(os.path.join(run, "replies"))
    changes = replies.withColumnRenamed("value", "old_value").join(again, "delivery_id").where("old_value <> new_value")
    changes.write.parquet(os.path.join(out_dir, "changes"))

    changes = spark.read.parquet(os.path.join(out_dir, "changes")).select("delivery_id", "new_value")
    corrected = replies.join(changes, "delivery_id", "left").select("delivery_id", F.coalesce("new_value", "value").alias("value"))
    corrected.write.parquet(os.path.join(out_dir, "replies"))
    state = spark.read.parquet(os.path.join(run, "state")).join(keys, "number", "left_anti")
    state.unionByName(key_state.latest_per_key(updates).drop("updates")).write.parquet(os.path.join(out_dir, "state"))
    return out_dir


def missing_replies(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Reply texts (``value``) expected more often than logged: value, expected, logged."""
    both = expected.select("value", F.lit(1).alias("e"), F.lit(0).alias("l")).unionByName(log.select("value", F.lit(0).alias("e"), F.lit(1).alias("l")))
    return both.groupBy("value").agg(F.sum("e").alias("expected"), F.sum("l").alias("logged")).where("expected > logged")


def messages(missing: DataFrame) -> DataFrame:
    """One row per message that is still to be published, for :func:`streamenrich.sources.queue.publish`."""
    return missing.select("value", F.explode(F.sequence(F.lit(1), F.col("expected") - F.col("logged"))).alias("copy")).select("value")
