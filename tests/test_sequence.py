"""Ordering within a key gives the same positions, neighbours and previous
values whether or not hot keys are split into slices."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import asof, sequence
from streamenrich.plans import enrich
from streamenrich.sources import landed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("split_rows", [2, 25])
def test_split_keys_order_the_same(spark, data_root, scale, split_rows):
    inputs = enrich.load_inputs(spark, os.path.join(data_root, scale), session.work_dir(spark, "sequence"))
    order = ["arrived_at", "kafka_partition", "kafka_offset"]
    cols = ["number", "kafka_partition", "kafka_offset", "position", "next_ts", "prev"]

    def run(rows_per_task):
        out = sequence.order_within_key(inputs.updates, "number", order, "arrived_at", carry=["guid"], split_rows=rows_per_task)
        return sorted((tuple(r[c] for c in cols) for r in out.collect()), key=repr)

    assert run(split_rows) == run(10**9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_on_text_keys_splits_the_same(spark, data_root, scale):
    deliveries = landed.request_deliveries(spark, os.path.join(data_root, scale)).withColumn(
        "_body_key", F.sha2(F.col("body"), 256)
    )
    originals = deliveries.where(~F.col("redelivered")).select(
        "_body_key", "arrived_at", "delivery_id", F.col("delivery_id").alias("original_delivery_id")
    )
    redeliveries = deliveries.where(F.col("redelivered")).select("_body_key", "delivery_id", "arrived_at")
    timeline = asof.Timeline(
        update_key="_body_key",
        request_key="_body_key",
        update_order=["delivery_id"],
        payload=["original_delivery_id", "arrived_at"],
    )

    def run(split_rows):
        out = asof.lookup_latest(redeliveries, originals, timeline, split_rows=split_rows)
        return sorted((r["delivery_id"], r["match"]["original_delivery_id"] if r["match"] else None) for r in out.collect())

    assert run(2) == run(10**9)
