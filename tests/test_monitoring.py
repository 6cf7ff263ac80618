"""Monitoring figures where time zones, late rows and small overlaps could spoil them."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from streamenrich.operators import decode
from streamenrich.plans import monitoring
from streamenrich.streaming import tables


def test_small_overlap_of_large_key_sets(spark):
    rows = spark.range(400_000).select(F.col("id").alias("a"), (F.col("id") + 396_000).alias("b"))
    one, other, both = monitoring.distinct_and_common(rows, "a", "b").first()
    assert abs(one - 400_000) < 4_000 and abs(other - 400_000) < 4_000 and abs(both - 4_000) < 200


def test_late_deliveries_still_count(spark, sf001):
    folder = tempfile.mkdtemp(prefix="late-")
    rows = spark.read.parquet(os.path.join(sf001, "request_deliveries.parquet")).limit(5)
    for hour, count in ((9, 4), (6, 1)):
        rows.limit(count).withColumn("arrived_at", F.lit(datetime(2026, 3, 3, hour))).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/in")
        tables.start_request_counts(stream, f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    latest = max(os.path.join(folder, "counts", name) for name in os.listdir(f"{folder}/counts") if not name.startswith(("_", ".")))
    assert spark.read.parquet(latest).agg(F.sum("deliveries")).first()[0] == 5


def test_integer_text_ends_with_its_digits(spark):
    bodies = [('{"num1": "12\\n", "num2": 1}',), ('{"num1": "12", "num2": 1}',)]
    rows = spark.createDataFrame(bodies, "body string").select(F.col("body").cast("binary").alias("body"))
    assert [row.error for row in decode.decode_requests(rows).select("error").collect()] == ["bad_type", None]
