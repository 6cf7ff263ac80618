"""Hot keys are cut by row count, however their rows lie in time."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamenrich.operators import sequence
from streamenrich.operators.slices import hot_key_cuts

SPLIT = 500


def timed_rows(spark):
    """Key 1 has nearly all its rows within one second, key 2 many rows at one instant, key 3 few rows."""
    burst = F.when(F.col("id") < 19_000, F.col("id") * 50).otherwise(F.col("id") * 30_000_000)
    one = spark.range(20_000).select(F.lit(1).alias("_key"), F.timestamp_micros(burst).alias("_ts"))
    two = spark.range(3_000).select(F.lit(2), F.timestamp_micros(F.when(F.col("id") < 1_200, F.lit(77)).otherwise(F.col("id"))))
    return one.union(two).union(spark.range(SPLIT).select(F.lit(3), F.timestamp_micros("id")))


def test_bursts_are_cut_by_row_count(spark):
    rows = timed_rows(spark)
    sliced = hot_key_cuts(rows, SPLIT).sliced(rows, F.col("_ts")).groupBy("_key", "_slice").agg(
        F.count("*").alias("n"), F.count_distinct("_ts").alias("instants"), F.min("_ts").alias("first"), F.max("_ts").alias("last")
    ).orderBy("_key", "_slice").collect()
    for row in sliced:
        assert row.n <= 1.5 * SPLIT or row.instants == 1 or row["_key"] == 2 and row.n - 1_200 <= 1.5 * SPLIT
    for one, other in zip(sliced, sliced[1:]):
        assert one["_key"] != other["_key"] or one["last"] < other["first"]
    assert sum(row["_key"] == 1 for row in sliced) >= 20_000 / (1.5 * SPLIT)
    assert [row["_slice"] for row in sliced if row["_key"] == 3] == [0]


def test_no_cuts_without_hot_keys(spark):
    assert hot_key_cuts(timed_rows(spark), 20_000) is None
    assert hot_key_cuts(timed_rows(spark).limit(0), 1) is None


def test_running_total_over_slices(spark):
    rows = spark.range(2_000).select((F.col("id") % 2).alias("k"), F.timestamp_micros(F.col("id") * F.col("id")).alias("t"), (F.col("id") % 7 - 3).alias("v"))

    def totals(split_rows):
        return sorted(map(tuple, sequence.running_total(rows, "k", "t", "v", split_rows).select("k", "t", "total").collect()))

    plain, sums = [], {0: 0, 1: 0}
    for i in range(2_000):
        sums[i % 2] += i % 7 - 3
        plain.append(sums[i % 2])
    whole = totals(10**6)
    assert [total for *_, total in whole] == plain[::2] + plain[1::2] and totals(30) == whole
