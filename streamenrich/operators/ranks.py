"""Exact percentiles by nearest rank, without ordering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_ranks(rows: DataFrame, group: str, value: str, ranks: dict[str, float], bucket: int = 1000) -> DataFrame:
    """Per ``group``, the smallest ``value`` (whole numbers) with at least each share of the group's values at or below it.

    ``ranks`` names a result column for every share. Exact in two passes: values
    are first counted per bucket of ``bucket`` neighbouring numbers, with partial
    aggregation, and a running count finds the bucket that holds each rank; then
    only the distinct values of those buckets are ordered. Null values don't
    count, and a group without values has no row.
    """
    values = rows.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).alias("v"))
    values = values.withColumn("bucket", F.floor(F.col("v") / F.lit(bucket)))
    buckets = values.groupBy("g", "bucket").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("cum", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(Window.partitionBy("g")))
    targets = F.array(*(F.struct(F.lit(name).alias("name"), F.greatest(F.lit(1), F.ceil(F.col("total") * F.lit(share))).alias("rank")) for name, share in ranks.items()))
    before = F.col("cum") - F.col("n")
    found = buckets.select("g", "bucket", before.alias("before"), "cum", F.explode(targets).alias("t")).where("t.rank > before and t.rank <= cum")
    found = found.select("g", "bucket", "t.name", (F.col("t.rank") - F.col("before")).alias("rank"))
    # A bucket holds at most ``bucket`` distinct values, however many rows share them.
    inside = values.groupBy("g", "bucket", "v").agg(F.count(F.lit(1)).alias("n")).join(found, ["g", "bucket"])
    order = Window.partitionBy("g", "name").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picked = inside.withColumn("cum", F.sum("n").over(order)).where("cum >= rank and cum - n < rank")
    return picked.groupBy(F.col("g").alias(group)).agg(*(F.max(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in ranks))
