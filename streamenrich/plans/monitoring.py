"""Monitoring at scale: delivery lag, hot keys and key cardinality.

Exact reports use aggregations with map-side partial aggregation; the
approximate ones use mergeable sketches (KLL quantiles, HyperLogLog, and
a bounded frequent-items summary), whose memory does not grow with the
data, so they stay one pass over any volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import ranks, sketches
from streamenrich.plans import ingest

QUANTILES = [0.5, 0.9, 0.99, 0.999]
LATE_US = 3_600_000_000


def _typed(spark: SparkSession, tables_dir: str, name: str, updates: bool = True, requests: bool = False):
    session.prepare(spark)
    work = session.work_dir(spark, name)
    out = []
    if updates:
        path = ingest.ingest_updates(spark, tables_dir, work)
        out.append(ingest.valid_rows(spark, path, ["kafka_partition", "kafka_offset", "arrived_at", "produced_at", "number"]))
    if requests:
        path = ingest.ingest_requests(spark, tables_dir, work)
        out.append(ingest.valid_rows(spark, path, ["delivery_id", "arrived_at", "num1"]))
    return out


def _lag_us() -> F.Column:
    return F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("produced_at"))


def update_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly producer-to-consumer lag of valid updates: nearest-rank p50 and p99, max, late records."""
    (updates,) = _typed(spark, tables_dir, "update_arrival_lag")
    lags = updates.select(F.date_trunc("hour", "arrived_at").alias("hour"), _lag_us().alias("lag_us"))
    per_hour = lags.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_us").alias("max_us"),
        F.count_if(F.col("lag_us") > F.lit(LATE_US)).alias("late_records"),
    )
    picked = ranks.nearest_ranks(lags, "hour", "lag_us", {"p50_us": 0.5, "p99_us": 0.99})
    return per_hour.join(picked, "hour").select("hour", "records", "p50_us", "p99_us", "max_us", "late_records")


def client_time(text: Column) -> Column:
    """The instant that a client's free text names in one of three forms (UTC), else null."""
    date = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    clock = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
    dated = text.rlike(rf"\A{date}(?:T{clock}\.[0-9]{{3}}Z| {clock})\z")
    millis = text.rlike(r"\A[0-9]{13}\z")
    return F.when(dated, text.try_cast("timestamp")).when(millis, F.timestamp_millis(text.try_cast("bigint")))


def request_queue_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly time between the client's own timestamp and delivery of valid requests, to see the queue back up."""
    session.prepare(spark)
    path = ingest.ingest_requests(spark, tables_dir, session.work_dir(spark, "request_queue_delay"))
    requests = ingest.valid_rows(spark, path, ["arrived_at", "timestamp"])
    delay = F.unix_micros("arrived_at") - F.unix_micros(client_time(F.col("timestamp")))
    delays = requests.select(F.date_trunc("hour", "arrived_at").alias("hour"), delay.alias("delay_us"))
    per_hour = delays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("delay_us").alias("dated"),
        F.max("delay_us").alias("max_us"),
        F.count_if(F.col("delay_us") > F.lit(LATE_US)).alias("stale"),
    )
    picked = ranks.nearest_ranks(delays, "hour", "delay_us", {"p50_us": 0.5, "p99_us": 0.99})
    return per_hour.join(picked, "hour", "left").select("hour", "requests", "dated", "p50_us", "p99_us", "max_us", "stale")


def lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of delivery lag over the whole topic, from one KLL sketch."""
    (updates,) = _typed(spark, tables_dir, "lag_quantiles_approx")
    sketch = updates.agg(F.kll_sketch_agg_bigint(_lag_us(), F.lit(1000)).alias("s"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = sketch.select(F.arrays_zip(qs.alias("q"), F.kll_sketch_get_quantile_bigint("s", qs).alias("v")).alias("z"))
    return values.select(F.explode("z").alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("bigint").alias("lag_us")
    )


def _request_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy(F.col("num1").alias("number")).agg(F.count(F.lit(1)).alias("requests"))


def hot_keys_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested keys, exactly, with their share of all valid requests."""
    (requests,) = _typed(spark, tables_dir, "hot_keys_topk", updates=False, requests=True)
    counts = _request_counts(requests)
    total = requests.count()
    # A top-k: each task keeps its k best rows, and one task merges them.
    top = counts.orderBy(F.col("requests").desc(), F.col("number").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("number").asc())))
    return ranked.select(
        F.col("rank").cast("int"),
        "number",
        "requests",
        (F.col("requests") / F.lit(max(total, 1))).alias("share"),
    )


def hot_keys_approx(spark: SparkSession, tables_dir: str, support: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys holding at least ``support`` of valid requests, found with bounded summaries.

    Each task keeps a Misra-Gries summary of at most ``counters`` keys; the
    summaries are merged per key. Estimates undercount by at most
    ``N / (counters + 1)``, so with 2000 counters every key at 1% or more is
    reported, no key under 0.9% is, and every estimate is within 0.05% of N.
    """
    (requests,) = _typed(spark, tables_dir, "hot_keys_approx", updates=False, requests=True)
    n = requests.count()
    summary = sketches.frequent_items(requests.select(F.col("num1").alias("item")), "item", counters)
    threshold = n * (support - 1.0 / (counters + 1))
    return summary.where(F.col("count") >= F.lit(threshold)).select(
        F.col("item").alias("number"), F.col("count").cast("bigint").alias("requests_est")
    )


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys updated, requested, and in both, from theta sketches."""
    updates, requests = _typed(spark, tables_dir, "distinct_keys_approx", updates=True, requests=True)
    keys = updates.select("number", F.lit(None).cast("bigint").alias("num1")).union(
        requests.select(F.lit(None).cast("bigint"), "num1")
    )
    return distinct_and_common(keys, "number", "num1").toDF("keys_updated", "keys_requested", "keys_both")


def distinct_and_common(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Approximate distinct non-null values of two columns, and how many they share."""
    sketches = rows.agg(F.theta_sketch_agg(one, 20).alias("one"), F.theta_sketch_agg(other, 20).alias("other"))
    both = F.theta_intersection("one", "other")
    return sketches.select(
        *(F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in (("one", "one"), ("other", "other"), ("both", both)))
    )
