"""What an expiry time for stored keys would save in state and cost in answers.

The key state never expires. With a time to live, a stored value would answer
requests only for so long after the update that set it; a newer update renews
it, reading does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.operators import sequence
from streamenrich.operators.slices import DEFAULT_SPLIT_ROWS
from streamenrich.plans import enrich

TTL_HOURS = (1, 6, 24, 72)
HOUR_US = 3_600_000_000


def surviving_hits(answers: DataFrame, ttl_hours: tuple[int, ...]) -> DataFrame:
    """Per time to live: requests still answered from a stored value (``hits``), and those no longer (``lost_hits``)."""
    age = F.unix_micros("arrived_at") - F.unix_micros("update_arrived_at")
    kept = [F.count_if(F.col("hit") & (age <= hours * HOUR_US)) for hours in ttl_hours]
    counted = answers.agg(F.count_if("hit").alias("all"), F.array(*kept).alias("kept"))
    rows = counted.select("all", F.posexplode("kept").alias("at", "hits"))
    hours = F.element_at(F.array(*map(F.lit, ttl_hours)), F.col("at") + 1)
    return rows.select(hours.alias("ttl_hours"), "hits", (F.col("all") - F.col("hits")).alias("lost_hits"))


def peak_keys(updates: DataFrame, ttl_hours: tuple[int, ...], split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per time to live: the greatest number of keys held at one instant (``peak_keys``).

    A key comes into the state with an update that follows none within the time
    to live, and leaves it when that time passes without another. Comings and
    goings are added up in order of time, in slices of many tasks.
    """
    ordered = sequence.order_within_key(
        updates.select("number", "arrived_at", "kafka_partition", "kafka_offset"), "number",
        ["arrived_at", "kafka_partition", "kafka_offset"], "arrived_at", carry=["arrived_at"], split_rows=split_rows,
    )
    at, last, following = (F.unix_micros(c) for c in ("arrived_at", "prev.arrived_at", "next_ts"))
    rows = ordered.select(at.alias("at"), (at - last).alias("since"), (following - at).alias("until"))
    rows = rows.withColumn("ttl_hours", F.explode(F.array(*map(F.lit, ttl_hours))))
    ttl = F.col("ttl_hours").cast("bigint") * HOUR_US
    comes = F.when(F.coalesce(F.col("since") > ttl, F.lit(True)), F.struct(F.col("at"), F.lit(1).alias("change")))
    # Held up to the last instant of the time to live, gone one microsecond later.
    goes = F.when(F.coalesce(F.col("until") > ttl, F.lit(True)), F.struct((F.col("at") + ttl + 1).alias("at"), F.lit(-1).alias("change")))
    changes = rows.select("ttl_hours", F.explode(F.array_compact(F.array(comes, goes))).alias("c"))
    changes = changes.groupBy("ttl_hours", F.timestamp_micros("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    held = sequence.running_total(session.written(changes, "state-changes"), "ttl_hours", "at", "change", split_rows)
    return held.groupBy("ttl_hours").agg(F.max("total").alias("peak_keys"))


def state_ttl_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time to live: answers kept and lost, and the most keys held at once."""
    inputs = enrich.load_inputs(spark, tables_dir, session.work_dir(spark, "state_ttl_impact"))
    hits = surviving_hits(enrich.answer(inputs.updates, inputs.requests), TTL_HOURS)
    peaks = peak_keys(inputs.updates, TTL_HOURS)
    return hits.join(peaks, "ttl_hours", "left").select("ttl_hours", "hits", "lost_hits", F.coalesce("peak_keys", F.lit(0)).alias("peak_keys"))
