"""Keyed as-of lookup: each request sees the last update of its key before it.

This is the enrich service's join, stated relationally: a left as-of
equi-join, in arrival order, of a request stream against an upsert stream.
Updates and requests are merged into one timeline per key and a running
``last(update, ignorenulls)`` window gives every request the value its key
held when it arrived. Requests never revise each other, updates win ties
with requests, and a request before any update matches nothing.

The timeline is shuffled once, by key. Keys with more rows than a task should
order are cut into slices (:mod:`streamenrich.operators.slices`). Every slice of
such a key receives a *carry* row: the last update of all earlier slices, taken
from one aggregate row per slice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.operators.slices import DEFAULT_SPLIT_ROWS, Cuts, hot_key_cuts

UPDATE_SIDE = 0
REQUEST_SIDE = 1
INITIAL_SIDE = -1
CARRY_SIDE = -2


@dataclass
class Timeline:
    """How two inputs map onto one keyed timeline.

    ``update_order`` are tie-break columns for updates arriving at the same
    instant (for a topic: partition, then offset). ``payload`` are the update
    columns a request receives in ``match``. ``by`` optionally names an
    ordering (columns of the updates) for a second lookup, ``match_by``: the
    greatest update by that ordering among those before the request.
    """

    update_key: str = "number"
    request_key: str = "num1"
    ts: str = "arrived_at"
    update_order: list[str] = field(default_factory=lambda: ["kafka_partition", "kafka_offset"])
    payload: list[str] = field(default_factory=lambda: ["guid", "arrived_at"])
    by: list[str] | None = None


def _null_like(df: DataFrame, column: Column) -> Column:
    return F.lit(None).cast(df.select(column.alias("c")).schema["c"].dataType)


def _events(requests: DataFrame, updates: DataFrame, tl: Timeline, initial: DataFrame | None) -> DataFrame:
    """Both inputs as ``_key, _ts, _seq, _upd, _by, _req``; ``_by`` holds the second ordering and its update."""
    payload = F.struct(*[F.col(c) for c in tl.payload])
    ranked = F.struct(F.struct(*[F.col(c) for c in tl.by or []]).alias("rank"), payload.alias("update")) if tl.by else F.lit(0)
    request = F.struct(*[F.col(c) for c in requests.columns])
    order = [F.col(c) for c in tl.update_order]
    no_order = [_null_like(updates, c) for c in order]
    no_payload, no_rank, no_request = _null_like(updates, payload), _null_like(updates, ranked), _null_like(requests, request)

    def frame(df: DataFrame, key: str, ts: Column, side: int, order: list[Column], upd: Column, by: Column, req: Column) -> DataFrame:
        seq = F.struct(ts.alias("ts"), F.lit(side).alias("side"), *[c.alias(f"o{i}") for i, c in enumerate(order)])
        return df.select(F.col(key).alias("_key"), ts.alias("_ts"), seq.alias("_seq"), upd.alias("_upd"), by.alias("_by"), req.alias("_req"))

    events = frame(updates, tl.update_key, F.col(tl.ts), UPDATE_SIDE, order, payload, ranked, no_request)
    events = events.unionByName(frame(requests, tl.request_key, F.col(tl.ts), REQUEST_SIDE, no_order, no_payload, no_rank, request))
    if initial is not None:
        # Without a time, initial values sort before every update.
        never = F.lit(None).cast("timestamp")
        events = events.unionByName(frame(initial, tl.update_key, never, INITIAL_SIDE, no_order, payload, no_rank, no_request))
    return events


def _with_carries(events: DataFrame, cuts: Cuts) -> DataFrame:
    """Slice the hot keys and give each slice the last update, and the greatest by the second ordering, of earlier ones."""
    events = cuts.sliced(events, F.col("_ts"))
    types = {f.name: f.dataType for f in events.schema}
    per_slice = events.where("_hot").groupBy("_key", "_slice").agg(
        F.max_by("_upd", F.when(F.col("_upd").isNotNull(), F.col("_seq"))).alias("_last"),
        F.max("_by").alias("_best"),
        F.count("_req").alias("_requests"),
    )
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.withColumn("_upd", F.last("_last", ignorenulls=True).over(earlier)).withColumn("_by", F.max("_best").over(earlier))
    first = F.struct(*[F.lit(CARRY_SIDE if f.name == "side" else None).cast(f.dataType).alias(f.name) for f in types["_seq"]])
    carried = carried.where((F.col("_requests") > 0) & F.col("_upd").isNotNull()).select(
        "_key", F.lit(None).cast("timestamp").alias("_ts"), first.alias("_seq"), "_upd", "_by",
        F.lit(None).cast(types["_req"]).alias("_req"), "_slice", F.lit(True).alias("_hot"),
    )
    return events.unionByName(carried)


def lookup_latest(
    requests: DataFrame,
    updates: DataFrame,
    timeline: Timeline | None = None,
    initial: DataFrame | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Every request row with ``match``: the last earlier update of its key.

    ``match`` is a struct of the timeline's payload columns, or null when no
    update of the key came before the request (a miss). A matched update
    whose guid is null is a hit with a null value. ``initial`` (columns
    ``update_key`` and the payload) holds values in place before every
    update, such as a saved state snapshot.
    """
    tl = timeline or Timeline()
    events = _events(requests, updates, tl, initial)
    keys = updates.select(F.col(tl.update_key).alias("_key"), F.col(tl.ts).alias("_ts"))
    keys = keys.unionByName(requests.select(F.col(tl.request_key).alias("_key"), F.col(tl.ts).alias("_ts")))
    cuts = hot_key_cuts(keys, split_rows)
    if cuts is not None:
        events = _with_carries(events, cuts)
    parts = ["_key"] if cuts is None else ["_key", "_slice"]
    running = Window.partitionBy(*parts).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    out = events.withColumn("match", F.last("_upd", ignorenulls=True).over(running))
    if tl.by:
        out = out.withColumn("match_by", F.max("_by").over(running)["update"])
    return out.where(F.col("_seq.side") == REQUEST_SIDE).select("_req.*", "match", *(["match_by"] if tl.by else []))
