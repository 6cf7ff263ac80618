"""Ordering rows within a key: position, neighbour times and previous values.

Used for version numbers of a key's values, validity intervals and the
merged per-key timeline. Keys with more rows than a task should order are cut
into slices (:mod:`streamenrich.operators.slices`); one aggregate row per slice
(row count, first time, last row) stitches the slices back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.operators.slices import DEFAULT_SPLIT_ROWS, hot_key_cuts


def order_within_key(
    df: DataFrame,
    key: str,
    order: list[str],
    ts: str,
    carry: list[str] | None = None,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Add ``position`` (1-based), ``next_ts`` and, with ``carry``, ``prev``.

    ``order`` sorts the rows of one key (its first column must be ``ts``);
    ``next_ts`` is the ``ts`` of the key's next row, null for the last;
    ``prev`` is a struct of the ``carry`` columns of the key's previous row,
    null for the first.
    """
    rows = df.withColumn("_key", F.col(key)).withColumn("_seq", F.struct(*[F.col(c) for c in order]))
    rows = rows.withColumn("_carry", F.struct(*[F.col(c) for c in carry or []]) if carry else F.lit(0))
    cuts = hot_key_cuts(rows.select("_key", F.col(ts).alias("_ts")), split_rows)
    within = Window.partitionBy("_key").orderBy("_seq")
    position, next_ts, prev = F.row_number(), F.lead(ts), F.lag("_carry")
    if cuts is None:
        out = rows.withColumn("position", position.over(within)).withColumn("next_ts", next_ts.over(within)).withColumn("prev", prev.over(within))
    else:
        rows = cuts.sliced(rows, F.col(ts))
        slices = rows.where("_hot").groupBy("_key", "_slice").agg(
            F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first_ts"), F.max_by("_carry", "_seq").alias("_last")
        )
        by_slice = Window.partitionBy("_key").orderBy("_slice")
        # One row per slice of a hot key: as bounded as the cuts are.
        stitches = slices.select(
            "_key", "_slice",
            F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.lead("_first_ts").over(by_slice).alias("_next_first"),
            F.lag("_last").over(by_slice).alias("_prev_last"),
        )
        within = Window.partitionBy("_key", "_slice").orderBy("_seq")
        out = rows.join(F.broadcast(stitches), ["_key", "_slice"], "left")
        out = out.withColumn("position", position.over(within) + F.coalesce("_before", F.lit(0)))
        out = out.withColumn("next_ts", F.coalesce(next_ts.over(within), "_next_first"))
        out = out.withColumn("prev", F.coalesce(prev.over(within), "_prev_last"))
    return out.select(*df.columns, "position", "next_ts", *(["prev"] if carry else []))


def running_total(df: DataFrame, key: str, ts: str, value: str, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the key's rows up to this one in order of ``ts``, which no two of them share."""
    rows = df.withColumn("_key", F.col(key))
    cuts = hot_key_cuts(rows.select("_key", F.col(ts).alias("_ts")), split_rows)
    upto = Window.orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    if cuts is None:
        return rows.withColumn("total", F.sum(value).over(upto.partitionBy("_key"))).drop("_key")
    rows = cuts.sliced(rows, F.col(ts))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.where("_hot").groupBy("_key", "_slice").agg(F.sum(value).alias("_sum"))
    slices = slices.select("_key", "_slice", F.sum("_sum").over(earlier).alias("_before"))
    rows = rows.join(F.broadcast(slices), ["_key", "_slice"], "left")
    total = F.sum(value).over(upto.partitionBy("_key", "_slice")) + F.coalesce("_before", F.lit(0))
    return rows.withColumn("total", total).select(*df.columns, "total")
