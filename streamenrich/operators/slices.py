"""Cutting the rows of hot keys into slices of time that hold about equally many rows.

Work ordered by time within a key runs in one task per key, and one key may hold
a third of all rows. Keys of more than ``split_rows`` rows are cut at quantiles
of their rows' times, so a burst is cut as finely as it is dense. The quantiles
come from summaries whose error is a set share of a slice: no slice holds more
than one and a half times ``split_rows``, except rows of one instant, which stay
together.

At most ``rows / split_rows`` keys are cut, with about as many cuts in all. That
bounds the table of cuts, which every task receives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich import session

DEFAULT_SPLIT_ROWS = 2_000_000


@dataclass
class Cuts:
    """``table`` holds ``_key`` and ``_cuts`` (ascending microseconds, fewer than ``2 ** depth``) of every hot key."""

    table: DataFrame
    depth: int

    def sliced(self, rows: DataFrame, ts: Column) -> DataFrame:
        """Add ``_slice`` (how many cuts lie before ``ts``; -1 without a time) and ``_hot``; other keys are one slice."""
        micros = F.unix_micros(ts)
        # A binary search: each step of 2**i is taken while the cut it leads to lies before the row.
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(self.depth))])
        before = F.aggregate(
            steps, F.lit(0), lambda at, step: F.when(F.get(F.col("_cuts"), at + step - 1) < micros, at + step).otherwise(at)
        )
        hot = F.col("_cuts").isNotNull()
        found = rows.join(F.broadcast(self.table), "_key", "left")
        number = F.when(hot & ts.isNull(), F.lit(-1)).when(hot, before).otherwise(F.lit(0))
        return found.withColumn("_slice", number).withColumn("_hot", hot).drop("_cuts")


def hot_key_cuts(keys: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> Cuts | None:
    """The cuts of ``keys`` (``_key``, ``_ts``), or None when no key has more than ``split_rows`` rows."""
    # A key of depth d is cut into 2**d slices.
    depth = F.ceil(F.log2(F.col("_n") / F.lit(split_rows))).cast("int")
    counts = keys.groupBy("_key").agg(F.count("_ts").alias("_n")).where(F.col("_n") > split_rows)
    hot = session.written(counts.select("_key", depth.alias("_depth")), "hot-keys")
    deepest = hot.agg(F.max("_depth")).first()[0]
    if deepest is None:
        return None

    def quantiles(level: int) -> Column:
        shares = ",".join(str(i / 2**level) for i in range(1, 2**level))
        micros = F.when(F.col("_depth") == level, F.unix_micros("_ts"))
        return F.percentile_approx(micros, F.split(F.lit(shares), ",").cast("array<double>"), 2 ** (level + 2))

    levels = [quantiles(level) for level in range(1, deepest + 1)]
    cuts = keys.join(F.broadcast(hot), "_key").groupBy("_key").agg(F.coalesce(*levels, F.lit(None)).alias("_cuts"))
    return Cuts(session.written(cuts, "hot-key-cuts"), deepest)
