"""Bounded-memory summaries that merge across tasks.

:func:`frequent_items` is the Misra-Gries heavy-hitters summary: each task
folds its rows into at most ``counters`` (key, count) pairs, decrementing
all counts when the summary overflows, and the per-task summaries are then
summed per key with an ordinary aggregation. Every reported count is below
the true count by at most ``N / (counters + 1)`` and every key above that
share is reported.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so that
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(counts: dict, batch_counts, counters: int) -> dict:
    for key, n in batch_counts.items():
        counts[key] = counts.get(key, 0) + int(n)
    if len(counts) > counters:
        ordered = sorted(counts.values(), reverse=True)
        cut = ordered[counters]
        counts = {k: v - cut for k, v in counts.items() if v > cut}
    return counts


def frequent_items(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Merged Misra-Gries summary of ``column``: rows ``item, count`` (lower bounds)."""
    item_type = df.schema[column].dataType.simpleString()

    def summarize(batches):
        import pandas as pd

        counts: dict = {}
        for batch in batches:
            values = batch[column].dropna()
            if len(values):
                counts = _fold(counts, values.value_counts(), counters)
        yield pd.DataFrame({"item": list(counts.keys()), "count": list(counts.values())})

    per_task = df.select(column).mapInPandas(summarize, f"item {item_type}, count long")
    return per_task.groupBy("item").agg(F.sum("count").alias("count"))
