"""Fail-fast mode: answer messages in arrival order and stop at the first invalid one.

In this mode the services handle errors strictly: one malformed message,
wrong type or null operand stops the job, and nothing after it is answered.
Here the stop point is found with one aggregation over the validated
messages (the minimum of an ordering struct among invalid ones), the
replies before it are written, and :class:`JobStopped` is raised naming the
failing message. Callers that want the partial output catch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class JobStopped(RuntimeError):
    """Raised after the replies before the first invalid message were written."""

    def __init__(self, source: str, message: dict, replies_path: str):
        self.source = source
        self.message = message
        self.replies_path = replies_path
        super().__init__(f"stopped at the first invalid {source} message: {message}; replies before it in {replies_path}")


def first_invalid(messages: DataFrame, order: list[str], describe: list[str]) -> dict | None:
    """The invalid message that comes first by ``order``, as a dict, or None.

    ``messages`` carry an ``error`` column. The aggregation is partial per
    input split, so only one row per task reaches the final reduce.
    """
    first = (
        messages.where(F.col("error").isNotNull())
        .agg(F.min(F.struct(*[F.col(c) for c in order + describe + ["error"]])).alias("m"))
        .first()
    )
    if first is None or first["m"] is None:
        return None
    return first["m"].asDict()


def before(ordering: list[str], cutoff: dict | None) -> F.Column:
    """Rows whose ordering struct is strictly smaller than the cutoff's."""
    if cutoff is None:
        return F.lit(True)
    mine = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(ordering)])
    theirs = F.struct(*[F.lit(cutoff[c]).alias(f"k{i}") for i, c in enumerate(ordering)])
    return mine < theirs
