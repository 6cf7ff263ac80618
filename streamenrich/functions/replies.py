"""Reply texts of the two services, and update messages.

All are compact JSON with a fixed key order and explicit nulls. Strings
are JSON-escaped with non-ASCII characters written as they are, so guid and
corr_id text passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def enriched_reply(result: Column, number: Column, corr_id: Column, guid: Column) -> Column:
    """``{"result":R,"number":N,"corr_id":C,"guid":G}``."""
    return F.to_json(
        F.struct(
            result.cast("bigint").alias("result"),
            number.cast("bigint").alias("number"),
            corr_id.cast("string").alias("corr_id"),
            guid.cast("string").alias("guid"),
        ),
        _KEEP_NULLS,
    )


def sum_reply(corr_id: Column, result: Column) -> Column:
    """``{"corr_id":C,"result":R}``."""
    return F.to_json(
        F.struct(corr_id.cast("string").alias("corr_id"), result.cast("int").alias("result")),
        _KEEP_NULLS,
    )


def update_message(number: Column, guid: Column) -> Column:
    """``{"number":N,"guid":G}``."""
    return F.to_json(F.struct(number.cast("bigint").alias("number"), guid.cast("string").alias("guid")), _KEEP_NULLS)


def served_guid(matched: Column, guid: Column) -> Column:
    """The guid a reply carries: the stored one on a hit (null stays null), "" on a miss.

    ``matched`` tells whether a stored record was found; a stored null guid
    is a hit, unlike a missing record.
    """
    return F.when(matched, guid).otherwise(F.lit(""))
