"""Integer addition that wraps like two's-complement machine arithmetic.

The adding service sums 32-bit integers and the enrich service 64-bit ones;
both answer an overflowing sum wrapped, not as an error. ANSI mode makes
``+`` throw on overflow, so the exact sum is taken in a wider type and
folded back into range.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 2**32
_TWO_31 = 2**31
_TWO_64 = 2**64
_TWO_63 = 2**63


def _dec(value: int, precision: int = 20) -> Column:
    return F.lit(Decimal(value)).cast(f"decimal({precision},0)")


def exact_sum_int32(a: Column, b: Column) -> Column:
    """The true sum of two 32-bit integers, as BIGINT."""
    return a.cast("bigint") + b.cast("bigint")


def sum_int32(a: Column, b: Column) -> Column:
    """``a + b`` wrapped to signed 32 bits."""
    exact = exact_sum_int32(a, b)
    return (F.pmod(exact + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def exact_sum_int64(a: Column, b: Column) -> Column:
    """The true sum of two 64-bit integers, as DECIMAL(20,0)."""
    return (a.cast("decimal(20,0)") + b.cast("decimal(20,0)")).cast("decimal(20,0)")


def sum_int64(a: Column, b: Column) -> Column:
    """``a + b`` wrapped to signed 64 bits."""
    exact = exact_sum_int64(a, b)
    big = _dec(_TWO_64, 21)
    wrapped = (
        F.when(exact > _dec(_TWO_63 - 1), exact - big)
        .when(exact < _dec(-_TWO_63), exact + big)
        .otherwise(exact)
    )
    return wrapped.cast("bigint")


def overflows_int32(a: Column, b: Column) -> Column:
    exact = exact_sum_int32(a, b)
    return (exact < F.lit(-_TWO_31)) | (exact > F.lit(_TWO_31 - 1))


def overflows_int64(a: Column, b: Column) -> Column:
    exact = exact_sum_int64(a, b)
    return (exact < _dec(-_TWO_63)) | (exact > _dec(_TWO_63 - 1))
