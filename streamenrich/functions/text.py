"""Message bodies as text.

Brokers deliver bytes. Bodies are read as UTF-8, and every maximal invalid
byte subsequence becomes one U+FFFD, the substitution Unicode recommends, so
a stray byte inside a string field spoils only that field's text.
All functions are built-in column expressions and run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"
# The UTF-8 bytes of U+FFFD (EF BF BD) read one byte per character.
REPLACEMENT_BYTES_LATIN1 = "ï¿½"


def payload_text(body: Column) -> Column:
    """Body bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def text_payload(text: Column) -> Column:
    """Text as UTF-8 bytes, for publishing."""
    return text.cast("binary")


def is_valid_utf8(body: Column) -> Column:
    return F.is_valid_utf8(body.cast("string"))


def _count(haystack: Column, needle: str) -> Column:
    return (F.length(haystack) - F.length(F.replace(haystack, F.lit(needle), F.lit("")))) / F.lit(
        len(needle)
    )


def replaced_sequences(body: Column) -> Column:
    """How many U+FFFD the repair inserts into ``body``.

    Characters U+FFFD that the sender encoded properly (bytes EF BF BD) are
    not counted; a valid sequence is never absorbed into an invalid one, so
    the difference of the two counts is exact.
    """
    repaired = _count(payload_text(body), REPLACEMENT)
    original = _count(F.decode(body, "ISO-8859-1"), REPLACEMENT_BYTES_LATIN1)
    return (repaired - original).cast("int")
