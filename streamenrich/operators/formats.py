"""Decoding by a format that is passed in, such as one that a mended decoder would follow.

:func:`decode` keeps every input row and adds the typed fields plus an
``error`` column: null for a valid message, else the first rule it breaks,
in this order:

``malformed``
    tombstone, empty text, or no strict JSON object at the start of the text;
``unknown_field``
    a field outside a closed format;
``missing_required``
    a required field missing or JSON null;
``bad_type``
    a field of a JSON type the rules reject;
``out_of_range``
    an integer beyond the format's range.

A lenient format accepts integers written as strings, fractions or exponents
(truncated toward zero) and texts written as numbers or booleans. A strict one
accepts integer tokens and strings only. Everything is a built-in expression;
no Python runs per row.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.functions import json_fields as jf
from streamenrich.functions.text import payload_text
from streamenrich.operators.decode import BAD_TYPE, MALFORMED, MISSING_REQUIRED, OUT_OF_RANGE, UNKNOWN_FIELD

@dataclass(frozen=True)
class Format:
    """The fields a message has, and how strictly they are read. Integers are required, texts are not."""

    integers: tuple[str, ...]
    texts: tuple[str, ...]
    closed: bool = True
    lenient: bool = True
    bits: int = 64

    @property
    def fields(self) -> tuple[str, ...]:
        return self.integers + self.texts


UPDATE = Format(("number",), ("guid",))
REQUEST = Format(("num1", "num2"), ("corr_id", "timestamp"))
SUM_REQUEST = Format(("num1", "num2"), ("corr_id",), closed=False, lenient=False, bits=32)


def _any(conditions: list[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def _missing(f: Column) -> Column:
    return f["kind"].isin(jf.MISSING, jf.NULL)


def _bad_integer(f: Column, lenient: bool) -> Column:
    if not lenient:
        return f["kind"] != jf.INTEGER
    return f["kind"].isin(jf.BOOLEAN, jf.OBJECT, jf.ARRAY) | ((f["kind"] == jf.STRING) & ~f["text"].rlike(jf.INTEGER_TEXT))


def _bad_text(f: Column, lenient: bool) -> Column:
    return f["kind"].isin(jf.OBJECT, jf.ARRAY) if lenient else ~f["kind"].isin(jf.STRING, jf.NULL, jf.MISSING)


def _out_of_range(f: Column, bits: int) -> Column:
    if bits == 64:
        return f["long"].isNull()
    return f["long"].isNull() | ~f["long"].between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def decode(messages: DataFrame, payload: str, form: Format) -> DataFrame:
    """Add the typed fields of ``form`` and ``error``; the fields of an invalid message are null.

    Integers of a lenient format come with ``<name>_form``, the kind of token
    they were written as. A null payload (a tombstone) is malformed.
    """
    df = messages.withColumn("_text", payload_text(F.col(payload)))
    df = df.withColumn("_json", jf.parse(F.col("_text")))
    # Each field's parts are computed once as columns, then combined.
    parts = []
    for name in form.fields:
        for part, expr in jf.field_parts(F.col("_json"), name).items():
            df = df.withColumn(f"_{part}_{name}", expr)
            parts.append(f"_{part}_{name}")
    odd = {name: jf.odd_number(F.col(f"_schema_{name}"), F.col(f"_text_{name}"), F.col("_text")) for name in form.fields}
    df = df.withColumn("_tokens", F.when(_any(list(odd.values())), jf.parse_numbers_as_text(F.col("_text"))))
    for name in form.fields:
        df = df.withColumn(f"_token_{name}", F.when(odd[name], F.try_variant_get("_tokens", f"$.{name}", "string")))
    for name in form.fields:
        df = df.withColumn(f"_f_{name}", jf.field_from(*(F.col(f"_{part}_{name}") for part in ("schema", "text", "long", "token"))))
        parts += [f"_token_{name}", f"_f_{name}"]
    integers, texts = ({name: F.col(f"_f_{name}") for name in names} for names in (form.integers, form.texts))

    error = F.when(F.col(payload).isNull() | ~jf.is_object(F.col("_text"), F.col("_json")), F.lit(MALFORMED))
    if form.closed:
        error = error.when(F.size(jf.unknown_keys(F.col("_text"), list(form.fields))) > 0, F.lit(UNKNOWN_FIELD))
    bad = [_bad_integer(f, form.lenient) for f in integers.values()] + [_bad_text(f, form.lenient) for f in texts.values()]
    error = (
        error.when(_any([_missing(f) for f in integers.values()]), F.lit(MISSING_REQUIRED))
        .when(_any(bad), F.lit(BAD_TYPE))
        .when(_any([_out_of_range(f, form.bits) for f in integers.values()]), F.lit(OUT_OF_RANGE))
    )
    df = df.withColumn("error", error)
    valid = F.col("error").isNull()
    for name, f in integers.items():
        df = df.withColumn(name, F.when(valid, f["long"]).cast("bigint" if form.bits == 64 else "int"))
        if form.lenient:
            df = df.withColumn(f"{name}_form", f["kind"])
    for name, f in texts.items():
        # A string as it is, a number or boolean as its JSON text, null or missing as null.
        df = df.withColumn(name, F.when(valid & ~_missing(f), f["text"]))
    return df.drop("_text", "_json", "_tokens", *parts)
