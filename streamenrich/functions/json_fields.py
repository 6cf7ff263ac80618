"""Reading fields of a JSON message without losing their token type.

A body is parsed once into a ``VARIANT``. The parser is strict (double
quotes only, no raw control characters, no NaN, no leading zeros), stops at
the end of the first value so that trailing text is ignored, and keeps the
last occurrence of a repeated field (``spark.sql.variant.allowDuplicateKeys``,
set by :func:`streamenrich.session.prepare`).

A variant keeps a number's value but not how it was written: ``1.50`` comes
back as ``1.5`` and ``1e2`` as ``100.0``, and long tokens are rounded. Messages
with such numbers are parsed a second time with every number in quotes, which
gives the tokens as they stand in the message. :func:`field_from` reads one
field as a struct of its token kind, its value as a 64-bit integer where it
has one, and its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token kinds of a field.
MISSING = "missing"
NULL = "null"
INTEGER = "integer"  # number token without point or exponent
FRACTION = "fraction"  # number token with a point and no exponent
EXPONENT = "exponent"  # number token with an exponent
STRING = "string"
BOOLEAN = "boolean"
OBJECT = "object"
ARRAY = "array"

# A string holding an integer: optional minus sign, ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"

JSON_WHITESPACE_THEN_OBJECT = r"^[ \t\n\r]*\{"

# Everything before a number token outside strings, and the token.
NUMBER_AFTER_OTHERS = r'(?s)\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'

LONG_DIGITS = 19
FAR_EXPONENT = 10**12  # stands for any exponent with more digits


def parse(text: Column) -> Column:
    """The first JSON value of ``text`` as a variant; null when it is not strict JSON."""
    return F.try_parse_json(text)


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text starts, after whitespace, with a complete strict JSON object."""
    return parsed.isNotNull() & text.rlike(JSON_WHITESPACE_THEN_OBJECT)


def keys(text: Column) -> Column:
    """Field names of the object at the start of ``text`` (a streaming scan; no values are built)."""
    return F.json_object_keys(text)


def unknown_keys(text: Column, allowed: list[str]) -> Column:
    """Field names outside ``allowed``, each once; only meaningful where the text parsed."""
    return F.array_except(keys(text), F.array(*[F.lit(k) for k in allowed]))


def field_parts(parsed: Column, name: str) -> dict[str, Column]:
    """The expressions a field is read with; add them as columns once, then call :func:`field_from`."""
    path = f"$.{name}"
    schema = F.schema_of_variant(F.variant_get(parsed, path, "variant"))
    return {
        "schema": schema,
        "text": F.try_variant_get(parsed, path, "string"),
        # Casting a string inside a variant is slow; those that hold an integer are cast from their text.
        "long": F.when(schema != "STRING", F.try_variant_get(parsed, path, "bigint")),
    }


def number_token(schema: Column, text: Column, message: Column, name: str) -> Column:
    """The token of a field whose number the variant may show otherwise than ``message`` has it, else null.

    Few messages have such fields; only those are parsed again, with every number in quotes.
    """
    minus_zero = (schema == "BIGINT") & (text == "0") & message.contains("-0")
    quoted = F.try_parse_json(F.regexp_replace(message, NUMBER_AFTER_OTHERS, '$1"$2"'))
    return F.when(schema.rlike("^(DECIMAL|DOUBLE|FLOAT)") | minus_zero, F.try_variant_get(quoted, f"$.{name}", "string"))


def odd_number(schema: Column, text: Column, message: Column) -> Column:
    """Whether the variant may show a field's number otherwise than ``message`` has it: fractions, exponents, wide numbers, -0."""
    minus_zero = (text == "0") & (schema == "BIGINT") & message.contains("-0")
    return F.coalesce(schema.startswith("D") | (schema == "FLOAT") | minus_zero, F.lit(False))


def parse_numbers_as_text(message: Column) -> Column:
    """The message as a variant whose numbers are strings, as they are written."""
    return F.try_parse_json(F.regexp_replace(message, NUMBER_AFTER_OTHERS, '$1"$2"'))


def truncated(token: Column) -> Column:
    """A number token as a 64-bit integer, truncated toward zero exactly; null when it does not fit."""
    fraction = F.regexp_extract(token, r"\.([0-9]+)", 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(token, "^-?([0-9]+)", 1), fraction), "^0+", "")
    minus, power = (F.regexp_extract(token, "[eE][+]?(-?)0*([0-9]*)$", part) for part in (1, 2))
    size = F.when(power == "", F.lit(0)).when(F.length(power) > 12, F.lit(FAR_EXPONENT)).otherwise(power.try_cast("bigint"))
    exponent = F.when(minus == "-", -size).otherwise(size)
    # How many digits stand before the point once the exponent is applied.
    whole = F.length(digits) - F.length(fraction) + exponent
    value = F.rpad(digits, F.least(whole, F.lit(LONG_DIGITS)).cast("int"), F.lit("0"))
    return (
        F.when((digits == "") | (whole <= 0), F.lit(0).cast("bigint"))
        .when(whole <= LONG_DIGITS, F.concat(F.regexp_extract(token, "^-?", 0), value).try_cast("bigint"))
    )


def field_from(schema: Column, text: Column, numeric: Column, token: Column) -> Column:
    """One field as ``struct<kind string, text string, long bigint>``.

    ``schema`` is the field's variant schema (null when the field is
    missing), ``text`` its value cast to string, ``numeric`` its value cast
    to a 64-bit integer, ``token`` its number token where the variant may
    show it otherwise, else null. ``kind`` is the token kind; ``text`` is the
    field's string, or the JSON text of a number or boolean; ``long`` is the
    value as a signed 64-bit integer: integers as they are, fractions and
    exponents truncated toward zero, strings only when they hold an integer;
    null when it does not fit.
    """
    kind = (
        F.when(schema.isNull(), F.lit(MISSING))
        .when(schema == "VOID", F.lit(NULL))
        .when(token.rlike("[eE]"), F.lit(EXPONENT))
        .when(token.contains("."), F.lit(FRACTION))
        .when(token.isNotNull() | schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(INTEGER))
        .when(schema == "STRING", F.lit(STRING))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN))
        .when(schema.startswith("ARRAY"), F.lit(ARRAY))
        .otherwise(F.lit(OBJECT))
    )
    # Strings holding an integer are cast exactly; the cast gives null beyond 64 bits.
    is_string = schema == "STRING"
    long_value = (
        # The lambda names the token once, so that a filter pushed below the decoding stays small.
        F.when(token.isNotNull(), F.transform(F.array(token), truncated)[0])
        .when(is_string & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
        .when(~is_string, numeric)
    )
    return F.struct(kind.alias("kind"), F.coalesce(token, text).alias("text"), long_value.alias("long"))
