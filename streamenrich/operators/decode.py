"""Decoding and validation of the three message inputs.

Each decoder keeps every input row and adds the typed fields plus an
``error`` column: null for a valid message, else the first rule it breaks,
in this order:

``malformed``
    tombstone, empty text, or no strict JSON object at the start of the text;
``unknown_field``
    a field outside a closed schema (never for the adding service, whose
    schema is open);
``missing_required``
    a required field missing or JSON null;
``bad_type``
    a field of a JSON type the rules reject;
``out_of_range``
    an integer beyond signed 64 bits, or 32 bits for the adding service.

The update and request decoders are lenient about numbers (strings holding
an integer, fractions and exponents are accepted and truncated toward zero)
and strict about field names. The adding service's decoder is the opposite:
extra fields are ignored but the three it reads must have exactly the right
JSON type. Everything is a built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.functions import json_fields as jf
from streamenrich.functions.text import payload_text

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
MISSING_REQUIRED = "missing_required"
BAD_TYPE = "bad_type"
OUT_OF_RANGE = "out_of_range"

ERRORS = (MALFORMED, UNKNOWN_FIELD, MISSING_REQUIRED, BAD_TYPE, OUT_OF_RANGE)

UPDATE_FIELDS = ["number", "guid"]
REQUEST_FIELDS = ["num1", "num2", "corr_id", "timestamp"]

FIELD_PARTS = ("schema", "text", "long", "token")

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def _missing(f: Column) -> Column:
    return f["kind"].isin(jf.MISSING, jf.NULL)


def _lenient_bad(f: Column) -> Column:
    """A lenient integer field of a type that cannot become an integer."""
    return f["kind"].isin(jf.BOOLEAN, jf.OBJECT, jf.ARRAY) | (
        (f["kind"] == jf.STRING) & ~f["text"].rlike(jf.INTEGER_TEXT)
    )


def _text_bad(f: Column) -> Column:
    """A free-text field given as an object or array."""
    return f["kind"].isin(jf.OBJECT, jf.ARRAY)


def _text_value(f: Column) -> Column:
    """String as it is; number or boolean as its JSON text; null or missing as null."""
    return F.when(~_missing(f) & ~_text_bad(f), f["text"])


def _parsed(df: DataFrame, payload: str, fields: list[str]) -> DataFrame:
    """Add ``_text``, ``_json``, ``_is_object`` and one ``_f_<name>`` struct per field."""
    out = df.withColumn("_text", payload_text(F.col(payload)))
    out = out.withColumn("_json", jf.parse(F.col("_text")))
    out = out.withColumn("_is_object", jf.is_object(F.col("_text"), F.col("_json")))
    # Each field's parts are computed once as columns, then combined.
    for name in fields:
        for part, expr in jf.field_parts(F.col("_json"), name).items():
            out = out.withColumn(f"_{part}_{name}", expr)
    for name in fields:
        token = jf.number_token(F.col(f"_schema_{name}"), F.col(f"_text_{name}"), F.col("_text"), name)
        out = out.withColumn(f"_token_{name}", token)
    for name in fields:
        parts = [F.col(f"_{part}_{name}") for part in FIELD_PARTS]
        out = out.withColumn(f"_f_{name}", jf.field_from(*parts))
    return out


def _drop_work(df: DataFrame, fields: list[str]) -> DataFrame:
    parts = [f"_{p}_{n}" for n in fields for p in FIELD_PARTS]
    return df.drop("_text", "_json", "_is_object", *[f"_f_{n}" for n in fields], *parts)


def decode_updates(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode update bodies ``{"number", "guid"}`` into ``number`` and ``guid``.

    ``number`` is required and lenient; ``guid`` is free text. The schema is
    closed. A null body (a tombstone) is malformed.
    """
    df = _parsed(records, value_col, UPDATE_FIELDS)
    number, guid = F.col("_f_number"), F.col("_f_guid")
    unknown = F.size(jf.unknown_keys(F.col("_text"), UPDATE_FIELDS)) > 0
    error = (
        F.when(F.col(value_col).isNull() | ~F.col("_is_object"), F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(_missing(number), F.lit(MISSING_REQUIRED))
        .when(_lenient_bad(number) | _text_bad(guid), F.lit(BAD_TYPE))
        .when(number["long"].isNull(), F.lit(OUT_OF_RANGE))
    )
    df = df.withColumn("error", error)
    df = df.withColumn("number", F.when(F.col("error").isNull(), number["long"]))
    df = df.withColumn("guid", F.when(F.col("error").isNull(), _text_value(guid)))
    df = df.withColumn("number_form", number["kind"])
    return _drop_work(df, UPDATE_FIELDS)


def decode_requests(deliveries: DataFrame, body_col: str = "body") -> DataFrame:
    """Decode enrich requests ``{"num1", "num2", "corr_id", "timestamp"}``.

    ``num1`` and ``num2`` are required and lenient; ``corr_id`` and
    ``timestamp`` are free text (``timestamp`` is never parsed). The schema
    is closed. ``num1_form`` and ``num2_form`` record the token kind each
    number was written as.
    """
    df = _parsed(deliveries, body_col, REQUEST_FIELDS)
    n1, n2 = F.col("_f_num1"), F.col("_f_num2")
    cid, ts = F.col("_f_corr_id"), F.col("_f_timestamp")
    unknown = F.size(jf.unknown_keys(F.col("_text"), REQUEST_FIELDS)) > 0
    error = (
        F.when(F.col(body_col).isNull() | ~F.col("_is_object"), F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(_missing(n1) | _missing(n2), F.lit(MISSING_REQUIRED))
        .when(_lenient_bad(n1) | _lenient_bad(n2) | _text_bad(cid) | _text_bad(ts), F.lit(BAD_TYPE))
        .when(n1["long"].isNull() | n2["long"].isNull(), F.lit(OUT_OF_RANGE))
    )
    valid = F.col("error").isNull()
    df = df.withColumn("error", error)
    df = (
        df.withColumn("num1", F.when(valid, n1["long"]))
        .withColumn("num2", F.when(valid, n2["long"]))
        .withColumn("corr_id", F.when(valid, _text_value(cid)))
        .withColumn("timestamp", F.when(valid, _text_value(ts)))
        .withColumn("num1_form", n1["kind"])
        .withColumn("num2_form", n2["kind"])
    )
    return _drop_work(df, REQUEST_FIELDS)


def decode_sum_requests(deliveries: DataFrame, body_col: str = "body") -> DataFrame:
    """Pick ``num1``, ``num2`` and ``corr_id`` from an open-schema body.

    The numbers must be JSON integer tokens within signed 32 bits (no quotes,
    fraction or exponent); ``corr_id`` must be a string, null or absent.
    Every other field is ignored whatever its type.
    """
    fields = ["num1", "num2", "corr_id"]
    df = _parsed(deliveries, body_col, fields)
    n1, n2, cid = F.col("_f_num1"), F.col("_f_num2"), F.col("_f_corr_id")

    def not_integer(f: Column) -> Column:
        return f["kind"] != jf.INTEGER

    def out_of_int32(f: Column) -> Column:
        return f["long"].isNull() | (f["long"] < F.lit(_INT32_MIN)) | (f["long"] > F.lit(_INT32_MAX))

    error = (
        F.when(F.col(body_col).isNull() | ~F.col("_is_object"), F.lit(MALFORMED))
        .when(_missing(n1) | _missing(n2), F.lit(MISSING_REQUIRED))
        .when(not_integer(n1) | not_integer(n2) | ~cid["kind"].isin(jf.STRING, jf.NULL, jf.MISSING), F.lit(BAD_TYPE))
        .when(out_of_int32(n1) | out_of_int32(n2), F.lit(OUT_OF_RANGE))
    )
    valid = F.col("error").isNull()
    df = df.withColumn("error", error)
    df = (
        df.withColumn("num1", F.when(valid, n1["long"]).cast("int"))
        .withColumn("num2", F.when(valid, n2["long"]).cast("int"))
        .withColumn("corr_id", F.when(valid & (cid["kind"] == jf.STRING), cid["text"]))
    )
    return _drop_work(df, fields)


def validated(decoded: DataFrame, on_error: str = "flag", describe: list[str] | None = None) -> DataFrame:
    """Apply an error policy to decoded messages.

    ``"flag"`` returns every row with its ``error`` column (for quarantine).
    ``"fail"`` makes the job fail when any row is invalid, as the services do
    in their strict mode: the check is a filter that raises inside the plan, so column
    pruning cannot skip it, and the error names the message by ``describe``
    columns. The surviving rows are the valid ones.
    """
    if on_error == "flag":
        return decoded
    if on_error != "fail":
        raise ValueError(f"on_error must be 'flag' or 'fail', not {on_error!r}")
    label = F.concat_ws(
        " ",
        F.lit("invalid message:"),
        F.col("error"),
        *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in (describe or [])],
    )
    check = F.when(F.col("error").isNotNull(), F.raise_error(label)).otherwise(F.lit(True)).cast("boolean")
    return decoded.where(check)
