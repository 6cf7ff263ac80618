"""Which JSON fields the inputs carry, to notice producers that change their messages.

The enrich service's formats are closed: a new field makes its messages invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import session
from streamenrich.functions import json_fields
from streamenrich.functions.text import payload_text
from streamenrich.operators import dedup, formats
from streamenrich.plans.ingest import spread
from streamenrich.sources import landed


def json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def field_types(messages: DataFrame, payload: str) -> DataFrame:
    """One row per message and top-level field: ``arrived_at, field, json_type``.

    Names have their escapes resolved; of a repeated field the last value
    counts. Messages that are no JSON object are left out.
    """
    spark = messages.sparkSession
    parsed = messages.select("arrived_at", payload_text(F.col(payload)).alias("text"))
    parsed = parsed.withColumn("json", json_fields.parse(F.col("text")))
    objects = parsed.where(json_fields.is_object(F.col("text"), F.col("json"))).select("arrived_at", "json")
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("json").outer()))
    return fields.select("arrived_at", F.col("key").alias("field"), json_type(F.col("value")).alias("json_type"))


def message_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input, field and JSON type: whether the format knows the field, how many messages carry it so, and since when."""
    session.prepare(spark)
    inputs = [
        ("update", dedup.distinct_records(landed.topic_updates(spark, tables_dir)), "value", formats.UPDATE),
        ("request", spread(landed.request_deliveries(spark, tables_dir)), "body", formats.REQUEST),
        ("sum", spread(landed.sum_deliveries(spark, tables_dir)), "body", formats.REQUEST),
    ]
    found = None
    for source, messages, payload, form in inputs:
        counted = field_types(messages, payload).groupBy("field", "json_type").agg(
            F.count(F.lit(1)).alias("messages"), F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at")
        )
        known = F.col("field").isin(*form.fields)
        rows = counted.select(F.lit(source).alias("source"), "field", "json_type", known.alias("known"), "messages", "first_arrived_at", "last_arrived_at")
        found = rows if found is None else found.unionByName(rows)
    return found
