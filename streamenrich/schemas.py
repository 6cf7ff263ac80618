"""Fixed schemas of the landed inputs and of the typed records.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed records of the update topic.
TOPIC_UPDATES = StructType(
    [
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("record_key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("produced_at", TimestampType(), False),
        StructField("arrived_at", TimestampType(), False),
    ]
)

# Deliveries from the enrich service's request queue.
REQUEST_DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType(), False),
        StructField("arrived_at", TimestampType(), False),
        StructField("consumer_tag", StringType(), False),
        StructField("redelivered", BooleanType(), False),
        StructField("correlation_id", StringType(), True),
        StructField("body", BinaryType(), False),
    ]
)

# Deliveries from the adding service's request queue.
SUM_DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType(), False),
        StructField("arrived_at", TimestampType(), False),
        StructField("redelivered", BooleanType(), False),
        StructField("body", BinaryType(), False),
    ]
)

# Key state saved by an earlier run.
STATE_SNAPSHOT = StructType(
    [
        StructField("number", LongType(), False),
        StructField("guid", StringType(), True),
        StructField("saved_at", TimestampType(), False),
    ]
)

# Typed records produced by the decoders.
UPDATE = StructType(
    [
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("number", LongType(), True),
        StructField("guid", StringType(), True),
    ]
)

REQUEST = StructType(
    [
        StructField("delivery_id", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("num1", LongType(), True),
        StructField("num2", LongType(), True),
        StructField("corr_id", StringType(), True),
        StructField("timestamp", StringType(), True),
    ]
)

SUM_REQUEST = StructType(
    [
        StructField("delivery_id", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("num1", IntegerType(), True),
        StructField("num2", IntegerType(), True),
        StructField("corr_id", StringType(), True),
    ]
)

# Key-state table: one row per key, the value it holds and when it was set.
STATE = StructType(
    [
        StructField("number", LongType(), False),
        StructField("guid", StringType(), True),
        StructField("updated_at", TimestampType(), True),
    ]
)

REPLY = StructType(
    [
        StructField("delivery_id", LongType(), True),
        StructField("value", StringType(), True),
    ]
)

TABLES = {
    "topic_updates": TOPIC_UPDATES,
    "request_deliveries": REQUEST_DELIVERIES,
    "sum_deliveries": SUM_DELIVERIES,
    "state_snapshot": STATE_SNAPSHOT,
}
