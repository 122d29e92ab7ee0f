"""Declared schemas of the input tables and of the JSON event payload.

Nothing is inferred from data: every reader passes one of these schemas.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DoubleType,
)

# One temperature reading: sensor id, event time (epoch ms), degrees Fahrenheit, source offset.
READINGS = StructType(
    [
        StructField("id", StringType()),
        StructField("timestamp", LongType()),
        StructField("temperature", DoubleType()),
        StructField("seq", LongType()),
    ]
)

# The global smoke-level control feed: event time (epoch ms), 'LOW' or 'HIGH', source offset.
SMOKE_LEVELS = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("level", StringType()),
        StructField("seq", LongType()),
    ]
)

# Gate switches: sensor id, switch time (epoch ms), open duration (ms), source offset.
SWITCHES = StructType(
    [
        StructField("id", StringType()),
        StructField("timestamp", LongType()),
        StructField("duration_ms", LongType()),
        StructField("seq", LongType()),
    ]
)

# Integer triples for keyed running totals, with their source offset.
TRIPLES = StructType(
    [
        StructField("f0", IntegerType()),
        StructField("f1", IntegerType()),
        StructField("f2", IntegerType()),
        StructField("seq", LongType()),
    ]
)

# Raw message-topic records as a consumer reads them; value is one JSON event as text.
TOPIC_RECORDS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", StringType()),
    ]
)

# The JSON event: ids are strings, eventTime is epoch seconds, params maps names to strings.
EVENT_FIELDS = ["app", "channel", "deviceId", "sessionId", "eventId", "eventTime", "eventName", "params"]

EVENT = StructType(
    [
        StructField("app", StringType()),
        StructField("channel", StringType()),
        StructField("deviceId", StringType()),
        StructField("sessionId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventTime", LongType()),
        StructField("eventName", StringType()),
        StructField("params", MapType(StringType(), StringType())),
    ]
)

# Parameters carried by session-start events, then by add-to-cart events.
SESSION_PARAMS = ["userAgent", "deviceInfo", "referrer"]
CART_PARAMS = [
    "quantity",
    "categoryId",
    "categoryName",
    "categoryUrl",
    "sellerId",
    "productId",
    "skuId",
    "price",
    "discountedPrice",
]

TABLES = {
    "readings": READINGS,
    "smoke_levels": SMOKE_LEVELS,
    "switches": SWITCHES,
    "triples": TRIPLES,
    "topic_records": TOPIC_RECORDS,
}
