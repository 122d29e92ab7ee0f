"""JSON events carried by message-topic records: decoding, rejects, strict reads and export.

A record is *accepted* when its value is one JSON object whose ``eventTime`` is absent, null or
a JSON integer and whose ``params`` is absent, null or an object. Unknown fields are ignored,
absent ones are NULL, and non-string ``params`` values become their JSON text. Everything else
(empty value, bad or truncated JSON, ``null``, arrays and other non-objects, a quoted or
fractional ``eventTime``, ``params`` that is not an object) is *rejected*.

Decoding is ``from_json`` with the declared event schema in permissive mode: a record Spark
cannot convert lands in a corrupt-record field, so the split into accepted and rejected rows is
one projection with no Python and no extra pass over the data.

Spark writes a number anew when it turns it into text (``1.50`` becomes ``1.5``). Records that hold
such a number have their ``params`` read a second time, with each number in them marked as a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.functions import time_of_seconds
from tidewatch.sources.schemas import CART_PARAMS, EVENT, EVENT_FIELDS, SESSION_PARAMS

CORRUPT = "_corrupt_record"
DECODED = "_event"

_SCHEMA = StructType([*EVENT.fields, StructField(CORRUPT, StringType())])
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# One JSON object and nothing after it, apart from JSON whitespace.
_ONE_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"
# The same, told from quotes and braces alone, for up to three objects within each other.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INNER = rf"(?:[^\"{{}}]++|{_STRING})*+"
_MIDDLE = rf"(?:[^\"{{}}]++|{_STRING}|\{{{_INNER}\}})*+"
_PLAIN_OBJECT = rf"\A[ \t\r\n]*+\{{(?:[^\"{{}}]++|{_STRING}|\{{{_MIDDLE}\}})*+\}}[ \t\r\n]*+\z"

# A number whose text Spark may change: with a fraction or an exponent, or minus zero.
_CHANGING_NUMBER = r"[:,\[][ \t\r\n]*-?(?:[0-9]+[.eE]|0)"
# Any number outside strings, with what stands between it and the number before.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)'
# A private character that marks a text as a number.
_MARK = "\ue000"

SESSION_TOPIC = "sessionStart"
CART_TOPIC = "addToCart"


def _nothing_after(value: Column) -> Column:
    """Whether a text that starts with a JSON value holds nothing else.

    Spark's JSON functions stop at the end of the first value. Inside an array the value must be
    followed by a comma or a bracket, inside an object by a comma or a brace, so only a text
    without a rest is both an array of one value and an object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return alone & F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()


def _as_written(value: Column) -> Column:
    """The ``params`` of an event with their numbers as they stand in the record."""
    marked = F.regexp_replace(value, _NEXT_NUMBER, f'$1"{_MARK}$2"')
    params = F.from_json(marked, StructType([EVENT["params"]]), _OPTIONS)["params"]
    plain = lambda _, text: F.regexp_replace(F.regexp_replace(text, f'"{_MARK}([^"]*)"', "$1"), f"^{_MARK}", "")
    return F.transform_values(params, plain)


def from_broker(records: DataFrame) -> DataFrame:
    """Topic records as a message broker delivers them, with ``value`` as text instead of bytes.

    Bytes that are not UTF-8 become NULL, which no decoder accepts.
    """
    text = F.col("value").cast("string")
    return records.withColumn("value", F.when(F.is_valid_utf8(text), text))


def with_decoded(records: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded event struct and the ``accepted`` flag to each record.

    The JSON is parsed once per record. Catalyst pushes filters below projections and inlines
    the projected expression into every reference, which would parse each value once per use
    (the acceptance test alone uses it twice). Generating the struct with a one-element
    ``explode`` keeps it in one place: filters on generated columns stay above the generator,
    and the plan stays deterministic, so a lost task recomputes exactly the same rows.
    """
    decoded = F.from_json(F.col(value), _SCHEMA, _OPTIONS)
    v = F.col(value)
    accepted = (
        F.col(DECODED).isNotNull()
        & F.col(f"{DECODED}.{CORRUPT}").isNull()
        & v.isNotNull()
        & (v.rlike(_PLAIN_OBJECT) | (v.rlike(_ONE_OBJECT) & _nothing_after(v)))
    )
    exact = lambda e: e.withField("params", F.when(v.rlike(_CHANGING_NUMBER) & e["params"].isNotNull(), _as_written(v)).otherwise(e["params"]))
    parsed = records.select("*", F.explode(F.transform(F.array(decoded), exact)).alias(DECODED))
    return parsed.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def event_columns() -> list[Column]:
    return [F.col(f"{DECODED}.{name}").alias(name) for name in EVENT_FIELDS]


def decode(records: DataFrame) -> DataFrame:
    """Accepted records as typed events, keyed by ``(topic, partition, offset)``."""
    d = with_decoded(records)
    return d.where("accepted").select("topic", "partition", "offset", *event_columns())


def rejects(records: DataFrame) -> DataFrame:
    """Records that do not decode, with their position and raw value unchanged."""
    d = with_decoded(records)
    return d.where(~F.col("accepted")).select("topic", "partition", "offset", "value")


def strict_topic(records: DataFrame, topic: str) -> DataFrame:
    """Typed read of one topic that fails on the first record that does not decode.

    The check is a ``raise_error`` inside a filter (a filter cannot be pruned away the way an
    unused column can), so a job writing this DataFrame fails before committing any output.
    """
    d = with_decoded(records.where(F.col("topic") == topic))
    guard = F.when(
        ~F.col("accepted"),
        F.raise_error(
            F.concat(
                F.lit(f"undecodable record in topic {topic} at partition "),
                F.col("partition").cast("string"),
                F.lit(", offset "),
                F.col("offset").cast("string"),
            )
        ),
    ).otherwise(F.lit(True))
    cols = [F.col(f"{DECODED}.{n}").alias(n) for n in EVENT_FIELDS if n != "app"]
    return d.where(guard).select(
        *cols, rowtime(f"{DECODED}.eventTime").alias("rowTime")
    )


def to_json_text(events: DataFrame) -> Column:
    """The event as a JSON object with exactly the event fields, NULLs written as null."""
    return F.to_json(
        F.struct(*[F.col(n) for n in EVENT_FIELDS]), {"ignoreNullFields": "false"}
    )


def rowtime(event_time: Column | str = "eventTime") -> Column:
    """Event time: epoch seconds as a UTC timestamp, NULL outside the years 1 to 9999."""
    return time_of_seconds(event_time)


def flat_params(names: list[str] = SESSION_PARAMS + CART_PARAMS) -> list[Column]:
    """One string column per parameter name; NULL when the key is missing or params is NULL."""
    return [F.col("params").getItem(n).alias(n) for n in names]


def session_versions(events: DataFrame) -> DataFrame:
    """Session-start events that can be a session's version: they have a session and a time."""
    return events.where(
        (F.col("topic") == SESSION_TOPIC)
        & F.col("sessionId").isNotNull()
        & F.col("eventTime").isNotNull()
    )


def carts(events: DataFrame) -> DataFrame:
    return events.where(F.col("topic") == CART_TOPIC)
