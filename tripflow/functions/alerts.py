"""Decoding of failure notifications: a JSON envelope whose message is itself
JSON or plain text.  Built on Spark's JSON and variant expressions, so decoding
is stateless and works on batch and streaming frames alike."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Setting that decides whether a JSON object may repeat a key.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Path of the notification message inside the envelope.
MESSAGE_PATH = "$.Records[0].Sns.Message"


def message_of(envelope: Column) -> Column:
    """The message string of the envelope's first record; NULL when the envelope
    is not JSON, has no record, or the message is absent or not a string."""
    v = F.try_parse_json(envelope)
    node = F.try_variant_get(v, MESSAGE_PATH, "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"), F.try_variant_get(v, MESSAGE_PATH, "string"))


def _stands_alone(text: Column) -> Column:
    """Whether nothing follows the JSON value that a text begins with.

    Spark's parser stops after the first value, so the text must also parse as the
    only element of an array and as the value of a key.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))
    return listed.isNotNull() & keyed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def _present(parsed: Column, key: str) -> Column:
    """True when the object has `key`, even if its value is JSON null."""
    return F.try_variant_get(parsed, f"$['{key}']", "variant").isNotNull()


def _text(parsed: Column, key: str) -> Column:
    """The value of `key` as text: strings verbatim, other values as JSON text,
    JSON null as NULL."""
    return F.try_variant_get(parsed, f"$['{key}']", "string")


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON expressions analysed within accept objects that repeat a key; the session's setting stays."""
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def decode(notifications: DataFrame, envelope: str) -> DataFrame:
    """`notifications` with alarm_name, reason and status of each one.

    status is bad_envelope, object, non_object or text.  For an object message,
    alarm_name is AlarmName when the key is present (JSON null stays NULL), else
    'Unknown'; reason is AlarmDescription when present, else Reason when present,
    else 'Unknown'.  Plain text gives 'Unknown' for both; the other statuses give
    NULL.  Keys are matched exactly, so an absent key differs from a null one; of a
    repeated key the last value counts.
    """
    message, value, status, unknown = F.col("_message"), F.col("_value"), F.col("status"), F.lit("Unknown")
    with repeated_keys_allowed(notifications.sparkSession):
        # Step by step, so that every message is parsed once however often its value is used.
        parsed = notifications.withColumn("_message", message_of(F.col(envelope))).withColumn("_value", F.try_parse_json(message))
        parsed = parsed.withColumn("_value", F.when(value.isNotNull() & _stands_alone(message), value))
        found = parsed.withColumn(
            "status", F.when(message.isNull(), "bad_envelope").when(value.isNull(), "text")
            .when(F.schema_of_variant(value).startswith("OBJECT"), "object").otherwise("non_object"))
        name = F.when(_present(value, "AlarmName"), _text(value, "AlarmName")).otherwise(unknown)
        reason = (F.when(_present(value, "AlarmDescription"), _text(value, "AlarmDescription"))
                  .when(_present(value, "Reason"), _text(value, "Reason")).otherwise(unknown))
        named = lambda c: F.when(status == "object", c).when(status == "text", unknown)
        out = found.withColumns({"alarm_name": named(name), "reason": named(reason)}).drop("_message", "_value")
    return out
