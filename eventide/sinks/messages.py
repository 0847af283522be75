"""Sinks: rows as keyed topic messages, and the writers that publish them.

Every sink is a DataFrame -> ``(msg_key, msg_value)`` step plus a shared
writer.  The key is the text of the column at ``key_index`` (a null key is
written as null, never a failure).  Value formats:

* text append: ``m1,null``; text retract: ``false,m1,null``;
* JSON envelope with a schema header, optionally with a leading required
  ``retractFlag`` field (``"true"`` for an add);
* a single string column (no key); framed Avro (see ``sources.avro``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import json_envelope, retract_text, row_text

DELIVERY = ("NONE", "AT_LEAST_ONCE", "EXACTLY_ONCE")


def _key(df: DataFrame, fields: list[str], key_index: int):
    if not 0 <= key_index < len(fields):
        raise ValueError(f"key index {key_index} is outside the row's {len(fields)} fields")
    return F.col(f"`{fields[key_index]}`").cast("string")


def text_append(df: DataFrame, fields: list[str], key_index: int = 0, carry: list[str] | None = None) -> DataFrame:
    """Rows as comma text messages."""
    carry = carry or []
    return df.select(*carry, _key(df, fields, key_index).alias("msg_key"),
                     row_text([F.col(f"`{c}`") for c in fields]).alias("msg_value"))


def text_retract(df: DataFrame, fields: list[str], flag: str = "flag", key_index: int = 0,
                 carry: list[str] | None = None) -> DataFrame:
    """Changelog rows as ``true,…``/``false,…`` text messages."""
    carry = carry or []
    return df.select(*carry, _key(df, fields, key_index).alias("msg_key"),
                     retract_text(flag, [F.col(f"`{c}`") for c in fields]).alias("msg_value"))


def json_append(df: DataFrame, fields: list[str], key_index: int = 0, carry: list[str] | None = None,
                texts: dict | None = None) -> DataFrame:
    """Rows as JSON envelopes; ``texts`` overrides how a field becomes text."""
    carry, texts = carry or [], texts or {}
    named = [(c, texts.get(c, F.col(f"`{c}`"))) for c in fields]
    return df.select(*carry, _key(df, fields, key_index).alias("msg_key"),
                     json_envelope(named).alias("msg_value"))


def json_retract(df: DataFrame, fields: list[str], flag: str = "flag", key_index: int = 0,
                 carry: list[str] | None = None) -> DataFrame:
    """Changelog rows as JSON envelopes with a leading ``retractFlag``."""
    carry = carry or []
    named = [(c, F.col(f"`{c}`")) for c in fields]
    return df.select(*carry, _key(df, fields, key_index).alias("msg_key"),
                     json_envelope(named, retract_flag=F.col(flag)).alias("msg_value"))


def read_envelopes(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that ``json_append`` wrote, or ``json_retract`` with a first column ``retractFlag``.

    A text ``null`` reads as null.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    payload = F.from_json("msg_value", T.StructType([T.StructField("payload", texts)]))["payload"]
    rows = messages.select(payload.alias("p"))
    return rows.select(*[F.when(F.col(f"p.`{f.name}`") != "null", F.col(f"p.`{f.name}`")).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def string_messages(df: DataFrame, column: str, carry: list[str] | None = None) -> DataFrame:
    """One string column as keyless messages."""
    carry = carry or []
    return df.select(*carry, F.lit(None).cast("string").alias("msg_key"), F.col(column).alias("msg_value"))


def check_delivery(semantic: str, sink_type: str) -> str:
    """Validate a delivery guarantee for a sink type."""
    s = semantic.upper()
    if s not in DELIVERY:
        raise ValueError(f"unknown delivery semantic {semantic!r}")
    if s == "EXACTLY_ONCE" and sink_type == "kafka":
        raise ValueError("a Kafka sink is at-least-once; use a file or table sink for exactly-once")
    return s


def kafka_records(messages: DataFrame) -> DataFrame:
    """Messages in the columns that Spark's Kafka writer takes."""
    return messages.select(F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))


def write_batch(messages: DataFrame, sink: dict, path: str) -> None:
    """Publish the messages of one micro-batch to a sink as in ``write_stream``.

    Files, which also back a memory sink, go to the folder ``path``; a
    repeated micro-batch replaces them.
    """
    kind = sink["type"]
    if kind == "kafka":
        check_delivery(sink.get("semantic", "AT_LEAST_ONCE"), "kafka")
        (kafka_records(messages).write.format("kafka").option("kafka.bootstrap.servers", sink["servers"])
         .option("topic", sink["topic"]).save())
    elif kind == "console":
        messages.show(truncate=False)
    else:
        messages.write.mode("overwrite").parquet(path)


def write_stream(messages: DataFrame, sink: dict, checkpoint: str) -> StreamingQuery:
    """Start a streaming write of ``(msg_key, msg_value)`` rows.

    ``sink`` has ``type`` (``kafka``, ``parquet``, ``console``, ``memory``)
    and its options: ``servers``/``topic`` for Kafka, ``path`` for files,
    ``name`` for memory, optional ``trigger`` (``'10 seconds'`` or
    ``'available_now'``) and ``mode`` (output mode).  Every query keeps its
    own checkpoint: offsets and state survive a restart.
    """
    kind = sink.get("type", "parquet")
    if kind == "kafka":
        check_delivery(sink.get("semantic", "AT_LEAST_ONCE"), "kafka")
        messages = kafka_records(messages)
    w = messages.writeStream.option("checkpointLocation", checkpoint).outputMode(sink.get("mode", "append"))
    trig = sink.get("trigger", "available_now")
    w = w.trigger(availableNow=True) if trig == "available_now" else w.trigger(processingTime=trig)
    if kind == "kafka":
        return w.format("kafka").option("kafka.bootstrap.servers", sink["servers"]).option(
            "topic", sink["topic"]).start()
    if kind == "console":
        return w.format("console").option("truncate", "false").start()
    if kind == "memory":
        return w.format("memory").queryName(sink["name"]).start()
    if kind == "parquet":
        return w.format("parquet").start(sink["path"])
    raise ValueError(f"unknown sink type {kind!r}")
