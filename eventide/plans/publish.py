"""Publishing jobs: results as keyed topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.enrichment import ENRICHED_COLUMNS, PAYMENT_RATE_ENRICHMENT_SQL, payment_rate_enrichment
from eventide.plans.ingest import REPUBLISH_SCHEMA, REPUBLISH_SCHEMA_ID, rate_frames
from eventide.plans.ordering import TRAILING_INTENT_EVENT_COUNT_SQL, trailing_intent_event_count
from eventide.functions.text import envelope_schema
from eventide.sinks.messages import json_append, text_append
from eventide.sources.avro import RATE_SCHEMAS, decode_frames, encode_frames

IDENTITY = ["src_partition", "src_offset"]


def trailing_count_text_messages(spark: SparkSession, tables: str, window_minutes: int = 60) -> DataFrame:
    """Trailing intent counts as ``payment_intent_id,event_count`` text keyed by the intent."""
    counts = trailing_intent_event_count(spark, tables, window_minutes)
    return text_append(counts, ["payment_intent_id", "event_count"], 0, carry=IDENTITY)


ENVELOPE_FIELDS = ["event_id", "merchant_account_id", "created_at", "currency", "rate_time",
                   "rate_source", "mid", "inverse"]


def enriched_json_append_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Rate-enriched payment events as JSON envelopes keyed by event id."""
    rows = payment_rate_enrichment(spark, tables).select(*ENRICHED_COLUMNS)
    texts = {"rate_time": F.date_format("rate_time", "yyyy-MM-dd HH:mm:ss.SSS")}
    return json_append(rows, ENVELOPE_FIELDS, 0, carry=IDENTITY, texts=texts)


def check_topics(source: str, sink: str) -> None:
    """A job may not write to the topic it reads."""
    if source == sink:
        raise ValueError(f"job reads and writes the same topic {source!r}")


def republish_frames(frames: DataFrame) -> DataFrame:
    """Decodable rate frames re-encoded with the writer schema that carries every field."""
    dec = decode_frames(frames, RATE_SCHEMAS, by_id=True)
    enc = encode_frames(dec, REPUBLISH_SCHEMA, REPUBLISH_SCHEMA_ID, ["rate", "currency", "time", "source"])
    return enc.select(*IDENTITY, "msg_key", "msg_value")


def rate_frames_republish(spark: SparkSession, tables: str, source_topic: str = "rate_frames",
                          sink_topic: str = "rate_frames_republished") -> DataFrame:
    """Every decodable Avro rate republished as an Avro frame to another topic."""
    check_topics(source_topic, sink_topic)
    return republish_frames(rate_frames(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRAILING_COUNT_TEXT_MESSAGES_SQL = f"""
SELECT src_partition, src_offset, payment_intent_id AS msg_key,
  coalesce(payment_intent_id, 'null') || ',' || event_count AS msg_value
FROM ({TRAILING_INTENT_EVENT_COUNT_SQL})
"""


def _envelope_sql(fields: list[tuple[str, str]], retract: str | None = None) -> str:
    """DuckDB text of a JSON envelope; ``fields`` pairs names with text expressions."""
    header = envelope_schema([n for n, _ in fields], retract is not None).replace("'", "''")
    parts = []
    if retract is not None:
        parts.append(f"""'"retractFlag":' || CASE WHEN {retract} THEN '"true"' ELSE '"false"' END""")
    for n, e in fields:
        parts.append(f"""'"{n}":' || CAST(to_json(coalesce(CAST({e} AS VARCHAR), 'null')) AS VARCHAR)""")
    return "'{\"schema\":" + header + ",\"payload\":{' || " + " || ',' || ".join(parts) + " || '}}'"


ENRICHED_JSON_APPEND_MESSAGES_SQL = f"""
SELECT src_partition, src_offset, event_id AS msg_key,
  {_envelope_sql([("event_id", "event_id"), ("merchant_account_id", "merchant_account_id"),
                  ("created_at", "created_at"), ("currency", "currency"),
                  ("rate_time", "strftime(rate_time, '%Y-%m-%d %H:%M:%S.%g')"), ("rate_source", "rate_source"),
                  ("mid", "mid"), ("inverse", "inverse")])} AS msg_value
FROM ({PAYMENT_RATE_ENRICHMENT_SQL})
"""
