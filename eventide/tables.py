"""Declared schemas of the payment topics and a reader for stored topic tables.

Schemas are declared, never inferred: a topic's layout is part of the job
spec.  The payment event schema carries a ``pii`` tag in field metadata on
the fields that masking jobs must hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PII_KEY = "pii"

_INSTRUMENT = T.StructType([
    T.StructField("card_brand", T.StringType()),
    T.StructField("card_bin", T.StringType()),
    T.StructField("last4", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("holder_name", T.StringType()),
    T.StructField("expiry_month", T.IntegerType()),
    T.StructField("expiry_year", T.IntegerType()),
])

_DEVICE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("screen_width", T.IntegerType()),
    T.StructField("screen_height", T.IntegerType()),
    T.StructField("time_zone_offset", T.IntegerType()),
])


def _attempt(tag_attempt_id: bool) -> T.StructType:
    meta = {PII_KEY: "hash"} if tag_attempt_id else {}
    return T.StructType([
        T.StructField("payment_attempt_id", T.StringType(), metadata=meta),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("captured_amount", T.StringType()),
        T.StructField("refunded_amount", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("instrument", _INSTRUMENT),
        T.StructField("device", _DEVICE),
        T.StructField("created_at", T.LongType()),
        T.StructField("updated_at", T.LongType()),
    ])


_PRODUCT = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.StringType()),
])

_INTENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("products", T.ArrayType(_PRODUCT)),
    T.StructField("captured_amount", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
])

_REFUND = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("payment_attempt_id", T.StringType()),
    T.StructField("refund_amount", T.StringType()),
    T.StructField("refund_currency", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
])

_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_customer_id", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("created", T.LongType()),
])


def payment_event_schema(tag_pii: bool = True) -> T.StructType:
    """The payment event topic as decoded rows, with message identity.

    With ``tag_pii`` the nested ``attempt.payment_attempt_id`` carries the
    ``pii: hash`` tag; the top-level and refund fields of that name do not.
    """
    return T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("merchant_account_id", T.StringType()),
        T.StructField("merchant_request_id", T.StringType()),
        T.StructField("payment_intent_id", T.StringType()),
        T.StructField("payment_attempt_id", T.StringType()),
        T.StructField("payment_directive_id", T.StringType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("live_mode", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempt", _attempt(tag_pii)),
        T.StructField("intent", _INTENT),
        T.StructField("refund", _REFUND),
        T.StructField("customer", _CUSTOMER),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ])


EVENT_ACK_SCHEMA = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("acked_at", T.TimestampType()),
    T.StructField("processor", T.StringType()),
    T.StructField("response_code", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

LINE_TOPIC_SCHEMA = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FRAME_TOPIC_SCHEMA = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

CONTACT_CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version_ts", T.TimestampType()),
])

TOPIC_SCHEMAS = {
    "payment_events": payment_event_schema(),
    "event_acks": EVENT_ACK_SCHEMA,
    "rate_lines": LINE_TOPIC_SCHEMA,
    "currency_lines": LINE_TOPIC_SCHEMA,
    "account_lines": LINE_TOPIC_SCHEMA,
    "rate_frames": FRAME_TOPIC_SCHEMA,
    "contact_cells": CONTACT_CELL_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored topic table ``<folder>/<name>.parquet``.

    Topic tables are read with their declared schema, so a stored file that
    drifts from the declaration fails loudly instead of being reinterpreted.
    The payment event schema's ``pii`` tags ride along in the column metadata.
    """
    schema = TOPIC_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
