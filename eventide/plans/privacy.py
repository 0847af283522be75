"""Personal-data masking and money quarantine over the payment topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.money import is_money_text
from eventide.operators.masking import hash_mask, mask_pii, salted_sha256_mask
from eventide.plans.common import payment_messages, table
from eventide.session import run_folder
from eventide.tables import payment_event_schema

def mask_columns() -> list[Column]:
    """The returned view of masked events: identity, the clear ids and the masked one."""
    return [
        F.col("src_partition"), F.col("src_offset"), F.col("event_id"), F.col("payment_attempt_id"),
        F.col("attempt.payment_attempt_id").alias("attempt_payment_attempt_id"),
        F.col("refund.payment_attempt_id").alias("refund_payment_attempt_id"),
    ]


def masked_events(events: DataFrame, mask=hash_mask) -> DataFrame:
    """Whole payment events with every field tagged in the declared schema masked."""
    return mask_pii(events, payment_event_schema(tag_pii=True), mask)


def pii_masked_events(spark: SparkSession, tables: str) -> DataFrame:
    """Payment events (every row, copies included) with tagged fields replaced by their string hash."""
    ev = masked_events(table(spark, tables, "payment_events"))
    return ev.select(*mask_columns())


def salted_masked_events(spark: SparkSession, events: DataFrame, salt: str) -> DataFrame:
    """Whole events with tagged fields replaced by ``sha256(salt || value)`` hex digests.

    The salt comes as a broadcast table of one row: plans, settings and event
    logs hold expressions, but not the rows of a table.
    """
    if not salt:
        raise ValueError("a salt is required")
    one_row = spark.createDataFrame([(salt,)], "_salt string")
    return masked_events(events.crossJoin(F.broadcast(one_row)), salted_sha256_mask(F.col("_salt")))


def pii_salted_hash_events(spark: SparkSession, tables: str, salt: str) -> DataFrame:
    """Payment events with tagged fields masked by a salted SHA-256 digest."""
    ev = salted_masked_events(spark, table(spark, tables, "payment_events"), salt)
    return ev.select(*mask_columns())


MONEY_FIELDS = ["attempt.amount", "attempt.captured_amount", "attempt.refunded_amount",
                "intent.total_amount", "intent.captured_amount", "refund.refund_amount"]


def money_problems(msgs: DataFrame) -> DataFrame:
    """One row per message and money field whose text is not a decimal number."""
    pairs = F.array(*[F.struct(F.lit(p).alias("field"), F.col(p).alias("value")) for p in MONEY_FIELDS])
    ex = msgs.select("src_partition", "src_offset", "event_id", F.inline(pairs))
    return ex.filter(F.col("value").isNotNull() & ~is_money_text(F.col("value")))


def split_money_quarantine(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: messages with no bad money field, and the bad field rows."""
    bad = money_problems(msgs)
    ok = F.lit(True)
    for p in MONEY_FIELDS:
        ok = ok & (F.col(p).isNull() | is_money_text(F.col(p)))
    return msgs.filter(ok), bad


def payment_money_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine table: messages whose money fields hold text that is not a decimal number, per field."""
    bad = money_problems(payment_messages(spark, tables, ["event_id"] + MONEY_FIELDS))
    path = run_folder(spark, "money-quarantine")
    bad.select("src_partition", "src_offset", "field", "event_id", "value").write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"
_OK = "regexp_matches(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"

PAYMENT_MONEY_QUARANTINE_SQL = f"""
WITH f AS (
  SELECT src_partition, src_offset, event_id, unnest([
    {{'field': 'attempt.amount', 'v': attempt.amount}},
    {{'field': 'attempt.captured_amount', 'v': attempt.captured_amount}},
    {{'field': 'attempt.refunded_amount', 'v': attempt.refunded_amount}},
    {{'field': 'intent.total_amount', 'v': intent.total_amount}},
    {{'field': 'intent.captured_amount', 'v': intent.captured_amount}},
    {{'field': 'refund.refund_amount', 'v': refund.refund_amount}}]) AS x
  FROM {_M} m)
SELECT src_partition, src_offset, x.field AS field, event_id, x.v AS value
FROM f WHERE x.v IS NOT NULL AND NOT {_OK.replace('v,', 'x.v,')}
"""

_HASH_UNITS = ("flatten(list_transform(string_split(s, ''), lambda ch: CASE WHEN ord(ch) > 65535 "
               "THEN [55296 + ((ord(ch) - 65536) >> 10), 56320 + ((ord(ch) - 65536) & 1023)] "
               "ELSE [ord(ch)] END))")

PII_MASKED_EVENTS_SQL = f"""
WITH d AS (SELECT *, attempt.payment_attempt_id AS s FROM payment_events),
h AS (SELECT *, CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE
        list_reduce(list_prepend(0, {_HASH_UNITS}), lambda a, u: (a * 31 + u) % 4294967296) END AS u FROM d)
SELECT src_partition, src_offset, event_id, payment_attempt_id,
  CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS VARCHAR) AS attempt_payment_attempt_id,
  refund.payment_attempt_id AS refund_payment_attempt_id
FROM h
"""

MASKED_EVENT_LANDING_SQL = PII_MASKED_EVENTS_SQL.replace(
    "FROM payment_events", "FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)")
