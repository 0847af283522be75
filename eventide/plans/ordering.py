"""Event-time and arrival-order jobs over the payment topic.

Event time is ``created_at`` (epoch ms, UTC); a missing time counts as the
epoch, as the event-time assigner does.  Arrival order is ``ingest_ts``,
then partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import epoch_ms_to_ts
from eventide.operators.ordered import (ascending_violations, first_occurrence_flags, idle_segments,
                                        late_rows, seen_before, trailing_count)
from eventide.plans.common import payment_messages

INTENT = "payment_intent_id"


def event_time_assign(spark: SparkSession, tables: str, delay: str = "10 seconds") -> DataFrame:
    """Each message with event-time column ``ti`` (null time as the epoch), watermarked."""
    msgs = payment_messages(spark, tables, ["event_id", "created_at"])
    res = msgs.select("src_partition", "src_offset", "event_id",
                      epoch_ms_to_ts("created_at", null_as=0).alias("ti"))
    return res.withWatermark("ti", delay)


def processing_time_stamp(spark: SparkSession, tables: str) -> DataFrame:
    """Each message with ``processed_at``, the wall-clock time the job handled it."""
    msgs = payment_messages(spark, tables, ["event_id", "created_at"])
    return msgs.select("src_partition", "src_offset", "event_id", "created_at",
                       F.current_timestamp().alias("processed_at"))


def intent_seen_before(spark: SparkSession, tables: str) -> DataFrame:
    """Each message flagged by whether its payment intent arrived before."""
    msgs = payment_messages(spark, tables, [INTENT]).select("src_partition", "src_offset", "ingest_ts", INTENT)
    return seen_before(msgs, [INTENT]).select("src_partition", "src_offset", INTENT, "seen")


FIRST_OCCURRENCE_TAGS = {
    "payment_intent_created": "payment_intent.created",
    "payment_intent_attempt_received": "payment_attempt.received",
}


def tag_map() -> Column:
    """The columns named as tags as one map."""
    return F.create_map(*[part for tag in FIRST_OCCURRENCE_TAGS for part in (F.lit(tag), F.col(tag))])


def tag_first_occurrences(msgs: DataFrame, column: str = "pa_tags") -> DataFrame:
    """Add the boolean tag map: true on an intent's first created / attempt-received message."""
    preds = {tag: F.col("event_type") == et for tag, et in FIRST_OCCURRENCE_TAGS.items()}
    flagged = first_occurrence_flags(msgs, [INTENT], preds)
    return flagged.withColumn(column, tag_map()).drop(*FIRST_OCCURRENCE_TAGS)


def intent_first_occurrence_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Each message with ``pa_tags`` marking its intent's first created and attempt-received events."""
    msgs = payment_messages(spark, tables, [INTENT, "event_type"]).select(
        "src_partition", "src_offset", "ingest_ts", INTENT, "event_type")
    return tag_first_occurrences(msgs).select("src_partition", "src_offset", INTENT, "pa_tags")


def intent_idle_segment_count(spark: SparkSession, tables: str, idle_minutes: int = 30) -> DataFrame:
    """Per intent, message counts that restart after more than ``idle_minutes`` without messages."""
    msgs = payment_messages(spark, tables, [INTENT]).select(INTENT, "ingest_ts", "src_partition", "src_offset")
    return idle_segments(msgs, [INTENT], "ingest_ts", idle_minutes)


def trailing_intent_event_count(spark: SparkSession, tables: str, window_minutes: int = 60) -> DataFrame:
    """For each message, its intent's messages arrived no later within the trailing window."""
    msgs = payment_messages(spark, tables, [INTENT, "created_at"])
    res = trailing_count(msgs, INTENT, F.coalesce(F.col("created_at"), F.lit(0)), window_minutes)
    return res.select("src_partition", "src_offset", INTENT, "event_count")


def watermark_late_rows(spark: SparkSession, tables: str, delay_ms: int = 10_000) -> DataFrame:
    """Messages a bounded-delay watermark (per source partition) would treat as late."""
    msgs = payment_messages(spark, tables, ["event_id", "created_at"])
    late = late_rows(msgs, F.coalesce(F.col("created_at"), F.lit(0)), delay_ms)
    return late.select("src_partition", "src_offset", "event_id", "created_at", "watermark_ms")


def ascending_watermark_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that break ascending event time within their source partition."""
    msgs = payment_messages(spark, tables, ["event_id", "created_at"])
    bad = ascending_violations(msgs, F.coalesce(F.col("created_at"), F.lit(0)))
    return bad.select("src_partition", "src_offset", "event_id", "created_at", "previous_max_ms")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"

EVENT_TIME_ASSIGN_SQL = f"""
SELECT src_partition, src_offset, event_id, make_timestamp(coalesce(created_at, 0) * 1000) AS ti FROM {_M} m
"""

INTENT_SEEN_BEFORE_SQL = f"""
SELECT src_partition, src_offset, payment_intent_id,
  row_number() OVER (PARTITION BY payment_intent_id ORDER BY ingest_ts, src_partition, src_offset) > 1 AS seen
FROM {_M} m
"""

INTENT_FIRST_OCCURRENCE_TAGS_SQL = f"""
SELECT src_partition, src_offset, payment_intent_id,
  MAP {{'payment_intent_created':
         event_type = 'payment_intent.created' AND row_number() OVER (
           PARTITION BY payment_intent_id, event_type = 'payment_intent.created'
           ORDER BY ingest_ts, src_partition, src_offset) = 1,
       'payment_intent_attempt_received':
         event_type = 'payment_attempt.received' AND row_number() OVER (
           PARTITION BY payment_intent_id, event_type = 'payment_attempt.received'
           ORDER BY ingest_ts, src_partition, src_offset) = 1}} AS pa_tags
FROM {_M} m
"""

INTENT_IDLE_SEGMENT_COUNT_SQL = f"""
WITH g AS (
  SELECT payment_intent_id, ingest_ts,
    CASE WHEN lag(ingest_ts) OVER w IS NULL OR ingest_ts - lag(ingest_ts) OVER w > INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS brk
  FROM {_M} m WINDOW w AS (PARTITION BY payment_intent_id ORDER BY ingest_ts, src_partition, src_offset)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY payment_intent_id ORDER BY ingest_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM g)
SELECT payment_intent_id, min(ingest_ts) AS segment_start, max(ingest_ts) AS segment_end,
       count(*) AS message_count
FROM s GROUP BY payment_intent_id, seg
"""

TRAILING_INTENT_EVENT_COUNT_SQL = f"""
WITH m AS (SELECT src_partition, src_offset, ingest_ts, payment_intent_id, coalesce(created_at, 0) AS t FROM {_M} x)
SELECT a.src_partition, a.src_offset, a.payment_intent_id, count(*) AS event_count
FROM m a JOIN m b ON a.payment_intent_id IS NOT DISTINCT FROM b.payment_intent_id
  AND (b.ingest_ts, b.src_partition, b.src_offset) <= (a.ingest_ts, a.src_partition, a.src_offset)
  AND a.t - b.t < 60 * 60000
GROUP BY a.src_partition, a.src_offset, a.payment_intent_id
"""

WATERMARK_LATE_ROWS_SQL = f"""
SELECT src_partition, src_offset, event_id, created_at, watermark_ms FROM (
  SELECT *, max(coalesce(created_at, 0)) OVER (PARTITION BY src_partition ORDER BY src_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark_ms
  FROM {_M} m)
WHERE coalesce(created_at, 0) <= watermark_ms
"""

ASCENDING_WATERMARK_VIOLATIONS_SQL = f"""
SELECT src_partition, src_offset, event_id, created_at, previous_max_ms FROM (
  SELECT *, max(coalesce(created_at, 0)) OVER (PARTITION BY src_partition ORDER BY src_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max_ms
  FROM {_M} m)
WHERE coalesce(created_at, 0) < previous_max_ms
"""
