"""Windowed counts over the payment topic.

Batch forms count every message (nothing is late in a table); the streaming
forms in ``eventide.streaming.windows`` apply the same windows with a
watermark and append output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import epoch_ms_to_ts
from eventide.operators.ordered import late_rows
from eventide.operators.windows import hopping_count, window_count
from eventide.plans.common import payment_messages

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def _t(null_as: int = 0):
    return epoch_ms_to_ts("created_at", null_as=null_as)


def intent_status_minute_count(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per one-minute event-time window and payment intent status."""
    return window_count(payment_messages(spark, tables, ["created_at", "intent.status"]), _t(), "1 minute",
                        {"status": F.col("intent.status")})


def event_type_3s_count(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per event type in three-second tumbling windows."""
    return window_count(payment_messages(spark, tables, ["created_at", "event_type"]), _t(), "3 seconds",
                        {"event_type": F.col("event_type")})


def global_sliding_event_count(spark: SparkSession, tables: str) -> DataFrame:
    """Unkeyed count in one-minute windows sliding every ten seconds."""
    return window_count(payment_messages(spark, tables, ["created_at"]), _t(), "60 seconds", slide="10 seconds")


def hopping_intent_status_count(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per intent status in five-day windows sliding by one minute (from panes)."""
    msgs = payment_messages(spark, tables, ["created_at", "intent.status"]).select(
        F.col("intent.status").alias("status"), F.coalesce("created_at", F.lit(0)).alias("_ms"))
    return hopping_count(msgs, F.col("_ms"), 5 * DAY_MS, MINUTE_MS, ["status"])


def merchant_hourly_intent_count(spark: SparkSession, tables: str) -> DataFrame:
    """Intent-carrying messages per merchant and hour of the intent's own creation time."""
    msgs = payment_messages(spark, tables, ["merchant_account_id", "intent.created_at"],
                            where=F.col("intent").isNotNull())
    ti = epoch_ms_to_ts(F.col("intent.created_at"), null_as=-1)
    res = window_count(msgs, ti, "1 hour", {"merchant_account_id": F.col("merchant_account_id")})
    return res.select("merchant_account_id", "window_start", "c")


def minute_count_late_dropped(spark: SparkSession, tables: str, delay_ms: int = 10_000) -> DataFrame:
    """Minute counts per intent status without the messages a 10 s watermark marks late.

    Lateness is replayed per source partition in offset order, as a
    bounded-delay watermark on that partition would have seen it.
    """
    msgs = payment_messages(spark, tables, ["created_at", "intent.status"])
    late = late_rows(msgs.select("src_partition", "src_offset", "created_at"),
                     F.coalesce(F.col("created_at"), F.lit(0)), delay_ms).select("src_partition", "src_offset")
    on_time = msgs.join(late, ["src_partition", "src_offset"], "left_anti")
    return window_count(on_time, _t(), "1 minute", {"status": F.col("intent.status")})


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"


def _tumble(ms: int, key: str, key_name: str) -> str:
    return f"""
SELECT make_timestamp(CAST(floor(coalesce(created_at, 0) / {ms}) * {ms} * 1000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((floor(coalesce(created_at, 0) / {ms}) * {ms} + {ms}) * 1000 AS BIGINT)) AS window_end,
       {key} AS {key_name}, count(*) AS c
FROM {_M} m GROUP BY 1, 2, 3
"""


INTENT_STATUS_MINUTE_COUNT_SQL = _tumble(60_000, "intent.status", "status")
EVENT_TYPE_3S_COUNT_SQL = _tumble(3_000, "event_type", "event_type")

GLOBAL_SLIDING_EVENT_COUNT_SQL = f"""
WITH s AS (SELECT (floor(coalesce(created_at, 0) / 10000) - k) * 10000 AS st, coalesce(created_at, 0) AS t
           FROM {_M} m, range(0, 6) r(k))
SELECT make_timestamp(CAST(st * 1000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((st + 60000) * 1000 AS BIGINT)) AS window_end,
       count(*) AS c
FROM s WHERE st <= t AND t < st + 60000 GROUP BY st
"""

HOPPING_INTENT_STATUS_COUNT_SQL = f"""
WITH p AS (SELECT intent.status AS status, floor(coalesce(created_at, 0) / 60000)::BIGINT AS pane, count(*) AS n
           FROM {_M} m GROUP BY 1, 2),
s AS (SELECT status, pane - k AS st, n FROM p, range(0, 7200) r(k))
SELECT make_timestamp(st * 60000 * 1000) AS window_start,
       make_timestamp((st * 60000 + 5 * 86400000) * 1000) AS window_end, status, sum(n) AS c
FROM s GROUP BY st, status
"""

MERCHANT_HOURLY_INTENT_COUNT_SQL = f"""
SELECT merchant_account_id,
       make_timestamp(CAST(floor(coalesce(intent.created_at, -1) / 3600000) * 3600000 * 1000 AS BIGINT)) AS window_start,
       count(*) AS c
FROM {_M} m WHERE intent IS NOT NULL GROUP BY 1, 2
"""

MINUTE_COUNT_LATE_DROPPED_SQL = f"""
WITH m AS (SELECT * FROM {_M} x),
w AS (SELECT *, max(coalesce(created_at, 0)) OVER (PARTITION BY src_partition ORDER BY src_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM m),
on_time AS (SELECT * FROM w WHERE wm IS NULL OR coalesce(created_at, 0) > wm)
SELECT make_timestamp(CAST(floor(coalesce(created_at, 0) / 60000) * 60000 * 1000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((floor(coalesce(created_at, 0) / 60000) * 60000 + 60000) * 1000 AS BIGINT)) AS window_end,
       intent.status AS status, count(*) AS c
FROM on_time GROUP BY 1, 2, 3
"""
