"""Per-merchant and per-intent metrics over the payment event topic.

Every job first collapses consumer re-reads to one row per message and then
aggregates.  Aggregations are hash aggregates with partial (map-side)
combining, so the merchant that carries a large share of the events costs
one partial row per task in the shuffle.  Distinct-intent counters are two
aggregation levels (per merchant and intent, then per merchant) instead of a
distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.money import FRACTION_TYPE, UNITS_TYPE, cents, money_parts, money_sum
from eventide.functions.timecols import utc_date
from eventide.plans.common import payment_messages, table
from eventide.sources.topics import arrival_key

RECEIVED = "payment_attempt.received"
AUTHORIZED = "payment_attempt.authorized"
REDIRECTED = "payment_attempt.authentication_redirected"
CAPTURED = "payment_attempt.capture_requested"
REFUNDED = "refund.succeeded"
INTENT_CREATED = "payment_intent.created"

COUNT_METRICS = ["attempt_received_count", "attempt_authorized_count", "attempt_captured_count",
                 "refunded_count"]
AMOUNT_METRICS = ["attempt_authentication_redirected_amount", "attempt_captured_amount",
                  "refunded_amount"]
#: Endings of the columns with an amount's whole units and its fraction.
PARTS = ["_units", "_fraction"]
DISTINCT_METRICS = ["intent_created_count", "intent_with_attempt_received_count"]
METRIC_COLUMNS = ["attempt_received_count", "attempt_authorized_count",
                  "attempt_authentication_redirected_amount", "attempt_captured_count",
                  "attempt_captured_amount", "refunded_count", "refunded_amount",
                  "intent_created_count", "intent_with_attempt_received_count", "max_created_at"]


def metric_increments(msgs: DataFrame) -> DataFrame:
    """What each message adds to its merchant's metrics.

    Counts are 0/1, amounts are whole units and a fraction (0 when the money
    text is not a number), and ``_created``/``_received`` mark messages whose type feeds a
    distinct-intent counter.
    """
    et = F.col("event_type")

    def one(t: str) -> Column:
        return F.when(et == t, 1).otherwise(0).cast("bigint")

    def amount(t: str, c: str, name: str) -> list[Column]:
        return [F.coalesce(F.when(et == t, part), F.lit(0).cast(kind)).alias(f"{name}{suffix}")
                for part, kind, suffix in zip(money_parts(c), (UNITS_TYPE, FRACTION_TYPE), PARTS)]

    return msgs.select(
        "*",
        one(RECEIVED).alias("attempt_received_count"),
        one(AUTHORIZED).alias("attempt_authorized_count"),
        one(CAPTURED).alias("attempt_captured_count"),
        one(REFUNDED).alias("refunded_count"),
        *amount(REDIRECTED, "attempt.amount", "attempt_authentication_redirected_amount"),
        *amount(CAPTURED, "attempt.captured_amount", "attempt_captured_amount"),
        *amount(REFUNDED, "refund.refund_amount", "refunded_amount"),
        (et == INTENT_CREATED).alias("_created"),
        (et == RECEIVED).alias("_received"),
    )


def metric_totals(created: Column, received: Column, latest: Column) -> list[Column]:
    """The metrics as aggregates over increments, given those that are not plain sums of them."""
    return [*[F.sum(c).cast("bigint").alias(c) for c in COUNT_METRICS],
            *[money_sum(*[F.sum(c + part) for part in PARTS]).alias(c) for c in AMOUNT_METRICS],
            *[count.cast("bigint").alias(c) for count, c in zip([created, received], DISTINCT_METRICS)],
            latest.alias("max_created_at")]


def merchant_metrics(msgs: DataFrame) -> DataFrame:
    """The merchant metrics table from one-row-per-message payment events."""
    inc = metric_increments(msgs)
    per_intent = inc.groupBy("merchant_account_id", "payment_intent_id").agg(
        *[F.sum(c).alias(c) for c in COUNT_METRICS],
        *[F.sum(c + part).alias(c + part) for c in AMOUNT_METRICS for part in PARTS],
        F.max(F.col("_created").cast("int")).alias("intent_created_count"),
        F.max(F.col("_received").cast("int")).alias("intent_with_attempt_received_count"),
        F.max("created_at").alias("max_created_at"))
    per_merchant = per_intent.groupBy("merchant_account_id").agg(*metric_totals(
        F.sum("intent_created_count"), F.sum("intent_with_attempt_received_count"), F.max("max_created_at")))
    return per_merchant.select("merchant_account_id", *METRIC_COLUMNS)


METRIC_INPUTS = ["event_type", "merchant_account_id", "payment_intent_id", "created_at", "attempt.amount",
                 "attempt.captured_amount", "refund.refund_amount"]


def merchant_payment_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-merchant attempt, capture and refund counters, amounts and distinct intents."""
    return merchant_metrics(payment_messages(spark, tables, METRIC_INPUTS))


def merchant_intent_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per merchant, the number of messages that carry a payment intent."""
    msgs = payment_messages(spark, tables, ["merchant_account_id", "intent.id"])
    return msgs.groupBy("merchant_account_id").agg(
        F.count("intent").cast("bigint").alias("intent_count"))


def merchant_latest_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Per merchant, the latest non-null event time; re-reads cannot change a max."""
    ev = table(spark, tables, "payment_events").select("merchant_account_id", "created_at")
    return ev.groupBy("merchant_account_id").agg(F.max("created_at").alias("max_created_at"))


def daily_intent_created(msgs: DataFrame) -> DataFrame:
    """``payment_intent.created`` messages with their merchant and UTC day text ``ttt``."""
    return (msgs.filter(F.col("event_type") == INTENT_CREATED)
            .withColumn("ttt", utc_date("created_at").cast("string")))


def daily_intent_created_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of intents created per merchant and UTC day (``yyyy-MM-dd``)."""
    created = daily_intent_created(payment_messages(spark, tables, ["merchant_account_id", "created_at"],
                                                    where=F.col("event_type") == INTENT_CREATED))
    return created.groupBy("merchant_account_id", "ttt").agg(F.count(F.lit(1)).alias("cnt"))


def merchant_intent_count_today(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Intent-carrying messages per merchant on UTC day ``day`` (default: today).

    The day is compared as a calendar date, never through a week-year
    pattern.
    """
    cols = ["merchant_account_id", "created_at", "intent.id"]
    if day is None:
        msgs = payment_messages(spark, tables, cols).filter(utc_date("created_at") == F.current_date())
    else:
        # The same calendar-day test as a range on the raw column, so the scan can skip data.
        start = F.unix_millis(F.to_utc_timestamp(F.lit(day).cast("date").cast("timestamp"), "UTC"))
        msgs = payment_messages(spark, tables, cols, where=(F.col("created_at") >= start)
                                & (F.col("created_at") < start + 86_400_000))
    return (msgs.groupBy("merchant_account_id")
            .agg(F.count("intent").cast("bigint").alias("intent_count")))


# Register precision of the HLL sketches: 2^14 buckets, about 0.8% standard error.
SKETCH_LG_K = 14


def daily_customer_sketches(msgs: DataFrame) -> DataFrame:
    """Mergeable HLL sketches of distinct customers per merchant and UTC day.

    Sketches from separate batches or micro-batches combine with
    ``hll_union_agg``, so daily totals can be kept up to date.
    """
    rows = msgs.filter(F.col("intent.customer_id").isNotNull() & F.col("created_at").isNotNull())
    return (rows.groupBy("merchant_account_id", utc_date("created_at").alias("day"))
            .agg(F.hll_sketch_agg(F.col("intent.customer_id"), SKETCH_LG_K).alias("sketch")))


def merge_customer_sketches(sketches: DataFrame) -> DataFrame:
    return (sketches.groupBy("merchant_account_id", "day")
            .agg(F.hll_union_agg("sketch", True).alias("sketch")))


def approx_distinct_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct customers per merchant and UTC day from HLL sketches.

    Re-read copies repeat a customer and so change nothing; no message
    de-duplication is needed.
    """
    ev = table(spark, tables, "payment_events")
    sk = daily_customer_sketches(ev)
    return sk.select("merchant_account_id", "day",
                     F.hll_sketch_estimate("sketch").cast("bigint").alias("customers"))


QUANTILE_ACCURACY = 10_000


def ack_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate p50/p90/p99 acknowledgement latency (ms) per processor.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    processor with most of the acks is not one task; its rank error is at
    most ``pairs / QUANTILE_ACCURACY``.
    """
    msgs = payment_messages(spark, tables, ["event_id", "created_at"],
                            where=F.col("created_at").isNotNull()).select("event_id", "created_at")
    acks = table(spark, tables, "event_acks").filter(F.col("acked_at").isNotNull()).select(
        "event_id", "acked_at", "processor")
    pairs = msgs.join(acks, "event_id").select(
        "processor", (F.unix_millis("acked_at") - F.col("created_at")).alias("latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = pairs.groupBy("processor").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
    return agg.select("processor", "pairs", *[F.col("q")[i].cast("double").alias(n)
                                              for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


PRODUCT_INPUTS = ["event_type", "merchant_account_id", "intent.products"]


def product_rows(msgs: DataFrame) -> DataFrame:
    """Products of ``payment_intent.created`` messages with price in cents ``v`` and quantity ``w``.

    ``pos`` is the product's place in the list, for ordering within a message.
    """
    created = msgs.filter(F.col("event_type") == INTENT_CREATED)
    return priced_products(created.select("*", F.posexplode("intent.products").alias("pos", "_p")), "_p")


def priced_products(rows: DataFrame, product: str) -> DataFrame:
    """``rows`` with the price in cents ``v`` and the quantity ``w`` in the place of a product struct."""
    return rows.withColumn("v", cents(F.col(f"{product}.unit_price"))).withColumn(
        "w", F.col(f"{product}.quantity").cast("bigint")).drop(product)


def weighted_avg(v: Column, w: Column) -> tuple[Column, Column]:
    """Partial sums of the weighted average: they merge by addition."""
    ok = v.isNotNull() & w.isNotNull()
    return F.sum(F.when(ok, value(v, w))), F.sum(F.when(ok, w))


def value(v: Column, w: Column) -> Column:
    """``v * w`` of two longs, which a long may not hold."""
    return v.cast("decimal(19,0)") * w.cast("decimal(18,0)")


def weighted_avg_result(sv: Column, sw: Column) -> Column:
    """``sum(v*w) div sum(w)``, truncated toward zero; null when ``sum(w) = 0``."""
    return F.when(sw != 0, F.call_function("div", sv, sw))


def weighted_avg_of_changelog(changes: DataFrame, keys: list[str], v: str, w: str,
                              flag: str = "flag") -> DataFrame:
    """The weighted average over input that is itself a changelog.

    A withdrawn row subtracts its ``v*w`` and ``w``; partial sums still
    merge by addition, so this is one partially-combined aggregate.
    """
    sign = F.when(F.col(flag), 1).otherwise(-1)
    ok = F.col(v).isNotNull() & F.col(w).isNotNull()
    agg = changes.groupBy(*keys).agg(F.sum(F.when(ok, value(F.col(v), F.col(w) * sign))).alias("_sv"),
                                     F.sum(F.when(ok, F.col(w) * sign)).alias("_sw"))
    return agg.select(*keys, weighted_avg_result(F.col("_sv"), F.col("_sw")).alias("weighted_avg"))


def weighted_avg_unit_price(spark: SparkSession, tables: str) -> DataFrame:
    """Quantity-weighted average unit price per merchant in cents, truncated toward zero."""
    rows = product_rows(payment_messages(spark, tables, PRODUCT_INPUTS, where=F.col("event_type") == INTENT_CREATED))
    sv, sw = weighted_avg(F.col("v"), F.col("w"))
    agg = rows.groupBy("merchant_account_id").agg(sv.alias("sv"), sw.alias("sw"))
    return agg.select("merchant_account_id",
                      weighted_avg_result(F.col("sv"), F.col("sw")).alias("avg_unit_price_cents"))


CAPTURE_INPUTS = ["event_type", "merchant_account_id", "attempt.captured_amount"]


def captured_values(msgs: DataFrame) -> DataFrame:
    """Capture messages with ``v`` = captured amount in cents (non-numbers skipped)."""
    return (msgs.filter(F.col("event_type") == CAPTURED)
            .withColumn("v", cents(F.col("attempt.captured_amount")))
            .filter(F.col("v").isNotNull()))


def top_n(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """The ``n`` largest values per key with rank 1..n; equal values take separate ranks.

    ``row_number() <= n`` is planned with a partial window group limit before
    the shuffle, so each task forwards at most ``n`` rows per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (df.select(key, value).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int")))


def top2_captured_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """The two largest captured amounts (cents) per merchant with their rank."""
    msgs = payment_messages(spark, tables, CAPTURE_INPUTS, where=F.col("event_type") == CAPTURED)
    return top_n(captured_values(msgs), "merchant_account_id", "v", 2)


def payment_event_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Collapse producer retries: per event id, its first message and its number of copies."""
    msgs = payment_messages(spark, tables, ["event_id"])
    agg = msgs.groupBy("event_id").agg(F.min(arrival_key()).alias("_first"),
                                       F.count(F.lit(1)).alias("copies"))
    return agg.select("event_id", "_first.src_partition", "_first.src_offset", "copies")


def intent_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """Per payment intent, its latest event by event time (ties: last to arrive)."""
    msgs = payment_messages(spark, tables, ["payment_intent_id", "merchant_account_id", "event_type",
                                            "created_at"])
    order = F.struct(F.coalesce("created_at", F.lit(0)).alias("t"), arrival_key().alias("a"))
    pick = F.max_by(F.struct("merchant_account_id", "event_type", "created_at"), order)
    agg = msgs.groupBy("payment_intent_id").agg(pick.alias("_l"))
    return agg.select("payment_intent_id", "_l.merchant_account_id",
                      F.col("_l.event_type").alias("last_event_type"),
                      F.col("_l.created_at").alias("last_created_at"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"
_MONEY = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
          "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
          "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) END")

MERCHANT_PAYMENT_METRICS_SQL = f"""
SELECT merchant_account_id,
  count(*) FILTER (WHERE event_type = 'payment_attempt.received') AS attempt_received_count,
  count(*) FILTER (WHERE event_type = 'payment_attempt.authorized') AS attempt_authorized_count,
  CAST(coalesce(sum({_MONEY.format(c='attempt.amount')}) FILTER (WHERE event_type = 'payment_attempt.authentication_redirected'), 0) AS DECIMAL(38,2)) AS attempt_authentication_redirected_amount,
  count(*) FILTER (WHERE event_type = 'payment_attempt.capture_requested') AS attempt_captured_count,
  CAST(coalesce(sum({_MONEY.format(c='attempt.captured_amount')}) FILTER (WHERE event_type = 'payment_attempt.capture_requested'), 0) AS DECIMAL(38,2)) AS attempt_captured_amount,
  count(*) FILTER (WHERE event_type = 'refund.succeeded') AS refunded_count,
  CAST(coalesce(sum({_MONEY.format(c='refund.refund_amount')}) FILTER (WHERE event_type = 'refund.succeeded'), 0) AS DECIMAL(38,2)) AS refunded_amount,
  count(DISTINCT coalesce(payment_intent_id, chr(0))) FILTER (WHERE event_type = 'payment_intent.created') AS intent_created_count,
  count(DISTINCT coalesce(payment_intent_id, chr(0))) FILTER (WHERE event_type = 'payment_attempt.received') AS intent_with_attempt_received_count,
  max(created_at) AS max_created_at
FROM {_M} m GROUP BY merchant_account_id
"""

MERCHANT_INTENT_COUNT_SQL = f"""
SELECT merchant_account_id, count(intent) AS intent_count FROM {_M} m GROUP BY merchant_account_id
"""

MERCHANT_LATEST_EVENT_TIME_SQL = """
SELECT merchant_account_id, max(created_at) AS max_created_at FROM payment_events GROUP BY 1
"""

DAILY_INTENT_CREATED_COUNT_SQL = f"""
SELECT merchant_account_id, strftime(make_timestamp(created_at * 1000), '%Y-%m-%d') AS ttt,
       count(*) AS cnt
FROM {_M} m WHERE event_type = 'payment_intent.created' GROUP BY 1, 2
"""

MERCHANT_INTENT_COUNT_TODAY_SQL = f"""
SELECT merchant_account_id, count(intent) AS intent_count FROM {_M} m
WHERE CAST(make_timestamp(created_at * 1000) AS DATE) = DATE '2026-03-10' GROUP BY 1
"""

APPROX_DISTINCT_CUSTOMERS_DAILY_SQL = """
SELECT merchant_account_id, CAST(make_timestamp(created_at * 1000) AS DATE) AS day,
       count(DISTINCT intent.customer_id) AS customers
FROM payment_events WHERE intent.customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

ACK_LATENCY_QUANTILES_SQL = f"""
WITH p AS (
  SELECT a.processor, (epoch_ms(a.acked_at) - m.created_at) AS latency_ms
  FROM {_M} m JOIN event_acks a ON a.event_id = m.event_id
  WHERE m.created_at IS NOT NULL AND a.acked_at IS NOT NULL)
SELECT processor, count(*) AS pairs,
  CAST(quantile_disc(latency_ms, 0.5) AS DOUBLE) AS p50_ms,
  CAST(quantile_disc(latency_ms, 0.9) AS DOUBLE) AS p90_ms,
  CAST(quantile_disc(latency_ms, 0.99) AS DOUBLE) AS p99_ms
FROM p GROUP BY processor
"""

_CENTS = ("CASE WHEN {m} * 100 = floor({m} * 100) THEN CAST({m} * 100 AS BIGINT) END")

WEIGHTED_AVG_UNIT_PRICE_SQL = f"""
WITH r AS (
  SELECT merchant_account_id,
         {_CENTS.format(m=_MONEY.format(c='p.unit_price'))} AS v, CAST(p.quantity AS BIGINT) AS w
  FROM (SELECT merchant_account_id, unnest(intent.products) AS p FROM {_M} m
        WHERE event_type = 'payment_intent.created'))
SELECT merchant_account_id,
  CASE WHEN sum(w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) <> 0 THEN
    CAST(trunc(sum(v * w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) /
      sum(w) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL)) AS BIGINT) END AS avg_unit_price_cents
FROM r GROUP BY 1
"""

TOP2_CAPTURED_AMOUNTS_SQL = f"""
WITH v AS (
  SELECT merchant_account_id,
         {_CENTS.format(m=_MONEY.format(c='attempt.captured_amount'))} AS v
  FROM {_M} m WHERE event_type = 'payment_attempt.capture_requested')
SELECT merchant_account_id, v, CAST(rn AS INTEGER) AS rank FROM (
  SELECT merchant_account_id, v, row_number() OVER (PARTITION BY merchant_account_id ORDER BY v DESC) rn
  FROM v WHERE v IS NOT NULL) WHERE rn <= 2
"""

PAYMENT_EVENT_DEDUP_SQL = f"""
SELECT event_id, arg_min(src_partition, (ingest_ts, src_partition, src_offset)) AS src_partition,
       arg_min(src_offset, (ingest_ts, src_partition, src_offset)) AS src_offset, count(*) AS copies
FROM {_M} m GROUP BY event_id
"""

INTENT_LATEST_STATE_SQL = f"""
SELECT payment_intent_id, l.m AS merchant_account_id, l.e AS last_event_type, l.c AS last_created_at
FROM (SELECT payment_intent_id,
        arg_max({{'m': merchant_account_id, 'e': event_type, 'c': created_at}},
                (coalesce(created_at, 0), ingest_ts, src_partition, src_offset)) AS l
      FROM {_M} m GROUP BY payment_intent_id)
"""
