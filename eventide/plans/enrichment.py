"""Enrichment jobs: payments joined to rates, names, acknowledgements and contacts.

Versioned reference tables (rates by currency, merchant and currency names)
are turned into validity ranges once; each probe then joins the one range
that holds at its time (``operators.joins.asof_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.money import money
from eventide.functions.timecols import epoch_micros, epoch_ms_to_ts, utc_date
from eventide.operators.joins import asof_join, history_join, interval_join, lookup_join, \
    snapshot_at, validity_ranges
from eventide.plans.common import payment_messages, table
from eventide.plans.ingest import (ACCOUNT_LINES_ARRIVAL_SQL, ACCOUNT_LINES_PARSE_SQL,
                                   CONTACT_DIMENSION_SQL, RATE_LINES_ARRIVAL_SQL, parsed_lines,
                                   rate_frames)
from eventide.sources.avro import RATE_SCHEMA_V1, decode_frames
from eventide.sources.cells import wide_column_dimension
from eventide.sources.topics import ARRIVAL
from eventide.streaming.lookup import RefreshingDimension

RATE_PAYLOAD = ["rate_source", "mid", "inverse"]


def rate_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed rate lines that can be versions: currency and time present."""
    rates = parsed_lines(spark, tables, "rate_lines")
    return rates.filter(F.col("currency").isNotNull() & F.col("timestamp_utc_full").isNotNull())


def rate_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Rate history as validity intervals per currency (equal times: last arrival wins)."""
    return validity_ranges(rate_versions(spark, tables), "currency", "timestamp_utc_full",
                           ARRIVAL, RATE_PAYLOAD)


def rate_validity_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Each rate version with ``valid_from`` and the time its successor replaces it."""
    return rate_ranges(spark, tables)


def rate_snapshot_at(spark: SparkSession, tables: str, at: str | None = None) -> DataFrame:
    """The rate table as it stood at ``at`` (UTC text; default now): latest version per currency."""
    t = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return snapshot_at(rate_versions(spark, tables), "currency", "timestamp_utc_full", ARRIVAL,
                       RATE_PAYLOAD, t)


def enrich_with_rates(msgs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Payment messages joined to the rate of their attempt currency valid at event time.

    Times compare in microseconds so sub-millisecond version times stay exact.
    """
    probes = msgs.filter(F.col("created_at").isNotNull() & F.col("attempt.currency").isNotNull()).select(
        "src_partition", "src_offset", "event_id", "event_type", "merchant_account_id", "created_at",
        F.col("attempt.currency").alias("currency"),
        F.col("attempt.captured_amount").alias("_captured_amount"))
    joined = asof_join(probes, "currency", epoch_micros("created_at"), ranges, "currency",
                       F.unix_micros("valid_from"), F.unix_micros("valid_to"),
                       bucket_ms=86_400_000_000)
    return joined.select(
        "src_partition", "src_offset", "event_id", "event_type", "merchant_account_id", "created_at",
        "currency", F.col("valid_from").alias("rate_time"), *RATE_PAYLOAD, "_captured_amount")


ENRICHED_COLUMNS = ["src_partition", "src_offset", "event_id", "merchant_account_id", "created_at",
                    "currency", "rate_time", "rate_source", "mid", "inverse"]


ENRICH_INPUTS = ["event_id", "event_type", "merchant_account_id", "created_at", "attempt.currency",
                 "attempt.captured_amount"]


def rate_probes(spark: SparkSession, tables: str) -> DataFrame:
    return payment_messages(spark, tables, ENRICH_INPUTS,
                            where=F.col("created_at").isNotNull() & F.col("attempt.currency").isNotNull())


def payment_rate_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Each payment event with the exchange rate of its attempt currency at event time."""
    enriched = enrich_with_rates(rate_probes(spark, tables), rate_ranges(spark, tables))
    return enriched.select(*ENRICHED_COLUMNS)


CAPTURED_USD_DAILY_SQL = """
SELECT merchant_account_id, day, count(*) AS captures, sum(usd) AS captured_usd
FROM (SELECT merchant_account_id, day, amount / m AS usd FROM {view}
      WHERE event_type = 'payment_attempt.capture_requested'
        AND amount IS NOT NULL AND m IS NOT NULL AND m <> 0)
GROUP BY merchant_account_id, day
"""


def merchant_captured_usd_daily(spark: SparkSession, tables: str,
                                view: str = "payment_rate_enrichment") -> DataFrame:
    """Daily captured volume per merchant in US dollars at the rate valid at each capture.

    The enrichment result is registered as a view under ``view`` and the
    daily aggregate is a SQL query over it, as a chained job would run.
    """
    enriched = enrich_with_rates(rate_probes(spark, tables), rate_ranges(spark, tables))
    enriched.select(*ENRICHED_COLUMNS, "event_type",
                    money("_captured_amount").cast("double").alias("amount"),
                    money("mid").cast("double").alias("m"),
                    utc_date("created_at").alias("day")).createOrReplaceTempView(view)
    return spark.sql(CAPTURED_USD_DAILY_SQL.format(view=f"`{view}`"))


def account_versions(spark: SparkSession, tables: str) -> DataFrame:
    return parsed_lines(spark, tables, "account_lines")


def merchant_name_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Each payment event with its merchant's display name valid at the event time."""
    versions = account_versions(spark, tables).filter(F.col("ctime").isNotNull())
    ranges = validity_ranges(versions, "id", "ctime", ARRIVAL, ["name"])
    probes = payment_messages(spark, tables, ["event_id", "merchant_account_id", "created_at"],
                              where=F.col("merchant_account_id").isNotNull() & F.col("created_at").isNotNull()
                              ).select("src_partition", "src_offset", "event_id", "merchant_account_id",
                                       "created_at")
    joined = asof_join(probes, "merchant_account_id", F.col("created_at"), ranges, "id",
                       F.col("valid_from"), F.col("valid_to"))
    return joined.select("src_partition", "src_offset", "event_id", "merchant_account_id", "created_at",
                         "name", F.col("valid_from").alias("ctime"))


def merchant_name_history_join(spark: SparkSession, tables: str) -> DataFrame:
    """Each payment event paired with every recorded name version of its merchant."""
    versions = account_versions(spark, tables).select(
        F.col("src_partition").alias("account_src_partition"),
        F.col("src_offset").alias("account_src_offset"), "id", "name", "ctime")
    probes = payment_messages(spark, tables, ["event_id", "merchant_account_id"],
                              where=F.col("merchant_account_id").isNotNull()).select(
        "src_partition", "src_offset", "event_id", "merchant_account_id")
    j = history_join(probes, "merchant_account_id", versions, "id")
    return j.select("src_partition", "src_offset", "event_id", "account_src_partition",
                    "account_src_offset", "name", "ctime")


def rate_currency_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Each decoded Avro rate joined to the currency name version valid at the rate's time."""
    rates = decode_frames(rate_frames(spark, tables), RATE_SCHEMA_V1).select(
        "src_partition", "src_offset", "rate", "currency", "time")
    names = parsed_lines(spark, tables, "currency_lines").filter(
        F.col("ctime").isNotNull() & F.col("id").isNotNull())
    ranges = validity_ranges(names, "id", "ctime", ARRIVAL, ["name"])
    joined = asof_join(rates, "currency",
                       F.coalesce(F.unix_millis("time"), F.lit(0)),
                       ranges, "id", F.col("valid_from"), F.col("valid_to"))
    # The version's id equals the rate's currency: that is the join's key equality.
    return joined.select("src_partition", "src_offset", "rate", "currency", "time", F.col("currency").alias("id"),
                         "name", F.col("valid_from").alias("ctime"))


def event_ack_interval_join(spark: SparkSession, tables: str,
                            before: str = "10 seconds", after: str = "5 seconds") -> DataFrame:
    """Payment events paired with acks of the same event id from ``before`` to ``after`` around them."""
    msgs = payment_messages(spark, tables, ["event_id", "created_at"]).select(
        "src_partition", "src_offset", "event_id", epoch_ms_to_ts("created_at").alias("ct"))
    acks = table(spark, tables, "event_acks").select("ack_id", "event_id", "acked_at")
    j = interval_join(msgs, acks, [("event_id", "event_id")], "ct", "acked_at", before, after)
    return j.select("l.src_partition", "l.src_offset", "r.ack_id", "l.event_id",
                    F.col("l.ct").alias("created_at"), "r.acked_at")


def contact_store(spark: SparkSession, tables: str) -> DataFrame:
    """The contact dimension keyed by the store's row key (``t_`` + phone)."""
    return wide_column_dimension(table(spark, tables, "contact_cells"), keep_row_key=True).drop("phone")


def phone_probes(spark: SparkSession, tables: str) -> DataFrame:
    """Messages with a customer phone, stamped with the time the job handled them."""
    return payment_messages(spark, tables, ["event_id", "intent.phone"],
                            where=F.col("intent.phone").isNotNull()).select(
        "src_partition", "src_offset", "event_id", F.col("intent.phone").alias("phone"),
        F.current_timestamp().alias("processed_at"))


LOOKUP_COLUMNS = ["src_partition", "src_offset", "event_id", "phone", "mid", "mail"]


def contact_lookup_join(spark: SparkSession, tables: str) -> DataFrame:
    """Events with a phone enriched with merchant id and mail from the contact store."""
    j = lookup_join(phone_probes(spark, tables), F.concat(F.lit("t_"), F.col("phone")),
                    contact_store(spark, tables), "row_key")
    return j.select(*LOOKUP_COLUMNS)


def contact_lookup_refreshing(spark: SparkSession, tables: str, expire_ms: int = 180,
                              mode: str = "expire_after_write") -> DataFrame:
    """The contact lookup through a dimension that is re-read once it expires."""
    dim = RefreshingDimension(lambda: contact_store(spark, tables), expire_ms, mode)
    j = dim.join(phone_probes(spark, tables), F.concat(F.lit("t_"), F.col("phone")), "row_key")
    return j.select(*LOOKUP_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"
_RATES = """(SELECT currency, timestamp_utc_full, arg_max({'s': rate_source, 'm': mid, 'i': inverse},
               (ingest_ts, src_partition, src_offset)) AS v
            FROM ({parsed}) WHERE currency IS NOT NULL AND timestamp_utc_full IS NOT NULL
            GROUP BY currency, timestamp_utc_full)"""


PAYMENT_RATE_ENRICHMENT_SQL = """
SELECT p.src_partition, p.src_offset, p.event_id, p.merchant_account_id, p.created_at, p.currency,
       r.timestamp_utc_full AS rate_time, r.v.s AS rate_source, r.v.m AS mid, r.v.i AS inverse
FROM (SELECT src_partition, src_offset, event_id, merchant_account_id, created_at,
             attempt.currency AS currency, make_timestamp(created_at * 1000) AS t
      FROM {m} m WHERE created_at IS NOT NULL AND attempt.currency IS NOT NULL) p
ASOF JOIN {rates} r ON p.currency = r.currency AND p.t >= r.timestamp_utc_full
"""

RATE_VALIDITY_RANGES_SQL = """
SELECT currency, timestamp_utc_full AS valid_from,
       lead(timestamp_utc_full) OVER (PARTITION BY currency ORDER BY timestamp_utc_full) AS valid_to,
       v.s AS rate_source, v.m AS mid, v.i AS inverse
FROM {rates} r
"""

RATE_SNAPSHOT_AT_SQL = """
SELECT currency, arg_max(timestamp_utc_full, timestamp_utc_full) AS timestamp_utc_full,
       arg_max(v, timestamp_utc_full).s AS rate_source, arg_max(v, timestamp_utc_full).m AS mid,
       arg_max(v, timestamp_utc_full).i AS inverse
FROM {rates} r WHERE timestamp_utc_full <= TIMESTAMP '2026-03-15 12:00:00' GROUP BY currency
"""

MERCHANT_CAPTURED_USD_DAILY_SQL = """
WITH e AS (
  SELECT p.merchant_account_id, CAST(p.t AS DATE) AS day, p.amount, r.v.m AS mid
  FROM (SELECT merchant_account_id, attempt.currency AS currency, make_timestamp(created_at * 1000) AS t,
               event_type, attempt.captured_amount AS amount
        FROM {m} m WHERE created_at IS NOT NULL AND attempt.currency IS NOT NULL) p
  ASOF JOIN {rates} r ON p.currency = r.currency AND p.t >= r.timestamp_utc_full
  WHERE p.event_type = 'payment_attempt.capture_requested'),
n AS (SELECT merchant_account_id, day, CAST({amount} AS DOUBLE) AS amount, CAST({mid} AS DOUBLE) AS m FROM e)
SELECT merchant_account_id, day, count(*) AS captures, sum(amount / m) AS captured_usd
FROM n WHERE amount IS NOT NULL AND m IS NOT NULL AND m <> 0 GROUP BY 1, 2
"""

_ACCOUNTS = """(SELECT id, ctime, arg_max(name, (ingest_ts, src_partition, src_offset)) AS name
              FROM ({parsed}) WHERE id IS NOT NULL AND ctime IS NOT NULL GROUP BY id, ctime)"""

MERCHANT_NAME_ASOF_SQL = """
SELECT p.src_partition, p.src_offset, p.event_id, p.merchant_account_id, p.created_at, a.name, a.ctime
FROM (SELECT * FROM {m} m WHERE merchant_account_id IS NOT NULL AND created_at IS NOT NULL) p
ASOF JOIN {accounts} a ON p.merchant_account_id = a.id AND p.created_at >= a.ctime
"""

MERCHANT_NAME_HISTORY_JOIN_SQL = """
SELECT p.src_partition, p.src_offset, p.event_id, a.src_partition AS account_src_partition,
       a.src_offset AS account_src_offset, a.name, a.ctime
FROM {m} p JOIN ({parsed}) a ON p.merchant_account_id = a.id
"""

EVENT_ACK_INTERVAL_JOIN_SQL = """
SELECT m.src_partition, m.src_offset, a.ack_id, m.event_id, make_timestamp(m.created_at * 1000) AS created_at,
       a.acked_at
FROM {m} m JOIN event_acks a ON a.event_id = m.event_id
WHERE make_timestamp(m.created_at * 1000) BETWEEN CAST(a.acked_at AS TIMESTAMP) - INTERVAL 10 SECOND
                                          AND CAST(a.acked_at AS TIMESTAMP) + INTERVAL 5 SECOND
"""

CONTACT_LOOKUP_JOIN_SQL = """
SELECT m.src_partition, m.src_offset, m.event_id, m.intent.phone AS phone, d.mid, d.mail
FROM {m} m JOIN ({dim}) d ON d.phone = m.intent.phone
"""


def _bind(sql: str) -> str:
    rates = _RATES.replace("{parsed}", RATE_LINES_ARRIVAL_SQL)
    accounts = _ACCOUNTS.replace("{parsed}", ACCOUNT_LINES_ARRIVAL_SQL)
    amount = ("CASE WHEN regexp_matches(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), "
              "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
              "THEN CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) END")
    return (sql.replace("{m}", _M).replace("{rates}", rates).replace("{accounts}", accounts)
            .replace("{parsed}", ACCOUNT_LINES_PARSE_SQL).replace("{dim}", CONTACT_DIMENSION_SQL)
            .replace("{amount}", amount).replace("{mid}", amount.replace("amount", "mid")))


PAYMENT_RATE_ENRICHMENT_SQL = _bind(PAYMENT_RATE_ENRICHMENT_SQL)
RATE_VALIDITY_RANGES_SQL = _bind(RATE_VALIDITY_RANGES_SQL)
RATE_SNAPSHOT_AT_SQL = _bind(RATE_SNAPSHOT_AT_SQL)
MERCHANT_CAPTURED_USD_DAILY_SQL = _bind(MERCHANT_CAPTURED_USD_DAILY_SQL)
MERCHANT_NAME_ASOF_SQL = _bind(MERCHANT_NAME_ASOF_SQL)
MERCHANT_NAME_HISTORY_JOIN_SQL = _bind(MERCHANT_NAME_HISTORY_JOIN_SQL)
EVENT_ACK_INTERVAL_JOIN_SQL = _bind(EVENT_ACK_INTERVAL_JOIN_SQL)
CONTACT_LOOKUP_JOIN_SQL = _bind(CONTACT_LOOKUP_JOIN_SQL)
