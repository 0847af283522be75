"""Statements and reconciliations over the payment topic: settlement, funnel, missing acks, baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.money import REPORT_TYPE, is_money_text, money_parts, money_sum
from eventide.functions.timecols import epoch_ms_to_ts, utc_date
from eventide.operators.changelog import change, number_changes
from eventide.operators.scan import Running, running
from eventide.plans.common import payment_messages, table
from eventide.plans.metrics import (AUTHORIZED, CAPTURED, INTENT_CREATED, RECEIVED, REFUNDED, priced_products, value,
                                    weighted_avg_result)
from eventide.session import run_folder
from eventide.sources.topics import ARRIVAL, arrival_block, arrival_key

MERCHANT = "merchant_account_id"
STATEMENT_KEYS = [MERCHANT, "currency", "day"]


def settled_events(events: DataFrame) -> DataFrame:
    """Captures and refunds with their amount text, one per event id: the first that arrived.

    A retry that comes with another type than the first arrival is still a
    retry, so the first arrival is found among all events.
    """
    kind = F.when(F.col("event_type") == CAPTURED, "capture").when(F.col("event_type") == REFUNDED, "refund")
    refund = kind == "refund"
    rows = events.select("event_id", F.struct(
        arrival_key().alias("arrival"), kind.alias("kind"), MERCHANT, "created_at",
        F.when(refund, F.col("refund.refund_currency")).otherwise(F.col("attempt.currency")).alias("currency"),
        F.when(refund, F.col("refund.refund_amount")).otherwise(F.col("attempt.captured_amount")).alias("amount")
    ).alias("event"))
    first = rows.groupBy("event_id").agg(F.min("event").alias("event")).filter("event.kind IS NOT NULL")
    return first.select("event_id", "event.*", utc_date("event.created_at").alias("day"),
                        F.coalesce(is_money_text("event.amount"), F.lit(False)).alias("valid"))


def settlement_statement(settled: DataFrame) -> DataFrame:
    """Counts and sums of captures and refunds per merchant, currency and day."""
    def of(kind: str) -> Column:
        return F.col("valid") & (F.col("kind") == kind)

    def total(kind: str) -> Column:
        return money_sum(*[F.coalesce(F.sum(F.when(of(kind), part)), F.lit(0)) for part in money_parts("amount")])

    sums = settled.groupBy(*STATEMENT_KEYS).agg(
        F.count_if(of("capture")).alias("captures"), total("capture").alias("captured_amount"),
        F.count_if(of("refund")).alias("refunds"), total("refund").alias("refunded_amount"),
        F.count_if(~F.col("valid")).alias("rejected"))
    net = F.try_subtract("captured_amount", "refunded_amount").try_cast(REPORT_TYPE)
    return sums.withColumn("net_amount", net).select(
        *STATEMENT_KEYS, "captures", "captured_amount", "refunds", "refunded_amount", "net_amount", "rejected")


def write_settlement(spark: SparkSession, tables: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the statement and the quarantine under the folder ``out``; return both tables.

    Events are classified once and written, partitioned by whether their
    amount is readable; the part that is not is the quarantine.
    """
    events = table(spark, tables, "payment_events")
    settled_events(events).write.partitionBy("valid").parquet(f"{out}/events")
    settled = spark.read.schema("event_id string, arrival struct<ingest_ts timestamp, src_partition int, src_offset bigint>, "
                                "kind string, merchant_account_id string, created_at bigint, currency string, "
                                "amount string, day date, valid boolean").parquet(f"{out}/events")
    settlement_statement(settled).write.parquet(f"{out}/statement")
    return spark.read.parquet(f"{out}/statement"), settled.filter("NOT valid")


def merchant_settlement_daily(spark: SparkSession, tables: str) -> DataFrame:
    """What each merchant captured, refunded and is owed per currency and UTC day, with rejected events counted."""
    return write_settlement(spark, tables, run_folder(spark, "settlement"))[0]


def refund_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Payment attempts, per currency, refunded beyond what they captured or with amounts that can't be read.

    Of the arrivals of an event id only the first counts.  Captures without an
    attempt or currency belong to no refund.  Sums are compared exactly and
    shown rounded.
    """
    capture = F.col("event_type") == CAPTURED
    events = table(spark, tables, "payment_events").select("event_id", F.struct(
        arrival_key().alias("arrival"), "event_type",
        F.when(capture, F.col("payment_attempt_id")).otherwise(F.col("refund.payment_attempt_id")).alias("payment_attempt_id"),
        F.when(capture, F.col("attempt.currency")).otherwise(F.col("refund.refund_currency")).alias("currency"),
        F.when(capture, F.col("attempt.captured_amount")).otherwise(F.col("refund.refund_amount")).alias("amount")).alias("event"))
    first = events.groupBy("event_id").agg(F.min("event").alias("event")).select("event.*").filter(
        (F.col("event_type") == REFUNDED) | (capture & F.col("payment_attempt_id").isNotNull() & F.col("currency").isNotNull()))
    of = lambda kind, part: F.coalesce(F.sum(F.when(F.col("event_type") == kind, part)), F.lit(0))
    units, fraction = money_parts("amount")
    sums = first.groupBy("payment_attempt_id", "currency").agg(
        of(CAPTURED, units).alias("cu"), of(CAPTURED, fraction).alias("cf"), of(REFUNDED, units).alias("ru"), of(REFUNDED, fraction).alias("rf"),
        F.count_if(F.col("event_type") == REFUNDED).alias("refunds"),
        F.count_if(~F.coalesce(is_money_text("amount"), F.lit(False))).alias("unreadable"))
    more = F.col("rf") - F.col("cf")
    whole = F.col("ru") - F.col("cu") + F.floor(more)
    beyond = (whole > 0) | ((whole == 0) & (more > F.floor(more)))
    return sums.filter((F.col("refunds") > 0) & (beyond | (F.col("unreadable") > 0))).select(
        "payment_attempt_id", "currency", money_sum(F.col("cu"), F.col("cf")).alias("captured_amount"),
        money_sum(F.col("ru"), F.col("rf")).alias("refunded_amount"), "unreadable")


#: Funnel stages after creation, by the event type that reaches them.
STAGES = {"attempted": RECEIVED, "authorized": AUTHORIZED, "captured": CAPTURED, "refunded": REFUNDED}


def payment_funnel_daily(spark: SparkSession, tables: str) -> DataFrame:
    """How many of the payment intents created per merchant and UTC day reached each later stage, on any day.

    Copies and retries of an event change neither a first arrival nor a
    reached stage, so the topic is shuffled once, as one row per intent and task.
    """
    kind = F.col("event_type")
    events = table(spark, tables, "payment_events").filter(
        kind.isin(INTENT_CREATED, *STAGES.values()) & F.col("payment_intent_id").isNotNull())
    created = F.struct(arrival_key().alias("arrival"), MERCHANT, "created_at")
    intents = events.groupBy("payment_intent_id").agg(
        F.min(F.when(kind == INTENT_CREATED, created)).alias("created"),
        *[F.max(kind == reached).alias(stage) for stage, reached in STAGES.items()]).filter("created IS NOT NULL")
    days = intents.groupBy(F.col(f"created.{MERCHANT}").alias(MERCHANT), utc_date("created.created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("created"), *[F.count_if(stage).alias(stage) for stage in STAGES])
    return days.withColumn("capture_rate", F.col("captured") / F.col("created"))


def unacknowledged_attempts(spark: SparkSession, tables: str, before: str = "10 seconds",
                            after: str = "5 seconds") -> DataFrame:
    """Attempt messages without an acknowledgement from ``after`` before to ``before`` after them.

    ``first_acked_at`` is the earliest acknowledgement at any other time.  Both
    joins are on the event id, so messages and acks are shuffled once.
    """
    attempts = payment_messages(spark, tables, ["event_id", "event_type", MERCHANT, "created_at"],
                                where=F.col("event_type").startswith("payment_attempt."))
    acks = table(spark, tables, "event_acks").select("event_id", "acked_at")
    at = epoch_ms_to_ts("created_at")
    in_time = ((attempts["event_id"] == acks["event_id"]) & (at >= F.col("acked_at") - F.expr(f"INTERVAL {before}"))
               & (at <= F.col("acked_at") + F.expr(f"INTERVAL {after}")))
    first = acks.groupBy("event_id").agg(F.min("acked_at").alias("first_acked_at"))
    return attempts.join(acks, in_time, "left_anti").join(first, "event_id", "left").select(
        "src_partition", "src_offset", "event_id", "event_type", MERCHANT, "created_at", "first_acked_at")


def basket_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Product rows put into and withdrawn from merchants as payment intents get new baskets.

    A message becomes its intent's current one if no earlier arrival has a
    later event time.  It withdraws the products of the message before
    (``sign`` -1) from that one's merchant and adds its own (1).  ``pos``
    orders the rows of a message.
    """
    msgs = payment_messages(spark, tables, [MERCHANT, "payment_intent_id", "created_at", "intent.products"],
                            where=F.col("intent").isNotNull())
    msgs = msgs.select("payment_intent_id", *ARRIVAL, F.coalesce("created_at", F.lit(0)).alias("at"),
                       F.struct(MERCHANT, "intent.products").alias("basket"))
    intent = ["payment_intent_id"]
    timed = running(msgs, intent, ARRIVAL, arrival_block(), [Running("latest", "max", F.col("at"), exclusive=True)])
    current = timed.filter("latest IS NULL OR at >= latest").select(*intent, *ARRIVAL, "basket")
    held = running(current, intent, ARRIVAL, arrival_block(), [Running("old", "last", F.col("basket"), exclusive=True)])
    moves = held.select(*ARRIVAL, F.posexplode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("basket")),
        F.struct(F.lit(1).alias("sign"), F.col("basket").alias("basket")))).alias("step", "move"))
    rows = moves.select(*ARRIVAL, "step", "move.sign", f"move.basket.{MERCHANT}",
                        F.posexplode("move.basket.products").alias("place", "product"))
    return (priced_products(rows, "product").filter("v IS NOT NULL AND w IS NOT NULL")
            .select(MERCHANT, *ARRIVAL, F.struct("step", "place").alias("pos"), "sign", "v", "w"))


def current_basket_unit_price(spark: SparkSession, tables: str) -> DataFrame:
    """Units and average unit price in cents per merchant, over the current basket of each payment intent."""
    sign = F.col("sign")
    sums = basket_changes(spark, tables).groupBy(MERCHANT).agg(
        F.sum(sign).alias("rows"), F.sum(sign * F.col("w")).alias("units"),
        F.sum(value(F.col("v"), sign * F.col("w"))).alias("value")).filter("rows > 0")
    return sums.select(MERCHANT, "units", weighted_avg_result(F.col("value"), F.col("units")).alias("avg_unit_price_cents"))


def current_basket_unit_price_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """The same averages as a retract changelog, one update per product row added or withdrawn."""
    signed = {"rows": F.col("sign").cast("bigint"), "units": F.col("sign") * F.col("w"), "value": value(F.col("v"), F.col("sign") * F.col("w"))}
    changes = basket_changes(spark, tables).select(
        MERCHANT, *ARRIVAL, "pos", *[by.alias(f"by_{name}") for name, by in signed.items()])
    order = [*ARRIVAL, "pos"]
    sums = running(changes, [MERCHANT], order, arrival_block(),
                   [Running(name, "sum", F.col(f"by_{name}")) for name in signed])
    new = {name: F.col(name) for name in signed}
    old = {name: F.col(name) - F.col(f"by_{name}") for name in signed}

    def shown(state: dict[str, Column]) -> dict[str, Column]:
        return {"units": state["units"], "avg_unit_price_cents": weighted_avg_result(state["value"], state["units"]),
                "present": state["rows"] > 0}

    before, after = change(False, shown(old)), change(True, shown(new))
    differs = ~before.dropFields("flag").eqNullSafe(after.dropFields("flag"))
    emitted = F.filter(F.array(before, after), lambda row: row["present"] & differs)
    return number_changes(sums, [MERCHANT], order, arrival_block(), emitted, ["units", "avg_unit_price_cents"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"
_ARRIVED = "(ingest_ts, src_partition, src_offset)"
_TRIMMED = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_IS_MONEY = f"regexp_full_match({_TRIMMED}, " + r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"

MERCHANT_SETTLEMENT_DAILY_SQL = f"""
WITH f AS (SELECT * FROM {_M} m
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, src_partition, src_offset) = 1),
e AS (SELECT merchant_account_id, attempt.currency AS currency, created_at, 'c' AS kind, attempt.captured_amount AS a
      FROM f WHERE event_type = 'payment_attempt.capture_requested'
      UNION ALL
      SELECT merchant_account_id, refund.refund_currency, created_at, 'r', refund.refund_amount
      FROM f WHERE event_type = 'refund.succeeded'),
v AS (SELECT *, CASE WHEN {_IS_MONEY.format(c='a')} THEN CAST({_TRIMMED.format(c='a')} AS DECIMAL(38,18)) END AS x,
             CAST(make_timestamp(created_at * 1000) AS DATE) AS day FROM e),
s AS (SELECT merchant_account_id, currency, day,
        count(x) FILTER (WHERE kind = 'c') AS captures,
        CAST(coalesce(sum(x) FILTER (WHERE kind = 'c'), 0) AS DECIMAL(38,2)) AS captured_amount,
        count(x) FILTER (WHERE kind = 'r') AS refunds,
        CAST(coalesce(sum(x) FILTER (WHERE kind = 'r'), 0) AS DECIMAL(38,2)) AS refunded_amount,
        count(*) - count(x) AS rejected
      FROM v GROUP BY ALL)
SELECT merchant_account_id, currency, day, captures, captured_amount, refunds, refunded_amount,
       captured_amount - refunded_amount AS net_amount, rejected
FROM s
"""

PAYMENT_FUNNEL_DAILY_SQL = f"""
WITH i AS (SELECT payment_intent_id, merchant_account_id, CAST(make_timestamp(created_at * 1000) AS DATE) AS day
           FROM payment_events WHERE event_type = 'payment_intent.created' AND payment_intent_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY payment_intent_id ORDER BY ingest_ts, src_partition, src_offset) = 1),
s AS (SELECT *, {", ".join(f"payment_intent_id IN (SELECT payment_intent_id FROM payment_events WHERE event_type = '{t}' AND payment_intent_id IS NOT NULL) AS {n}" for n, t in STAGES.items())}
      FROM i)
SELECT merchant_account_id, day, count(*) AS created, {", ".join(f"count(*) FILTER (WHERE {n}) AS {n}" for n in STAGES)},
       count(*) FILTER (WHERE captured) / count(*) AS capture_rate
FROM s GROUP BY merchant_account_id, day
"""

UNACKNOWLEDGED_ATTEMPTS_SQL = f"""
SELECT src_partition, src_offset, event_id, event_type, merchant_account_id, created_at,
       (SELECT min(acked_at) FROM event_acks a WHERE a.event_id = m.event_id) AS first_acked_at
FROM {_M} m
WHERE starts_with(event_type, 'payment_attempt.') AND NOT EXISTS (
  SELECT 1 FROM event_acks a WHERE a.event_id = m.event_id
    AND created_at * 1000 BETWEEN epoch_us(a.acked_at) - 10000000 AND epoch_us(a.acked_at) + 5000000)
"""

CURRENT_BASKET_UNIT_PRICE_SQL = f"""
WITH c AS (SELECT merchant_account_id, unnest(intent.products) AS p
           FROM (SELECT * FROM {_M} m WHERE intent IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY payment_intent_id ORDER BY coalesce(created_at, 0) DESC,
                                            ingest_ts DESC, src_partition DESC, src_offset DESC) = 1)),
v AS (SELECT merchant_account_id, CAST(p.quantity AS BIGINT) AS w,
        CASE WHEN {_IS_MONEY.format(c='p.unit_price')} THEN CAST({_TRIMMED.format(c='p.unit_price')} AS DECIMAL(38,18)) * 100 END AS x
      FROM c)
SELECT merchant_account_id, CAST(sum(w) AS BIGINT) AS units,
       CASE WHEN sum(w) <> 0 THEN CAST(trunc(sum(CAST(x AS BIGINT) * w) / sum(w)) AS BIGINT) END AS avg_unit_price_cents
FROM v WHERE x = floor(x) AND w IS NOT NULL GROUP BY merchant_account_id
"""

REFUND_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM payment_events ORDER BY event_id, ingest_ts, src_partition, src_offset),
a AS (
  SELECT payment_attempt_id, attempt.currency AS currency, attempt.captured_amount AS amount, 0 AS refund FROM e
  WHERE event_type = 'payment_attempt.capture_requested' AND payment_attempt_id IS NOT NULL AND attempt.currency IS NOT NULL
  UNION ALL SELECT refund.payment_attempt_id, refund.refund_currency, refund.refund_amount, 1 FROM e
  WHERE event_type = 'refund.succeeded'),
v AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
  THEN CAST(trim(amount) AS DECIMAL(38,10)) END AS m FROM a),
g AS (SELECT payment_attempt_id, currency, coalesce(sum(m) FILTER (WHERE refund = 0), 0) AS c,
  coalesce(sum(m) FILTER (WHERE refund = 1), 0) AS r, count(*) FILTER (WHERE m IS NULL) AS unreadable
  FROM v GROUP BY 1, 2 HAVING sum(refund) > 0)
SELECT payment_attempt_id, currency, CAST(c AS DECIMAL(38,2)) AS captured_amount, CAST(r AS DECIMAL(38,2)) AS refunded_amount, unreadable
FROM g WHERE r > c OR unreadable > 0
"""
