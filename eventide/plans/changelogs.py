"""Running results published as retract changelogs, one change per arriving input.

Every job here processes messages in arrival order per key; the running
state is a skew-safe prefix scan (arrival minutes as blocks), so a merchant
with a large share of the traffic is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.money import money_sum
from eventide.functions.text import envelope_schema, json_envelope, retract_text
from eventide.operators.changelog import number_changes, update_changes
from eventide.operators.ordered import first_occurrence_flags
from eventide.operators.scan import Running, running
from eventide.plans.common import payment_messages
from eventide.plans.metrics import (AMOUNT_METRICS, CAPTURE_INPUTS, CAPTURED, COUNT_METRICS, DISTINCT_METRICS, INTENT_CREATED,
                                    METRIC_COLUMNS, METRIC_INPUTS, PARTS, PRODUCT_INPUTS, RECEIVED, captured_values,
                                    daily_intent_created, metric_increments, product_rows, value, weighted_avg_result)
from eventide.sources.topics import ARRIVAL, arrival_block

MERCHANT = "merchant_account_id"


def _block() -> Column:
    return arrival_block("ingest_ts")


def merchant_metrics_changes(msgs: DataFrame) -> DataFrame:
    """The merchant metrics changelog from one-row-per-message events."""
    inc = metric_increments(msgs)
    inc = first_occurrence_flags(inc, [MERCHANT, "payment_intent_id"], {
        "_first_created": F.col("event_type") == INTENT_CREATED,
        "_first_received": F.col("event_type") == RECEIVED})
    incs: dict[str, Column] = {c: F.col(c) for c in COUNT_METRICS}
    incs.update({c + part: F.col(c + part) for c in AMOUNT_METRICS for part in PARTS})
    incs["intent_created_count"] = F.col("_first_created").cast("bigint")
    incs["intent_with_attempt_received_count"] = F.col("_first_received").cast("bigint")
    d = inc.select(MERCHANT, *ARRIVAL, "created_at", *[c.alias(f"_i_{n}") for n, c in incs.items()])
    aggs = [Running(f"_c_{n}", "sum", F.col(f"_i_{n}")) for n in incs]
    aggs += [Running("_max_new", "max", F.col("created_at")),
             Running("_max_old", "max", F.col("created_at"), exclusive=True),
             Running("_n", "sum", F.lit(1).cast("bigint"))]
    r = running(d, [MERCHANT], ARRIVAL, _block(), aggs)

    def row(total: Callable[[str], Column]) -> dict[str, Column]:
        return {n: total(n).cast("bigint") for n in COUNT_METRICS + DISTINCT_METRICS} | {
            n: money_sum(*[total(n + part) for part in PARTS]) for n in AMOUNT_METRICS}

    new = row(lambda n: F.col(f"_c_{n}"))
    old = row(lambda n: F.col(f"_c_{n}") - F.col(f"_i_{n}"))
    new["max_created_at"], old["max_created_at"] = F.col("_max_new"), F.col("_max_old")
    new = {n: new[n] for n in METRIC_COLUMNS}
    old = {n: old[n] for n in METRIC_COLUMNS}
    changed = F.lit(False)
    for n in METRIC_COLUMNS:
        changed = changed | ~new[n].eqNullSafe(old[n])
    changes = update_changes(F.col("_n") == 1, changed, old, new)
    return number_changes(r, [MERCHANT], ARRIVAL, _block(), changes, METRIC_COLUMNS)


def merchant_metrics_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant payment metrics as a retract changelog, one update per arriving message."""
    return merchant_metrics_changes(payment_messages(spark, tables, METRIC_INPUTS))


def metrics_json_retract_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The merchant metrics changelog as JSON envelopes with a leading ``retractFlag``."""
    ch = merchant_metrics_changelog(spark, tables)
    fields = [(MERCHANT, F.col(MERCHANT))] + [(n, F.col(n)) for n in METRIC_COLUMNS]
    return ch.select(MERCHANT, "seq", F.col(MERCHANT).alias("msg_key"),
                     json_envelope(fields, retract_flag=F.col("flag")).alias("msg_value"))


def daily_count_text_retract_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Daily intent-created counts as a text retract changelog, one change per message.

    Every message changes its group's count, so the k-th message of a group
    emits the add of count 1 (seq 1) when k = 1, else the withdrawal of
    k - 1 (seq 2k - 2) and the add of k (seq 2k - 1): one running count
    gives the whole changelog.
    """
    msgs = payment_messages(spark, tables, [MERCHANT, "created_at"], where=F.col("event_type") == INTENT_CREATED)
    created = daily_intent_created(msgs).select(MERCHANT, "ttt", *ARRIVAL)
    keys = [MERCHANT, "ttt"]
    r = running(created, keys, ARRIVAL, _block(), [Running("_n", "sum", F.lit(1).cast("bigint"))])
    k = F.col("_n")
    changes = F.when(k == 1, F.array(F.struct(F.lit(1).cast("bigint").alias("seq"), F.lit(True).alias("flag"),
                                              k.alias("cnt"))))
    changes = changes.otherwise(F.array(
        F.struct((2 * k - 2).alias("seq"), F.lit(False).alias("flag"), (k - 1).alias("cnt")),
        F.struct((2 * k - 1).alias("seq"), F.lit(True).alias("flag"), k.alias("cnt"))))
    ch = r.select(*keys, F.inline(changes))
    return ch.select(MERCHANT, "ttt", "seq", F.col(MERCHANT).alias("msg_key"),
                     retract_text("flag", [MERCHANT, "ttt", "cnt"]).alias("msg_value"))


def weighted_avg_unit_price_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted average unit price per merchant as a changelog, one update per product row."""
    msgs = payment_messages(spark, tables, PRODUCT_INPUTS, where=F.col("event_type") == INTENT_CREATED)
    rows = product_rows(msgs).filter(
        F.col("v").isNotNull() & F.col("w").isNotNull()).select(MERCHANT, *ARRIVAL, "pos", "v", "w")
    order = ARRIVAL + ["pos"]
    r = running(rows, [MERCHANT], order, _block(), [
        Running("_sv", "sum", value(F.col("v"), F.col("w"))), Running("_sw", "sum", F.col("w")),
        Running("_n", "sum", F.lit(1).cast("bigint"))])

    new = weighted_avg_result(F.col("_sv"), F.col("_sw"))
    old = weighted_avg_result(F.col("_sv") - value(F.col("v"), F.col("w")), F.col("_sw") - F.col("w"))
    changes = update_changes(F.col("_n") == 1, ~new.eqNullSafe(old), {"avg_unit_price_cents": old},
                             {"avg_unit_price_cents": new})
    return number_changes(r, [MERCHANT], order, _block(), changes, ["avg_unit_price_cents"])


def top2_changes(values: DataFrame, key: str, value: str) -> DataFrame:
    """Changelog of the per-key top two values in arrival order.

    With ``M`` the running maximum, the running second-largest value (with
    multiplicity) is the running maximum of ``min(v, M before v)``; both are
    prefix maxima, so the state per key is two numbers.
    """
    d = values.select(key, *ARRIVAL, F.col(value).alias("_v"))
    r1 = running(d, [key], ARRIVAL, _block(), [Running("_m_new", "max", F.col("_v")),
                                                 Running("_m_old", "max", F.col("_v"), exclusive=True)])
    # least() skips nulls; the first value has no predecessor and no second place.
    r1 = r1.withColumn("_x", F.when(F.col("_m_old").isNotNull(), F.least(F.col("_v"), F.col("_m_old"))))
    r2 = running(r1, [key], ARRIVAL, _block(), [Running("_s_new", "max", F.col("_x")),
                                                  Running("_s_old", "max", F.col("_x"), exclusive=True)])

    def rank_changes(old: Column, new: Column, rank: int) -> list[Column]:
        moved = ~new.eqNullSafe(old) & new.isNotNull()
        mk = lambda flag, v: F.struct(F.lit(flag).alias("flag"), v.alias("v"), F.lit(rank).alias("rank"),
                                      (moved & (v.isNotNull() if not flag else F.lit(True))).alias("_keep"))
        return [mk(False, old), mk(True, new)]

    arr = F.array(*rank_changes(F.col("_m_old"), F.col("_m_new"), 1),
                  *rank_changes(F.col("_s_old"), F.col("_s_new"), 2))
    kept = F.transform(F.filter(arr, lambda c: c["_keep"]),
                       lambda c: F.struct(c["flag"].alias("flag"), c["v"].alias("v"), c["rank"].alias("rank")))
    ch = number_changes(r2, [key], ARRIVAL, _block(), kept, ["v", "rank"])
    return ch.withColumn("rank", F.col("rank").cast("int"))


def top2_captured_amounts_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Per-merchant top two captured amounts as a changelog, updated per capture in arrival order."""
    vals = captured_values(payment_messages(spark, tables, CAPTURE_INPUTS, where=F.col("event_type") == CAPTURED))
    return top2_changes(vals, MERCHANT, "v").select(MERCHANT, "seq", "flag", "v", "rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"

DAILY_COUNT_TEXT_RETRACT_MESSAGES_SQL = f"""
WITH c AS (
  SELECT merchant_account_id, strftime(make_timestamp(created_at * 1000), '%Y-%m-%d') AS ttt,
         row_number() OVER (PARTITION BY merchant_account_id, strftime(make_timestamp(created_at * 1000), '%Y-%m-%d')
                            ORDER BY ingest_ts, src_partition, src_offset) AS k
  FROM {_M} m WHERE event_type = 'payment_intent.created'),
e AS (
  SELECT merchant_account_id, ttt, 1 AS seq, true AS flag, 1 AS cnt FROM c WHERE k = 1
  UNION ALL SELECT merchant_account_id, ttt, 2 * k - 2, false, k - 1 FROM c WHERE k > 1
  UNION ALL SELECT merchant_account_id, ttt, 2 * k - 1, true, k FROM c WHERE k > 1)
SELECT merchant_account_id, ttt, seq, merchant_account_id AS msg_key,
  CASE WHEN flag THEN 'true,' ELSE 'false,' END || coalesce(merchant_account_id, 'null') || ',' ||
  coalesce(ttt, 'null') || ',' || cnt AS msg_value
FROM e
"""

_MONEY = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
          "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
          "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) END")
_ARR = "ingest_ts, src_partition, src_offset"
_NEW = ("c_rc, c_ac, CAST(c_red AS DECIMAL(38,2)), c_cc, CAST(c_ca AS DECIMAL(38,2)), c_rfc, "
        "CAST(c_rfa AS DECIMAL(38,2)), c_fc, c_fr, mx")
_OLD = ("c_rc - rc, c_ac - ac, CAST(c_red - red AS DECIMAL(38,2)), c_cc - cc, CAST(c_ca - ca AS DECIMAL(38,2)), "
        "c_rfc - rfc, CAST(c_rfa - rfa AS DECIMAL(38,2)), c_fc - fc, c_fr - fr, mx_old")

_NEW_AS = ", ".join(f"{e} AS {n}" for e, n in zip(
    ["c_rc", "c_ac", "CAST(c_red AS DECIMAL(38,2))", "c_cc", "CAST(c_ca AS DECIMAL(38,2))", "c_rfc",
     "CAST(c_rfa AS DECIMAL(38,2))", "c_fc", "c_fr", "mx"], METRIC_COLUMNS))

MERCHANT_METRICS_CHANGELOG_SQL = f"""
WITH m AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events),
i AS (
  SELECT merchant_account_id, {_ARR}, created_at,
    CAST(event_type = 'payment_attempt.received' AS BIGINT) AS rc,
    CAST(event_type = 'payment_attempt.authorized' AS BIGINT) AS ac,
    CAST(event_type = 'payment_attempt.capture_requested' AS BIGINT) AS cc,
    CAST(event_type = 'refund.succeeded' AS BIGINT) AS rfc,
    CASE WHEN event_type = 'payment_attempt.authentication_redirected'
         THEN coalesce({_MONEY.format(c='attempt.amount')}, 0) ELSE 0 END AS red,
    CASE WHEN event_type = 'payment_attempt.capture_requested'
         THEN coalesce({_MONEY.format(c='attempt.captured_amount')}, 0) ELSE 0 END AS ca,
    CASE WHEN event_type = 'refund.succeeded'
         THEN coalesce({_MONEY.format(c='refund.refund_amount')}, 0) ELSE 0 END AS rfa,
    CAST(event_type = 'payment_intent.created' AND row_number() OVER (
      PARTITION BY merchant_account_id, payment_intent_id, event_type = 'payment_intent.created'
      ORDER BY {_ARR}) = 1 AS BIGINT) AS fc,
    CAST(event_type = 'payment_attempt.received' AND row_number() OVER (
      PARTITION BY merchant_account_id, payment_intent_id, event_type = 'payment_attempt.received'
      ORDER BY {_ARR}) = 1 AS BIGINT) AS fr
  FROM m),
r AS (
  SELECT *, sum(rc) OVER w AS c_rc, sum(ac) OVER w AS c_ac, sum(cc) OVER w AS c_cc, sum(rfc) OVER w AS c_rfc,
    sum(red) OVER w AS c_red, sum(ca) OVER w AS c_ca, sum(rfa) OVER w AS c_rfa, sum(fc) OVER w AS c_fc,
    sum(fr) OVER w AS c_fr, max(created_at) OVER w AS mx, row_number() OVER w AS n,
    max(created_at) OVER (PARTITION BY merchant_account_id ORDER BY {_ARR}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx_old
  FROM i WINDOW w AS (PARTITION BY merchant_account_id ORDER BY {_ARR} ROWS UNBOUNDED PRECEDING)),
c AS (SELECT *, n = 1 AS first, ({_NEW.replace('c_', 'r.c_')}) IS DISTINCT FROM ({_OLD}) AS changed FROM r),
s AS (
  SELECT *, coalesce(sum(CASE WHEN first THEN 1 WHEN changed THEN 2 ELSE 0 END) OVER (
      PARTITION BY merchant_account_id ORDER BY {_ARR} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seq0
  FROM c)
SELECT merchant_account_id, seq0 + 1 AS seq, true AS flag, {_NEW_AS} FROM s WHERE first
UNION ALL SELECT merchant_account_id, seq0 + 1, false, {_OLD} FROM s WHERE NOT first AND changed
UNION ALL SELECT merchant_account_id, seq0 + 2, true, {_NEW} FROM s WHERE NOT first AND changed
"""

_CENTS = "CASE WHEN {m} * 100 = floor({m} * 100) THEN CAST({m} * 100 AS BIGINT) END"

TOP2_CAPTURED_AMOUNTS_CHANGELOG_SQL = f"""
WITH m AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events),
v AS (SELECT merchant_account_id, {_ARR}, {_CENTS.format(m=_MONEY.format(c='attempt.captured_amount'))} AS v
      FROM m WHERE event_type = 'payment_attempt.capture_requested'),
r AS (SELECT *,
        list_sort(list(v) OVER (PARTITION BY merchant_account_id ORDER BY {_ARR} ROWS UNBOUNDED PRECEDING),
                  'DESC') AS l,
        list_sort(list(v) OVER (PARTITION BY merchant_account_id ORDER BY {_ARR}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'DESC') AS lo
      FROM v WHERE v IS NOT NULL),
c AS (SELECT *, l[1] AS n1, l[2] AS n2, lo[1] AS o1, lo[2] AS o2 FROM r),
k AS (SELECT *,
        CAST(n1 IS DISTINCT FROM o1 AND o1 IS NOT NULL AS INT) AS k1w, CAST(n1 IS DISTINCT FROM o1 AS INT) AS k1a,
        CAST(n2 IS DISTINCT FROM o2 AND n2 IS NOT NULL AND o2 IS NOT NULL AS INT) AS k2w,
        CAST(n2 IS DISTINCT FROM o2 AND n2 IS NOT NULL AS INT) AS k2a FROM c),
s AS (SELECT *, coalesce(sum(k1w + k1a + k2w + k2a) OVER (PARTITION BY merchant_account_id ORDER BY {_ARR}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seq0 FROM k)
SELECT merchant_account_id, seq0 + 1 AS seq, false AS flag, o1 AS v, 1 AS rank FROM s WHERE k1w = 1
UNION ALL SELECT merchant_account_id, seq0 + k1w + 1, true, n1, 1 FROM s WHERE k1a = 1
UNION ALL SELECT merchant_account_id, seq0 + k1w + k1a + 1, false, o2, 2 FROM s WHERE k2w = 1
UNION ALL SELECT merchant_account_id, seq0 + k1w + k1a + k2w + 1, true, n2, 2 FROM s WHERE k2a = 1
"""

WEIGHTED_AVG_UNIT_PRICE_CHANGELOG_SQL = f"""
WITH m AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events
           WHERE event_type = 'payment_intent.created'),
p AS (SELECT merchant_account_id, {_ARR}, generate_subscripts(intent.products, 1) AS pos,
             unnest(intent.products) AS pr FROM m),
v AS (SELECT merchant_account_id, {_ARR}, pos,
             {_CENTS.format(m=_MONEY.format(c='pr.unit_price'))} AS v, CAST(pr.quantity AS BIGINT) AS w FROM p),
r AS (SELECT *, sum(v * w) OVER x AS sv, sum(w) OVER x AS sw, row_number() OVER x AS n
      FROM v WHERE v IS NOT NULL AND w IS NOT NULL
      WINDOW x AS (PARTITION BY merchant_account_id ORDER BY {_ARR}, pos ROWS UNBOUNDED PRECEDING)),
a AS (SELECT *, CASE WHEN sw <> 0 THEN CAST(trunc(sv / sw) AS BIGINT) END AS new_avg,
             CASE WHEN sw - w <> 0 THEN CAST(trunc((sv - v * w) / (sw - w)) AS BIGINT) END AS old_avg FROM r),
c AS (SELECT *, n = 1 AS first, new_avg IS DISTINCT FROM old_avg AS changed FROM a),
s AS (SELECT *, coalesce(sum(CASE WHEN first THEN 1 WHEN changed THEN 2 ELSE 0 END) OVER (
        PARTITION BY merchant_account_id ORDER BY {_ARR}, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS seq0 FROM c)
SELECT merchant_account_id, seq0 + 1 AS seq, true AS flag, new_avg AS avg_unit_price_cents FROM s WHERE first
UNION ALL SELECT merchant_account_id, seq0 + 1, false, old_avg FROM s WHERE NOT first AND changed
UNION ALL SELECT merchant_account_id, seq0 + 2, true, new_avg FROM s WHERE NOT first AND changed
"""


def _metrics_json_sql() -> str:
    names = [MERCHANT] + METRIC_COLUMNS
    header = envelope_schema(names, retract_flag=True)
    parts = ["""'"retractFlag":' || CASE WHEN flag THEN '"true"' ELSE '"false"' END"""]
    parts += [f"""'"{n}":' || CAST(to_json(coalesce(CAST({n} AS VARCHAR), 'null')) AS VARCHAR)""" for n in names]
    value = "'{\"schema\":" + header + ",\"payload\":{' || " + " || ',' || ".join(parts) + " || '}}'"
    return (f"SELECT merchant_account_id, seq, merchant_account_id AS msg_key, {value} AS msg_value "
            f"FROM ({MERCHANT_METRICS_CHANGELOG_SQL})")


METRICS_JSON_RETRACT_MESSAGES_SQL = _metrics_json_sql()
