"""Streaming forms of the payment jobs over a live topic.

Each builder takes the payment topic as a streaming DataFrame (files or
Kafka, decoded to the declared schema) and returns a streaming DataFrame to
start with a sink and a checkpoint.  The jobs that follow arrival order keep
every message, also those of a partition that lags behind, and emit the same
rows as their batch forms.  Windows and event-time joins drop what arrives
behind their watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.money import cents, money_parts, trim_space
from eventide.functions.timecols import epoch_micros, epoch_ms_to_ts
from eventide.operators.windows import window_count
from eventide.plans.common import prune
from eventide.plans.metrics import (CAPTURED, INTENT_CREATED, METRIC_COLUMNS, METRIC_INPUTS, RECEIVED, metric_increments,
                                    metric_totals)
from eventide.plans.ordering import FIRST_OCCURRENCE_TAGS, tag_map
from eventide.sources.csv_lines import RATE_FIELDS, RATE_TYPES, parse_lines
from eventide.session import ensure_utc, run_folder
from eventide.sources.topics import ARRIVAL, MESSAGE_ID, messages, table_stream
from eventide.tables import payment_event_schema
from eventide.streaming.asof import AsofJoinProcessor
from eventide.streaming.seen import as_text, from_text, use_state_store
from eventide.streaming.stateful import (ExpiringTrailingCountProcessor, FirstOccurrenceProcessor, HoppingWindowProcessor,
                                         MetricsChangelogProcessor, SeenBeforeProcessor,
                                         Top2ChangelogProcessor, TrailingCountProcessor, by_key_bucket)

DEFAULT_DELAY = "10 seconds"
#: The end of the year 2261, the latest event time for watermarks: keyed state gets times in nanoseconds.
LATEST_MS = 9_214_646_399_999


def timed_messages(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Events with event time ``event_ts`` (null as the epoch) under a watermark, re-reads collapsed.

    Rows behind the event-time watermark are late and dropped, as windows
    and event-time state require.
    """
    ev = events.withColumn("event_ts", epoch_ms_to_ts("created_at", null_as=0)).withWatermark("event_ts", delay)
    return ev.dropDuplicatesWithinWatermark(MESSAGE_ID)


def trailing_count_stream(events: DataFrame, window_minutes: int = 60, key: str = "payment_intent_id",
                          time_ms: str = "created_at", delay: str | None = None) -> DataFrame:
    """Per event, the key's events arrived no later within the trailing window.

    ``time_ms`` is the epoch-millisecond event time, a column or expression
    (null as the epoch).  Every message is counted, however late it arrives,
    so all event times stay in the state.  With a ``delay``, messages behind the
    watermark are dropped, and times that have left every window are forgotten.
    """
    return _counted(messages(_keyed_times(events, key, time_ms)), window_minutes, key, delay)


def trailing_counts(msgs: DataFrame, window_minutes: int, key: str, time_ms: str, delay: str | None = None) -> DataFrame:
    """``trailing_count_stream`` of a stream that has each message once."""
    return _counted(_keyed_times(msgs, key, time_ms), window_minutes, key, delay)


def _keyed_times(msgs: DataFrame, key: str, time_ms: str) -> DataFrame:
    return msgs.select(F.col(key).cast("string").alias("k"), F.coalesce(F.expr(time_ms), F.lit(0)).alias("t_ms"), *ARRIVAL)


def _counted(msgs: DataFrame, window_minutes: int, key: str, delay: str | None) -> DataFrame:
    if window_minutes <= 0:
        raise ValueError("the trailing window must be positive")
    use_state_store(msgs)
    out = f"src_partition int, src_offset bigint, `{key}` string, event_count bigint"
    if delay:
        at = F.timestamp_millis(F.greatest(F.lit(1), F.least(F.lit(LATEST_MS), "t_ms")))
        timed = msgs.withColumn("event_ts", F.least(at, "ingest_ts")).withWatermark("event_ts", delay)
        return timed.groupBy("k").transformWithStateInPandas(
            ExpiringTrailingCountProcessor(window_minutes * 60_000, key), out, "Append", "EventTime")
    return by_key_bucket(msgs).transformWithStateInPandas(
        TrailingCountProcessor(window_minutes * 60_000, key), out, "Append", "None")


def seen_before_stream(events: DataFrame) -> DataFrame:
    """Per event, whether its intent was seen before (state survives restarts)."""
    use_state_store(events)
    msgs = messages(events.select(F.col("payment_intent_id").alias("k"), *ARRIVAL))
    out = "src_partition int, src_offset bigint, payment_intent_id string, seen boolean"
    return by_key_bucket(msgs).transformWithStateInPandas(SeenBeforeProcessor(), out, "Append", "None")


def first_occurrences(msgs: DataFrame, keys: list[str], kinds: dict[str, Column]) -> DataFrame:
    """One more boolean column per kind: true on the key's first message of that kind.

    ``msgs`` is a stream that has each message once, with its arrival order.
    """
    use_state_store(msgs)
    bits = [F.when(is_kind, F.lit(1 << i)).otherwise(F.lit(0)) for i, is_kind in enumerate(kinds.values())]
    rows = msgs.select(as_text(keys).alias("k"), *ARRIVAL, sum(bits[1:], bits[0]).cast("bigint").alias("kinds"),
                       as_text(msgs.columns).alias("message"))
    found = by_key_bucket(rows).transformWithStateInPandas(FirstOccurrenceProcessor(), "message string, first bigint", "Append", "None")
    found = found.select("first", from_text("message", msgs.schema.fields).alias("row"))
    return found.select("row.*", *[(F.col("first").bitwiseAND(F.lit(1 << i)) != 0).alias(name) for i, name in enumerate(kinds)])


def first_occurrence_tags_stream(events: DataFrame) -> DataFrame:
    """Per event, ``pa_tags`` marking its intent's first created and attempt-received events."""
    msgs = messages(events.select("payment_intent_id", "event_type", *ARRIVAL))
    found = first_occurrences(msgs, ["payment_intent_id"], {
        tag: F.col("event_type") == kind for tag, kind in FIRST_OCCURRENCE_TAGS.items()})
    return found.select("src_partition", "src_offset", "payment_intent_id", tag_map().alias("pa_tags"))


def merchant_metrics_stream(msgs: DataFrame) -> DataFrame:
    """The merchant metrics of a stream that has each message once, for update mode.

    The intents that a merchant has seen are keyed state; all else adds up in
    an aggregate that combines before its shuffle, so a busy merchant is no bottleneck.
    """
    rows = msgs.select(*prune(msgs.schema, [*METRIC_INPUTS, *ARRIVAL]))
    tagged = first_occurrences(rows, ["merchant_account_id", "payment_intent_id"], {
        "first_created": F.col("event_type") == INTENT_CREATED, "first_received": F.col("event_type") == RECEIVED})
    return metric_increments(tagged).groupBy("merchant_account_id").agg(*metric_totals(
        F.count_if("first_created"), F.count_if("first_received"), F.max("created_at"))).select("merchant_account_id", *METRIC_COLUMNS)


def top2_changelog_stream(events: DataFrame) -> DataFrame:
    """The per-merchant top two captured amounts as a changelog."""
    use_state_store(events)
    msgs = messages(events).filter(F.col("event_type") == CAPTURED)
    vals = msgs.select("merchant_account_id", *ARRIVAL, cents("attempt.captured_amount").alias("v")).filter("v IS NOT NULL")
    out = "merchant_account_id string, seq bigint, flag boolean, v bigint, rank int"
    return vals.groupBy("merchant_account_id").transformWithStateInPandas(
        Top2ChangelogProcessor(), out, "Append", "None")


def merchant_metrics_changelog_stream(events: DataFrame) -> DataFrame:
    """The merchant metrics as a changelog, one update per message."""
    use_state_store(events)
    amount = lambda text: F.when(money_parts(text)[0].isNotNull(), trim_space(text))
    msgs = messages(events.select(
        "merchant_account_id", "payment_intent_id", "event_type", "created_at", *ARRIVAL,
        amount("attempt.amount").alias("amount_v"), amount("attempt.captured_amount").alias("captured_v"),
        amount("refund.refund_amount").alias("refund_v")))
    fields = [T.StructField("merchant_account_id", T.StringType()), T.StructField("seq", T.LongType()),
              T.StructField("flag", T.BooleanType())]
    for c in METRIC_COLUMNS:
        typ = T.DecimalType(38, 2) if c.endswith("_amount") else T.LongType()
        fields.append(T.StructField(c, typ))
    return msgs.groupBy("merchant_account_id").transformWithStateInPandas(
        MetricsChangelogProcessor(), T.StructType(fields), "Append", "None")


def hopping_status_count_stream(events: DataFrame, delay: str = DEFAULT_DELAY, size_minutes: int = 7200,
                                slide_minutes: int = 1) -> DataFrame:
    """Events per intent status in long hopping windows (default five days sliding by a minute).

    A streaming aggregate counts closed one-slide panes (partially combined
    per task, so a busy status is spread out); a keyed-state step combines
    each status's panes into windows and emits every window once the
    watermark passes its end.
    """
    use_state_store(events)
    slide = f"{int(slide_minutes)} minutes"
    panes = (timed_messages(events, delay).groupBy(F.col("intent.status").alias("status"),
                                                   F.window("event_ts", slide).alias("w"))
             .agg(F.count(F.lit(1)).alias("n")))
    out = "window_start timestamp, window_end timestamp, status string, c bigint"
    return panes.groupBy("status").transformWithStateInPandas(
        HoppingWindowProcessor(size_minutes // slide_minutes, slide_minutes * 60_000, "status"), out,
        "Append", "EventTime")


def status_minute_count_stream(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Events per one-minute window and intent status; each window emitted once when it closes."""
    msgs = timed_messages(events, delay)
    return window_count(msgs, "event_ts", "1 minute", {"status": F.col("intent.status")})


def ack_interval_join_stream(events: DataFrame, acks: DataFrame, delay: str = DEFAULT_DELAY,
                             before: str = "10 seconds", after: str = "5 seconds") -> DataFrame:
    """Events paired with acks of the same event id from ``before`` to ``after`` around them.

    Both sides carry a watermark, so Spark evicts join state once the time
    band has passed.
    """
    left = (events.select("src_partition", "src_offset", "event_id", F.timestamp_millis("created_at").alias("ct"))
            .filter(F.col("ct").isNotNull()).withWatermark("ct", delay)
            .dropDuplicatesWithinWatermark(MESSAGE_ID))
    right = acks.select("ack_id", F.col("event_id").alias("ack_event_id"), "acked_at").withWatermark("acked_at", delay)
    cond = ((F.col("event_id") == F.col("ack_event_id"))
            & (F.col("ct") >= F.col("acked_at") - F.expr(f"INTERVAL {before}"))
            & (F.col("ct") <= F.col("acked_at") + F.expr(f"INTERVAL {after}")))
    return left.join(right, cond, "inner").select(
        "src_partition", "src_offset", "ack_id", "event_id", F.col("ct").alias("created_at"), "acked_at")


#: Tasks over which the waiting probes of one key are spread; each keeps the key's versions.
PROBE_PARTS = 8


def asof_join_stream(probes: DataFrame, probe_key: str, probe_time: Column, versions: DataFrame, version_key: str,
                     version_time: Column, payload: list[str], delay: str = DEFAULT_DELAY,
                     units_per_ms: int = 1, parts: int = PROBE_PARTS) -> DataFrame:
    """Each probe with the version of its key that held at its time, once the watermark passes it.

    Both inputs have each message once, with its id; versions also have
    their arrival time.  Neither may have a watermark of its own: they are
    tagged and unioned under one, so a quiet topic of versions does not stall
    the output.  Times are in units of ``1 / units_per_ms`` milliseconds.
    Returns the columns of the probes, ``version_time`` and ``payload``.
    Probes without a version, and rows behind the watermark, are dropped.  A
    time after the row's arrival (of probes, if they have ``ingest_ts``) does
    not move the watermark, so one wrong clock makes no other row late.
    """
    use_state_store(probes)
    kept = [c for c in probes.columns if c not in ("ingest_ts", probe_key)]
    no_text, part = F.lit(None).cast("string"), F.pmod(F.xxhash64(*MESSAGE_ID), F.lit(parts))
    # Rows pass through Python as texts, so no value changes on the way.
    came = F.col("ingest_ts") if "ingest_ts" in probes.columns else F.lit(None).cast("timestamp")
    tagged = probes.select(F.col(probe_key).alias("k"), part.alias("part"), probe_time.alias("t"), no_text.alias("arrived"),
                           as_text(kept).alias("probe"), no_text.alias("version"), came.alias("came"))
    arrived = F.format_string("%020d %010d %020d", F.unix_micros("ingest_ts"), *MESSAGE_ID)
    tagged = tagged.unionByName(versions.select(
        F.col(version_key).alias("k"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"),
        version_time.alias("t"), arrived.alias("arrived"), no_text.alias("probe"), as_text(payload).alias("version"),
        F.col("ingest_ts").alias("came")))
    # Time 0 would be behind the first watermark.
    event_time = F.timestamp_millis(F.greatest(F.lit(1), F.least(F.lit(LATEST_MS), F.floor(F.col("t") / units_per_ms))))
    tagged = (tagged.filter("k IS NOT NULL AND t IS NOT NULL").withColumn("event_ts", F.least(event_time, "came")).drop("came")
              .withWatermark("event_ts", delay))
    key_type = probes.schema[probe_key].dataType.simpleString()
    joined = tagged.groupBy("k", "part").transformWithStateInPandas(
        AsofJoinProcessor(units_per_ms), f"key {key_type}, probe string, version_t bigint, version string", "Append", "EventTime")
    fields = lambda df, names: [df.schema[name] for name in names]
    rows = joined.select("key", "version_t", from_text("probe", fields(probes, kept)).alias("probe"),
                         from_text("version", fields(versions, payload)).alias("version"))
    return rows.select(*[F.col("key").alias(c) if c == probe_key else F.col(f"probe.`{c}`") for c in probes.columns if c != "ingest_ts"],
                       F.col("version_t").alias("version_time"), *[F.col(f"version.`{c}`") for c in payload])


def payment_rate_enrichment_stream(events: DataFrame, rate_lines: DataFrame,
                                   delay: str = DEFAULT_DELAY) -> DataFrame:
    """Payments joined to the rate of their attempt currency valid at event time, on streams."""
    payments = messages(events.select(*ARRIVAL, "event_id", "merchant_account_id", "created_at",
                                      F.col("attempt.currency").alias("currency")))
    joined = asof_join_stream(payments, "currency", epoch_micros("created_at"),
                              messages(parse_lines(rate_lines, RATE_FIELDS, RATE_TYPES, keep=ARRIVAL)), "currency",
                              F.unix_micros("timestamp_utc_full"), ["rate_source", "mid", "inverse"], delay, 1000)
    return joined.select(*[c for c in payments.columns if c != "ingest_ts"], F.timestamp_micros("version_time").alias("rate_time"),
                         "rate_source", "mid", "inverse")


def replay(spark, tables: str, build, name: str, timeout_s: float = 900) -> DataFrame:
    """Run a stream job over the stored payment topic until it has read everything.

    The stream writes parquet under a new folder in the checkpoint root
    (with its checkpoint beside it); the returned DataFrame reads what it
    wrote.
    """
    ensure_utc(spark)
    run = run_folder(spark, name)
    src = table_stream(spark, tables, "payment_events", payment_event_schema())
    q = (build(src).writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start(f"{run}/out"))
    try:
        if not q.awaitTermination(timeout_s):
            raise TimeoutError(f"{name} did not finish in {timeout_s} s")
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(f"{run}/out")


def trailing_intent_event_count_streamed(spark, tables: str) -> DataFrame:
    """The trailing intent count produced by the keyed-state stream over the stored topic."""
    out = replay(spark, tables, lambda s: trailing_count_stream(s, 60), "trailing-count-stream")
    return out.select("src_partition", "src_offset", "payment_intent_id", "event_count")


def intent_seen_before_streamed(spark, tables: str) -> DataFrame:
    """Seen-before flags produced by the keyed-state stream over the stored topic."""
    out = replay(spark, tables, seen_before_stream, "seen-before-stream")
    return out.select("src_partition", "src_offset", "payment_intent_id", "seen")


def merchant_metrics_changelog_streamed(spark, tables: str) -> DataFrame:
    """The merchant metrics changelog produced by the keyed-state stream over the stored topic."""
    out = replay(spark, tables, merchant_metrics_changelog_stream, "metrics-changelog-stream")
    return out.select("merchant_account_id", "seq", "flag", *METRIC_COLUMNS)
