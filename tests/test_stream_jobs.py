"""Stream forms agree with the batch jobs when the topic is replayed over several micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import changelogs, ordering, streams
from eventide.sources.topics import topic_stream
from eventide.tables import payment_event_schema, read_table
from tests.conftest import spark_rows

LONG_DELAY = "30 days"  # nothing in the replay is late, so stream and batch see the same messages


@pytest.fixture(scope="module")
def topic(spark, data_root):
    """The sf0.001 payment topic as files in arrival order, one file per micro-batch."""
    tables = os.path.join(data_root, "sf0.001")
    ev = read_table(spark, tables, "payment_events")
    bounds = ev.select(F.min("ingest_ts"), F.max("ingest_ts")).first()
    folder = tempfile.mkdtemp(prefix="payment-topic-")
    parts = 4
    span = (bounds[1] - bounds[0]) / parts
    for i in range(parts):
        lo, hi = bounds[0] + span * i, bounds[0] + span * (i + 1)
        cond = (F.col("ingest_ts") >= lo) & ((F.col("ingest_ts") < hi) if i < parts - 1 else F.lit(True))
        ev.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return tables, folder


def run_stream(spark, folder, build, name):
    src = topic_stream(spark, folder + "/*", payment_event_schema(), max_files_per_trigger=1)
    ck = tempfile.mkdtemp(prefix=f"{name}-ck-")
    q = (build(src).writeStream.format("memory").queryName(name).outputMode("append")
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    assert q.awaitTermination(600)
    assert q.exception() is None
    return spark.table(name)


def test_trailing_count_stream_matches_batch(spark, topic):
    tables, folder = topic
    got = run_stream(spark, folder, streams.trailing_count_stream, "trailing_s")
    assert spark_rows(got) == spark_rows(ordering.trailing_intent_event_count(spark, tables))


def test_seen_before_stream_matches_batch(spark, topic):
    tables, folder = topic
    got = run_stream(spark, folder, lambda s: streams.seen_before_stream(s), "seen_s")
    assert spark_rows(got) == spark_rows(ordering.intent_seen_before(spark, tables))


def test_first_occurrence_tags_stream_matches_batch(spark, topic):
    tables, folder = topic
    got = run_stream(spark, folder, lambda s: streams.first_occurrence_tags_stream(s), "tags_s")
    assert spark_rows(got) == spark_rows(ordering.intent_first_occurrence_tags(spark, tables))


def test_top2_changelog_stream_matches_batch(spark, topic):
    tables, folder = topic
    got = run_stream(spark, folder, lambda s: streams.top2_changelog_stream(s), "top2_s")
    assert spark_rows(got) == spark_rows(changelogs.top2_captured_amounts_changelog(spark, tables))


def test_metrics_changelog_stream_matches_batch(spark, topic):
    tables, folder = topic
    got = run_stream(spark, folder, lambda s: streams.merchant_metrics_changelog_stream(s), "mm_s")
    assert spark_rows(got) == spark_rows(changelogs.merchant_metrics_changelog(spark, tables))


def test_seen_before_state_survives_a_restart(spark, topic):
    tables, folder = topic
    parts = sorted(os.listdir(folder))
    live = tempfile.mkdtemp(prefix="restart-topic-")
    out, ck = tempfile.mkdtemp(prefix="restart-out-"), tempfile.mkdtemp(prefix="restart-ck-")

    def run():
        src = topic_stream(spark, live + "/*", payment_event_schema(), max_files_per_trigger=1)
        q = (streams.seen_before_stream(src).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
        assert q.awaitTermination(600) and q.exception() is None

    for p in parts[:2]:
        os.symlink(os.path.join(folder, p), os.path.join(live, p))
    run()
    for p in parts[2:]:
        os.symlink(os.path.join(folder, p), os.path.join(live, p))
    run()
    got = spark.read.parquet(out)
    assert spark_rows(got) == spark_rows(ordering.intent_seen_before(spark, tables))


def test_ack_interval_join_stream_matches_batch(spark, topic, data_root):
    tables, folder = topic
    acks_dir = tempfile.mkdtemp(prefix="ack-topic-")
    read_table(spark, tables, "event_acks").coalesce(1).write.mode("overwrite").parquet(acks_dir + "/a")
    events = topic_stream(spark, folder + "/*", payment_event_schema(), max_files_per_trigger=1)
    acks = spark.readStream.schema(read_table(spark, tables, "event_acks").schema).parquet(acks_dir + "/*")
    q = (streams.ack_interval_join_stream(events, acks, LONG_DELAY).writeStream.format("memory")
         .queryName("acks_s").option("checkpointLocation", tempfile.mkdtemp(prefix="ack-ck-"))
         .trigger(availableNow=True).start())
    assert q.awaitTermination(600) and q.exception() is None
    from eventide.plans.enrichment import event_ack_interval_join
    batch = event_ack_interval_join(spark, tables)
    assert spark_rows(spark.table("acks_s")) == spark_rows(batch.filter(F.col("created_at").isNotNull()))


def test_rate_enrichment_stream_matches_batch(spark, topic):
    from eventide.plans.enrichment import payment_rate_enrichment
    from eventide.tables import LINE_TOPIC_SCHEMA
    tables, folder = topic
    # The rate topic is replayed in step with the payments: the same arrival ranges per micro-batch.
    rates_dir = tempfile.mkdtemp(prefix="rate-topic-")
    ev = read_table(spark, tables, "payment_events")
    lo, hi = ev.select(F.min("ingest_ts"), F.max("ingest_ts")).first()
    span = (hi - lo) / 4
    rl = read_table(spark, tables, "rate_lines")
    for i in range(4):
        start, end = lo + span * i, lo + span * (i + 1)
        cond = (F.col("ingest_ts") < end) if i < 3 else F.lit(True)
        if i:
            cond = cond & (F.col("ingest_ts") >= start)
        rl.filter(cond).coalesce(1).write.parquet(os.path.join(rates_dir, f"r{i}"))
    ck, out = tempfile.mkdtemp(prefix="asof-ck-"), tempfile.mkdtemp(prefix="asof-out-")

    def run():
        events = topic_stream(spark, folder + "/*", payment_event_schema(), max_files_per_trigger=1)
        rates = spark.readStream.schema(LINE_TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
            rates_dir + "/*")
        q = (streams.payment_rate_enrichment_stream(events, rates, LONG_DELAY).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
        assert q.awaitTermination(600) and q.exception() is None

    run()
    # A rate far in the future (made up for the test) moves the watermark past every payment.
    import datetime
    sentinel = [(9, 0, datetime.datetime(2099, 1, 1), "2099-01-01 00:00:00.000,end,USD,ZZZ,1,1")]
    spark.createDataFrame(sentinel, LINE_TOPIC_SCHEMA).write.parquet(os.path.join(rates_dir, "s1"))
    run()
    # Timers fire in the micro-batch after the watermark moved; a trigger-once run has no
    # empty batch, so one more input batch lets them fire.
    spark.createDataFrame(sentinel, LINE_TOPIC_SCHEMA).write.parquet(os.path.join(rates_dir, "s2"))
    run()
    got = spark.read.parquet(out)
    assert spark_rows(got) == spark_rows(payment_rate_enrichment(spark, tables))


def test_streamed_metrics_changelog_matches_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = streams.merchant_metrics_changelog_streamed(spark, tables)
    assert spark_rows(got) == spark_rows(changelogs.merchant_metrics_changelog(spark, tables))


def test_hopping_window_stream_matches_batch(spark, topic):
    from eventide.operators.windows import hopping_count
    from eventide.plans.common import payment_messages
    tables, folder = topic
    live = tempfile.mkdtemp(prefix="hop-topic-")
    for p in sorted(os.listdir(folder)):
        os.symlink(os.path.join(folder, p), os.path.join(live, p))
    ck, out = tempfile.mkdtemp(prefix="hop-ck-"), tempfile.mkdtemp(prefix="hop-out-")

    def run():
        events = topic_stream(spark, live + "/*", payment_event_schema(), max_files_per_trigger=1)
        q = (streams.hopping_status_count_stream(events, LONG_DELAY).writeStream.format("parquet")
             .option("checkpointLocation", ck).trigger(availableNow=True).start(out))
        assert q.awaitTermination(600) and q.exception() is None

    run()
    # Payments far in the future (made up for the test) move the watermark past every window;
    # timers fire in the micro-batch after the watermark moved, hence two of them.
    ev = read_table(spark, tables, "payment_events")
    for i in range(2):
        sentinel = (ev.limit(1).withColumn("created_at", F.lit(4_070_908_800_000 + i))
                    .withColumn("src_offset", F.lit(10 ** 12 + i)).withColumn("intent", F.lit(None).cast(
                        ev.schema["intent"].dataType)))
        sentinel.write.parquet(os.path.join(live, f"sentinel-{i}"))
        run()
    got = spark.read.parquet(out)
    timed = payment_messages(spark, tables, ["created_at", "intent.status"], where=F.col("created_at").isNotNull())
    want = hopping_count(timed.select(F.col("intent.status").alias("status"), "created_at"),
                         F.col("created_at"), 5 * 86_400_000, 60_000, ["status"])
    assert spark_rows(got) == spark_rows(want)


def test_minute_count_stream_matches_batch(spark, topic):
    from eventide.plans.windowed import intent_status_minute_count
    tables, folder = topic
    got = run_stream(spark, folder, lambda s: streams.status_minute_count_stream(s, LONG_DELAY), "minutes_s")
    want = intent_status_minute_count(spark, tables)
    # Append mode emits a window once the watermark passes it: everything but the last 30 days.
    # Events without a time sit at the epoch, behind the watermark, and are dropped as late.
    import datetime
    last = want.agg(F.max("window_end")).first()[0]
    closed = (F.col("window_end") <= F.lit(last - datetime.timedelta(days=30))) & (
        F.col("window_start") > F.lit(datetime.datetime(2000, 1, 1)))
    assert spark_rows(got.filter(closed)) == spark_rows(want.filter(closed))


@pytest.mark.parametrize("build", [streams.seen_before_stream, streams.trailing_count_stream,
                                   streams.first_occurrence_tags_stream], ids=lambda build: build.__name__)
def test_lagging_partitions_lose_no_message(spark, topic, build):
    """One file per group of source partitions: each later file starts over in time."""
    tables, _ = topic
    ev = read_table(spark, tables, "payment_events")
    folder = tempfile.mkdtemp(prefix="lagging-topic-")
    for group in range(3):
        ev.filter(F.col("src_partition") % 3 == group).coalesce(1).write.parquet(os.path.join(folder, f"part-{group}"))
    got = run_stream(spark, folder, build, f"lagging_{build.__name__}")
    assert got.count() == ev.select("src_partition", "src_offset").distinct().count()
