"""Streaming jobs: exactly-once landing across a restart, watermarked windows, refreshing lookups."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.windows import window_count
from eventide.plans.landing import land_payment_events, masked_event_landing, payment_event_landing
from eventide.plans.privacy import mask_columns
from eventide.plans.streams import (intent_seen_before_streamed, merchant_metrics_changelog_streamed,
                                    trailing_intent_event_count_streamed)
from eventide.sources.topics import topic_stream
from eventide.streaming.landing import land_and_wait, read_landed
from eventide.streaming.lookup import RefreshingDimension
from eventide.tables import payment_event_schema, read_table


def test_landing_survives_a_restart_without_loss_or_duplicates(spark, tables):
    events = read_table(spark, tables, "payment_events")
    offsets = sorted(r[0] for r in events.select("src_offset").distinct().collect())
    cut = offsets[len(offsets) // 2]
    run = tempfile.mkdtemp(prefix="landing-test-")
    topic, out, cp = (os.path.join(run, x) for x in ("topic", "table", "checkpoint"))
    first = events.filter(F.col("src_offset") < cut)
    first.write.parquet(os.path.join(topic, "part1"))
    schema = payment_event_schema()
    land_and_wait(topic_stream(spark, topic + "/*", schema), out, cp)
    landed_once = read_landed(spark, out, schema).count()
    assert landed_once == first.dropDuplicates(["src_partition", "src_offset"]).count()
    # New input arrives, including re-reads of messages that already landed.
    second = events.filter(F.col("src_offset") >= cut).unionByName(first.limit(50))
    second.write.parquet(os.path.join(topic, "part2"))
    land_and_wait(topic_stream(spark, topic + "/*", schema), out, cp)
    landed = read_landed(spark, out, schema)
    expected = events.dropDuplicates(["src_partition", "src_offset"]).count()
    assert landed.count() == expected
    assert landed.dropDuplicates(["src_partition", "src_offset"]).count() == expected
    # A replay with nothing new writes nothing.
    land_and_wait(topic_stream(spark, topic + "/*", schema), out, cp)
    assert read_landed(spark, out, schema).count() == expected


@pytest.fixture(scope="module")
def tables_of_folders(spark):
    """Table folders in which the payment topic is a folder of several files."""
    folder = tempfile.mkdtemp(prefix="folder-tables-test-")
    rows = spark.range(40).selectExpr(
        "concat('e', id) event_id", "'payment_attempt.received' event_type", "concat('m', id % 2) merchant_account_id",
        "concat('i', id % 5) payment_intent_id", "id * 1000 created_at", "struct(concat('a', id) payment_attempt_id) attempt",
        "int(id % 3) src_partition", "id src_offset", "timestamp_seconds(id) ingest_ts")
    whole = F.from_json(F.to_json(F.struct("*")), payment_event_schema())
    rows.select(whole.alias("row")).select("row.*").repartition(3).write.parquet(os.path.join(folder, "payment_events.parquet"))
    return folder


def test_landing_reads_a_table_of_several_files(spark, tables_of_folders):
    landed = payment_event_landing(spark, tables_of_folders).collect()
    assert sorted(r.event_id for r in landed) == sorted(f"e{i}" for i in range(40))


def test_masked_landing_reads_a_table_of_several_files(spark, tables_of_folders):
    landed = masked_event_landing(spark, tables_of_folders).collect()
    # The hash of "a0" to "a9" is 97 * 31 and the code of the digit.
    assert {r.event_id: r.attempt_payment_attempt_id for r in landed if r.src_offset < 10} == {
        f"e{i}": str(97 * 31 + 48 + i) for i in range(10)}
    assert len(landed) == 40


def test_seen_before_streams_a_table_of_several_files(spark, tables_of_folders):
    rows = intent_seen_before_streamed(spark, tables_of_folders).collect()
    assert sorted((r.src_offset, r.seen) for r in rows) == [(i, i >= 5) for i in range(40)]


def test_trailing_count_streams_a_table_of_several_files(spark, tables_of_folders):
    rows = trailing_intent_event_count_streamed(spark, tables_of_folders).collect()
    assert sorted((r.src_offset, r.event_count) for r in rows) == [(i, i // 5 + 1) for i in range(40)]


def test_metrics_changelog_streams_a_table_of_several_files(spark, tables_of_folders):
    rows = merchant_metrics_changelog_streamed(spark, tables_of_folders).collect()
    added = sorted((r.merchant_account_id, r.attempt_received_count) for r in rows if r.flag)
    assert added == [(merchant, n) for merchant in ("m0", "m1") for n in range(1, 21)]


def test_masked_landing_keeps_the_schema(spark, tables):
    run = tempfile.mkdtemp(prefix="masked-landing-test-")
    landed = land_payment_events(spark, tables, os.path.join(run, "t"), os.path.join(run, "c"), masked=True)
    assert landed.schema.simpleString() == payment_event_schema().simpleString()
    row = landed.filter(F.col("attempt.payment_attempt_id").isNotNull()).select(*mask_columns()).first()
    assert row.attempt_payment_attempt_id.lstrip("-").isdigit()


def test_watermarked_window_stream_drops_late_rows(spark):
    """Delay 10 s, one-minute windows, one row per micro-batch at 5, 100, 20, 30, 1000 s."""
    run = tempfile.mkdtemp(prefix="window-stream-test-")
    src = os.path.join(run, "in")
    os.makedirs(src)
    t0 = datetime.datetime(2026, 1, 1)
    schema = "k string, ts timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    counted = window_count(stream, "ts", "1 minute", {"k": F.col("k")}, watermark="10 seconds")
    q = (counted.writeStream.format("memory").queryName("late_windows").outputMode("append")
         .option("checkpointLocation", os.path.join(run, "cp")).start())
    try:
        for i, sec in enumerate([5, 100, 20, 30, 1000]):
            part = os.path.join(run, f"b{i}")
            spark.createDataFrame([("a", t0 + datetime.timedelta(seconds=sec))], schema).coalesce(1).write.parquet(part)
            f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
            os.rename(os.path.join(part, f), os.path.join(src, f"b{i}.parquet"))
            q.processAllAvailable()
        rows = spark.sql("SELECT window_start, c FROM late_windows ORDER BY window_start").collect()
    finally:
        q.stop()
    # After the 100 s batch the watermark is 90 s, so 20 s and 30 s arrive late and are
    # dropped; the window of 1000 s is still open when the input ends.
    assert [(r.window_start, r.c) for r in rows] == [(t0, 1), (t0 + datetime.timedelta(minutes=1), 1)]


def test_refreshing_dimension_sees_new_files(spark):
    run = tempfile.mkdtemp(prefix="refresh-test-")
    path = os.path.join(run, "dim")
    spark.createDataFrame([("k1", "v1")], "k string, v string").write.parquet(os.path.join(path, "a"))
    clock = [0.0]
    dim = RefreshingDimension(lambda: spark.read.parquet(path + "/*"), expire_ms=180, clock=lambda: clock[0])
    probes = spark.createDataFrame([("k1",), ("k2",)], "pk string")
    assert dim.join(probes, F.col("pk"), "k").count() == 1
    spark.createDataFrame([("k2", "v2")], "k string, v string").write.parquet(os.path.join(path, "b"))
    clock[0] += 0.1  # not yet expired: the cached dimension answers
    assert dim.join(probes, F.col("pk"), "k").count() == 1
    clock[0] += 0.1  # expired: the store is re-read and the new file is visible
    assert dim.join(probes, F.col("pk"), "k").count() == 2
    assert dim.refreshes == 2
    dim.close()


def test_console_sink_runs(spark, capfd):
    from eventide.sinks.messages import text_append, write_stream
    run = tempfile.mkdtemp(prefix="console-sink-")
    src = os.path.join(run, "in")
    spark.createDataFrame([("m1", None)], "k string, n string").write.parquet(os.path.join(src, "a"))
    stream = spark.readStream.schema("k string, n string").parquet(src + "/*")
    q = write_stream(text_append(stream, ["k", "n"]), {"type": "console"}, os.path.join(run, "cp"))
    assert q.awaitTermination(120) and q.exception() is None


def test_processing_time_is_one_instant_per_job(spark, tables):
    from eventide.plans.ordering import processing_time_stamp
    now = "SELECT current_timestamp()"  # read the same way as the job's column
    before = spark.sql(now).first()[0]
    stamps = {r.processed_at for r in processing_time_stamp(spark, tables).select("processed_at").collect()}
    after = spark.sql(now).first()[0]
    assert len(stamps) == 1
    stamp = stamps.pop()
    assert before - datetime.timedelta(seconds=5) <= stamp <= after + datetime.timedelta(seconds=5)


def test_refreshing_lookup_in_foreach_batch(spark):
    from eventide.streaming.lookup import refreshing_lookup_batches
    run = tempfile.mkdtemp(prefix="refresh-stream-")
    dim_path, probes_path, out = (os.path.join(run, x) for x in ("dim", "probes", "out"))
    spark.createDataFrame([("k1", "v1"), ("k2", "v2")], "k string, v string").write.parquet(dim_path + "/a")
    spark.createDataFrame([("k1",), ("k3",)], "pk string").write.parquet(probes_path + "/p")
    dim = RefreshingDimension(lambda: spark.read.parquet(dim_path + "/*"), expire_ms=0)
    write = refreshing_lookup_batches(dim, F.col("pk"), "k",
                                      lambda df, batch_id: df.write.mode("append").parquet(out))
    q = (spark.readStream.schema("pk string").parquet(probes_path + "/*").writeStream.foreachBatch(write)
         .option("checkpointLocation", os.path.join(run, "cp")).trigger(availableNow=True).start())
    assert q.awaitTermination(120) and q.exception() is None
    assert [tuple(r) for r in spark.read.parquet(out).select("pk", "v").collect()] == [("k1", "v1")]
    dim.close()
