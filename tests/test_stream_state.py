"""State of long-running streams: offset ranges, and waiting probes of an as-of join."""

from __future__ import annotations

import datetime
import glob
import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.changelog import fold
from eventide.operators.ordered import trailing_count
from eventide.plans import jobspec
from eventide.plans.enrichment import payment_rate_enrichment
from eventide.plans.metrics import merchant_payment_metrics
from eventide.plans.streams import trailing_count_stream
from eventide.sinks.messages import read_envelopes
from eventide.sources.topics import topic_files
from eventide.streaming.changelog import RetractWriter
from eventide.streaming.seen import add_seen, unseen_messages
from eventide.tables import LINE_TOPIC_SCHEMA, read_table
from tests.conftest import spark_rows


def test_seen_offsets_close_up():
    draw = random.Random(5)
    offsets = [*range(400), *(draw.randrange(400) for _ in range(200))]
    draw.shuffle(offsets)
    starts = ends = np.array([], "int64")
    seen: set[int] = set()
    while offsets:
        batch, offsets = offsets[:37], offsets[37:]
        starts, ends, fresh = add_seen(starts, ends, np.array(batch))
        for offset, new in zip(batch, fresh):
            assert new == (offset not in seen)
            seen.add(offset)
        gaps = sum(offset + 1 not in seen for offset in seen)
        assert len(starts) == len(ends) == gaps
    assert (starts.tolist(), ends.tolist()) == ([0], [400])


def test_messages_pass_once_and_unchanged(spark):
    """Copies in the same and in a later micro-batch; numbers beyond 2 ** 53, nulls and empty structs stay."""
    schema = "src_partition int, src_offset bigint, n bigint, at timestamp, s struct<a:string,b:bigint>, tags array<string>"
    first = spark.sql("SELECT 1 src_partition, 5L src_offset, 9007199254740993L n, timestamp'2020-01-01 00:00:00.123456' at, "
                      "named_struct('a', '', 'b', CAST(NULL AS BIGINT)) s, array('x', NULL) tags")
    second = spark.sql("SELECT 1 src_partition, 4L src_offset, CAST(NULL AS BIGINT) n, CAST(NULL AS TIMESTAMP) at, "
                       "CAST(NULL AS struct<a:string,b:bigint>) s, CAST(NULL AS array<string>) tags")
    folder, out, checkpoint = (tempfile.mkdtemp(prefix="seen-") for _ in range(3))
    for i, rows in enumerate([first.union(first), first.union(second)]):
        rows.coalesce(1).write.parquet(f"{folder}/{i}")
        stream = spark.readStream.schema(schema).parquet(folder + "/*")
        q = (unseen_messages(stream).writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).format("parquet").start(out))
        assert q.awaitTermination(600) and q.exception() is None
    assert spark_rows(spark.read.parquet(out)) == spark_rows(first.union(second))


def test_rate_spec_runs_as_a_stream_with_a_restart(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="rate-topics-")
    spec = jobspec.load_spec(os.path.join(jobspec.SPEC_DIR, "payment_rate_enrichment.yaml"))
    for source in spec["sources"]:
        topic_files(read_table(spark, tables, source["topic"]), f"{folder}/{source['topic']}/0", 3)
        source |= {"path": f"{folder}/{source['topic']}/*", "maxFilesPerTrigger": 1}
    spec["sources"][0]["watermark"] = {"maxlatency": 1000, "timeUnit": "DAYS"}
    spec["sinkInstances"][0] |= {"type": "parquet"}
    spec["checkpoint"] = {"dir": f"{folder}/job"}

    def run():
        for q in jobspec.start_job(spark, spec, tables).values():
            assert q.awaitTermination(600) and q.exception() is None

    run()
    # Rates at the end of time, made up for the test, let the watermark pass every payment; joins follow one micro-batch later.
    for i in (1, 2):
        spark.sql(f"SELECT 99 src_partition, {i}L src_offset, timestamp'9999-12-01' ingest_ts, "
                  "'9999-12-01 00:00:00.000,end,USD,none,1,1' line").select(
            *[F.col(f.name).cast(f.dataType) for f in LINE_TOPIC_SCHEMA.fields]).write.parquet(f"{folder}/rate_lines/{i}")
        run()
    batch = payment_rate_enrichment(spark, tables).withColumn("version_time", F.unix_micros("rate_time")).drop("rate_time")
    got = read_envelopes(spark.read.parquet(f"{folder}/job/enriched/out"), batch.schema)
    assert batch.count() > 0 and spark_rows(got) == spark_rows(batch)


def test_metrics_spec_folds_to_batch_though_files_come_twice(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="metrics-topic-")
    spec = jobspec.load_spec(os.path.join(jobspec.SPEC_DIR, "merchant_payment_metrics.yaml"))
    spec["sources"][0] |= {"path": f"{folder}/*", "maxFilesPerTrigger": 1}
    spec["sinkInstances"][0] |= {"type": "parquet"}
    root = tempfile.mkdtemp(prefix="metrics-run-")
    for i in (0, 1):
        topic_files(read_table(spark, tables, "payment_events"), f"{folder}/{i}", 2)
        for q in jobspec.start_job(spark, spec, tables, root).values():
            assert q.awaitTermination(600) and q.exception() is None
    batch = merchant_payment_metrics(spark, tables)
    columns = T.StructType([T.StructField("retractFlag", T.BooleanType()), *batch.schema.fields])
    changes = read_envelopes(spark.read.parquet(f"{root}/merchant_payment_metrics/out"), columns).withColumnRenamed("retractFlag", "flag")
    assert changes.filter("NOT flag").count() > 0
    assert spark_rows(fold(changes, batch.columns[:1], batch.columns[1:])) == spark_rows(batch)


def test_snapshot_writes_only_touched_buckets_and_repeats_itself(spark):
    root, published = tempfile.mkdtemp(prefix="snapshot-"), {}
    writer = RetractWriter(spark, ["k"], root, lambda changes, batch: published.setdefault(batch, []).append(spark_rows(changes)), 8)
    writer(spark.range(100).selectExpr("id AS k", "id AS v"), 0)
    files = lambda: set(glob.glob(f"{root}/rows/*/*/*.parquet"))
    before = files()
    change = spark.sql("SELECT 7L AS k, 1L AS v")
    writer(change, 1)
    assert len({os.path.dirname(path) for path in files() - before}) == 1 and before <= files()
    writer(change, 1)
    assert len(published[0][0]) == 100
    assert published[1] == [spark_rows(spark.sql("VALUES (false, 7L, 7L), (true, 7L, 1L)"))] * 2
    writer(change, 2)
    assert not published[2][0]


def test_expiring_trailing_counts_equal_batch_for_messages_in_time(spark):
    """Made-up messages of two keys, at most ten minutes out of order, over several micro-batches."""
    draw = random.Random(3)
    start = 1_772_000_000_000
    times = sorted((start + i * 60_000 + draw.randrange(-600_000, 0), i) for i in range(600))
    rows = [(0, i, datetime.datetime.fromtimestamp((start + i * 60_000) / 1000, datetime.timezone.utc), draw.choice("ab"), t) for t, i in times]
    schema = "src_partition int, src_offset bigint, ingest_ts timestamp, k string, created_at bigint"
    events = spark.createDataFrame(rows, schema).orderBy("src_offset")
    folder, out, checkpoint = (tempfile.mkdtemp(prefix="trailing-") for _ in range(3))
    for part in range(4):
        events.filter(F.floor(F.col("src_offset") / 150) == part).coalesce(1).write.parquet(f"{folder}/{part}")
        stream = spark.readStream.schema(schema).parquet(folder + "/*")
        q = (trailing_count_stream(stream, 45, "k", delay="10 minutes").writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).format("parquet").start(out))
        assert q.awaitTermination(600) and q.exception() is None
    batch = trailing_count(events, "k", F.col("created_at"), 45).select("src_partition", "src_offset", "k", "event_count")
    assert spark_rows(spark.read.parquet(out)) == spark_rows(batch)
