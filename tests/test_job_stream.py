"""A configured job run as streaming queries: its retract changelog folds to the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators.changelog import fold
from eventide.plans import jobspec
from eventide.tables import read_table
from tests.conftest import spark_rows

QUERY = ("SELECT merchant_account_id, count(*) AS captures FROM payments "
         "WHERE event_type = 'payment_attempt.capture_requested' GROUP BY merchant_account_id")


def test_streaming_spec_changelog_folds_to_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    ev = read_table(spark, tables, "payment_events")
    folder = tempfile.mkdtemp(prefix="spec-topic-")
    for i in range(3):
        ev.filter(F.col("src_partition") % 3 == i).coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    spec = {
        "name": "captures",
        "sources": [{"table": "payments", "topic": "payment_events", "path": folder + "/*",
                     "maxFilesPerTrigger": 1, "format": {"type": "parquet"}}],
        "queryPlans": [{"name": "captures", "query": QUERY,
                        "sink": {"instance": "files", "mode": "retract", "keyFields": ["merchant_account_id"]}}],
        "sinkInstances": [{"instance": "files", "type": "parquet", "props": {"topic": "merchant_captures"}}],
    }
    root = tempfile.mkdtemp(prefix="spec-run-")
    for q in jobspec.start_job(spark, spec, tables, root).values():
        assert q.awaitTermination(600) and q.exception() is None
    msgs = spark.read.parquet(f"{root}/captures/out")
    parts = F.split("msg_value", ",")
    changes = msgs.select((parts[0] == "true").alias("flag"),
                          F.when(parts[1] != "null", parts[1]).alias("merchant_account_id"),
                          parts[2].cast("bigint").alias("captures"))
    assert msgs.select("batch_id").distinct().count() == 3
    folded = fold(changes, ["merchant_account_id"], ["captures"])
    batch = jobspec.run_job(spark, {"sources": [{"table": "payments", "topic": "payment_events",
                                                 "format": {"type": "parquet"}}],
                                    "queryPlans": [{"name": "captures_batch", "query": QUERY}]},
                            tables)["captures_batch"]
    assert spark_rows(folded) == spark_rows(batch)


def test_keyed_count_spec_streams_text_messages(spark, data_root):
    from eventide.operators.ordered import trailing_count
    from eventide.plans.common import payment_messages
    tables = os.path.join(data_root, "sf0.001")
    spec = {
        "name": "keyed-count",
        "sources": [{"table": "payments", "topic": "payment_events", "format": {"type": "parquet"},
                     "rowtime": "created_at", "watermark": {"maxlatency": 30, "timeUnit": "DAYS"},
                     "keyed": {"keyField": "payment_intent_id", "slideWindowSize": 60}}],
        "queryPlans": [],
        "sinkInstances": [{"instance": "files", "type": "parquet", "props": {"topic": "intent_counts"}}],
    }
    root = tempfile.mkdtemp(prefix="keyed-run-")
    qs = jobspec.start_job(spark, spec, tables, root)
    for q in qs.values():
        assert q.awaitTermination(600) and q.exception() is None
    got = spark.read.parquet(f"{root}/payments_trailing_count_files/out").select("msg_key", "msg_value")
    events = payment_messages(spark, tables, ["payment_intent_id", "created_at"])
    want = trailing_count(events, "payment_intent_id", F.coalesce("created_at", F.lit(0)), 60).select(
        F.col("payment_intent_id").alias("msg_key"),
        F.concat_ws(",", F.coalesce("payment_intent_id", F.lit("null")), F.col("event_count").cast("string"))
        .alias("msg_value"))
    assert spark_rows(got) == spark_rows(want)


def test_streaming_spec_append_json_messages(spark, data_root):
    import json
    tables = os.path.join(data_root, "sf0.001")
    query = ("SELECT event_id, merchant_account_id, created_at FROM payments "
             "WHERE event_type = 'payment_attempt.capture_requested'")
    spec = {
        "name": "capture-events",
        "sources": [{"table": "payments", "topic": "payment_events", "format": {"type": "parquet"}}],
        "queryPlans": [{"name": "captures_json", "query": query,
                        "sink": {"instance": "mem", "mode": "json-append"}}],
        "sinkInstances": [{"instance": "mem", "type": "memory", "props": {"topic": "capture_events"}}],
    }
    root = tempfile.mkdtemp(prefix="append-run-")
    for q in jobspec.start_job(spark, spec, tables, root).values():
        assert q.awaitTermination(600) and q.exception() is None
    msgs = spark.table("captures_json").collect()
    batch = jobspec.run_job(spark, dict(spec, queryPlans=[{"name": "captures_rows", "query": query}]),
                            tables)["captures_rows"].collect()
    assert sorted(m.msg_key for m in msgs) == sorted(r.event_id for r in batch)
    payloads = {json.loads(m.msg_value)["payload"]["event_id"]: json.loads(m.msg_value)["payload"] for m in msgs}
    for r in batch:
        p = payloads[r.event_id]
        assert p["created_at"] == (str(r.created_at) if r.created_at is not None else "null")


def test_bundled_changelog_folds_to_batch_and_resumes(spark, data_root):
    """Several key columns, files that start over in time, and a second start from the spec's own folder."""
    tables = os.path.join(data_root, "sf0.001")
    spec = jobspec.load_spec(os.path.join(jobspec.SPEC_DIR, "merchant_daily_captures.yaml"))
    folder, root = tempfile.mkdtemp(prefix="captures-topic-"), tempfile.mkdtemp(prefix="captures-run-")
    payments = dict(spec["sources"][0], path=folder + "/*", maxFilesPerTrigger=1)
    spec = dict(spec, sources=[payments], checkpoint={"dir": root})
    ev = read_table(spark, tables, "payment_events")
    for part in range(2):
        ev.filter(F.col("src_partition") % 2 == part).coalesce(1).write.parquet(os.path.join(folder, f"p{part}"))
        for q in jobspec.start_job(spark, spec, tables).values():
            assert q.awaitTermination(600) and q.exception() is None
    fields = F.split("msg_value", ",")
    names = ["merchant_account_id", "day", "currency", "captures", "captured_amount"]
    changes = spark.read.parquet(f"{root}/merchant_daily_captures/out").select(
        (fields[0] == "true").alias("flag"), *[fields[i + 1].alias(name) for i, name in enumerate(names)])
    batch = jobspec.configured_sql_job(spark, tables).select(
        *[F.coalesce(F.col(name).cast("string"), F.lit("null")).alias(name) for name in names])
    assert spark_rows(fold(changes, names[:3], names[3:])) == spark_rows(batch)


def test_kafka_source_values_are_parsed(spark, monkeypatch):
    """Records in the layout of the Kafka reader (made up for the test) go through the declared format."""
    records = spark.createDataFrame([(0, 1, None, None, b"a,b,1")],
                                    "src_partition int, src_offset long, ingest_ts timestamp, msg_key binary, msg_value binary")
    asked = []
    monkeypatch.setattr(jobspec, "kafka_source", lambda spark, *args: asked.append(args) or records)
    spec = {"sources": [{"table": "names", "kafka": {"servers": "broker:9092", "topic": "names"},
                         "format": {"type": "csv", "properties": {"fields": "id,name,ctime", "types": "STRING,STRING,LONG"}}}],
            "queryPlans": [{"name": "all_names", "query": "SELECT id, name, ctime FROM names"}]}
    assert [tuple(r) for r in jobspec.run_job(spark, spec, "")["all_names"].collect()] == [("a", "b", 1)]
    assert asked == [("broker:9092", "names", "earliest", None, False)]
