"""Configured jobs: validation before start, and an end-to-end run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.javastr import java_hash
from eventide.plans import jobspec
from eventide.plans.publish import check_topics
from tests.conftest import duck_rows, spark_rows

BASE = {
    "sources": [{"table": "payments", "topic": "payment_events", "format": {"type": "parquet"},
                 "rowtime": "created_at", "watermark": {"maxlatency": 10, "timeUnit": "SECONDS"}}],
    "queryPlans": [{"name": "counts", "query": "SELECT merchant_account_id, count(*) AS n FROM payments "
                                               "GROUP BY merchant_account_id",
                    "sink": {"instance": "out", "mode": "retract"}}],
    "sinkInstances": [{"instance": "out", "type": "memory", "props": {"topic": "merchant_counts"}}],
}


def variant(**changes):
    import copy
    spec = copy.deepcopy(BASE)
    for path, value in changes.items():
        target = spec
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[int(k)] if k.isdigit() else target[k]
        target[keys[-1]] = value
    return spec


@pytest.mark.parametrize("spec,message", [
    (variant(sinkInstances__0__props={"topic": "payment_events"}), "same topic"),
    (variant(sources__0__format={"type": "xml"}), "format type"),
    (variant(sources__0__rowtime=None), "watermark needs a rowtime"),
    (variant(sources__0__keyed={"keyField": "payment_intent_id", "slideWindowSize": -1}), "must be > 0"),
    (variant(queryPlans__0__sink={"instance": "nowhere"}), "unknown sink instance"),
    (variant(queryPlans__0__sink={"instance": "out", "mode": "upsert"}), "sink mode"),
])
def test_invalid_specs_are_rejected_before_start(spec, message):
    with pytest.raises(jobspec.SpecError, match=message):
        jobspec.validate_spec(spec)


def test_spec_runs_and_chains_named_results(spark, tables, duck):
    spec = variant(queryPlans=[
        {"name": "capture-events", "query": "SELECT merchant_account_id, ti FROM payments "
                                            "WHERE event_type = 'payment_attempt.capture_requested'"},
        {"name": "per_merchant", "query": "SELECT merchant_account_id, count(*) AS n FROM `capture-events` "
                                          "GROUP BY merchant_account_id"}])
    res = jobspec.run_job(spark, spec, tables)
    assert list(res) == ["capture-events", "per_merchant"]
    expected, _ = duck_rows(duck, "SELECT merchant_account_id, count(*) FROM (SELECT DISTINCT ON "
                                  "(src_partition, src_offset) * FROM payment_events) "
                                  "WHERE event_type = 'payment_attempt.capture_requested' GROUP BY 1")
    assert spark_rows(res["per_merchant"]) == expected


def test_bundled_spec_runs(spark, tables):
    df = jobspec.configured_sql_job(spark, tables)
    assert df.columns == ["merchant_account_id", "day", "currency", "captures", "captured_amount"]
    assert df.count() > 0


def test_republish_rejects_a_loop():
    with pytest.raises(ValueError, match="same topic"):
        check_topics("rate_frames", "rate_frames")


def test_rate_enrichment_spec_matches_the_job(spark, tables):
    import os
    from eventide.plans.enrichment import payment_rate_enrichment
    spec = os.path.join(jobspec.SPEC_DIR, "payment_rate_enrichment.yaml")
    enriched = jobspec.run_job(spark, spec, tables)["enriched"]
    got = enriched.select("src_partition", "src_offset", "event_id", "merchant_account_id", "created_at",
                          "currency", "version_time", "rate_source", "mid", "inverse")
    want = payment_rate_enrichment(spark, tables).selectExpr(
        "src_partition", "src_offset", "event_id", "merchant_account_id", "created_at", "currency",
        "unix_micros(rate_time) AS version_time", "rate_source", "mid", "inverse")
    assert spark_rows(got) == spark_rows(want)


def test_keyed_source_gets_trailing_counts(spark, tables):
    from eventide.plans.ordering import trailing_intent_event_count
    spec = variant(sources__0__keyed={"keyField": "payment_intent_id", "slideWindowSize": 60})
    spec["sources"][0].pop("watermark")
    spec["sources"][0].pop("rowtime")
    counted = jobspec.run_job(spark, spec, tables)["payments_trailing_count"]
    got = counted.select("src_partition", "src_offset", "payment_intent_id", "event_count")
    assert spark_rows(got) == spark_rows(trailing_intent_event_count(spark, tables))


def test_bundled_spec_declares_every_topic(spark, tables):
    import os
    spec = jobspec.load_spec(os.path.join(jobspec.SPEC_DIR, "merchant_daily_captures.yaml"))
    jobspec.run_job(spark, spec, tables)
    counts = {s["table"]: spark.table(s["table"]).count() for s in spec["sources"]}
    assert set(counts) == {"payments", "acks", "contact_cells", "rates", "currencies", "accounts", "rate_frames"}
    assert all(n > 0 for n in counts.values())


def test_command_line_runs_a_job(spark, data_root):
    import os
    import tempfile
    from eventide.__main__ import jobs, main
    assert {"merchant_payment_metrics", "payment_rate_enrichment", "configured_sql_job"} <= set(jobs())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    assert main(["run", "merchant_intent_count", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_mask_step_hashes_declared_or_named_fields(spark, tables):
    steps = [{"name": "masked", "operator": "mask", "params": {"source": "payments"}},
             {"name": "mail", "operator": "mask", "params": {"source": "payments", "fields": ["intent.email"]}}]
    found = jobspec.run_job(spark, variant(queryPlans=steps), tables)
    ids = ["src_partition", "src_offset"]
    plain = spark.table("payments").select(*ids, "attempt.payment_attempt_id", "intent.email")
    for name, column in (("masked", "attempt.payment_attempt_id"), ("mail", "intent.email")):
        both = plain.join(found[name].select(*ids, F.col(column).alias("hidden")), ids).filter("hidden IS NOT NULL")
        shown = java_hash(F.col(column.split(".")[1]), 1).cast("string")
        assert both.count() > 0 and both.filter(F.col("hidden") != shown).isEmpty()
    with pytest.raises(ValueError, match="intent.no_such"):
        jobspec.run_operator(spark, "mask", {"source": "payments", "fields": ["intent.no_such"]})


def test_source_reads_only_declared_columns(spark, data_root):
    """Also in the bundled jobs on payments, whose whole events are wide."""
    tables = f"{data_root}/sf0.001"
    source = variant(sources__0__columns=["created_at", "attempt.currency"])["sources"][0]
    for streaming in (False, True):
        read = jobspec.source_frame(spark, source, tables, streaming)
        assert set(read.columns) == {"created_at", "attempt", "src_partition", "src_offset", "ingest_ts", "ti"}
        assert read.schema["attempt"].dataType.names == ["currency"]
    for name in ("merchant_payment_metrics.yaml", "payment_rate_enrichment.yaml"):
        bundled = jobspec.load_spec(f"{jobspec.SPEC_DIR}/{name}")["sources"][0]
        assert "customer" not in jobspec.source_frame(spark, bundled, tables, True).columns
