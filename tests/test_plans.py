"""Physical plans: no cartesian products, no unpartitioned windows, Python only where intended."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventide.plans import (changelogs, descriptors, enrichment, ingest, jobspec, metrics, ordering, privacy,
                            publish, windowed)

JOBS = [
    metrics.merchant_payment_metrics, metrics.merchant_intent_count, metrics.merchant_latest_event_time,
    metrics.daily_intent_created_count, metrics.approx_distinct_customers_daily, metrics.ack_latency_quantiles,
    metrics.weighted_avg_unit_price, metrics.top2_captured_amounts, metrics.payment_event_dedup,
    metrics.intent_latest_state, ingest.rate_lines_parse, ingest.account_lines_parse, ingest.currency_lines_parse,
    ingest.rate_line_relay, ingest.rate_frames_decode, ingest.rate_frames_by_schema_id,
    ingest.malformed_message_counts, ingest.contact_dimension, enrichment.payment_rate_enrichment,
    enrichment.merchant_captured_usd_daily, enrichment.rate_validity_ranges, enrichment.merchant_name_asof,
    enrichment.merchant_name_history_join, enrichment.rate_currency_asof, enrichment.event_ack_interval_join,
    enrichment.contact_lookup_join, ordering.intent_seen_before, ordering.intent_first_occurrence_tags,
    ordering.intent_idle_segment_count, ordering.trailing_intent_event_count, ordering.watermark_late_rows,
    ordering.ascending_watermark_violations, windowed.intent_status_minute_count,
    windowed.global_sliding_event_count, windowed.hopping_intent_status_count,
    windowed.minute_count_late_dropped, changelogs.merchant_metrics_changelog,
    changelogs.daily_count_text_retract_messages, changelogs.weighted_avg_unit_price_changelog,
    changelogs.top2_captured_amounts_changelog, descriptors.descriptor_hash, descriptors.descriptor_split_words,
    privacy.pii_masked_events, privacy.payment_money_quarantine, publish.trailing_count_text_messages,
    publish.enriched_json_append_messages, publish.rate_frames_republish, jobspec.configured_sql_job,
]
# Framed Avro is decoded and encoded in Arrow-batched pandas UDFs; nothing else runs Python.
PYTHON_ALLOWED = {ingest.rate_frames_decode, ingest.rate_frames_by_schema_id, ingest.malformed_message_counts,
                  enrichment.rate_currency_asof, publish.rate_frames_republish}
PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def unpartitioned_windows(plan: str) -> bool:
    """An operator that needs all rows in one task shows up as a single-partition exchange."""
    return "SinglePartition" in plan


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, tables, job):
    plan = plan_text(job(spark, tables))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not unpartitioned_windows(plan)
    if job not in PYTHON_ALLOWED:
        assert not any(op in plan for op in PYTHON_OPERATORS), [op for op in PYTHON_OPERATORS if op in plan]


def test_scans_read_only_the_fields_used(spark, tables):
    plan = plan_text(metrics.merchant_payment_metrics(spark, tables))
    schema_line = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "instrument" not in schema_line and "device" not in schema_line and "customer" not in schema_line
    assert "attempt:struct<amount:string,captured_amount:string>" in schema_line


def test_filters_reach_the_scan(spark, tables):
    plan = plan_text(metrics.top2_captured_amounts(spark, tables))
    assert "EqualTo(event_type,payment_attempt.capture_requested)" in plan


def test_top_n_limits_before_the_shuffle(spark, tables):
    plan = plan_text(metrics.top2_captured_amounts(spark, tables))
    assert "WindowGroupLimit" in plan
