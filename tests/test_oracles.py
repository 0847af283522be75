"""Every job with reference SQL matches DuckDB running that SQL over the same tables.

The SQL states each result in a different form where it can (ASOF JOIN for
as-of joins, a self-join for trailing counts, exploded windows for hopping
counts), so a shared mistake is unlikely.
"""

from __future__ import annotations

import pytest

from eventide.plans import (changelogs, descriptors, enrichment, ingest, jobspec, landing, metrics,
                            ordering, privacy, publish, settlement, streams, windowed)
from tests.conftest import duck_rows, duck_views, spark_rows

CASES = [
    (metrics.merchant_payment_metrics, metrics.MERCHANT_PAYMENT_METRICS_SQL),
    (metrics.merchant_intent_count, metrics.MERCHANT_INTENT_COUNT_SQL),
    (metrics.merchant_latest_event_time, metrics.MERCHANT_LATEST_EVENT_TIME_SQL),
    (metrics.daily_intent_created_count, metrics.DAILY_INTENT_CREATED_COUNT_SQL),
    (metrics.weighted_avg_unit_price, metrics.WEIGHTED_AVG_UNIT_PRICE_SQL),
    (metrics.top2_captured_amounts, metrics.TOP2_CAPTURED_AMOUNTS_SQL),
    (metrics.payment_event_dedup, metrics.PAYMENT_EVENT_DEDUP_SQL),
    (metrics.intent_latest_state, metrics.INTENT_LATEST_STATE_SQL),
    (ingest.rate_lines_parse, ingest.RATE_LINES_PARSE_SQL),
    (ingest.account_lines_parse, ingest.ACCOUNT_LINES_PARSE_SQL),
    (ingest.currency_lines_parse, ingest.CURRENCY_LINES_PARSE_SQL),
    (ingest.rate_lines_rowtime, ingest.RATE_LINES_ROWTIME_SQL),
    (ingest.rate_line_relay, ingest.RATE_LINE_RELAY_SQL),
    (ingest.contact_dimension, ingest.CONTACT_DIMENSION_SQL),
    (enrichment.payment_rate_enrichment, enrichment.PAYMENT_RATE_ENRICHMENT_SQL),
    (enrichment.merchant_captured_usd_daily, enrichment.MERCHANT_CAPTURED_USD_DAILY_SQL),
    (enrichment.rate_validity_ranges, enrichment.RATE_VALIDITY_RANGES_SQL),
    (enrichment.merchant_name_asof, enrichment.MERCHANT_NAME_ASOF_SQL),
    (enrichment.merchant_name_history_join, enrichment.MERCHANT_NAME_HISTORY_JOIN_SQL),
    (enrichment.event_ack_interval_join, enrichment.EVENT_ACK_INTERVAL_JOIN_SQL),
    (enrichment.contact_lookup_join, enrichment.CONTACT_LOOKUP_JOIN_SQL),
    (enrichment.contact_lookup_refreshing, enrichment.CONTACT_LOOKUP_JOIN_SQL),
    (ordering.event_time_assign, ordering.EVENT_TIME_ASSIGN_SQL),
    (ordering.intent_seen_before, ordering.INTENT_SEEN_BEFORE_SQL),
    (ordering.intent_first_occurrence_tags, ordering.INTENT_FIRST_OCCURRENCE_TAGS_SQL),
    (ordering.intent_idle_segment_count, ordering.INTENT_IDLE_SEGMENT_COUNT_SQL),
    (ordering.trailing_intent_event_count, ordering.TRAILING_INTENT_EVENT_COUNT_SQL),
    (ordering.watermark_late_rows, ordering.WATERMARK_LATE_ROWS_SQL),
    (ordering.ascending_watermark_violations, ordering.ASCENDING_WATERMARK_VIOLATIONS_SQL),
    (windowed.intent_status_minute_count, windowed.INTENT_STATUS_MINUTE_COUNT_SQL),
    (windowed.event_type_3s_count, windowed.EVENT_TYPE_3S_COUNT_SQL),
    (windowed.global_sliding_event_count, windowed.GLOBAL_SLIDING_EVENT_COUNT_SQL),
    (windowed.hopping_intent_status_count, windowed.HOPPING_INTENT_STATUS_COUNT_SQL),
    (windowed.merchant_hourly_intent_count, windowed.MERCHANT_HOURLY_INTENT_COUNT_SQL),
    (changelogs.daily_count_text_retract_messages, changelogs.DAILY_COUNT_TEXT_RETRACT_MESSAGES_SQL),
    (descriptors.descriptor_hash, descriptors.DESCRIPTOR_HASH_SQL),
    (descriptors.descriptor_hash_columns, descriptors.DESCRIPTOR_HASH_SQL),
    (descriptors.descriptor_split_words, descriptors.DESCRIPTOR_SPLIT_WORDS_SQL),
    (descriptors.descriptor_split_words_sql, descriptors.DESCRIPTOR_SPLIT_WORDS_SQL),
    (descriptors.descriptor_split_words_outer, descriptors.DESCRIPTOR_SPLIT_WORDS_OUTER_SQL),
    (descriptors.descriptor_split_commas, descriptors.DESCRIPTOR_SPLIT_COMMAS_SQL),
    (privacy.pii_masked_events, privacy.PII_MASKED_EVENTS_SQL),
    (privacy.payment_money_quarantine, privacy.PAYMENT_MONEY_QUARANTINE_SQL),
    (publish.trailing_count_text_messages, publish.TRAILING_COUNT_TEXT_MESSAGES_SQL),
    (landing.payment_event_landing, landing.PAYMENT_EVENT_LANDING_SQL),
    (landing.masked_event_landing, privacy.MASKED_EVENT_LANDING_SQL),
    (streams.trailing_intent_event_count_streamed, ordering.TRAILING_INTENT_EVENT_COUNT_SQL),
    (streams.intent_seen_before_streamed, ordering.INTENT_SEEN_BEFORE_SQL),
    (windowed.minute_count_late_dropped, windowed.MINUTE_COUNT_LATE_DROPPED_SQL),
    (jobspec.configured_sql_job, jobspec.MERCHANT_DAILY_CAPTURES_SQL),
    (changelogs.merchant_metrics_changelog, changelogs.MERCHANT_METRICS_CHANGELOG_SQL),
    (changelogs.top2_captured_amounts_changelog, changelogs.TOP2_CAPTURED_AMOUNTS_CHANGELOG_SQL),
    (changelogs.weighted_avg_unit_price_changelog, changelogs.WEIGHTED_AVG_UNIT_PRICE_CHANGELOG_SQL),
    (changelogs.metrics_json_retract_messages, changelogs.METRICS_JSON_RETRACT_MESSAGES_SQL),
    (publish.enriched_json_append_messages, publish.ENRICHED_JSON_APPEND_MESSAGES_SQL),
    (settlement.merchant_settlement_daily, settlement.MERCHANT_SETTLEMENT_DAILY_SQL),
    (settlement.payment_funnel_daily, settlement.PAYMENT_FUNNEL_DAILY_SQL),
    (settlement.refund_reconciliation, settlement.REFUND_RECONCILIATION_SQL),
    (settlement.unacknowledged_attempts, settlement.UNACKNOWLEDGED_ATTEMPTS_SQL),
    (settlement.current_basket_unit_price, settlement.CURRENT_BASKET_UNIT_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, duck, job, sql):
    df = job(spark, tables)
    expected, cols = duck_rows(duck, sql)
    assert df.columns == cols
    assert spark_rows(df) == expected


ODD_CASES = [c for c in CASES if c[0] in (
    metrics.merchant_payment_metrics, metrics.payment_event_dedup, ingest.account_lines_parse,
    enrichment.payment_rate_enrichment, enrichment.merchant_name_asof, ordering.intent_seen_before,
    ordering.trailing_intent_event_count, ordering.watermark_late_rows, windowed.hopping_intent_status_count,
    descriptors.descriptor_split_words_outer, changelogs.daily_count_text_retract_messages,
    settlement.merchant_settlement_daily, settlement.payment_funnel_daily, settlement.refund_reconciliation, settlement.unacknowledged_attempts,
    settlement.current_basket_unit_price)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables_match_reference_sql(spark, odd_tables, job, sql):
    """Nulls, repeated rows and repeated keys give the same answer as the SQL."""
    con = duck_views(odd_tables)
    expected, _ = duck_rows(con, sql)
    assert spark_rows(job(spark, odd_tables)) == expected
