"""Landing jobs: the payment topic written to a table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.privacy import mask_columns, masked_events
from eventide.session import ensure_utc, run_folder
from eventide.sources.topics import table_stream
from eventide.streaming.landing import land_and_wait, read_landed
from eventide.tables import payment_event_schema

LANDED_COLUMNS = ["src_partition", "src_offset", "event_id", "event_type", "merchant_account_id",
                  "merchant_request_id", "payment_intent_id", "payment_attempt_id", "payment_directive_id",
                  "created_at", "live_mode", "error", "ingest_ts"]


def land_payment_events(spark: SparkSession, tables: str, out: str, checkpoint: str,
                        masked: bool = False) -> DataFrame:
    """Stream the stored payment topic into ``out``; return the landed table.

    Run it again with the same ``checkpoint`` after new files arrive and only
    the new messages land.
    """
    ensure_utc(spark)
    schema = payment_event_schema(tag_pii=True)
    stream = table_stream(spark, tables, "payment_events", schema)
    land_and_wait(stream, out, checkpoint, transform=masked_events if masked else None)
    return read_landed(spark, out, schema)


def payment_event_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land the payment topic once per message and return its top-level columns."""
    run = run_folder(spark, "payment-event-landing")
    landed = land_payment_events(spark, tables, f"{run}/table", f"{run}/checkpoint")
    return landed.select(*LANDED_COLUMNS)


def masked_event_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land the payment topic with personal-data fields masked, once per message."""
    run = run_folder(spark, "masked-event-landing")
    landed = land_payment_events(spark, tables, f"{run}/table", f"{run}/checkpoint", masked=True)
    return landed.select(*mask_columns())



# ---------------------------------------------------------------- reference SQL (DuckDB)

PAYMENT_EVENT_LANDING_SQL = f"""
SELECT {", ".join(LANDED_COLUMNS)}
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)
"""
