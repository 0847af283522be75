"""Legal but unusual messages: long quoted fields, odd frames, far-off times, and the masking salt."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from eventide.functions.javastr import java_split, register_functions
from eventide.functions.timecols import epoch_ms_to_ts, utc_date
from eventide.operators.joins import asof_join, validity_ranges
from eventide.plans.enrichment import enrich_with_rates
from eventide.plans.privacy import salted_masked_events
from eventide.sources.csv_lines import parse_lines
from eventide.tables import read_table


@pytest.mark.parametrize("line, expected", [
    (",b,1", (None, "b", 1)), (",x,b,1", None), ("a,b,", ("a", "b", None)), ("a,b,1\\r", ("a", "b", None)),
    (",,", (None, None, None)), ('"' + "x" * 100_000 + '",b,1', ("x" * 100_000, "b", 1)),
    ('"a,""b""",c,2', ('a,"b"', "c", 2)), ("a,b", None), ("", None)])
def test_csv_fields(spark, line, expected):
    df = spark.createDataFrame([(line.replace("\\r", "\r"),)], "line string")
    rows = parse_lines(df, ["a", "b", "n"], ["STRING", "STRING", "LONG"], keep=[]).collect()
    assert [tuple(row) for row in rows] == ([] if expected is None else [expected])


def test_split_keeps_a_comma_before_a_line_break(spark):
    register_functions(spark, prefix="edge_")
    df = spark.createDataFrame([("a,\n",)], "s string")
    assert df.select(java_split("s").alias("t")).first().t == ["a", "\n"]
    df.createOrReplaceTempView("edge_lines")
    assert spark.sql("SELECT word FROM edge_lines, LATERAL edge_split_commas(s)").count() == 2


def frame(body: bytes, schema_id: int = 1) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + body


def test_versions_within_a_millisecond_and_far_off(spark):
    at = lambda micros: datetime.datetime(2026, 3, 2, 12, 0, 0, micros)
    versions = spark.createDataFrame([("k", at(123400), 1), ("k", at(123900), 2), ("k", at(500000), 3)], "k string, t timestamp, v int")
    ranges = {r.v: r.valid_to for r in validity_ranges(versions, "k", "t", ["v"], ["v"]).collect()}
    assert ranges == {1: at(123900), 2: at(500000), 3: None}
    odd = spark.createDataFrame([("k", 1_000, 1), ("k", 1_772_000_000_000, 2), ("k", 1_772_000_000_000_000_000, 3)], "k string, t long, v int")
    probes = spark.createDataFrame([(f, t) for f, t in [("k", 500), ("k", 5_000), ("k", 1_772_000_000_001)]], "p string, at long")
    found = asof_join(probes, "p", F.col("at"), validity_ranges(odd, "k", "t", ["v"], ["v"]), "k", F.col("valid_from"), F.col("valid_to"))
    assert {(r["at"], r.v) for r in found.collect()} == {(5_000, 1), (1_772_000_000_001, 2)}


def test_no_long_fails_a_join_of_versions(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    versions = spark.createDataFrame([("k", t, i) for i, t in enumerate([least, 0, most])], "k string, t long, v int")
    probes = spark.createDataFrame([("k", t) for t in (least, -1, most - 1, most)], "p string, at long")
    found = asof_join(probes, "p", F.col("at"), validity_ranges(versions, "k", "t", ["v"], ["v"]), "k", F.col("valid_from"), F.col("valid_to"))
    assert {(r["at"], r.v) for r in found.collect()} == {(least, 0), (-1, 0), (most - 1, 1), (most, 2)}


@pytest.mark.parametrize("ms", [1_772_000_000_000_000_000, -(1 << 63)])
def test_far_off_payment_times(spark, ms):
    """Nanoseconds in the place of milliseconds, and the smallest long."""
    df = spark.createDataFrame([(ms,)], "ms long")
    assert df.select(epoch_ms_to_ts("ms"), utc_date("ms").isNull()).first()[0] is None
    start = datetime.datetime(2026, 3, 2)
    ranges = spark.createDataFrame([("EUR", start, None, "a", "1", "1")],
                                   "currency string, valid_from timestamp, valid_to timestamp, rate_source string, mid string, inverse string")
    payment = spark.createDataFrame([(0, 1, "e", "t", "m", ms, ("EUR", "1"))], "src_partition int, src_offset long, event_id string, event_type string, "
                                    "merchant_account_id string, created_at long, attempt struct<currency:string,captured_amount:string>")
    assert enrich_with_rates(payment, ranges).count() == (1 if ms > 0 else 0)


def test_the_salt_is_not_in_plans_or_settings(spark, tables):
    """The salt is made up for the test."""
    salt = "s4lt-of-the-test"
    masked = salted_masked_events(spark, read_table(spark, tables, "payment_events"), salt)
    assert masked.select("event_id", "attempt").filter("attempt IS NOT NULL").head() is not None
    assert salt not in masked._jdf.queryExecution().toString()
    assert not any(salt in str(value) for value in spark.conf.getAll.values())
