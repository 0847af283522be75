"""Ingest jobs: decode the CSV and framed-Avro topics into typed tables.

Each ingest step keeps a message's identity and never fails on a bad
message: it drops it and the drop is counted in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.plans.common import table
from eventide.session import run_folder
from eventide.sources.avro import RATE_SCHEMA_V1, RATE_SCHEMA_V2, RATE_SCHEMAS, decode_frames
from eventide.sources.cells import wide_column_dimension
from eventide.sources.csv_lines import (RATE_FIELDS, RATE_TYPES, VERSION_FIELDS, VERSION_TYPES,
                                        parse_lines, replace_rowtime)
from eventide.sources.topics import MESSAGE_ID, messages

LINE_TOPICS = {
    "rate_lines": (RATE_FIELDS, RATE_TYPES),
    "currency_lines": (VERSION_FIELDS, VERSION_TYPES),
    "account_lines": (VERSION_FIELDS, VERSION_TYPES),
}


def parsed_lines(spark: SparkSession, tables: str, name: str, with_status: bool = False) -> DataFrame:
    fields, types = LINE_TOPICS[name]
    return parse_lines(messages(table(spark, tables, name)), fields, types, keep=MESSAGE_ID + ["ingest_ts"],
                       with_status=with_status)


def observed_ingest(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach received/dropped counters to an ingest result that has ``_kept``.

    The counters are filled while the kept rows are consumed downstream, so
    counting costs no second pass over the topic.
    """
    obs = Observation(f"{name}_ingest")
    watched = df.observe(obs, F.count(F.lit(1)).alias("received"),
                         F.count_if(~F.col("_kept")).alias("dropped"))
    return watched.filter("_kept").drop("_kept"), obs


def rate_lines_parse(spark: SparkSession, tables: str) -> DataFrame:
    """The CSV rate topic parsed into its six declared fields; malformed lines dropped."""
    return parsed_lines(spark, tables, "rate_lines").drop("ingest_ts", "_line")


def account_lines_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant account name versions: ``id, name, ctime``."""
    return parsed_lines(spark, tables, "account_lines").drop("ingest_ts", "_line")


def currency_lines_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Currency name versions: ``id, name, ctime``."""
    return parsed_lines(spark, tables, "currency_lines").drop("ingest_ts", "_line")


def rate_lines_rowtime(spark: SparkSession, tables: str, delay: str = "10 seconds") -> DataFrame:
    """Rates with the time field moved last as event-time column ``ti`` (watermarked)."""
    parsed = parsed_lines(spark, tables, "rate_lines").drop("ingest_ts", "_line")
    return replace_rowtime(parsed, "TIMESTAMP_UTC_FULL", "ti", delay)


def rate_line_relay(spark: SparkSession, tables: str) -> DataFrame:
    """Every well-formed rate line republished unchanged as a keyless string message."""
    kept = parsed_lines(spark, tables, "rate_lines", with_status=True).filter("_kept")
    return kept.select("src_partition", "src_offset", F.col("_line").alias("msg_value"))


def rate_frames(spark: SparkSession, tables: str) -> DataFrame:
    return messages(table(spark, tables, "rate_frames"))


def rate_frames_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Framed Avro rates decoded with the id-1 reader schema whatever the frame id."""
    dec = decode_frames(rate_frames(spark, tables), RATE_SCHEMA_V1)
    return dec.select("src_partition", "src_offset", "schema_id", "rate", "currency", "time")


def rate_frames_decode_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """As ``rate_frames_decode`` but the time stays epoch milliseconds."""
    dec = decode_frames(rate_frames(spark, tables), RATE_SCHEMA_V1, epoch_times=True)
    return dec.select("src_partition", "src_offset", "rate", "currency", F.col("time").alias("time_ms"))


def rate_frames_by_schema_id(spark: SparkSession, tables: str) -> DataFrame:
    """Frames decoded with the reader schema named by their id; versions unioned by name."""
    dec = decode_frames(rate_frames(spark, tables), RATE_SCHEMAS, by_id=True)
    return dec.select("src_partition", "src_offset", "schema_id", "rate", "currency", "time", "source")


def rate_frame_drop_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Dropped frames per reason, for both decoders."""
    frames = rate_frames(spark, tables)
    one = decode_frames(frames, RATE_SCHEMA_V1, with_status=True).withColumn("decoder", F.lit("single"))
    by_id = decode_frames(frames, RATE_SCHEMAS, by_id=True, with_status=True).withColumn(
        "decoder", F.lit("by_id"))
    both = one.select("decoder", "_drop_reason").unionByName(by_id.select("decoder", "_drop_reason"))
    return (both.filter(F.col("_drop_reason").isNotNull())
            .groupBy("decoder", F.col("_drop_reason").alias("reason")).count())


def ingest_topics(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Decode the line topics and the rate frames into tables under the folder ``out``.

    Returns how many messages of each topic arrived and were dropped, counted
    while the tables are written.
    """
    decoded = {name: parsed_lines(spark, tables, name, with_status=True).drop("_line") for name in LINE_TOPICS}
    frames = decode_frames(rate_frames(spark, tables), RATE_SCHEMA_V1, with_status=True)
    decoded["rate_frames"] = frames.withColumn("_kept", F.col("_drop_reason").isNull()).drop("_drop_reason")
    counts = []
    for name, rows in decoded.items():
        kept, seen = observed_ingest(rows, name)
        kept.write.parquet(f"{out}/{name}")
        counts.append((name, seen.get["received"], seen.get["dropped"]))
    return spark.createDataFrame(counts, "source string, received bigint, dropped bigint")


def malformed_message_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per source topic, messages received and messages that the ingest dropped as it ran."""
    return ingest_topics(spark, tables, run_folder(spark, "ingest"))


def contact_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The current contact dimension: per phone, merchant id and mail from family ``p``."""
    return wide_column_dimension(table(spark, tables, "contact_cells"))


# The writer schema of republished rate frames (id 2 carries every field).
REPUBLISH_SCHEMA_ID = 2
REPUBLISH_SCHEMA = RATE_SCHEMA_V2


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FIELD_RE = '(?:^|,)("(?:[^"]|"")*"?|[^,]*)'


def _lines_sql(name: str, n: int) -> str:
    return f"""
WITH m AS (SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, ingest_ts, line FROM {name}),
f AS (SELECT *, regexp_extract_all(line, '{_FIELD_RE}', 1) AS raw FROM m WHERE line IS NOT NULL),
u AS (SELECT *, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
          THEN replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"') ELSE x END) AS fl
      FROM f WHERE len(raw) = {n})
SELECT * EXCLUDE (raw, fl), list_transform(fl, lambda x: nullif(x, '')) AS v FROM u
"""


def _version_sql(name: str, arrival: bool = False) -> str:
    extra = "ingest_ts, " if arrival else ""
    return f"""
SELECT src_partition, src_offset, {extra}v[1] AS id, v[2] AS name,
  CASE WHEN regexp_matches(v[3], '^[+-]?[0-9]+$') THEN TRY_CAST(v[3] AS BIGINT) END AS ctime
FROM ({_lines_sql(name, 3)})
"""


def _rate_sql(arrival: bool = False) -> str:
    extra = "ingest_ts, " if arrival else ""
    return f"""
SELECT src_partition, src_offset, {extra}
  CASE WHEN regexp_matches(v[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$')
       THEN TRY_CAST(v[1] AS TIMESTAMP) END AS timestamp_utc_full,
  v[2] AS rate_source, v[3] AS "from", v[4] AS currency, v[5] AS mid, v[6] AS inverse
FROM ({_lines_sql('rate_lines', 6)})
"""


RATE_LINES_PARSE_SQL = _rate_sql()
RATE_LINES_ARRIVAL_SQL = _rate_sql(arrival=True)
ACCOUNT_LINES_ARRIVAL_SQL = _version_sql("account_lines", arrival=True)
CURRENCY_LINES_ARRIVAL_SQL = _version_sql("currency_lines", arrival=True)
ACCOUNT_LINES_PARSE_SQL = _version_sql("account_lines")
CURRENCY_LINES_PARSE_SQL = _version_sql("currency_lines")

RATE_LINES_ROWTIME_SQL = f"""
SELECT src_partition, src_offset, rate_source, "from", currency, mid, inverse, timestamp_utc_full AS ti
FROM ({RATE_LINES_PARSE_SQL})
"""

RATE_LINE_RELAY_SQL = f"""
SELECT src_partition, src_offset, line AS msg_value FROM ({_lines_sql('rate_lines', 6)})
"""

CONTACT_DIMENSION_SQL = """
WITH c AS (
  SELECT row_key, family, qualifier, arg_max(value, (version_ts, value)) AS value
  FROM contact_cells WHERE family = 'p' AND starts_with(row_key, 't_')
  GROUP BY row_key, family, qualifier)
SELECT substr(row_key, 3) AS phone,
  decode(arg_max(value, CAST(qualifier AS BLOB)) FILTER (WHERE starts_with(qualifier, 'merchant'))) AS mid,
  decode(arg_max(value, CAST(qualifier AS BLOB)) FILTER (WHERE starts_with(qualifier, 'm_'))) AS mail
FROM c GROUP BY row_key
"""
