"""Configured jobs: declared sources, an ordered list of SQL statements, sinks.

A job spec (YAML or a dict) names its sources, each registered as a view
with a declared format and optional event time; then runs SQL statements in
order, registering each result under its name so later statements (and
several sinks) can read it; then sends named results to sinks.  The spec is
validated as a whole before anything starts.

Spec keys::

    name: job name
    checkpoint: {interval: "10 seconds", dir: optional folder}
    sources:
      - table: view name
        topic: stored topic under the tables folder
          (or kafka: {servers, topic, startingOffsets, options}, with csv or avro values)
        format: {type: parquet | csv | avro, properties: {...}}
          csv:  fields "a,b", types "STRING,LONG", delimiter ","
          avro: schema (JSON) or schemas {id: schema}, epoch_times
        columns: columns and struct.field paths that the job reads (optional; by default all)
        rowtime: column or expression in epoch ms (optional) -> column ti
        watermark: {maxlatency: 10, timeUnit: SECONDS} (needs rowtime)
        keyed: {keyField, slideWindowSize (minutes, > 0)} (trailing count; with expire: true, a stream
          forgets times behind the source's watermark and drops later messages)
    queryPlans:
      - name: result name
        query: SQL                      (or)
        operator: asof_join | trailing_count | merchant_metrics | mask
        params: {...}                   (see OPERATORS; asof_join also takes time_unit, MILLISECONDS or
          MICROSECONDS, for its two times; mask takes fields, the dotted paths of strings
          to hash, by default those that the declared schema tags)
        sink: {instance: name, mode: append | retract | json-append | json-retract, keyIndex: 0,
               keyFields: [columns that name one row; retract modes of streams need them]}
    sinkInstances:
      - instance: name
        type: memory | console | parquet | kafka
        props: {topic, path, servers, semantic}
"""

from __future__ import annotations

import os
import re
import uuid

import pandas as pd
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import DAY_MS, asof_join, validity_ranges
from eventide.operators.masking import mask_pii, tag_fields, tagged_paths
from eventide.operators.ordered import trailing_count
from eventide.plans.common import prune
from eventide.plans.metrics import merchant_metrics
from eventide.plans.streams import (DEFAULT_DELAY, asof_join_stream, merchant_metrics_stream, trailing_count_stream,
                                    trailing_counts)
from eventide.session import ensure_utc, run_folder
from eventide.sinks.messages import (json_append, json_retract, text_append, text_retract, write_batch,
                                     write_stream)
from eventide.sources.avro import decode_frames
from eventide.sources.csv_lines import parse_lines
from eventide.sources.topics import ARRIVAL, FILES_PER_TRIGGER, MESSAGE_ID, kafka_source, messages, table_stream, topic_stream
from eventide.streaming.changelog import RetractWriter
from eventide.tables import TOPIC_SCHEMAS, payment_event_schema, read_table

FORMATS = ("parquet", "csv", "avro")
# Named operator steps and the parameters each needs.
OPERATORS = {
    "asof_join": ("probe", "probe_key", "probe_time_ms", "versions", "version_key", "version_time_ms",
                  "tiebreak", "payload"),
    "trailing_count": ("source", "key", "time_ms", "window_minutes"),
    "merchant_metrics": ("source",),
    "mask": ("source",),
}
MODES = ("append", "retract", "json-append", "json-retract")
SINK_TYPES = ("memory", "console", "parquet", "kafka")
#: Units of an as-of join's times in a millisecond.
UNITS_PER_MS = {"MILLISECONDS": 1, "MICROSECONDS": 1000}
TIME_UNITS = {"MILLISECONDS": "milliseconds", "SECONDS": "seconds", "MINUTES": "minutes",
              "HOURS": "hours", "DAYS": "days"}

SPEC_DIR = os.path.join(os.path.dirname(__file__), "specs")


class SpecError(ValueError):
    """A job spec that cannot run; lists every problem found."""


def load_spec(spec: str | dict) -> dict:
    """A spec from a dict, YAML text, or a YAML file path."""
    if isinstance(spec, dict):
        return spec
    if os.path.exists(spec):
        with open(spec, encoding="utf-8") as fh:
            return yaml.safe_load(fh)
    return yaml.safe_load(spec)


def _topic(src: dict) -> str | None:
    if "kafka" in src:
        return src["kafka"].get("topic")
    return src.get("topic")


def validate_spec(spec: dict) -> dict:
    """Check the whole spec; raise ``SpecError`` with every problem, else return it."""
    problems: list[str] = []
    sources = spec.get("sources") or []
    if not sources:
        problems.append("no sources")
    views = set()
    for i, s in enumerate(sources):
        where = f"sources[{i}]"
        if not s.get("table"):
            problems.append(f"{where}: missing table name")
        elif s["table"] in views:
            problems.append(f"{where}: duplicate table {s['table']!r}")
        views.add(s.get("table"))
        if not _topic(s):
            problems.append(f"{where}: missing topic")
        fmt = (s.get("format") or {}).get("type")
        if fmt not in FORMATS:
            problems.append(f"{where}: format type must be one of {FORMATS}, got {fmt!r}")
        if "kafka" in s and (not s["kafka"].get("servers") or fmt == "parquet"):
            problems.append(f"{where}: a kafka source needs servers and csv or avro values")
        props = (s.get("format") or {}).get("properties") or {}
        if fmt == "csv":
            f = [x for x in str(props.get("fields", "")).split(",") if x]
            t = [x for x in str(props.get("types", "")).split(",") if x]
            if not f or len(f) != len(t):
                problems.append(f"{where}: csv needs fields and types of equal length")
        if fmt == "avro" and not (props.get("schema") or props.get("schemas")):
            problems.append(f"{where}: avro needs a reader schema")
        if not isinstance(s.get("columns", []), list):
            problems.append(f"{where}: columns must be a list")
        if s.get("watermark") and not s.get("rowtime"):
            problems.append(f"{where}: a watermark needs a rowtime")
        wm = s.get("watermark") or {}
        if wm and str(wm.get("timeUnit", "SECONDS")).upper() not in TIME_UNITS:
            problems.append(f"{where}: unknown watermark time unit {wm.get('timeUnit')!r}")
        keyed = s.get("keyed")
        if keyed is not None:
            if not keyed.get("keyField"):
                problems.append(f"{where}: a keyed count needs keyField")
            if int(keyed.get("slideWindowSize", -1)) <= 0:
                problems.append(f"{where}: slideWindowSize must be > 0 minutes")
    instances = {x.get("instance"): x for x in spec.get("sinkInstances") or []}
    for name, inst in instances.items():
        if inst.get("type") not in SINK_TYPES:
            problems.append(f"sink {name!r}: type must be one of {SINK_TYPES}")
    names = set()
    source_topics = {_topic(s) for s in sources}
    for i, q in enumerate(spec.get("queryPlans") or []):
        where = f"queryPlans[{i}]"
        if not q.get("name"):
            problems.append(f"{where}: missing name")
        elif q["name"] in names or q["name"] in views:
            problems.append(f"{where}: duplicate name {q['name']!r}")
        names.add(q.get("name"))
        if not q.get("query") and not q.get("operator"):
            problems.append(f"{where}: needs a query or an operator")
        if q.get("operator"):
            op = OPERATORS.get(q["operator"])
            if op is None:
                problems.append(f"{where}: unknown operator {q['operator']!r}; use one of {sorted(OPERATORS)}")
            else:
                missing = [p for p in op if p not in (q.get("params") or {})]
                if missing:
                    problems.append(f"{where}: operator {q['operator']} needs {missing}")
                if str((q.get("params") or {}).get("time_unit", "MILLISECONDS")).upper() not in UNITS_PER_MS:
                    problems.append(f"{where}: time_unit must be one of {sorted(UNITS_PER_MS)}")
                if q["operator"] == "trailing_count" and int((q.get("params") or {}).get("window_minutes", 0)) <= 0:
                    problems.append(f"{where}: window_minutes must be > 0")
        sink = q.get("sink")
        if sink:
            if sink.get("instance") not in instances:
                problems.append(f"{where}: unknown sink instance {sink.get('instance')!r}")
            if sink.get("mode", "append") not in MODES:
                problems.append(f"{where}: sink mode must be one of {MODES}")
            inst = instances.get(sink.get("instance")) or {}
            topic = (sink.get("props") or {}).get("topic") or (inst.get("props") or {}).get("topic")
            if topic and topic in source_topics:
                problems.append(f"{where}: sink topic {topic!r} is also a source; a job may not "
                                "read and write the same topic")
    if problems:
        raise SpecError("; ".join(problems))
    return spec


def _watermark(src: dict) -> str | None:
    wm = src.get("watermark")
    if not wm:
        return None
    unit = TIME_UNITS[str(wm.get("timeUnit", "SECONDS")).upper()]
    return f"{int(wm.get('maxlatency', 0))} {unit}"


def _interval(spec: dict) -> str:
    """How often the job's streams run and so save their state."""
    return (spec.get("checkpoint") or {}).get("interval", "10 seconds")


def _raw_source(spark: SparkSession, src: dict, tables: str, streaming: bool) -> DataFrame:
    if "kafka" in src:
        kafka = src["kafka"]
        records = kafka_source(spark, kafka["servers"], kafka["topic"], kafka.get("startingOffsets", "earliest"),
                               kafka.get("options"), streaming)
        if src["format"]["type"] == "avro":
            return records
        return records.select(*ARRIVAL, F.col("msg_value").cast("string").alias("line"))
    topic = src["topic"]
    schema = TOPIC_SCHEMAS.get(topic, payment_event_schema())
    if not streaming:
        return read_table(spark, tables, topic)
    if src.get("path"):
        return topic_stream(spark, src["path"], schema, max_files_per_trigger=src.get("maxFilesPerTrigger", FILES_PER_TRIGGER))
    return table_stream(spark, tables, topic, schema)


def source_frame(spark: SparkSession, src: dict, tables: str, streaming: bool = False,
                 dedup: bool = True) -> DataFrame:
    """One declared source as a DataFrame (a stream with ``streaming``) with its event time.

    With ``dedup`` re-reads of a message collapse.
    """
    fmt = src["format"]["type"]
    props = src["format"].get("properties") or {}
    raw = _raw_source(spark, src, tables, streaming)
    if fmt == "parquet":
        df = raw
    elif fmt == "csv":
        df = parse_lines(raw, str(props["fields"]).split(","), str(props["types"]).split(","),
                         str(props.get("delimiter", ","))[:1], keep=["src_partition", "src_offset", "ingest_ts"])
    else:
        schemas = props.get("schemas")
        if schemas:
            df = decode_frames(raw, {int(k): v for k, v in schemas.items()}, by_id=True,
                               epoch_times=bool(props.get("epoch_times")))
        else:
            df = decode_frames(raw, props["schema"], epoch_times=bool(props.get("epoch_times")))
    if src.get("columns"):
        df = df.select(*prune(df.schema, [*src["columns"], *ARRIVAL]))
    if src.get("rowtime"):
        ms = F.expr(str(src["rowtime"]))
        ts_types = dict(df.select(ms.alias("_rt")).dtypes)
        ti = ms.cast("timestamp") if ts_types["_rt"] == "timestamp" else F.timestamp_millis(
            F.coalesce(ms.cast("bigint"), F.lit(0)))
        df = df.withColumn("ti", ti)
        if _watermark(src):
            df = df.withWatermark("ti", _watermark(src))
    return messages(df) if dedup and set(MESSAGE_ID) <= set(df.columns) else df


def run_job(spark: SparkSession, spec: str | dict, tables: str) -> dict[str, DataFrame]:
    """Register the sources, run the statements in order; return every named result."""
    ensure_utc(spark)
    spec = validate_spec(load_spec(spec))
    for src in spec["sources"]:
        if "kafka" not in src and src["topic"] not in TOPIC_SCHEMAS and src["format"]["type"] != "parquet":
            raise SpecError(f"topic {src['topic']!r} has no declared schema")
        register_view(spark, source_frame(spark, src, tables), src["table"])
    results = {}
    for src in spec["sources"]:
        if src.get("keyed"):
            k = src["keyed"]
            counted = trailing_count(spark.table(quote(src["table"])), k["keyField"],
                                     F.expr(k.get("timeField", "coalesce(created_at, 0)")),
                                     int(k["slideWindowSize"]))
            register_view(spark, counted, f"{src['table']}_trailing_count")
            results[f"{src['table']}_trailing_count"] = spark.table(quote(f"{src['table']}_trailing_count"))
    for q in spec.get("queryPlans") or []:
        if q.get("operator"):
            register_view(spark, run_operator(spark, q["operator"], q["params"]), q["name"])
        else:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(q['name'])} AS {q['query']}")
        results[q["name"]] = spark.table(quote(q["name"]))
    return results


def run_operator(spark: SparkSession, name: str, params: dict) -> DataFrame:
    """A named operator step over registered views."""
    if name == "asof_join":
        versions = spark.table(quote(params["versions"])).withColumn("_vt", F.expr(params["version_time_ms"]))
        ranges = validity_ranges(versions, params["version_key"], "_vt", list(params["tiebreak"]),
                                 list(params["payload"]), 30 * DAY_MS * _units_per_ms(params))
        probes = spark.table(quote(params["probe"]))
        joined = asof_join(probes, params["probe_key"], F.expr(params["probe_time_ms"]), ranges,
                           params["version_key"], F.col("valid_from"), F.col("valid_to"), DAY_MS * _units_per_ms(params))
        return joined.withColumnRenamed("valid_from", "version_time").drop("valid_to")
    if name == "trailing_count":
        return trailing_count(spark.table(quote(params["source"])), params["key"], F.expr(params["time_ms"]),
                              int(params["window_minutes"]))
    if name == "merchant_metrics":
        return merchant_metrics(spark.table(quote(params["source"])))
    if name == "mask":
        return masked(spark.table(quote(params["source"])), params.get("fields"))
    raise SpecError(f"unknown operator {name!r}")


def masked(rows: DataFrame, fields: list[str] | None) -> DataFrame:
    """Rows with tagged strings replaced by their hash; tags come from ``fields`` or the declared payment schema."""
    fields = tagged_paths(payment_event_schema(tag_pii=True)) if fields is None else fields
    return mask_pii(rows, tag_fields(rows.schema, fields))


def _units_per_ms(params: dict) -> int:
    return UNITS_PER_MS[str(params.get("time_unit", "MILLISECONDS")).upper()]


def stream_operator(spark: SparkSession, name: str, params: dict, delay: str) -> DataFrame:
    """A named operator step over registered views of streams; as-of joins wait for a watermark with ``delay``."""
    if name == "asof_join":
        versions = spark.table(quote(params["versions"]))
        return asof_join_stream(
            spark.table(quote(params["probe"])), params["probe_key"], F.expr(params["probe_time_ms"]), versions,
            params["version_key"], F.expr(params["version_time_ms"]), list(params["payload"]), delay, _units_per_ms(params))
    if name == "merchant_metrics":
        return merchant_metrics_stream(spark.table(quote(params["source"])))
    if name == "mask":
        return masked(spark.table(quote(params["source"])), params.get("fields"))
    return trailing_counts(spark.table(quote(params["source"])), int(params["window_minutes"]), params["key"], params["time_ms"])


def after_operators(plans: list[dict]) -> set[str]:
    """The names of operator steps and of statements that read one, directly or through others."""
    found: set[str] = set()
    for q in plans:
        if q.get("operator") or any(re.search(rf"(?<![\w-]){re.escape(name)}(?![\w-])", q["query"]) for name in found):
            found.add(q["name"])
    return found


def quote(name: str) -> str:
    """A view name as a quoted identifier (names may hold hyphens)."""
    return "`" + name.replace("`", "``") + "`"


def register_view(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Register ``df`` under any name, hyphenated ones included."""
    if name.replace("_", "a").isalnum():
        df.createOrReplaceTempView(name)
        return
    staging = "_eventide_view_" + uuid.uuid4().hex
    df.createOrReplaceTempView(staging)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(name)} AS SELECT * FROM {staging}")


def _messages(df: DataFrame, mode: str, key_index: int) -> DataFrame:
    fields = [c for c in df.columns if c != "flag"]
    if mode == "append":
        return text_append(df, fields, key_index)
    if mode == "json-append":
        return json_append(df, fields, key_index)
    if mode == "retract":
        return text_retract(df, fields, "flag", key_index)
    return json_retract(df, fields, "flag", key_index)


def start_job(spark: SparkSession, spec: str | dict, tables: str, checkpoint_root: str | None = None,
              available_now: bool = True) -> dict[str, StreamingQuery]:
    """Start the spec as streaming queries, one per sink, each with its own checkpoint.

    Append modes publish each result row as a message.  Retract modes run
    the statement in update mode and turn each micro-batch into withdrawals
    and adds (``streaming.changelog.RetractWriter``) keyed by the sink's
    ``keyFields``.  Operator steps may stand between statements; an as-of join
    waits for the longest watermark that a source declares.  Files go to ``props.path`` or the job's folder: that of
    ``checkpoint_root``, else the spec's ``checkpoint.dir``, from which a later
    start resumes, else a new one.
    """
    ensure_utc(spark)
    spec = validate_spec(load_spec(spec))
    root = (checkpoint_root or (spec.get("checkpoint") or {}).get("dir")
            or run_folder(spark, spec.get("name", "job"))).rstrip("/")
    plans, frames = spec.get("queryPlans") or [], {}
    behind = after_operators(plans)
    retracted = {q["name"] for q in plans if q.get("sink") and q["sink"].get("mode", "append").endswith("retract")}
    delay = max([_watermark(src) for src in spec["sources"] if src.get("watermark")] or [DEFAULT_DELAY],
                key=lambda text: pd.Timedelta(text))
    # A retracted result may change at any time, so it takes late messages too and its sources have no
    # watermark.  Operator steps set their own.
    for timed in (False, True):
        chosen = [q["name"] for q in plans if q.get("sink") and (q["name"] not in behind | retracted) == timed]
        if not chosen:
            continue
        for src in spec["sources"]:
            declared = src if timed else dict(src, watermark=None)
            register_view(spark, source_frame(spark, declared, tables, streaming=True), src["table"])
        for q in plans:
            if timed and q["name"] in behind:
                continue
            if q.get("operator"):
                register_view(spark, stream_operator(spark, q["operator"], q["params"], delay), q["name"])
            else:
                spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(q['name'])} AS {q['query']}")
        frames |= {name: spark.table(quote(name)) for name in chosen}
    instances = {x["instance"]: x for x in spec.get("sinkInstances") or []}
    queries = {}
    for src in spec["sources"]:
        if not src.get("keyed"):
            continue
        # The keyed count job: per event, the key's trailing count, published as text to every sink.
        k = src["keyed"]
        plain = source_frame(spark, dict(src, rowtime=None, watermark=None), tables, streaming=True, dedup=False)
        counted = trailing_count_stream(plain, int(k["slideWindowSize"]),
                                        k["keyField"], k.get("timeField", "created_at"),
                                        (_watermark(src) or DEFAULT_DELAY) if k.get("expire") else None)
        msgs = text_append(counted, [k["keyField"], "event_count"], 0)
        for name, inst in instances.items():
            qname = f"{src['table']}_trailing_count_{name}"
            target = dict(inst.get("props") or {}, type=inst["type"], name=qname,
                          path=(inst.get("props") or {}).get("path", f"{root}/{qname}/out"),
                          trigger="available_now" if available_now else _interval(spec))
            queries[qname] = write_stream(msgs, target, f"{root}/{qname}/checkpoint")
    for q in plans:
        sink = q.get("sink")
        if not sink:
            continue
        inst = instances[sink["instance"]]
        props = dict(inst.get("props") or {}, **(sink.get("props") or {}))
        mode = sink.get("mode", "append")
        key_index = int(sink.get("keyIndex", props.get("keyIndex", 0)))
        df = frames[q["name"]]
        checkpoint = f"{root}/{q['name']}/checkpoint"
        if mode in ("append", "json-append"):
            msgs = _messages(df, mode, key_index)
            target = dict(props, type=inst["type"], name=props.get("name", q["name"]),
                          path=props.get("path", f"{root}/{q['name']}/out"))
            target["trigger"] = "available_now" if available_now else _interval(spec)
            queries[q["name"]] = write_stream(msgs, target, checkpoint)
            continue
        if not sink.get("keyFields"):
            raise SpecError(f"{q['name']}: a retract sink of a stream needs keyFields")
        target = dict(props, type=inst["type"], name=props.get("name", q["name"]),
                      path=props.get("path", f"{root}/{q['name']}/out"))

        def publish(changes: DataFrame, batch_id: int, target=target, mode=mode, key_index=key_index) -> None:
            write_batch(_messages(changes, mode, key_index), target, f"{target['path']}/batch_id={batch_id}")
            if target["type"] == "memory":
                register_view(spark, spark.read.parquet(target["path"]), target["name"])

        writer = RetractWriter(spark, sink["keyFields"], f"{root}/{q['name']}/snapshot", publish)
        w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(writer)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=_interval(spec))
        queries[q["name"]] = w.start()
    return queries


def configured_sql_job(spark: SparkSession, tables: str,
                       spec: str | dict = os.path.join(SPEC_DIR, "merchant_daily_captures.yaml")) -> DataFrame:
    """Run a job spec (default: the bundled daily-captures job); return its last result."""
    results = run_job(spark, spec, tables)
    return list(results.values())[-1]


MERCHANT_DAILY_CAPTURES_SQL = """
SELECT merchant_account_id, CAST(make_timestamp(coalesce(created_at, 0) * 1000) AS DATE) AS day,
       attempt.currency AS currency, count(*) AS captures,
       sum(TRY_CAST(trim(attempt.captured_amount) AS DECIMAL(38,2))) AS captured_amount
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)
WHERE event_type = 'payment_attempt.capture_requested'
GROUP BY 1, 2, 3
"""
