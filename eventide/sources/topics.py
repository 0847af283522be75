"""Topic messages: identity, arrival order, and topic sources.

A message is identified by ``(src_partition, src_offset)``.  A consumer can
read one message twice; those copies are identical rows and count once.  A
producer retry is a new message (new offset) with the same event id and
counts again.  Arrival order is ascending ``ingest_ts``, then partition,
then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.streaming.seen import unseen_messages

MESSAGE_ID = ["src_partition", "src_offset"]
ARRIVAL = ["ingest_ts", "src_partition", "src_offset"]
#: Files of a stored topic that one micro-batch reads at most.
FILES_PER_TRIGGER = 1000


def messages(df: DataFrame) -> DataFrame:
    """One row per message: drop consumer re-reads of the same offset.

    A re-read is an identical row, so on a batch table a ``distinct`` over
    the (already pruned) columns collapses copies with a hash aggregate that
    is partially applied before the shuffle: a message copied many times
    costs one row in the exchange.  On a stream only copies are dropped,
    never a message for being late: the state store holds the offset ranges read.
    """
    if df.isStreaming:
        return unseen_messages(df)
    return df.distinct()


def arrival_key(prefix: str = "") -> Column:
    """A struct that orders messages by arrival; ``min``/``max`` pick first/last."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL])


def arrival_block(ts: Column | str = "ingest_ts", seconds: int = 60) -> Column:
    """A block number monotone in arrival order, for skew-safe running scans."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / (seconds * 1_000_000)).cast("bigint")


def topic_stream(spark: SparkSession, path: str, schema: T.StructType, *,
                 max_files_per_trigger: int = FILES_PER_TRIGGER, glob: str | None = None) -> DataFrame:
    """A topic stored as files, read as a stream with a declared schema.

    ``path`` is a folder that the producer appends parquet files to (one
    stored table file may be named with ``glob``).  Offsets are the file log
    kept in the query checkpoint, so a restarted query resumes where it
    stopped.  A micro-batch reads a limited number of files, so a backlog is
    worked off in parts.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def topic_files(df: DataFrame, path: str, files: int) -> None:
    """Write messages as a number of files, each with a range of arrivals, for a stream to replay."""
    df.repartitionByRange(files, *ARRIVAL).sortWithinPartitions(*ARRIVAL).write.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream one stored topic table ``<folder>/<name>.parquet``, a file or a folder of files."""
    # Only a path with a pattern may name a file; this one matches nothing else.
    return topic_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema)


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  client_options: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options of a topic; client properties get the ``kafka.`` prefix."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    return options | {f"kafka.{name.removeprefix('kafka.')}": value for name, value in (client_options or {}).items()}


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 client_options: dict[str, str] | None = None, streaming: bool = True) -> DataFrame:
    """A Kafka topic as rows of ``(key, value, partition, offset, timestamp)``.

    Client properties (security, group and so on) pass through.  The columns
    are renamed to the stored-topic layout
    so the same ingest steps apply: ``src_partition``, ``src_offset``,
    ``ingest_ts``, ``msg_key``, ``msg_value``.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**kafka_options(servers, topic, starting_offsets, client_options)).load()
    return raw.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                      F.col("timestamp").alias("ingest_ts"), F.col("key").alias("msg_key"),
                      F.col("value").alias("msg_value"))
