"""Land a topic into a table, each message exactly once across restarts.

The stream reads the topic's files (or Kafka) with a declared schema and
writes each micro-batch with ``foreachBatch``:

1. re-reads of a message inside the batch collapse (``dropDuplicates`` on
   partition and offset);
2. messages that already landed in an earlier batch are removed with an
   anti-join against the landed table, restricted by a literal filter to the
   batch's partitions and offsets at or above the batch's smallest offset per
   partition (the landed table is partitioned by source partition and sorted
   by offset, so the scan prunes folders and row groups);
3. the rows are written to the batch's own folder ``batch_id=<n>`` with
   overwrite, so a batch replayed after a failure replaces its partial
   output instead of adding to it.

The query checkpoint records which files or offsets were consumed, so a
restart resumes at the first unprocessed input.  Unlike a watermarked
de-duplication, no message is ever dropped for arriving late.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from eventide.sources.topics import MESSAGE_ID

BATCH_COL = "batch_id"


def _landed_ids(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """Ids landed by earlier batches that this batch could repeat.

    The batch's smallest offset per source partition (one row per topic
    partition) becomes a literal filter, so the scan prunes partition
    folders and row groups instead of reading every landed id.
    """
    try:
        landed = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # no file has landed yet
    lows = batch.groupBy("src_partition").agg(F.min("src_offset").alias("_low")).collect()
    if not lows:
        return None
    bound = F.lit(False)
    for r in lows:
        part = F.col("src_partition").isNull() if r["src_partition"] is None else \
            F.col("src_partition") == r["src_partition"]
        bound = bound | (part & (F.col("src_offset") >= r["_low"]))
    return landed.filter((F.col(BATCH_COL) != batch_id) & bound).select(*MESSAGE_ID)


def landing_writer(spark: SparkSession, path: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None
                   ) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that lands one micro-batch exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(MESSAGE_ID).persist()
        try:
            seen = _landed_ids(spark, path, fresh, batch_id)
            new = fresh if seen is None else fresh.join(seen, MESSAGE_ID, "left_anti")
            out = transform(new) if transform else new
            # Range partitioning splits a busy source partition over several tasks and
            # leaves each file a sorted offset range, which later lookups prune by.
            (out.repartitionByRange("src_partition", "src_offset").write.mode("overwrite")
             .partitionBy("src_partition").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"))
        finally:
            fresh.unpersist()
    return write


def land(stream: DataFrame, path: str, checkpoint: str,
         transform: Callable[[DataFrame], DataFrame] | None = None,
         available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start landing ``stream`` into parquet at ``path``."""
    spark = stream.sparkSession
    w = stream.writeStream.foreachBatch(landing_writer(spark, path, transform)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def land_and_wait(stream: DataFrame, path: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  timeout_s: float = 600) -> None:
    """Land everything available now and wait for it to be committed."""
    q = land(stream, path, checkpoint, transform, available_now=True)
    try:
        if not q.awaitTermination(timeout_s):
            raise TimeoutError(f"landing into {path} did not finish in {timeout_s} s")
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The landed rows with the topic's declared columns."""
    return spark.read.parquet(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])
