"""Retract changelogs from updating streaming results.

A streaming aggregate in update mode emits each changed key's new row per
micro-batch but not its old row.  ``RetractWriter`` (for ``foreachBatch``)
keeps the last emitted row per key in a snapshot, and for each micro-batch
publishes ``(false, old)`` for keys whose row changed and ``(true, new)`` for
every new or changed key.  A stream yields one change per key per micro-batch;
folding the changelog gives the same table as the batch job.

The snapshot is dealt to buckets by a hash of the key, and a micro-batch reads
and writes only the buckets of its own keys.  Each bucket has two places that
are written in turn, and so has the list that tells which one is current.  A
repeated micro-batch thus finds what it found before and publishes the same changes.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256


class RetractWriter:
    """``foreachBatch`` function that publishes an update-mode result as a retract changelog.

    ``keys`` must name one row of the result; ``publish`` takes the changes
    (``flag`` and the result's columns) and the number of the micro-batch.
    A snapshot keeps the number of ``buckets`` that it was started with.
    """

    def __init__(self, spark: SparkSession, keys: list[str], snapshot: str, publish: Callable[[DataFrame, int], None],
                 buckets: int = BUCKETS):
        self.spark = spark
        self.keys = keys
        self.snapshot = snapshot.rstrip("/")
        self.publish = publish
        self.buckets = buckets

    def _places(self, batch_id: int) -> str:
        return f"{self.snapshot}/places/{'even' if batch_id % 2 == 0 else 'odd'}"

    def _old_rows(self, batch: DataFrame, current: dict[int, int], touched: list[int]) -> DataFrame:
        """The last emitted rows of the touched buckets."""
        paths = [f"{self.snapshot}/rows/_bucket={bucket}/_place={current[bucket]}" for bucket in touched if bucket in current]
        if not paths:
            return batch.limit(0)
        return self.spark.read.schema(batch.schema).parquet(*paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        batch = batch.persist()
        try:
            if not batch.groupBy(*self.keys).count().filter("count > 1").isEmpty():
                raise ValueError(f"several rows of the result have the same {', '.join(self.keys)}")
            # At most as many rows as there are buckets.
            places = self.spark.read.schema("bucket int, place int").json(self._places(batch_id - 1)).collect() if batch_id else []
            current = {row["bucket"]: row["place"] for row in places}
            touched = [row["bucket"] for row in batch.select(bucket).distinct().collect()]
            new = batch.select(F.struct(*self.keys).alias("key"), F.struct("*").alias("new"))
            old = self._old_rows(batch, current, touched).select(F.struct(*self.keys).alias("key"), F.struct(*batch.columns).alias("old"))
            both = new.join(old, "key", "full")
            changed = both.filter("new IS NOT NULL AND NOT new <=> old").select(F.explode(F.array(
                F.struct(F.lit(False).alias("flag"), F.col("old").alias("row")),
                F.struct(F.lit(True).alias("flag"), F.col("new").alias("row")))).alias("change"))
            self.publish(changed.filter("change.row IS NOT NULL").select("change.flag", "change.row.*"), batch_id)
            following = {b: 1 - current.get(b, 1) for b in touched}
            if touched:
                self._write(both.select(F.coalesce("new", "old").alias("row")).select("row.*"), bucket, following)
            listed = self.spark.createDataFrame(sorted((current | following).items()), "bucket int, place int")
            listed.coalesce(1).write.mode("overwrite").json(self._places(batch_id))
        finally:
            batch.unpersist()

    def _write(self, rows: DataFrame, bucket: Column, places: dict[int, int]) -> None:
        """Replace the rows of buckets at their other places."""
        place = F.create_map(*[F.lit(n) for pair in places.items() for n in pair])
        (rows.withColumn("_bucket", bucket).withColumn("_place", place[F.col("_bucket")]).repartition("_bucket")
         .write.partitionBy("_bucket", "_place").option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .parquet(f"{self.snapshot}/rows"))
