"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXTS_PER_BATCH = 500


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity labels of some documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python functions in small batches, since a single text can be megabytes long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
