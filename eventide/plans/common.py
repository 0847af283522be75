"""Shared loading for the payment jobs.

Consumer re-reads are identical rows, so any row-wise filter or projection
gives identical results on every copy.  The loaders therefore filter and
project first and collapse copies afterwards: the parquet scan then reads
only the columns (and nested fields) a job uses and the de-duplication
shuffles only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ensure_utc
from eventide.sources.topics import ARRIVAL, messages
from eventide.tables import read_table


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A stored topic table from the folder ``tables``, in a UTC session."""
    ensure_utc(spark)
    return read_table(spark, tables, name)


def prune(schema: T.StructType, paths: list[str]) -> list[Column]:
    """Columns for top-level names and ``struct.field`` paths, keeping struct shapes.

    A struct asked for by some of its fields becomes a struct of just those
    fields, null where the original is null, so ``attempt.amount`` and
    ``attempt IS NULL`` keep their meaning while the scan reads less.
    """
    wanted: dict[str, set[str] | None] = {}
    for p in paths:
        top, _, rest = p.partition(".")
        if not rest or wanted.get(top, set()) is None:
            wanted[top] = None
        else:
            wanted.setdefault(top, set()).add(rest.split(".")[0])
    cols = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        sub = wanted[f.name]
        if sub is None or not isinstance(f.dataType, T.StructType):
            cols.append(F.col(f"`{f.name}`"))
            continue
        fields = [F.col(f"`{f.name}`.`{s.name}`").alias(s.name) for s in f.dataType.fields if s.name in sub]
        cols.append(F.when(F.col(f"`{f.name}`").isNotNull(), F.struct(*fields)).alias(f.name))
    return cols


def payment_messages(spark: SparkSession, tables: str, columns: list[str] | None = None,
                     where: Column | None = None) -> DataFrame:
    """Payment events, one row per message, filtered and projected before de-duplication.

    ``columns`` lists the top-level columns and ``struct.field`` paths a job
    uses (message identity and arrival time are always kept); ``where`` is a
    row-wise filter.
    """
    ev = table(spark, tables, "payment_events")
    if where is not None:
        ev = ev.filter(where)
    if columns is not None:
        ev = ev.select(*prune(ev.schema, list(dict.fromkeys(list(columns) + ARRIVAL))))
    return messages(ev)


# DuckDB: one row per message of the payment topic.
PAYMENT_MESSAGES_SQL = "SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events"
