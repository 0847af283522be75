"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DRAWS = 1 << 30


def bounded_sample(docs: DataFrame, group: Column, key: Column, size: int) -> DataFrame:
    """About ``size`` documents of each ``group`` (all of a smaller one), the same in every run.

    Documents are drawn by a hash of ``key``, each with the chance that gives
    ``size`` on average; rows with the same key count once.  The number of
    groups must be bounded.
    """
    rows = docs.select(F.struct("*").alias("document"), F.struct(group.alias("of")).alias("group"),
                       F.xxhash64(F.lit("sample"), key).alias("draw"))
    share = rows.groupBy("group").agg((F.lit(float(size)) / F.count(F.lit(1))).alias("share"))
    return (rows.join(F.broadcast(share), "group")
            .filter(F.pmod("draw", F.lit(_DRAWS)) < F.col("share") * _DRAWS)
            .dropDuplicates(["draw"]).select("document.*"))
