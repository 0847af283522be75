"""Retract changelogs of running results.

An updating result (a running aggregate per key) leaves a job as a
changelog: a key's first result is an add ``(true, row)``; each later change
is a withdrawal of the old row ``(false, old)`` followed by an add of the new
one.  Folding the changelog (adds minus withdrawals) gives the final table.

In batch the changelog is computed per input row in arrival order from
skew-safe running aggregates (``operators.scan``): the old row is the
running value before the row, the new row the value after it.  Each input
row emits an array of changes; a running sum of their sizes numbers a key's
changes ``seq`` = 1, 2, 3, …
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def change(flag: bool, values: dict[str, Column]) -> Column:
    return F.struct(F.lit(flag).alias("flag"), *[c.alias(n) for n, c in values.items()])


def update_changes(first: Column, changed: Column, old: dict[str, Column],
                   new: dict[str, Column]) -> Column:
    """Changes for one input row: add on first, withdraw-then-add on change, else none."""
    add = change(True, new)
    withdraw = change(False, old)
    empty = F.filter(F.array(add), lambda _: F.lit(False))  # empty, with the element type
    return F.when(first, F.array(add)).when(changed, F.array(withdraw, add)).otherwise(empty)


def number_changes(df: DataFrame, keys: list[str], order: list[str], block: Column,
                   changes: Column, value_names: list[str]) -> DataFrame:
    """Explode per-row change arrays into ``keys, seq, flag, values…`` rows."""
    d = df.withColumn("_changes", changes).withColumn("_emit", F.size("_changes").cast("bigint"))
    d = running(d.select(*keys, *[c for c in order if c not in keys], "_changes", "_emit"),
                keys, order, block, [Running("_seq0", "sum", F.col("_emit"), exclusive=True)])
    ex = d.select(*keys, F.coalesce("_seq0", F.lit(0)).alias("_seq0"),
                  F.posexplode("_changes").alias("_pos", "_c"))
    return ex.select(*keys, (F.col("_seq0") + F.col("_pos") + 1).cast("bigint").alias("seq"),
                     F.col("_c.flag").alias("flag"), *[F.col(f"_c.{n}").alias(n) for n in value_names])


def fold(changelog: DataFrame, keys: list[str], value_names: list[str]) -> DataFrame:
    """Fold a changelog back into a table: rows whose adds outnumber withdrawals."""
    sign = F.when(F.col("flag"), 1).otherwise(-1)
    agg = changelog.groupBy(*keys, *value_names).agg(F.sum(sign).alias("_n"))
    return agg.filter("_n > 0").drop("_n")
