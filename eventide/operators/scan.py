"""Skew-safe running aggregates (prefix scans) over ordered groups.

A running aggregate per key in arrival order is naturally a window
``partitionBy(key).orderBy(order)``, which puts a whole key in one task.  A
merchant can hold a large share of all events, so the scan is split in two
levels instead:

1. Rows get a *block* number that is monotone in the order (an arrival
   minute, or an offset range).  Each (key, block) is a bounded window.
2. Block totals (the running value on a block's last row) are combined
   over the blocks of a key with a small window, giving each block the
   aggregate of everything before it.
3. Each row combines its block's prefix with its running value inside the
   block.

Only associative aggregates qualify: sum, min, max and last-non-null.  The
key is carried as one struct column, so a null key is its own group and the
join and the in-block window share one hash partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

_KINDS = ("sum", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind``, input ``expr``.

    With ``exclusive`` the value covers the rows strictly before the current
    one (the state the current row sees on arrival).
    """
    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def _agg(kind: str, c: Column, order: Column | None = None) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "last":
        return F.max_by(c, F.when(c.isNotNull(), order))
    raise ValueError(f"unsupported running aggregate {kind!r}; use one of {_KINDS}")


def _win(kind: str, c: Column, w) -> Column:
    if kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    return _agg(kind, c).over(w)


def _combine(kind: str, prefix: Column, inner: Column) -> Column:
    if kind == "sum":
        return F.when(prefix.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(prefix, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    if kind == "max":
        return F.greatest(prefix, inner)
    if kind == "min":
        return F.least(prefix, inner)
    return F.coalesce(inner, prefix)


def running(df: DataFrame, keys: list[str], order: list[str], block: Column,
            aggs: list[Running], reuse_input: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` to every row.

    ``order`` must be a total order within a key (ties make running values
    depend on the engine's choice) and ``block`` must be non-decreasing in
    it.  Each output column is named after its ``Running``.  The scan reads
    its input twice (rows and block totals); with ``reuse_input`` the input
    is materialized once so its upstream is not computed twice.
    """
    for a in aggs:
        if a.kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {a.kind!r}")
    gk, bk = "_scan_key", "_scan_blk"
    ord_struct = F.struct(*[F.col(c) for c in order])
    d = df.withColumn(gk, F.struct(*[F.col(k) for k in keys])).withColumn(bk, block)
    d = d.withColumn("_scan_ord", ord_struct)
    for i, a in enumerate(aggs):
        d = d.withColumn(f"_scan_v{i}", a.expr)
    if reuse_input:
        d = materialize(d)

    inner_w = Window.partitionBy(gk, bk).orderBy(*[F.col(c) for c in order])
    incl = inner_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = inner_w.rowsBetween(Window.unboundedPreceding, -1)
    whole = inner_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One window pass gives every row its in-block value and each block's total
    # (the inclusive value on its last row), so the input is shuffled once.
    d = d.withColumn("_scan_last", F.row_number().over(inner_w) == F.count(F.lit(1)).over(whole))
    for i, a in enumerate(aggs):
        d = d.withColumn(f"_scan_in{i}", _win(a.kind, F.col(f"_scan_v{i}"), excl if a.exclusive else incl))
        d = d.withColumn(f"_scan_t{i}", _win(a.kind, F.col(f"_scan_v{i}"), incl) if a.exclusive
                         else F.col(f"_scan_in{i}"))
    totals = d.filter("_scan_last").select(gk, bk, *[f"_scan_t{i}" for i in range(len(aggs))])
    blocks_w = Window.partitionBy(gk).orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(gk, bk, *[_win(a.kind, F.col(f"_scan_t{i}"), blocks_w).alias(f"_scan_p{i}")
                                     for i, a in enumerate(aggs)])
    joined = d.join(prefix, [gk, bk], "left")
    out = joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[_combine(a.kind, F.col(f"_scan_p{i}"), F.col(f"_scan_in{i}")).alias(a.name)
          for i, a in enumerate(aggs)])
    return out
