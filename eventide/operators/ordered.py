"""Per-key operators that depend on arrival order.

* ``seen_before`` / ``first_occurrence_flags``: a message is compared with
  the first message of its key, found with a hash aggregate (``min`` of the
  arrival key) and joined back.  A key with a huge share of the rows is
  aggregated partially per task and, in the join, split by adaptive skew
  handling; it never becomes one task.
* ``idle_segments``: segments of a key separated by more than an idle gap,
  from skew-safe running scans in batch and session windows on streams.
* ``watermark_replay``: the watermark a bounded-delay source would have had
  at each message of a source partition, as a skew-safe running maximum in
  offset order.
* ``trailing_count``: for each message, the key's messages that arrived no
  later and lie within a trailing event-time window (an exact dominance
  count by divide and conquer, no per-key task).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running
from eventide.sources.topics import ARRIVAL, arrival_block, arrival_key

OFFSET_BLOCK = 1 << 16


def _key(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def first_arrivals(df: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """Per key, the arrival key of its first message (optionally among ``where``)."""
    src = df if where is None else df.filter(where)
    return src.groupBy(_key(keys).alias("_k")).agg(F.min(arrival_key()).alias("_first"))


def seen_before(df: DataFrame, keys: list[str], out: str = "seen") -> DataFrame:
    """Flag each message: false for its key's first arrival, true for every later one.

    Nothing is dropped; unlike ``dropDuplicates`` every message is kept.
    """
    firsts = first_arrivals(df, keys)
    j = df.withColumn("_k", _key(keys)).join(firsts, "_k", "left")
    return j.withColumn(out, arrival_key() != F.col("_first")).drop("_k", "_first")


def first_occurrence_flags(df: DataFrame, keys: list[str], tags: dict[str, Column]) -> DataFrame:
    """One boolean column per tag: true on the key's first message matching the tag's predicate."""
    aggs = [F.min(F.when(pred, arrival_key())).alias(f"_first_{i}") for i, pred in enumerate(tags.values())]
    firsts = df.groupBy(_key(keys).alias("_k")).agg(*aggs)
    j = df.withColumn("_k", _key(keys)).join(firsts, "_k", "left")
    for i, name in enumerate(tags):
        j = j.withColumn(name, F.coalesce(arrival_key() == F.col(f"_first_{i}"), F.lit(False)))
    return j.drop("_k", *[f"_first_{i}" for i in range(len(tags))])


def idle_segments(df: DataFrame, keys: list[str], ts: str, idle_minutes: int) -> DataFrame:
    """Segments of each key split where ``ts`` jumps by more than ``idle_minutes``.

    Output: keys, ``segment_start``, ``segment_end`` (first and last ``ts``)
    and ``message_count``.  ``df`` must carry the arrival columns.

    In batch, a message starts a segment when it is its key's first or
    arrives more than the idle time after the previous one (the running
    maximum of earlier arrival times); a running sum of those starts numbers
    the segments, and a plain aggregate closes them.  Both scans are
    blocked by arrival minute, so a hot key is split over many tasks.  On a
    stream, a session window with a gap one microsecond longer than the
    idle time gives the same segments and expires idle keys' state.
    """
    if df.isStreaming:
        gap = f"{int(idle_minutes)} minutes 1 microseconds"
        agg = df.groupBy(*keys, F.session_window(ts, gap).alias("_s")).agg(
            F.min(ts).alias("segment_start"), F.max(ts).alias("segment_end"),
            F.count(F.lit(1)).alias("message_count"))
        return agg.drop("_s")
    idle_us = int(idle_minutes) * 60_000_000
    d = df.withColumn("_us", F.unix_micros(ts))
    d = running(d, keys, ARRIVAL, arrival_block(ts),
                [Running("_prev_us", "max", F.col("_us"), exclusive=True)])
    starts = (F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") > idle_us)).cast("bigint")
    d = running(d.withColumn("_start", starts), keys, ARRIVAL, arrival_block(ts),
                [Running("_segment", "sum", F.col("_start"))])
    return (d.groupBy(*keys, "_segment").agg(F.min(ts).alias("segment_start"), F.max(ts).alias("segment_end"),
                                              F.count(F.lit(1)).alias("message_count")).drop("_segment"))


def watermark_replay(df: DataFrame, time_ms: Column, partition: str = "src_partition",
                     offset: str = "src_offset") -> DataFrame:
    """Add ``_t`` (event time) and ``_prev_max`` (largest earlier time in the partition).

    Offsets of a source partition are scanned in blocks of 65,536, so a
    partition with most of the traffic is not one task.
    """
    d = df.withColumn("_t", time_ms)
    return running(d, [partition], [offset], F.floor(F.col(offset) / OFFSET_BLOCK),
                   [Running("_prev_max", "max", F.col("_t"), exclusive=True)])


def late_rows(df: DataFrame, time_ms: Column, delay_ms: int) -> DataFrame:
    """Messages at or below the watermark ``max earlier time - delay`` of their partition."""
    r = watermark_replay(df, time_ms).withColumn("watermark_ms", F.col("_prev_max") - F.lit(delay_ms))
    return r.filter(F.col("_t") <= F.col("watermark_ms")).drop("_t", "_prev_max")


def ascending_violations(df: DataFrame, time_ms: Column) -> DataFrame:
    """Messages whose time is below the largest earlier time of their partition."""
    r = watermark_replay(df, time_ms)
    return (r.filter(F.col("_t") < F.col("_prev_max"))
            .withColumnRenamed("_prev_max", "previous_max_ms").drop("_t"))


def _trailing_counts(t: np.ndarray, window_ms: int) -> np.ndarray:
    """For rows in arrival order, count earlier-or-same rows with ``t_i - t_j < window``.

    A Fenwick tree over the ranks of ``t`` answers each row in O(log n); the
    keyed-state stream processor uses it on a key's buffered rows.
    """
    n = len(t)
    order = np.unique(t)
    tree = np.zeros(len(order) + 1, dtype=np.int64)
    out = np.empty(n, dtype=np.int64)
    ranks = np.searchsorted(order, t) + 1
    lows = np.searchsorted(order, t - window_ms, side="right")  # ranks with t_j <= t_i - W
    for i in range(n):
        r = int(ranks[i])
        while r <= len(order):
            tree[r] += 1
            r += r & -r
        below = 0
        r = int(lows[i])
        while r > 0:
            below += tree[r]
            r -= r & -r
        out[i] = (i + 1) - below
    return out


TIME_BLOCK_MS = 60_000


def trailing_count(df: DataFrame, key: str, time_ms: Column, window_minutes: int,
                   out: str = "event_count", time_block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """For each message: its key's messages arrived no later with ``t_m - t < W``.

    There is no upper bound, so an earlier arrival with a later time counts,
    and equal times count when they arrived no later.

    With ``r`` a message's 0-based arrival rank in its key, the count is
    ``r + 1`` minus the earlier arrivals with ``t <= t_m - W``.  That second
    term is a two-dimensional dominance count, computed by divide and
    conquer over the bits of ``r``: at level ``l`` the messages whose rank
    agrees above bit ``l`` form a node; those with bit ``l`` clear are points
    at their time ``t``, those with it set are queries at ``t - W``, and a
    running count of points in time order answers the queries.  Every
    earlier/later pair meets in exactly one node.  All levels run in one
    exploded pass; each node is scanned with the blocked running aggregate,
    so even a key holding most of the rows is spread over many tasks.  The
    work is about ``n log n`` rows for a key of ``n`` messages.
    """
    if window_minutes <= 0:
        raise ValueError("the trailing window must be positive")
    w_ms = int(window_minutes) * 60_000
    d = df.withColumn("_t", time_ms).withColumn("_k", _key([key]))
    d = running(d, ["_k"], ARRIVAL, arrival_block(),
                [Running("_r", "sum", F.lit(1).cast("bigint"))]).withColumn("_r", F.col("_r") - 1)
    sizes = d.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    d = d.join(sizes, "_k")
    depth = F.greatest(F.ceil(F.log2(F.col("_n"))).cast("int") - 1, F.lit(0))
    lv = d.select("_k", "_r", "_t", F.explode(F.sequence(F.lit(0), depth)).alias("_lvl"))
    bit = F.expr("shiftright(_r, _lvl) & 1")
    lv = lv.select("_k", "_r", "_lvl", bit.alias("_q"),
                   F.expr("shiftright(_r, _lvl + 1)").alias("_node"),
                   F.when(bit == 0, F.col("_t")).otherwise(F.col("_t") - w_ms).alias("_at"))
    scanned = running(lv, ["_k", "_lvl", "_node"], ["_at", "_q", "_r"],
                      F.floor(F.col("_at") / time_block_ms),
                      [Running("_pts", "sum", (1 - F.col("_q")).cast("bigint"))])
    dominated = (scanned.filter(F.col("_q") == 1).groupBy("_k", "_r")
                 .agg(F.sum("_pts").alias("_old")))
    res = d.join(dominated, ["_k", "_r"], "left")
    return res.withColumn(out, F.col("_r") + 1 - F.coalesce(F.col("_old"), F.lit(0))).drop(
        "_k", "_r", "_t", "_n", "_old")
