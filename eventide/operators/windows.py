"""Event-time window counts: tumbling, sliding and long hopping windows.

Tumbling and short sliding windows use Spark's ``window`` grouping, which
works the same on a stream (with a watermark, append mode emits each window
once it closes).  A hopping window whose size is many slides (five days
sliding by a minute puts every row in 7,200 windows) is computed from
slide-sized panes instead: rows are counted per pane, each pane adds its
count where windows start to cover it and removes it where they stop, and a
running sum over those change points gives every window's count without
replicating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def window_count(df: DataFrame, ts: Column | str, size: str, keys: dict[str, Column] | None = None,
                 slide: str | None = None, count_name: str = "c",
                 watermark: str | None = None) -> DataFrame:
    """``count(*)`` per window and key, with ``window_start``/``window_end``.

    ``ts`` names a timestamp column or is an expression (added as ``_ts``);
    ``keys`` maps output names to key expressions.  With ``watermark`` the
    time column is watermarked first, so a streaming query drops rows for
    closed windows and emits each window once in append mode.
    """
    keys = keys or {}
    if not isinstance(ts, str):
        df = df.withColumn("_ts", ts)
        ts = "_ts"
    if watermark:
        df = df.withWatermark(ts, watermark)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    agg = df.groupBy(win.alias("w"), *[c.alias(n) for n, c in keys.items()]).agg(
        F.count(F.lit(1)).alias(count_name))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, count_name)


def hopping_count(df: DataFrame, ms: Column, size_ms: int, slide_ms: int, keys: list[str],
                  count_name: str = "c") -> DataFrame:
    """Counts for windows ``[s, s + size)`` with starts at multiples of ``slide``.

    ``ms`` is the event time in epoch milliseconds (non-null).  ``size`` must
    be a multiple of ``slide``.  Output: ``window_start``, ``window_end``,
    keys, count, one row per window and key with a count of at least 1.
    The work is proportional to the number of panes plus the output rows,
    not to rows times windows per row.
    """
    if size_ms % slide_ms:
        raise ValueError("size must be a multiple of slide")
    span = size_ms // slide_ms
    kcols = [F.col(k) for k in keys]
    panes = (df.select(*kcols, F.floor(ms / slide_ms).cast("bigint").alias("_pane"))
             .groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_n")))
    # A pane p lies in windows starting at p - span + 1 .. p.
    changes = panes.select(*kcols, F.explode(F.array(
        F.struct((F.col("_pane") - span + 1).alias("x"), F.col("_n").alias("d")),
        F.struct((F.col("_pane") + 1).alias("x"), (-F.col("_n")).alias("d")))).alias("_c"))
    changes = (changes.select(*kcols, "_c.x", "_c.d").groupBy(*keys, "x")
               .agg(F.sum("d").alias("d")))
    gk = F.struct(*kcols)
    w = Window.partitionBy(gk).orderBy("x")
    level = (changes.withColumn("_level", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("x").over(w)))
    spans = level.filter((F.col("_level") > 0) & F.col("_next").isNotNull())
    starts = spans.select(*kcols, F.col("_level").alias(count_name),
                          F.explode(F.sequence(F.col("x"), F.col("_next") - 1)).alias("_s"))
    return starts.select(
        F.timestamp_millis(F.col("_s") * slide_ms).alias("window_start"),
        F.timestamp_millis(F.col("_s") * slide_ms + size_ms).alias("window_end"),
        *kcols, F.col(count_name).cast("bigint").alias(count_name))
