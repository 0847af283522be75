"""Joins of event streams to each other and to versioned reference tables.

* ``interval_join``: equi-join with a time band on the other side's time.
* ``latest_versions`` / ``validity_ranges`` / ``snapshot_at``: a versioned
  table (history keyed by a primary key and a version time) as the latest
  row per key at a time, or as ``[valid_from, valid_to)`` intervals.
* ``asof_join``: each probe joined to the version valid at its time.  The
  probe side is the large one; versions are reference data.  Version ranges
  are cut at fixed time buckets so the join is one equi-join on
  ``(key, bucket)`` plus a range filter; the open-ended latest version of a
  key has copies in extra buckets, one of which every probe also looks in.
  A hot key is split by bucket.
* ``history_join``: a plain equi-join to every version.
* ``lookup_join``: enrichment from a keyed dimension (a miss is no match).

No join forces a broadcast: Spark's adaptive execution turns a join into a
broadcast when the runtime size of a side is below its threshold, which is
the size check, and keeps a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running

DAY_MS = 86_400_000


def interval_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], left_time: str,
                  right_time: str, before: str, after: str, how: str = "inner") -> DataFrame:
    """Pairs with equal keys and ``right_time - before <= left_time <= right_time + after``.

    ``before``/``after`` are interval literals (``'10 seconds'``).  Works on
    streams: with watermarks on both time columns Spark evicts join state
    once the band has passed.
    """
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in on]
    lt, rt = F.col(f"l.{left_time}"), F.col(f"r.{right_time}")
    cond.append(lt >= rt - F.expr(f"INTERVAL {before}"))
    cond.append(lt <= rt + F.expr(f"INTERVAL {after}"))
    return l.join(r, cond, how)


def latest_versions(versions: DataFrame, key: str, time: str, tiebreak: list[str],
                    payload: list[str]) -> DataFrame:
    """One row per ``(key, time)``: the last of equal-time versions by ``tiebreak``."""
    pick = F.max_by(F.struct(*[F.col(f"`{c}`") for c in payload]), F.struct(*[F.col(c) for c in tiebreak]))
    return (versions.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
            .groupBy(key, time).agg(pick.alias("_v"))
            .select(key, time, *[F.col("_v").getField(c).alias(c) for c in payload]))


def validity_ranges(versions: DataFrame, key: str, time: str, tiebreak: list[str],
                    payload: list[str], block_ms: int = 30 * DAY_MS) -> DataFrame:
    """Versions as ``valid_from`` (its time) and ``valid_to`` (next time of the key, exclusive).

    ``valid_to`` is null for a key's latest version.  The successor time is
    a running minimum in descending time order, scanned in time blocks so a
    key with a long history is not one task.
    """
    v = latest_versions(versions, key, time, tiebreak, payload)
    is_time = dict(v.dtypes)[time] == "timestamp"
    # The complement turns the order round and, unlike the negative, exists for every long.
    v = v.withColumn("_neg", F.bitwise_not(F.unix_micros(F.col(time)) if is_time else F.col(time)))
    block = block_ms * 1000 if is_time else block_ms
    nxt = running(v, [key], ["_neg"], F.floor(F.col("_neg") / block),
                  [Running("_next_neg", "max", F.col("_neg"), exclusive=True)])
    to = F.bitwise_not("_next_neg")
    to = F.timestamp_micros(to) if is_time else to
    return nxt.select(key, F.col(time).alias("valid_from"), to.alias("valid_to"), *payload)


def snapshot_at(versions: DataFrame, key: str, time: str, tiebreak: list[str], payload: list[str],
                at: Column) -> DataFrame:
    """The versioned table as it stood at ``at``: latest version per key with time <= at."""
    v = latest_versions(versions.filter(F.col(time) <= at), key, time, tiebreak, payload)
    pick = F.max_by(F.struct(time, *[F.col(f"`{c}`") for c in payload]), F.col(time))
    return (v.groupBy(key).agg(pick.alias("_v"))
            .select(key, *[F.col("_v").getField(c).alias(c) for c in [time] + payload]))


#: Copies of each range that is open-ended or covers more than ``MOST_BUCKETS`` buckets.
LONG_COPIES, MOST_BUCKETS = 16, 400


def asof_join(probes: DataFrame, probe_key: str, probe_ms: Column, ranges: DataFrame,
              range_key: str, from_ms: Column, to_ms: Column, bucket_ms: int = DAY_MS) -> DataFrame:
    """Inner join of each probe to the range ``from <= t < to`` of its key.

    ``ranges`` come from ``validity_ranges`` (disjoint per key; ``to`` null
    for the latest).  Ranges are cut into the time buckets they cover.  The
    few that are open-ended or very long are copied to a fixed number of extra
    buckets instead.  Every probe looks in the bucket of its time and in one
    of the extra buckets, chosen by a hash of its time, so one equi-join on
    ``(key, kind, bucket)`` plus the range filter finds its version, and a hot
    key is spread over its buckets.  Range columns other than the key keep their
    names.  Probes without a range are dropped.
    """
    p = probes.withColumn("_t", probe_ms).filter(F.col(probe_key).isNotNull() & F.col("_t").isNotNull())
    bucket = lambda at: F.floor(at / bucket_ms).cast("bigint")
    place = lambda is_long, number: F.struct(F.lit(is_long).alias("long"), number.cast("bigint").alias("number"))
    p = p.withColumn("_b", F.explode(F.array(
        place(False, bucket(F.col("_t"))), place(True, F.pmod(F.xxhash64("_t"), F.lit(LONG_COPIES))))))
    r = ranges.withColumn("_from", from_ms).withColumn("_to", to_ms).withColumnRenamed(range_key, "_rk")
    first, last = bucket(F.col("_from")), bucket(F.col("_to") - 1)
    is_short = F.coalesce(last - first < MOST_BUCKETS, F.lit(False))
    rr = r.withColumn("_rb", F.explode(
        F.when(is_short, F.transform(F.sequence(first, last), lambda b: place(False, b)))
        .otherwise(F.array(*[place(True, F.lit(b)) for b in range(LONG_COPIES)]))))
    cond = ((F.col(probe_key) == F.col("_rk")) & (F.col("_b") == F.col("_rb")) & (F.col("_t") >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col("_t") < F.col("_to"))))
    return p.join(rr, cond, "inner").drop("_t", "_b", "_rb", "_from", "_to", "_rk")


def history_join(probes: DataFrame, probe_key: str, versions: DataFrame, version_key: str) -> DataFrame:
    """Every probe paired with every version of its key (null keys never pair)."""
    return probes.join(versions, probes[probe_key] == versions[version_key], "inner")


def lookup_join(stream: DataFrame, stream_key: Column, dim: DataFrame, dim_key: str) -> DataFrame:
    """Enrich each row from the dimension row with an equal key; a miss drops the row.

    Stream-static when ``stream`` is streaming: each micro-batch joins the
    dimension as it is then.
    """
    s = stream.withColumn("_lk", stream_key)
    return s.join(dim, s["_lk"] == dim[dim_key], "inner").drop("_lk")

