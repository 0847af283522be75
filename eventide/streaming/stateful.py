"""Keyed-state stream processors (``transformWithStateInPandas``).

Each processor keeps a small state per key in the state store (RocksDB,
checkpointed with the query) and handles a key's new rows of a micro-batch
in arrival order, so a stream emits the same rows as the batch job over the
same messages:

* ``TrailingCountProcessor``: per event, the key's events arrived no later
  within the trailing window; state is the key's event times.
  ``ExpiringTrailingCountProcessor`` forgets them behind the watermark.
* ``SeenBeforeProcessor``: false for a key's first event, true afterwards.
* ``Top2ChangelogProcessor``: the top two values per key as a changelog.
* ``MetricsChangelogProcessor``: the merchant metrics as a changelog, one
  update per message.

Keyed state is per key by nature: a key's events meet in one task.  Where keys
are many and have few rows each, they are dealt to ``KEY_BUCKETS`` buckets, and
the state of a bucket is a map by key: a call for each key would take far longer
than its rows, while a micro-batch still reads and writes only its own keys.
"""

from __future__ import annotations

import decimal
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.ordered import _trailing_counts
from eventide.sources.topics import ARRIVAL

#: Buckets of keys that share a call; a running stream keeps the number that it was started with.
KEY_BUCKETS = 1024
EXACT = decimal.Context(prec=76, rounding=decimal.ROUND_HALF_UP)


def by_key_bucket(rows: DataFrame) -> GroupedData:
    """Rows grouped by the bucket of their key ``k``, which may be null."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("k"), F.lit(KEY_BUCKETS))).groupBy("bucket")


def _in_arrival_order(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [r for r in rows if len(r)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(ARRIVAL, kind="mergesort").reset_index(drop=True)


def _places_of_keys(keys: pd.Series) -> Iterator[tuple[str | None, np.ndarray]]:
    """Each key with the places of its rows, in their order."""
    codes, names = pd.factorize(keys, use_na_sentinel=False)
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(names)))
    for name, places in zip(names, np.split(order, ends[:-1])):
        yield None if pd.isna(name) else name, places


class TrailingCountProcessor(StatefulProcessor):
    """Trailing-window event counts per key ``k``, for the rows of a bucket of keys.

    A late event counts the earlier arrivals around its own time, however long
    ago, so all event times of a key stay in state: eight bytes per event.  They
    are kept in parts, and a micro-batch adds a part to each of its keys.
    """

    def __init__(self, window_ms: int, key: str = "payment_intent_id"):
        self.window_ms = window_ms
        self.key = key

    def init(self, handle: StatefulProcessorHandle) -> None:
        long = T.LongType()
        self.parts = handle.getMapState("parts", T.StructType([T.StructField("k", T.StringType())]),
                                        T.StructType([T.StructField("parts", long)]))
        self.times = handle.getMapState("times", T.StructType([T.StructField("k", T.StringType()), T.StructField("part", long)]),
                                        T.StructType([T.StructField("times", T.ArrayType(long))]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_arrival_order(rows)
        if batch.empty:
            return
        times, counts = batch["t_ms"].to_numpy("int64"), np.zeros(len(batch), "int64")
        for name, places in _places_of_keys(batch["k"]):
            held = self.parts.getValue((name,))
            parts = held[0] if held else 0
            before = [np.array(list(self.times.getValue((name, part))[0]), "int64") for part in range(parts)]
            new = times[places]
            counts[places] = _trailing_counts(np.concatenate([*before, new]), self.window_ms)[-len(new):]
            self.times.updateValue((name, parts), (new.tolist(),))
            self.parts.updateValue((name,), (parts + 1,))
        batch["event_count"] = counts
        yield batch[["src_partition", "src_offset", "k", "event_count"]].rename(columns={"k": self.key})

    def close(self) -> None:
        pass


class ExpiringTrailingCountProcessor(StatefulProcessor):
    """Trailing-window event counts per key that forget what no message ahead of the watermark can count.

    Times are kept in blocks.  A window takes whole blocks by their counts and
    reads only the times of the block at its edge.  One timer per key clears
    the state once the window has passed its last message.
    """

    BLOCK_MS = 60_000

    def __init__(self, window_ms: int, key: str):
        self.window_ms = window_ms
        self.key = key

    def init(self, handle: StatefulProcessorHandle) -> None:
        long, longs = T.LongType(), T.ArrayType(T.LongType())
        self.handle = handle
        self.times = handle.getMapState("times", T.StructType([T.StructField("block", long)]), T.StructType([T.StructField("times", longs)]))
        self.counts = handle.getValueState("counts", T.StructType([T.StructField("blocks", longs), T.StructField("counts", longs)]))
        self.alarm = handle.getValueState("alarm", T.StructType([T.StructField("at", long)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_arrival_order(rows)
        if batch.empty:
            return
        counts = self._kept(timerValues.getCurrentWatermarkInMs())
        blocks = np.array(sorted(counts), "int64")
        after = np.r_[np.cumsum([counts[block] for block in blocks.tolist()][::-1])[::-1], 0].astype("int64")
        new = batch["t_ms"].to_numpy("int64")
        edges = new - self.window_ms
        before = after[np.searchsorted(blocks, edges // self.BLOCK_MS, "right")]
        for block in set((edges // self.BLOCK_MS).tolist()) & set(counts):
            at_edge = edges // self.BLOCK_MS == block
            times = np.sort(np.array(list(self.times.getValue((block,))[0]), "int64"))
            before[at_edge] += len(times) - np.searchsorted(times, edges[at_edge], "right")
        batch["event_count"] = before + _trailing_counts(new, self.window_ms)
        for block in set((new // self.BLOCK_MS).tolist()):
            times = new[new // self.BLOCK_MS == block].tolist()
            held = list(self.times.getValue((block,))[0]) if block in counts else []
            self.times.updateValue((block,), (held + times,))
            counts[block] = len(held) + len(times)
        self._keep(counts)
        yield batch[["src_partition", "src_offset", "k", "event_count"]].rename(columns={"k": self.key})

    def _kept(self, watermark: int) -> dict[int, int]:
        """Counts by block, without those that have left the window of every message to come."""
        counts = dict(zip(*map(list, self.counts.get()))) if self.counts.exists() else {}
        for block in [block for block in counts if (block + 1) * self.BLOCK_MS <= watermark - self.window_ms]:
            self.times.removeKey((block,))
            del counts[block]
        return counts

    def _keep(self, counts: dict[int, int]) -> None:
        self.counts.update((list(counts), list(counts.values())))
        at = (max(counts) + 1) * self.BLOCK_MS + self.window_ms
        if self.alarm.exists():
            if self.alarm.get()[0] == at:
                return
            self.handle.deleteTimer(self.alarm.get()[0])
        self.handle.registerTimer(at)
        self.alarm.update((at,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._kept(timerValues.getCurrentWatermarkInMs())
        self.counts.clear()
        self.alarm.clear()
        return iter([])

    def close(self) -> None:
        pass


class SeenBeforeProcessor(StatefulProcessor):
    """Flags each event of a bucket of keys by whether its key ``k`` was seen before (state: the keys)."""

    def __init__(self, key: str = "payment_intent_id"):
        self.key = key

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", T.StructType([T.StructField("k", T.StringType())]),
                                       T.StructType([T.StructField("seen", T.BooleanType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_arrival_order(rows)
        if batch.empty:
            return
        seen = batch["k"].duplicated().to_numpy()
        for place in np.flatnonzero(~seen).tolist():
            name = (batch["k"].iat[place],)
            if self.seen.containsKey(name):
                seen[place] = True
            else:
                self.seen.updateValue(name, (True,))
        batch["seen"] = seen
        yield batch[["src_partition", "src_offset", "k", "seen"]].rename(columns={"k": self.key})

    def close(self) -> None:
        pass


class Top2ChangelogProcessor(StatefulProcessor):
    """Changelog of the top two values per key (state: two values and the change count)."""

    STATE = T.StructType([T.StructField("v1", T.LongType()), T.StructField("v2", T.LongType()),
                          T.StructField("seq", T.LongType())])

    def __init__(self, key: str = "merchant_account_id"):
        self.key = key

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getValueState("top", self.STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_arrival_order(rows)
        if batch.empty:
            return
        v1, v2, seq = self.top.get() if self.top.exists() else (None, None, 0)
        out = []
        for v in batch["v"].astype("int64"):
            v = int(v)
            n1, n2 = v1, v2
            if n1 is None or v > n1:
                n1, n2 = v, n1
            elif n2 is None or v > n2:
                n2 = v
            for rank, old, new in ((1, v1, n1), (2, v2, n2)):
                if new != old and new is not None:
                    if old is not None:
                        seq += 1
                        out.append((key[0], seq, False, old, rank))
                    seq += 1
                    out.append((key[0], seq, True, new, rank))
            v1, v2 = n1, n2
        self.top.update((v1, v2, seq))
        yield pd.DataFrame(out, columns=[self.key, "seq", "flag", "v", "rank"])

    def close(self) -> None:
        pass


class MetricsChangelogProcessor(StatefulProcessor):
    """The merchant metrics as a changelog, one update per message.

    State per merchant: the metric row, the change count, and the intents
    already counted for each distinct-intent metric (map state).
    """

    COUNTS = {"payment_attempt.received": "attempt_received_count",
              "payment_attempt.authorized": "attempt_authorized_count",
              "payment_attempt.capture_requested": "attempt_captured_count",
              "refund.succeeded": "refunded_count"}
    AMOUNTS = {"payment_attempt.authentication_redirected": ("attempt_authentication_redirected_amount", "amount_v"),
               "payment_attempt.capture_requested": ("attempt_captured_amount", "captured_v"),
               "refund.succeeded": ("refunded_amount", "refund_v")}
    DISTINCT = {"payment_intent.created": "intent_created_count",
                "payment_attempt.received": "intent_with_attempt_received_count"}
    COLUMNS = ["attempt_received_count", "attempt_authorized_count", "attempt_authentication_redirected_amount",
               "attempt_captured_count", "attempt_captured_amount", "refunded_count", "refunded_amount",
               "intent_created_count", "intent_with_attempt_received_count", "max_created_at"]
    AMOUNT_COLUMNS = {"attempt_authentication_redirected_amount", "attempt_captured_amount", "refunded_amount"}

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = [T.StructField(c, T.StringType() if c in self.AMOUNT_COLUMNS else T.LongType())
                  for c in self.COLUMNS] + [T.StructField("seq", T.LongType())]
        self.row = handle.getValueState("row", T.StructType(fields))
        self.intents = handle.getMapState(
            "intents", T.StructType([T.StructField("intent", T.StringType()), T.StructField("metric", T.StringType())]),
            T.StructType([T.StructField("seen", T.BooleanType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_arrival_order(rows)
        if batch.empty:
            return
        if self.row.exists():
            *vals, seq = self.row.get()
            cur = dict(zip(self.COLUMNS, vals))
            for c in self.AMOUNT_COLUMNS:
                cur[c] = decimal.Decimal(cur[c])
            shown, first = self._shown(cur), False
        else:
            cur = {c: (decimal.Decimal(0) if c in self.AMOUNT_COLUMNS else 0) for c in self.COLUMNS}
            cur["max_created_at"] = None
            seq, shown, first = 0, None, True
        out = []
        for r in batch.itertuples(index=False):
            new = dict(cur)
            et = r.event_type
            if et in self.COUNTS:
                new[self.COUNTS[et]] += 1
            if et in self.AMOUNTS:
                col, src = self.AMOUNTS[et]
                amt = getattr(r, src)
                if amt is not None and not (isinstance(amt, float) and np.isnan(amt)):
                    new[col] = EXACT.add(new[col], decimal.Decimal(str(amt)))
            if et in self.DISTINCT:
                ik = ("\u0000null" if r.payment_intent_id is None else r.payment_intent_id, self.DISTINCT[et])
                if not self.intents.containsKey(ik):
                    self.intents.updateValue(ik, (True,))
                    new[self.DISTINCT[et]] += 1
            t = r.created_at
            if t is not None and not (isinstance(t, float) and np.isnan(t)):
                new["max_created_at"] = int(t) if new["max_created_at"] is None else max(new["max_created_at"], int(t))
            cur, old, shown = new, shown, self._shown(new)
            if not first and shown != old:
                seq += 1
                out.append((key[0], seq, False, *old))
            if first or shown != old:
                seq += 1
                out.append((key[0], seq, True, *shown))
            first = False
        self.row.update(tuple(str(cur[c]) if c in self.AMOUNT_COLUMNS else cur[c] for c in self.COLUMNS) + (seq,))
        yield pd.DataFrame(out, columns=["merchant_account_id", "seq", "flag"] + self.COLUMNS)

    def _shown(self, row: dict) -> tuple:
        """The published row: amounts are rounded to two places, half away from zero."""
        return tuple(EXACT.quantize(row[c], decimal.Decimal("0.01")) if c in self.AMOUNT_COLUMNS else row[c]
                     for c in self.COLUMNS)

    def close(self) -> None:
        pass


class FirstOccurrenceProcessor(StatefulProcessor):
    """Which of several kinds a message is the first of for its key ``k``, for the rows of a bucket of keys.

    Input rows have the arrival order, ``kinds`` with one bit for each kind that
    the ``message`` is of, and the message as text.  State per key: the kinds seen.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", T.StructType([T.StructField("k", T.StringType())]),
                                       T.StructType([T.StructField("kinds", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _in_arrival_order(rows)
        if batch.empty:
            return
        kinds, first = batch["kinds"].to_numpy("int64"), np.zeros(len(batch), "int64")
        some = np.flatnonzero(kinds)
        for name, places in _places_of_keys(batch["k"].iloc[some]):
            places = some[places]
            held = self.seen.getValue((name,))
            before = held[0] if held else 0
            seen = np.bitwise_or.accumulate(np.r_[before, kinds[places]])
            first[places] = seen[1:] & ~seen[:-1]
            if seen[-1] != before:
                self.seen.updateValue((name,), (int(seen[-1]),))
        yield pd.DataFrame({"message": batch["message"], "first": first})

    def close(self) -> None:
        pass


class HoppingWindowProcessor(StatefulProcessor):
    """Long hopping windows from closed panes (windows of ``span`` panes, one pane per slide).

    Input rows are a key's closed panes (the window struct ``w`` of a
    streaming aggregate and its count ``n``).  State: the panes still inside
    an open window and the first window start not yet emitted.  Once the
    watermark passes a window's end the window is final; its count is read
    from the panes by sweeping change points (a pane adds its count where
    windows start to cover it and removes it one pane after), so a window
    costs nothing per row it covers.  Windows with no rows are not emitted.
    """

    def __init__(self, span: int, slide_ms: int, key: str):
        self.span = span
        self.slide_ms = slide_ms
        self.key = key

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.panes = handle.getListState("panes", T.StructType([T.StructField("p", T.LongType()),
                                                                  T.StructField("n", T.LongType())]))
        self.next_start = handle.getValueState("next_start", T.StructType([T.StructField("s", T.LongType())]))

    def _emit(self, key, wm: int) -> Iterator[pd.DataFrame]:
        panes = [(int(p), int(n)) for p, n in self.panes.get()] if self.panes.exists() else []
        if not panes or wm is None or wm <= 0:
            return
        first = self.next_start.get()[0] if self.next_start.exists() else min(p for p, _ in panes) - self.span + 1
        last = wm // self.slide_ms - self.span  # windows [s, s + span) with end <= watermark
        if last < first:
            return
        changes: dict[int, int] = {}
        for p, n in panes:
            changes[p - self.span + 1] = changes.get(p - self.span + 1, 0) + n
            changes[p + 1] = changes.get(p + 1, 0) - n
        points = sorted(changes)
        level, rows = 0, []
        for i, x in enumerate(points):
            level += changes[x]
            nxt = points[i + 1] if i + 1 < len(points) else None
            lo, hi = max(x, first), min(last, (nxt - 1) if nxt is not None else last)
            if level > 0 and lo <= hi:
                for s in range(lo, hi + 1):
                    rows.append((key[0], s * self.slide_ms, (s + self.span) * self.slide_ms, level))
        self.next_start.update((last + 1,))
        kept = [(p, n) for p, n in panes if p >= last + 1]
        self.panes.clear()
        if kept:
            self.panes.put(kept)
        if rows:
            frame = pd.DataFrame(rows, columns=[self.key, "start_ms", "end_ms", "c"])
            frame["window_start"] = pd.to_datetime(frame["start_ms"], unit="ms")
            frame["window_end"] = pd.to_datetime(frame["end_ms"], unit="ms")
            yield frame[["window_start", "window_end", self.key, "c"]]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for pdf in rows:
            for w, n in zip(pdf["w"], pdf["n"]):
                start = w["start"] if isinstance(w, dict) else w[0]
                ms = int(pd.Timestamp(start).value // 1_000_000)
                new.append((ms // self.slide_ms, int(n)))
        if new:
            self.panes.appendList(new)
            for p, _ in new:
                self.handle.registerTimer((p + self.span) * self.slide_ms)
        yield from self._emit(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._emit(key, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass
