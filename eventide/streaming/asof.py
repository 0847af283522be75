"""Waiting probes and the versions of their key, joined once the watermark has passed.

Probes and versions are kept in parts that are sorted by time, so a step of the
watermark reads only the parts it has reached, and a backlog of many messages
takes few calls to the state store.  Each key has one timer, set for its earliest
waiting probe.  Parts of versions that are all older than the one that holds at
the watermark are forgotten: no waiting or later probe can need them.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Rows of a part, and rows that are sorted at a time.
PART_ROWS, SORTED_ROWS = 10_000, 200_000
#: The end of the year 2199.  Later times are valid, but nothing waits for them longer than until then.
FARTHEST_MS = 7_258_118_399_999


class TimedParts:
    """State of a key: rows of a time ``t`` and some texts, in parts of which the first and last times are listed."""

    def __init__(self, handle: StatefulProcessorHandle, name: str, texts: list[str]):
        longs = T.ArrayType(T.LongType())
        self.columns = ["t", *texts]
        self.rows = handle.getMapState(name, T.StructType([T.StructField("part", T.LongType())]), T.StructType(
            [T.StructField("t", longs), *[T.StructField(text, T.ArrayType(T.StringType())) for text in texts]]))
        self.listed = handle.getValueState(f"{name}_parts", T.StructType([T.StructField(c, longs) for c in ("part", "first", "last")]))

    def parts(self) -> list[tuple[int, int, int]]:
        """Each part's number with its first and last time."""
        return list(zip(*map(list, self.listed.get()))) if self.listed.exists() else []

    def keep(self, parts: list[tuple[int, int, int]]) -> None:
        if parts:
            self.listed.update(tuple(map(list, zip(*parts))))
        else:
            self.listed.clear()

    def write(self, part: int, rows: pd.DataFrame) -> tuple[int, int, int]:
        """Store sorted rows as a part."""
        self.rows.updateValue((part,), tuple(rows[c].tolist() for c in self.columns))
        return part, int(rows["t"].iat[0]), int(rows["t"].iat[-1])

    def read(self, part: int) -> pd.DataFrame:
        times, *texts = map(list, self.rows.getValue((part,)))
        return pd.DataFrame({"t": np.array(times, "int64")} | {c: pd.Series(text, dtype=object) for c, text in zip(self.columns[1:], texts)})

    def add(self, rows: pd.DataFrame) -> None:
        if rows.empty:
            return
        rows, parts = rows.sort_values(self.columns[:2]), self.parts()
        unused = max((part for part, *_ in parts), default=-1) + 1
        self.keep(parts + [self.write(unused + i, rows.iloc[start:start + PART_ROWS])
                           for i, start in enumerate(range(0, len(rows), PART_ROWS))])


class AsofJoinProcessor(StatefulProcessor):
    """Input rows have the time ``t`` and either a ``probe`` or a ``version`` text.

    Versions also have ``arrived``, an ordered text of their arrival: of versions with
    equal times the last one counts.  Returns ``key, probe, version_t, version``.
    Times are in units of ``1 / per_ms`` milliseconds.
    """

    def __init__(self, per_ms: int = 1):
        self.per_ms = per_ms

    def _due(self, t):
        """When the watermark releases probes of the times ``t``."""
        return np.clip(t, self.per_ms, FARTHEST_MS * self.per_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = TimedParts(handle, "waiting", ["probe"])
        self.versions = TimedParts(handle, "versions", ["arrived", "version"])
        self.alarm = handle.getValueState("alarm", T.StructType([T.StructField("at", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames: list[pd.DataFrame] = []
        for frame in rows:
            frames.append(frame)
            if sum(map(len, frames)) >= SORTED_ROWS:
                self._store(frames)
                frames = []
        self._store(frames)
        waiting = self.waiting.parts()
        if waiting:
            self._wake(min(first for _, first, _ in waiting))
        # Probes that the watermark has just passed are still to be joined in this micro-batch.
        waits_from = self.alarm.get()[0] - 1 if self.alarm.exists() else timerValues.getCurrentWatermarkInMs()
        self._forget(min(waits_from, timerValues.getCurrentWatermarkInMs()) * self.per_ms)
        return iter([])

    def _store(self, frames: list[pd.DataFrame]) -> None:
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            is_probe = rows["probe"].notna()
            self.waiting.add(rows[is_probe])
            self.versions.add(rows[~is_probe])

    def _wake(self, t: int) -> None:
        """Have the timer fire when the watermark reaches ``t``, if it does not fire before."""
        at = -(-int(self._due(t)) // self.per_ms)
        if self.alarm.exists():
            (before,) = self.alarm.get()
            if before <= at:
                return
            self.handle.deleteTimer(before)
        self.handle.registerTimer(at)
        self.alarm.update((at,))

    def _forget(self, watermark: int) -> None:
        """Drop the parts of versions that no probe after ``watermark`` can need."""
        parts = self.versions.parts()
        holds = max((t for _, *ends in parts for t in ends if t <= watermark), default=None)
        old = [] if holds is None else [part for part, _, last in parts if last < holds]
        if old:
            for part in old:
                self.versions.rows.removeKey((part,))
            self.versions.keep([part for part in parts if part[0] not in old])

    def _held_versions(self, until: int) -> pd.DataFrame:
        """The versions up to about the time ``until``, one for each time."""
        found = [self.versions.read(part) for part, first, _ in self.versions.parts() if first <= until]
        if not found:
            return pd.DataFrame({"t": np.array([], "int64"), "version": []})
        return pd.concat(found).sort_values(["t", "arrived"]).drop_duplicates("t", keep="last")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * self.per_ms
        self.alarm.clear()
        parts = self.waiting.parts()
        due = [part for part in parts if self._due(part[1]) <= watermark]
        rest = [part for part in parts if self._due(part[1]) > watermark]
        if due:
            versions = self._held_versions(max(last for *_, last in due))
            starts, texts = versions["t"].to_numpy("int64"), versions["version"].to_numpy(object)
        for part, *_ in due:
            rows = self.waiting.read(part)
            passed = self._due(rows["t"].to_numpy()) <= watermark
            if passed.all():
                self.waiting.rows.removeKey((part,))
            else:
                rest.append(self.waiting.write(part, rows[~passed]))
            rows = rows[passed]
            held = np.searchsorted(starts, rows["t"].to_numpy(), "right") - 1
            rows, held = rows[held >= 0], held[held >= 0]
            if len(rows):
                yield pd.DataFrame({"key": key[0], "probe": rows["probe"].to_numpy(object), "version_t": starts[held], "version": texts[held]})
        self.waiting.keep(rest)
        if rest:
            self._wake(min(first for _, first, _ in rest))
        self._forget(watermark)

    def close(self) -> None:
        pass
