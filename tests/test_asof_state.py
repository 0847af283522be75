"""The state of a streaming as-of join: same rows as a search over all versions, in few calls to the state store."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd

from eventide.streaming.asof import AsofJoinProcessor


class Store:
    """A state handle, or one state of it, that counts its writes."""

    def __init__(self):
        self.held, self.writes, self.timers = {}, 0, set()

    def getMapState(self, name, *_):
        return self.held.setdefault(name, Store())

    getValueState = getListState = getMapState

    def updateValue(self, key, value):
        self.writes += 1
        self.held[key] = value

    def getValue(self, key):
        return self.held.get(key)

    def containsKey(self, key):
        return key in self.held

    def removeKey(self, key):
        del self.held[key]

    def exists(self):
        return () in self.held

    def get(self):
        return self.held[()]

    def update(self, value):
        self.updateValue((), value)

    def clear(self):
        self.held.pop((), None)

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.remove(at)


def frame(rows):
    return pd.DataFrame(rows, columns=["t", "arrived", "probe", "version"]).astype({"t": "int64"})


def test_backlog_takes_few_writes_and_joins_the_version_that_held():
    """Made-up probes of 30 days and versions that share times, over three micro-batches and steps of the watermark."""
    draw, end = random.Random(4), 30 * 86_400_000
    versions = [(draw.randrange(2, end // 1000) * 1000, f"{i:05d}", None, f"v{i}") for i in range(3000)]
    versions += [(t, f"9{arrived}", None, f"later {version}") for t, arrived, _, version in versions[:100]]
    probes = [(draw.randrange(1, end), None, f"p{i}", None) for i in range(30_000)]
    handle, processor = Store(), AsofJoinProcessor()
    processor.init(handle)
    at = lambda watermark: SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark)
    for i in range(3):
        assert not list(processor.handleInputRows(("k",), iter([frame(probes[i::3]), frame(versions[i::3])]), at(0)))
    assert sum(state.writes for state in handle.held.values()) < 30
    found, left = [], []
    for watermark in (end // 3, end // 2, end):
        assert min(handle.timers) <= watermark
        handle.timers.remove(min(handle.timers))
        found += list(processor.handleExpiredTimer(("k",), at(watermark), None))
        released = {probe for one in found for probe in one["probe"]}
        assert all(t <= watermark for t, _, probe, _ in probes if probe in released)
        left.append(len(handle.held["versions"].held))
    assert not handle.timers and not handle.held["waiting"].held and left[-1] <= left[0]
    last = {t: version for t, _, _, version in sorted(versions, key=lambda row: row[:2])}
    times = np.array(sorted(last))
    want = {probe: last[times[place]] for t, _, probe, _ in probes if (place := np.searchsorted(times, t, "right") - 1) >= 0}
    got = pd.concat(found)
    assert len(got) == len(want) and dict(zip(got["probe"], got["version"])) == want
