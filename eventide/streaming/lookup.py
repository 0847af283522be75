"""Lookup joins whose dimension is refreshed after an expiry time.

A stream-static join reads its dimension's file listing once, so files a
store adds later stay invisible.  ``RefreshingDimension`` re-reads the
dimension when it has expired and keeps it persisted in between, so each
micro-batch (``foreachBatch``) or batch join sees the store as of a moment
no older than the expiry time.

Modes:

* ``uncached``: read the store for every lookup;
* ``expire_after_write``: re-read once ``expire_ms`` has passed since the last read;
* ``all``: keep the whole dimension and refresh all of it on expiry.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import Column, DataFrame

from eventide.operators.joins import lookup_join

MODES = ("uncached", "expire_after_write", "all")


class RefreshingDimension:
    """A dimension DataFrame that is rebuilt by ``load`` once it expires."""

    def __init__(self, load: Callable[[], DataFrame], expire_ms: int = 180,
                 mode: str = "expire_after_write", clock: Callable[[], float] = time.monotonic):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        self._load = load
        self.expire_ms = expire_ms
        self.mode = mode
        self._clock = clock
        self._df: DataFrame | None = None
        self._read_at = 0.0
        self.refreshes = 0

    def _expired(self) -> bool:
        return self._df is None or (self._clock() - self._read_at) * 1000 >= self.expire_ms

    def current(self) -> DataFrame:
        """The dimension, re-read first if it is older than the expiry time."""
        if self.mode == "uncached":
            self.refreshes += 1
            return self._load()
        if self._expired():
            old = self._df
            fresh = self._load().persist()
            self._df, self._read_at = fresh, self._clock()
            self.refreshes += 1
            if old is not None:
                old.unpersist()
        return self._df

    def join(self, probes: DataFrame, probe_key: Column, dim_key: str) -> DataFrame:
        return lookup_join(probes, probe_key, self.current(), dim_key)

    def close(self) -> None:
        if self._df is not None:
            self._df.unpersist()
            self._df = None


def refreshing_lookup_batches(dim: RefreshingDimension, probe_key: Column, dim_key: str,
                              write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function joining each micro-batch to the current dimension."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write(dim.join(batch, probe_key, dim_key), batch_id)
    return run
