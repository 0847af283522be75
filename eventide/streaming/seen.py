"""Each message of an endless topic once, with memory for gaps instead of messages.

Offsets of a source partition are consecutive, so what was seen is a few
intervals that close up as missing offsets arrive.  A message that was read
before is dropped; one that comes late is not.  Offsets are dealt to
``2 ** STRIPE_BITS`` keys in turn, so a busy partition is spread over several tasks.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

STRIPE_BITS = 3
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def use_state_store(df: DataFrame) -> None:
    """Keyed state lives in RocksDB with changelog checkpointing (set before a stateful query starts).

    Changelog checkpointing uploads only each micro-batch's state changes,
    so checkpoint cost follows the changed keys rather than the state size.
    """
    spark = df.sparkSession
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != STATE_STORE:
        spark.conf.set(key, STATE_STORE)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) is None:
        spark.conf.set(changelog, "true")


def as_text(columns: list[str]) -> Column:
    """Columns as one text that passes through Python unread, so no value changes on the way."""
    return F.to_json(F.struct(*[F.col(f"`{name}`") for name in columns]), _TIMES)


def from_text(text: str, fields: list[T.StructField]) -> Column:
    """The struct that ``as_text`` wrote."""
    return F.from_json(text, T.StructType([T.StructField(f.name, f.dataType) for f in fields]), _TIMES)


def add_seen(starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The intervals ``[start, end)`` with ``places`` added, and which of these are new and not repeated."""
    within = np.searchsorted(starts, places, "right") - 1
    seen = (within >= 0) & (places < ends[np.maximum(within, 0)]) if len(starts) else np.zeros(len(places), bool)
    _, first = np.unique(places, return_index=True)
    fresh = np.zeros(len(places), bool)
    fresh[first] = ~seen[first]
    added = np.sort(places[fresh])
    starts, ends = np.r_[starts, added], np.r_[ends, added + 1]
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    opens = np.r_[True, starts[1:] > ends[:-1]][:len(starts)]
    return starts[opens], ends[np.r_[opens[1:], True][:len(ends)]], fresh


class SeenOffsets(StatefulProcessor):
    """Passes on the rows of offsets that were not seen; the state is the intervals of those that were."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        offsets = T.ArrayType(T.LongType())
        self.seen = handle.getValueState("seen", T.StructType([T.StructField("starts", offsets), T.StructField("ends", offsets)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.seen.get() if self.seen.exists() else ([], [])
        starts, ends = (np.array(list(side), "int64") for side in known)
        for frame in rows:
            starts, ends, fresh = add_seen(starts, ends, frame["place"].to_numpy("int64"))
            yield frame.loc[fresh, ["message"]]
        self.seen.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def unseen_messages(df: DataFrame) -> DataFrame:
    """The rows of a stream, one for each ``src_partition, src_offset``, which are never null."""
    use_state_store(df)
    rows = df.select("src_partition", F.pmod("src_offset", F.lit(1 << STRIPE_BITS)).alias("stripe"),
                     F.shiftright("src_offset", STRIPE_BITS).alias("place"), as_text(df.columns).alias("message"))
    new = rows.groupBy("src_partition", "stripe").transformWithStateInPandas(SeenOffsets(), "message string", "Append", "None")
    return new.select(from_text("message", df.schema.fields).alias("row")).select("row.*")
