"""Stretches of text that repeat with a period, such as looping generated text, and their removal.

A run is a stretch of words that repeats itself at least three times with some
smallest period and cannot be extended.  Runs are found as maximal pairs: two
places with a common continuation that is as long as possible, after different
words.  Two such places, no further apart than half of what they share, are the
beginning of a run and the beginning of its second turn, so nothing has to be
extended afterwards.

The suffixes of a text are sorted, and the intervals of suffixes with a common
beginning are joined from the longest beginning up.  Each interval keeps its
places in text order.  Of the places near another one at most the first follows
a different word, so a binary search replaces a visit to each of the classes of
places with equal words before them.  Only intervals whose beginning is long
enough for a run are built; most texts have none.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.corpus import limit_batches

#: Words and turns that a run has at least.
LEAST_WORDS, LEAST_TURNS = 24, 3
#: Two turns less a word are shared by the places of a run's first two turns, at least so many words.
SHARED = LEAST_WORDS - LEAST_WORDS // LEAST_TURNS
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeats_words(words: np.ndarray) -> bool:
    """Whether some ``SHARED`` words in a row occur twice."""
    mixed, width = words.view("uint64") * _ODD, 1
    while width < SHARED:
        mixed = (mixed[:-width] ^ (mixed[:-width] >> np.uint64(29))) * _ODD + mixed[width:]
        width *= 2
    mixed = np.sort(mixed)
    return bool((mixed[1:] == mixed[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the next one."""
    size = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype("int64") + 1
    ranks, width = [], 1
    while True:
        ranks.append(np.r_[rank, 0].astype("int32"))
        if rank.max() == size:
            break
        beyond = np.zeros(size, "int64")
        beyond[:max(size - width, 0)] = rank[width:]
        pairs = rank * (size + 1) + beyond
        order = np.argsort(pairs)
        pairs = pairs[order]
        rank[order] = np.cumsum(np.r_[1, pairs[1:] != pairs[:-1]])
        width *= 2
    order = np.argsort(rank)
    first, second = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][first] == ranks[level][second]).astype("int64") << level
        first, second = first + step, second + step
    return order, np.r_[first - order[:-1], 0]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs among words given as 64-bit integers, in the order of their starts."""
    if len(words) < LEAST_WORDS or not repeats_words(words):
        return []
    suffixes, shared = sorted_suffixes(words)
    before = [None, *words[:-1].tolist()]
    periods: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, common: int) -> None:
        if before[first] != before[second] and second + common - first >= LEAST_WORDS:
            stretch = first, second + common - first
            periods[stretch] = min(second - first, periods.get(stretch, second))

    def join(places: list[int], more: list[int], common: int) -> list[int]:
        """Both lists in text order, after their maximal pairs are noted."""
        if len(places) < len(more):
            places, more = more, places
        near = common // (LEAST_TURNS - 1)
        for place in more:
            after = bisect_left(places, place)
            if after < len(places) and places[after] <= place + near:
                pair(place, places[after], common)
            first = bisect_left(places, place - near, 0, after)
            if first < after:
                pair(places[first], place, common)
        for place in more:
            insort(places, place)
        return places

    open_intervals: list[tuple[int, list[int]]] = []
    useful = (shared >= SHARED) | np.r_[False, shared[:-1] >= SHARED]
    for place, common in zip(suffixes[useful].tolist(), shared[useful].tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= common:
            longer, others = open_intervals.pop()
            places = join(others, places, longer)
        if common >= SHARED:
            open_intervals.append((common, places))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside of repeated turns, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), "bool")
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[place] for place in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        collapsed, starts, runs = [], [0], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            found = find_runs(np.fromiter(map(hash, words), "int64", len(words)))
            collapsed.append(_collapsed(words, found))
            runs += found
            starts.append(len(runs))
        columns = [pa.array([run[place] for run in runs], pa.int64()) for place in range(3)]
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                      pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``repetition``, a struct of their ``runs`` and ``collapsed`` text.

    Words stand between ASCII white space and are numbered from 0.  A run has
    ``start, length, period`` in words: at least 24 words and three periods,
    the smallest period, and no neighbouring word that continues it.  The
    collapsed text keeps the first period of each run and all words outside,
    joined by single spaces.  Null and blank texts have no runs and an empty
    collapsed text.  A column named ``repetition`` is replaced.
    """
    limit_batches(docs.sparkSession)
    found = F.arrow_udf(_batches, f"struct<runs:{_RUNS},collapsed:string>")
    return docs.withColumn("repetition", found(F.col(text_column)))


def repetition_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its number of runs, the one with most turns, and digests of all runs and of the collapsed text.

    Of runs with equally many turns the first is shown, then that of the smaller period.
    """
    runs = F.col("repetition.runs")
    turns = F.transform(runs, lambda run: F.struct(
        (run["length"] / run["period"]).alias("turns"), (-run["start"]).alias("start"), (-run["period"]).alias("period"),
        run["length"].alias("length")))
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = with_runs(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")))
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), F.array_max(turns).alias("most"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("repetition.collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
