"""Multisets of word shingles and their BagMinHash signatures, in vectorised batches.

BagMinHash estimates weighted Jaccard similarity: the share of a multiset's
weight that two texts have in common.  A shingle that occurs ``w`` times holds
the weight levels ``0 .. w-1``.  Each level emits random points in time, a
Poisson process fixed by the shingle and the level, and each point falls into
one of the registers, which keeps its earliest point.  Two texts agree in a
register with a chance equal to their weighted similarity.  Levels are grouped
into intervals of doubling width with one process each, whose points are then
dealt to the levels, so a frequent shingle costs the logarithm of its count;
and points are only drawn up to the time by which the registers are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
REGISTERS = 96
#: Bytes of text that are worked on at a time (one text if it is longer).
WINDOW_BYTES = 1 << 20

_HASH_BITS = np.uint64(48)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive lower-case texts, and where each text ends in them."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.frombuffer(lower.buffers()[1], "int64")[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", "uint8")
    first = 0
    while first < len(lower):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + WINDOW_BYTES, "right")) - 1)
        last = min(last, first + (1 << 15))
        yield data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def shingle_counts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of the distinct shingles of each text, and how often each occurs.

    A code has the number of the text above ``_HASH_BITS`` bits of the
    shingle's hash.  Words stand between ASCII white space and control
    characters; a text of fewer than ``WORDS`` words is one shingle.
    """
    letter = np.flatnonzero(data > 32)
    if not len(letter):
        return np.empty(0, "uint64"), np.empty(0, "int64")
    text = np.searchsorted(ends, letter, "right") - 1
    begins = np.flatnonzero(np.r_[True, (np.diff(letter) > 1) | (np.diff(text) > 0)])
    place = np.arange(len(letter)) - np.repeat(begins, np.diff(np.r_[begins, len(letter)]))
    words = np.add.reduceat(_mix(data[letter] + (place.astype("uint64") << np.uint64(8)) + _ODD), begins)
    owner = text[begins]
    words, beyond = _mix(words), np.zeros(WORDS - 1, "uint64")
    padded, owners = np.r_[words, beyond], np.r_[owner, np.full(WORDS - 1, -1)]
    total = np.zeros(len(words), "uint64")
    for step in range(WORDS):
        total = total * _ODD + np.where(owners[step:step + len(words)] == owner, padded[step:step + len(words)], 0)
    whole = (owners[WORDS - 1:] == owner) | np.r_[True, owner[1:] != owner[:-1]]
    codes = np.sort(owner[whole].astype("uint64") << _HASH_BITS | _mix(total[whole]) >> (np.uint64(64) - _HASH_BITS))
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[starts], np.diff(np.r_[starts, len(codes)])


def shingle_elements(texts: pa.Array) -> pa.Array:
    """The shingles of each text as longs; each repetition of a shingle is an element of its own."""
    values, sizes = [np.empty(0, "uint64")], [np.zeros(1, "int64")]
    for data, ends in _windows(texts):
        codes, counts = shingle_counts(data, ends)
        sizes.append(np.bincount((codes >> _HASH_BITS).astype("int64"), counts, len(ends) - 1).astype("int64"))
        repetition = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shingle = np.repeat(codes & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), counts)
        values.append(_mix(shingle + repetition.astype("uint64") * _ODD))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype("int32")),
                                    pa.array(np.concatenate(values).view("int64")))


def registers(codes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The earliest point in every register, one row per text; infinite for texts without shingles."""
    owner = (codes >> _HASH_BITS).astype("int64")
    weight = np.bincount(owner, counts, texts)
    earliest = np.full((texts, REGISTERS), np.inf)
    # By this time each register is filled but for a chance of e^-5.
    until = np.where(weight > 0, REGISTERS * (np.log(REGISTERS) + 5) / np.maximum(weight, 1), 0)
    open_texts = weight > 0
    while open_texts.any():
        chosen = open_texts[owner]
        _draw_points(codes[chosen], counts[chosen], owner[chosen], until, earliest)
        open_texts &= np.isinf(earliest).any(axis=1)
        until = until * 2
    return earliest


def _draw_points(codes: np.ndarray, counts: np.ndarray, owner: np.ndarray, until: np.ndarray,
                 earliest: np.ndarray) -> None:
    """Put the points up to the time ``until`` of each text into its registers."""
    shingle = codes & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
    low, width = 0, 1
    while len(codes):
        seed = _mix(shingle + np.uint64((low + 1) * int(_ODD) % 2 ** 64))
        count, text, time = counts, owner, np.zeros(len(seed))
        while len(seed):
            seed = _mix(seed + _ODD)
            time = time - np.log(((seed >> np.uint64(11)).astype("float64") + 1) * 2.0 ** -53) / width
            due = time < until[text]
            seed, count, text, time = seed[due], count[due], text[due], time[due]
            place = _mix(seed ^ _ODD)
            level = low + (place >> np.uint64(32)).astype("int64") % width
            own = level < count
            at = text[own] * REGISTERS + (place[own] & np.uint64(0xFFFFFFFF)).astype("int64") % REGISTERS
            np.minimum.at(earliest.reshape(-1), at, time[own])
        low, width = low + width, low + width
        more = counts > low
        codes, counts, owner, shingle = codes[more], counts[more], owner[more], shingle[more]


def signatures(texts: pa.Array) -> pa.Array:
    """Signatures as arrays of longs, each packing 16 bits of four registers."""
    rows = [np.empty((0, REGISTERS), "uint16")]
    for data, ends in _windows(texts):
        points = registers(*shingle_counts(data, ends), len(ends) - 1)
        rows.append((_mix(points.view("uint64")) >> np.uint64(48)).astype("uint16"))
    packed = np.concatenate(rows).view("int64")
    return pa.ListArray.from_arrays(pa.array(np.arange(len(packed) + 1, dtype="int32") * packed.shape[1]),
                                    pa.array(packed.ravel()))


def estimated_overlap(first: pa.Array, second: pa.Array) -> pa.Array:
    """The share of equal registers of each pair of signatures."""
    a, b = (side.flatten().to_numpy().view("uint16").reshape(-1, REGISTERS) for side in (first, second))
    return pa.array((a == b).mean(axis=1))


def multiset_overlap(first: pa.Array, second: pa.Array) -> pa.Array:
    """The exact weighted Jaccard similarity of each pair of texts; 1 for two texts without words."""
    found = []
    for start in range(0, len(first), 64):
        sides = []
        for side in (first, second):
            parts, texts = [], 0
            for data, ends in _windows(side.slice(start, 64)):
                codes, counts = shingle_counts(data, ends)
                parts.append((codes + (np.uint64(texts) << _HASH_BITS), counts))
                texts += len(ends) - 1
            sides.append(tuple(map(np.concatenate, zip(*parts))))
        (a, count_a), (b, count_b) = sides
        both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        owner = lambda codes: (codes >> _HASH_BITS).astype("int64")
        shared = np.bincount(owner(both), np.minimum(count_a[at_a], count_b[at_b]), texts)
        every = np.bincount(owner(a), count_a, texts) + np.bincount(owner(b), count_b, texts) - shared
        found.append(np.where(every > 0, shared / np.maximum(every, 1), 1.0))
    return pa.array(np.concatenate([*found, np.empty(0)]))
