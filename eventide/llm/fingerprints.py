"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ``k`` smallest distinct hashes of a text's runs of five words.
Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much two texts resemble each other, how much of one is contained
in the other, and how many distinct shingles a text has.  Texts with at most
``k`` distinct shingles are compared exactly.  All functions are column
expressions; sketches are ascending arrays of longs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS, SIZE = 5, 128
_HASHES = 2.0 ** 64


def sketch(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The sketch of a whole text, in which case and the kind of white space do not matter.

    A text of fewer than ``words`` words is one shingle; a null or blank text
    has none, and so an empty sketch.
    """
    text = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))

    def of_words(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - words + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.xxhash64(F.slice(found, start, words)))

    hashes = F.transform(F.array(F.split(text, " ")), of_words)[0]
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(smallest(hashes, size))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct values of an array."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(first: Column, second: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return smallest(F.concat(first, second), size)


def resemblance(first: Column, second: Column, size: int = SIZE) -> Column:
    """The share of the shingles of both texts that are in each; 1 for two empty sketches."""
    both = merge(first, second, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(first, second)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(found: Column, size: int = SIZE) -> Column:
    """How many distinct shingles the sketched text has."""
    largest = F.element_at(found, -1).cast("double") + _HASHES / 2
    return F.when(F.size(found) < size, F.size(found).cast("double")).otherwise((size - 1) * _HASHES / largest)


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """The share of the first text's shingles that are in the second; 1 for an empty first sketch."""
    union = distinct_shingles(merge(part, whole, size), size)
    share = resemblance(part, whole, size) * union / distinct_shingles(part, size)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(found: Column) -> Column:
    """A sketch as hexadecimal text."""
    return F.array_join(F.transform(found, lambda value: F.lower(F.hex(value))), "")
