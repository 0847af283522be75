"""Spans of text found by regular expressions, as column expressions.

A span is ``struct<start, end, value>``; positions count code points and the
end is exclusive.  Matches are the leftmost ones that do not overlap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
#: Values in a block of a running combination.
BLOCK = 200
#: Beyond any position in a text.
FAR = 1 << 30


def let(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine) -> Column:
    """The values of an array, each combined with all before it by an associative function.

    The values are taken in blocks, and each block starts with the outcome of
    those before.  Growing one array by a value at a time would copy it each time.
    """
    def grown(block: Column) -> Column:
        return F.aggregate(F.slice(block, F.lit(2), F.size(block)), F.slice(block, 1, 1),
                           lambda done, value: F.concat(done, F.array(combine(F.element_at(done, -1), value))))

    def joined(blocks: Column) -> Column:
        ends = grown(F.transform(blocks, lambda block: F.element_at(block, -1)))
        before = F.concat(F.array(F.lit(None).cast("int")), F.slice(ends, F.lit(1), F.size(ends) - 1))
        return F.flatten(F.zip_with(blocks, before, lambda block, last: F.when(last.isNull(), block).otherwise(
            F.transform(block, lambda value: combine(last, value)))))

    def dealt(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: grown(F.slice(values, at, F.lit(BLOCK))))

    return let(let(values, dealt), joined)


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern that never matches the empty text."""
    def between(values: Column) -> Column:
        # A match ends after all gaps and matches up to it.
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
                           lambda gap, value: F.length(gap) + F.length(value))
        return F.when(F.size(values) == 0, F.array().cast(SPANS)).otherwise(F.zip_with(
            values, running(steps, lambda a, b: a + b), lambda value, end: F.struct(
                (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), between)


def near(spans: Column, others: Column, distance: int, wanted: bool = True) -> Column:
    """The spans with one of the others less than ``distance`` characters away, or those without.

    ``distance`` 0 asks for a common character.  Both kinds are sorted by their
    start, in which the nearest others before and after a span are running extremes.
    """
    def compared(marks: Column) -> Column:
        of_other = lambda name, without: F.transform(marks, lambda mark: F.when(mark["value"].isNull(), mark[name]).otherwise(F.lit(without)))
        reached = running(of_other("end", -FAR), F.greatest)
        begun = F.reverse(running(F.reverse(of_other("start", FAR)), F.least))
        sides = F.zip_with(reached, begun, lambda back, ahead: F.struct(back.alias("back"), ahead.alias("ahead")))
        judged = F.zip_with(marks, sides, lambda mark, side: F.struct(mark.alias("mark"), (
            (side["back"] + distance > mark["start"]) | (side["ahead"] < mark["end"] + distance)).alias("near")))
        found = F.filter(judged, lambda one: one["mark"]["value"].isNotNull() & (one["near"] == F.lit(wanted)))
        return F.transform(found, lambda one: one["mark"])

    blank = F.transform(others, lambda other: F.struct(other["start"].alias("start"), other["end"].alias("end"),
                                                       F.lit(None).cast("string").alias("value")))
    either = F.slice(spans, 1, 0) if wanted else spans
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), either).otherwise(
        let(F.array_sort(F.concat(spans, blank)), compared))


def labelled(spans: Mapping[str, Column]) -> Column:
    """The spans of each kind as one array of ``struct<start, place, end, kind>``; ``place`` is that of the kind."""
    def named(place: int, kind: str):
        return lambda span: F.struct(span["start"].alias("start"), F.lit(place).alias("place"),
                                     span["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.concat(*[F.transform(found, named(place, kind)) for place, (kind, found) in enumerate(spans.items())])


def as_text(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end``, joined by commas in the order of the array."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
