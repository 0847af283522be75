"""Spans and their neighbours against a plain search; the texts are made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from eventide.llm.personal_data import CANDIDATE, find_personal_data
from eventide.llm.secrets import find_secrets
from eventide.llm.spans import find_spans, near


def test_spans_and_what_is_near_them(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["ab", "x", "12", "4455", "q7"]) for _ in range(size)) for size in (0, 1, 3, 50, 900) * 8]
    found = spark.createDataFrame([(text,) for text in texts], "t string").select(
        "t", find_spans(F.col("t"), "[0-9]+").alias("a"), find_spans(F.col("t"), "x").alias("b"))
    for distance in (0, 3):
        for row in found.select("*", near(F.col("a"), F.col("b"), distance).alias("close"),
                                near(F.col("a"), F.col("b"), distance, wanted=False).alias("far")).collect():
            numbers = [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", row.t)]
            marks = [m.span() for m in re.finditer("x", row.t)]
            assert [tuple(span) for span in row.a] == numbers
            close = [n for n in numbers if any(start < n[1] + distance and n[0] < end + distance for start, end in marks)]
            assert [tuple(span) for span in row.close] == close
            assert [tuple(span) for span in row.far] == [n for n in numbers if n not in close]


def test_long_numbers_are_one_candidate(spark):
    digits = "8" * 42
    row = spark.createDataFrame([(f"no {digits} end",)], "t string").select(find_spans(F.col("t"), CANDIDATE).alias("s")).first()
    assert [span.value for span in row.s] == [digits]


def test_a_megabyte_of_finds_takes_seconds(spark):
    """Time grows with the text; a search over all pairs of these finds would take hours."""
    texts = [(0, "127.0.0.1 a@b.cc " * 60_000), (1, "user=alice1 Ab3dEfGhIjKlMnOpQrStUv " * 30_000)]
    docs, start = spark.createDataFrame(texts, "doc_id int, text string"), time.monotonic()
    assert find_personal_data(docs, None).agg(F.sum(F.size("personal.email"))).first()[0] == 60_000
    assert find_secrets(docs).agg(F.sum(F.size("secrets.mixed"))).first()[0] == 30_000
    assert time.monotonic() - start < 300
