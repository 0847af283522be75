"""Runs against a comparison of every period, on made-up texts of few words."""

from __future__ import annotations

import random

import numpy as np

from eventide.llm.runs import find_runs, with_runs


def runs_by_period(words: list) -> list[tuple[int, int, int]]:
    """For each period, the longest stretches in which words that far apart agree."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_text(draw: random.Random) -> list[int]:
    """Random words with repeated passages, whose repetitions may hold repetitions."""
    words: list[int] = []
    for _ in range(draw.randint(1, 6)):
        passage = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(1, 12))]
        passage = passage * draw.randint(1, 6) + [draw.randrange(3)] * draw.randint(0, 2)
        words += passage * draw.randint(1, 5) if draw.random() < 0.7 else passage + words[-draw.randint(1, 40):]
    return words


def test_runs_match_comparison_of_all_periods():
    draw, total = random.Random(5), 0
    for _ in range(1500):
        words = random_text(draw)
        expected = runs_by_period(words)
        assert find_runs(np.array(words, "int64")) == expected, words
        total += len(expected)
    assert total > 1000


def test_long_texts_are_quick():
    """Texts of 300,000 words: one word, a long period, and a line repeated after changing words."""
    size = 300_000
    assert find_runs(np.zeros(size, "int64")) == [(0, size, 1)]
    assert find_runs(np.arange(size) % 90_000) == [(0, size, 90_000)]
    lines = np.arange(size) % 30
    lines[::30] = np.arange(1000, 1000 + size // 30)
    assert find_runs(lines) == []


def test_collapsed_texts_and_odd_rows(spark, odd_documents, no_documents):
    loop = " ".join(["start", *["so it goes on"] * 9, "so", "end"])
    docs = spark.createDataFrame([(1, loop), (2, "a\tb c  d\n"), (3, None), (4, "")], "doc_id long, Text string")
    found = {row.doc_id: row.repetition for row in with_runs(docs).collect()}
    assert [tuple(run) for run in found[1].runs] == [(1, 37, 4)] and found[1].collapsed == "start so it goes on end"
    assert [(found[n].runs, found[n].collapsed) for n in (2, 3, 4)] == [([], "a b c d"), ([], ""), ([], "")]
    rows = {row.doc_id: row.repetition for row in with_runs(odd_documents).collect()}
    assert [tuple(run) for run in rows[7].runs] == [(0, 60_000, 997)]
    assert with_runs(no_documents).collect() == []
