"""Text scores against the model's formula over dictionaries, and against single words on unseen texts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.language_model import (BackoffAutomaton, document_scores, ngrams_of, pack, places_among_distinct,
                                         score_texts, unpack)


def made_up_texts(number: int) -> list[str]:
    """Texts in which a word often decides the next one; made up for the test."""
    draw, texts = random.Random(3), []
    for _ in range(number):
        word, text = 0, []
        for _ in range(draw.randint(0, 40)):
            word = (word * 7 + 1) % 30 if draw.random() < 0.7 else draw.randrange(60)
            text.append(draw.choice("wW") + str(word))
        texts.append(draw.choice([" ", "\t"]).join(text))
    return texts


def scores(texts: list[str], training: list[bool], order: int, prior: float) -> list[tuple[int, int, float, float]]:
    split = [tuple(text.lower().split()) + (None,) for text in texts]
    grams = Counter(text[end - length:end] for text, learned in zip(split, training) if learned
                    for end in range(1, len(text) + 1) for length in range(1, min(order, end) + 1))
    words = {gram: count for gram, count in grams.items() if len(gram) == 1}
    everything = sum(words.values()) + len(words) + 1

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (grams[gram] + 1) / everything
        return (grams[gram] + prior * chance(gram[1:])) / (grams[gram[:-1]] + prior)

    return [(len(text), sum(grams[word,] > 0 for word in text), sum(math.log10(chance((word,))) for word in text),
             sum(math.log10(chance(text[max(0, end - order):end])) for end in range(1, len(text) + 1))) for text in split]


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (2, 500), (3, 2000), (4, 1 << 20)])
def test_scores_match_formula(spark, order, block_bytes):
    texts = made_up_texts(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") % 3 != 0, order=order, prior=2.5, block_bytes=block_bytes).orderBy("doc_id").collect()
    expected = scores(texts, [number % 3 != 0 for number in range(len(texts))], order, 2.5)
    assert len(found) == len(texts) and {row.train_tokens for row in found} == {
        sum(row[0] for number, row in enumerate(expected) if number % 3)}
    for row, (size, known, base, score) in zip(found, expected):
        assert (row.n_tokens, row.n_known) == (size, known)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)


def test_sequences_tell_more_than_words(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(600))), "doc_id long, text string")
    unseen = score_texts(docs, F.col("doc_id") % 5 != 0).filter("NOT training").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.9 * unseen[1]


def test_odd_rows(spark, odd_documents, no_documents):
    found = score_texts(odd_documents, F.col("lang") == "en")
    rows = {row.doc_id: row for row in found.collect() if row.doc_id not in (None, 2)}
    assert found.count() == odd_documents.count()
    assert rows[6].n_tokens == rows[5].n_tokens == 1 and rows[7].n_tokens == 60_001
    assert not rows[6].training and rows[6].score == rows[6].base_score
    nothing_learned = score_texts(odd_documents, F.lit(None).cast("boolean")).collect()
    assert all(row.score == row.base_score == row.n_known == 0 for row in nothing_learned)
    assert score_texts(no_documents, F.lit(True)).collect() == []


def test_automaton_takes_little_memory():
    """A block of made-up words has millions of n-grams; a task has room for some 150 bytes each."""
    tokens, starts = np.random.default_rng(4).integers(0, 1 << 62, 100_000).astype("uint64"), np.arange(0, 100_000, 500)
    ngrams = ngrams_of(tokens, starts, 2)
    entries = places_among_distinct(ngrams)
    counts = np.ones(max(places.max() for places in entries), "int64")
    tracemalloc.start()
    automaton = BackoffAutomaton([ends for ends, _ in ngrams], entries, counts, len(tokens), len(tokens), 200.0)
    built = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert built < 150 * len(counts) and len(automaton.scores(starts)) == len(starts)


def test_packed_numbers():
    for numbers in ([0], [255, 256], [2**64 - 1, 0, 7]):
        assert unpack(pack(np.array(numbers, "uint64"))).tolist() == numbers
