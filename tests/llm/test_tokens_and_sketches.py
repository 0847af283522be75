"""BPE against the tiktoken library, signatures and sketches against exact overlaps."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventide.llm import bagminhash, bpe, fingerprints
from tests.llm.test_selection import shingles


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_encoding_equals_plain_merging(ranks):
    encoder, draw = bpe.Encoder(ranks), random.Random(2)
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(draw.choices("aaabbcdeé ñ日本 \n\t'sтест🙂 12.,-_=x", k=draw.randint(0, 60))) for _ in range(2000)]
    for text in [*texts, "a" * 5000, " " * 3000, "<|endoftext|>"]:
        ids = encoder.encode(text)
        assert ids.tolist() == other.encode_ordinary(text) and encoder.decode(ids).decode() == text


def test_edits_and_appends_equal_encoding_anew(ranks):
    vocabulary, draw = bpe.Vocabulary(ranks), random.Random(4)
    for _ in range(400):
        data = "".join(draw.choices("aabcdeéing tion", k=draw.randint(1, 200))).encode()
        start = draw.randint(0, len(data))
        end, new = draw.randint(start, min(len(data), start + 5)), b"ab"[:draw.randint(0, 2)]
        table = bpe.PrefixTokens(vocabulary, data[:7])
        table.append(data[7:])
        table.replace(start, end, new)
        assert table.ids() == vocabulary.merge(data[:start] + new + data[end:])


def test_documents_decode_to_their_text(odd_documents, no_documents):
    rows = bpe.tokenized(odd_documents).collect()
    assert sorted(row.decoded.decode() for row in rows) == sorted(row.text or "" for row in odd_documents.collect())
    assert bpe.with_token_ids(no_documents).count() == 0


def test_signatures_estimate_weighted_overlap():
    draw = random.Random(6)
    pairs = []
    for _ in range(400):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randint(5, 200))] * draw.randint(1, 3)
        other = [word if draw.random() > 0.04 else "new" for word in words] + words[:draw.randint(0, len(words))]
        pairs.append((" ".join(words), "\n".join(other)))
    first, second = (pa.array(side) for side in zip(*pairs))
    exact = np.array([sum((a & b).values()) / sum((a | b).values()) for a, b in ((shingles(x), shingles(y)) for x, y in pairs)])
    assert np.allclose(bagminhash.multiset_overlap(first, second), exact)
    error = np.asarray(bagminhash.estimated_overlap(bagminhash.signatures(first), bagminhash.signatures(second))) - exact
    assert abs(error.mean()) < 0.01 and error.std() < 0.06


def test_sketches_merge_and_compare(spark):
    words = [f"w{i}" for i in range(1200)]
    whole, half = " ".join(words), " ".join(words[:602])
    docs = spark.createDataFrame([(whole, half, " ".join(words[598:]), "", None, "Two  words", "two words")], "a string, b string, c string, d string, e string, f string, g string")
    sketch = {name: fingerprints.sketch(F.col(name)) for name in docs.columns}
    row = docs.select(
        (fingerprints.merge(sketch["b"], sketch["c"]) == sketch["a"]).alias("merged"),
        fingerprints.resemblance(sketch["a"], sketch["b"]).alias("half"),
        fingerprints.containment(sketch["b"], sketch["a"]).alias("contained"),
        fingerprints.distinct_shingles(sketch["a"]).alias("distinct"),
        fingerprints.resemblance(sketch["d"], sketch["e"]).alias("empty"),
        fingerprints.resemblance(sketch["a"], sketch["d"]).alias("nothing"),
        (sketch["f"] == sketch["g"]).alias("same")).first()
    assert row.merged and row.same and row.empty == 1 and row.nothing == 0
    assert abs(row.half - 0.5) < 0.15 and row.contained > 0.75 and abs(row.distinct / 1196 - 1) < 0.3
