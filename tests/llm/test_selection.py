"""Exact and near duplicates, shards and source mixes against brute force."""

from __future__ import annotations

import collections
import random

import pytest

from eventide.llm import exact_duplicates, mixing, near_duplicates, sharding
from tests.conftest import duck_rows, duck_views, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_copies_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    expected, _ = duck_rows(duck_views(folder), exact_duplicates.DOCUMENT_COPIES_SQL)
    assert spark_rows(exact_duplicates.document_copies(spark, folder)) == expected


def test_frequent_and_rare_copies_agree(spark):
    """A text with a third of the rows goes through the broadcast, the others through the shuffle."""
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 4}") for i in range(3000)]
    found = exact_duplicates.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), support=0.05).collect()
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_dropping_copies_keeps_one_row_and_all_columns(odd_documents, no_documents):
    for drop in (exact_duplicates.drop_copies, near_duplicates.drop_near_duplicates):
        left = drop(odd_documents)
        assert left.columns == odd_documents.columns
        texts = [row.text or "" for row in left.collect()]
        assert len(texts) == len(set(texts))
        assert drop(no_documents).count() == 0
    assert exact_duplicates.drop_copies(odd_documents).count() == 6


def test_shards_hold_equal_numbers_without_gaps(spark, odd_documents, no_documents):
    docs = spark.range(1003).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id", "id AS shard")
    rows = sharding.assign_shards(docs, docs.doc_id, 8, cell_rows=3).collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.assign_shards(odd_documents.select("doc_id"), odd_documents.doc_id, 4).count() == odd_documents.count()
    assert sharding.assign_shards(no_documents.select("doc_id"), no_documents.doc_id, 4).count() == 0


def test_ring_walk_carries_only_the_overflow_clockwise():
    ranges = sharding.walk_ring([0, 1, 0, 2], [5, 1, 1, 0], [3, 2, 2])
    assert sum(r["last"] - r["first"] + 1 for r in ranges) == 7
    home = {r["node"]: r["last"] + 1 for r in ranges if r["first"] == 0}
    assert home == {0: 3, 1: 1, 2: 1} and {r["shard"] for r in ranges if r["node"] == 2} == {2}


def test_another_shard_moves_few_documents(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, docs.doc_id, n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 4000 * 0.35


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sources_get_their_target(spark, data_root, name):
    rows = mixing.source_mix(spark, f"{data_root}/{name}").collect()
    taken, target = collections.Counter(), {}
    for row in rows:
        assert row.taken <= 2 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert all(abs(taken[source] - target[source]) <= 1 for source in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(row.size for row in rows))


def test_mix_of_odd_rows(odd_documents, no_documents):
    assert {row.size for row in mixing.mix(odd_documents).filter("doc_id = 5").collect()} == {0}
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mixed_documents(no_documents).count() == 0
    assert spark_rows(mixing.mix(odd_documents)) == spark_rows(mixing.mix(odd_documents.repartition(3)))


def shingles(text: str) -> collections.Counter:
    words = text.lower().split()
    return collections.Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_duplicate_classes_match_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.randint(30, 90))]
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = f"e{draw.randrange(900)}"
    counts = [shingles(text) for text in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(counts):
        for j, b in enumerate(counts[:i]):
            if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                label = [label[i] if x == label[j] else x for x in label]
    classes = collections.defaultdict(list)
    for i, name in enumerate(label):
        classes[name].append(i)
    expected = {i: max(members) for members in classes.values() for i in members}
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id: row.class_id for row in found.collect()} == expected


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    """Made-up texts: 85 % of each is the same passage, and each is alike to one other only."""
    passage = " ".join(f"p{i}" for i in range(170))
    texts = [" ".join([passage, *(f"s{pair}-{i}" for i in range(9)), *(f"o{pair}-{side}-{i}" for i in range(21))])
             for pair in range(150) for side in range(2)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id: row.class_id for row in found.collect()} == {i: i | 1 for i in range(300)}
