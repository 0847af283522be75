"""Near-duplicate classes from BagMinHash signatures, bands and exact overlaps.

1. Every text gets a signature of its multiset of five-word shingles; equal
   texts go on as one.
2. Texts that agree in a band of the signature share a bucket.  A bucket does
   not make all its pairs: each text in it is paired with the text that has
   most company in all buckets, as copies crowd around their original.
3. Pairs with similar signatures are verified on the whole texts.  Those with
   an overlap of at least 0.8 are links, and linked texts form a class.
4. Where a bucket still holds texts of several classes, two of them may be alike
   only to each other, as among many texts with one long common passage.  An
   exact search over all texts of such buckets finds every link between classes.
   It meets texts in shingles that are not frequent, which a common passage cannot crowd.

All groups are reduced by aggregates that combine before they are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bagminhash import estimated_overlap, multiset_overlap, shingle_elements, signatures
from eventide.llm.corpus import documents, limit_batches
from eventide.llm.exact_duplicates import text_digest
from eventide.session import materialize, run_folder

SIMILARITY = 0.8
#: How far below the wanted similarity an estimate may lie: five standard deviations.
MARGIN = 0.2
#: Groups with more than a share of one by this number of all rows are large; at most so many are.
LARGE_GROUPS = 2000
#: Rows of a key and a number, up to 20 MB, that are sent to all tasks rather than texts shuffled to them.
FEW_KEYS = 200_000
#: Texts among which frequent shingles are looked up, in how many of them such a shingle is, and the most that are noted.
SAMPLE_TEXTS, FREQUENT_IN, MOST_FREQUENT = 20_000, 3, 300_000


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to the one row of their group, which tells its ``size``.

    Groups that would crowd a task are few, whatever the number of rows, so they are sent to the rows.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.filter(F.col("size") > total / LARGE_GROUPS)
    return rows.join(F.broadcast(large), key).unionByName(
        rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups, key))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, node, size`` of all buckets with several nodes, from ``node, signature``."""
    bands = nodes.select("node", F.posexplode("signature").alias("band", "key"))
    bands = bands.select("node", F.xxhash64("band", "key").alias("bucket"))
    crowded = materialize(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    return materialize(with_group(bands, crowded, "bucket").repartition("node"))


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes to compare first, one for each node of a bucket."""
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    shared = shared.join(company, "node")
    centres = shared.groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("centre"))
    return (shared.join(centres, "bucket").filter("node <> centre")
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def unsettled_nodes(shared: DataFrame, components: DataFrame) -> DataFrame:
    """``node, component`` of the nodes in buckets that hold several components; the two of a bucket of two were compared."""
    named = (shared.filter("size > 2").select("bucket", "node").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return named.join(mixed, "bucket", "left_semi").select("node", "component").distinct()


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that are in several texts of a bounded sample, the most frequent last."""
    share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))
    found = (texts.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30))
             .select(F.explode(F.arrow_udf(shingle_elements, "array<bigint>")("text")).alias("element"))
             .groupBy("element").agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") >= FREQUENT_IN)
             .orderBy(F.col("texts").desc(), "element").limit(MOST_FREQUENT).select("element").toPandas())
    return found["element"].to_numpy("int64")[::-1]


def pairs_across(texts: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a < b`` with all that are similar and in different components, from ``node, component, text``.

    The shingles of all texts are put in one order, frequent ones last.  Texts
    of ``m`` and ``n`` shingles that are similar share at least
    ``s / (1 + s) * (m + n)`` of them, so the first one that they share stands
    so early in both that as many can follow.  Only those first shingles, about
    a fifth of a text, leave the function that makes them.  Which shingles
    count as frequent only changes how many pairs meet, never which similar ones do.
    """
    frequent = frequent_shingles(texts)
    known, rank = np.sort(frequent), np.argsort(frequent) + 1

    def first_shingles(batch: pa.Array) -> pa.Array:
        """The size of each text and its first shingles in the common order."""
        elements = shingle_elements(batch)
        ends, values = elements.offsets.to_numpy(), elements.values.to_numpy()
        at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
        late = np.where(known[at] == values, rank[at], 0) if len(known) else np.zeros(len(values), "int64")
        order = np.lexsort((values, late, np.repeat(np.arange(len(batch)), np.diff(ends))))
        sizes = np.diff(ends)
        kept = np.minimum(sizes, np.floor((1 - similarity) * sizes + 1e-6).astype("int64") + 1)
        place = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)
        first = values[order][np.repeat(ends[:-1], kept) + place]
        return pa.StructArray.from_arrays([pa.array(sizes.astype("int32")), pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(kept)].astype("int32")), pa.array(first))], ["size", "first"])

    rows = texts.select("node", "component", F.arrow_udf(first_shingles, "struct<size:int,first:array<bigint>>")("text").alias("of"))
    # How many shingles can follow, the shared one included; the margin is for rounding.
    larger = materialize(rows.select("node", "component", "of.size", F.posexplode("of.first").alias("place", "element"))
                         .select("element", "node", "component", "size", (F.col("size") - F.col("place") + 1e-6).alias("follow")))
    share = similarity / (1 + similarity)
    smaller = larger.filter(F.col("follow") >= 2 * share * F.col("size"))
    x, y = larger.alias("x"), smaller.alias("y")
    return (x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.component") != F.col("y.component"))
                   & (F.struct("y.size", "y.node") < F.struct("x.size", "x.node"))
                   & (F.least("x.follow", "y.follow") >= share * (F.col("x.size") + F.col("y.size"))))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def written(df: DataFrame) -> DataFrame:
    """``df`` from a table in the shared folder.

    Unlike a checkpoint, it has its true size, not a product of the sizes of all that was joined for it.
    """
    path = run_folder(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(keys: DataFrame) -> DataFrame:
    """A written table of narrow rows, to be sent to the other side of a join if it is small, and shuffled if not."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``a, b`` links; a component is named by one of its nodes.

    Each round draws an order of the nodes and lets every node join the first
    one among its neighbours and itself.  Links within what has joined are
    dropped, so few are left after a round, and none after a number of rounds
    that grows with the logarithm of their number.
    """
    edges = written(links.select("a", "b"))
    names = written(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")))
    turn = 0
    while not edges.isEmpty():
        drawn = lambda node: F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("node"))
        ends = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = written(ends.groupBy("a").agg(F.min(drawn("b")).alias("first"))
                             .select(F.col("a").alias("node"), F.least("first", drawn("a"))["node"].alias("to")))
        edges = written(edges.join(joined.toDF("a", "from"), "a").join(joined.toDF("b", "to"), "b").filter("from <> to")
                            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct())
        names = written(names.join(joined.toDF("component", "to"), "component", "left")
                            .select("node", F.coalesce("to", "component").alias("component")))
        turn += 1
    return names


def merged_components(across: DataFrame, named: DataFrame) -> DataFrame:
    """``component, whole`` for components that ``across`` links, given ``node, component`` of the linked nodes."""
    names = named.select("node", "component")
    between = (across.join(names.toDF("a", "from"), "a").join(names.toDF("b", "to"), "b")
               .select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
    return connected_components(between).toDF("component", "whole")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its class.

    Returns ``doc_id, class_id, class_size, links, kept, text_sha256``.  The
    document with the largest id of a class stays (``kept``) and names it; of
    rows with equal ids and texts one stays.  ``links`` counts the
    links of the document's text that were verified; within a class, these are
    not all that exist.  Null and blank texts have no
    words and form one class; a text that is like no other is its own class.
    """
    limit_batches(docs.sparkSession)
    text = F.col(text_column)
    rows = materialize(docs.select(
        F.col(id_column).alias("doc_id"), text_digest(text).alias("digest"),
        F.arrow_udf(signatures, "array<bigint>")(text).alias("signature"), F.monotonically_increasing_id().alias("row")))
    nodes = materialize(rows.groupBy("digest").agg(F.min("signature").alias("signature"), F.min("row").alias("node")))
    signed = nodes.select("node", "signature")

    def promising(pairs: DataFrame) -> DataFrame:
        return materialize(
            pairs.join(signed.toDF("a", "signature_a"), "a").join(signed.toDF("b", "signature_b"), "b")
            .filter(F.arrow_udf(estimated_overlap, "double")("signature_a", "signature_b") >= similarity - MARGIN)
            .select("a", "b"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        """The text of each wanted node; copies of a frequent text fall together before the shuffle."""
        digests = written(nodes.join(wanted, "node").select("digest", "node"))
        return materialize(docs.select(text_digest(text).alias("digest"), text.alias("text")).join(sent_if_few(digests), "digest")
                           .groupBy("node").agg(F.first("text").alias("text")))

    def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return materialize(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                           .filter(F.arrow_udf(multiset_overlap, "double")("text_a", "text_b") >= similarity)
                           .select("a", "b"))

    shared = shared_buckets(signed)
    pairs = promising(candidate_pairs(shared))
    links = verified(pairs, texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    components = connected_components(links)
    unsettled = materialize(unsettled_nodes(shared, components))
    merged = None
    if not unsettled.isEmpty():
        texts = texts_of(unsettled.select("node"))
        across = verified(promising(pairs_across(texts.join(unsettled, "node"), similarity)), texts)
        if not across.isEmpty():
            links = links.unionByName(across)
            merged = merged_components(across, unsettled)

    components = nodes.select("node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if merged is not None:
        components = (components.join(merged, "component", "left")
                      .select("node", F.coalesce("whole", "component").alias("component")))
    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    classes = (nodes.select("digest", "node").join(components, "node").join(counts, "node", "left")
               .select("digest", "component", F.coalesce("links", F.lit(0)).alias("links")))
    members = materialize(rows.drop("signature").join(classes, "digest"))
    heads = materialize(members.groupBy("component").agg(F.max(F.struct("doc_id", "row")).alias("head"), F.count(F.lit(1)).alias("size")))
    return with_group(members, heads, "component").select(
        "doc_id", F.col("head.doc_id").alias("class_id"), F.col("size").alias("class_size"), F.col("links").cast("long").alias("links"),
        (F.col("row") == F.col("head.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """The documents with all their columns, one of each near-duplicate class."""
    keys = (near_duplicate_classes(docs, id_column, text_column, similarity)
            .groupBy(F.struct("doc_id", "text_sha256").alias("key")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")))
    # Most documents stay, so the few that do not are looked up.
    keys = written(keys.filter("NOT kept OR rows > 1"))
    dropped, repeated = keys.filter("NOT kept").select("key"), keys.filter("kept").select("key")
    rows = docs.select(F.struct("*").alias("document"), F.struct(
        F.col(id_column).alias("doc_id"), F.lower(F.hex(text_digest(F.col(text_column)))).alias("text_sha256")).alias("key"))
    if repeated.isEmpty():
        return rows.join(sent_if_few(dropped), "key", "left_anti").select("document.*")
    # Only rows that are there several times, by id and text, are shuffled to keep one of them.
    return (rows.join(sent_if_few(keys.select("key")), "key", "left_anti")
            .unionByName(rows.join(sent_if_few(repeated), "key", "left_semi").dropDuplicates(["key"])).select("document.*"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, folder))
