"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash slots.  A document
belongs to the first virtual node clockwise of its slot; if that node's shard
is full, the document continues clockwise to the next node whose shard has
room.  Shard capacities add up to exactly the number of documents, so counts
differ by at most one, and only the overflow of full shards leaves home.

The walk around the ring needs only the number of documents at each virtual
node, a few thousand counts whatever the corpus size.  It yields, for each
node, which ranges of its documents go to which shard; the documents then
look up their range.  Documents of one node are ranked in cells of bounded
size, so no node is ever one task.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import documents
from eventide.session import materialize

SLOTS = 1 << 16
NODES_PER_SHARD = 128
#: Documents of one virtual node that are ranked in one window.
CELL_ROWS = 50_000


def ring_nodes(spark: SparkSession, shards: int, nodes_per_shard: int) -> DataFrame:
    """Virtual nodes with their slots: ``node, shard``, numbered clockwise.

    A node's slot depends only on its shard and replica number, so adding a
    shard leaves the nodes of the others where they are.
    """
    nodes = spark.range(shards * nodes_per_shard, numPartitions=1).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("replica"))
    clockwise = Window.orderBy("slot", "shard", "replica")
    return (nodes.withColumn("slot", F.pmod(F.xxhash64("shard", "replica", F.lit("node")), F.lit(SLOTS)))
            .select("slot", "shard", (F.row_number().over(clockwise) - 1).alias("node")))


def slot_nodes(nodes: DataFrame) -> DataFrame:
    """``slot, node`` for every slot of the ring: the first node at or after it."""
    first = nodes.groupBy("slot").agg(F.min("node").alias("node"))
    onward = Window.orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = nodes.sparkSession.range(SLOTS, numPartitions=1).withColumnRenamed("id", "slot")
    return (slots.join(first, "slot", "left")
            .select("slot", F.coalesce(F.min("node").over(onward), F.lit(0)).alias("node")))


def walk_ring(owners: list[int], counts: list[int], capacities: list[int]) -> list[dict]:
    """Ranges of each node's documents with the shard that takes them.

    ``owners[i]`` is the shard of node ``i`` and ``counts[i]`` its documents;
    nodes are in clockwise order.  Every shard first takes documents of its
    own nodes; what does not fit is carried clockwise.  Each range has the
    home ``node``, ``first`` and ``last`` rank in it, the ``shard``, and the
    ``start`` slot that its first document gets in the shard.
    """
    room, taken, ranges = list(capacities), [0] * len(capacities), []

    def take(shard: int, node: int, first: int, last: int) -> int:
        """Put as many of the range as fit into the shard; the rank after them."""
        end = min(last, first + room[shard] - 1)
        if end >= first:
            ranges.append({"node": node, "first": first, "last": end, "shard": shard, "start": taken[shard]})
            room[shard] -= end - first + 1
            taken[shard] += end - first + 1
        return end + 1

    left = [take(owners[node], node, 0, count - 1) for node, count in enumerate(counts)]
    carried: deque[tuple[int, int]] = deque()
    for step in range(2 * len(counts)):
        node = step % len(counts)
        while carried and room[owners[node]]:
            home, first = carried.popleft()
            first = take(owners[node], home, first, counts[home] - 1)
            if first < counts[home]:
                carried.appendleft((home, first))
        if step < len(counts) and left[node] < counts[node]:
            carried.append((node, left[node]))
    return ranges


def assign_shards(docs: DataFrame, key: Column, shards: int,
                  nodes_per_shard: int = NODES_PER_SHARD, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, gapless from 0 in each shard.

    ``docs`` should hold narrow columns only: it is written once to the shared
    checkpoint folder, which also fixes the order of equal keys.  Columns
    named ``shard`` or ``slot`` are replaced.  Null keys and repeated rows are
    placed like any others; an empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    nodes = materialize(ring_nodes(spark, shards, nodes_per_shard))
    homes = F.broadcast(slot_nodes(nodes).withColumnRenamed("slot", "ring_slot"))
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64(key).alias("hash"),
                       F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows.withColumn("ring_slot", F.pmod("hash", F.lit(SLOTS))).join(homes, "ring_slot")
                       .drop("ring_slot"))
    found = {r["node"]: r["count"] for r in rows.groupBy("node").count().collect()}
    owners = [r["shard"] for r in nodes.orderBy("node").collect()]
    counts = [found.get(node, 0) for node in range(len(owners))]
    total = sum(counts)
    capacities = [total // shards + (shard < total % shards) for shard in range(shards)]
    ranges = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(walk_ring(owners, counts, capacities))),
        "array<struct<node int, first long, last long, shard int, start long>>")))

    cells = max(1, -(-max(counts) // cell_rows))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("hash", "row"), F.lit(cells)) if cells > 1 else F.lit(0))
    before = Window.partitionBy("node").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("node", "cell").count()
               .select("node", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("node", "cell").orderBy("hash", "row")
    ranked = (rows.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["node", "cell"])
              .withColumn("rank", F.col("place") + F.col("offset")))
    placed = ranked.join(F.broadcast(ranges), "node").filter(F.col("rank").between(F.col("first"), F.col("last")))
    kept = [F.col("document").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document with its shard and its place there; shards hold equal numbers of rows.

    ``size`` is the text's UTF-8 length plus one, ``text_crc32`` its checksum
    (both of an empty text if it is null).  ``law`` names what the shards
    balance; ``grown_shard`` is null, since it only applies to shards that the
    key alone decides.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, F.col("doc_id"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
