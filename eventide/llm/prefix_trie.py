"""The prefix trie of conversations, built from adaptive radix trees.

Conversations that begin with the same turns share work: a model has to read
the common turns only once.  The trie has a node for every distinct sequence of
first turns and says how many conversations share it.

Each turn becomes an id of fixed width, big-endian: the length of its text and
a digest of its role and text.  A conversation is the string of its ids.  Equal
conversations count as one string with a weight, so a very common one is one
row.  The strings are range-partitioned, and each task builds the radix tree of
its range.  Such a tree branches at bytes and skips over bytes without a
branch; only where a turn ends does it yield a node.

All figures of a node are sums or minima over the strings below it.  A task
knows how far its first and last string agree with those of its neighbours, so
a node that lies in several ranges is counted as new in one of them only, and
the parts of such nodes are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

#: Bytes of a turn's id: the length of its text, then a digest.
LENGTH_BYTES, DIGEST_BYTES = 4, 16
WIDTH = LENGTH_BYTES + DIGEST_BYTES
#: Branches up to which a node lists them, and up to which it keeps an index of bytes.
LISTED, INDEXED = 16, 48
NODES_PER_BATCH = 10_000
IDS_PER_BLOCK = 4096

_FIGURES = "n_convs long, n_children long, n_leaves long, saved long"
_NODE = f"depth long, conv_id long, parent_conv_id long, end_id long, {_FIGURES}, path binary, parent_path binary"


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn in hexadecimal; a null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    return F.concat(F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"), F.substring(digest, 1, 2 * DIGEST_BYTES))


class RadixNode:
    """A node of an adaptive radix tree with the strings that pass through it.

    ``label`` holds the bytes that lead here from the node above.  Branches
    are a list with their bytes beside it; from ``LISTED`` on an index by byte
    into the list; from ``INDEXED`` on one place for every byte.
    """
    __slots__ = ("label", "bytes", "branches", "weight", "first", "end")

    def __init__(self, label: bytes, weight: int = 0, first: int | None = None, end: int | None = None):
        self.label, self.weight, self.first, self.end = label, weight, first, end
        self.bytes, self.branches = bytearray(), []

    def branch(self, byte: int) -> RadixNode | None:
        if len(self.branches) <= LISTED:
            at = self.bytes.find(byte)
            return self.branches[at] if at >= 0 else None
        if len(self.branches) <= INDEXED:
            at = self.bytes[byte]
            return self.branches[at - 1] if at else None
        return self.branches[byte]

    def add(self, byte: int, node: RadixNode) -> None:
        """Set the branch of a byte; the layout grows when it is full."""
        count = len(self.branches)
        if count > INDEXED:
            self.branches[byte] = node
            return
        if count == INDEXED:
            self.branches, self.bytes = [self.branch(b) for b in range(256)], bytearray()
            self.branches[byte] = node
            return
        if count == LISTED:
            index = bytearray(256)
            for at, listed in enumerate(self.bytes, 1):
                index[listed] = at
            self.bytes = index
        self.branches.append(node)
        if count >= LISTED:
            self.bytes[byte] = count + 1
        else:
            self.bytes.append(byte)

    def replace(self, byte: int, node: RadixNode) -> None:
        """Put another node in the place of a branch."""
        at = self.bytes.find(byte) if len(self.branches) <= LISTED else self.bytes[byte] - 1 if self.bytes else byte
        self.branches[at] = node

    def in_order(self) -> list[RadixNode]:
        return sorted((node for node in self.branches if node), key=lambda node: node.label[0])


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: RadixNode, key: bytes, weight: int, first: int) -> None:
    """Add a string that the tree does not hold yet."""
    node, at = root, 0
    while True:
        node.weight, node.first = node.weight + weight, first if node.first is None else min(node.first, first)
        if at == len(key):
            node.end = first
            return
        below = node.branch(key[at])
        if below is None:
            node.add(key[at], RadixNode(key[at:], weight, first, first))
            return
        same = common_length(below.label, key[at:at + len(below.label)])
        if same < len(below.label):
            upper = RadixNode(below.label[:same], below.weight, below.first)
            node.replace(key[at], upper)
            below.label = below.label[same:]
            upper.add(below.label[0], below)
            below = upper
        node, at = below, at + same


def path_digests(key: bytes, turns: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``turns`` turns of a string."""
    running, found = hashlib.sha256(), []
    for end in range(0, turns * WIDTH + 1, WIDTH):
        running.update(key[max(end - WIDTH, 0):end])
        found.append(running.digest())
    return found


def trie_nodes(root: RadixNode, first: bytes, last: bytes, behind: int, ahead: int) -> Iterator[tuple]:
    """Rows of ``_NODE`` for every place where a turn ends.

    ``first`` and ``last`` are the outermost strings of the tree.  The range
    before shares ``behind`` turns with the one and the range after ``ahead``
    turns with the other (-1 if there is no such range); nodes up to there get a
    path, by which their parts are put together.
    """
    low, high = path_digests(first, behind), path_digests(last, ahead)

    def path(depth: int, lowest: bool, highest: bool) -> bytes | None:
        return low[depth] if lowest and depth <= behind else high[depth] if highest and depth <= ahead else None

    # From the top down: where nodes stand, and the first conversation and path of the turn above them.
    placed, key, waiting = [], bytearray(), [(root, 0, (None, None), True, True, 0)]
    while waiting:
        node, above, parent, lowest, highest, upper = waiting.pop()
        key[above:] = node.label
        depths = range(len(key) // WIDTH, above // WIDTH if node is not root else -1, -1)
        lengths = [int.from_bytes(key[(depth - 1) * WIDTH:][:LENGTH_BYTES], "big") if depth else 0 for depth in depths]
        own = (node.first, path(depths[0], lowest, highest)) if depths else parent
        below, place = node.in_order(), len(placed)
        placed.append((node, parent, lowest, highest, upper, depths, lengths))
        waiting += [(child, len(key), own, lowest and child is below[0], highest and child is below[-1], place)
                    for child in below]
    # From the bottom up: children, leaves and saved characters.
    sums = [[0, 0, 0] for _ in placed]
    for place in range(len(placed) - 1, -1, -1):
        node, parent, lowest, highest, upper, depths, lengths = placed[place]
        children, leaves, saved = sums[place]
        for depth, length in zip(depths, lengths):
            new = not (lowest and depth <= behind)
            end = node.end if depth == depths[0] else None
            if not node.branches and depth == depths[0]:
                leaves = int(not (highest and depth <= ahead))
            saved += (node.weight - new) * length
            above = parent if depth == depths[-1] else (node.first, path(depth - 1, lowest, highest))
            yield (depth, node.first, above[0], end, node.weight, children, leaves, saved, path(depth, lowest, highest), above[1])
            children = int(new)
        if place:
            sums[upper] = [total + part for total, part in zip(sums[upper], (children, leaves, saved))]


def _tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each range of strings."""
    ranges: dict[int, list] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            ranges.setdefault(row[0], []).append(row[1:])
    for rows in ranges.values():
        root = RadixNode(b"")
        for key, weight, first, _, _ in rows:
            insert(root, key, weight, first)
        outermost = min(row[0] for row in rows), max(row[0] for row in rows)
        nodes = trie_nodes(root, *outermost, *rows[0][3:])
        while found := list(islice(nodes, NODES_PER_BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*found), [pa.int64()] * 8 + [pa.binary()] * 2)],
                [field.split()[0] for field in _NODE.split(", ")])


def conversation_keys(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                      text_column: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, key``: the turns of every conversation as one string of ids.

    Turns are ordered by number, null first; those with equal numbers by
    their ids, and a repeated row is a turn of its own.  ``conversations``
    may name further conversations, which have no turns.  Rows without a
    conversation id are left out.
    """
    rows = turns.select(F.col(id_column).alias("conv_id"), F.struct(
        F.col(turn_column).alias("turn"), turn_id(F.col(role_column), F.col(text_column)).alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).alias("conv_id")), allowMissingColumns=True)
    return (rows.filter("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["id"], "")).alias("key")))


def prefix_trie(keys: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conv_id, key``.

    ``conv_id`` is the smallest conversation that begins with the node's
    turns and ``depth`` their number; together they name the node.
    ``parent_conv_id`` is that of the node one turn up (null for the root).
    ``n_convs`` conversations pass through it, ``end_id`` is the smallest of
    those that end there (null if none does).  ``n_children`` nodes are one turn
    deeper, ``n_leaves`` nodes below it, or itself, have none.  ``saved`` sums over the
    node and all below it the characters of their last text, once for each conversation
    beyond the first.  Without conversations there are no nodes.
    """
    strings = keys.groupBy("key").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("first"))
    ranged = materialize(strings.repartitionByRange("key").withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")  # one row per range
    turns_shared = F.arrow_udf(_turns_shared, "int")
    ends = (ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
            .select("part", turns_shared(F.lag("high").over(order), "low").alias("behind"),
                    turns_shared("high", F.lead("low").over(order)).alias("ahead")))
    nodes = materialize(ranged.join(F.broadcast(ends), "part").select("part", "key", "weight", "first", "behind", "ahead")
                        .mapInArrow(_tree_nodes, _NODE))
    figures = [field.split()[0] for field in _FIGURES.split(", ")]
    parts = nodes.filter("path IS NOT NULL").groupBy("path").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("end_id").alias("end_id"),
        *[F.sum(name).alias(name) for name in figures], F.first("parent_path").alias("parent_path"))
    parts = materialize(parts)
    columns = ["conv_id", "depth", "parent_conv_id", "end_id", *figures]
    joined = (nodes.filter("path IS NULL AND parent_path IS NOT NULL").drop("path", "parent_conv_id")
              .unionByName(parts.drop("path"))
              .join(parts.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id")),
                    "parent_path", "left"))
    return nodes.filter("path IS NULL AND parent_path IS NULL").select(columns).unionByName(joined.select(columns))


def _turns_shared(first: pa.Array, second: pa.Array) -> pa.Array:
    """How many first turns two strings share; -1 if one is null."""
    return pa.array([-1 if a is None or b is None else common_length(a, b) // WIDTH
                     for a, b in zip(first.to_pylist(), second.to_pylist())], pa.int32())


def ending_ids(keys: DataFrame) -> DataFrame:
    """``end_id, ids_sha256``: conversations that are equal, by the smallest, with a digest of their ids.

    The digest is that of all ids in ascending order, joined by commas.  A
    digest has to be read in order, so ids are joined in blocks of bounded
    size first, and one task hashes a stream of blocks, holding one at a time.
    """
    blocks = (keys.groupBy(F.sha2("key", 256).alias("string"), F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block"))
              .agg(F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (blocks.repartition("string").sortWithinPartitions("string", "block").select("string", "first", "ids")
            .mapInArrow(_hash_streams, "end_id long, ids_sha256 string"))


def _hash_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    streams = groupby(rows, key=lambda row: row[0])

    def hashed() -> Iterator[tuple[int, str]]:
        for _, blocks in streams:
            _, first, ids = next(blocks)
            running = hashlib.sha256(ids.encode())
            for _, _, ids in blocks:
                running.update(f",{ids}".encode())
            yield first, running.hexdigest()

    found = hashed()
    while some := list(islice(found, NODES_PER_BATCH)):
        first, digests = zip(*some)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(digests)], ["end_id", "ids_sha256"])
