"""Exact de-duplication with a heavy-hitter split.

A text that makes up a large share of a corpus (an error page, a licence)
would send all its copies to one task of an ordinary shuffle.  So the digests
are split first:

1. A Misra-Gries summary (Spark's frequent items) names every digest that may
   hold more than ``support`` of the rows, at most ``1 / support`` of them.
2. Those digests are counted exactly, with map-side partial aggregation, and
   the verified winners are broadcast: their copies are recognised, or
   removed, where they are read.
3. All other digests have few copies each and are shuffled as usual.

Texts are equal when they are identical; a null text counts as empty.  Of
equal texts the row with the largest id stays (a null id is the smallest; of
rows with the same id and text any one stays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import documents
from eventide.session import materialize

SUPPORT = 1 / 4096


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8 as 32 bytes; a null text is empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def frequent_winners(keyed: DataFrame, order: Column, support: float) -> DataFrame:
    """Frequent digests with their exact ``group_size`` and ``winner``, the largest ``order``.

    ``keyed`` has a ``digest`` column.  At most ``1 / support`` digests are
    returned (a few more if 64-bit hashes collide), so the result may be
    broadcast whatever the size of ``keyed``.
    """
    hashed = keyed.withColumn("hash", F.xxhash64("digest"))
    frequent = (hashed.select("hash").freqItems(["hash"], support)
                .select(F.explode("hash_freqItems").alias("hash")))
    return materialize(hashed.join(F.broadcast(frequent), "hash", "left_semi")
                       .groupBy("digest")
                       .agg(F.count(F.lit(1)).alias("group_size"), F.max(order).alias("winner")))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Only ids and
    digests are shuffled, never texts.  An empty table gives an empty result.
    """
    rows = materialize(docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")))
    order = F.struct("doc_id", "row")
    winners = frequent_winners(rows, order, support)
    frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumns({"group_size": F.count(F.lit(1)).over(group), "winner": F.max(order).over(group)}))
    return frequent.unionByName(rest).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                support: float = SUPPORT) -> DataFrame:
    """The documents without copies, with all their columns.

    Copies of frequent texts are removed before anything is shuffled.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(id_column).alias("id"),
                       text_digest(F.col(text_column)).alias("digest"))
    winners = frequent_winners(rows.select("id", "digest"), F.col("id"), support)
    frequent = (rows.join(F.broadcast(winners), "digest").filter(F.col("id").eqNullSafe(F.col("winner")))
                .select("digest", "document").dropDuplicates(["digest"]))
    latest = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    rest = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("place", F.row_number().over(latest)).filter("place = 1"))
    return frequent.select("document.*").unionByName(rest.select("document.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    return find_copies(documents(spark, folder))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
