"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated when it is
used up, as often as allowed.  A document's virtual finish time is the number
of words its source has sent up to its end, divided by the source's weight.
Serving documents in the order of these times gives every source words in
proportion to its weight at any moment; a source without words left drops
out, and the others share what it leaves.  The mix is cut at the virtual time
at which the budget is spent, and the document that a source is sending then
is cut there too, so each source gets its target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import documents
from eventide.operators.scan import Running, running

WEIGHTS = (3, 1, 2)
SHARE = 1.5
EPOCHS = 2
#: Blocks that a source's shuffled queue is summed in, so that no source is one task.
BLOCKS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """``source, source_size, weight, target`` from the ``size`` of documents by ``source``.

    Sources take ``weights`` in turn, ordered by code point with null last.
    Together they get ``share`` of all words; none gets more than ``epochs``
    times its own, and what it cannot use is shared by weight again.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (F.row_number().over(turn) - 1) % len(weights) + 1).alias("weight"))
    totals = totals.withColumns({"most": F.col("source_size") * F.lit(float(epochs)),
                                 "empty_at": F.col("source_size") * F.lit(float(epochs)) / F.col("weight")})
    # If the sources that run dry before this one have sent all they have, the others end at `end`.
    # The true end is the largest of these times at which the source itself is not yet dry.
    everything = Window.partitionBy()
    drying = Window.orderBy("empty_at", F.col("source").asc_nulls_last())
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    dry = F.coalesce(F.sum("most").over(drying.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sending = F.sum("weight").over(drying.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ends = totals.withColumn("end", (budget - dry) / sending)
    end = F.coalesce(F.max(F.when(F.col("end") <= F.col("empty_at"), F.col("end"))).over(everything),
                     F.max("empty_at").over(everything))
    return (ends.withColumn("end", end)
            .select("source", "source_size", "weight", F.least("most", F.col("weight") * F.col("end")).alias("target")))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id, source, ticket`` (the document's place in the shuffle,
    a hash of its id and text), ``size, source_size, target``, ``finish_time``
    of its first turn, ``lap_time`` until its next, and ``taken``, its words in
    the mix with repeats counted.  Null or blank texts have no words and take part with 0; null
    sources are one source.  The same rows give the same mix in any run.
    """
    text = F.col(text_column)
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        F.xxhash64(F.lit("mix"), id_column, text).alias("ticket"), word_count(text).alias("size"))
    queued = running(sized, ["source"], ["ticket"], F.shiftright("ticket", 64 - BLOCKS.bit_length() + 1),
                     [Running("sent", "sum", F.col("size"))])
    targets = source_targets(queued.select("source", "size"), weights, share, epochs)
    targets = targets.select(F.struct("source").alias("queue"), "source_size", "weight", "target")
    rows = queued.withColumn("queue", F.struct("source")).join(targets, "queue")
    before = F.col("sent") - F.col("size")
    whole = F.floor(F.col("target"))
    taken = sum((F.greatest(F.lit(0), F.least("size", whole - F.col("source_size") * turn - before))
                 for turn in range(epochs)), F.lit(0))
    return rows.select("doc_id", "source", "ticket", "size", "source_size", "target",
                       (F.col("sent") / F.col("weight")).alias("finish_time"),
                       (F.col("source_size") / F.col("weight")).alias("lap_time"), taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                    epochs: int = EPOCHS) -> DataFrame:
    """The mix itself: the documents in the order of their virtual finish times.

    A document stands in it as often as it is taken, with all its columns.
    The one document of a source that the budget cuts is kept whole if at
    least half of it is taken, so no text is cut.  Documents without words are
    not taken.
    """
    marks = mix(docs, id_column, text_column, source_column, weights, share, epochs)
    turns = (marks.filter("taken > 0").groupBy("ticket")
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("turns"),
                  F.min("finish_time").alias("finish_time"), F.max("lap_time").alias("lap_time"))
             .filter("turns > 0"))
    rows = docs.select(F.struct("*").alias("document"),
                       F.xxhash64(F.lit("mix"), id_column, F.col(text_column)).alias("ticket"))
    served = (rows.join(turns, "ticket").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
              .withColumn("finish_time", F.col("finish_time") + F.col("turn") * F.col("lap_time")))
    return served.orderBy("finish_time", "ticket").select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half corpus sizes takes of every document."""
    return mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken",
                                                "source", "finish_time")
