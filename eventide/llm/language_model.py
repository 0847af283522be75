"""Log-probabilities of texts under an n-gram model of the whole corpus.

The model is a weighted automaton.  Its states are the word sequences that the
training texts hold, and a state has an arc for every word that followed it
there.  For any other word it has a failure arc to the state without its first
word, at a cost.  A text's score adds up the logarithms on its way.  The state
after a word is the longest known sequence that ends there, so all words of a
block are read at once, from arrays.

The probability of a word after a sequence is its share of what followed the
sequence, mixed with its probability after the shorter sequence, which counts
like ``prior`` further observations.  Single words have one more observation
than they had, and one such is left for unknown words.

The model of a large corpus fits no machine.  So texts are dealt to blocks of
bounded size.  A block lists its distinct n-grams with their counts, the lists
are cut by ranges of hashes, each range adds its counts up over all blocks,
and the totals go back to the blocks.  Each block then builds the part of the
automaton that its own texts pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.corpus import documents

#: Words in an n-gram at most, and the weight of the shorter sequence's probability.
ORDER, PRIOR = 2, 200.0
#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
#: Stands for the end of a text; no word holds a space.
END = np.uint64(xxh64_intdigest(b" "))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The lowest bits of an n-gram's hash hold its length less 1.
_LENGTH = np.uint64(3)


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers with as few bytes each as the largest needs, all first bytes first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view("uint8").reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    values = np.zeros(((len(data) - 1) // data[0], 8), "uint8")
    values[:, :data[0]] = np.frombuffer(data, "uint8", offset=1).reshape(data[0], -1).T
    return values.view("<u8").ravel()


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and the place of each text's first one."""
    hashes, sizes = [], []
    for text in texts:
        words = (text.as_py() or "").encode().lower().split()
        hashes += [np.fromiter(map(xxh64_intdigest, words), "uint64", len(words)), END[None]]
        sizes.append(len(words) + 1)
    return np.concatenate(hashes), np.cumsum([0, *sizes[:-1]])


def ngrams_of(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places where an n-gram ends and the n-grams' hashes."""
    place = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.r_[starts, len(tokens)]))
    found, hashes = [], tokens
    for length in range(order):
        ends = np.flatnonzero(place >= length)
        found.append((ends, hashes[ends] & ~_LENGTH | np.uint64(length)))
        hashes = np.r_[np.uint64(0), ((hashes ^ (hashes >> np.uint64(29))) * _ODD)[:-1]] + tokens
    return found


def distinct_ngrams(ngrams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The distinct hashes of all lengths in order."""
    hashes = np.sort(np.concatenate([hashes for _, hashes in ngrams]))
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]]


def places_among_distinct(ngrams: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each length, the places of its n-grams among all distinct ones, counted from 1."""
    hashes = np.concatenate([hashes for _, hashes in ngrams])
    order = np.argsort(hashes)
    hashes = hashes[order]
    places = np.empty(len(hashes), "int64")
    places[order] = np.cumsum(np.r_[True, hashes[1:] != hashes[:-1]])
    return np.split(places, np.cumsum([len(ends) for ends, _ in ngrams])[:-1])


class BackoffAutomaton:
    """The states and arcs that some texts pass through.

    ``entries`` holds for each length the places of the texts' n-grams among
    the ``counts``, and ``ends`` the tokens at which they end.  State 0 has read
    nothing; any other state is an n-gram, and so is an arc: the state's words
    and the one that it reads.  Both have the n-gram's place as their number.
    """

    def __init__(self, ends: list[np.ndarray], entries: list[np.ndarray], counts: np.ndarray, tokens: int, types: int, prior: float):
        size = len(counts) + 1
        self.failure, self.penalty, self.words = np.zeros(size, "int64"), np.zeros(size), np.zeros(size, "int8")
        #: The state after each token: the longest known n-gram that ends there and can be continued.
        self.reached = np.zeros(len(entries[0]), "int64")
        #: For each length of a state, the arc from it that reads each token, or 0.
        self.arcs = []
        chance, at = np.zeros(size), np.zeros(len(entries[0]), "int64")
        for length, (end, entry) in enumerate(zip(ends, entries)):
            if length:
                seen = counts[entry - 1] > 0
                end, entry = end[seen], entry[seen]
            # One occurrence of each n-gram tells what precedes its last word, and the n-gram without its first word.
            occurrence = np.full(size, -1)
            occurrence[entry] = end
            gram = np.flatnonzero(occurrence >= 0)
            end_of, known = occurrence[gram], counts[gram - 1]
            shorter = at[end_of]
            if length:
                chance[gram] = (known + prior * chance[shorter]) / (counts[at[end_of - 1] - 1] + prior)
            else:
                chance[gram] = (known + 1) / (tokens + types + 1)
            if length + 1 < len(entries):
                self.failure[gram], self.penalty[gram], self.words[gram] = shorter, np.log10(prior / (known + prior)), length + 1
                self.reached[end] = np.where(counts[entry - 1] > 0, entry, 0)
            at = np.zeros(len(at), "int64")
            at[end] = entry
            self.arcs.append(at)
        self.weights = np.log10(np.maximum(chance, 1e-300))

    def scores(self, starts: np.ndarray) -> np.ndarray:
        """The log-probability of each text, added up from left to right.

        The state before every token is known, so all tokens are read at once.
        """
        state = np.r_[0, self.reached[:-1]]
        state[starts] = 0
        order, unread = len(self.arcs), np.arange(len(state))
        steps = np.zeros((len(state), order))
        for length in reversed(range(order)):
            arc = self.arcs[length][unread]
            steps[unread[arc > 0], -1] = self.weights[arc[arc > 0]]
            unread = unread[arc == 0]
            failed = unread[self.words[state[unread]] == length]
            steps[failed, order - 1 - length] = self.penalty[state[failed]]
            state[failed] = self.failure[state[failed]]
        return np.array([np.cumsum(text)[-1] for text in np.split(steps, starts[1:])])


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                order: int = ORDER, prior: float = PRIOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log-probability of every text under a model of those for which ``training`` holds.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words between ASCII white space, with A to Z in lower case, and one end
    per text, which is all that null and blank texts have.  ``n_known`` of
    them occur in the ``train_tokens`` tokens of the training texts.
    ``base_score`` is the log-probability by single words, ``score`` by the
    automaton, both to base 10.  ``order`` is at most 4.  A null ``training``
    counts as false.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    bits = max(1, (blocks - 1).bit_length())
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def listed(block: pa.Table) -> pa.Table:
        """The distinct n-grams of a block, cut by ranges, with their counts in its training texts."""
        tokens, starts = tokens_of(block["text"])
        ngrams = ngrams_of(tokens, starts, order)
        learned = np.repeat(block["training"].to_numpy(), np.diff(np.r_[starts, len(tokens)]))
        distinct = distinct_ngrams(ngrams)
        found = np.sort(np.concatenate([hashes[learned[ends]] for ends, hashes in ngrams]))
        counts = np.searchsorted(found, distinct, "right") - np.searchsorted(found, distinct, "left")
        limits = np.r_[np.searchsorted(distinct, np.arange(1 << bits).astype("uint64") << np.uint64(64 - bits)), len(distinct)]
        filled = np.flatnonzero(np.diff(limits))
        parts = [slice(limits[part], limits[part + 1]) for part in filled]
        return pa.table({"part": pa.array(filled, pa.int64()), "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
                         "ngrams": pa.array([pack(np.diff(distinct[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
                         "counts": pa.array([pack(counts[part]) for part in parts], pa.binary())})

    def added(part: pa.Table) -> pa.Table:
        """The totals of each block's n-grams in one range; the first row says how many words and kinds of words it has."""
        lists = [np.cumsum(unpack(data.as_py()), dtype="uint64") for data in part["ngrams"]]
        distinct, place = np.unique(np.concatenate(lists), return_inverse=True)
        totals = np.bincount(place, np.concatenate([unpack(data.as_py()) for data in part["counts"]]), len(distinct)).astype("uint64")
        words = totals[distinct & _LENGTH == 0]
        rest = [0] * (len(lists) - 1)
        return pa.table({"part": part["part"], "block": part["block"],
                         "totals": pa.array([pack(totals[own]) for own in np.split(place, np.cumsum([*map(len, lists)])[:-1])], pa.binary()),
                         "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
                         "types": pa.array([int((words > 0).sum()), *rest], pa.int64())})

    def scored(block: pa.Table, totals: pa.Table) -> pa.Table:
        """The scores of a block's texts."""
        tokens, starts = tokens_of(block["text"])
        ngrams = ngrams_of(tokens, starts, order)
        totals = totals.sort_by("part")
        counts = np.concatenate([unpack(data.as_py()) for data in totals["totals"]]).astype("int64")
        all_tokens, all_types = totals["all_tokens"][0].as_py(), totals["all_types"][0].as_py()
        entries = places_among_distinct(ngrams)
        automaton = BackoffAutomaton([ends for ends, _ in ngrams], entries, counts, all_tokens, all_types, prior)
        sizes, known = np.diff(np.r_[starts, len(tokens)]), counts[entries[0] - 1]
        base = np.log10((known + 1) / (all_tokens + all_types + 1))
        return pa.table({"doc_id": block["doc_id"], "training": block["training"], "n_tokens": sizes,
                         "n_known": np.add.reduceat((known > 0).astype("int64"), starts),
                         "train_tokens": np.full(len(sizes), all_tokens), "base_score": np.add.reduceat(base, starts),
                         "score": automaton.scores(starts)})

    lists = dealt.groupBy("block").applyInArrow(listed, "part long, block long, ngrams binary, counts binary")
    totals = lists.groupBy("part").applyInArrow(added, "part long, block long, totals binary, tokens long, types long")
    corpus = totals.agg(F.sum("tokens").alias("all_tokens"), F.sum("types").alias("all_types"))
    sent = totals.select("part", "block", "totals").crossJoin(F.broadcast(corpus))  # one row
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        scored, f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def is_held_out(doc_id: Column) -> Column:
    """Every seventh document, by a hash of its id, is kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    found = score_texts(documents(spark, folder), ~is_held_out(F.col("doc_id")))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
