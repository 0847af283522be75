"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

Byte-pair encoding has a useful property: the encoding of a text, cut after
any of its tokens, is the encoding of the text up to there.  So each byte
prefix of a piece of text has exactly one possible last token, namely the
one that stays apart from the last token of the prefix before it.  Storing
that token for each prefix gives

* encoding in time linear in the length of a piece, also for a piece of a
  million letters without a space;
* exact appends: a longer text only adds prefixes;
* cheap edits: after a changed place the table is computed anew only until it
  agrees with the old one over the length of the longest token.

The ids equal those of plain rank-by-rank merging.  Vocabularies are files of
``<base64 token> <rank>`` lines, read once by the driver and broadcast.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import documents, limit_batches

#: Pieces of text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Half of the encoded pieces that a Python worker remembers, and the length of the longest.
CACHED_PIECES, CACHED_LENGTH = 300_000, 32
#: Pairs of tokens that a Python worker remembers at most.
CACHED_PAIRS = 1_000_000
#: Stands for the token before the first one.
START = -1
#: Two tokens are one integer, the left one above so many bits.
PAIR_BITS = 32
#: Bytes at the end of a prefix that bound how long its last token can be.
ENDING = 4


class Vocabulary:
    """Tokens by id and ids by token, with the two parts that each token was merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: By the last bytes of a token, the length of the longest one that ends so.
        self.longest_ending: dict[bytes, int] = {}
        for token in ranks:
            if len(token) >= ENDING:
                self.longest_ending[token[-ENDING:]] = max(len(token), self.longest_ending.get(token[-ENDING:], 0))
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.apart: dict[int, bool] = {}

    def merge(self, data: bytes, below: float = float("inf")) -> list[int]:
        """Plain byte-pair encoding with the merges of a rank under ``below``."""
        pieces = [data[i:i + 1] for i in range(len(data))]
        while len(pieces) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if rank >= below:
                break
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return [self.ranks[piece] for piece in pieces]

    def merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives this one; None for a byte, and for a token no merge gives."""
        if token not in self.parts:
            data = self.tokens[token]
            parts = self.merge(data, token) if len(data) > 1 else []
            self.parts[token] = tuple(parts) if len(parts) == 2 else None
        return self.parts[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens are the encoding of their joined bytes.

        With ``START`` on the left: whether merging the right token's own
        bytes gives it.  Undoes the merges of both tokens at their common border, the latest
        first.  The border does not hold if the tokens then beside it would
        have merged with each other before they merged into what was undone;
        of merges with equal rank the leftmost comes first.
        """
        pair = left << PAIR_BITS | right
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        if left == START:
            self.apart[pair] = len(self.tokens[right]) == 1 or self.merged_from(right) is not None
            return self.apart[pair]
        left_until = right_until = float("inf")
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_until and across <= right_until:
                break
            left_parts, right_parts = self.merged_from(left), self.merged_from(right)
            if left_parts and (left > right or not right_parts):
                left_until, left = left, left_parts[1]
            elif right_parts:
                right_until, right = right, right_parts[0]
            else:
                self.apart[pair] = True
                return True
        self.apart[pair] = False
        return False


class PrefixTokens:
    """The last token of every byte prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [START]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; nothing that is stored changes."""
        start = len(self.data)
        self.data += data
        self._extend(start)

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in the place of the bytes from ``start`` to ``end``."""
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start + 1]
        same_from = self._extend(start, old, start + len(data), shift)
        self.last += old[same_from - shift + 1:]

    def ids(self) -> list[int]:
        """The encoding, read backwards from the last prefix."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]

    def _extend(self, start: int, old: list[int] = (), changed: int = 0, shift: int = 0) -> int:
        """Compute the tokens of the prefixes longer than ``start``; the length of the last one done.

        Stops early once the tokens equal those of the ``old`` table, moved by
        ``shift``, over the length of the longest token behind the ``changed``
        bytes: every later prefix only looks that far back.
        """
        data, last, longest = self.data, self.last, self.vocabulary.longest
        token_of, apart, stay_apart = self.vocabulary.ranks.get, self.vocabulary.apart.get, self.vocabulary.stay_apart
        longest_ending = self.vocabulary.longest_ending.get
        same = 0
        for end in range(start + 1, len(data) + 1):
            reach = longest_ending(data[end - ENDING:end], ENDING - 1) if end >= ENDING else end
            for begin in range(end - reach if end > reach else 0, end):
                token = token_of(data[begin:end])
                if token is not None:
                    known = apart(last[begin] << PAIR_BITS | token)
                    if stay_apart(last[begin], token) if known is None else known:
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a byte")
            if old:
                same = same + 1 if end > changed and token == old[end - shift] else 0
                if same >= longest:
                    return end
        return len(data)


class Encoder:
    """Encodes whole texts piece by piece, remembering frequent pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece as 32-bit integers.

        Remembered pieces are in two dictionaries; when the newer one is full
        the older is forgotten, so pieces in use stay.
        """
        ids = self.known_before.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = array("i", [whole] if whole is not None else PrefixTokens(self.vocabulary, data).ids()).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_PIECES:
                self.known_before, self.known = self.known, {}
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        known = self.known.get
        return np.frombuffer(b"".join([known(piece) or self.encode_piece(piece) for piece in self.split(text)]), "int32")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str, ranks: Broadcast) -> Encoder:
    return Encoder(ranks.value, pattern)


class Tokenizer:
    """Column functions that encode texts and decode ids with one vocabulary."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        limit_batches(spark)
        shared = spark.sparkContext.broadcast(read_ranks(path))

        def encoded(texts: pa.Array) -> pa.Array:
            encoder = _encoder(path, pattern, shared)
            ids = [encoder.encode(text or "") for text in (value.as_py() for value in texts)]
            ends = np.cumsum([0, *map(len, ids)], dtype="int32")
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, "int32")])))

        def decoded(ids: pa.Array) -> pa.Array:
            encoder = _encoder(path, pattern, shared)
            return pa.array([encoder.decode(value.values.to_numpy()) for value in ids], pa.binary())

        def batches_encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(encoded, batches)

        def batches_decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(decoded, batches)

        self._encode = F.arrow_udf(batches_encoded, "array<int>")
        self._decode = F.arrow_udf(batches_decoded, "binary")

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text; none for a null or empty one."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        return self._decode(ids)


def tokenized(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids, decoded`` of every document.

    ``folder`` holds the vocabulary file and defaults to the environment
    variable ``TOKENIZER_DIR`` of the driver.
    """
    tokenizer = Tokenizer(docs.sparkSession, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = docs.select(F.col(id_column).alias("doc_id"), tokenizer.encode(F.col(text_column)).alias("token_ids"))
    return encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids")))


def with_token_ids(docs: DataFrame, folder: str | None = None, text_column: str = "text") -> DataFrame:
    """The documents with ``token_ids`` in the place of their text; other columns stay."""
    tokenizer = Tokenizer(docs.sparkSession, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return docs.withColumn("token_ids", tokenizer.encode(F.col(text_column))).drop(text_column)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the decoded bytes."""
    return tokenized(documents(spark, folder)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
