"""Language identification by hierarchical discrimination.

A text's language family is predicted first, and then its language among the
closely related ones of that family.  Each choice is made by one-versus-one
linear support vector machines over the frequencies of letter triples.  The
machines are fitted on a bounded sample of labelled texts; every text is then
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import documents, limit_batches
from eventide.llm.samples import bounded_sample
from eventide.session import materialize

#: Families of languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Finno-Ugric": ("et", "fi", "hu"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNKNOWN = "und"
#: Buckets that letter triples are hashed to, and labelled texts of each language to learn from.
BUCKETS, SAMPLE = 1024, 1000
#: Bytes of text, and texts, that are profiled at a time.
WINDOW_BYTES, WINDOW_TEXTS = 1 << 18, 512

_LETTERS = np.full(256, 32, "uint32")
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_profiles(texts: pa.Array) -> np.ndarray:
    """One unit vector per text: square roots of the frequencies of hashed letter triples.

    Triples are of the bytes of the lower-case text, in which all that is not
    a letter or beyond ASCII is a space; those around a space are left out.
    Texts without triples have a zero vector.  Memory is bounded for texts of
    any length.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.frombuffer(lower.buffers()[1], "int64")[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", "uint8")
    counts = np.zeros((len(lower), BUCKETS), "float32")
    for start in range(ends[0], ends[-1], WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, ends[-1])
        letters = _LETTERS[data[start:min(end + 2, ends[-1])]]
        first, second, third = letters[:-2], letters[1:-1], letters[2:]
        owner = np.searchsorted(ends, np.arange(start, start + len(first)), "right") - 1
        inside = (second != 32) & (start + np.arange(len(first)) + 2 < ends[owner + 1])
        bucket = ((first * 961 + second * 31 + third) * np.uint32(2654435761) >> np.uint32(22))[inside]
        low = owner[0] if len(owner) else 0
        found = np.bincount((owner[inside] - low) * BUCKETS + bucket)
        rows = -(-len(found) // BUCKETS)
        counts[low:low + rows] += np.pad(found, (0, rows * BUCKETS - len(found))).reshape(rows, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _windows(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts.slice(at, WINDOW_TEXTS) for at in range(0, len(texts), WINDOW_TEXTS))


def _profile_arrays(texts: pa.Array) -> pa.Array:
    profiles = np.concatenate([letter_profiles(part) for part in _windows(texts)] or [np.zeros((0, BUCKETS), "float32")])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(profiles) + 1, dtype="int32") * BUCKETS),
                                    pa.array(profiles.ravel()))


def letter_profile(text: Column) -> Column:
    """The letter profile of each text as an array."""
    return F.arrow_udf(_profile_arrays, "array<float>")(text)


@dataclass(frozen=True)
class Duels:
    """One-versus-one machines between ``names``; a positive margin speaks for the first of a pair."""
    names: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the name with the most duels won, and its confidence.

        The confidence is that of its closest duel.  Ties go to the name with
        the larger sum of margins.
        """
        votes = np.zeros((len(profiles), len(self.names)))
        closest = np.full(votes.shape, np.inf)
        margins = profiles @ self.weights.T + self.biases
        for duel, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            for name, margin in ((a, margins[:, duel]), (b, -margins[:, duel])):
                votes[:, name] += (margin > 0) + np.tanh(margin) / (10 * len(self.names))
                closest[:, name] = np.minimum(closest[:, name], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * np.clip(closest[np.arange(len(best)), best], -20, 20)))


@dataclass(frozen=True)
class LanguageModel:
    """Duels between families, and for each family the duels between its languages."""
    families: Duels
    languages: tuple[Duels, ...]

    def column(self, text: Column) -> Column:
        """``struct<lang, score>`` of a whole text; ``und`` with score 0 if it has no letter."""
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown

        def predict(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for part in _windows(texts):
                profiles = letter_profiles(part)
                family, sure = self.families.decide(profiles)
                chosen = np.full(len(profiles), UNKNOWN, object)
                for number, duels in enumerate(self.languages):
                    of_family = np.flatnonzero(family == number)
                    language, within = duels.decide(profiles[of_family])
                    chosen[of_family] = np.array(duels.names, object)[language]
                    sure[of_family] *= within
                names.append(chosen)
                scores.append(sure)
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate([*names, np.empty(0, object)]), pa.string()),
                 pa.array(np.concatenate([*scores, np.empty(0)]))], ["lang", "score"])

        found = F.arrow_udf(predict, "lang string, score double")(text)
        return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def family_of(language: str) -> str:
    """The family of a language code; regional codes such as ``pt-BR`` follow their language."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), language)


def _fit_duels(examples: DataFrame, column: str, names: Sequence[str]) -> Duels:
    """One machine for each pair of names, on the examples whose ``column`` has one of them."""
    machine = LinearSVC(maxIter=30, regParam=1e-3, standardization=False)
    fitted = [machine.fit(examples.filter(F.col(column).isin(a, b))
                          .withColumn("label", (F.col(column) == a).cast("double")))
              for a, b in combinations(names, 2)]
    return Duels(tuple(names), np.array([m.coefficients.toArray() for m in fitted], "float32").reshape(-1, BUCKETS),
                 np.array([m.intercept for m in fitted], "float32"))


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` texts of each language; null languages and texts are left out.

    With a single language every text with a letter gets it; with none all
    texts are ``und``.
    """
    limit_batches(labelled.sparkSession)
    text, language = F.col(text_column), F.col(language_column)
    known = labelled.select(text.alias("text"), language.alias("lang")).filter(
        language.isNotNull() & text.rlike(r"\p{L}"))
    drawn = bounded_sample(known, F.col("lang"), F.xxhash64("lang", "text"), sample)
    examples = materialize(drawn.select("lang", letter_profile(F.col("text")).alias("profile")))
    languages = sorted(row["lang"] for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(Duels((), np.zeros((0, BUCKETS)), np.zeros(0)), ())
    families = sorted({family_of(code) for code in languages})
    family = F.create_map(*[F.lit(x) for code in languages for x in (code, family_of(code))])[F.col("lang")]
    # The sample is small: in a few partitions, fitting needs no shuffle in each of its many steps.
    examples = examples.select("lang", family.alias("family"), array_to_vector("profile").alias("features")).coalesce(4)
    return LanguageModel(_fit_duels(examples, "family", families),
                         tuple(_fit_duels(examples, "lang", [code for code in languages if family_of(code) == name])
                               for name in families))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of them, by checksum of the id (a null id counts as empty)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every whole text, from the labelled two thirds of the corpus."""
    docs = documents(spark, folder)
    model = fit_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce("found.score", F.lit(0.0)).alias("score"))


def drop_unknown_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text is in a language that the model can name.

    Rejected are null texts and texts without a letter, and only those also
    when the model was fitted without any labelled text and can name none.
    """
    if not model.families.names:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("document"), model.column(F.col(text_column)).alias("found"))
    return rows.filter(F.coalesce("found.lang", F.lit(UNKNOWN)) != UNKNOWN).select("document.*")
