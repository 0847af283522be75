"""A quality classifier made of a few readable rules.

Shallow decision trees are grown on text statistics of labelled documents.
Every path from a root to a leaf is a rule, such as "at least 3 % symbols and
under 40 % distinct words".  A logistic regression with an L1 penalty then
weighs the rules and drops most of them.  The rest is one column expression,
so scoring a corpus needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import documents, labels
from eventide.llm.samples import bounded_sample
from eventide.llm.trees import leaf_paths, read_tree
from eventide.session import materialize

#: Labelled documents of each class to learn from, trees and their depth, and the penalty on rule weights.
SAMPLE, TREES, DEPTH, PENALTY = 10_000, 12, 3, 0.002
#: Documents with at least this score count as good.
THRESHOLD = 0.3


def text_statistics(text: Column) -> Column:
    """A struct of statistics of a whole text; those of a null text are those of an empty one."""
    text = F.coalesce(text, F.lit(""))

    def from_words(words: Column) -> Column:
        count = F.greatest(F.size(words), F.lit(1)).cast("double")
        length = F.greatest(F.length(text), F.lit(1)).cast("double")
        return F.struct(
            F.log1p(F.size(words)).alias("log_words"),
            (length / count).alias("characters_per_word"),
            (F.size(F.array_distinct(words)) / count).alias("distinct_words"),
            (F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]+")) / count).alias("symbols_per_word"),
            (F.regexp_count(text, F.lit(r"\p{Lu}{2,}")) / count).alias("capitals_per_word"),
            (F.regexp_count(text, F.lit(r"[.?!](?=\s|$)")) / count).alias("sentences_per_word"),
            (F.regexp_count(text, F.lit(r"[0-9]+")) / count).alias("numbers_per_word"),
            (F.regexp_count(text, F.lit("\n")) / count).alias("lines_per_word"))

    return F.transform(F.array(F.split(text, r"\s+")), from_words)[0]


STATISTICS = ("log_words", "characters_per_word", "distinct_words", "symbols_per_word", "capitals_per_word",
              "sentences_per_word", "numbers_per_word", "lines_per_word")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over named statistics; each rule is a tuple of ``(statistic, "<=" or ">", threshold)``."""
    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, str, float], ...]], ...]

    def score(self, statistics: Column) -> Column:
        """The chance, from 0 to 1, that a text with these statistics is good."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(_holds(statistics, conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(statistics: Column, conditions: tuple[tuple[str, str, float], ...]) -> Column:
    """Whether statistics meet all conditions."""
    met = F.lit(True)
    for name, side, threshold in conditions:
        value = statistics.getField(name)
        met = met & (value <= threshold if side == "<=" else value > threshold)
    return met


def fit_rules(examples: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Learn from ``key, statistics, label`` rows, about ``sample`` of each label (0 or 1).

    Null labels are left out.  With examples of one label only, or none, the
    ensemble has no rules and gives that label, or one half.
    """
    known = bounded_sample(examples.filter("label IN (0, 1)"), F.col("label"), F.col("key"), sample)
    known = materialize(known.select(F.col("label").cast("double").alias("label"), "statistics"))
    found = [row["label"] for row in known.select("label").distinct().collect()]
    if len(found) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}[found[0]] if found else 0.0, ())
    statistics = F.col("statistics")
    vectors = known.select("label", array_to_vector(F.array(*[statistics[name] for name in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({tuple((STATISTICS[feature], side, threshold) for feature, side, threshold in path)
                    for tree in forest.trees for path in leaf_paths(read_tree(tree.toDebugString))})
    held = known.select("label", array_to_vector(F.array(
        *[_holds(statistics, rule).cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50, standardization=False).fit(held)
    return RuleEnsemble(float(lasso.intercept), tuple(
        (float(weight), rule) for weight, rule in zip(lasso.coefficients.toArray(), rules) if weight))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a fifth of them, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every whole text, from the labels of four fifths of the corpus."""
    docs = materialize(documents(spark, folder).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), text_statistics(F.col("text")).alias("statistics")))
    marks = labels(spark, folder).select("doc_id", F.col("quality").alias("label")).dropna().dropDuplicates(["doc_id"])
    ensemble = fit_rules(docs.filter(~F.col("held_out")).join(marks, "doc_id").withColumn("key", F.col("doc_id")))
    scored = docs.select("doc_id", "held_out", ensemble.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
