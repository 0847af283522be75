"""Personal data in texts: strict formats, and candidates chosen by boosted trees.

Strict patterns with checks (digit counts, address ranges, the Luhn checksum)
find what is certainly personal data.  Texts also hold data in looser forms,
such as a phone number without its country code.  High-recall generators
propose overlapping spans for those.  Boosted trees see the context of a
candidate and the format of its loose form: without a country code, and with
one sign for an ``@`` that is spelt out or not.  In that form strict finds
teach what personal data looks like where the strict rules do not hold.  A candidate is added if its score
reaches a threshold, calibrated so that scored candidates above it are strict
finds at the required precision.

Trees and threshold are learned from the candidates of all texts.  Those that
look the same to the trees are one example with their number as its weight, so
there are far fewer examples than candidates.  Everything runs as column
expressions, the trees included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import documents
from eventide.llm.spans import SPANS, as_text, find_spans, labelled, let, near
from eventide.llm.trees import Split, read_tree, tree_value
from eventide.session import materialize

# Runs are possessive and begin at their first character or where the last match ended,
# which finds the same spans as plain greedy runs, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Generators: words with an at sign, spelt-out addresses, and groups of digits.
CANDIDATE = (r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+|(?<![^\s@])[^\s@]++@[^\s@]++"
             r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]++")
CONTEXT = r"(?i)\b(?:phone|tel|call|mobile|fax|e-?mail|mail|contact|card|visa|account|ssn|address)\b"
CONTEXT_CHARACTERS = 24
#: Characters in a piece of a text; finding a place in a long text means counting characters from its start.
PIECE = 500
SPELT_AT = r"\x20?[(\[]at[)\]]\x20?"
#: A country code (three digits only if a separator follows), or the zero that stands in its place.
DIALLED = r"^(?:\+(?:[17]|[0-9]{2})(?:[0-9](?=[\x20().-]))?|\(?0)[\x20().-]*"
#: Digits in groups, each digit written as 9.
GROUPED = r"^9+[\x20().-][9\x20().-]+$"
#: Trees and their depth, and the precision that added spans need.
TREES, DEPTH, PRECISION = 8, 3, 0.95
KINDS = ("email", "ip", "card", "phone")


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans that meet the format of their kind; a match that fails a check is dropped."""
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    none = F.array().cast(SPANS)
    return {
        "email": F.when(text.contains("@"), find_spans(text, EMAIL)).otherwise(none),
        "ip": F.filter(find_spans(text, IP), lambda span: span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(find_spans(text, CARD), lambda span: F.length(digits(span)).between(16, 19)
                         & F.call_function("luhn_check", digits(span))),
        "phone": F.when(text.contains("+"), F.filter(
            find_spans(text, PHONE), lambda span: F.length(digits(span)).between(8, 15))).otherwise(none),
    }


def candidate_features(span: Column) -> list[Column]:
    """Format and context of a candidate with ``loose`` and ``before``."""
    value = span["loose"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return [F.length(value).cast("double"), count("[0-9]"), count("[A-Za-z]"), count(r"[\s().-]+"),
            count("@"), count(r"\."), span["before"].rlike(CONTEXT).cast("double"),
            span["before"].rlike(r"[^\s]$").cast("double")]


def _pieces(text: Column) -> Column:
    return F.when(F.length(text) <= PIECE, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0)))


def _before(pieces: Column, start: Column) -> Column:
    """The last characters before a place in a text."""
    first = F.greatest(start - CONTEXT_CHARACTERS, F.lit(0))
    piece = F.floor(first / PIECE).cast("int")
    return F.substring(F.concat(F.get(pieces, piece), F.coalesce(F.get(pieces, piece + 1), F.lit(""))),
                       first % PIECE + 1, F.least(start, F.lit(CONTEXT_CHARACTERS)))


def _described(pieces: Column, spans: Column, strict: bool) -> Column:
    """Candidates with what the trees see of them, and what tells whether they can be examples.

    ``strict`` says that they share characters with strict finds.  ``shape`` is
    that of digits in groups, else null.  ``unclear`` candidates may well be
    personal data: spelt-out addresses, and those after a word such as "phone".
    """
    loose = lambda span: F.regexp_replace(F.regexp_replace(span["value"], SPELT_AT, "@"), DIALLED, "")
    with_context = F.transform(spans, lambda span: span.withField("loose", loose(span)).withField("before", _before(pieces, span["start"])))
    shape = lambda span: F.regexp_replace(span["loose"], "[0-9]", "9")
    return F.transform(with_context, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
        F.lit(strict).alias("strict"), F.array(*candidate_features(span)).alias("features"),
        F.when(shape(span).rlike(GROUPED), shape(span)).alias("shape"),
        (span["value"].rlike(SPELT_AT) | span["before"].rlike(CONTEXT)).alias("unclear")))


def propose_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``personal``, a struct of the strict spans of each kind and all ``candidates``."""
    text = F.coalesce(F.col(text_column), F.lit(""))

    def with_candidates(strict: Column) -> Column:
        certain = F.concat(*[strict[kind] for kind in KINDS])
        described = lambda found: F.concat(_described(found["pieces"], near(found["spans"], certain, 0), True),
                                           _described(found["pieces"], near(found["spans"], certain, 0, wanted=False), False))
        found = F.struct(_pieces(text).alias("pieces"), find_spans(text, CANDIDATE).alias("spans"))
        return strict.withField("candidates", let(found, described))

    return docs.withColumn("personal", let(F.struct(*[spans.alias(kind) for kind, spans in strict_spans(text).items()]), with_candidates))


def _examples(proposed: DataFrame) -> DataFrame:
    """Distinct ``label, features`` of all candidates with their number as ``weight``.

    Candidates that are no strict finds but may well be personal data are left
    out: the unclear ones, and digits that are grouped like a strict find.
    """
    candidates = proposed.select(F.explode("personal.candidates").alias("span")).select("span.*")
    rows = materialize(candidates.groupBy("strict", "features", "shape", "unclear").agg(F.count(F.lit(1)).alias("number")))
    grouped = rows.filter("strict AND shape IS NOT NULL").select("shape").distinct()
    others = rows.filter("NOT strict AND NOT unclear").join(grouped, "shape", "left_anti")
    return rows.filter("strict").unionByName(others).groupBy(F.col("strict").cast("double").alias("label"), "features").agg(
        F.sum("number").cast("double").alias("weight"))


@dataclass(frozen=True)
class CandidateModel:
    """Weighted trees over candidate features and the least margin at which a candidate is added."""
    trees: tuple[tuple[float, Split | float], ...]
    threshold: float

    def margin(self, features: Column) -> Column:
        return sum((F.lit(weight) * tree_value(tree, features) for weight, tree in self.trees), F.lit(0.0))


def learn_candidates(proposed: DataFrame, precision: float = PRECISION) -> CandidateModel | None:
    """Learn from all candidates of ``propose_spans``; None if there is nothing to tell apart."""
    rows = materialize(_examples(proposed))
    if rows.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(
        rows.select("label", "weight", array_to_vector("features").alias("features")))
    model = CandidateModel(tuple(zip(fitted.treeWeights, (read_tree(tree.toDebugString) for tree in fitted.trees))), 0.0)
    margins = rows.groupBy(model.margin(F.col("features")).alias("margin")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    above = Window.orderBy(F.col("margin").desc())
    reached = margins.select("margin", (F.sum("right").over(above) / F.sum("all").over(above)).alias("precision"))
    least = reached.filter(F.col("precision") >= precision).agg(F.min("margin")).first()[0]
    return None if least is None else CandidateModel(model.trees, least)


def fit_candidates(docs: DataFrame, text_column: str = "text", precision: float = PRECISION) -> CandidateModel | None:
    """Learn from the candidates of all texts; None if there is nothing to tell apart."""
    return learn_candidates(propose_spans(docs, text_column), precision)


def choose_likely(proposed: DataFrame, model: CandidateModel | None) -> DataFrame:
    """The outcome of ``propose_spans`` with the ``likely`` ones of the candidates in their place."""
    personal = F.col("personal")
    if model is None:
        likely = F.array().cast(SPANS)
    else:
        chosen = F.filter(personal["candidates"], lambda span: ~span["strict"] & (model.margin(span["features"]) >= model.threshold))
        likely = F.transform(chosen, lambda span: F.struct(*[span[name].alias(name) for name in ("start", "end", "value")]))
    return proposed.withColumn("personal", F.struct(*[personal[kind].alias(kind) for kind in KINDS], likely.alias("likely")))


def find_personal_data(docs: DataFrame, model: CandidateModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``personal``, a struct of span arrays: ``email, ip, card, phone, likely``.

    ``likely`` holds the candidates that the model adds; they overlap none of
    the others.  A null text counts as empty.  A column named ``personal`` is
    replaced.
    """
    return choose_likely(propose_spans(docs, text_column), model)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every whole text."""
    proposed = materialize(propose_spans(documents(spark, folder).select("doc_id", "text")).select("doc_id", "personal"))
    found = choose_likely(proposed, learn_candidates(proposed))
    strict = as_text(labelled({kind: F.col("personal")[kind] for kind in KINDS}))
    every = as_text(labelled({kind: F.col("personal")[kind] for kind in (*KINDS, "likely")}))
    return found.select("doc_id", *[F.size(F.col("personal")[kind]).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(strict.cast("binary"), 256).alias("base_sha256"), every.alias("spans"))
