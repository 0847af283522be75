"""Secrets in texts: strong patterns, and weak parts that only count together.

Assignments to secret-like names, cloud access keys and long hexadecimal
strings are reported wherever they stand.  Other credentials come in parts,
none of which says much alone: an identifier, a random-looking string and an
endpoint.  Those are collected as weak candidates, and one is reported only if
a complementary part lies within the same scope, a stretch of characters
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import documents
from eventide.llm.spans import as_text, find_spans, labelled, let, near

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
ASSIGN_LONG = ASSIGN.removesuffix("++") + "{6,}$"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

#: Weak parts: named identifiers, mixed strings of letters and digits, and addresses of services.
#: Runs are possessive and begin where a word does, so parts of any length are found whole in linear time.
IDENTIFIER = r"""(?i)\b(?:access[_-]?(?:key[_-]?)?id|client[_-]?id|account[_-]?id|user(?:name)?|login)["']?\x20?[:=]\x20?["']?[A-Za-z0-9@._-]{4,}+"""
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"""(?i)\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\s"'<>]{4,}+"""
#: Characters between the parts of one credential at most.
SCOPE = 200


def strong_spans(text: Column) -> dict[str, Column]:
    """Secrets that need no company."""
    return {"assign": F.filter(find_spans(text, ASSIGN), lambda span: span["value"].rlike(ASSIGN_LONG)),
            "access": find_spans(text, ACCESS), "hex": find_spans(text, HEX)}


def linked(parts: Column, complements: Column, scope: int) -> Column:
    """The parts with a complement at most ``scope`` characters before or after them."""
    return near(parts, complements, scope + 1)


def find_secrets(docs: DataFrame, text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with ``secrets``, a struct of span arrays.

    ``assign, access, hex`` are strong finds.  ``identifier, mixed, endpoint``
    are weak parts that complete each other: a mixed string next to an
    identifier, endpoint or access key, and identifiers and endpoints next to a
    mixed string or any strong find.
    They overlap no strong find.  A null text counts as empty.  A column named
    ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def with_weak(strong: Column) -> Column:
        certain = F.concat(strong["assign"], strong["access"], strong["hex"])
        free = lambda pattern: near(find_spans(text, pattern), certain, 0, wanted=False)

        def link(weak: Column) -> Column:
            names = F.concat(weak["identifier"], weak["endpoint"])
            keys = F.concat(weak["mixed"], certain)
            return F.struct(*[strong[kind].alias(kind) for kind in ("assign", "access", "hex")],
                            linked(weak["identifier"], keys, scope).alias("identifier"),
                            linked(weak["mixed"], F.concat(names, strong["access"]), scope).alias("mixed"),
                            linked(weak["endpoint"], keys, scope).alias("endpoint"))

        return let(F.struct(free(IDENTIFIER).alias("identifier"), free(MIXED).alias("mixed"),
                            free(ENDPOINT).alias("endpoint")), link)

    strong = F.struct(*[spans.alias(kind) for kind, spans in strong_spans(text).items()])
    return docs.withColumn("secrets", let(strong, with_weak))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every whole text, in the order in which they start."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")
    strong, weak = ("assign", "access", "hex"), ("identifier", "mixed", "endpoint")
    listed = lambda kinds: as_text(F.array_sort(labelled({kind: F.col("secrets")[kind] for kind in kinds})))
    return found.select("doc_id", *[F.size(F.col("secrets")[kind]).cast("long").alias(f"n_{kind}") for kind in strong],
                        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"), listed((*strong, *weak)).alias("spans"))
