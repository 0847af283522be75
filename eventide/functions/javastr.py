"""JVM string semantics as native Spark expressions.

The payment jobs hash and split strings the way the JVM does: the 32-bit
string hash runs over UTF-16 code units, lengths count UTF-16 code units (an
emoji counts 2), and a split drops trailing empty tokens.  All of it is built
from built-in expressions so it stays inside whole-stage codegen; no Python
runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_units(s: Column | str) -> Column:
    """The UTF-16 code units of ``s`` as an array of 4-digit hex strings."""
    return F.regexp_extract_all(F.hex(F.encode(_col(s), "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units; null for null."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def _to_signed_int(unsigned: Column) -> Column:
    return (F.pmod(unsigned + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def java_hash(s: Column | str, factor: int | Column = 1) -> Column:
    """``h = 31*h + unit`` over UTF-16 units from 0, times ``factor``, wrapped to int.

    The fold keeps ``h`` in [0, 2^32) so bigint arithmetic never overflows;
    the product with the factor runs in decimal for the same reason.  A null
    string gives null.
    """
    s = _col(s)
    unsigned = F.aggregate(
        utf16_units(s), F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)))
    fac = factor if isinstance(factor, Column) else F.lit(int(factor))
    scaled = F.pmod(unsigned.cast("decimal(38,0)") * fac.cast("decimal(20,0)"),
                    F.lit(_TWO_32).cast("decimal(38,0)")).cast("bigint")
    return F.when(s.isNotNull(), _to_signed_int(scaled))


def java_split(s: Column | str, separator: str = ",") -> Column:
    """Split like the JVM: regex separator, trailing empty tokens dropped.

    ``"a,b,,"`` gives ``[a, b]``, ``","`` gives ``[]``, ``""`` gives ``[""]``
    and ``",a,b"`` gives ``["", a, b]``.  Null gives null.
    """
    s = _col(s)
    trimmed = F.regexp_replace(s, F.lit(f"(?:{separator})+\\z"), F.lit(""))
    return (F.when(s.isNull(), F.lit(None))
            .when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, separator, -1)))


def token_rows(tokens: Column, drop_pairs: bool) -> Column:
    """Tokens as ``array<struct<pos, word, length>>``; with ``drop_pairs``
    a two-token split yields an empty array (the two-token rule)."""
    rows = F.transform(tokens, lambda w, i: F.struct(
        (i + 1).cast("int").alias("pos"), w.alias("word"), utf16_length(w).alias("length")))
    if drop_pairs:
        rows = F.when(F.size(tokens) == 2, F.array().cast(
            "array<struct<pos:int,word:string,length:int>>")).otherwise(rows)
    return rows


_SQL_HASH = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, hashcode_factor INT) "
    "RETURNS INT RETURN CASE WHEN s IS NULL THEN NULL ELSE CAST(pmod(pmod(CAST(aggregate("
    "regexp_extract_all(hex(encode(s, 'UTF-16BE')), '[0-9A-F]{{4}}', 0), 0L, "
    "(h, u) -> pmod(h * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296L)) AS DECIMAL(38,0)) "
    "* CAST(hashcode_factor AS DECIMAL(20,0)), 4294967296) + 2147483648, 4294967296) "
    "- 2147483648 AS INT) END"
)

_SQL_SPLIT = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
    "RETURNS TABLE (pos INT, word STRING, length INT) RETURN "
    "SELECT t.pos, t.word, t.length FROM (SELECT inline({rows}) FROM (SELECT {tokens} AS toks)) t"
)


def _split_sql(separator: str, drop_pairs: bool) -> tuple[str, str]:
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    tokens = (f"CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN array('') "
              f"WHEN regexp_replace(s, '(?:{sep})+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
              f"ELSE split(regexp_replace(s, '(?:{sep})+\\\\z', ''), '{sep}', -1) END")
    rows = ("transform(toks, (w, i) -> named_struct('pos', i + 1, 'word', w, "
            "'length', CAST(octet_length(encode(w, 'UTF-16BE')) / 2 AS INT)))")
    if drop_pairs:
        rows = (f"CASE WHEN size(toks) = 2 THEN "
                f"CAST(array() AS ARRAY<STRUCT<pos:INT,word:STRING,length:INT>>) ELSE {rows} END")
    return tokens, rows


def register_functions(spark: SparkSession, hashcode_factor: int = 12, separator: str = ",",
                       prefix: str = "") -> list[str]:
    """Make the string functions callable from SQL.

    Registers ``hash_code(s)`` (the string hash times ``hashcode_factor``),
    ``hash_code_with(s, factor)``, ``split_words(s)`` (table function with
    the two-token rule) and ``split_commas(s)`` (table function without it).
    Job parameters arrive as arguments, so two jobs with different factors
    can register under different prefixes.
    """
    if not re.fullmatch(r"[A-Za-z_]*", prefix):
        raise ValueError("prefix must be letters or underscores")
    names = []
    spark.sql(_SQL_HASH.format(name=f"{prefix}hash_code_with"))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}hash_code(s STRING) RETURNS INT "
              f"RETURN {prefix}hash_code_with(s, {int(hashcode_factor)})")
    names += [f"{prefix}hash_code_with", f"{prefix}hash_code"]
    for fname, drop in ((f"{prefix}split_words", True), (f"{prefix}split_commas", False)):
        sep = separator if drop else ","
        tokens, rows = _split_sql(sep, drop)
        spark.sql(_SQL_SPLIT.format(name=fname, rows=rows, tokens=tokens))
        names.append(fname)
    return names
