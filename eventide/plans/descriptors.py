"""String functions over payment descriptors: the JVM string hash and comma splits.

The functions are registered for SQL (``hash_code``, ``split_words``,
``split_commas``) and are plain column expressions for DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.javastr import java_hash, java_split, register_functions, token_rows
from eventide.plans.common import payment_messages

TOKEN_COLUMNS = ["src_partition", "src_offset", "descriptor", "pos", "word", "length"]


def _with_intent(spark: SparkSession, tables: str) -> DataFrame:
    return payment_messages(spark, tables, ["intent.descriptor"], where=F.col("intent").isNotNull()).select(
        "src_partition", "src_offset", F.col("intent.descriptor").alias("descriptor"))


def descriptor_hash(spark: SparkSession, tables: str, hashcode_factor: int = 12) -> DataFrame:
    """Each descriptor's 32-bit string hash times ``hashcode_factor``, via the SQL function."""
    register_functions(spark, hashcode_factor=hashcode_factor)
    return _with_intent(spark, tables).selectExpr("src_partition", "src_offset", "descriptor",
                                                  "hash_code(descriptor) AS hash")


def descriptor_hash_columns(spark: SparkSession, tables: str, hashcode_factor: int = 12) -> DataFrame:
    """The same hash built as a DataFrame expression."""
    d = _with_intent(spark, tables)
    return d.select("*", java_hash("descriptor", hashcode_factor).alias("hash"))


def _tokens(df: DataFrame, drop_pairs: bool, outer: bool, separator: str = ",") -> DataFrame:
    rows = token_rows(java_split("descriptor", separator), drop_pairs)
    gen = F.inline_outer(rows) if outer else F.inline(rows)
    return df.select("src_partition", "src_offset", "descriptor", gen).select(*TOKEN_COLUMNS)


def descriptor_split_words(spark: SparkSession, tables: str, separator: str = ",") -> DataFrame:
    """Descriptor tokens with lengths; two-token descriptors yield nothing (inner lateral join)."""
    d = _with_intent(spark, tables).filter(F.col("descriptor").isNotNull())
    return _tokens(d, drop_pairs=True, outer=False, separator=separator)


def descriptor_split_words_outer(spark: SparkSession, tables: str, separator: str = ",") -> DataFrame:
    """As ``descriptor_split_words`` but a message without tokens keeps one null row."""
    return _tokens(_with_intent(spark, tables), drop_pairs=True, outer=True, separator=separator)


def descriptor_split_commas(spark: SparkSession, tables: str) -> DataFrame:
    """Comma tokens with lengths, no two-token rule; a message without tokens keeps a null row."""
    return _tokens(_with_intent(spark, tables), drop_pairs=False, outer=True)


def descriptor_split_words_sql(spark: SparkSession, tables: str) -> DataFrame:
    """``descriptor_split_words`` written as SQL with the registered table function."""
    register_functions(spark)
    _with_intent(spark, tables).filter(F.col("descriptor").isNotNull()).createOrReplaceTempView(
        "descriptor_messages")
    return spark.sql("SELECT m.src_partition, m.src_offset, m.descriptor, t.pos, t.word, t.length "
                     "FROM descriptor_messages m, LATERAL split_words(m.descriptor) t")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M = "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events)"
# UTF-16 code units of each character; supplementary characters become surrogate pairs.
_UNITS = ("flatten(list_transform(string_split(s, ''), lambda ch: CASE WHEN ord(ch) > 65535 "
          "THEN [55296 + ((ord(ch) - 65536) >> 10), 56320 + ((ord(ch) - 65536) & 1023)] "
          "ELSE [ord(ch)] END))")

DESCRIPTOR_HASH_SQL = f"""
WITH d AS (SELECT src_partition, src_offset, intent.descriptor AS s FROM {_M} m WHERE intent IS NOT NULL),
h AS (SELECT *, CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE
        list_reduce(list_prepend(0, {_UNITS}), lambda a, u: (a * 31 + u) % 4294967296) END AS u FROM d)
SELECT src_partition, src_offset, s AS descriptor,
  CAST(CASE WHEN (u * 12) % 4294967296 >= 2147483648 THEN (u * 12) % 4294967296 - 4294967296
            ELSE (u * 12) % 4294967296 END AS INTEGER) AS hash
FROM h
"""

_SPLIT = """
WITH d AS (SELECT src_partition, src_offset, intent.descriptor AS descriptor FROM {m} m WHERE {where}),
t AS (SELECT *, CASE WHEN descriptor IS NULL THEN NULL WHEN descriptor = '' THEN ['']
                     WHEN regexp_replace(descriptor, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(descriptor, ',+$', ''), ',') END AS toks FROM d),
k AS (SELECT *, CASE WHEN {pairs} THEN []::VARCHAR[] ELSE toks END AS kept FROM t),
r AS (SELECT src_partition, src_offset, descriptor, generate_subscripts(kept, 1) AS pos, unnest(kept) AS word
      FROM k)
SELECT src_partition, src_offset, descriptor, CAST(pos AS INTEGER) AS pos, word,
  CAST(length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length
FROM r
{outer}
"""
_OUTER = """UNION ALL SELECT src_partition, src_offset, descriptor, NULL, NULL, NULL FROM k
  WHERE kept IS NULL OR len(kept) = 0"""

DESCRIPTOR_SPLIT_WORDS_SQL = _SPLIT.format(m=_M, where="intent.descriptor IS NOT NULL",
                                           pairs="len(toks) = 2", outer="")
DESCRIPTOR_SPLIT_WORDS_OUTER_SQL = _SPLIT.format(m=_M, where="intent IS NOT NULL",
                                                 pairs="len(toks) = 2", outer=_OUTER)
DESCRIPTOR_SPLIT_COMMAS_SQL = _SPLIT.format(m=_M, where="intent IS NOT NULL", pairs="false", outer=_OUTER)
