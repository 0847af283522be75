"""Worked examples for the column functions: JVM string semantics, money, message text."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.javastr import java_hash, java_split, register_functions, token_rows
from eventide.functions.money import cents, is_money_text, money
from eventide.functions.text import json_envelope, retract_text, row_text

HASHES = [("hello", 1, 99162322), ("", 1, 0), ("Aa", 1, 2112), ("BB", 1, 2112), ("a😀", 1, 1866116),
          ("polygenelubricants", 1, -2147483648), ("1, 2, 3, 4, 5", 1, -1690169037),
          ("1, 2, 3, 4, 5", 2, 914629222), ("1, 2, 3, 4, 5", 12, 1192808036), (None, 12, None)]


def java_string_hash(s: str) -> int:
    """The JVM string hash computed directly, as a brute-force check."""
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


@pytest.mark.parametrize("s,factor,expected", HASHES)
def test_java_hash(spark, s, factor, expected):
    df = spark.createDataFrame([(s,)], "s string")
    assert df.select(java_hash("s", factor)).first()[0] == expected


def test_java_hash_matches_brute_force(spark):
    words = ["", "x", "Zürich", "株式会社", "emoji 😀😀", "a" * 300, "MIÑA STUDIO, web"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(java_hash("s", 1)).collect()]
    assert got == [java_string_hash(w) for w in words]


def test_sql_functions(spark):
    register_functions(spark, hashcode_factor=12)
    assert spark.sql("SELECT hash_code('1, 2, 3, 4, 5')").first()[0] == 1192808036
    assert spark.sql("SELECT hash_code_with('Aa', 1)").first()[0] == 2112
    rows = spark.sql("SELECT * FROM split_words('1, 2, 3, 4, 5')").collect()
    assert [(r.word, r.length) for r in rows] == [("1", 1), (" 2", 2), (" 3", 2), (" 4", 2), (" 5", 2)]
    assert spark.sql("SELECT * FROM split_words('hi,hello')").collect() == []
    rows = spark.sql("SELECT * FROM split_commas('hi,hello')").collect()
    assert [(r.word, r.length) for r in rows] == [("hi", 2), ("hello", 5)]


@pytest.mark.parametrize("s,expected", [("a,b,,", ["a", "b"]), ("", [""]), (",", []), (",a,b", ["", "a", "b"]),
                                        ("a, ,", ["a", " "]), (None, None)])
def test_java_split(spark, s, expected):
    df = spark.createDataFrame([(s,)], "s string")
    assert df.select(java_split("s")).first()[0] == expected


def test_two_token_rule_and_lengths(spark):
    df = spark.createDataFrame([("hi,hello",), ("a😀,b,c",)], "s string")
    rows = df.select(F.inline_outer(token_rows(java_split("s"), drop_pairs=True))).collect()
    assert rows[0] == (None, None, None)  # two tokens: nothing, padded by the outer form
    assert [(r.pos, r.word, r.length) for r in rows[1:]] == [(1, "a😀", 3), (2, "b", 1), (3, "c", 1)]


@pytest.mark.parametrize("text,ok,value,cent", [
    (" 19.99", True, 19.99, 1999), ("12", True, 12.0, 1200), ("12.", True, 12.0, 1200), (".5", True, 0.5, 50),
    ("-3.25", True, -3.25, -325), ("", False, None, None), ("n/a", False, None, None),
    ("12.3.4", False, None, None), ("1,250.00", False, None, None), ("0.125", True, 0.125, None),
    ("5.00000000000000001", True, 5.0, None), ("7.10000000000000000000000000", True, 7.1, 710),
])
def test_money_text(spark, text, ok, value, cent):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(is_money_text("s"), money("s").cast("double"), cents("s")).first()
    assert (r[0], r[1], r[2]) == (ok, value, cent)


def test_row_text_and_retract_text(spark):
    df = spark.createDataFrame([("m1", None, 3)], "k string, n string, c bigint")
    r = df.select(row_text(["k", "n", "c"]), retract_text(F.lit(False), ["k", "n"])).first()
    assert r[0] == "m1,null,3"
    assert r[1] == "false,m1,null"


def test_json_envelopes(spark):
    df = spark.createDataFrame([("m1", None)], "k string, n string")
    plain = df.select(json_envelope([("k", F.col("k")), ("n", F.col("n"))])).first()[0]
    assert plain == ('{"schema":{"type":"struct","fields":[{"type":"string","field":"k","optional":true},'
                     '{"type":"string","field":"n","optional":true}],"optional":false,"name":"json-schema"},'
                     '"payload":{"k":"m1","n":"null"}}')
    retract = df.select(json_envelope([("k", F.col("k")), ("n", F.col("n"))], retract_flag=F.lit(False))).first()[0]
    assert retract == ('{"schema":{"type":"struct","fields":[{"type":"string","optional":false,'
                       '"field":"retractFlag"},{"type":"string","field":"k","optional":true},'
                       '{"type":"string","field":"n","optional":true}],"optional":false,'
                       '"name":"json-schema"},"payload":{"retractFlag":"false","k":"m1","n":"null"}}')


def test_json_envelope_escapes_and_keeps_unicode(spark):
    df = spark.createDataFrame([('Ñaña "x"\n',)], "k string")
    v = df.select(json_envelope([("k", F.col("k"))])).first()[0]
    assert json.loads(v)["payload"]["k"] == 'Ñaña "x"\n'
    assert "Ñaña" in v


def test_delivery_semantics():
    from eventide.sinks.messages import check_delivery
    assert check_delivery("at_least_once", "kafka") == "AT_LEAST_ONCE"
    assert check_delivery("EXACTLY_ONCE", "parquet") == "EXACTLY_ONCE"
    with pytest.raises(ValueError, match="at-least-once"):
        check_delivery("EXACTLY_ONCE", "kafka")
    with pytest.raises(ValueError, match="unknown"):
        check_delivery("SOMETIMES", "kafka")


def test_kafka_source_options_pass_through(spark):
    from eventide.sources.topics import kafka_source
    # The Kafka connector is not on this classpath; building the source must fail only on loading it.
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_source(spark, "broker:9092", "payments", client_options={"security.protocol": "SSL"})
