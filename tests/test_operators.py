"""Operators on small hand-built inputs: worked examples, edge cases and brute-force checks."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.changelog import fold
from eventide.operators.joins import asof_join, interval_join, validity_ranges
from eventide.operators.masking import mask_pii, salted_sha256_mask
from eventide.operators.ordered import seen_before, trailing_count
from eventide.operators.scan import Running, running
from eventide.operators.windows import hopping_count
from eventide.plans.changelogs import top2_changes
from eventide.plans.metrics import top_n, weighted_avg_result
from eventide.sources.cells import wide_column_dimension
from eventide.sources.csv_lines import parse_lines

T0 = datetime.datetime(2026, 3, 1)


def arrivals(spark, rows, extra="k string, t bigint"):
    """Rows in arrival order: each gets ingest_ts = T0 + i seconds and an offset i."""
    data = [(T0 + datetime.timedelta(seconds=i), 0, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"ingest_ts timestamp, src_partition int, src_offset bigint, {extra}")


@pytest.mark.parametrize("times,window,expected", [
    ([0, 59_999, 60_000], 1, [1, 2, 2]),   # the bound is strict
    ([0, 0], 1, [1, 2]),                   # a tie counts only rows that arrived no later
    ([120_000, 0], 1, [1, 2]),             # an earlier arrival with a later time counts
])
def test_trailing_count_examples(spark, times, window, expected):
    df = arrivals(spark, [("a", t) for t in times])
    res = trailing_count(df, "k", F.col("t"), window).orderBy("src_offset")
    assert [r.event_count for r in res.collect()] == expected


def test_trailing_count_brute_force_with_null_key(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(0, 600_000)) for _ in range(300)]
    df = arrivals(spark, rows)
    got = {r.src_offset: r.event_count for r in trailing_count(df, "k", F.col("t"), 2).collect()}
    for i, (k, t) in enumerate(rows):
        want = sum(1 for j in range(i + 1) if rows[j][0] == k and t - rows[j][1] < 120_000)
        assert got[i] == want


def test_running_scan_matches_brute_force_across_blocks(spark):
    rnd = random.Random(3)
    # One hot key with most rows, a null key, and rows spread over many blocks.
    rows = [(rnd.choice(["hot"] * 8 + ["x", None]), i, rnd.randrange(-50, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    res = running(df, ["k"], ["o"], F.floor(F.col("o") / 37), [
        Running("s", "sum", F.col("v")), Running("m", "max", F.col("v"), exclusive=True),
        Running("l", "last", F.when(F.col("v") > 30, F.col("v")))])
    got = {r.o: (r.s, r.m, r.l) for r in res.collect()}
    for k, o, v in rows:
        before = [r for r in rows if r[0] == k and r[1] < o]
        upto = before + [(k, o, v)]
        lasts = [r[2] for r in upto if r[2] > 30]
        assert got[o] == (sum(r[2] for r in upto), max((r[2] for r in before), default=None),
                          lasts[-1] if lasts else None)


def test_asof_join_example(spark):
    versions = spark.createDataFrame([("Euro", 116, 2, 0), ("Euro", 119, 4, 1)],
                                     "currency string, time bigint, rate bigint, seq int")
    ranges = validity_ranges(versions, "currency", "time", ["seq"], ["rate"])
    probes = spark.createDataFrame([(i, "Euro", t) for i, t in enumerate([115, 116, 118, 119])],
                                   "id int, cur string, t bigint")
    res = asof_join(probes, "cur", F.col("t"), ranges, "currency", F.col("valid_from"), F.col("valid_to"),
                    bucket_ms=2)
    assert sorted((r.t, r.rate) for r in res.collect()) == [(116, 2), (118, 2), (119, 4)]


def test_asof_join_ties_take_last_arrival(spark):
    versions = spark.createDataFrame([("X", 10, "old", 0), ("X", 10, "new", 1)],
                                     "k string, time bigint, name string, seq int")
    ranges = validity_ranges(versions, "k", "time", ["seq"], ["name"])
    probes = spark.createDataFrame([("X", 10), ("X", 5), (None, 10)], "k2 string, t bigint")
    res = asof_join(probes, "k2", F.col("t"), ranges, "k", F.col("valid_from"), F.col("valid_to"))
    assert [(r.t, r.name) for r in res.collect()] == [(10, "new")]


def test_interval_join_bounds(spark):
    right = spark.createDataFrame([(1, datetime.datetime(2026, 1, 1, 0, 1, 40))], "id int, ts timestamp")
    base = datetime.datetime(2026, 1, 1)
    lefts = [base + datetime.timedelta(seconds=s) for s in (89.999, 90, 105, 105.001)]
    left = spark.createDataFrame([(1, t) for t in lefts], "id int, t timestamp")
    res = interval_join(left, right, [("id", "id")], "t", "ts", "10 seconds", "5 seconds")
    got = sorted(r[0] for r in res.select("l.t").collect())
    assert got == [base + datetime.timedelta(seconds=90), base + datetime.timedelta(seconds=105)]


def test_top2_changelog_example(spark):
    df = arrivals(spark, [("k", v) for v in (1, 2, 8, 0)], "k string, v bigint")
    ch = top2_changes(df, "k", "v").orderBy("seq")
    got = [(r.flag, r.v, r.rank) for r in ch.collect()]
    assert got == [(True, 1, 1), (False, 1, 1), (True, 2, 1), (True, 1, 2),
                   (False, 2, 1), (True, 8, 1), (False, 1, 2), (True, 2, 2)]
    folded = fold(ch, ["k"], ["v", "rank"])
    assert sorted((r.v, r.rank) for r in folded.collect()) == [(2, 2), (8, 1)]


def test_top_n_ties_take_both_ranks(spark):
    df = spark.createDataFrame([("k", 5), ("k", 5), ("k", 1), ("j", 3)], "k string, v bigint")
    got = sorted((r.k, r.v, r.rank) for r in top_n(df, "k", "v", 2).collect())
    assert got == [("j", 3, 1), ("k", 5, 1), ("k", 5, 2)]


@pytest.mark.parametrize("a,b,q", [(-7, 2, -3), (7, -2, -3), (7, 2, 3), (-6, 3, -2), (0, 5, 0),
                                   (9_000_000_000_000_000_001, 3, 3_000_000_000_000_000_000)])
def test_integer_division_truncates_toward_zero(spark, a, b, q):
    df = spark.createDataFrame([(a, b)], "a bigint, b bigint")
    assert df.select(weighted_avg_result(F.col("a"), F.col("b"))).first()[0] == q


def test_seen_before(spark):
    df = arrivals(spark, [("a", 0), ("b", 0), ("a", 0), (None, 0), (None, 0)])
    res = seen_before(df, ["k"]).orderBy("src_offset")
    assert [r.seen for r in res.collect()] == [False, False, True, False, True]


def test_wide_column_dimension_example(spark):
    cells = spark.createDataFrame([
        ("t_1", "p", "merchant1", b"A", T0), ("t_1", "p", "merchant2", b"B", T0),
        ("t_1", "p", "m_1", b"x@example.com", T0), ("t_1", "s", "merchant9", b"Z", T0),
        ("t_2", "p", "note", b"n", T0), ("u_3", "p", "merchant1", b"Q", T0),
        ("t_4", "p", "merchant1", b"old", T0), ("t_4", "p", "merchant1", b"new", T0 + datetime.timedelta(1)),
    ], "row_key string, family string, qualifier string, value binary, version_ts timestamp")
    got = sorted(tuple(r) for r in wide_column_dimension(cells).collect())
    assert got == [("1", "B", "x@example.com"), ("2", None, None), ("4", "new", None)]


def test_csv_lines(spark):
    lines = ["a,b,1", "a,b,x", "a,b", "a,b,1,2", None, 'id,"x, y",+7', 'id,"unterminated, q,1', "a,,1",
             'q,"say ""hi""",3', "z,n,1.7e12"]
    df = spark.createDataFrame([(0, i, ln) for i, ln in enumerate(lines)],
                               "src_partition int, src_offset bigint, line string")
    st = parse_lines(df, ["id", "name", "ctime"], ["STRING", "STRING", "LONG"], with_status=True)
    got = [(r._kept, r.id, r.name, r.ctime) for r in st.orderBy("src_offset").collect()]
    assert got == [(True, "a", "b", 1), (True, "a", "b", None), (False, "a", "b", None),
                   (False, "a", "b", 1), (False, None, None, None), (True, "id", "x, y", 7),
                   (False, "id", "unterminated, q,1", None), (True, "a", None, 1),
                   (True, "q", 'say "hi"', 3), (True, "z", "n", None)]


def test_hopping_count_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["A", "B", None]), rnd.randrange(0, 40) * 7) for _ in range(120)]
    df = spark.createDataFrame(rows, "s string, ms bigint")
    res = hopping_count(df, F.col("ms"), 50, 10, ["s"])
    got = {(r.window_start, r.s): r.c for r in res.collect()}
    want = {}
    for s, ms in rows:
        for start in range((ms // 10 - 4) * 10, ms + 1, 10):
            if start <= ms < start + 50:
                key = (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=start), s)
                want[key] = want.get(key, 0) + 1
    assert got == want


def _nested_schema(tag_type=T.StringType()):
    tagged = {"pii": "hash"}
    inner = T.StructType([T.StructField("id", tag_type, metadata=tagged), T.StructField("keep", T.StringType())])
    return T.StructType([
        T.StructField("top", T.StringType(), metadata=tagged),
        T.StructField("rec", inner),
        T.StructField("arr", T.ArrayType(inner)),
        T.StructField("m", T.MapType(T.StringType(), inner)),
        T.StructField("plain", T.StringType()),
    ])


def test_mask_pii_nested_arrays_and_maps(spark):
    schema = _nested_schema()
    df = spark.createDataFrame([("hello", ("hello", "k"), [("Aa", "k"), None], {"x": ("", "k")}, "p"),
                                (None, None, None, None, None)], schema)
    out = mask_pii(df, schema).collect()
    assert out[0].top == "99162322" and out[0].rec.id == "99162322" and out[0].rec.keep == "k"
    assert out[0].arr[0].id == "2112" and out[0].arr[1] is None
    assert out[0].m["x"].id == "0" and out[0].plain == "p"
    assert out[1].top is None and out[1].rec is None
    assert mask_pii(df, schema).schema.simpleString() == df.schema.simpleString()


def test_mask_pii_rejects_a_tagged_non_string(spark):
    schema = _nested_schema(T.IntegerType())
    df = spark.createDataFrame([], schema)
    with pytest.raises(ValueError, match="rec.id"):
        mask_pii(df, schema)


def test_salted_mask(spark):
    import hashlib
    schema = T.StructType([T.StructField("s", T.StringType(), metadata={"pii": "hash"})])
    df = spark.createDataFrame([("abc",), (None,)], schema)
    # The salt is made up for the test.
    got = [r.s for r in mask_pii(df, schema, salted_sha256_mask("pepper")).collect()]
    assert got == [hashlib.sha256(b"pepperabc").hexdigest(), None]


def test_weighted_avg_over_a_changelog(spark):
    from eventide.plans.metrics import weighted_avg_of_changelog
    rows = [("u", True, 1, 2), ("u", True, 3, 2), ("u", False, 1, 2), ("z", True, -3, 1), ("z", True, -4, 1),
            ("n", True, 5, 1), ("n", True, 7, -1)]
    df = spark.createDataFrame(rows, "k string, flag boolean, v bigint, w bigint")
    got = sorted(tuple(r) for r in weighted_avg_of_changelog(df, ["k"], "v", "w").collect())
    assert got == [("n", None), ("u", 3), ("z", -3)]


def test_idle_segments_boundary(spark):
    from eventide.operators.ordered import idle_segments
    base = datetime.datetime(2026, 3, 1)
    times = [base, base + datetime.timedelta(minutes=30),
             base + datetime.timedelta(minutes=60, microseconds=1), base]
    rows = [(t, 0, i, "k" if i < 3 else None) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "ingest_ts timestamp, src_partition int, src_offset bigint, k string")
    got = sorted((r.k or "", r.segment_start, r.message_count) for r in idle_segments(df, ["k"], "ingest_ts", 30).collect())
    assert got == [("", base, 1), ("k", base, 2), ("k", base + datetime.timedelta(minutes=60, microseconds=1), 1)]


def test_ingest_counters_fill_during_the_pass(spark, tables):
    from eventide.plans.ingest import observed_ingest, parsed_lines
    kept, obs = observed_ingest(parsed_lines(spark, tables, "rate_lines", with_status=True), "rate_lines")
    n = kept.count()
    counts = obs.get
    assert counts["received"] - counts["dropped"] == n
    assert counts["dropped"] > 0


def test_money_quarantine_split(spark, tables):
    from eventide.plans.common import payment_messages
    from eventide.plans.privacy import MONEY_FIELDS, split_money_quarantine
    msgs = payment_messages(spark, tables, ["event_id"] + MONEY_FIELDS)
    good, bad = split_money_quarantine(msgs)
    bad_ids = {(r.src_partition, r.src_offset) for r in bad.select("src_partition", "src_offset").collect()}
    assert good.count() + len(bad_ids) == msgs.count()
    assert not bad_ids & {(r.src_partition, r.src_offset) for r in good.collect()}


def test_customer_sketches_merge(spark, tables):
    from pyspark.sql import functions as F
    from eventide.plans.metrics import daily_customer_sketches, merge_customer_sketches
    from eventide.tables import read_table
    ev = read_table(spark, tables, "payment_events")
    halves = [ev.filter(F.col("src_partition") % 2 == i) for i in (0, 1)]
    merged = merge_customer_sketches(daily_customer_sketches(halves[0]).unionByName(daily_customer_sketches(halves[1])))
    whole = daily_customer_sketches(ev)
    est = lambda df: {(r[0], r[1]): r[2] for r in df.select(
        "merchant_account_id", "day", F.hll_sketch_estimate("sketch")).collect()}
    assert est(merged) == est(whole)


def test_string_messages_are_keyless(spark):
    from eventide.sinks.messages import string_messages
    df = spark.createDataFrame([(0, 1, "a,b")], "src_partition int, src_offset bigint, line string")
    r = string_messages(df, "line", carry=["src_partition", "src_offset"]).first()
    assert (r.msg_key, r.msg_value) == (None, "a,b")


def test_hopping_count_needs_whole_slides(spark):
    df = spark.createDataFrame([("a", 1)], "s string, ms bigint")
    with pytest.raises(ValueError, match="multiple"):
        hopping_count(df, F.col("ms"), 50, 15, ["s"])


def test_trailing_window_must_be_positive(spark):
    df = arrivals(spark, [("a", 0)])
    with pytest.raises(ValueError, match="positive"):
        trailing_count(df, "k", F.col("t"), 0)


def test_hot_key_arrival_operators_match_python(spark):
    from eventide.operators.ordered import first_occurrence_flags, idle_segments
    rnd = random.Random(5)
    keys = ["hot"] * 100 + [None] * 30 + [f"k{i % 40}" for i in range(170)]
    rnd.shuffle(keys)
    gaps = [rnd.choice([1, 5, 40, 200]) for _ in keys]  # minutes between arrivals
    times, t = [], T0
    for g in gaps:
        t += datetime.timedelta(minutes=g)
        times.append(t)
    types = [rnd.choice(["a", "b", "c"]) for _ in keys]
    rows = [(times[i], 0, i, keys[i], types[i]) for i in range(len(keys))]
    df = spark.createDataFrame(rows, "ingest_ts timestamp, src_partition int, src_offset bigint, k string, t string")

    seen = {r.src_offset: r.seen for r in seen_before(df, ["k"]).collect()}
    flags = {r.src_offset: (r.fa, r.fb) for r in first_occurrence_flags(
        df, ["k"], {"fa": F.col("t") == "a", "fb": F.col("t") == "b"}).collect()}
    first_seen, first_a, first_b = {}, {}, {}
    for i, k in enumerate(keys):
        assert seen[i] == (k in first_seen)
        first_seen.setdefault(k, i)
        assert flags[i] == (types[i] == "a" and k not in first_a, types[i] == "b" and k not in first_b)
        if types[i] == "a":
            first_a.setdefault(k, i)
        if types[i] == "b":
            first_b.setdefault(k, i)

    got = sorted(((r.k or ""), r.segment_start, r.segment_end, r.message_count)
                 for r in idle_segments(df, ["k"], "ingest_ts", 30).collect())
    want, last = [], {}
    for i, k in enumerate(keys):
        if k in last and times[i] - last[k][1] <= datetime.timedelta(minutes=30):
            last[k][1], last[k][2] = times[i], last[k][2] + 1
        else:
            if k in last:
                want.append(((k or ""), *last[k]))
            last[k] = [times[i], times[i], 1]
    want += [((k or ""), *v) for k, v in last.items()]
    assert got == sorted(want)


def test_validity_ranges_across_many_blocks(spark):
    rnd = random.Random(9)
    day = 86_400_000
    rows = [(rnd.choice(["X", "X", "Y"]), rnd.randrange(0, 400) * day // 3, i, f"v{i}") for i in range(250)]
    df = spark.createDataFrame(rows, "k string, t bigint, seq int, name string")
    got = {(r.k, r.valid_from): (r.valid_to, r.name) for r in validity_ranges(df, "k", "t", ["seq"], ["name"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        times = sorted({r[1] for r in rows if r[0] == k})
        for j, t in enumerate(times):
            last = max((r for r in rows if r[0] == k and r[1] == t), key=lambda r: r[2])
            want[(k, t)] = (times[j + 1] if j + 1 < len(times) else None, last[3])
    assert got == want


def test_asof_join_matches_brute_force_across_buckets(spark):
    rnd = random.Random(13)
    versions = [(rnd.choice(["A", "B", "C"]), rnd.randrange(0, 1000), i, f"n{i}") for i in range(60)]
    probes = [(j, rnd.choice(["A", "B", "D", None]), rnd.randrange(-50, 1100)) for j in range(300)]
    vdf = spark.createDataFrame(versions, "k string, t bigint, seq int, name string")
    pdf = spark.createDataFrame(probes, "id int, pk string, pt bigint")
    ranges = validity_ranges(vdf, "k", "t", ["seq"], ["name"])
    got = {r.id: r.name for r in asof_join(pdf, "pk", F.col("pt"), ranges, "k", F.col("valid_from"),
                                            F.col("valid_to"), bucket_ms=37).collect()}
    want = {}
    for j, k, t in probes:
        cands = [v for v in versions if v[0] == k and v[1] <= t]
        if k is not None and cands:
            best_t = max(v[1] for v in cands)
            want[j] = max((v for v in cands if v[1] == best_t), key=lambda v: v[2])[3]
    assert got == want
