"""Jobs whose output is a wire format or a decode, checked by independent reading."""

from __future__ import annotations

import datetime
import json

import pytest

from eventide.plans import changelogs, enrichment, ingest, publish
from tests.conftest import spark_rows


def zigzag(buf: bytes, pos: int) -> tuple[int, int]:
    """A varint as the Avro spec writes it, read byte by byte."""
    shift = value = 0
    while True:
        if pos >= len(buf):
            raise EOFError
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (value >> 1) ^ -(value & 1), pos


def read_rate(value: bytes | None, with_source: bool):
    """Decode one rate frame (null-first unions of long, string, long[, string]) or return None."""
    if value is None or len(value) < 5:
        return None
    pos, out = 5, []
    try:
        for kind in ("long", "string", "long") + (("string",) if with_source else ()):
            branch, pos = zigzag(value, pos)
            if branch == 0:
                out.append(None)
                continue
            if branch != 1:
                return None
            if kind == "long":
                v, pos = zigzag(value, pos)
            else:
                n, pos = zigzag(value, pos)
                if n < 0 or pos + n > len(value):
                    return None
                v, pos = bytes(value[pos:pos + n]).decode("utf-8"), pos + n
            out.append(v)
    except (EOFError, UnicodeDecodeError):
        return None
    return out


@pytest.fixture(scope="module")
def frames(duck):
    return duck.execute("SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, msg_key, "
                        "msg_value FROM rate_frames").fetchall()


def ts(ms):
    return None if ms is None else (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)).isoformat()


def test_rate_frames_decode(spark, tables, frames):
    want = []
    for part, off, _, value in frames:
        rec = read_rate(value, False)
        if rec is not None:
            want.append((part, off, int.from_bytes(value[1:5], "big", signed=True), rec[0], rec[1], ts(rec[2])))
    assert spark_rows(ingest.rate_frames_decode(spark, tables)) == sorted(want, key=repr)


def test_rate_frames_by_schema_id(spark, tables, frames):
    want = []
    for part, off, _, value in frames:
        if value is None or len(value) < 5:
            continue
        sid = int.from_bytes(value[1:5], "big", signed=True)
        if sid not in (1, 2):
            continue
        rec = read_rate(value, sid == 2)
        if rec is not None:
            want.append((part, off, sid, rec[0], rec[1], ts(rec[2]), rec[3] if sid == 2 else None))
    assert spark_rows(ingest.rate_frames_by_schema_id(spark, tables)) == sorted(want, key=repr)


def test_republished_frames_decode_to_the_same_records(spark, tables, frames):
    out = {(r.src_partition, r.src_offset): r for r in publish.rate_frames_republish(spark, tables).collect()}
    expected = {}
    for part, off, key, value in frames:
        if value is None or len(value) < 5:
            continue
        sid = int.from_bytes(value[1:5], "big", signed=True)
        rec = read_rate(value, sid == 2) if sid in (1, 2) else None
        if rec is not None:
            expected[(part, off)] = (key, rec + ([None] if sid == 1 else []))
    assert set(out) == set(expected)
    for k, (key, rec) in expected.items():
        r = out[k]
        assert bytes(r.msg_key) == bytes(key) if key is not None else r.msg_key is None
        wid = int.from_bytes(bytes(r.msg_value)[1:5], "big", signed=True)
        got = read_rate(bytes(r.msg_value), wid == 2)
        assert got[:3] == rec[:3] and (rec[3] is None or got[3] == rec[3])


def test_malformed_counts_reconcile_with_the_ingest_jobs(spark, tables, duck):
    counts = {r.source: (r.received, r.dropped) for r in ingest.malformed_message_counts(spark, tables).collect()}
    kept = {"rate_lines": ingest.rate_lines_parse, "currency_lines": ingest.currency_lines_parse,
            "account_lines": ingest.account_lines_parse, "rate_frames": ingest.rate_frames_decode}
    for source, job in kept.items():
        received = duck.execute(f"SELECT count(*) FROM (SELECT DISTINCT src_partition, src_offset FROM {source})"
                                ).fetchone()[0]
        assert counts[source] == (received, received - job(spark, tables).count())


def test_enriched_json_messages_carry_the_enriched_rows(spark, tables):
    msgs = publish.enriched_json_append_messages(spark, tables).collect()
    rows = {(r.src_partition, r.src_offset): r for r in enrichment.payment_rate_enrichment(spark, tables).collect()}
    assert len(msgs) == len(rows)
    for m in msgs:
        env = json.loads(m.msg_value)
        assert [f["field"] for f in env["schema"]["fields"]] == publish.ENVELOPE_FIELDS
        row = rows[(m.src_partition, m.src_offset)]
        p = env["payload"]
        assert m.msg_key == row.event_id == p["event_id"]
        assert p["created_at"] == str(row.created_at)
        assert p["rate_time"] == row.rate_time.strftime("%Y-%m-%d %H:%M:%S.") + f"{row.rate_time.microsecond // 1000:03d}"
        assert p["mid"] == (row.mid if row.mid is not None else "null")


def test_metrics_json_messages_match_the_changelog(spark, tables):
    msgs = changelogs.metrics_json_retract_messages(spark, tables)
    ch = {(r.merchant_account_id, r.seq): r for r in changelogs.merchant_metrics_changelog(spark, tables).collect()}
    for m in msgs.collect():
        p = json.loads(m.msg_value)["payload"]
        r = ch[(m.merchant_account_id, m.seq)]
        assert p["retractFlag"] == ("true" if r.flag else "false")
        assert p["attempt_captured_amount"] == f"{r.attempt_captured_amount:.2f}"
        assert p["max_created_at"] == (str(r.max_created_at) if r.max_created_at is not None else "null")
    assert msgs.count() == len(ch)


def test_rate_currency_asof(spark, tables, frames, duck):
    from eventide.plans.ingest import CURRENCY_LINES_ARRIVAL_SQL
    names: dict[str, dict[int, tuple]] = {}
    for _, _, ingest_ts, id_, name, ctime in duck.execute(
            f"SELECT src_partition, src_offset, ingest_ts, id, name, ctime FROM ({CURRENCY_LINES_ARRIVAL_SQL}) "
            "ORDER BY ingest_ts, src_partition, src_offset").fetchall():
        if id_ is not None and ctime is not None:
            names.setdefault(id_, {})[ctime] = (name, ctime)  # later arrivals replace equal times
    want = []
    for part, off, _, value in frames:
        rec = read_rate(value, False)
        if rec is None or rec[1] is None:
            continue
        t = rec[2] if rec[2] is not None else 0
        versions = [c for c in names.get(rec[1], {}) if c <= t]
        if versions:
            name, ctime = names[rec[1]][max(versions)]
            want.append((part, off, rec[0], rec[1], ts(rec[2]), rec[1], name, ctime))
    assert spark_rows(enrichment.rate_currency_asof(spark, tables)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_fields_agree_with_python_csv(spark, data_root, folder):
    import csv
    import os
    import duckdb
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name, n, job in [("rate_lines", 6, ingest.rate_lines_parse), ("account_lines", 3, ingest.account_lines_parse),
                         ("currency_lines", 3, ingest.currency_lines_parse)]:
        want = {}
        for p, o, line in con.execute(
                f"SELECT DISTINCT src_partition, src_offset, line FROM '{path}/{name}.parquet'").fetchall():
            if line is None:
                continue
            fields = [""] if line == "" else next(csv.reader([line], strict=False), [])
            if len(fields) == n:
                want[(p, o)] = [f if f != "" else None for f in fields]
        got = {(r[0], r[1]): list(r[2:]) for r in job(spark, path).collect()}
        assert set(got) == set(want), name
        for k, fields in want.items():
            # Text fields are compared as parsed; typed fields are checked elsewhere.
            text = [i for i, t in enumerate(got[k]) if isinstance(t, str) or t is None and fields[i] is None]
            assert [got[k][i] for i in text] == [fields[i] for i in text], (name, k)
