"""Changelog jobs against an event-by-event simulation in plain Python.

The simulation processes messages one at a time in arrival order, keeping
per-merchant state in dictionaries, exactly as the jobs describe; the Spark
jobs compute the same changelogs with set-based running scans.
"""

from __future__ import annotations

import decimal
import re

import pytest

from eventide.plans import changelogs
from tests.conftest import duck_views, norm, spark_rows

MONEY = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def money(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    return decimal.Decimal(t) if MONEY.match(t) else None


def cents(s):
    v = money(s)
    if v is None:
        return None
    v = v * 100
    return int(v) if v == v.to_integral_value() else None


def field(d, *path):
    for p in path:
        if d is None:
            return None
        d = d.get(p)
    return d


def truncating_div(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def arrivals(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duck_views(folder)
    res = con.execute("SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events "
                      "ORDER BY ingest_ts, src_partition, src_offset")
    cols = [d[0] for d in res.description]
    return folder, [dict(zip(cols, r)) for r in res.fetchall()]


def simulate_metrics(rows):
    state, out = {}, []
    zero = decimal.Decimal(0)
    for r in rows:
        m, et = r["merchant_account_id"], r["event_type"]
        st = state.get(m)
        old = None if st is None else dict(st["row"])
        if st is None:
            st = state[m] = {"row": {"rc": 0, "ac": 0, "red": zero, "cc": 0, "ca": zero, "rfc": 0, "rfa": zero,
                                     "icc": 0, "iar": 0, "max": None}, "created": set(), "received": set(), "seq": 0}
        row = st["row"]
        row["rc"] += et == "payment_attempt.received"
        row["ac"] += et == "payment_attempt.authorized"
        row["cc"] += et == "payment_attempt.capture_requested"
        row["rfc"] += et == "refund.succeeded"
        if et == "payment_attempt.authentication_redirected":
            row["red"] += money(field(r, "attempt", "amount")) or 0
        if et == "payment_attempt.capture_requested":
            row["ca"] += money(field(r, "attempt", "captured_amount")) or 0
        if et == "refund.succeeded":
            row["rfa"] += money(field(r, "refund", "refund_amount")) or 0
        if et == "payment_intent.created" and r["payment_intent_id"] not in st["created"]:
            st["created"].add(r["payment_intent_id"])
            row["icc"] += 1
        if et == "payment_attempt.received" and r["payment_intent_id"] not in st["received"]:
            st["received"].add(r["payment_intent_id"])
            row["iar"] += 1
        if r["created_at"] is not None:
            row["max"] = r["created_at"] if row["max"] is None else max(row["max"], r["created_at"])

        def emit(flag, x):
            st["seq"] += 1
            out.append((m, st["seq"], flag, x["rc"], x["ac"], x["red"], x["cc"], x["ca"], x["rfc"], x["rfa"],
                        x["icc"], x["iar"], x["max"]))
        if old is None:
            emit(True, row)
        elif old != row:
            emit(False, old)
            emit(True, row)
    return out


def simulate_weighted_avg(rows):
    state, out = {}, []
    for r in rows:
        if r["event_type"] != "payment_intent.created":
            continue
        for p in field(r, "intent", "products") or []:
            v, w = cents(p["unit_price"]), p["quantity"]
            if v is None or w is None:
                continue
            m = r["merchant_account_id"]
            s = state.setdefault(m, {"sv": 0, "sw": 0, "n": 0, "seq": 0, "avg": None})
            s["sv"] += v * w
            s["sw"] += w
            s["n"] += 1
            new = truncating_div(s["sv"], s["sw"]) if s["sw"] != 0 else None
            if s["n"] == 1:
                s["seq"] += 1
                out.append((m, s["seq"], True, new))
            elif new != s["avg"]:
                out.append((m, s["seq"] + 1, False, s["avg"]))
                out.append((m, s["seq"] + 2, True, new))
                s["seq"] += 2
            s["avg"] = new
    return out


def simulate_top2(rows):
    state, out = {}, []
    for r in rows:
        if r["event_type"] != "payment_attempt.capture_requested":
            continue
        v = cents(field(r, "attempt", "captured_amount"))
        if v is None:
            continue
        m = r["merchant_account_id"]
        s = state.setdefault(m, {"top": [], "seq": 0})
        old = list(s["top"])
        s["top"] = sorted(s["top"] + [v], reverse=True)[:2]
        for rank in (1, 2):
            o = old[rank - 1] if len(old) >= rank else None
            n = s["top"][rank - 1] if len(s["top"]) >= rank else None
            if n != o:
                if o is not None:
                    s["seq"] += 1
                    out.append((m, s["seq"], False, o, rank))
                s["seq"] += 1
                out.append((m, s["seq"], True, n, rank))
    return out


def rows_of(tuples):
    return sorted((tuple(norm(v) for v in t) for t in tuples), key=repr)


def test_metrics_changelog(spark, arrivals):
    folder, rows = arrivals
    assert spark_rows(changelogs.merchant_metrics_changelog(spark, folder)) == rows_of(simulate_metrics(rows))


def test_weighted_avg_changelog(spark, arrivals):
    folder, rows = arrivals
    got = changelogs.weighted_avg_unit_price_changelog(spark, folder)
    assert spark_rows(got) == rows_of(simulate_weighted_avg(rows))


def test_top2_changelog(spark, arrivals):
    folder, rows = arrivals
    got = changelogs.top2_captured_amounts_changelog(spark, folder)
    assert spark_rows(got) == rows_of(simulate_top2(rows))
