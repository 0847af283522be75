"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from eventide.plans import metrics


def test_distinct_customers_within_five_percent(spark, tables, duck):
    exact = {(m, str(d)): n for m, d, n in duck.execute(
        "SELECT merchant_account_id, CAST(make_timestamp(created_at * 1000) AS DATE), "
        "count(DISTINCT intent.customer_id) FROM payment_events "
        "WHERE intent.customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = {(r.merchant_account_id, str(r.day)): r.customers
           for r in metrics.approx_distinct_customers_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_latency_quantiles_have_ranks_near_the_target(spark, tables, duck):
    lat = duck.execute(
        "SELECT a.processor, epoch_ms(a.acked_at) - m.created_at FROM "
        "(SELECT DISTINCT ON (src_partition, src_offset) * FROM payment_events) m "
        "JOIN event_acks a ON a.event_id = m.event_id WHERE m.created_at IS NOT NULL").fetchall()
    groups: dict[str, list[int]] = {}
    for p, v in lat:
        groups.setdefault(p, []).append(v)
    got = {r.processor: r for r in metrics.ack_latency_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for p, values in groups.items():
        values.sort()
        n = len(values)
        assert got[p].pairs == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            v = getattr(got[p], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (p, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (p, col)
