"""Sums of decimal text against Python's decimals; the amounts are made up for the test."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from eventide.functions.money import money_parts, money_sum
from eventide.plans.settlement import settlement_statement

EXACT = Context(prec=90, rounding=ROUND_HALF_UP)


def test_sums_are_exact_and_rounded_half_away_from_zero(spark):
    draw, rows = random.Random(7), []
    for group in range(300):
        for _ in range(draw.randint(1, 4)):
            places, size = draw.choice([0, 1, 2, 3, 3, 18]), draw.choice([1, 10, 10 ** 21, 10 ** 34])
            text = str(draw.randrange(size)) + (f".{draw.randrange(10 ** places):0{places}}" if places else "")
            rows.append((group, draw.choice(["", "-", "+"]) + draw.choice([text, "0.005", "1.005", "2.5", ".0050000001"])))
    amounts = spark.createDataFrame(rows, "g int, amount string")
    sums = amounts.groupBy("g").agg(money_sum(*[F.sum(part) for part in money_parts("amount")]).alias("total"))
    expected: dict[int, Decimal] = {}
    for group, text in rows:
        expected[group] = EXACT.add(expected.get(group, Decimal(0)), Decimal(text))
    assert {r.g: r.total for r in sums.collect()} == {g: EXACT.quantize(total, Decimal("0.01")) for g, total in expected.items()}


def test_settlement_of_large_amounts(spark):
    rows = [("capture", "123456789012345678901"), ("capture", "99999999999999999999"), ("capture", "99999999999999999999.5"), ("refund", "0.005")]
    settled = spark.createDataFrame([("m", "EUR", kind, amount, True) for kind, amount in rows],
                                    "merchant_account_id string, currency string, kind string, amount string, valid boolean"
                                    ).withColumn("day", F.lit(None).cast("date"))
    row = settlement_statement(settled).first()
    assert (row.captures, row.captured_amount) == (3, Decimal("323456789012345678899.50"))
    assert (row.refunded_amount, row.net_amount) == (Decimal("0.01"), Decimal("323456789012345678899.49"))
