"""Settlement quarantine and the changelog of basket prices."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.changelog import fold
from eventide.plans import settlement
from eventide.session import run_folder
from tests.conftest import spark_rows


def test_rejected_events_are_quarantined(spark, tables):
    statement, quarantine = settlement.write_settlement(spark, tables, run_folder(spark, "settlement-test"))
    assert quarantine.count() == statement.agg(F.sum("rejected")).first()[0] > 0


def test_basket_price_changelog_folds_to_the_averages(spark, tables):
    folded = fold(settlement.current_basket_unit_price_changelog(spark, tables), ["merchant_account_id"],
                  ["units", "avg_unit_price_cents"])
    assert spark_rows(folded) == spark_rows(settlement.current_basket_unit_price(spark, tables))
