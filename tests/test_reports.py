"""Counts that two builds report in the log."""

from __future__ import annotations

import logging

from keelson.plans import customers, gold


def test_builds_report_eligible_customers_and_missing_lookups(spark, small_root, caplog):
    with caplog.at_level(logging.INFO):
        customers.loyal_customers_top10_job(spark, small_root)
        gold.dim_product_job(spark, small_root)
    assert "eligible_customers" in caplog.text and "without_brand" in caplog.text
