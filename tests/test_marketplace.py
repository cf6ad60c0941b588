"""Seller, review, payment and cohort reports against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from martlake import jobs
from martlake.operators import marketplace
from tests.compare import assert_same_rows

CASES = [
    (jobs.seller_performance, marketplace.SELLER_PERFORMANCE_SQL),
    (jobs.review_score_summary, marketplace.REVIEW_SCORE_SUMMARY_SQL),
    (jobs.payment_mix_monthly, marketplace.PAYMENT_MIX_MONTHLY_SQL),
    (jobs.payment_reconciliation, marketplace.PAYMENT_RECONCILIATION_SQL),
    (jobs.cohort_retention, marketplace.COHORT_RETENTION_SQL),
    (jobs.sales_cube, marketplace.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_unmatched_orders_keep_their_lines_and_payments(spark):
    orders = spark.createDataFrame([("a", "delivered"), ("a", "delivered"), ("b", "created")], "order_id string, order_status string")
    items = spark.createDataFrame(
        [("a", 1, "p", "s", 5.0, 1.0), ("c", 1, "p", "s", None, 1.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    ).selectExpr("order_id", "order_item_id", "product_id", "seller_id", "cast(price as decimal(12,2)) price",
                 "cast(freight_value as decimal(12,2)) freight_value")
    payments = spark.createDataFrame(
        [("a", 1, 4.0), ("a", 2, 1.5), ("d", 1, 2.0)], "order_id string, payment_sequential int, payment_value double",
    ).selectExpr("order_id", "payment_sequential", "cast(payment_value as decimal(12,2)) payment_value")
    found = {r["order_id"]: (r["order_status"], r["payment_state"])
             for r in marketplace.payment_reconciliation(orders, items, payments).collect()}
    assert found == {"a": ("delivered", "underpaid"), "b": ("created", "matched"), "c": (None, "unknown"), "d": (None, "overpaid")}
