"""Exploration reports against DuckDB oracles over the sf0.01 tables."""

from __future__ import annotations

import pytest

from martlake import jobs
from martlake.operators import explore as ex
from tests.compare import assert_same_rows

CASES = [
    (jobs.customer_kpis, ex.CUSTOMER_KPIS_SQL, False),
    (jobs.orders_per_customer_histogram, ex.ORDERS_PER_CUSTOMER_HISTOGRAM_SQL, True),
    (jobs.customer_revenue_histogram, ex.CUSTOMER_REVENUE_HISTOGRAM_SQL, True),
    (jobs.customer_region_distribution, ex.CUSTOMER_REGION_DISTRIBUTION_SQL, True),
    (jobs.customer_tier_distribution, ex.CUSTOMER_TIER_DISTRIBUTION_SQL, True),
    (jobs.product_kpis, ex.PRODUCT_KPIS_SQL, False),
    (jobs.product_price_histogram, ex.PRODUCT_PRICE_HISTOGRAM_SQL, True),
    (jobs.product_orders_vs_revenue, ex.PRODUCT_ORDERS_VS_REVENUE_SQL, False),
    (jobs.top_categories_by_products, ex.TOP_CATEGORIES_BY_PRODUCTS_SQL, True),
    (jobs.top_categories_by_revenue, ex.TOP_CATEGORIES_BY_REVENUE_SQL, True),
    (jobs.monthly_order_volume, ex.MONTHLY_ORDER_VOLUME_SQL, True),
    (jobs.hourly_order_volume, ex.HOURLY_ORDER_VOLUME_SQL, True),
    (jobs.order_value_histogram, ex.ORDER_VALUE_HISTOGRAM_SQL, True),
    (jobs.items_per_order_histogram, ex.ITEMS_PER_ORDER_HISTOGRAM_SQL, True),
    (jobs.delivered_order_items, ex.DELIVERED_ORDER_ITEMS_SQL, True),
    (jobs.order_time_parts, ex.ORDER_TIME_PARTS_SQL, False),
    (jobs.delivery_date_key_lookup, ex.DELIVERY_DATE_KEY_LOOKUP_SQL, False),
    (jobs.delivery_performance_monthly, ex.DELIVERY_PERFORMANCE_MONTHLY_SQL, True),
    (jobs.region_monthly_revenue, ex.REGION_MONTHLY_REVENUE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=ordered)


def test_price_bands(spark, sf_dir, duck):
    assert_same_rows(jobs.product_price_bands(spark, sf_dir), duck, ex.PRODUCT_PRICE_BANDS_SQL)


def test_unique_customers_approx(spark, sf_dir):
    approx = {r["product_id"]: r for r in jobs.product_unique_customers_approx(spark, sf_dir).collect()}
    exact = {r["product_id"]: r for r in jobs.product_features(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    within = 0
    for pid, e in exact.items():
        a = approx[pid]
        assert a["total_orders"] == e["total_orders"]
        err = abs(a["unique_customers"] - e["unique_customers"]) / e["unique_customers"]
        assert err <= 0.15
        if e["unique_customers"] <= 10:
            assert a["unique_customers"] == e["unique_customers"]
        within += err <= 0.05
    assert within >= 0.95 * len(exact)
