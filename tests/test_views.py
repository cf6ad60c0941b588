"""Reporting views against DuckDB oracles over the sf0.01 tables."""

from __future__ import annotations

import pytest

from martlake import jobs
from martlake.operators import customers as cust
from martlake.operators import views
from tests.compare import assert_same_rows

CASES = [
    (jobs.customer_analytics, views.CUSTOMER_ANALYTICS_SQL, False),
    (jobs.customer_features, views.CUSTOMER_FEATURES_SQL, False),
    (jobs.product_performance, views.PRODUCT_PERFORMANCE_SQL, False),
    (jobs.product_features, views.PRODUCT_FEATURES_SQL, False),
    (jobs.time_series_sales, views.TIME_SERIES_SALES_SQL, True),
    (jobs.customer_summary, cust.CUSTOMER_SUMMARY_SQL, False),
    (jobs.customer_tier_assign, cust.CUSTOMER_TIER_ASSIGN_SQL, False),
    (jobs.customers_page, cust.CUSTOMERS_PAGE_SQL, True),
    (jobs.customers_top, cust.CUSTOMERS_TOP_SQL, True),
    (jobs.customer_by_id, cust.CUSTOMER_BY_ID_SQL, False),
    (jobs.customers_by_tier, cust.CUSTOMERS_BY_TIER_SQL, False),
    (jobs.customers_by_city, cust.CUSTOMERS_BY_CITY_SQL, False),
    (jobs.market_coverage, cust.MARKET_COVERAGE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=ordered)
