"""Reporting views: per customer, per product and per day.

Measures are aggregated before any join (views that join first multiply rows). The
first aggregation step groups by order, which reuses the ``order_id`` partitioning of
the fact lines, so it needs no shuffle; later steps shuffle only pre-aggregated rows.
Means are ``double(sum) / count`` of the summed lines; ``avg_order_value`` is per
line, as the warehouse defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import calendar_days
from martlake.operators.customers import CUSTOMER_ROW_SQL, customer_profile
from martlake.operators.fact import FACT_LINES_SQL
from martlake.operators.joins import lookup

REVENUE = "decimal(23,2)"
PRICE_REVENUE = "decimal(22,2)"


def customer_purchases(fact: DataFrame) -> DataFrame:
    """Per buyer: total_orders, total_revenue, avg_order_value, first/last order date, lifetime days."""
    per_order = fact.groupBy("customer_id", "order_id").agg(
        F.sum("total_value").alias("rev"),
        F.count("total_value").alias("valued_lines"),
        F.min("purchase_time").alias("first_p"),
        F.max("purchase_time").alias("last_p"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("rev").cast(REVENUE).alias("total_revenue"),
        F.sum("valued_lines").alias("valued_lines"),
        F.min("first_p").alias("first_order_date"),
        F.max("last_p").alias("last_order_date"),
    )
    return per_customer.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("valued_lines")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        calendar_days("first_order_date", "last_order_date").alias("customer_lifetime_days"),
    )


def customer_analytics(fact: DataFrame, customers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row per customer, buyers or not: location, tier and purchase summary."""
    profile = customer_profile(customers, state_regions).select(
        "customer_id", "customer_city", "customer_state", "customer_region", "customer_tier"
    )
    joined = profile.join(customer_purchases(fact), "customer_id", "left")
    return joined.select(
        "customer_id", "customer_city", "customer_state", "customer_region", "customer_tier",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue", "avg_order_value", "first_order_date", "last_order_date",
        "customer_lifetime_days",
    )


def customer_features(fact: DataFrame, customers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """As ``customer_analytics`` for buyers only (inner join), without tier."""
    profile = customer_profile(customers, state_regions).select(
        "customer_id", "customer_city", "customer_state", "customer_region"
    )
    joined = customer_purchases(fact).join(profile, "customer_id", "inner")
    return joined.select(
        "customer_id", "customer_city", "customer_state", "customer_region",
        "total_orders", "total_revenue", "avg_order_value", "first_order_date",
        "last_order_date", "customer_lifetime_days",
    )


def product_sales(fact: DataFrame) -> DataFrame:
    """Per sold product: distinct orders, price revenue, mean price, distinct buyers, delivered lines.

    Three steps: (product, order) reuses the order partitioning; (product, customer)
    collapses repeat buyers; the product step then counts buyers without a distinct
    aggregate, so a very popular product is combined map-side at each step.
    """
    per_order = fact.groupBy("product_id", "order_id", "customer_id").agg(
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.count("delivered_time").alias("delivered_n"),
    )
    per_buyer = per_order.groupBy("product_id", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("delivered_n").alias("delivered_n"),
    )
    per_product = per_buyer.groupBy("product_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("price_sum").cast(PRICE_REVENUE).alias("total_revenue"),
        F.sum("price_n").alias("price_n"),
        F.count("*").alias("unique_customers"),
        F.sum("delivered_n").alias("delivered_orders"),
    )
    return per_product.select(
        "product_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("price_n")).alias("avg_price"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
    )


def product_catalog(products: DataFrame, category_labels: DataFrame) -> DataFrame:
    """One row per product id with its category and level-1 label."""
    # Rows equal in product_id are copies, so a distinct leaves one row per id.
    one = products.select("product_id", "product_category_name").distinct()
    return lookup(one, category_labels, "product_category_name", "category_code", {"category_l1": "product_category_l1"})


def product_performance(fact: DataFrame, products: DataFrame, category_labels: DataFrame) -> DataFrame:
    """One row per product, sold or not; counts are 0 and revenue NULL for unsold products."""
    joined = product_catalog(products, category_labels).join(product_sales(fact), "product_id", "left")
    return joined.select(
        "product_id", "product_category_name", "product_category_l1",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue", "avg_price",
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
    )


def product_features(fact: DataFrame, products: DataFrame, category_labels: DataFrame) -> DataFrame:
    """As ``product_performance`` for sold products only."""
    joined = product_sales(fact).join(product_catalog(products, category_labels), "product_id", "inner")
    return joined.select(
        "product_id", "product_category_name", "product_category_l1", "total_orders",
        "total_revenue", "avg_price", "unique_customers", "delivered_orders",
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per purchase date with sales: distinct orders, revenue, valued lines, distinct buyers."""
    dated = fact.where(F.col("purchase_time").isNotNull()).withColumn("sale_date", F.to_date("purchase_time"))
    per_order = dated.groupBy("sale_date", "order_id", "customer_id").agg(
        F.sum("total_value").alias("rev"),
        F.count("total_value").alias("valued_lines"),
        F.count("*").alias("lines"),
    )
    per_buyer = per_order.groupBy("sale_date", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("rev").alias("rev"),
        F.sum("valued_lines").alias("valued_lines"),
        F.sum("lines").alias("lines"),
    )
    return per_buyer.groupBy("sale_date").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("rev").cast(REVENUE).alias("total_revenue"),
        F.sum("valued_lines").cast("bigint").alias("valued_lines"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count("*").cast("bigint").alias("unique_customers"),
    )


def time_series_sales(fact: DataFrame) -> DataFrame:
    """One row per calendar date from the first to the last purchase date, empty days kept."""
    daily = daily_sales(fact)
    days = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date")
    )
    joined = days.join(daily, days["full_date"] == daily["sale_date"], "left")
    return joined.select(
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.year("full_date").alias("year_number"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("valued_lines")).alias("avg_order_value"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
    ).orderBy("full_date")


# ---------------------------------------------------------------- DuckDB oracles

CUSTOMER_PURCHASES_SQL = """
, purchases AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
        sum(total_value) AS total_revenue, count(total_value) AS valued_lines,
        min(purchase_time) AS first_order_date, max(purchase_time) AS last_order_date
    FROM fact GROUP BY customer_id
)
"""

CUSTOMER_ANALYTICS_SQL = FACT_LINES_SQL + ", " + CUSTOMER_ROW_SQL + CUSTOMER_PURCHASES_SQL + """
SELECT g.customer_id, g.customer_city, g.customer_state, g.customer_region, g.customer_tier,
    coalesce(p.total_orders, 0) AS total_orders,
    CAST(p.total_revenue AS DECIMAL(23,2)) AS total_revenue,
    CAST(p.total_revenue AS DOUBLE) / p.valued_lines AS avg_order_value,
    p.first_order_date, p.last_order_date,
    CAST(date_diff('day', CAST(p.first_order_date AS DATE), CAST(p.last_order_date AS DATE)) AS INTEGER)
        AS customer_lifetime_days
FROM customer_geo g LEFT JOIN purchases p USING (customer_id)
"""

CUSTOMER_FEATURES_SQL = FACT_LINES_SQL + ", " + CUSTOMER_ROW_SQL + CUSTOMER_PURCHASES_SQL + """
SELECT g.customer_id, g.customer_city, g.customer_state, g.customer_region,
    p.total_orders, CAST(p.total_revenue AS DECIMAL(23,2)) AS total_revenue,
    CAST(p.total_revenue AS DOUBLE) / p.valued_lines AS avg_order_value,
    p.first_order_date, p.last_order_date,
    CAST(date_diff('day', CAST(p.first_order_date AS DATE), CAST(p.last_order_date AS DATE)) AS INTEGER)
        AS customer_lifetime_days
FROM purchases p JOIN customer_geo g USING (customer_id)
"""

PRODUCT_SALES_SQL = """
, sales AS (
    SELECT product_id, count(DISTINCT order_id) AS total_orders,
        CAST(sum(price) AS DECIMAL(22,2)) AS total_revenue,
        CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
        count(DISTINCT customer_id) AS unique_customers,
        count(delivered_time) AS delivered_orders
    FROM fact GROUP BY product_id
), catalog AS (
    SELECT p.product_id, p.product_category_name, l.category_l1 AS product_category_l1
    FROM (SELECT DISTINCT product_id, product_category_name FROM products) p
    LEFT JOIN category_labels l ON p.product_category_name = l.category_code
)
"""

PRODUCT_PERFORMANCE_SQL = FACT_LINES_SQL + PRODUCT_SALES_SQL + """
SELECT c.product_id, c.product_category_name, c.product_category_l1,
    coalesce(s.total_orders, 0) AS total_orders, s.total_revenue, s.avg_price,
    coalesce(s.unique_customers, 0) AS unique_customers,
    coalesce(s.delivered_orders, 0) AS delivered_orders
FROM catalog c LEFT JOIN sales s USING (product_id)
"""

PRODUCT_FEATURES_SQL = FACT_LINES_SQL + PRODUCT_SALES_SQL + """
SELECT c.product_id, c.product_category_name, c.product_category_l1, s.total_orders,
    s.total_revenue, s.avg_price, s.unique_customers, s.delivered_orders
FROM sales s JOIN catalog c USING (product_id)
"""

TIME_SERIES_SALES_SQL = FACT_LINES_SQL + """
, daily AS (
    SELECT CAST(purchase_time AS DATE) AS d, count(DISTINCT order_id) AS total_orders,
        sum(total_value) AS total_revenue, count(total_value) AS valued_lines,
        count(DISTINCT customer_id) AS unique_customers
    FROM fact WHERE purchase_time IS NOT NULL GROUP BY 1
), days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS full_date FROM daily
)
SELECT days.full_date, dayname(days.full_date) AS day_name, monthname(days.full_date) AS month_name,
    CAST(year(days.full_date) AS INTEGER) AS year_number,
    coalesce(total_orders, 0) AS total_orders, CAST(total_revenue AS DECIMAL(23,2)) AS total_revenue,
    CAST(total_revenue AS DOUBLE) / valued_lines AS avg_order_value,
    coalesce(unique_customers, 0) AS unique_customers
FROM days LEFT JOIN daily ON days.full_date = daily.d
ORDER BY days.full_date
"""


def product_unique_customers_approx(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per sold product: approximate distinct buyers (HLL sketch) and exact distinct orders.

    The sketch has a fixed size (at most 2^lg_config_k registers) and merges map-side,
    so a very popular product costs no more memory than any other; it counts exactly
    while a product has few buyers. Orders are counted exactly after collapsing lines
    to (product, order) rows, which reuses the order partitioning of the fact lines.
    """
    per_order = fact.groupBy("product_id", "order_id").agg(F.first("customer_id").alias("customer_id"))
    return per_order.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("unique_customers"),
        F.count("*").alias("total_orders"),
    )
