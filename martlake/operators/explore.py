"""Exploration reports: headline figures, distributions, histograms, top-k and time parts.

Histograms use equal-width bins between the minimum and the maximum, the last bin
closed. The two limits are the only values collected to the driver; bins, counts and
the empty-bin fill stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions import elapsed_days, yyyymmdd_key
from martlake.operators.customers import CUSTOMER_ROW_SQL, assign_tier, customer_profile
from martlake.operators.joins import DEFAULT_BROADCAST_ROWS, row_count_at_most
from martlake.operators.keys import exact_quantiles
from martlake.operators.rfm import bin_by_edges
from martlake.session import materialize
from martlake.operators.fact import FACT_LINES_SQL
from martlake.operators.views import CUSTOMER_FEATURES_SQL, PRODUCT_FEATURES_SQL


def mean_of(c: str | Column) -> Column:
    """Mean of non-NULL values as ``double(sum) / count`` (exact for decimals until the division)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


# ---------------------------------------------------------------- histograms
def equal_width_histogram(spark: SparkSession, values: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins from its minimum to maximum.

    bin = least(bins, 1 + floor(bins * (x - lo) / (hi - lo))); a constant column is
    widened by 0.5 on each side. Every bin 1..bins is returned, empty ones with count 0.
    """
    # Counts per distinct value are computed once (and checkpointed): both the limits and
    # the bins read them, so the upstream plan runs a single time.
    x = (
        values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
        .groupBy("x").agg(F.count("*").alias("n"))
    )
    x = materialize(x)
    limits = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = limits["lo"], limits["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select(
            "bin", F.lit(None).cast("double").alias("bin_start"),
            F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("bigint").alias("count"),
        )
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    n = F.lit(float(bins))
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    binned = x.select(
        F.least(F.lit(bins), (F.lit(1) + F.floor(n * (F.col("x") - lo_c) / (hi_c - lo_c))).cast("int")).alias("bin"),
        "n",
    )
    counts = binned.groupBy("bin").agg(F.sum("n").alias("count"))
    width = (hi_c - lo_c) / n
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (lo_c + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo_c + F.col("bin") * width).alias("bin_end"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def histogram_sql(values_sql: str, bins: int) -> str:
    """DuckDB form of ``equal_width_histogram`` over a query producing column ``x``."""
    return f"""
, hx AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL)
, lim AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                 CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM hx)
, b AS (SELECT CAST(least({bins}, 1 + floor({bins}.0 * (x - lo) / (hi - lo))) AS INTEGER) AS bin
        FROM hx, lim)
, c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / {bins}.0) AS bin_start,
    lo + g.bin * ((hi - lo) / {bins}.0) AS bin_end, coalesce(cnt, 0) AS count
FROM range(1, {bins} + 1) g(bin) CROSS JOIN lim LEFT JOIN c ON c.bin = g.bin
ORDER BY g.bin
"""


# ---------------------------------------------------------------- customers
def customer_kpis(features: DataFrame) -> DataFrame:
    """Buyer count and mean orders, revenue and lifetime days."""
    return features.agg(
        F.count("*").alias("total_customers"),
        mean_of("total_orders").alias("avg_orders_per_customer"),
        mean_of("total_revenue").alias("avg_revenue_per_customer"),
        mean_of("customer_lifetime_days").alias("avg_customer_lifetime_days"),
    )


def _with_share(counts: DataFrame, count_col: str, key: str) -> DataFrame:
    # ``counts`` has one row per region: a small table, so a global window is cheap.
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.select(
        key, count_col, (F.lit(100.0) * F.col(count_col) / total).alias("share_pct")
    ).orderBy(F.desc(count_col), F.asc(key))


def customer_region_distribution(features: DataFrame) -> DataFrame:
    """Buyers per non-NULL region with percentage share, largest first."""
    counts = (
        features.where(F.col("customer_region").isNotNull())
        .groupBy("customer_region").agg(F.count("*").alias("customer_count"))
    )
    return _with_share(counts, "customer_count", "customer_region")


def customer_tier_distribution(features: DataFrame, seed: int = 42) -> DataFrame:
    """Buyers per assigned (seeded) tier, largest first."""
    return (
        features.select(assign_tier("customer_id", seed).alias("customer_tier"))
        .groupBy("customer_tier").agg(F.count("*").alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc("customer_tier"))
    )


# ---------------------------------------------------------------- products
def product_kpis(features: DataFrame) -> DataFrame:
    """Sold-product count, mean distinct orders and mean price revenue per product."""
    return features.agg(
        F.count("*").alias("total_products"),
        mean_of("total_orders").alias("avg_orders_per_product"),
        mean_of("total_revenue").alias("avg_revenue_per_product"),
    )


def product_orders_vs_revenue(features: DataFrame) -> DataFrame:
    return features.select("product_id", "total_orders", "total_revenue")


def top_categories_by_products(features: DataFrame, top: int = 10) -> DataFrame:
    """Level-1 categories with the most sold products (ties by name)."""
    return (
        features.where(F.col("product_category_l1").isNotNull())
        .groupBy("product_category_l1").agg(F.count("*").alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc("product_category_l1"))
        .limit(top)
    )


def top_categories_by_revenue(fact: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """Level-1 categories with the most price revenue over fact lines (ties by name).

    Revenue is summed per product first, so the join with the catalog sees one row per
    sold product rather than one per line.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("price").alias("rev"))
    labelled = per_product.join(catalog.select("product_id", "product_category_l1"), "product_id")
    return (
        labelled.where(F.col("product_category_l1").isNotNull() & F.col("rev").isNotNull())
        .groupBy("product_category_l1").agg(F.sum("rev").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("product_category_l1"))
        .limit(top)
    )


# ---------------------------------------------------------------- delivered orders
def delivered(fact: DataFrame, status: str = "delivered") -> DataFrame:
    return fact.where(F.col("order_status") == F.lit(status))


def monthly_order_volume(fact: DataFrame) -> DataFrame:
    """Distinct delivered orders per purchase month (yyyy-MM); empty months absent."""
    per_order = (
        delivered(fact).where(F.col("purchase_time").isNotNull())
        .select(F.date_format("purchase_time", "yyyy-MM").alias("order_month"), "order_id").distinct()
    )
    return per_order.groupBy("order_month").agg(F.count("*").alias("order_count")).orderBy("order_month")


def hourly_order_volume(fact: DataFrame) -> DataFrame:
    """Distinct delivered orders per hour of purchase (0-23)."""
    per_order = (
        delivered(fact).where(F.col("purchase_time").isNotNull())
        .select(F.hour("purchase_time").alias("order_hour"), "order_id").distinct()
    )
    return per_order.groupBy("order_hour").agg(F.count("*").alias("order_count")).orderBy("order_hour")


def delivered_order_values(fact: DataFrame) -> DataFrame:
    """Per delivered order: price sum (freight excluded) and line count."""
    return delivered(fact).groupBy("order_id").agg(
        F.sum("price").alias("order_value"), F.count("*").alias("lines")
    )


def delivered_order_items(fact: DataFrame, products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Delivered fact lines with product category, price and purchase time, sorted by order."""
    categories = products.select("product_id", "product_category_name").distinct()
    if row_count_at_most(products, max_broadcast_rows):
        categories = F.broadcast(categories)
    return (
        delivered(fact).join(categories, "product_id", "left")
        .select("order_id", "order_item_id", "product_id", "product_category_name", "price",
                F.col("purchase_time").alias("purchase_time"))
        .orderBy("order_id", "order_item_id")
    )


def order_time_parts(fact: DataFrame) -> DataFrame:
    """Purchase date, year-month and hour for each delivered line."""
    return delivered(fact).select(
        "order_id", "order_item_id",
        F.to_date("purchase_time").alias("purchase_date"),
        F.date_format("purchase_time", "yyyy-MM").alias("order_month"),
        F.hour("purchase_time").alias("order_hour"),
    )


def delivery_date_keys(fact: DataFrame, calendar_start: str = "2020-01-01", calendar_end: str = "2025-12-31") -> DataFrame:
    """Order and delivery date keys per line against a contiguous calendar.

    A key exists only for dates inside the calendar; the delivery key falls back to the
    order key when the order is undelivered or delivered outside the calendar. For a
    contiguous calendar the membership test is a range check, so no join is needed.
    """
    start, end = F.to_date(F.lit(calendar_start)), F.to_date(F.lit(calendar_end))

    def key_in_calendar(ts: str) -> Column:
        d = F.to_date(ts)
        return F.when(d.between(start, end), yyyymmdd_key(d))

    order_key = key_in_calendar("purchase_time")
    return fact.select(
        "order_id", "order_item_id",
        order_key.alias("order_date_key"),
        F.coalesce(key_in_calendar("delivered_time"), order_key).alias("delivery_date_key"),
    )


def delivery_metrics(fact: DataFrame) -> DataFrame:
    """Adds delivery_delay_days (floored elapsed days past the estimate) and the two flags."""
    delay = elapsed_days("estimated_time", "delivered_time")
    return (
        fact.withColumn("delivery_delay_days", delay)
        .withColumn("is_delivered_ontime", F.when(F.col("delivery_delay_days") <= 0, 1).otherwise(0))
        .withColumn("is_fast_delivery", F.when(F.col("delivery_delay_days") < 0, 1).otherwise(0))
    )


def delivery_performance_monthly(fact: DataFrame) -> DataFrame:
    """On-time and early rates and mean delay of lines per purchase month."""
    lines = delivery_metrics(fact.where(F.col("purchase_time").isNotNull()))
    return (
        lines.groupBy(F.date_format("purchase_time", "yyyy-MM").alias("order_month"))
        .agg(
            F.count("*").alias("lines"),
            F.count("delivery_delay_days").alias("delivered_lines"),
            F.sum("is_delivered_ontime").alias("ontime"),
            F.sum("is_fast_delivery").alias("fast"),
            mean_of("delivery_delay_days").alias("avg_delay_days"),
        )
        .select(
            "order_month", "lines", "delivered_lines",
            (F.col("ontime") / F.col("lines")).alias("ontime_rate"),
            (F.col("fast") / F.col("lines")).alias("fast_rate"),
            "avg_delay_days",
        )
        .orderBy("order_month")
    )


def region_monthly_revenue(
    fact: DataFrame, customers: DataFrame, state_regions: DataFrame
) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per customer region and purchase month.

    Lines are reduced to one row per order before the join with customer regions, so
    the join shuffles orders, not lines. Buyers without a region form their own group.
    """
    per_order = (
        fact.where(F.col("purchase_time").isNotNull())
        .groupBy("order_id", "customer_id", F.date_format("purchase_time", "yyyy-MM").alias("order_month"))
        .agg(F.sum("total_value").alias("rev"))
    )
    regions = customer_profile(customers, state_regions).select("customer_id", "customer_region")
    per_buyer = (
        per_order.join(regions, "customer_id", "left")
        .groupBy("customer_region", "order_month", "customer_id")
        .agg(F.count("*").alias("orders"), F.sum("rev").alias("rev"))
    )
    return per_buyer.groupBy("customer_region", "order_month").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("rev").cast("decimal(23,2)").alias("total_revenue"),
        F.count("*").cast("bigint").alias("unique_customers"),
    )


# ---------------------------------------------------------------- DuckDB oracles
def _over(base_sql: str, tail: str) -> str:
    """Wrap a full query as CTE ``base`` and append ``tail`` (which selects from ``base``)."""
    return f"WITH base AS ({base_sql})\n{tail}"


TIER_CASE_SQL = """CASE WHEN u < 0.4 THEN 'Bronze' WHEN u < 0.7 THEN 'Silver'
    WHEN u < 0.9 THEN 'Gold' ELSE 'Platinum' END"""

CUSTOMER_KPIS_SQL = _over(CUSTOMER_FEATURES_SQL, """
SELECT count(*) AS total_customers, avg(total_orders) AS avg_orders_per_customer,
    sum(total_revenue)::DOUBLE / count(total_revenue) AS avg_revenue_per_customer,
    sum(customer_lifetime_days)::DOUBLE / count(customer_lifetime_days) AS avg_customer_lifetime_days
FROM base""")

ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = _over(
    CUSTOMER_FEATURES_SQL, histogram_sql("SELECT total_orders AS x FROM base", 50))

CUSTOMER_REVENUE_HISTOGRAM_SQL = _over(
    CUSTOMER_FEATURES_SQL, histogram_sql("SELECT total_revenue AS x FROM base", 50))

CUSTOMER_REGION_DISTRIBUTION_SQL = _over(CUSTOMER_FEATURES_SQL, """
SELECT customer_region, count(*) AS customer_count,
    100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM base WHERE customer_region IS NOT NULL GROUP BY customer_region
ORDER BY customer_count DESC, customer_region""")

CUSTOMER_TIER_DISTRIBUTION_SQL = _over(CUSTOMER_FEATURES_SQL, f"""
SELECT {TIER_CASE_SQL} AS customer_tier, count(*) AS customer_count
FROM (SELECT ('0x' || substr(md5('42:tier:' || customer_id), 1, 8))::UBIGINT / 4294967296.0 AS u FROM base)
GROUP BY 1 ORDER BY customer_count DESC, customer_tier""")

PRODUCT_KPIS_SQL = _over(PRODUCT_FEATURES_SQL, """
SELECT count(*) AS total_products, avg(total_orders) AS avg_orders_per_product,
    sum(total_revenue)::DOUBLE / count(total_revenue) AS avg_revenue_per_product
FROM base""")

PRODUCT_PRICE_HISTOGRAM_SQL = _over(
    PRODUCT_FEATURES_SQL, histogram_sql("SELECT avg_price AS x FROM base", 50))

PRODUCT_ORDERS_VS_REVENUE_SQL = _over(
    PRODUCT_FEATURES_SQL, "SELECT product_id, total_orders, total_revenue FROM base")

TOP_CATEGORIES_BY_PRODUCTS_SQL = _over(PRODUCT_FEATURES_SQL, """
SELECT product_category_l1, count(*) AS product_count FROM base
WHERE product_category_l1 IS NOT NULL GROUP BY 1
ORDER BY product_count DESC, product_category_l1 LIMIT 10""")

TOP_CATEGORIES_BY_REVENUE_SQL = FACT_LINES_SQL + """
SELECT l.category_l1 AS product_category_l1, CAST(sum(f.price) AS DECIMAL(22,2)) AS total_revenue
FROM fact f
JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
JOIN category_labels l ON p.product_category_name = l.category_code
WHERE f.price IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, product_category_l1 LIMIT 10"""

MONTHLY_ORDER_VOLUME_SQL = FACT_LINES_SQL + """
SELECT strftime(purchase_time, '%Y-%m') AS order_month, count(DISTINCT order_id) AS order_count
FROM fact WHERE order_status = 'delivered' AND purchase_time IS NOT NULL
GROUP BY 1 ORDER BY 1"""

HOURLY_ORDER_VOLUME_SQL = FACT_LINES_SQL + """
SELECT CAST(hour(purchase_time) AS INTEGER) AS order_hour, count(DISTINCT order_id) AS order_count
FROM fact WHERE order_status = 'delivered' AND purchase_time IS NOT NULL
GROUP BY 1 ORDER BY 1"""

ORDER_VALUE_HISTOGRAM_SQL = FACT_LINES_SQL + histogram_sql(
    "SELECT sum(price) AS x FROM fact WHERE order_status = 'delivered' GROUP BY order_id", 50)

ITEMS_PER_ORDER_HISTOGRAM_SQL = FACT_LINES_SQL + histogram_sql(
    "SELECT count(*) AS x FROM fact WHERE order_status = 'delivered' GROUP BY order_id", 20)

DELIVERED_ORDER_ITEMS_SQL = FACT_LINES_SQL + """
SELECT f.order_id, f.order_item_id, f.product_id, p.product_category_name, f.price,
    f.purchase_time
FROM fact f LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
WHERE f.order_status = 'delivered'
ORDER BY f.order_id, f.order_item_id"""

ORDER_TIME_PARTS_SQL = FACT_LINES_SQL + """
SELECT order_id, order_item_id, CAST(purchase_time AS DATE) AS purchase_date,
    strftime(purchase_time, '%Y-%m') AS order_month, CAST(hour(purchase_time) AS INTEGER) AS order_hour
FROM fact WHERE order_status = 'delivered'"""

DELIVERY_DATE_KEY_LOOKUP_SQL = FACT_LINES_SQL + """
, cal AS (SELECT CAST(d AS DATE) AS full_date,
                 CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
          FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d))
SELECT f.order_id, f.order_item_id, o.date_key AS order_date_key,
    coalesce(dl.date_key, o.date_key) AS delivery_date_key
FROM fact f
LEFT JOIN cal o ON CAST(f.purchase_time AS DATE) = o.full_date
LEFT JOIN cal dl ON CAST(f.delivered_time AS DATE) = dl.full_date"""

DELIVERY_PERFORMANCE_MONTHLY_SQL = FACT_LINES_SQL + """
, d AS (SELECT *, CAST(floor(date_diff('microsecond', estimated_time, delivered_time) / 86400000000.0) AS INTEGER)
            AS delay FROM fact WHERE purchase_time IS NOT NULL)
SELECT strftime(purchase_time, '%Y-%m') AS order_month, count(*) AS lines,
    count(delay) AS delivered_lines,
    sum(CASE WHEN delay <= 0 THEN 1 ELSE 0 END) / count(*) AS ontime_rate,
    sum(CASE WHEN delay < 0 THEN 1 ELSE 0 END) / count(*) AS fast_rate,
    sum(delay)::DOUBLE / count(delay) AS avg_delay_days
FROM d GROUP BY 1 ORDER BY 1"""

REGION_MONTHLY_REVENUE_SQL = FACT_LINES_SQL + ", " + CUSTOMER_ROW_SQL + """
SELECT g.customer_region, strftime(f.purchase_time, '%Y-%m') AS order_month,
    count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.total_value) AS DECIMAL(23,2)) AS total_revenue,
    count(DISTINCT f.customer_id) AS unique_customers
FROM fact f JOIN customer_geo g USING (customer_id)
WHERE f.purchase_time IS NOT NULL
GROUP BY 1, 2"""


# Price bands by quartile of mean selling price, lowest first.
PRICE_BANDS = ["Low", "Medium", "High", "Premium"]


def product_price_bands(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Band every product by quartile of its mean selling price; unsold products stay Medium.

    Quartile edges are exact interpolated quantiles over sold products' mean prices,
    computed with distributed running counts; only the three edges reach the driver.
    """
    sold = fact.groupBy("product_id").agg(mean_of("price").alias("avg_price"))
    edges = exact_quantiles(sold, "avg_price", [0.25, 0.5, 0.75])
    band = F.element_at(F.array(*[F.lit(b) for b in PRICE_BANDS]), bin_by_edges(F.col("avg_price"), edges))
    ids = products.select("product_id").distinct()
    return ids.join(sold, "product_id", "left").select(
        "product_id", "avg_price", F.coalesce(band, F.lit("Medium")).alias("price_range"))


PRODUCT_PRICE_BANDS_SQL = FACT_LINES_SQL + """
, s AS (SELECT product_id, sum(price)::DOUBLE / count(price) AS avg_price FROM fact GROUP BY product_id)
, e AS (SELECT quantile_cont(avg_price, [0.25, 0.5, 0.75]) AS q FROM s)
SELECT p.product_id, s.avg_price,
    CASE WHEN s.avg_price IS NULL THEN 'Medium'
         ELSE ['Low', 'Medium', 'High', 'Premium'][1 + (q[1] < s.avg_price)::INT + (q[2] < s.avg_price)::INT
                                                    + (q[3] < s.avg_price)::INT] END AS price_range
FROM (SELECT DISTINCT product_id FROM products) p LEFT JOIN s USING (product_id), e"""
