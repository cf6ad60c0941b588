"""Customer records: one row per account id, lookups and the listing endpoints.

The customers export can hold several rows per ``customer_id`` (exact repeats and
re-sent accounts with a changed address). Every report takes one row per id; the row
chosen is the smallest by the attribute tuple, so all reports agree on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import pick_by_cumulative_share, uniform_draw
from martlake.operators.joins import lookup

PROFILE_COLUMNS = [
    "customer_city",
    "customer_state",
    "customer_zip_code_prefix",
    "customer_tier",
    "customer_unique_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "customer_region",
    "is_active",
    "created_date",
]
LISTING_COLUMNS = ["customer_id", "customer_name", "customer_city", "customer_state", "customer_tier", "is_active"]


def one_row_per_customer(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``customer_id``: the smallest tuple of ``columns`` (NULLs first) among its rows."""
    cols = columns or PROFILE_COLUMNS
    picked = customers.groupBy("customer_id").agg(F.min(F.struct(*cols)).alias("__row"))
    return picked.select("customer_id", *[F.col(f"__row.{c}").alias(c) for c in cols])


def with_region(df: DataFrame, state_regions: DataFrame, state_column: str, region_column: str) -> DataFrame:
    """Add ``region_column`` from ``state_regions`` by exact state-code match (else NULL)."""
    return lookup(df, state_regions, state_column, "state_code", {"region_name": region_column})


def customer_profile(customers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row per customer with the region looked up from its state."""
    base = one_row_per_customer(customers).drop("customer_region")
    return with_region(base, state_regions, "customer_state", "customer_region")


# Seeded customer tiers and their shares (Bronze 40%, Silver 30%, Gold 20%, Platinum 10%).
TIER_LABELS = ["Bronze", "Silver", "Gold", "Platinum"]
TIER_SHARES = [0.4, 0.3, 0.2, 0.1]


def assign_tier(customer_id: str = "customer_id", seed: int = 42, labels=None, shares=None):
    """Pseudo-random tier with fixed shares, derived from the id (ignores spending)."""
    u = uniform_draw(seed, "tier", customer_id)
    return pick_by_cumulative_share(u, labels or TIER_LABELS, shares or TIER_SHARES)


def customer_tier_assign(customers: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct customer_id with its assigned tier."""
    ids = customers.select("customer_id").distinct()
    return ids.select("customer_id", assign_tier("customer_id", seed).alias("assigned_tier"))


def customer_summary(customers: DataFrame) -> DataFrame:
    """Distinct customers and distinct customers with an active row (NULL is not active)."""
    per_id = customers.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False))).alias("active")
    )
    return per_id.agg(
        F.count("*").alias("total_customers"),
        F.count_if(F.col("active")).alias("active_customers"),
    )


def _first_ids(customers: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest distinct ids (a top-k over the distinct id set)."""
    return customers.select("customer_id").distinct().orderBy("customer_id").limit(count)


def _listing(customers: DataFrame, ids: DataFrame) -> DataFrame:
    # ``ids`` holds at most page * size rows, a bound fixed by the caller's arguments.
    chosen = customers.join(F.broadcast(ids), "customer_id", "left_semi")
    return one_row_per_customer(chosen, LISTING_COLUMNS[1:])


def customers_page(customers: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """Customers at positions (page-1)*size+1 .. page*size in ascending id order.

    The page's ids are found first with a top-k over the distinct ids; only their rows
    are then reduced to one row per id.
    """
    if page < 1 or size < 0:
        raise ValueError("page must be >= 1 and size >= 0")
    ids = customers.select("customer_id").distinct().orderBy("customer_id").offset((page - 1) * size).limit(size)
    return _listing(customers, ids).orderBy("customer_id")


def customers_top(customers: DataFrame, count: int = 10) -> DataFrame:
    """The first ``count`` customers in id order (not ranked by any measure)."""
    return _listing(customers, _first_ids(customers, count)).orderBy("customer_id")


def customer_by_id(customers: DataFrame, customer_id: str) -> DataFrame:
    """Zero or one row for an exact id match."""
    cols = [
        "customer_unique_id", "customer_name", "customer_phone", "customer_email",
        "customer_zip_code_prefix", "customer_city", "customer_state", "customer_tier",
        "is_active", "created_date",
    ]
    matched = customers.where(F.col("customer_id") == F.lit(customer_id))
    return one_row_per_customer(matched, cols)


def smallest_customer_id(customers: DataFrame) -> str | None:
    """The smallest customer id in code-point order (one aggregate value)."""
    row = customers.agg(F.min("customer_id").alias("m")).first()
    return row["m"] if row else None


def customers_by_tier(customers: DataFrame, tier: str) -> DataFrame:
    """Distinct customers having a row whose tier equals ``tier`` exactly."""
    return (
        customers.where(F.col("customer_tier") == F.lit(tier))
        .select("customer_id", "customer_tier")
        .distinct()
    )


def customers_by_city(customers: DataFrame, city: str) -> DataFrame:
    """Distinct customers having a row whose city equals ``city`` exactly."""
    return (
        customers.where(F.col("customer_city") == F.lit(city))
        .select("customer_id", "customer_city")
        .distinct()
    )


def market_coverage(customers: DataFrame, state_regions: DataFrame, top_cities: int = 3) -> DataFrame:
    """Top cities by distinct customers (rank 1..n) and every region reached (rank NULL)."""
    city_counts = (
        customers.where(F.col("customer_city").isNotNull())
        .select("customer_city", "customer_id").distinct()
        .groupBy("customer_city").agg(F.count("*").alias("customer_count"))
    )
    top = city_counts.orderBy(F.desc("customer_count"), F.asc("customer_city")).limit(top_cities)
    from pyspark.sql import Window

    ranked = top.select(
        F.lit("city").alias("kind"),
        F.col("customer_city").alias("item"),
        F.row_number().over(Window.orderBy(F.desc("customer_count"), F.asc("customer_city"))).cast("int").alias("rank"),
        "customer_count",
    )
    with_reg = with_region(
        customers.select("customer_id", "customer_state"), state_regions, "customer_state", "region"
    )
    regions = (
        with_reg.where(F.col("region").isNotNull())
        .select("region", "customer_id").distinct()
        .groupBy("region").agg(F.count("*").alias("customer_count"))
        .select(
            F.lit("region").alias("kind"),
            F.col("region").alias("item"),
            F.lit(None).cast("int").alias("rank"),
            "customer_count",
        )
    )
    return ranked.unionByName(regions)


# DuckDB oracle fragments: one row per customer id chosen by the same rule (smallest
# attribute tuple, NULLs first) and the region looked up from its state.
CUSTOMER_ROW_SQL = """
customer_row AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
            customer_city NULLS FIRST, customer_state NULLS FIRST,
            customer_zip_code_prefix NULLS FIRST, customer_tier NULLS FIRST,
            customer_unique_id NULLS FIRST, customer_name NULLS FIRST,
            customer_phone NULLS FIRST, customer_email NULLS FIRST,
            customer_region NULLS FIRST, is_active NULLS FIRST, created_date NULLS FIRST) AS rn
        FROM customers) WHERE rn = 1
), customer_geo AS (
    SELECT c.customer_id, c.customer_city, c.customer_state, c.customer_tier,
        r.region_name AS customer_region
    FROM customer_row c LEFT JOIN state_regions r ON c.customer_state = r.state_code
)
"""

CUSTOMER_SUMMARY_SQL = """
SELECT count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT CASE WHEN is_active THEN customer_id END) AS active_customers
FROM customers
"""

CUSTOMER_TIER_ASSIGN_SQL = """
SELECT customer_id,
    CASE WHEN u < 0.4 THEN 'Bronze' WHEN u < 0.7 THEN 'Silver' WHEN u < 0.9 THEN 'Gold' ELSE 'Platinum' END
        AS assigned_tier
FROM (SELECT DISTINCT customer_id,
        ('0x' || substr(md5('42:tier:' || customer_id), 1, 8))::UBIGINT / 4294967296.0 AS u
      FROM customers)
"""

CUSTOMERS_PAGE_SQL = "WITH " + CUSTOMER_ROW_SQL + """
SELECT customer_id, customer_name, customer_city, customer_state, customer_tier, is_active
FROM customer_row ORDER BY customer_id LIMIT 50 OFFSET 0
"""

CUSTOMERS_TOP_SQL = "WITH " + CUSTOMER_ROW_SQL + """
SELECT customer_id, customer_name, customer_city, customer_state, customer_tier, is_active
FROM customer_row ORDER BY customer_id LIMIT 10
"""

CUSTOMER_BY_ID_SQL = "WITH " + CUSTOMER_ROW_SQL + """
SELECT customer_id, customer_unique_id, customer_name, customer_phone, customer_email,
    customer_zip_code_prefix, customer_city, customer_state, customer_tier, is_active, created_date
FROM customer_row WHERE customer_id = (SELECT min(customer_id) FROM customers)
"""

CUSTOMERS_BY_TIER_SQL = """
SELECT DISTINCT customer_id, customer_tier FROM customers WHERE customer_tier = 'Gold'
"""

CUSTOMERS_BY_CITY_SQL = """
SELECT DISTINCT customer_id, customer_city FROM customers WHERE customer_city = 'Hòa Phong'
"""

MARKET_COVERAGE_SQL = """
WITH cities AS (
    SELECT customer_city AS item, count(DISTINCT customer_id) AS customer_count
    FROM customers WHERE customer_city IS NOT NULL GROUP BY customer_city
), top AS (
    SELECT 'city' AS kind, item,
        CAST(row_number() OVER (ORDER BY customer_count DESC, item ASC) AS INTEGER) AS rank,
        customer_count
    FROM cities ORDER BY customer_count DESC, item ASC LIMIT 3
)
SELECT * FROM top
UNION ALL
SELECT 'region', r.region_name, CAST(NULL AS INTEGER), count(DISTINCT c.customer_id)
FROM customers c JOIN state_regions r ON c.customer_state = r.state_code
GROUP BY r.region_name
"""
