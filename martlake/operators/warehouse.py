"""Star-schema tables: dimensions with surrogate keys, the calendar and fact rows.

Loads are insert-only: a member already stored is never changed, and reruns insert
nothing. New members get keys after the stored maximum (see ``keys.assign_keys``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import (
    elapsed_days,
    elapsed_hours,
    sunday_week_of_year,
    uniform_draw,
    yyyymmdd_key,
)
from martlake.functions.draws import pick_by_cumulative_share
from martlake.operators.customers import CUSTOMER_ROW_SQL, one_row_per_customer, with_region
from martlake.operators.joins import lookup
from martlake.operators.keys import assign_keys

# Seeded seller tiers and their shares (Basic 60%, Premium 30%, Enterprise 10%).
SELLER_TIERS = ["Basic", "Premium", "Enterprise"]
SELLER_TIER_SHARES = [0.6, 0.3, 0.1]


def conflicting_ids(df: DataFrame, key: str) -> DataFrame:
    """Ids having two or more different rows, with the number of variants.

    The rows of one id are told apart by 64-bit hashes, so whole rows are not shuffled.
    """
    # A hash skips NULLs, so it also takes where they stand.
    row = F.xxhash64(*(value for c in df.columns for value in (F.col(c), F.col(c).isNull())))
    return (
        df.select(key, row.alias("__row")).repartition(key).distinct().groupBy(key).agg(F.count("*").alias("variants"))
        .where(F.col("variants") >= 2)
    )


def one_row_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the smallest tuple of ``columns`` (a fixed, repeatable choice)."""
    picked = df.groupBy(key).agg(F.min(F.struct(*columns)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in columns])


# ---------------------------------------------------------------- dimension rows
def customer_dimension_rows(customers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row per customer id (the same row every report uses) with region from the lookup."""
    one = one_row_per_customer(customers).drop("customer_region")
    return with_region(one, state_regions, "customer_state", "customer_region")


def product_dimension_rows(products: DataFrame, category_labels: DataFrame) -> DataFrame:
    """One row per product id with volume, density, level-1 category and default price range.

    Volume is length x height x width, rounded half up to 2 decimals (NULL if a side is
    NULL). Density is weight over the unrounded volume when the volume is positive, 0
    when it is missing, zero or negative, rounded half up to 4 decimals.
    """
    # Rows equal in product_id are copies, so a whole-row distinct leaves one row per id.
    one = products.distinct()
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    density = (
        F.when(volume.isNull() | (volume <= 0), F.lit(0))
        .otherwise(F.round(F.col("product_weight_g") / volume, 4))
    )
    shaped = one.select(
        "*",
        F.round(volume, 2).try_cast("decimal(12,2)").alias("product_volume_cm3"),
        density.try_cast("decimal(8,4)").alias("product_density_g_cm3"),
        F.lit("Medium").alias("price_range"),
        F.lit(True).alias("is_active"),
    )
    return lookup(shaped, category_labels, "product_category_name", "category_code",
                  {"category_l1": "product_category_l1"})


def seller_rating(seller_id: str | Column, seed: int = 42) -> Column:
    """3.5 + 1.5 * u('rating'), rounded half up to 2 decimals, computed in exact integers."""
    digest = F.md5(F.concat(F.lit(f"{seed}:rating:"), F.col(seller_id) if isinstance(seller_id, str) else seller_id))
    k = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    hundredths = F.lit(350) + F.floor((F.lit(150) * k + F.lit(2 ** 31)) / F.lit(2 ** 32))
    return (hundredths.cast("decimal(10,0)") / F.lit(100)).cast("decimal(3,2)")


def seller_dimension_rows(sellers: DataFrame, state_regions: DataFrame, seed: int = 42) -> DataFrame:
    """One row per seller id with region, seeded tier and rating."""
    cols = ["seller_name", "seller_email", "seller_phone", "seller_zip_code_prefix", "seller_city", "seller_state"]
    one = one_row_per_key(sellers, "seller_id", cols)
    tier = pick_by_cumulative_share(uniform_draw(seed, "tier", "seller_id"), SELLER_TIERS, SELLER_TIER_SHARES)
    shaped = one.select("*", tier.alias("seller_tier"), seller_rating("seller_id", seed).alias("seller_rating"),
                        F.lit(True).alias("is_active"))
    return with_region(shaped, state_regions, "seller_state", "seller_region")


# ---------------------------------------------------------------- calendar
SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}


def date_dimension(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Inclusive daily calendar with names, Sunday-based weeks, seasons and April fiscal years.

    The fiscal year starts in April and is named for the calendar year it ends in.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("full_date")
    )
    d = F.col("full_date")
    day = F.dayofmonth(d)
    suffix = (
        F.when(day.isin(11, 12, 13), "th").when(day % 10 == 1, "st")
        .when(day % 10 == 2, "nd").when(day % 10 == 3, "rd").otherwise("th")
    )
    month = F.month(d)
    season = F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring") \
        .when(month.isin(6, 7, 8), "Summer").otherwise("Fall")
    week = sunday_week_of_year(d)
    return days.select(
        yyyymmdd_key(d).alias("date_key"),
        d,
        day.alias("day_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        suffix.alias("day_suffix"),
        week.alias("week_number"),
        F.concat(F.lit("Week "), week.cast("string")).alias("week_name"),
        month.alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year_number"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        season.alias("season_name"),
        (F.floor((month + 8) % 12 / 3) + 1).cast("int").alias("fiscal_quarter"),
        (F.year(d) + F.when(month >= 4, 1).otherwise(0)).cast("int").alias("fiscal_year"),
    )


# ---------------------------------------------------------------- location
def location_dimension(customers: DataFrame, sellers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Distinct (postcode, city, state) places of customers and sellers, plus key 1 for unknown."""
    places = customers.select(
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
    ).unionByName(sellers.select(
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"), F.col("seller_state").alias("state"),
    ))
    known = places.where(
        F.col("zip_code_prefix").isNotNull() | F.col("city").isNotNull() | F.col("state").isNotNull()
    ).distinct()
    # A struct of the three parts is a unique, non-NULL ordering key even when parts are NULL.
    keyed = assign_keys(
        known.withColumn("__place", F.to_json(F.struct("zip_code_prefix", "city", "state"))),
        "__place", "location_key", start_after=1,
    ).drop("__place")
    unknown = known.sparkSession.createDataFrame(
        [(1, None, None, None)], "location_key bigint, zip_code_prefix string, city string, state string"
    )
    rows = unknown.unionByName(keyed.select("location_key", "zip_code_prefix", "city", "state"))
    return with_region(rows, state_regions, "state", "region")


# ---------------------------------------------------------------- fact rows
def payment_installments(payments: DataFrame) -> DataFrame:
    """Per order: installments summed over distinct payment rows (0 when all are NULL)."""
    # Dealt by order first, so that the distinct and the sum share one shuffle.
    return payments.repartition("order_id").distinct().groupBy("order_id").agg(
        F.coalesce(F.sum("payment_installments"), F.lit(0)).cast("bigint").alias("payment_installments")
    )


def fact_rows(fact: DataFrame, payments: DataFrame | None) -> DataFrame:
    """Fact lines with date key, delivery metrics and per-order payment installments.

    Without a payments export every line gets 1 installment; an order with no payment
    row gets NULL.
    """
    delay = elapsed_days("estimated_time", "delivered_time")
    shaped = fact.select(
        "*",
        yyyymmdd_key(F.to_date("purchase_time")).alias("order_date_key"),
        F.coalesce(yyyymmdd_key(F.to_date("delivered_time")), yyyymmdd_key(F.to_date("purchase_time")))
        .alias("delivery_date_key"),
        delay.alias("delivery_delay_days"),
        F.when(delay <= 0, 1).otherwise(0).alias("is_delivered_ontime"),
        F.when(delay < 0, 1).otherwise(0).alias("is_fast_delivery"),
        elapsed_hours("purchase_time", "approved_time").alias("processing_hours"),
    )
    if payments is None:
        return shaped.withColumn("payment_installments", F.lit(1).cast("bigint"))
    return shaped.join(payment_installments(payments), "order_id", "left")


# ---------------------------------------------------------------- DuckDB oracles (keys excluded)
DIM_CUSTOMER_SQL = "WITH " + CUSTOMER_ROW_SQL + """
SELECT g.customer_id, c.customer_unique_id, g.customer_city, g.customer_state, g.customer_region
FROM customer_geo g JOIN customer_row c USING (customer_id)"""

DIM_PRODUCT_SQL = """
SELECT p.product_id, l.category_l1 AS product_category_l1,
    CAST(round(product_length_cm * product_height_cm * product_width_cm, 2) AS DECIMAL(12,2)) AS product_volume_cm3,
    CAST(CASE WHEN product_length_cm * product_height_cm * product_width_cm IS NULL
              OR product_length_cm * product_height_cm * product_width_cm <= 0 THEN 0
         ELSE round(CAST(product_weight_g AS DECIMAL(38,10))
                    / (product_length_cm * product_height_cm * product_width_cm), 4) END AS DECIMAL(8,4))
        AS product_density_g_cm3,
    'Medium' AS price_range
FROM (SELECT DISTINCT * FROM products) p
LEFT JOIN category_labels l ON p.product_category_name = l.category_code"""

DIM_SELLER_SQL = """
SELECT s.seller_id, r.region_name AS seller_region,
    CASE WHEN ('0x' || substr(md5('42:tier:' || s.seller_id), 1, 8))::UBIGINT / 4294967296.0 < 0.6 THEN 'Basic'
         WHEN ('0x' || substr(md5('42:tier:' || s.seller_id), 1, 8))::UBIGINT / 4294967296.0 < 0.9 THEN 'Premium'
         ELSE 'Enterprise' END AS seller_tier,
    CAST((350 + (150 * ('0x' || substr(md5('42:rating:' || s.seller_id), 1, 8))::UBIGINT + 2147483648)
         // 4294967296) / 100.0 AS DECIMAL(3,2)) AS seller_rating
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_name NULLS FIRST,
            seller_email NULLS FIRST, seller_phone NULLS FIRST, seller_zip_code_prefix NULLS FIRST,
            seller_city NULLS FIRST, seller_state NULLS FIRST) AS rn FROM sellers) WHERE rn = 1) s
LEFT JOIN state_regions r ON s.seller_state = r.state_code"""

LOCATION_DIMENSION_SQL = """
SELECT zip_code_prefix, city, state, r.region_name AS region FROM (
    SELECT customer_zip_code_prefix AS zip_code_prefix, customer_city AS city, customer_state AS state FROM customers
    UNION
    SELECT seller_zip_code_prefix, seller_city, seller_state FROM sellers) p
LEFT JOIN state_regions r ON p.state = r.state_code
WHERE zip_code_prefix IS NOT NULL OR city IS NOT NULL OR state IS NOT NULL
UNION ALL SELECT NULL, NULL, NULL, NULL"""
