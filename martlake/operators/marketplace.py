"""Reports on sellers, reviews, payments and returning buyers.

Order lines, payments and reviews are reduced to one row per order (or per order and seller)
before anything is grouped by seller, category or month, so a hot seller costs each task one
partial sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import parse_time
from martlake.operators.customers import with_region
from martlake.operators.fact import FACT_LINES_SQL, distinct_lines
from martlake.operators.joins import lookup


def _month(time: str) -> Column:
    return F.date_format(time, "yyyy-MM")


def seller_performance(fact: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, revenue, on-time share and mean review score of every seller, idle ones included.

    A line is on time when it arrives less than 24 hours after the estimate. A review counts
    once for every seller in its order.
    """
    in_time = F.col("delivered_time") < F.col("estimated_time") + F.expr("INTERVAL 24 HOURS")
    per_order = fact.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("lines"), F.count_if(in_time).alias("ontime"), F.sum("total_value").alias("revenue"))
    scores = (reviews.select("order_id", "review_id", "review_score").distinct()
              .groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scored")))
    totals = per_order.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("revenue").cast("decimal(23,2)").alias("total_revenue"),
        (F.sum("ontime") / F.sum("lines")).alias("ontime_share"),
        F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_review_score"))
    return (sellers.select("seller_id").distinct().join(totals, "seller_id", "left")
            .withColumn("total_orders", F.coalesce("total_orders", F.lit(0).cast("bigint"))))


def review_score_summary(reviews: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, mean score and mean days to the answer per product category and month of the review.

    A review counts once for each category in its order; products without a category form one.
    """
    times = (reviews.select("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp")
             .distinct()
             .select("order_id", "review_score", parse_time("review_creation_date").alias("created"),
                     parse_time("review_answer_timestamp").alias("answered"))
             .where("created is not null"))
    categories = (order_items.select("order_id", "product_id").distinct()
                  .join(products.select("product_id", "product_category_name").distinct(), "product_id")
                  .select("order_id", "product_category_name").distinct())
    return (times.join(categories, "order_id")
            .groupBy("product_category_name", _month("created").alias("review_month"))
            .agg(F.count("*").alias("review_count"), F.avg("review_score").alias("avg_score"),
                 (F.avg(F.timestamp_diff("SECOND", F.col("created"), F.col("answered"))) / 86400).alias("avg_answer_days")))


def payment_mix_monthly(payments: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Value paid and share of paid orders per payment type and purchase month.

    An order paid in two ways counts under both, so the shares of a month can exceed 1.
    """
    months = (order_headers.select("order_id", "order_purchase_timestamp").distinct()
              .select("order_id", _month(parse_time("order_purchase_timestamp")).alias("order_month"))
              .where("order_month is not null"))
    per_order = (payments.select("order_id", "payment_sequential", "payment_type", "payment_value").distinct()
                 .join(months, "order_id").groupBy("order_id", "order_month", "payment_type")
                 .agg(F.sum("payment_value").alias("value")))
    # One row of each order stands for the order when a month's orders are counted.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("payment_type")) == 1
    per_type = (per_order.withColumn("first", first.cast("int")).groupBy("order_month", "payment_type")
                .agg(F.sum("value").cast("decimal(22,2)").alias("payment_value"),
                     F.count("*").alias("order_count"), F.sum("first").alias("firsts")))
    orders = F.sum("firsts").over(Window.partitionBy("order_month"))
    return per_type.withColumn("order_share", F.col("order_count") / orders).drop("firsts")


def payment_reconciliation(order_headers: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """What every order costs, what was paid for it, and whether the two agree.

    Orders known only from their lines or payments are listed too. A missing price, freight or
    payment value leaves the amount, and so the state, unknown.
    """

    def total(value: Column) -> Column:
        return F.when(F.count(value) == F.count("*"), F.sum(value))

    due = distinct_lines(order_items).groupBy("order_id").agg(
        total(F.col("price") + F.col("freight_value")).alias("due"), F.lit(True).alias("has_lines"))
    paid = (payments.select("order_id", "payment_sequential", "payment_value").distinct().groupBy("order_id")
            .agg(total(F.col("payment_value")).alias("paid"), F.lit(True).alias("has_payments")))
    orders = order_headers.select("order_id", "order_status").distinct()
    difference = F.col("difference")
    return (orders.join(due, "order_id", "full").join(paid, "order_id", "full")
            .select("order_id", "order_status",
                    F.when(F.col("has_lines"), F.col("due")).otherwise(0).cast("decimal(23,2)").alias("amount_due"),
                    F.when(F.col("has_payments"), F.col("paid")).otherwise(0).cast("decimal(22,2)").alias("amount_paid"))
            .withColumn("difference", (F.col("amount_paid") - F.col("amount_due")).cast("decimal(24,2)"))
            .withColumn("payment_state", F.when(difference == 0, "matched").when(difference < 0, "underpaid")
                        .when(difference > 0, "overpaid").otherwise("unknown")))


def category_of_products(products: DataFrame, category_labels: DataFrame) -> DataFrame:
    """One row per product with its top-level category, NULL if its code has no label."""
    return lookup(products.select("product_id", "product_category_name").dropDuplicates(["product_id"]), category_labels,
                  "product_category_name", "category_code", {"category_l1": "category_l1"}).select("product_id", "category_l1")


def sales_cube(
    fact: DataFrame, products: DataFrame, customers: DataFrame, state_regions: DataFrame, category_labels: DataFrame,
) -> DataFrame:
    """Sales by month, region and category with every subtotal; a flag tells a total from a missing value.

    Distinct orders and buyers are counted without sets: lines are summed per order, orders per
    buyer, and a buyer has one region. Each step first adds the rows of its own totals, so every
    later shuffle carries summed rows only.
    """

    def totalled(rows: DataFrame, column: str, flag: str) -> DataFrame:
        both = rows.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True))))
        return both.withColumn(column, F.when(~F.col(flag), F.col(column)))

    labels = category_of_products(products, category_labels)
    states = with_region(customers.select("customer_id", "customer_state"), state_regions, "customer_state", "region")
    regions = (states.where("region is not null").groupBy("customer_id")
               .agg(F.min(F.struct("customer_state", "region"))["region"].alias("customer_region")))
    sums = F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")
    per_label = (fact.join(labels, "product_id", "left")
                 .groupBy("order_id", "customer_id", _month("purchase_time").alias("order_month"), "category_l1")
                 .agg(F.count("*").alias("line_count"), F.sum("total_value").alias("revenue")))
    per_order = totalled(per_label, "category_l1", "all_categories").groupBy(
        "order_id", "customer_id", "order_month", "category_l1", "all_categories").agg(*sums)
    per_buyer = totalled(per_order, "order_month", "all_months").groupBy(
        "customer_id", "order_month", "category_l1", "all_months", "all_categories").agg(F.count("*").alias("orders"), *sums)
    groups = "order_month", "customer_region", "category_l1", "all_months", "all_regions", "all_categories"
    return totalled(per_buyer.join(regions, "customer_id", "left"), "customer_region", "all_regions").groupBy(*groups).agg(
        F.sum("line_count").alias("line_count"), F.sum("orders").alias("total_orders"),
        F.count("*").alias("unique_customers"), F.sum("revenue").cast("decimal(23,2)").alias("total_revenue"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of the buyers who first bought in a month that buy again, by months since then."""
    active = (fact.where("purchase_time is not null")
              .select("customer_id", (F.year("purchase_time") * 12 + F.month("purchase_time") - 1).alias("month")).distinct())
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = (cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    size = F.max("active_customers").over(Window.partitionBy("cohort"))  # all of them buy in month 0
    return counts.withColumn("cohort_customers", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "active_customers", "cohort_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


# ---------------------------------------------------------------- the same reports in DuckDB SQL
def _time_sql(column: str) -> str:
    return (rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END")


SELLER_PERFORMANCE_SQL = FACT_LINES_SQL + """, sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS total_orders, sum(total_value) AS total_revenue,
        avg(CASE WHEN delivered_time < estimated_time + INTERVAL 24 HOUR THEN 1.0 ELSE 0.0 END) AS ontime_share
    FROM fact GROUP BY 1
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM fact) JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id)
    GROUP BY 1
)
SELECT seller_id, coalesce(total_orders, 0) AS total_orders, total_revenue, ontime_share, avg_review_score
FROM (SELECT DISTINCT seller_id FROM sellers) LEFT JOIN sales USING (seller_id) LEFT JOIN scores USING (seller_id)"""

REVIEW_SCORE_SUMMARY_SQL = f"""
WITH times AS (
    SELECT order_id, review_score, {_time_sql('review_creation_date')} AS created,
        {_time_sql('review_answer_timestamp')} AS answered
    FROM (SELECT DISTINCT * FROM order_reviews)
), categories AS (
    SELECT DISTINCT order_id, product_category_name FROM order_items JOIN products USING (product_id)
)
SELECT product_category_name, strftime(created, '%Y-%m') AS review_month, count(*) AS review_count,
    avg(review_score) AS avg_score, avg(date_diff('second', created, answered)) / 86400 AS avg_answer_days
FROM times JOIN categories USING (order_id) WHERE created IS NOT NULL GROUP BY 1, 2"""

PAYMENT_MIX_MONTHLY_SQL = f"""
WITH paid AS (
    SELECT p.*, strftime(o.bought, '%Y-%m') AS order_month
    FROM (SELECT DISTINCT * FROM order_payments) p
    JOIN (SELECT DISTINCT order_id, {_time_sql('order_purchase_timestamp')} AS bought FROM order_headers) o USING (order_id)
    WHERE o.bought IS NOT NULL
), months AS (SELECT order_month, count(DISTINCT order_id) AS orders FROM paid GROUP BY 1)
SELECT order_month, payment_type, sum(payment_value) AS payment_value, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) / any_value(orders) AS order_share
FROM paid JOIN months USING (order_month) GROUP BY 1, 2"""

PAYMENT_RECONCILIATION_SQL = """
WITH ids AS (
    SELECT order_id FROM order_headers UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments
), due AS (
    SELECT order_id, CASE WHEN bool_and(price + freight_value IS NOT NULL) THEN sum(price + freight_value) END AS due, 1 AS l
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
), paid AS (
    SELECT order_id, CASE WHEN bool_and(payment_value IS NOT NULL) THEN sum(payment_value) END AS paid, 1 AS p
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1
), amounts AS (
    SELECT order_id, order_status, CASE WHEN l = 1 THEN due ELSE 0 END AS amount_due, CASE WHEN p = 1 THEN paid ELSE 0 END AS amount_paid
    FROM ids LEFT JOIN (SELECT DISTINCT order_id, order_status FROM order_headers) USING (order_id)
    LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
)
SELECT *, amount_paid - amount_due AS difference, CASE sign(amount_paid - amount_due)
    WHEN 0 THEN 'matched' WHEN -1 THEN 'underpaid' WHEN 1 THEN 'overpaid' ELSE 'unknown' END AS payment_state
FROM amounts"""

COHORT_RETENTION_SQL = FACT_LINES_SQL + """, firsts AS (
    SELECT customer_id, date_trunc('month', min(purchase_time)) AS cohort FROM fact WHERE purchase_time IS NOT NULL GROUP BY 1
), sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, purchase_time) AS months_since,
    count(DISTINCT customer_id) AS active_customers, any_value(cohort_customers) AS cohort_customers,
    count(DISTINCT customer_id) / any_value(cohort_customers) AS retention
FROM fact JOIN firsts USING (customer_id) JOIN sizes USING (cohort) WHERE purchase_time IS NOT NULL GROUP BY 1, 2"""

SALES_CUBE_SQL = FACT_LINES_SQL + """
, p AS (SELECT DISTINCT product_id, category_l1 FROM products LEFT JOIN category_labels ON category_code = product_category_name)
, c AS (SELECT customer_id, arg_min(region_name, state_code) AS customer_region
        FROM customers LEFT JOIN state_regions ON state_code = customer_state GROUP BY 1)
, x AS (SELECT *, strftime(purchase_time, '%Y-%m') AS order_month FROM fact LEFT JOIN p USING (product_id) LEFT JOIN c USING (customer_id))
SELECT order_month, customer_region, category_l1, grouping(order_month) = 1 AS all_months,
    grouping(customer_region) = 1 AS all_regions, grouping(category_l1) = 1 AS all_categories, count(*) AS line_count,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(total_value) AS DECIMAL(23,2)) AS total_revenue
FROM x GROUP BY CUBE (order_month, customer_region, category_l1)"""
