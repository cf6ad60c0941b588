"""Data-quality checks over raw exports and loaded fact lines.

Checks are one pass per table: every count of a table comes from one aggregate, and
the one-row results of several tables are combined with a union followed by a
``max`` per column (no cross join, nothing collected).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import parse_time, standardize_name
from martlake.operators.fact import FACT_LINES_SQL
from martlake.operators.joins import DEFAULT_BROADCAST_ROWS, row_count_at_most
from martlake.sources.raw import RawTables


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------- quality report
def quality_report(raw: RawTables, fact: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Record counts, null checks and a 0-100 score (100 minus ``penalty`` per violation).

    The score is absolute by design: ten bad lines score 0 at any data size.
    """
    customers = raw["customers"].agg(F.count_distinct("customer_id").alias("total_customers"))
    products = raw["products"].agg(F.count_distinct("product_id").alias("total_products"))
    lines = fact.agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
        F.count_if(F.col("purchase_time").isNull()).alias("null_purchase_times"),
    )
    merged = combine_one_row(customers, products, lines)
    violations = F.col("null_customer_ids") + F.col("null_purchase_times")
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.lit(100.0) - F.lit(penalty) * violations))
    return merged.select(
        "total_customers", "total_products", "total_orders", "null_customer_ids",
        "null_purchase_times", score.cast("double").alias("quality_score"),
    )


def nested_quality_report(report: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Shape a ``quality_report`` row as the nested JSON document the load writes."""
    stamp = as_of if as_of is not None else F.current_timestamp()
    return report.select(
        F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.struct(
            F.col("total_customers").alias("customers"),
            F.col("total_products").alias("products"),
            F.col("total_orders").alias("orders"),
        ).alias("record_counts"),
        F.struct(
            F.col("null_customer_ids").alias("null_customer_ids"),
            F.col("null_purchase_times").alias("null_purchase_dates"),
        ).alias("null_checks"),
        F.col("quality_score").alias("data_quality_score"),
    )


def quality_revenue_summary(raw: RawTables, fact: DataFrame) -> DataFrame:
    """Distinct sellers, revenue over fact lines and the per-line mean value."""
    sellers = raw["sellers"].agg(F.count_distinct("seller_id").alias("total_sellers"))
    revenue = fact.agg(
        F.sum("total_value").cast("decimal(23,2)").alias("total_revenue"),
        F.count("total_value").alias("valued_lines"),
    )
    merged = combine_one_row(sellers, revenue)
    return merged.select(
        "total_sellers", "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("valued_lines")).alias("avg_order_value"),
    )


# ---------------------------------------------------------------- names and contacts
ASCII_ONLY = r"^[\x00-\x7F]*\z"
PHONE_PATTERN = r"^09[0-9]{8}\z"
EMAIL_PATTERN = r"^[^@\t\n\x0B\f\r ]+@[^@\t\n\x0B\f\r ]*\.example\.(com|net|org)\z"


def _pct(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.lit(100.0) * F.col(part) / F.col(whole))


def quality_ascii_names(raw: RawTables) -> DataFrame:
    """Share of plain-ASCII names per entity over distinct rows."""
    def one(entity: str, df: DataFrame, name: str) -> DataFrame:
        rows = df.distinct()
        agg = rows.agg(
            F.count(name).alias("total_names"),
            F.count_if(F.col(name).rlike(ASCII_ONLY)).alias("ascii_names"),
        )
        return agg.select(F.lit(entity).alias("entity"), "total_names", "ascii_names",
                          _pct("ascii_names", "total_names").alias("ascii_pct"))

    return one("customers", raw["customers"], "customer_name").unionByName(
        one("sellers", raw["sellers"], "seller_name"))


def quality_contact_formats(raw: RawTables) -> DataFrame:
    """Share of well-formed phones (09 + 8 digits) and e-mails per entity over distinct rows."""
    def one(entity: str, df: DataFrame, phone: str, email: str) -> DataFrame:
        agg = df.distinct().agg(
            F.count("*").alias("rows"),
            F.count_if(F.coalesce(F.col(phone).rlike(PHONE_PATTERN), F.lit(False))).alias("valid_phones"),
            F.count_if(F.coalesce(F.col(email).rlike(EMAIL_PATTERN), F.lit(False))).alias("valid_emails"),
        )
        return agg.select(F.lit(entity).alias("entity"), "rows", "valid_phones", "valid_emails",
                          _pct("valid_phones", "rows").alias("phone_pct"),
                          _pct("valid_emails", "rows").alias("email_pct"))

    return one("customers", raw["customers"], "customer_phone", "customer_email").unionByName(
        one("sellers", raw["sellers"], "seller_phone", "seller_email"))


def standardize_names(raw: RawTables) -> DataFrame:
    """Each distinct non-NULL customer and seller name with its standardised form."""
    def one(entity: str, df: DataFrame, name: str) -> DataFrame:
        names = df.select(F.col(name).alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
        return names.select(F.lit(entity).alias("entity"), "raw_name",
                            standardize_name("raw_name").alias("standardized_name"))

    return one("customers", raw["customers"], "customer_name").unionByName(
        one("sellers", raw["sellers"], "seller_name"))


# ---------------------------------------------------------------- keys
KEY_RULES = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "order_items": ["order_id", "order_item_id"],
}


def key_violations(table_name: str, df: DataFrame, key: list[str], extra_null_checks: dict[str, str] | None = None) -> DataFrame:
    """Rows a warehouse would reject: NULL key, duplicate key rows and conflicting key values.

    Rows are first reduced to distinct rows with their multiplicity, then to keys with
    their row count and number of variants; both steps combine partially before the
    shuffle, so a heavily repeated key does not overload one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = per_row.groupBy(*key).agg(
        F.sum("__n").alias("rows"),
        F.count("*").alias("variants"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("__n")).otherwise(0)).alias(f"null_{alias}")
          for alias, c in (extra_null_checks or {}).items()],
    )
    flagged = per_key.withColumn("__null_key", key_null)
    agg = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("__null_key"), F.col("rows"))), F.lit(0)).alias("null_key"),
        (F.coalesce(F.sum(F.when(~F.col("__null_key"), F.col("rows"))), F.lit(0))
         - F.count_if(~F.col("__null_key"))).alias("duplicate_key"),
        F.count_if(~F.col("__null_key") & (F.col("variants") >= 2)).alias("conflicting_key"),
        *[F.coalesce(F.sum(f"null_{alias}"), F.lit(0)).alias(f"null_{alias}") for alias in (extra_null_checks or {})],
    )
    rules = ["null_key", "duplicate_key", "conflicting_key"] + [f"null_{a}" for a in (extra_null_checks or {})]
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def constraint_violations(raw: RawTables) -> DataFrame:
    """Violation counts per (table, rule) for the dimension keys and the line key."""
    parts = [key_violations(t, raw[t], KEY_RULES[t]) for t in ("customers", "sellers", "products")]
    parts.append(key_violations("order_items", raw["order_items"], KEY_RULES["order_items"],
                                {"price": "price", "freight": "freight_value"}))
    return reduce(DataFrame.unionByName, parts)


RELATIONSHIPS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
]


# Columns that identify a row of each child table; rows that agree on them are copies.
ROW_KEYS = {
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
}


def foreign_key_orphans(raw: RawTables, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per relationship, distinct child rows and distinct keys whose parent row is missing."""
    parts = []
    for child, column, parent, parent_column in RELATIONSHIPS:
        per_key = (
            raw[child].select(*dict.fromkeys([*ROW_KEYS[child], column])).distinct().where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count("*").alias("rows"))
        )
        parents = raw[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
        if row_count_at_most(raw[parent], max_broadcast_rows):
            parents = F.broadcast(parents)
        else:
            parents = parents.distinct()
        orphans = per_key.join(parents, column, "left_anti")
        parts.append(orphans.agg(
            F.lit(f"{child}.{column}").alias("relationship"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count("*").alias("orphan_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- exports
def raw_extract_profile(raw: RawTables, names: list[str]) -> DataFrame:
    """Per export: present, rows read, distinct rows and distinct first-column values."""
    spark = next(iter(raw.frames.values())).sparkSession if raw.frames else None
    parts = []
    for name in names:
        df = raw.get(name)
        if df is None:
            continue
        first = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
        parts.append(per_row.agg(
            F.lit(name).alias("table_name"),
            F.lit(True).alias("present"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct(first).alias("distinct_keys"),
        ))
    missing = [n for n in names if raw.get(n) is None]
    if missing and spark is not None:
        parts.append(spark.createDataFrame(
            [(n, False, None, None, None) for n in missing],
            "table_name string, present boolean, rows_read bigint, distinct_rows bigint, distinct_keys bigint",
        ))
    return reduce(DataFrame.unionByName, parts)


def installments_per_order(payments: DataFrame) -> DataFrame:
    """Per order over distinct payment rows: installment sum (0 when all NULL) and row count."""
    columns = ["order_id", "payment_sequential", "payment_installments"]
    return payments.select(*columns).distinct().groupBy("order_id").agg(
        F.coalesce(F.sum("payment_installments"), F.lit(0)).cast("bigint").alias("payment_installments"),
        F.count("*").alias("payment_rows"),
    )


def review_times(reviews: DataFrame) -> DataFrame:
    """Distinct review rows with creation and answer times parsed (bad text becomes NULL).

    Rows that agree on review and order are copies, so the long texts are left out first.
    """
    columns = ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"]
    return reviews.select(*columns).distinct().select(
        "review_id", "order_id", "review_score",
        parse_time("review_creation_date").alias("review_created"),
        parse_time("review_answer_timestamp").alias("review_answered"),
    )


# ---------------------------------------------------------------- DuckDB oracles
QUALITY_REPORT_SQL = FACT_LINES_SQL + """
, q AS (SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
        (SELECT count(DISTINCT product_id) FROM products) AS total_products,
        (SELECT count(*) FROM fact) AS total_orders,
        (SELECT count(*) FROM fact WHERE customer_id IS NULL) AS null_customer_ids,
        (SELECT count(*) FROM fact WHERE purchase_time IS NULL) AS null_purchase_times)
SELECT *, CAST(greatest(0, least(100, 100 - 10 * (null_customer_ids + null_purchase_times))) AS DOUBLE)
    AS quality_score FROM q"""

QUALITY_REVENUE_SUMMARY_SQL = FACT_LINES_SQL + """
SELECT (SELECT count(DISTINCT seller_id) FROM sellers) AS total_sellers,
    CAST(sum(total_value) AS DECIMAL(23,2)) AS total_revenue,
    sum(total_value)::DOUBLE / count(total_value) AS avg_order_value
FROM fact"""

QUALITY_ASCII_NAMES_SQL = """
SELECT 'customers' AS entity, count(customer_name) AS total_names,
    count(*) FILTER (WHERE regexp_full_match(customer_name, '[\\x00-\\x7F]*')) AS ascii_names,
    CASE WHEN count(customer_name) > 0 THEN 100.0 * count(*) FILTER (WHERE regexp_full_match(customer_name, '[\\x00-\\x7F]*')) / count(customer_name) END AS ascii_pct
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'sellers', count(seller_name),
    count(*) FILTER (WHERE regexp_full_match(seller_name, '[\\x00-\\x7F]*')),
    CASE WHEN count(seller_name) > 0 THEN 100.0 * count(*) FILTER (WHERE regexp_full_match(seller_name, '[\\x00-\\x7F]*')) / count(seller_name) END
FROM (SELECT DISTINCT * FROM sellers)"""

_EMAIL_RE = "[^@\\t\\n\\x0B\\f\\r ]+@[^@\\t\\n\\x0B\\f\\r ]*\\.example\\.(com|net|org)"
QUALITY_CONTACT_FORMATS_SQL = f"""
SELECT 'customers' AS entity, count(*) AS rows,
    count(*) FILTER (WHERE regexp_full_match(customer_phone, '09[0-9]{{8}}')) AS valid_phones,
    count(*) FILTER (WHERE regexp_full_match(customer_email, '{_EMAIL_RE}')) AS valid_emails,
    100.0 * count(*) FILTER (WHERE regexp_full_match(customer_phone, '09[0-9]{{8}}')) / count(*) AS phone_pct,
    100.0 * count(*) FILTER (WHERE regexp_full_match(customer_email, '{_EMAIL_RE}')) / count(*) AS email_pct
FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'sellers', count(*),
    count(*) FILTER (WHERE regexp_full_match(seller_phone, '09[0-9]{{8}}')),
    count(*) FILTER (WHERE regexp_full_match(seller_email, '{_EMAIL_RE}')),
    100.0 * count(*) FILTER (WHERE regexp_full_match(seller_phone, '09[0-9]{{8}}')) / count(*),
    100.0 * count(*) FILTER (WHERE regexp_full_match(seller_email, '{_EMAIL_RE}')) / count(*)
FROM (SELECT DISTINCT * FROM sellers)"""


def _key_rules_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {table}
UNION ALL SELECT '{table}', 'duplicate_key', count({key}) - count(DISTINCT {key}) FROM {table}
UNION ALL SELECT '{table}', 'conflicting_key', count(*) FROM (
    SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
    GROUP BY {key} HAVING count(*) >= 2)"""


CONSTRAINT_VIOLATIONS_SQL = (
    _key_rules_sql("customers", "customer_id") + "\nUNION ALL"
    + _key_rules_sql("sellers", "seller_id") + "\nUNION ALL"
    + _key_rules_sql("products", "product_id") + """
UNION ALL SELECT 'order_items', 'null_key', count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'duplicate_key',
    count(*) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items
                             WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL))
    FROM order_items
UNION ALL SELECT 'order_items', 'conflicting_key', count(*) FROM (
    SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items)
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    GROUP BY order_id, order_item_id HAVING count(*) >= 2)
UNION ALL SELECT 'order_items', 'null_price', count(*) FILTER (WHERE price IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'null_freight', count(*) FILTER (WHERE freight_value IS NULL) FROM order_items""")


def _orphans_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}.{column}' AS relationship, count(*) AS orphan_rows, count(DISTINCT {column}) AS orphan_keys
FROM (SELECT DISTINCT * FROM {child}) c
WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"""


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL".join(_orphans_sql(*r) for r in RELATIONSHIPS)

INSTALLMENTS_PER_ORDER_SQL = """
SELECT order_id, coalesce(sum(payment_installments), 0) AS payment_installments, count(*) AS payment_rows
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id"""

REVIEW_TIMES_PARSE_SQL = r"""
SELECT review_id, order_id, review_score,
    CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_created,
    CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answered
FROM (SELECT DISTINCT * FROM order_reviews)"""


def _extract_sql(name: str, first: str) -> str:
    return f"""
SELECT '{name}' AS table_name, true AS present, count(*) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
    count(DISTINCT {first}) AS distinct_keys
FROM {name}"""


RAW_EXTRACT_SQL = "\nUNION ALL".join(
    _extract_sql(n, f) for n, f in [
        ("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id"),
        ("order_headers", "order_id"), ("order_items", "order_id"), ("order_payments", "order_id"),
        ("order_reviews", "review_id"),
    ])
