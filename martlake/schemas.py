"""Declared schemas of the raw exports and of the warehouse tables.

Raw times stay text: they are parsed strictly by ``functions.parse_time`` so that
unparseable exports become NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(12, 2)

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_name", S), ("customer_phone", S),
    ("customer_email", S), ("customer_zip_code_prefix", S), ("customer_city", S),
    ("customer_state", S), ("customer_region", S), ("customer_tier", S), ("is_active", B),
    ("created_date", TS),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_name", S), ("seller_email", S), ("seller_phone", S),
    ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I),
    ("product_weight_g", T.DecimalType(10, 2)), ("product_length_cm", T.DecimalType(8, 2)),
    ("product_height_cm", T.DecimalType(8, 2)), ("product_width_cm", T.DecimalType(8, 2)),
)
ORDER_HEADERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
    ("order_approved_at", S), ("order_delivered_carrier_date", S),
    ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY),
)
ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
)
STATE_REGIONS = _schema(("state_code", S), ("region_name", S))
CATEGORY_LABELS = _schema(("category_code", S), ("category_l1", S))

# The seven exports, in load order.
EXPORTS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
}
LOOKUPS: dict[str, T.StructType] = {
    "state_regions": STATE_REGIONS,
    "category_labels": CATEGORY_LABELS,
}
ALL_TABLES: dict[str, T.StructType] = {**EXPORTS, **LOOKUPS}


# ---------------------------------------------------------------- warehouse tables
AUDIT = [("created_date", TS), ("updated_date", TS)]
KEY2 = T.DecimalType(12, 2)

DIM_CUSTOMER = _schema(
    ("customer_key", L), ("customer_id", S), ("customer_unique_id", S), ("customer_name", S),
    ("customer_phone", S), ("customer_email", S), ("customer_zip_code_prefix", S), ("customer_city", S),
    ("customer_state", S), ("customer_region", S), ("customer_tier", S), ("customer_segment", S),
    ("is_active", B), ("created_date", TS), ("updated_date", TS),
)
DIM_PRODUCT = _schema(
    ("product_key", L), ("product_id", S), ("product_category_name", S), ("product_category_l1", S),
    ("product_category_l2", S), ("product_name_length", I), ("product_description_length", I),
    ("product_photos_qty", I), ("product_weight_g", T.DecimalType(10, 2)),
    ("product_length_cm", T.DecimalType(8, 2)), ("product_height_cm", T.DecimalType(8, 2)),
    ("product_width_cm", T.DecimalType(8, 2)), ("product_volume_cm3", KEY2),
    ("product_density_g_cm3", T.DecimalType(8, 4)), ("price_range", S), ("is_active", B), *AUDIT,
)
DIM_SELLER = _schema(
    ("seller_key", L), ("seller_id", S), ("seller_name", S), ("seller_email", S), ("seller_phone", S),
    ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S), ("seller_region", S),
    ("seller_tier", S), ("seller_rating", T.DecimalType(3, 2)), ("is_active", B), *AUDIT,
)
FACT_SALES = _schema(
    ("sales_key", L), ("customer_key", L), ("product_key", L), ("seller_key", L), ("location_key", L),
    ("order_id", S), ("order_item_id", I), ("customer_id", S), ("product_id", S), ("seller_id", S),
    ("order_status", S), ("order_date_key", I), ("delivery_date_key", I), ("price", MONEY),
    ("freight_value", MONEY), ("total_value", T.DecimalType(13, 2)), ("payment_installments", L),
    ("purchase_time", TS), ("approved_time", TS), ("carrier_time", TS), ("delivered_time", TS),
    ("estimated_time", TS), ("delivery_delay_days", I), ("processing_time_hours", I),
    ("is_delivered_ontime", I), ("is_fast_delivery", I), ("purchase_month", S), ("added_by", S), ("corrected_by", S), *AUDIT,
)

# Declared warehouse tables and the defaults a load fills in for omitted columns.
WAREHOUSE: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "fact_sales": FACT_SALES,
}
DEFAULTS: dict[str, object] = {"is_active": True, "location_key": 1}
