"""Stored model outputs and the business summary built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.keys import assign_keys
from martlake.operators.quality import combine_one_row
from martlake.operators.segments import SEGMENT_NAMES

MODEL_VERSION = "v1.0"

# What the customer view reads of the stored segments, churn risks and lifetime values.
PREDICTIONS = [
    "customer_key long, predicted_date timestamp_ntz, segment_name string",
    "customer_key long, prediction_date timestamp_ntz, churn_probability double, churn_risk_level string",
    "customer_key long, prediction_date timestamp_ntz, predicted_clv_12m double",
]


def churn_rows(pred: DataFrame, importance: dict[str, float], customer_keys: DataFrame) -> DataFrame:
    """Rows of the churn prediction table; the feature importance is the model's, on every row."""
    imp = F.create_map(*[x for k, v in importance.items() for x in (F.lit(k), F.lit(float(v)))])
    now = F.current_timestamp().cast("timestamp_ntz")
    rows = pred.join(customer_keys.select("customer_id", "customer_key"), "customer_id", "left").select(
        "customer_key", "customer_id",
        "churn_probability", "churn_risk_level", imp.alias("feature_importance"),
        now.alias("prediction_date"), now.alias("created_date"), F.lit(MODEL_VERSION).alias("model_version"),
    )
    return assign_keys(rows, "customer_id", "churn_key")


def clv_rows(pred: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Rows of the lifetime-value table."""
    now = F.current_timestamp().cast("timestamp_ntz")
    rows = pred.join(customer_keys.select("customer_id", "customer_key"), "customer_id", "left").select(
        "customer_key", "customer_id",
        "predicted_clv_12m", "predicted_clv_24m", "current_clv", "clv_tier",
        now.alias("prediction_date"), now.alias("created_date"), F.lit(MODEL_VERSION).alias("model_version"),
    )
    return assign_keys(rows, "customer_id", "clv_key")


def latest(stored: DataFrame, when: str, *columns: str) -> DataFrame:
    """The newest stored prediction of every customer key."""
    return (stored.where("customer_key is not null").groupBy("customer_key")
            .agg(F.max_by(F.struct(*columns), when).alias("x")).select("customer_key", "x.*"))


def customer_value_view(
    purchases: DataFrame, fact: DataFrame, customers: DataFrame, segments: DataFrame, churn: DataFrame, clv: DataFrame, clv_cutoff: str,
) -> DataFrame:
    """Every customer's purchases beside the newest stored segment, churn risk and lifetime value.

    ``customers`` is the stored dimension, whose keys lead to the stored predictions. Customers
    never scored have NULLs; ``current_clv`` is their revenue before ``clv_cutoff``.
    """
    spent = fact.where(F.col("purchase_time") < F.lit(clv_cutoff).cast("timestamp_ntz")).groupBy("customer_id").agg(
        F.sum("total_value").cast("decimal(23,2)").alias("current_clv"))
    scored = customers.select("customer_id", "customer_key")
    for found in (latest(segments, "predicted_date", "segment_name"),
                  latest(churn, "prediction_date", "churn_probability", "churn_risk_level"),
                  latest(clv, "prediction_date", "predicted_clv_12m")):
        scored = scored.join(found, "customer_key", "left")
    return purchases.join(scored, "customer_id", "left").join(spent, "customer_id", "left").select(
        "customer_id", "customer_city", "customer_state", F.col("segment_name").alias("customer_segment"), "customer_tier",
        "total_orders", "total_revenue", "avg_order_value", "first_order_date", "last_order_date", "customer_lifetime_days",
        "churn_probability", "churn_risk_level", "predicted_clv_12m", "current_clv")


def customer_insights(fact: DataFrame, segmented: DataFrame, churn: DataFrame) -> DataFrame:
    """VIP buyers, high-risk buyers, total revenue and revenue per buyer, in one row."""
    vip = segmented.agg(F.count_if(F.col("segment_name") == SEGMENT_NAMES["vip"]).alias("vip_customers"))
    risk = churn.agg(F.count_if(F.col("churn_risk_level").isin("High", "Critical")).alias("high_risk_customers"))
    per_buyer = fact.groupBy("customer_id").agg(F.sum("total_value").alias("rev"))
    revenue = per_buyer.agg(F.sum("rev").cast("decimal(23,2)").alias("total_revenue"), F.count("*").alias("buyers"))
    row = combine_one_row(vip, risk, revenue)
    return row.select(
        "vip_customers", "high_risk_customers", "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("buyers")).alias("revenue_per_customer"),
    )
