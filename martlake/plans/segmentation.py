"""Customer segmentation: RFM scores -> k-means segments -> stored segment table.

The per-buyer measure table is checkpointed once (it is scanned for quantile edges,
ranks and scores); the segmented table is checkpointed before profiles and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import rfm, segments
from martlake.operators.keys import assign_keys
from martlake.session import checkpoint_root

MODEL_VERSION = "v1.0"


def scored_buyers(spark: SparkSession, fact: DataFrame, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    """RFM measures and quintile scores of every buyer (materialised)."""
    checkpoint_root(spark)
    measures = rfm.rfm_measures(fact, as_of).checkpoint()
    return rfm.rfm_scores(measures).checkpoint()


def segmented_buyers(spark: SparkSession, scores: DataFrame, k: int = 4, restarts: int = 50, seed: int = 42) -> DataFrame:
    checkpoint_root(spark)
    return segments.segment_buyers(scores, k, restarts, seed).checkpoint()


def segment_rows(segmented: DataFrame, customer_keys: DataFrame, predicted_at: str | None = None) -> DataFrame:
    """Rows of the segment table: one per buyer, stamped with model version and time."""
    when = F.lit(predicted_at).cast("timestamp_ntz") if predicted_at else F.current_timestamp().cast("timestamp_ntz")
    rows = segmented.join(customer_keys.select("customer_id", "customer_key"), "customer_id", "left").select(
        "customer_key", "customer_id",
        F.col("cluster").alias("segment_id"), "segment_name",
        F.lit(None).cast("decimal(5,4)").alias("segment_probability"),
        "rfm_score",
        when.alias("predicted_date"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_date"),
        F.lit(MODEL_VERSION).alias("model_version"),
    )
    return assign_keys(rows, "customer_id", "segment_key")
