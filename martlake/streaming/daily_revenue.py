"""Daily sales totals kept current from the streaming fact table.

Each micro-batch of new fact lines names the purchase dates it touches; those days are
recomputed from the whole fact table (a batch read of the committed sink) and their
partitions of the daily table are overwritten. Recomputing a day is idempotent, so a
replayed micro-batch after a restart cannot double count, and a line arriving years
late simply refreshes its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.operators.views import daily_sales
from martlake.streaming.fact_ingest import read_fact_sink


def refresh_days(spark: SparkSession, touched: DataFrame, fact_path: str, daily_path: str) -> None:
    """Recompute and overwrite the daily rows of the ``touched`` sale dates.

    The touched dates are collected (at most one per calendar day of the data's span);
    their months filter the fact partitions, so only those months' files are read.
    """
    days = [r["sale_date"] for r in
            touched.select("sale_date").where(F.col("sale_date").isNotNull()).distinct().collect()]
    if not days:
        return
    months = sorted({d.strftime("%Y-%m") for d in days})
    fact = (
        read_fact_sink(spark, fact_path)
        .where(F.col("purchase_month").isin(months))
        .where(F.to_date("purchase_time").isin(days))
    )
    totals = daily_sales(fact).select(
        F.col("sale_date"), "total_orders", "line_count", "total_revenue")
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sale_date").parquet(daily_path))


def start_daily_revenue(
    spark: SparkSession,
    fact_path: str,
    fact_schema,
    daily_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow the fact table as a stream and keep the daily table current."""
    stream = spark.readStream.format("parquet").schema(fact_schema).load(fact_path)
    touched = stream.select(F.to_date("purchase_time").alias("sale_date"))

    def per_batch(batch: DataFrame, _batch_id: int) -> None:
        refresh_days(spark, batch, fact_path, daily_path)

    writer = touched.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).select("sale_date", "total_orders", "line_count", "total_revenue")
