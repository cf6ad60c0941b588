"""Weekly revenue forecasts per product category, by whichever simple method did best on past quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.marketplace import category_of_products
from martlake.session import materialize

# Levels that a forecast may repeat: the mean or median of so many weeks before it. The first wins ties.
METHODS = [(kind, weeks) for weeks in (13, 26, 52, 104) for kind in ("mean", "median")]
TESTED_QUARTERS = 4


def weekly_revenue(fact: DataFrame, products: DataFrame, category_labels: DataFrame, cutoff: dt.date) -> DataFrame:
    """Revenue per category and seven-day week; week 0 begins at ``cutoff``, earlier ones are negative.

    Lines are summed per product before they meet the categories.
    """
    week = F.floor(F.datediff(F.to_date("purchase_time"), F.lit(cutoff)) / 7).cast("int")
    per_product = (fact.where("purchase_time is not null").groupBy("product_id", week.alias("week"))
                   .agg(F.sum("total_value").alias("revenue")))
    return (per_product.join(category_of_products(products, category_labels), "product_id", "left")
            .groupBy("category_l1", "week").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(23,2)").alias("revenue")))


def _level(series: str, end: int, kind: str, weeks: int) -> Column:
    """The mean or median of the ``weeks`` entries of an array before position ``end``."""
    length = min(weeks, end)
    past = F.slice(series, end - length + 1, length)
    if kind == "mean":
        return F.aggregate(past, F.lit(0.0), lambda total, x: total + x) / length
    ordered = F.sort_array(past)
    return (ordered[(length - 1) // 2] + ordered[length // 2]) / 2


def _error(series: str, start: int, weeks: int, level: Column) -> Column:
    return F.aggregate(F.slice(series, start + 1, weeks), F.lit(0.0), lambda total, x: total + F.abs(x - level))


def forecast_revenue(fact: DataFrame, products: DataFrame, category_labels: DataFrame, cutoff: dt.date,
                     weeks: int = 13) -> DataFrame:
    """Forecast and actual revenue of every category that sold before ``cutoff``, for ``weeks`` weeks from it.

    Each method first forecasts the last quarters before the cutoff from what came before them; the one
    with the least absolute error over all categories makes the forecast. Products without a category
    form one of their own (NULL). A week without sales counts as 0. Without any earlier sale the
    result is empty.
    """
    weekly = materialize(weekly_revenue(fact, products, category_labels, cutoff).where(F.col("week") < weeks))
    first = weekly.agg(F.min("week")).first()[0]
    history = max(0, -(first or 0))
    # One row per category, holding one number per week.
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "revenue")))
    series = weekly.groupBy("category_l1").agg(by_week.alias("by_week"), F.min("week").alias("first")).where("first < 0").select(
        "category_l1", F.transform(F.sequence(F.lit(-history), F.lit(weeks - 1)), lambda w: F.coalesce(
            F.col("by_week")[w], F.lit(0).cast("decimal(23,2)"))).alias("revenue"))
    series = series.withColumn("amount", F.col("revenue").cast("array<double>"))
    method = METHODS[0]
    starts = [s for s in (history - weeks * (i + 1) for i in range(TESTED_QUARTERS)) if s >= weeks]
    if starts:
        errors = series.agg(*(F.sum(sum((_error("amount", s, weeks, _level("amount", s, *m)) for s in starts), F.lit(0.0)))
                              for m in METHODS)).first()
        method = METHODS[min(range(len(METHODS)), key=lambda i: errors[i])]
    level = _level("amount", history, *method) if history else F.lit(0.0)
    future = F.posexplode(F.slice("revenue", history + 1, weeks)).alias("week", "actual_revenue")
    return series.select("category_l1", level.alias("forecast_revenue"), future).select(
        "category_l1", F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"), "forecast_revenue", "actual_revenue")
