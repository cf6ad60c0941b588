"""Weekly revenue forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators.fact import FACT_LINES_SQL
from martlake.operators.forecast import forecast_revenue
from tests.compare import assert_same_rows

ACTUAL_SQL = FACT_LINES_SQL + """
, sold AS (SELECT category_l1, purchase_time, total_value FROM fact
    JOIN (SELECT DISTINCT product_id, product_category_name FROM products) USING (product_id)
    LEFT JOIN category_labels ON product_category_name = category_code),
week AS (SELECT CAST(unnest(range(DATE '2024-10-02', DATE '2025-01-01', INTERVAL 7 DAY)) AS DATE) AS week_start),
category AS (SELECT category_l1, coalesce(sum(total_value) FILTER (purchase_time >= DATE '2024-10-02' - 91), 0) / 13 AS level
    FROM sold WHERE purchase_time < DATE '2024-10-02' GROUP BY 1),
series AS (SELECT c.category_l1, week_start, any_value(level) AS level, coalesce(sum(total_value), 0) AS actual_revenue
    FROM category c CROSS JOIN week LEFT JOIN sold s ON s.category_l1 IS NOT DISTINCT FROM c.category_l1
        AND purchase_time >= week_start AND purchase_time < week_start + 7 GROUP BY 1, 2)
"""


def test_forecast_is_no_worse_than_the_last_quarter(spark, sf_dir, duck):
    got = jobs.sales_forecast(spark, sf_dir).persist()
    assert_same_rows(got.drop("forecast_revenue"), duck, ACTUAL_SQL + "SELECT category_l1, week_start, actual_revenue FROM series")
    error = got.selectExpr("sum(abs(forecast_revenue - actual_revenue))").first()[0]
    repeated = duck.execute(ACTUAL_SQL + "SELECT sum(abs(level - actual_revenue)) FROM series").fetchone()[0]
    assert error <= repeated and got.where("forecast_revenue < 0").isEmpty()


def test_forecast_of_made_up_sales(spark):
    cutoff = dt.date(2024, 10, 2)
    noon = dt.datetime(2024, 10, 2, 12)
    # Product a sells for 10 every week, b for 26 in one week only, c after the cutoff only; d lacks its price and time.
    sales = [("a", noon - dt.timedelta(weeks=w), 10.0) for w in range(1, 40)]
    sales += [("b", noon - dt.timedelta(weeks=2), 26.0), ("c", noon, 5.0), ("d", None, None), ("a", noon, None)]
    fact = spark.createDataFrame(sales, "product_id string, purchase_time timestamp_ntz, total_value double").withColumn(
        "total_value", F.col("total_value").cast("decimal(13,2)"))
    products = spark.createDataFrame([(p, p) for p in "abcd"], "product_id string, product_category_name string")
    labels = spark.createDataFrame([("a", "A"), ("c", "C"), ("d", "D")], "category_code string, category_l1 string")
    rows = forecast_revenue(fact, products, labels, cutoff).orderBy("category_l1", "week_start").collect()
    assert {r["category_l1"] for r in rows} == {None, "A"} and len(rows) == 26
    level = {r["category_l1"]: r["forecast_revenue"] for r in rows}
    assert level["A"] == 10.0 and level[None] in (0.0, 2.0)
    assert all(r["actual_revenue"] == 0 for r in rows) and rows[0]["week_start"] == cutoff
    assert forecast_revenue(fact.limit(0), products, labels, cutoff).isEmpty()
