"""Streaming ingest: held lines, repeats and restarts, on small made-up files."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from martlake import schemas
from martlake.plans.tables import append
from martlake.streaming import daily_revenue, fact_ingest


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_holds_lines_dedupes_and_resumes(spark, tmp_path):
    base = str(tmp_path)
    items, headers = os.path.join(base, "items"), os.path.join(base, "headers")
    sink, ckpt = os.path.join(base, "fact"), os.path.join(base, "ckpt")
    # Made-up ids and amounts for the test.
    products = spark.createDataFrame([("p1",), ("p2",)], "product_id string")
    sellers = spark.createDataFrame([("s1",)], "seller_id string")
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    item = lambda o, n, p: (o, n, p, "s1", "2024-01-01 00:00:00", Decimal("10.00"), Decimal("1.00"))
    header = lambda o: (o, "c1", "delivered", "2024-01-02 10:00:00", None, None, None, None)

    _write(spark, [item("o1", 1, "p1"), item("o2", 1, "p2"), item("o3", 1, "zz")], schemas.ORDER_ITEMS, items)
    _write(spark, [header("o1")], schemas.ORDER_HEADERS, headers)

    def run():
        lines = fact_ingest.fact_line_stream(spark, items, headers, products, sellers, customers)
        fact_ingest.start_fact_ingest(lines, sink, ckpt).awaitTermination()
        return sorted((r["order_id"], r["order_item_id"]) for r in spark.read.parquet(sink).collect())

    assert run() == [("o1", 1)]
    # o2's header arrives late; o1's line is sent again; o3 names an unknown product.
    _write(spark, [header("o2"), header("o3"), header("o1")], schemas.ORDER_HEADERS, headers)
    _write(spark, [item("o1", 1, "p1")], schemas.ORDER_ITEMS, items)
    assert run() == [("o1", 1), ("o2", 1)]
    assert run() == [("o1", 1), ("o2", 1)]

    daily_path, dckpt = os.path.join(base, "daily"), os.path.join(base, "dckpt")
    schema = spark.read.parquet(sink).schema
    daily_revenue.start_daily_revenue(spark, sink, schema, daily_path, dckpt).awaitTermination()
    daily_revenue.start_daily_revenue(spark, sink, schema, daily_path, dckpt).awaitTermination()
    rows = daily_revenue.read_daily(spark, daily_path).collect()
    assert len(rows) == 1 and rows[0]["total_orders"] == 2 and rows[0]["line_count"] == 2
    assert rows[0]["total_revenue"] == Decimal("22.00")


def test_batches_write_few_files_and_count_once(spark, tmp_path):
    base = str(tmp_path)
    items, headers, sink, ckpt = (os.path.join(base, name) for name in ("items", "headers", "fact", "ckpt"))
    # Made-up ids and amounts for the test. A line without a number is still one line.
    members = [spark.createDataFrame([(i,)], f"{what}_id string")
               for i, what in (("p1", "product"), ("s1", "seller"), ("c1", "customer"))]
    item = lambda o, n: (o, n, "p1", "s1", "2024-01-01 00:00:00", Decimal("10.00"), Decimal("1.00"))
    header = lambda o: (o, "c1", "delivered", "2024-01-02 10:00:00", None, None, None, None)
    orders = [f"o{i}" for i in range(40)]
    _write(spark, [item(o, n) for o in orders for n in (1, None)], schemas.ORDER_ITEMS, items)
    _write(spark, [header(o) for o in orders[:30]], schemas.ORDER_HEADERS, headers)

    def run():
        lines = fact_ingest.fact_line_stream(spark, items, headers, *members)
        fact_ingest.start_fact_ingest(lines, sink, ckpt).awaitTermination()
        return fact_ingest.read_fact_sink(spark, sink), lines

    stored, _ = run()
    assert stored.count() == 60
    # One month's lines lie in one file, however many tasks joined them, and no state store holds them.
    assert len(stored.inputFiles()) == 1 and not os.path.exists(os.path.join(ckpt, "state"))
    _write(spark, [header(o) for o in orders], schemas.ORDER_HEADERS, headers)
    _write(spark, [item(o, n) for o in orders for n in (1, None)], schemas.ORDER_ITEMS, items)
    stored, lines = run()
    assert stored.count() == 80 and stored.select("order_id", "order_item_id").distinct().count() == 80
    # A batch that runs again after a stop adds nothing.
    again = spark.read.schema(schemas.ORDER_ITEMS).parquet(items).select(
        *fact_ingest.LINE_COLUMNS, *(F.lit(None).cast("string").alias(c) for c in ("customer_id", "order_status")),
        F.lit(None).cast("timestamp_ntz").alias("purchase_time"), F.lit(False).alias("is_order"))
    fact_ingest.ingest_batch(lines, again, 1, sink, f"{ckpt}/received")
    assert fact_ingest.read_fact_sink(spark, sink).count() == 80


def test_daily_totals_leave_out_a_stopped_batch(spark, tmp_path):
    base = str(tmp_path)
    sink, daily_path = os.path.join(base, "fact"), os.path.join(base, "daily")
    # Made-up ids and amounts for the test.
    rows = spark.sql("""SELECT 'o1' AS order_id, 1 AS order_item_id, 'c1' AS customer_id, 11.00BD AS total_value,
        TIMESTAMP_NTZ '2024-01-02 10:00:00' AS purchase_time, '2024-01' AS purchase_month""")
    stored = append(spark, rows, sink, "batch-0-whole", partition_by=["purchase_month"])
    # The files that a batch left when it was stopped before its commit mark.
    rows.withColumn("order_id", F.lit("o2")).write.partitionBy("purchase_month").parquet(f"{sink}/load_id=batch-1-stopped")
    daily_revenue.start_daily_revenue(spark, sink, stored.schema, daily_path, os.path.join(base, "ckpt")).awaitTermination()
    assert [(r["total_orders"], r["total_revenue"]) for r in daily_revenue.read_daily(spark, daily_path).collect()] == [
        (1, Decimal("11.00"))]
