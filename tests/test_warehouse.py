"""Warehouse loads: oracle matches, key rules and rerun behaviour."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import warehouse
from martlake.plans import etl, tables
from tests.compare import assert_same_rows


def _fresh(prefix: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=prefix), "wh")


def test_etl_load_matches_oracle_and_rerun_adds_nothing(spark, sf_dir, duck):
    wh = _fresh("etl-")
    first = etl.run_etl(spark, sf_dir, wh)
    assert first.status == "success", first.error
    fact = etl.stored_fact(spark, wh)
    assert_same_rows(fact, duck, etl.ETL_LOAD_SQL)
    dims = {n: spark.read.parquet(f"{wh}/{n}").select(f"{n[4:]}_id", f"{n[4:]}_key").collect()
            for n in ("dim_customer", "dim_product", "dim_seller")}
    n_fact = fact.count()
    second = etl.run_etl(spark, sf_dir, wh)
    assert second.status == "success", second.error
    assert etl.stored_fact(spark, wh).count() == n_fact
    for n, rows in dims.items():
        again = spark.read.parquet(f"{wh}/{n}").select(f"{n[4:]}_id", f"{n[4:]}_key").collect()
        assert sorted(again) == sorted(rows)
    keys = spark.read.parquet(f"{wh}/fact_sales").select("sales_key").collect()
    assert sorted(r[0] for r in keys) == list(range(1, n_fact + 1))


def test_etl_reports_missing_export(spark, sf_dir):
    wh = _fresh("etl-missing-")
    src = tempfile.mkdtemp(prefix="exports-")
    for name in ("customers", "products", "sellers", "order_headers", "order_items", "state_regions",
                 "category_labels"):
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    summary = etl.run_etl(spark, src, wh)
    assert summary.status == "success", summary.error
    assert set(summary.missing_exports) == {"order_payments", "order_reviews"}
    inst = etl.stored_fact(spark, wh).select("payment_installments").distinct().collect()
    assert [r[0] for r in inst] == [1]


def _check_keys(df, key):
    keys = sorted(r[0] for r in df.select(key).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_dimension_loads_match_oracle(spark, sf_dir, duck):
    cust = jobs.dim_customer_load(spark, sf_dir)
    _check_keys(cust, "customer_key")
    assert_same_rows(cust.drop("customer_key"), duck, warehouse.DIM_CUSTOMER_SQL)
    prod = jobs.dim_product_load(spark, sf_dir)
    _check_keys(prod, "product_key")
    assert_same_rows(prod.drop("product_key"), duck, warehouse.DIM_PRODUCT_SQL)
    sell = jobs.dim_seller_load(spark, sf_dir)
    _check_keys(sell, "seller_key")
    assert_same_rows(sell.drop("seller_key"), duck, warehouse.DIM_SELLER_SQL)


def test_dimension_rerun_and_new_member(spark, sf_dir):
    raw = jobs.load(spark, sf_dir)
    path = os.path.join(_fresh("dim-"), "dim_customer")
    rows = warehouse.customer_dimension_rows(raw["customers"], raw["state_regions"])
    first = tables.insert_new_members(spark, rows, path, ["customer_id"], "customer_key", "a").count()
    assert tables.insert_new_members(spark, rows, path, ["customer_id"], "customer_key", "b").count() == 0
    # A made-up account that is not in the export.
    extra = rows.limit(1).withColumn("customer_id", F.lit("ffffffffffffffffffffffffffffffff"))
    added = tables.insert_new_members(spark, rows.unionByName(extra), path, ["customer_id"], "customer_key", "c")
    assert [r["customer_key"] for r in added.collect()] == [first + 1]


def test_location_dimension(spark, sf_dir, duck):
    loc = jobs.location_dimension(spark, sf_dir)
    unknown = loc.where("location_key = 1").collect()
    assert len(unknown) == 1 and unknown[0]["city"] is None
    keys = sorted(r[0] for r in loc.select("location_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    assert_same_rows(loc.drop("location_key"), duck, warehouse.LOCATION_DIMENSION_SQL)


def test_fact_incremental_load(spark, sf_dir, duck):
    appended = jobs.fact_incremental_load(spark, sf_dir)
    assert_same_rows(appended, duck, etl.FACT_INCREMENTAL_LOAD_SQL)


def test_third_identical_load_appends_nothing(spark, sf_dir):
    raw = jobs.load(spark, sf_dir)
    wh = _fresh("inc-")
    rows = warehouse.fact_rows(jobs.factmod.order_lines(raw), raw.get("order_payments")).withColumn(
        "purchase_month", F.lit("m"))
    etl.load_fact(spark, rows, wh, "one")
    assert etl.load_fact(spark, rows, wh, "two").count() == 0


def test_calendar_cases(spark):
    cal = warehouse.date_dimension(spark, "2000-12-01", "2024-04-30")
    want = {
        dt.date(2000, 12, 31): ("Sunday", "st", 54, "Winter", 3, 2001),
        dt.date(2022, 1, 1): ("Saturday", "st", 1, "Winter", 4, 2022),
        dt.date(2022, 1, 2): ("Sunday", "nd", 2, "Winter", 4, 2022),
        dt.date(2024, 2, 29): ("Thursday", "th", 9, "Winter", 4, 2024),
        dt.date(2024, 3, 31): ("Sunday", "st", 14, "Spring", 4, 2024),
        dt.date(2024, 4, 1): ("Monday", "st", 14, "Spring", 1, 2025),
    }
    rows = cal.where(F.col("full_date").isin(list(want))).collect()
    got = {r["full_date"]: (r["day_name"], r["day_suffix"], r["week_number"], r["season_name"],
                            r["fiscal_quarter"], r["fiscal_year"]) for r in rows}
    assert got == want
    assert cal.where("week_name = 'Week 9' AND full_date = DATE'2024-02-29'").count() == 1


def test_delivery_delay_and_density_edges(spark):
    base = dt.datetime(2024, 1, 10)
    hours = [-1, 0, 23, 24, None]
    data = [(f"o{i}", 1, base, base + dt.timedelta(hours=h) if h is not None else None)
            for i, h in enumerate(hours)]
    df = spark.createDataFrame(data, "order_id string, order_item_id int, estimated_time timestamp_ntz, "
                                     "delivered_time timestamp_ntz")
    df = df.withColumn("purchase_time", F.col("estimated_time")).withColumn("approved_time", F.col("estimated_time"))
    out = warehouse.fact_rows(df, None).orderBy("order_id").collect()
    assert [r["delivery_delay_days"] for r in out] == [-1, 0, 0, 1, None]
    assert [r["is_delivered_ontime"] for r in out] == [1, 1, 1, 0, 0]
    assert [r["is_fast_delivery"] for r in out] == [1, 0, 0, 0, 0]
    prods = spark.createDataFrame(
        [("a", "x", Decimal("100"), Decimal("2"), Decimal("5"), Decimal("10")),
         ("b", "x", Decimal("100"), Decimal("0"), Decimal("5"), Decimal("10")),
         ("c", "x", Decimal("100"), None, Decimal("5"), Decimal("10")),
         ("d", "x", None, Decimal("2"), Decimal("5"), Decimal("10"))],
        "product_id string, product_category_name string, product_weight_g decimal(10,2), "
        "product_length_cm decimal(8,2), product_height_cm decimal(8,2), product_width_cm decimal(8,2)")
    labels = spark.createDataFrame([("y", "Y")], "category_code string, category_l1 string")
    dens = {r["product_id"]: r["product_density_g_cm3"]
            for r in warehouse.product_dimension_rows(prods, labels).collect()}
    assert dens == {"a": Decimal("1.0000"), "b": Decimal("0.0000"), "c": Decimal("0.0000"), "d": None}


def test_dropped_lines_report(spark, sf_dir, duck):
    assert_same_rows(jobs.dropped_lines_report(spark, sf_dir), duck, etl.DROPPED_LINES_REPORT_SQL)


def test_date_dimension_covers_fact(spark, sf_dir):
    cal = jobs.date_dimension(spark, sf_dir)
    days = [r["full_date"] for r in cal.select("full_date").orderBy("full_date").collect()]
    assert len(days) == len(set(days)) and (days[-1] - days[0]).days + 1 == len(days)
    fact_days = jobs.fact_lines(spark, sf_dir).where("purchase_time IS NOT NULL").select(
        F.to_date("purchase_time").alias("d")).distinct().collect()
    assert {r["d"] for r in fact_days} <= set(days)


def test_warehouse_is_queryable_with_sql(spark, sf_dir):
    wh = _fresh("sql-")
    assert etl.run_etl(spark, sf_dir, wh).status == "success"
    names = tables.register_warehouse(spark, wh)
    assert {"dim_customer", "dim_product", "dim_seller", "dim_date", "dim_location", "fact_sales"} <= set(names)
    joined = spark.sql(
        "SELECT count(*) AS n, count(c.customer_key) AS keyed FROM fact_sales f "
        "LEFT JOIN dim_customer c ON f.customer_key = c.customer_key").first()
    assert joined["n"] == joined["keyed"] > 0
    dims = spark.sql("SELECT * FROM dim_product").columns
    assert {"product_category_l2", "is_active", "created_date", "updated_date"} <= set(dims)
    cal = spark.sql("SELECT count(*) FROM fact_sales f LEFT ANTI JOIN dim_date d ON f.delivery_date_key = d.date_key "
                    "WHERE f.delivery_date_key IS NOT NULL").first()[0]
    assert cal == 0


def test_conform_fills_defaults(spark):
    from martlake import schemas

    df = spark.createDataFrame([("p1", "audio")], "product_id string, product_category_name string")
    out = tables.conform(df, schemas.DIM_PRODUCT, schemas.DEFAULTS).first()
    assert out["is_active"] is True and out["product_key"] is None and out["created_date"] is not None


def test_stopped_load_restarts_cleanly(spark, sf_dir, duck):
    wh = _fresh("restart-")
    raw = jobs.load(spark, sf_dir)
    # A run that stopped right after writing its dimensions.
    etl.load_dimensions(spark, raw, wh, "stopped")
    n_customers = spark.read.parquet(f"{wh}/dim_customer").count()
    summary = etl.run_etl(spark, sf_dir, wh)
    assert summary.status == "success", summary.error
    assert spark.read.parquet(f"{wh}/dim_customer").count() == n_customers
    assert_same_rows(etl.stored_fact(spark, wh), duck, etl.ETL_LOAD_SQL)


def test_reporting_views_in_sql(spark, sf_dir):
    names = jobs.register_views(spark, sf_dir)
    assert {"customers", "order_items", "customer_analytics", "product_performance", "time_series_sales"} <= set(names)
    n = spark.sql("SELECT count(*) FROM customer_analytics WHERE total_orders > 0").first()[0]
    assert n == jobs.customer_features(spark, sf_dir).count()


def test_fact_location_keys_resolve(spark, sf_dir):
    wh = _fresh("loc-")
    assert etl.run_etl(spark, sf_dir, wh).status == "success"
    fact = spark.read.parquet(f"{wh}/fact_sales")
    loc = spark.read.parquet(f"{wh}/dim_location")
    assert fact.join(loc, "location_key", "left_anti").count() == 0
    assert fact.where("location_key > 1").count() > 0


def test_load_from_header_csv_exports(spark, sf_dir, duck):
    from martlake.schemas import ALL_TABLES

    src = tempfile.mkdtemp(prefix="csv-exports-")
    for name in ALL_TABLES:
        # Columns are written in reverse order to show they are bound by header name.
        df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        df.select(*reversed(df.columns)).write.option("header", True).csv(os.path.join(src, f"{name}.csv"))
    wh = _fresh("csv-etl-")
    summary = etl.run_etl(spark, src, wh, fmt="csv")
    assert summary.status == "success", summary.error
    assert_same_rows(etl.stored_fact(spark, wh), duck, etl.ETL_LOAD_SQL)
