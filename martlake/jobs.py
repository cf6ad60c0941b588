"""Runnable jobs: each takes a Spark session and the folder holding the exports.

Every job reads the export tables from ``source_dir`` (``<name>.parquet`` each) and
returns a DataFrame; nothing is collected except bounded figures (edges, bin limits,
centroids). Jobs that write tables keep them in one warehouse per export folder, where later runs
find them (see ``session.kept_path``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import schemas
from martlake.operators import customers as cust
from martlake.operators import accounts, baskets, explore, forecast, generate, marketplace, predict, quality, rfm
from martlake.operators import segments, warehouse
from martlake.operators import fact as factmod
from martlake.operators.joins import defer_size_checks
from martlake.operators import views
from martlake.plans import etl, models, segmentation, tables
from martlake.session import checkpoint_root, kept_path, materialize, scratch_path
from martlake.sources.raw import RawTables, read_exports
from martlake.sources.sinks import write_csv, write_json_report


# Tables that are joined as dimensions or lookups; their broadcast size checks run together.
DIMENSION_TABLES = ["customers", "products", "sellers", "state_regions", "category_labels"]


def load(spark: SparkSession, source_dir: str) -> RawTables:
    """The seven exports and two lookups of ``source_dir``; dimension sizes are checked together on first use."""
    raw = read_exports(spark, source_dir)
    defer_size_checks([raw[n] for n in DIMENSION_TABLES if n in raw])
    return raw


def _both(first, second):
    """Compute two independent results as concurrent Spark job chains."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        a, b = pool.submit(first), pool.submit(second)
        return a.result(), b.result()


def fact_lines(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Order lines kept by a load, with their keys and the named columns (default: all)."""
    return factmod.order_lines(load(spark, source_dir), columns or factmod.FACT_COLUMNS)


# What the reports on buyers and on products read of a fact line.
BUYER_COLUMNS = ["customer_id", "total_value", "purchase_time"]
PRODUCT_COLUMNS = ["product_id", "customer_id", "price", "delivered_time"]


# ---------------------------------------------------------------- views
def customer_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return views.customer_analytics(factmod.order_lines(raw, BUYER_COLUMNS), raw["customers"], raw["state_regions"])


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return views.customer_features(factmod.order_lines(raw, BUYER_COLUMNS), raw["customers"], raw["state_regions"])


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return views.product_performance(factmod.order_lines(raw, PRODUCT_COLUMNS), raw["products"], raw["category_labels"])


def product_features(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return views.product_features(factmod.order_lines(raw, PRODUCT_COLUMNS), raw["products"], raw["category_labels"])


def time_series_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.time_series_sales(fact_lines(spark, source_dir, *BUYER_COLUMNS))


# ---------------------------------------------------------------- customer lookups
def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customer_summary(load(spark, source_dir)["customers"])


def customer_tier_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customer_tier_assign(load(spark, source_dir)["customers"])


def customers_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customers_page(load(spark, source_dir)["customers"], page=1, size=50)


def customers_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customers_top(load(spark, source_dir)["customers"], count=10)


def customer_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = load(spark, source_dir)["customers"]
    wanted = cust.smallest_customer_id(customers)
    return cust.customer_by_id(customers, wanted or "")


def customers_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customers_by_tier(load(spark, source_dir)["customers"], "Gold")


def customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customers_by_city(load(spark, source_dir)["customers"], "Hòa Phong")


def market_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return cust.market_coverage(raw["customers"], raw["state_regions"])


# ---------------------------------------------------------------- exploration
def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return views.customer_features(factmod.order_lines(raw, BUYER_COLUMNS), raw["customers"], raw["state_regions"])


def _product_features(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return views.product_features(factmod.order_lines(raw, PRODUCT_COLUMNS), raw["products"], raw["category_labels"])


def customer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_kpis(_features(spark, source_dir))


def orders_per_customer_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.equal_width_histogram(spark, _features(spark, source_dir), "total_orders", 50)


def customer_revenue_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.equal_width_histogram(spark, _features(spark, source_dir), "total_revenue", 50)


def customer_region_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_region_distribution(_features(spark, source_dir))


def customer_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_tier_distribution(_features(spark, source_dir))


def product_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_kpis(_product_features(spark, source_dir))


def product_price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.equal_width_histogram(spark, _product_features(spark, source_dir), "avg_price", 50)


def product_orders_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_orders_vs_revenue(_product_features(spark, source_dir))


def top_categories_by_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_categories_by_products(_product_features(spark, source_dir))


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    catalog = views.product_catalog(raw["products"], raw["category_labels"])
    return explore.top_categories_by_revenue(factmod.order_lines(raw, ["product_id", "price"]), catalog)


def monthly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.monthly_order_volume(fact_lines(spark, source_dir, "order_status", "purchase_time"))


def hourly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.hourly_order_volume(fact_lines(spark, source_dir, "order_status", "purchase_time"))


def order_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    values = explore.delivered_order_values(fact_lines(spark, source_dir, "order_status", "price"))
    return explore.equal_width_histogram(spark, values, "order_value", 50)


def items_per_order_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    values = explore.delivered_order_values(fact_lines(spark, source_dir, "order_status", "price"))
    return explore.equal_width_histogram(spark, values, "lines", 20)


def delivered_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return explore.delivered_order_items(
        factmod.order_lines(raw, ["product_id", "order_status", "price", "purchase_time"]), raw["products"])


def order_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_time_parts(fact_lines(spark, source_dir, "order_status", "purchase_time"))


def delivery_date_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.delivery_date_keys(fact_lines(spark, source_dir, "purchase_time", "delivered_time"), "2020-01-01", "2025-12-31")


def delivery_performance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.delivery_performance_monthly(fact_lines(spark, source_dir, "purchase_time", "delivered_time", "estimated_time"))


def region_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return explore.region_monthly_revenue(factmod.order_lines(raw, BUYER_COLUMNS), raw["customers"], raw["state_regions"])


# ---------------------------------------------------------------- sellers, reviews, payments, cohorts
def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return marketplace.seller_performance(factmod.order_lines(raw), raw["sellers"], raw["order_reviews"])


def review_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return marketplace.review_score_summary(raw["order_reviews"], raw["order_items"], raw["products"])


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return marketplace.payment_mix_monthly(raw["order_payments"], raw["order_headers"])


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return marketplace.payment_reconciliation(raw["order_headers"], raw["order_items"], raw["order_payments"])


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by region and category with every subtotal, as an extract for dashboards."""
    raw = load(spark, source_dir)
    fact = factmod.order_lines(raw, ["product_id", "customer_id", "purchase_time", "total_value"])
    return marketplace.sales_cube(fact, raw["products"], raw["customers"], raw["state_regions"], raw["category_labels"])


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue of every category in the last quarter of 2024, forecast from the sales before it."""
    raw = load(spark, source_dir)
    fact = factmod.order_lines(raw, ["product_id", "purchase_time", "total_value"])
    return forecast.forecast_revenue(fact, raw["products"], raw["category_labels"], dt.date(2024, 10, 2))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketplace.cohort_retention(fact_lines(spark, source_dir, "customer_id", "purchase_time"))


# ---------------------------------------------------------------- quality
def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality report, also written as nested JSON under the checkpoint folder."""
    raw = load(spark, source_dir)
    report = materialize(quality.quality_report(raw, factmod.order_lines(raw)))
    write_json_report(quality.nested_quality_report(report), scratch_path(spark, "quality-report"))
    return report


def quality_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return quality.quality_revenue_summary(raw, factmod.order_lines(raw))


def quality_ascii_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_ascii_names(load(spark, source_dir))


def quality_contact_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_contact_formats(load(spark, source_dir))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.constraint_violations(load(spark, source_dir))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_orphans(load(spark, source_dir))


def raw_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_extract_profile(load(spark, source_dir), list(schemas.EXPORTS))


def installments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.installments_per_order(load(spark, source_dir)["order_payments"])


def review_times_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.review_times(load(spark, source_dir)["order_reviews"])


def standardize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.standardize_names(load(spark, source_dir))


# ---------------------------------------------------------------- warehouse loads
def _warehouse(spark: SparkSession, source_dir: str) -> str:
    """The warehouse that all runs over these exports share."""
    return kept_path(spark, source_dir, "warehouse")


def etl_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load what is new in the exports into their warehouse and return all stored fact lines."""
    wh = _warehouse(spark, source_dir)
    summary = etl.run_etl(spark, source_dir, wh)
    if summary.status != "success":
        raise RuntimeError(f"load failed: {summary.error}")
    return etl.stored_fact(spark, wh)


def _members(spark: SparkSession, source_dir: str, name: str, conflicts: bool = False) -> DataFrame:
    """A dimension of the kept warehouse, brought up to date."""
    raw, wh, load_id = load(spark, source_dir), _warehouse(spark, source_dir), tables.new_load_id()
    if conflicts:
        etl.write_conflicts(raw, wh, load_id)
    return etl.load_dimension(spark, raw, wh, name, load_id)


def dim_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _members(spark, source_dir, "dim_customer", conflicts=True).select(
        "customer_key", "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_region")


def dim_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _members(spark, source_dir, "dim_product").select(
        "product_key", "product_id", "product_category_l1", "product_volume_cm3", "product_density_g_cm3", "price_range")


def dim_seller_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return _members(spark, source_dir, "dim_seller", conflicts=True).select(
        "seller_key", "seller_id", "seller_region", "seller_tier", "seller_rating")


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return warehouse.location_dimension(raw["customers"], raw["sellers"], raw["state_regions"]).select(
        "location_key", "zip_code_prefix", "city", "state", "region")


def fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load orders purchased before 2024; the second load appends only unseen orders."""
    raw = load(spark, source_dir)
    wh = scratch_path(spark, "warehouse")
    rows = materialize(warehouse.fact_rows(factmod.order_lines(raw), raw.get("order_payments")).withColumn(
        "purchase_month", F.coalesce(F.date_format("purchase_time", "yyyy-MM"), F.lit("unknown"))))
    first = rows.where(F.col("purchase_time") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    etl.load_fact(spark, first, wh, tables.new_load_id())
    second = etl.load_fact(spark, rows, wh, tables.new_load_id())
    return second.select("order_id", "order_item_id", "price", "total_value")


# ---------------------------------------------------------------- RFM and segments
def _measures(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return rfm.rfm_measures(fact_lines(spark, source_dir, *BUYER_COLUMNS)).checkpoint()


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.scored_buyers(spark, fact_lines(spark, source_dir, *BUYER_COLUMNS))


def _segmented(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.segmented_buyers(spark, _scores(spark, source_dir))


def frequency_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.frequency_rank(_measures(spark, source_dir)).select("customer_id", "frequency", "frequency_rank")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_scores(_measures(spark, source_dir))


def rfm_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_ranges(rfm.rfm_measures(fact_lines(spark, source_dir, *BUYER_COLUMNS)))


def rfm_scores_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    measures = _measures(spark, source_dir)
    scored = rfm.rfm_scores(measures, monetary_edges=rfm.approximate_monetary_edges(measures))
    return scored.select("customer_id", "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score")


def kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    triples = segments.weighted_triples(_scores(spark, source_dir))
    return segments.elbow(segments.cluster_triples(triples, list(range(2, 11))))


def _version(raw: RawTables) -> str:
    """The version of predictions made from these exports: it changes with the models and with any row."""
    sums = [raw[name].agg(F.sum(F.xxhash64(*raw[name].columns).cast("decimal(20,0)")).alias("n"))
            for name in ("customers", "products", "sellers", "order_headers", "order_items")]
    found = [str(row["n"]) for row in reduce(DataFrame.unionAll, sums).collect()]
    return f"{models.MODEL_VERSION}-{hashlib.sha256(' '.join(found).encode()).hexdigest()[:16]}-"


def _store(spark: SparkSession, source_dir: str, name: str, rows: DataFrame) -> None:
    """Keep predictions as the newest of their table; earlier ones stay in their own folders."""
    load_id = _version(load(spark, source_dir)) + tables.new_load_id()
    tables.append(spark, rows, tables.table_path(_warehouse(spark, source_dir), name), load_id)


def _stored(spark: SparkSession, source_dir: str, version: str, name: str, make=None) -> DataFrame | None:
    """The newest predictions for the present exports; ``make`` computes and stores them where there are none."""
    path = tables.table_path(_warehouse(spark, source_dir), name)
    found = tables.read_newest(spark, path, version)
    if found is None and make:
        make(spark, source_dir)
        found = tables.read_newest(spark, path, version)
    return found


def segmentation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segments every scored buyer and stores them with resolved customer keys."""
    segmented, dim = _both(lambda: _segmented(spark, source_dir), lambda: _members(spark, source_dir, "dim_customer"))
    _store(spark, source_dir, "ml_customer_segments", segmentation.segment_rows(segmented, dim))
    return segmented.select("customer_id", *segments.SCORE_COLUMNS, "rfm_score", "segment_name")


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.cluster_profile(_segmented(spark, source_dir))


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_distribution(_segmented(spark, source_dir))


def segment_rfm_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_rfm_means(_segmented(spark, source_dir))


def segment_writeback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes a new customer-dimension snapshot with segments filled; returns id and segment."""
    dim = _members(spark, source_dir, "dim_customer")
    path = scratch_path(spark, "dim_customer_snapshots")
    segmented, _ = _both(
        lambda: _segmented(spark, source_dir),
        lambda: tables.overwrite_snapshot(
            dim.withColumn("customer_segment", F.lit(None).cast("string")), path, "0"),
    )
    previous = spark.read.parquet(f"{path}/snapshot=0")
    segmented = segmented.select("customer_id", F.col("segment_name").alias("new_segment"))
    updated = previous.join(segmented, "customer_id", "left").withColumn(
        "customer_segment", F.coalesce("new_segment", "customer_segment")).drop("new_segment")
    target = tables.overwrite_snapshot(updated, path, "1")
    return spark.read.parquet(target).select("customer_id", "customer_segment")


# ---------------------------------------------------------------- models
CHURN_CUTOFF = "2024-06-01 00:00:00"
CLV_CUTOFF = "2024-01-01 00:00:00"


def churn_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return predict.churn_training_set(fact_lines(spark, source_dir, *BUYER_COLUMNS), CHURN_CUTOFF)


def _churn(spark: SparkSession, source_dir: str):
    checkpoint_root(spark)
    training = predict.churn_training_set(fact_lines(spark, source_dir, *BUYER_COLUMNS), CHURN_CUTOFF).checkpoint()
    model = predict.fit_churn(training)
    return training, model, predict.churn_predictions(training, model)


def churn_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn probabilities; also writes the prediction table with model-level feature importance."""
    (_, model, pred), dim = _both(lambda: _churn(spark, source_dir), lambda: _members(spark, source_dir, "dim_customer"))
    _store(spark, source_dir, "ml_churn_predictions", models.churn_rows(pred, predict.feature_importance(model), dim))
    return pred


def _clv(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_root(spark)
    training = predict.clv_training_set(fact_lines(spark, source_dir, *BUYER_COLUMNS), CLV_CUTOFF).checkpoint()
    fitted, _, _ = predict.fit_clv(training)
    return predict.clv_predictions(training, fitted, predict.retention_rate(training)).checkpoint()


def clv_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime-value predictions; also writes the prediction table."""
    pred, dim = _both(lambda: _clv(spark, source_dir), lambda: _members(spark, source_dir, "dim_customer"))
    _store(spark, source_dir, "ml_clv_predictions", models.clv_rows(pred, dim))
    return pred.select("customer_id", "current_clv", "predicted_clv_12m", "predicted_clv_24m", "clv_tier")


def _measure_models(spark: SparkSession, source_dir: str) -> None:
    (training, _, pred), clv_pred = _both(lambda: _churn(spark, source_dir), lambda: _clv(spark, source_dir))
    figures = predict.classification_metrics(pred, training).unionByName(predict.regression_metrics(clv_pred))
    _store(spark, source_dir, "ml_model_metrics", figures)


def model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out figures of both models; models already measured on these exports are not fitted again."""
    version = _version(load(spark, source_dir))
    return _stored(spark, source_dir, version, "ml_model_metrics", _measure_models).drop("load_id", "loaded_at")


def _value_view(spark: SparkSession, source_dir: str, predict_missing: bool) -> DataFrame:
    raw = load(spark, source_dir)
    version, fact = _version(raw), factmod.order_lines(raw, BUYER_COLUMNS)
    found = [
        _stored(spark, source_dir, version, name, make if predict_missing else None)
        for name, make in (("ml_customer_segments", segmentation_run), ("ml_churn_predictions", churn_predictions),
                           ("ml_clv_predictions", clv_predictions))]
    predictions = [spark.createDataFrame([], schema) if rows is None else rows
                   for rows, schema in zip(found, models.PREDICTIONS)]
    return models.customer_value_view(
        views.customer_analytics(fact, raw["customers"], raw["state_regions"]), fact,
        _members(spark, source_dir, "dim_customer"), *predictions, CLV_CUTOFF)


def customer_value_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's purchases beside the stored segment, churn risk and lifetime value.

    Predictions are made first where none are stored for the present exports.
    """
    return _value_view(spark, source_dir, predict_missing=True)


def customer_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures from the stored segments and churn risks, which are made first where missing."""
    raw = load(spark, source_dir)
    version = _version(raw)
    return models.customer_insights(
        factmod.order_lines(raw, ["customer_id", "total_value"]),
        _stored(spark, source_dir, version, "ml_customer_segments", segmentation_run),
        _stored(spark, source_dir, version, "ml_churn_predictions", churn_predictions))


# ---------------------------------------------------------------- baskets
def market_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rules from delivered orders; also writes the rule table."""
    checkpoint_root(spark)
    b = baskets.baskets(fact_lines(spark, source_dir), None, "product_id").checkpoint()
    rules = baskets.association_rules(b, min_support=0.00005, min_confidence=0.05, min_count=5).checkpoint()
    _store(spark, source_dir, "ml_market_basket_rules", baskets.rules_table(rules))
    return rules


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five products per buyer that others bought together with theirs."""
    fact = fact_lines(spark, source_dir)
    rules = baskets.pair_rules(materialize(baskets.baskets(fact, None, "product_id")),
                               min_support=0.00005, min_confidence=0.05, min_count=5)
    return baskets.recommend(fact, rules)


def customer_account_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind every customer account."""
    return accounts.merge_accounts(load(spark, source_dir)["customers"])


def category_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_root(spark)
    raw = load(spark, source_dir)
    b = baskets.baskets(factmod.order_lines(raw), raw["products"], "product_category_name").checkpoint()
    return baskets.association_rules(b, min_support=0.001, min_confidence=0.01, min_count=5)


# ---------------------------------------------------------------- generators
def generate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """5,000 invented customers (seed 42), also written as header CSV files."""
    rows = generate.generate_customers(spark, load(spark, source_dir)["customers"], n=5000, seed=42)
    write_csv(rows, scratch_path(spark, "generated-customers"))
    return rows


def generate_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """500 invented sellers (seed 42), also written as header CSV files."""
    rows = generate.generate_sellers(spark, load(spark, source_dir)["sellers"], n=500, seed=42)
    write_csv(rows, scratch_path(spark, "generated-sellers"))
    return rows


def product_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load(spark, source_dir)
    return explore.product_price_bands(factmod.order_lines(raw), raw["products"])


def product_unique_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.product_unique_customers_approx(fact_lines(spark, source_dir))


# ---------------------------------------------------------------- load reports
def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering every purchase, delivery and estimated date of the fact lines."""
    fact = fact_lines(spark, source_dir)
    bounds = fact.agg(
        F.least(F.min(F.to_date("purchase_time")), F.min(F.to_date("delivered_time"))).alias("lo"),
        F.greatest(F.max(F.to_date("purchase_time")), F.max(F.to_date("delivered_time")),
                   F.max(F.to_date("estimated_time"))).alias("hi"),
    ).first()
    return warehouse.date_dimension(spark, bounds["lo"], bounds["hi"])


def dropped_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines a load drops, per reason (unknown order, product, seller, customer)."""
    return etl.dropped_lines(etl.lacking_lines(load(spark, source_dir)))


def conflicting_ids_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, seller and product ids sent with differing rows."""
    return etl.conflicting_members(load(spark, source_dir))


def register_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Register the exports and the reporting views as temporary SQL views.

    ``customer_value`` shows the segments, churn risks and lifetime values stored for these
    exports, and NULL where none have been predicted yet.
    """
    raw = load(spark, source_dir)
    for name, df in raw.frames.items():
        df.createOrReplaceTempView(name)
    fact = factmod.order_lines(raw)
    views.customer_analytics(fact, raw["customers"], raw["state_regions"]).createOrReplaceTempView("customer_analytics")
    views.product_performance(fact, raw["products"], raw["category_labels"]).createOrReplaceTempView(
        "product_performance")
    views.time_series_sales(fact).createOrReplaceTempView("time_series_sales")
    _value_view(spark, source_dir, predict_missing=False).createOrReplaceTempView("customer_value")
    return [*raw.frames, "customer_analytics", "product_performance", "time_series_sales", "customer_value"]
