"""Edge cases on small hand-built tables run through the real operators.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlake import schemas
from martlake import jobs
from martlake.functions import calendar_days, elapsed_days, elapsed_hours, parse_time
from martlake.operators import explore, fact as factmod, quality, rfm, segments, views, warehouse
from martlake.plans import etl
from martlake.sources.raw import RawTables

D = Decimal


def make_raw(spark, **tables) -> RawTables:
    raw = RawTables()
    for name, schema in schemas.ALL_TABLES.items():
        rows = tables.get(name, [])
        raw.frames[name] = spark.createDataFrame(rows, schema)
    return raw


def customer(cid, city="Ha Noi", state="HN"):
    return (cid, "u" + cid, "Name " + cid, "0912345678", "a@b.example.com", "100000", city, state, None,
            "Gold", True, dt.datetime(2020, 1, 1))


def header(oid, cid, purchase, status="delivered", delivered=None, estimated=None, approved=None):
    return (oid, cid, status, purchase, approved, None, delivered, estimated)


def item(oid, n, pid="p1", sid="s1", price="10.00", freight="0.00"):
    return (oid, n, pid, sid, "2024-01-01 00:00:00", D(price) if price else None, D(freight) if freight else None)


PRODUCTS = [("p1", "audio", 10, 10, 1, D("100"), D("1"), D("1"), D("1")),
            ("p2", "books", 10, 10, 1, D("100"), D("1"), D("1"), D("1"))]
SELLERS = [("s1", "Shop", "s@x.example.com", "0911111111", "100000", "Ha Noi", "HN")]
REGIONS = [("HN", "North")]
LABELS = [("audio", "Electronics")]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw(
        spark,
        customers=[customer("c1"), customer("c1"), customer("c2"), customer("c3", city="X", state="ZZ")],
        sellers=SELLERS,
        products=PRODUCTS,
        state_regions=REGIONS,
        category_labels=LABELS,
        order_headers=[
            header("o1", "c1", "2024-01-01 23:30:00", delivered="2024-01-05 10:00:00",
                   estimated="2024-01-06 00:00:00", approved="2024-01-02 01:24:00"),
            header("o1", "c1", "2024-01-01 23:30:00", delivered="2024-01-05 10:00:00",
                   estimated="2024-01-06 00:00:00", approved="2024-01-02 01:24:00"),
            header("o2", "c1", "2024-01-02 00:30:00", status="shipped"),
            header("o3", "c2", "2019-06-01 10:00:00"),
            header("o4", "c2", "N/A"),
            header("o5", "ghost", "2024-02-01 10:00:00"),
        ],
        order_items=[
            item("o1", 1, price="10.00"), item("o1", 1, price="10.00"), item("o1", 2, price="25.00", freight="5.00"),
            item("o2", 1, pid="p2"), item("o3", 1), item("o4", 1),
            item("o5", 1), item("o2", 2, sid="unknown-seller"), item("o9", 1),
        ],
        order_payments=[("o1", 1, "voucher", 2, D("1")), ("o1", 2, "voucher", 3, D("1")),
                        ("o3", 1, "voucher", None, D("1"))],
    )


def test_fact_lines_drop_orphans_and_repeats(raw):
    lines = sorted((r["order_id"], r["order_item_id"]) for r in factmod.order_lines(raw).collect())
    assert lines == [("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o4", 1)]
    dropped = {r["reason"]: r["lines"] for r in etl.dropped_lines(etl.lacking_lines(raw)).collect()}
    assert dropped == {"unknown_order": 1, "unknown_product": 0, "unknown_seller": 1, "unknown_customer": 1}


def test_line_grain_lifetime_and_empty_members(raw):
    fact = factmod.order_lines(raw)
    rows = {r["customer_id"]: r for r in views.customer_analytics(fact, raw["customers"], raw["state_regions"]).collect()}
    c1 = rows["c1"]
    assert c1["total_orders"] == 2 and c1["total_revenue"] == D("50.00")
    assert c1["avg_order_value"] == pytest.approx(50 / 3)
    assert c1["customer_lifetime_days"] == 1
    assert c1["customer_region"] == "North"
    assert rows["c3"]["total_orders"] == 0 and rows["c3"]["total_revenue"] is None
    assert rows["c3"]["customer_region"] is None
    prods = {r["product_id"]: r for r in views.product_performance(fact, raw["products"], raw["category_labels"]).collect()}
    assert prods["p1"]["total_orders"] == 3 and prods["p1"]["product_category_l1"] == "Electronics"
    assert prods["p2"]["delivered_orders"] == 0 and prods["p2"]["product_category_l1"] is None


def test_time_series_keeps_empty_days(spark, raw):
    ts = views.time_series_sales(factmod.order_lines(raw)).collect()
    assert ts[0]["full_date"] == dt.date(2019, 6, 1) and ts[-1]["full_date"] == dt.date(2024, 1, 2)
    assert len(ts) == (dt.date(2024, 1, 2) - dt.date(2019, 6, 1)).days + 1
    empty = [r for r in ts if r["full_date"] == dt.date(2020, 1, 1)][0]
    assert empty["total_orders"] == 0 and empty["total_revenue"] is None and empty["unique_customers"] == 0


def test_fact_rows_payments_processing_and_keys(raw):
    fact = factmod.order_lines(raw)
    rows = {(r["order_id"], r["order_item_id"]): r
            for r in warehouse.fact_rows(fact, raw["order_payments"]).collect()}
    assert rows[("o1", 1)]["payment_installments"] == 5
    assert rows[("o3", 1)]["payment_installments"] == 0
    assert rows[("o2", 1)]["payment_installments"] is None
    assert rows[("o1", 1)]["processing_hours"] == pytest.approx(1.9)
    assert rows[("o1", 1)]["delivery_delay_days"] == -1
    keys = {(r["order_id"]): r for r in explore.delivery_date_keys(fact, "2020-01-01", "2025-12-31").collect()}
    assert keys["o1"]["order_date_key"] == 20240101 and keys["o1"]["delivery_date_key"] == 20240105
    assert keys["o2"]["delivery_date_key"] == keys["o2"]["order_date_key"] == 20240102
    assert keys["o3"]["order_date_key"] is None and keys["o4"]["order_date_key"] is None


def test_quality_score_rule(spark, raw):
    rep = quality.quality_report(raw, factmod.order_lines(raw)).first()
    assert rep["null_purchase_times"] == 1 and rep["quality_score"] == 90.0
    for n, score in ((0, 100.0), (3, 70.0), (11, 0.0)):
        lines = spark.createDataFrame([("c", None)] * n + [("c", dt.datetime(2024, 1, 1))],
                                      "customer_id string, purchase_time timestamp_ntz")
        r = make_raw(spark, customers=[customer("c")])
        assert quality.quality_report(r, lines).first()["quality_score"] == score, n


def test_day_arithmetic(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 9, 12), dt.datetime(2024, 1, 10)), (dt.datetime(2024, 1, 10, 12), dt.datetime(2024, 1, 10)),
         (dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 2, 0, 30))],
        "a timestamp_ntz, b timestamp_ntz")
    out = df.select(elapsed_days("a", "b").alias("e"), calendar_days("a", "b").alias("c"),
                    elapsed_hours("a", "b").alias("h")).collect()
    assert [r["e"] for r in out] == [0, -1, 0]
    assert [r["c"] for r in out] == [1, 0, 1]


def test_parse_time_cases(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-02-30 00:00:00",), ("x",), ("",), (None,),
                                ("0000-00-00 00:00:00",), ("2024-01-02T03:04:05",)], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None, None, None]


def test_histogram_edges(spark):
    vals = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    h = explore.equal_width_histogram(spark, vals, "v", 2).collect()
    assert [r["count"] for r in h] == [2, 3]
    const = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    h2 = explore.equal_width_histogram(spark, const, "v", 2).collect()
    assert [r["count"] for r in h2] == [0, 2]
    assert (h2[0]["bin_start"], h2[-1]["bin_end"]) == (0.5, 1.5)


def test_planted_segments_are_named_by_centroid(spark):
    planted = [(1, 2, 2), (5, 1, 1), (3, 4, 3), (5, 5, 5)]
    rows = [(f"c{i}-{j}", r, f, m) for i, (r, f, m) in enumerate(planted) for j in range(30)]
    scores = spark.createDataFrame(rows, "customer_id string, recency_score int, frequency_score int, monetary_score int")
    named = {(r["recency_score"], r["frequency_score"], r["monetary_score"]): r["segment_name"]
             for r in segments.segment_buyers(scores).collect()}
    assert named == {(1, 2, 2): "At Risk Customers", (5, 1, 1): "New Customers",
                     (3, 4, 3): "Loyal Customers", (5, 5, 5): "VIP Customers"}


def test_recency_as_of(spark, raw):
    m = {r["customer_id"]: r for r in rfm.rfm_measures(factmod.order_lines(raw), "2024-01-02 12:00:00").collect()}
    assert m["c1"]["recency"] == 0 and m["c1"]["frequency"] == 2
    assert m["c2"]["recency"] > 1000 and m["c2"]["monetary"] == D("20.00")


def test_deferred_size_checks_run_once_for_the_group(spark):
    from martlake.operators import joins

    a = spark.range(3).withColumnRenamed("id", "k")
    b = spark.range(5).withColumnRenamed("id", "k")
    joins.defer_size_checks([a, b], max_rows=4)
    assert joins.row_count_at_most(a, 4) is True
    assert 4 in joins._checked[b] and joins._checked[b][4] is False
    assert joins.row_count_at_most(b, 4) is False


def test_only_named_columns_are_shuffled(spark, small_dir):
    plan = jobs.hourly_order_volume(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "order_purchase_timestamp" in plan
    for unused in ("price", "freight_value", "order_delivered_customer_date", "order_approved_at"):
        assert unused not in plan
