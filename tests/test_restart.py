"""Loads that were stopped midway, and odd values in exports. All rows here are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martlake import jobs, schemas
from martlake.functions.timeparse import parse_time
from martlake.operators import predict, quality, segments
from martlake.plans import etl, tables
from martlake.session import kept_path
from martlake.sources.raw import read_table


LINE = ["order_id", "order_item_id", "price"]


def lines_of(df) -> list:
    return sorted(map(tuple, df.select(*LINE).collect()), key=str)


def test_half_published_load_is_redone(spark, small_dir, tmp_path, monkeypatch):
    clean, broken = str(tmp_path / "clean"), str(tmp_path / "broken")
    assert etl.run_etl(spark, small_dir, clean).status == "success"
    # A load that stops after publishing files, at the fact table and at the places.
    mark = tables.mark_finished

    def stop(session, path, *rest):
        if path.endswith(("fact_sales", "dim_location")):
            raise OSError("stopped")
        mark(session, path, *rest)

    monkeypatch.setattr(tables, "mark_finished", stop)
    assert etl.run_etl(spark, small_dir, broken).status == "failed"
    assert spark.read.parquet(f"{broken}/dim_location").count() > 0
    assert tables.read_table(spark, f"{broken}/dim_location") is None
    monkeypatch.undo()
    assert etl.run_etl(spark, small_dir, broken).status == "success"
    again, want = (tables.read_table(spark, f"{wh}/fact_sales") for wh in (broken, clean))
    assert lines_of(again) == lines_of(want)
    assert sorted(r[0] for r in again.select("sales_key").collect()) == list(range(1, again.count() + 1))
    places = tables.read_table(spark, f"{broken}/dim_location")
    assert places.where("location_key = 1 AND city IS NULL").count() == 1
    assert again.join(places, "location_key", "left_anti").count() == 0


def test_stored_orders_never_gain_lines(spark, small_dir, tmp_path):
    exports, wh = tmp_path / "exports", str(tmp_path / "wh")
    exports.mkdir()
    for name in schemas.ALL_TABLES:
        if name != "order_items":
            os.symlink(f"{small_dir}/{name}.parquet", exports / f"{name}.parquet")
    # A made-up first export that lacks all second lines.
    spark.read.parquet(f"{small_dir}/order_items.parquet").where("order_item_id != 2").write.parquet(
        str(exports / "order_items.parquet"))
    assert etl.run_etl(spark, str(exports), wh).status == "success"
    before = lines_of(etl.stored_fact(spark, wh))
    second = etl.run_etl(spark, small_dir, wh)
    assert second.status == "success" and lines_of(etl.stored_fact(spark, wh)) == before and second.lines_added == 0


def test_later_exports_correct_and_complete_stored_orders(spark, small_dir, tmp_path, monkeypatch):
    """A made-up first export without the products ending in 0, and with every order still on its way."""
    exports, wh = tmp_path / "exports", str(tmp_path / "wh")
    exports.mkdir()
    for name in schemas.ALL_TABLES:
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "products":
            rows.where("product_id NOT LIKE '%0'").write.parquet(str(exports / f"{name}.parquet"))
        elif name == "order_headers":
            rows.withColumns({"order_status": F.lit("shipped"), "order_delivered_customer_date": F.lit(None).cast("string")}
                             ).write.parquet(str(exports / f"{name}.parquet"))
        else:
            os.symlink(f"{small_dir}/{name}.parquet", exports / f"{name}.parquet")
    assert etl.run_etl(spark, str(exports), wh).status == "success"
    path = f"{wh}/fact_sales"
    keys = {tuple(r) for r in tables.read_table(spark, path).select("sales_key", *LINE).collect()}
    mark = tables.mark_finished

    def stop(session, marked, load_id, *rest):
        # The correction is finished, the lines that follow it are not.
        if marked == path and len(rest) == 2:
            raise OSError("stopped")
        mark(session, marked, load_id, *rest)

    monkeypatch.setattr(tables, "mark_finished", stop)
    assert etl.run_etl(spark, small_dir, wh).status == "failed"
    monkeypatch.undo()
    assert etl.run_etl(spark, small_dir, wh).status == "success"
    assert etl.run_etl(spark, small_dir, str(tmp_path / "clean")).status == "success"
    want = etl.stored_fact(spark, str(tmp_path / "clean"))
    got = etl.stored_fact(spark, wh)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert keys < {tuple(r) for r in tables.read_table(spark, path).select("sales_key", *LINE).collect()}
    assert etl.held_lines(spark, wh).where("size(missing) = 0").isEmpty()
    before = [tables.finished_loads(spark, f"{wh}/{name}") for name in ("fact_sales", "held_lines")]
    again = etl.run_etl(spark, small_dir, wh)
    assert again.lines_added == 0 and again.total_orders == want.count()
    assert [tables.finished_loads(spark, f"{wh}/{name}") for name in ("fact_sales", "held_lines")] == before


def test_every_run_is_logged(spark, small_dir, tmp_path):
    wh = str(tmp_path / "wh")
    summaries = [etl.run_etl(spark, folder, wh) for folder in (small_dir, str(tmp_path), small_dir)]
    runs = etl.load_runs(spark, wh).orderBy("run_number").collect()
    assert [r["status"] for r in runs] == ["success", "failed", "success"]
    assert [r["load_id"] for r in runs] == [s.load_id for s in summaries]
    assert runs[0]["lines_added"] == runs[0]["total_orders"] == etl.stored_fact(spark, wh).count()
    assert runs[2]["lines_added"] == 0 and runs[2]["total_orders"] == runs[0]["total_orders"]
    assert runs[1]["total_orders"] is None and "required" in runs[1]["error"] and runs[0]["error"] is None
    assert runs[0]["total_customers"] == tables.read_table(spark, f"{wh}/dim_customer").count()


def test_dimensions_are_found_again(spark, small_dir):
    first = jobs.dim_customer_load(spark, small_dir)
    path = f"{kept_path(spark, small_dir, 'warehouse')}/dim_customer"
    loads = tables.finished_loads(spark, path)
    assert sorted(jobs.dim_customer_load(spark, small_dir).collect()) == sorted(first.collect())
    assert tables.finished_loads(spark, path) == loads


def test_stored_predictions_are_shown_again(spark, small_dir, monkeypatch):
    first = sorted(map(str, jobs.customer_value_view(spark, small_dir).collect()))
    figures = sorted(map(str, jobs.model_metrics(spark, small_dir).collect()))

    def refuse(*args, **named):
        raise AssertionError("fitted again")

    for module, name in ((predict, "fit_churn"), (predict, "fit_clv"), (segments, "segment_buyers")):
        monkeypatch.setattr(module, name, refuse)
    assert sorted(map(str, jobs.customer_value_view(spark, small_dir).collect())) == first
    assert sorted(map(str, jobs.model_metrics(spark, small_dir).collect())) == figures
    assert jobs.customer_insights(spark, small_dir).count() == 1
    assert "customer_value" in jobs.register_views(spark, small_dir)
    assert spark.sql("SELECT count(*) FROM customer_value WHERE churn_probability IS NOT NULL").first()[0] > 0


def test_reviews_with_quotes_and_line_breaks_survive_csv(spark, tmp_path):
    schema = schemas.ALL_TABLES["order_reviews"]
    text = 'very "good", fast\nand cheap'
    row = {f.name: None for f in schema} | {"review_id": "r", "order_id": "o", "review_comment_message": text}
    path = os.path.join(tmp_path, "reviews.csv")
    with open(path, "w") as f:
        f.write(",".join(row) + "\n")
        f.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row.values()) + "\n")
    rows = read_table(spark, path, schema, "csv", multi_line=True).collect()
    assert [(r["review_id"], r["review_comment_message"]) for r in rows] == [("r", text)]


def test_trailing_line_breaks_are_not_accepted(spark):
    rows = spark.createDataFrame([("2024-01-02 03:04:05\n", "0912345678\n", "abc ")], "t string, p string, n string")
    got = rows.select(parse_time("t"), F.col("p").rlike(quality.PHONE_PATTERN), F.col("n").rlike(quality.ASCII_ONLY)).first()
    assert tuple(got) == (None, False, False)


def test_clusters_do_not_depend_on_row_order(spark):
    import pandas as pd

    rows = pd.DataFrame([(4, r, f, m, r + f * m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)],
                        columns=["k", *segments.SCORE_COLUMNS, "weight"])

    def split(order: int) -> list:
        shuffled = rows.sample(frac=1, random_state=order)
        return segments._cluster_group(shuffled, 5, 1).sort_values(segments.SCORE_COLUMNS).to_numpy().tolist()

    assert split(1) == split(2) == split(3)
