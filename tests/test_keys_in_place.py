"""Loads move and keep no more of large tables than they must."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.operators.keys import number_rows
from martlake.operators.warehouse import conflicting_ids
from martlake.plans import etl, tables
from martlake.session import materialize, written
from martlake.sources.raw import RawTables, read_exports
from tests.compare import plan


def test_numbers_are_gapless_and_rows_stay(spark):
    rows = materialize(spark.range(0, 1000, numPartitions=7).where("id % 7 != 3"))
    numbered = number_rows(rows, "key", start_after=5)
    assert sorted(r["key"] for r in numbered.collect()) == list(range(6, 6 + rows.count()))
    # The only shuffles are those of the counts.
    assert "hashpartitioning(id" not in plan(numbered) and "Sort [id" not in plan(numbered)


def test_rows_of_files_get_gapless_numbers_however_they_are_read(spark):
    rows = written(spark.range(0, 1000, numPartitions=7).withColumn("part", F.when(F.col("id") % 3 == 0, "a").otherwise("b")),
                   partition_by="part").where("part = 'b'")
    numbered = number_rows(rows.select("id"), "key", start_after=5, in_files=True)
    first = {r["id"]: r["key"] for r in numbered.collect()}
    assert sorted(first.values()) == list(range(6, 6 + rows.count()))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        again = number_rows(rows.select("id"), "key", start_after=5, in_files=True)
        assert {r["id"]: r["key"] for r in again.collect()} == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_load_takes_unwritten_exports_and_keeps_no_checkpoint_of_lines(spark, small_dir, tmp_path, monkeypatch):
    kept = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: kept.append(df.columns) or checkpoint(df, *a))
    raw = read_exports(spark, small_dir)
    for _ in range(2):
        load = etl.run_etl(spark, raw, str(tmp_path / "wh"))
        assert load.status == "success", load.error
    assert load.lines_added == 0 < load.total_orders
    assert not [columns for columns in kept if "order_id" in columns]


def test_lines_are_stored_and_corrected_where_they_lie(spark, small_dir, tmp_path, monkeypatch):
    dealt = []
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, *a: dealt.append(a) or hint(df, *a))
    raw, wh = read_exports(spark, small_dir), str(tmp_path / "wh")
    # A made-up earlier state: every order is still on its way.
    early = raw["order_headers"].withColumns({
        "order_status": F.lit("shipped"), "order_delivered_customer_date": F.lit(None).cast("string")})
    for export in (RawTables(raw.frames | {"order_headers": early}), raw):
        assert etl.run_etl(spark, export, wh).status == "success"
    assert not dealt and not etl.corrected_orders(spark, wh).isEmpty()
    # Even so, no month is scattered over many files.
    stored = tables.read_table(spark, f"{wh}/fact_sales")
    assert stored.select(F.input_file_name()).distinct().count() == stored.select("purchase_month").distinct().count()


def test_only_ids_are_shuffled_to_find_new_members(spark, tmp_path):
    # Made-up members.
    sent = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "z"), (None, "n")], "product_id string, name string")
    path = str(tmp_path / "dim")
    assert etl.unstored_members(spark, sent, path, "product_id") is sent
    tables.append(spark, sent.where("product_id = 'a'"), path, "one")
    new = etl.unstored_members(spark, sent, path, "product_id")
    assert sorted(r["name"] for r in new.collect()) == ["n", "y", "z"]
    assert "hashpartitioning" not in plan(new)


def test_tables_and_rows_differ_by_where_nulls_stand(spark):
    # Made-up rows.
    left, right = (spark.createDataFrame([row], "id string, a int, b int") for row in (("x", None, 5), ("x", 5, None)))
    assert etl.checksum(left) != etl.checksum(right)
    found = conflicting_ids(left.union(right).union(left), "id")
    assert [tuple(r) for r in found.collect()] == [("x", 2)]
    assert "hashpartitioning(id#" in plan(found) and "a#" not in "".join(
        line for line in plan(found).splitlines() if "hashpartitioning" in line)
