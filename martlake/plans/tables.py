"""Insert-only Parquet tables of the warehouse, with a commit mark for every append.

A table's folder holds one folder per load, and ``<table>_loads`` beside it holds one small row
per finished append: its load, number of rows and last key. Readers take only the loads that
are marked there. A load that stops while its files are being published leaves nothing that
anyone reads, and the next load writes those rows again. Appends never rewrite stored rows.
A load may also replace whole partitions: its mark names them, and readers then skip those
partitions of earlier loads, so a correction appears whole or not at all.
Assumes a single writer per table.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martlake.operators.keys import assign_keys, number_rows
from martlake.session import written


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def new_load_id() -> str:
    # The letters keep Spark from reading the folder names as numbers.
    return f"load-{uuid.uuid4().hex}"


MARK = """load_id string, rows long, last_key long, finished_at timestamp_ntz,
    partition_column string, replaced array<string>"""


def finished_loads(spark: SparkSession, path: str) -> list[Row]:
    """The marks of all finished appends to a table, oldest first (one small row each)."""
    try:
        marks = spark.read.schema(MARK).json(f"{path}_loads").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return sorted(marks, key=lambda mark: mark["finished_at"])


def read_table(spark: SparkSession, path: str, load_ids: list[str] | None = None) -> DataFrame | None:
    """Rows of a table's finished loads (or of some of them); None if it has none."""
    marks = finished_loads(spark, path)
    finished = [mark["load_id"] for mark in marks]
    if not finished:
        return None
    wanted = finished if load_ids is None else [i for i in load_ids if i in finished]
    rows = spark.read.parquet(path).where(F.col("load_id").isin(wanted))
    # These conditions name partition columns only, so replaced files are never opened.
    for i, mark in enumerate(marks):
        if mark["replaced"]:
            rows = rows.where(~(F.col("load_id").isin(finished[:i])
                                & F.col(mark["partition_column"]).isin(mark["replaced"])))
    return rows


def read_newest(spark: SparkSession, path: str, prefix: str = "") -> DataFrame | None:
    """Rows of the last finished load whose id begins with ``prefix``: what replaces the earlier ones."""
    finished = [mark["load_id"] for mark in finished_loads(spark, path) if mark["load_id"].startswith(prefix)]
    return read_table(spark, path, finished[-1:]) if finished else None


# Rows that one task sorts by partition value: few files per value, and little enough to need no disk.
ROWS_PER_TASK = 500_000


def append(spark: SparkSession, rows: DataFrame, path: str, load_id: str, last_key: int = 0,
           partition_by: list[str] | None = None, replaced: list[str] | None = None,
           count_in_files: int | None = None) -> DataFrame:
    """Write ``rows`` as one load of a table and mark it as finished; returns them as stored.

    With ``replaced``, the rows take the place of what these values of the partition column held
    before; they count as no added rows. ``count_in_files`` is the number of rows that are read
    straight from files: every task then writes its own by partition value, and none are shuffled.
    """
    stamped = rows.drop("load_id").withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz"))
    target = f"{path}/load_id={load_id}"
    # Ids of random digits, which fill most of these tables, take half the space of the default codec.
    codec = {"compression": "zstd"}
    if partition_by and count_in_files is not None:
        tasks = max(1, math.ceil(count_in_files / ROWS_PER_TASK))
        stamped.coalesce(tasks).write.options(**codec).partitionBy(*partition_by).parquet(target)
    elif partition_by:
        # Adaptive rebalancing before a partitioned write: few files per partition value,
        # while a very large value (a busy month) is still split across several tasks.
        stamped.hint("rebalance", *partition_by).write.options(**codec).partitionBy(*partition_by).parquet(target)
    else:
        stamped.write.options(**codec).parquet(target)
    # Counted from the files' footers.
    count = spark.read.schema(stamped.schema).parquet(target).count()
    if replaced:
        mark_finished(spark, path, load_id, 0, last_key, partition_by[0], replaced)
    else:
        mark_finished(spark, path, load_id, count, last_key)
    return read_table(spark, path, [load_id])


def mark_finished(spark: SparkSession, path: str, load_id: str, rows: int, last_key: int,
                  partition_column: str | None = None, replaced: list[str] | None = None) -> None:
    """Make a load visible. The mark is one file, which appears whole or not at all."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    mark = (load_id, rows, last_key, now, partition_column, replaced)
    spark.createDataFrame([mark], MARK).coalesce(1).write.mode("append").json(f"{path}_loads")


def last_key(spark: SparkSession, path: str) -> int:
    """The greatest key given so far."""
    return max((mark["last_key"] for mark in finished_loads(spark, path)), default=0)


def insert_new_members(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    id_columns: list[str],
    key_column: str | None,
    load_id: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append rows whose ``id_columns`` are not stored yet, with keys after the stored maximum.

    Returns the rows appended by this load; without new rows nothing is written.
    """
    stored = read_table(spark, path)
    new = rows if stored is None else rows.join(stored.select(*id_columns).distinct(), id_columns, "left_anti")
    return append_numbered(spark, new, path, id_columns, key_column, load_id, partition_by)


def append_numbered(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    key_order: list[str],
    key_column: str | None,
    load_id: str,
    partition_by: list[str] | None = None,
    is_written: bool = False,
) -> DataFrame:
    """Append ``new`` with keys after the stored maximum; ``key_order`` must be unique per row.

    A partitioned table is too large to be sorted for its keys: they follow the rows as they lie.
    ``is_written`` says that ``new`` is read from Parquet files as a whole, so it needn't be written first.
    Returns the rows as stored; without any nothing is written, except to make a new dimension.
    """
    # Numbering reads the new rows twice, so they are computed once and kept.
    if not is_written:
        new = written(new)
    count = new.count()
    if not count and (partition_by or finished_loads(spark, path)):
        empty = new.withColumn("load_id", F.lit(load_id))
        return empty.withColumn(key_column, F.lit(None).cast("bigint")) if key_column else empty
    start = last_key(spark, path)
    if key_column and partition_by:
        new = number_rows(new, key_column, start_after=start, in_files=True)
    elif key_column:
        order = "__order" if len(key_order) > 1 else key_order[0]
        if order == "__order":
            new = new.withColumn("__order", F.to_json(F.struct(*key_order)))
        new = assign_keys(new, order, key_column, start_after=start).drop("__order")
    return append(spark, new, path, load_id, start + count, partition_by, count_in_files=count)


def overwrite_snapshot(df: DataFrame, path: str, snapshot: str) -> str:
    """Write ``df`` as a new snapshot folder ``<path>/snapshot=<snapshot>``; older snapshots stay readable."""
    target = f"{path.rstrip('/')}/snapshot={snapshot}"
    df.write.mode("overwrite").parquet(target)
    return target


def conform(df: DataFrame, schema, defaults: dict | None = None, now_columns=("created_date", "updated_date")) -> DataFrame:
    """Shape ``df`` to a declared table schema: cast present columns, fill omitted ones.

    Omitted audit columns get the load time, other omitted columns their default
    (``defaults``) or NULL. Columns not in the schema are kept after the declared ones.
    """
    defaults = defaults or {}
    present = set(df.columns)
    now = F.current_timestamp().cast("timestamp_ntz")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in now_columns:
            cols.append(now.alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def register_warehouse(spark: SparkSession, warehouse: str, names=None) -> list[str]:
    """Register every stored warehouse table as a temporary view of the same name for SQL."""
    registered = []
    for name in names or ["dim_customer", "dim_product", "dim_seller", "dim_date", "dim_location",
                          "fact_sales", "ml_customer_segments", "ml_churn_predictions",
                          "ml_clv_predictions", "ml_market_basket_rules"]:
        read = read_newest if name.startswith("ml_") else read_table
        df = read(spark, table_path(warehouse, name))
        if df is not None:
            df.createOrReplaceTempView(name)
            registered.append(name)
    return registered
