"""Continuous ingest of order lines into the fact table.

Lines and order headers are read as two file streams under one checkpoint. Each micro-batch joins
its new lines, and those still waiting, with all orders received so far; lines without an order
wait for a later batch. A line that met its order once is never taken again, so repeated lines and
replays add nothing. Product, seller and customer checks are semi joins against the current exports.

Lines can arrive years after their order, so nothing received may be forgotten. It is kept in two
Parquet tables in the checkpoint folder, not in a state store, which would hold every line and order
in the executors' memory or in one small database per partition. A batch reads the columns it needs
of them in one pass, so its cost follows the data received, and large batches are cheaper than many
small ones. All tables are written as loads with a commit mark (see ``plans.tables``) that name
their batch: a batch that runs again after a stop skips what was finished and writes the rest anew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake import schemas
from martlake.functions import parse_time
from martlake.operators.fact import LINE_COLUMNS, LINE_KEY
from martlake.operators.joins import keep_known
from martlake.plans.tables import append, finished_loads, new_load_id, read_table

SINK_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                "total_value", "customer_id", "order_status", "purchase_time", "purchase_month"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "purchase_time"]


@dataclass
class LineStream:
    """Order lines and orders as they arrive, in one stream, and the exports that lines are checked against."""

    arrivals: DataFrame
    products: DataFrame
    sellers: DataFrame
    customers: DataFrame


def fact_line_stream(
    spark: SparkSession,
    items_dir: str,
    headers_dir: str,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    max_files_per_trigger: int | None = None,
) -> LineStream:
    """What fact lines are built from: two file streams of Parquet exports, and the known members."""
    reader = spark.readStream.format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    items = reader.schema(schemas.ORDER_ITEMS).load(items_dir).select(*LINE_COLUMNS, F.lit(False).alias("is_order"))
    headers = reader.schema(schemas.ORDER_HEADERS).load(headers_dir).select(
        "order_id", "customer_id", "order_status", parse_time("order_purchase_timestamp").alias("purchase_time"),
        F.lit(True).alias("is_order"))
    return LineStream(items.unionByName(headers, allowMissingColumns=True), products, sellers, customers)


def _loads_by_batch(spark: SparkSession, path: str) -> dict[int, str]:
    return {int(mark["load_id"].split("-")[1]): mark["load_id"] for mark in finished_loads(spark, path)}


def _append_once(spark: SparkSession, path: str, batch_id: int, rows: Callable[[dict[int, str]], DataFrame],
                 partition_by: list[str] | None = None) -> DataFrame:
    """Append a batch's rows unless they are stored; returns them. ``rows`` gets the loads of earlier batches."""
    loads = _loads_by_batch(spark, path)
    if batch_id in loads:
        return read_table(spark, path, [loads[batch_id]])
    # A new name for each attempt: one that stopped halfway may have left files.
    return append(spark, rows(loads), path, f"batch-{batch_id}-{new_load_id()}", partition_by=partition_by)


def _met_orders(spark: SparkSession, new: DataFrame, orders: DataFrame, path: str, loads: dict[int, str]) -> DataFrame:
    """New and waiting lines, each once, with their order; ``has_order`` is false for those that wait (on)."""
    lines = new
    if loads:
        waiting = read_table(spark, path, [loads[max(loads)]]).where(~F.col("has_order"))
        lines = lines.unionByName(waiting.select(*LINE_COLUMNS))
    # Everything is dealt by order, so the lines are shuffled once.
    lines = lines.repartition("order_id").dropDuplicates(LINE_KEY)
    orders = orders.select(*ORDER_COLUMNS).repartition("order_id").dropDuplicates(["order_id"])
    joined = lines.join(orders.withColumn("has_order", F.lit(True)), "order_id", "left")
    if loads:
        taken = read_table(spark, path).where("has_order").groupBy("order_id").agg(
            F.collect_set(F.struct("order_item_id")).alias("taken"))  # a set leaves out bare NULLs
        joined = joined.join(taken, "order_id", "left").where(
            ~F.coalesce(F.array_contains("taken", F.struct("order_item_id")), F.lit(False))).drop("taken")
    return joined.withColumn("has_order", F.coalesce("has_order", F.lit(False)))


def ingest_batch(stream: LineStream, batch: DataFrame, batch_id: int, sink_path: str, state_path: str) -> None:
    """Store the fact lines that a micro-batch completes, and keep what later ones need."""
    spark, lines_path, orders_path = batch.sparkSession, f"{state_path}/lines", f"{state_path}/orders"
    _append_once(spark, orders_path, batch_id, lambda _: batch.where("is_order").select(*ORDER_COLUMNS))
    lines = _append_once(spark, lines_path, batch_id, lambda loads: _met_orders(
        spark, batch.where("NOT is_order").select(*LINE_COLUMNS), read_table(spark, orders_path), lines_path, loads))
    known = lines.where("has_order")
    for column, members in (("product_id", stream.products), ("seller_id", stream.sellers),
                            ("customer_id", stream.customers)):
        known = keep_known(known, column, members)
    facts = known.withColumns({"total_value": F.col("price") + F.col("freight_value"),
                               "purchase_month": F.date_format("purchase_time", "yyyy-MM")}).select(*SINK_COLUMNS)
    _append_once(spark, sink_path, batch_id, lambda _: facts, ["purchase_month"])


def start_fact_ingest(
    lines: LineStream,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write the streaming fact lines to a Parquet table, each exactly once.

    The table is partitioned by purchase month, so refreshing some days reads only
    their months. Read it with ``read_fact_sink``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(lines, batch, batch_id, sink_path, f"{checkpoint_path}/received")

    writer = lines.arrivals.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_fact_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The committed rows of the streaming fact table (those of finished batches only)."""
    return read_table(spark, sink_path)
