"""Warehouse load: exports -> dimensions -> fact -> quality report.

Order of writes: dimensions first, then the fact, then the reports. Every write is an
insert of members or orders not stored yet and counts only once it is marked as finished
(see ``tables``), so a rerun on the same inputs adds nothing, a run stopped midway completes
cleanly when started again, and stored orders gain no lines but those held for them. Every run,
failed ones too, adds a row to the warehouse's log.

Two more steps keep the fact right over many loads. Orders whose status or times differ in a later
export are corrected in place, under their old keys (``correct_orders``). Lines whose order,
product, seller or customer is unknown are held with their reasons, and join the fact in the load
that finds everything they lack (``held_lines``). The export loaded last counts as the newest.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.operators import fact as factmod
from martlake.operators import quality, warehouse
from martlake.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, row_count_at_most
from martlake.operators.keys import assign_keys
from martlake import schemas
from martlake.plans.tables import (
    append, append_numbered, conform, finished_loads, insert_new_members, last_key, new_load_id, read_newest,
    read_table, table_path,
)
from martlake.session import materialize, written
from martlake.sources.raw import RawTables, read_exports

log = logging.getLogger(__name__)

FACT_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "order_status",
    "price", "freight_value", "total_value", "purchase_time", "approved_time", "delivered_time",
    "estimated_time", "order_date_key", "delivery_delay_days", "is_delivered_ontime",
    "is_fast_delivery", "payment_installments",
]


@dataclass
class LoadSummary:
    status: str
    seconds: float
    load_id: str
    missing_exports: list[str] = field(default_factory=list)
    total_customers: int | None = None
    total_products: int | None = None
    total_orders: int | None = None
    lines_added: int | None = None
    quality_score: float | None = None
    error: str | None = None


def export_members(raw: RawTables) -> dict[str, DataFrame]:
    """The ids in the exports of customers, products and sellers, all under key 1."""
    return {what: raw[f"{what}s"].select(f"{what}_id").where(F.col(f"{what}_id").isNotNull()).distinct()
            .withColumn(f"{what}_key", F.lit(1)) for what in ("customer", "product", "seller")}


def lacking_lines(raw: RawTables) -> DataFrame:
    """Distinct order lines that a load can't store, with ``missing``: all that is unknown, in alphabetical order."""
    return only_lacking(factmod.checked_lines(raw, export_members(raw)))


def only_lacking(lines: DataFrame) -> DataFrame:
    """The lines of ``lines`` with something missing, each once."""
    return lines.where(F.size("missing") > 0).groupBy(*factmod.LINE_COLUMNS).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("missing")))).alias("missing"))


def dropped_lines(lacking: DataFrame) -> DataFrame:
    """The lines a load drops, counted per reason (a line can have several)."""
    reasons = "order", "product", "seller", "customer"
    counts = lacking.agg(*(F.count_if(F.array_contains("missing", what)).alias(what) for what in reasons))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(f"unknown_{what}").alias("reason"), F.col(what).alias("lines")) for what in reasons))))


def held_lines(spark: SparkSession, wh: str) -> DataFrame | None:
    """The lines that wait for something unknown, with ``missing``; None before any was held."""
    return read_newest(spark, table_path(wh, "held_lines"))


def with_held_lines(spark: SparkSession, raw: RawTables, wh: str) -> RawTables:
    """The exports, with the held lines that they don't send again added to the order lines."""
    held = held_lines(spark, wh)
    if held is None:
        return raw
    sent = raw["order_items"].select(*factmod.LINE_COLUMNS)
    # Few lines are held as a rule, so those sent again are found first, without shuffling all that are sent.
    again = sent.select(*factmod.LINE_KEY).join(
        broadcast_if_small(held.select(*factmod.LINE_KEY)), factmod.LINE_KEY, "left_semi")
    waiting = held.select(*factmod.LINE_COLUMNS).join(again, factmod.LINE_KEY, "left_anti")
    return RawTables({**raw.frames, "order_items": sent.unionByName(waiting)}, raw.missing)


def checksum(rows: DataFrame) -> tuple:
    """Number and summed hash of all rows: equal for equal tables, whatever the order of their rows."""
    # A hash skips NULLs, so it also takes where they stand.
    values = [value for c in rows.columns for value in (F.col(c), F.col(c).isNull())]
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))).first())


def hold_lines(spark: SparkSession, lines: DataFrame, wh: str, load_id: str) -> None:
    """Make ``lines`` the held ones; nothing is written if they are held already."""
    held = held_lines(spark, wh)
    if not lines.isEmpty() if held is None else checksum(lines) != checksum(held.select(*lines.columns)):
        append(spark, lines, table_path(wh, "held_lines"), load_id)


def conflicting_members(raw: RawTables) -> DataFrame:
    """Ids sent with differing rows, per export."""
    parts = []
    for name, key in (("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id")):
        if name in raw:
            c = warehouse.conflicting_ids(raw[name], key)
            parts.append(c.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "variants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _conformed(rows: DataFrame, table: str) -> DataFrame:
    # Keys are assigned at insert time, so the key column is left out here.
    schema = schemas.WAREHOUSE[table]
    keyless = type(schema)([f for f in schema.fields if not f.name.endswith("_key") or f.name == "location_key"])
    return conform(rows, keyless, schemas.DEFAULTS)


def run_concurrently(*steps) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        for future in futures:
            future.result()


def unstored_members(spark: SparkSession, sent: DataFrame, path: str, key: str) -> DataFrame:
    """The rows of ``sent`` whose id a dimension lacks. Only ids are shuffled to find them, unless very many are new."""
    stored = read_table(spark, path)
    if stored is None:
        return sent
    new = written(sent.select(F.col(key).alias("__new")).distinct().join(stored, F.col("__new") == stored[key], "left_anti"))
    return sent.join(broadcast_if_small(new), F.col(key).eqNullSafe(F.col("__new")), "left_semi")


def load_dimension(spark: SparkSession, raw: RawTables, wh: str, name: str, load_id: str) -> DataFrame:
    """Insert the new members of ``dim_customer``, ``dim_product`` or ``dim_seller``; returns all stored ones."""
    build, lookup = {
        "dim_customer": (warehouse.customer_dimension_rows, "state_regions"),
        "dim_product": (warehouse.product_dimension_rows, "category_labels"),
        "dim_seller": (warehouse.seller_dimension_rows, "state_regions"),
    }[name]
    path, member = table_path(wh, name), name.removeprefix("dim_")
    rows = build(unstored_members(spark, raw[f"{member}s"], path, f"{member}_id"), raw[lookup])
    append_numbered(spark, _conformed(rows, name), path, [f"{member}_id"], f"{member}_key", load_id)
    return read_table(spark, path)


def dimension_steps(spark: SparkSession, raw: RawTables, wh: str, load_id: str) -> list:
    """The four independent dimension loads of one run."""
    return [
        lambda: load_dimension(spark, raw, wh, "dim_customer", load_id),
        lambda: load_dimension(spark, raw, wh, "dim_product", load_id),
        lambda: load_dimension(spark, raw, wh, "dim_seller", load_id),
        lambda: _load_locations(spark, raw, wh, load_id),
    ]


def load_dimensions(spark: SparkSession, raw: RawTables, wh: str, load_id: str) -> None:
    """Insert new customers, products, sellers and places; the tables load concurrently."""
    run_concurrently(*dimension_steps(spark, raw, wh, load_id))


def _load_locations(spark: SparkSession, raw: RawTables, wh: str, load_id: str) -> None:
    path = table_path(wh, "dim_location")
    places = warehouse.location_dimension(raw["customers"], raw["sellers"], raw["state_regions"])
    stored = read_table(spark, path)
    if stored is None:
        places = materialize(places)
        append(spark, places, path, load_id, places.count())
        return
    same = [places[c].eqNullSafe(stored[c]) for c in ("zip_code_prefix", "city", "state")]
    new = materialize(places.join(stored, same, "left_anti").drop("location_key"))
    if count := new.count():
        start = last_key(spark, path)
        keyed = assign_keys(new.withColumn("__place", F.to_json(F.struct("zip_code_prefix", "city", "state"))),
                            "__place", "location_key", start_after=start).drop("__place")
        append(spark, keyed, path, load_id, start + count)


def load_calendar(spark: SparkSession, fact: DataFrame, wh: str, load_id: str,
                  start: str | None = None, end: str | None = None) -> None:
    """Insert calendar days covering the loaded purchase and delivery dates (or a given range)."""
    if start is None or end is None:
        bounds = fact.agg(
            F.least(F.min(F.to_date("purchase_time")), F.min(F.to_date("delivered_time"))).alias("lo"),
            F.greatest(F.max(F.to_date("purchase_time")), F.max(F.to_date("delivered_time")),
                       F.max(F.to_date("estimated_time"))).alias("hi"),
        ).first()
        if bounds["lo"] is None:
            return
        start, end = start or str(bounds["lo"]), end or str(bounds["hi"])
    days = warehouse.date_dimension(spark, start, end)
    insert_new_members(spark, days, table_path(wh, "dim_date"), ["date_key"], None, load_id)


def stored_members(spark: SparkSession, raw: RawTables, wh: str) -> dict[str, DataFrame]:
    """The customers, products and sellers of the exports with their stored keys, and the customers' places."""
    members = {
        what: read_table(spark, table_path(wh, f"dim_{what}")).join(
            raw[f"{what}s"].select(f"{what}_id"), f"{what}_id", "left_semi")
        for what in ("customer", "product", "seller")}
    customers = members["customer"]
    places = read_table(spark, table_path(wh, "dim_location")).select(
        "location_key", "zip_code_prefix", "city", "state")
    # The buyer's place; places match with NULL-safe equality, unknown places get key 1.
    located = customers.join(
        places,
        customers["customer_zip_code_prefix"].eqNullSafe(places["zip_code_prefix"])
        & customers["customer_city"].eqNullSafe(places["city"])
        & customers["customer_state"].eqNullSafe(places["state"]),
        "left",
    ).select("customer_id", "customer_key", F.coalesce("location_key", F.lit(1)).cast("bigint").alias("location_key"))
    return {"customer": located, "product": members["product"].select("product_id", "product_key"),
            "seller": members["seller"].select("seller_id", "seller_key")}


def received_rows(spark: SparkSession, raw: RawTables, wh: str) -> DataFrame:
    """All order lines of the exports as fact rows with keys, and what a load must know about each.

    ``missing`` names what is unknown. ``place`` is ``lacking`` for lines with something missing, ``new`` for
    those to store and ``stored`` for the rest: a stored order is closed, except for held lines that aren't
    stored themselves. ``may_differ`` tells whether the order may be stored with another status or other times.
    All that is known per order is joined where lines meet their orders, so the lines themselves are not
    shuffled for it.
    """
    lines = warehouse.fact_rows(factmod.checked_lines(raw, stored_members(spark, raw, wh)), raw.get("order_payments"))
    stored = read_table(spark, table_path(wh, "fact_sales"))
    is_lacking = F.size("missing") > 0
    if stored is None:
        return lines.withColumns({"place": F.when(is_lacking, "lacking").otherwise("new"), "may_differ": F.lit(False)})
    # A hash stands for status and times, which are wide. It skips NULLs, so it also takes where they stand.
    state = F.xxhash64(*ORDER_STATE, *(F.col(c).isNull() for c in ORDER_STATE))
    known, held = [F.min(state).alias("__least"), F.max(state).alias("__most")], held_lines(spark, wh)
    is_new = F.col("__least").isNull()
    if held is not None:
        items = F.collect_set("order_item_id")
        lines = lines.join(held.groupBy("order_id").agg(items.alias("__held")), "order_id", "left")
        known.append(items.alias("__items"))
        is_new = is_new | F.coalesce(F.array_contains("__held", F.col("order_item_id")) & ~F.array_contains(
            "__items", F.col("order_item_id")), F.lit(False))
    return lines.join(stored.groupBy("order_id").agg(*known), "order_id", "left").withColumns({
        "place": F.when(is_lacking, "lacking").when(is_new, "new").otherwise("stored"),
        "may_differ": F.coalesce((state != F.col("__least")) | (state != F.col("__most")), F.lit(False)),
    }).drop("__least", "__most", "__held", "__items")


def without_stored_values(received: DataFrame) -> DataFrame:
    """``received_rows`` without what the fact table holds already: stored lines keep their customer and times.

    Those of an order that may differ also keep its id.
    """
    is_wanted = F.col("place") != "stored"
    return received.withColumns({
        "order_id": F.when(is_wanted | F.col("may_differ"), F.col("order_id")),
        **{c: F.when(is_wanted, F.col(c)) for c in (
            "product_id", "seller_id", "price", "freight_value", "total_value", "customer_key", "product_key",
            "seller_key", "location_key")},
    })


def conformed_fact(rows: DataFrame) -> DataFrame:
    """Fact rows in the shape of the stored table, without their own key."""
    shaped = rows.select(
        *FACT_COLUMNS, "customer_key", "product_key", "seller_key", "location_key",
        "delivery_date_key", "carrier_time",
        F.floor("processing_hours").cast("int").alias("processing_time_hours"),
        F.coalesce(F.date_format("purchase_time", "yyyy-MM"), F.lit("unknown")).alias("purchase_month"),
    )
    return conform(shaped, type(schemas.FACT_SALES)([f for f in schemas.FACT_SALES.fields if f.name != "sales_key"]),
                   schemas.DEFAULTS)


def append_fact(spark: SparkSession, rows: DataFrame, wh: str, load_id: str, is_written: bool = False) -> DataFrame:
    """Append fact rows, none of which is stored yet, under new keys; returns them as stored."""
    return append_numbered(spark, rows, table_path(wh, "fact_sales"), factmod.LINE_KEY, "sales_key", load_id,
                           ["purchase_month"], is_written)


def load_fact(spark: SparkSession, keyed: DataFrame, wh: str, load_id: str) -> DataFrame:
    """Append fact rows of orders not stored yet, and held lines of stored orders; returns this load's rows."""
    stored, held = read_table(spark, table_path(wh, "fact_sales")), held_lines(spark, wh)
    if stored is not None and held is None:
        keyed = keyed.join(stored.select("order_id").distinct(), "order_id", "left_anti")
    elif stored is not None:
        waiting = held.select(*factmod.LINE_KEY, F.lit(True).alias("__held"))
        rows, old = keyed.join(waiting, factmod.LINE_KEY, "left"), stored.select(*factmod.LINE_KEY)
        # A stored order is closed, except for a held line that isn't stored itself.
        closed = (rows["order_id"] == old["order_id"]) & (
            rows["__held"].isNull() | (rows["order_item_id"] == old["order_item_id"]))
        keyed = rows.join(old, closed, "left_anti").drop("__held")
    return append_fact(spark, keyed, wh, load_id)


# What a later export may change about a stored order, and what follows from it.
ORDER_STATE = ["order_status", "approved_time", "carrier_time", "delivered_time", "estimated_time"]
DERIVED_STATE = ["delivery_date_key", "delivery_delay_days", "is_delivered_ontime", "is_fast_delivery",
                 "processing_time_hours"]


def correct_orders(spark: SparkSession, fact: DataFrame, wh: str, load_id: str) -> None:
    """Bring stored orders to the status and times that ``fact`` gives them.

    Only months that hold a changed order are written again, as one load that replaces them. Keys,
    prices, payments and the load that added a line stay; ``corrected_by`` names this load. An order
    is known by its id and purchase month, so a new purchase time in another month changes nothing.
    """
    path = table_path(wh, "fact_sales")
    stored = read_table(spark, path)
    if stored is None:
        return
    month = F.coalesce(F.date_format("purchase_time", "yyyy-MM"), F.lit("unknown")).alias("purchase_month")
    sent = written(fact.select("order_id", month, "purchase_time", *ORDER_STATE).distinct())
    # One value per month, so the stored table is read for the export's months only.
    months = [r[0] for r in sent.select("purchase_month").distinct().collect()]
    if not months:
        return
    known = stored.where(F.col("purchase_month").isin(months)).select(
        "order_id", "purchase_month", F.struct(*ORDER_STATE).alias("old"))
    changed = known.join(broadcast_if_small(sent), ["order_id", "purchase_month"]).where(
        ~F.struct(*ORDER_STATE).eqNullSafe(F.col("old"))).select(*sent.columns).distinct()
    changed = written(warehouse.fact_rows(changed, None).withColumn(
        "processing_time_hours", F.floor("processing_hours").cast("int")))
    months = [r[0] for r in changed.select("purchase_month").distinct().collect()]
    if not months:
        return
    new = changed.select("order_id", F.struct(*ORDER_STATE, *DERIVED_STATE).alias("new"))
    stored = stored.where(F.col("purchase_month").isin(months))
    # Stored rows are wide, so they stay where they lie unless very many orders have changed.
    is_small = row_count_at_most(changed, DEFAULT_BROADCAST_ROWS)
    rows = stored.join(F.broadcast(new) if is_small else new, "order_id", "left")
    is_changed = F.col("new").isNotNull()
    rows = rows.withColumns({
        **{c: F.when(is_changed, F.col(f"new.{c}")).otherwise(F.col(c)) for c in ORDER_STATE + DERIVED_STATE},
        "updated_date": F.when(is_changed, F.current_timestamp().cast("timestamp_ntz")).otherwise(F.col("updated_date")),
        "added_by": F.coalesce("added_by", "load_id"),
        "corrected_by": F.when(is_changed, F.lit(load_id)).otherwise(F.col("corrected_by")),
    }).drop("new")
    append(spark, rows, path, new_load_id(), partition_by=["purchase_month"], replaced=months,
           count_in_files=stored.count() if is_small else None)


REQUIRED = ["customers", "products", "sellers", "order_headers", "order_items", "state_regions", "category_labels"]


def _check_exports(spark: SparkSession, source: str | RawTables, fmt: str, raw: RawTables) -> None:
    """Fail early when an export or a column of the order lines is missing."""
    for name in REQUIRED:
        if name not in raw:
            raise FileNotFoundError(f"export {name} is required for the load")
    # Tables read with the declared schemas have every column, so those of the file count.
    sent = raw["order_items"] if isinstance(source, RawTables) else spark.read.option("header", True).format(fmt).load(
        f"{source.rstrip('/')}/order_items.{fmt}")
    present = {c.lower() for c in sent.columns}
    if absent := [c for c in factmod.LINE_COLUMNS if c not in present]:
        raise ValueError(f"export order_items lacks {', '.join(absent)}")


def run_etl(
    spark: SparkSession,
    source: str | RawTables,
    wh: str,
    fmt: str = "parquet",
    calendar_start: str | None = None,
    calendar_end: str | None = None,
) -> LoadSummary:
    """Extract, transform, load and check. Returns a summary; errors give status ``failed``.

    ``source`` is the folder of the exports, or the exports themselves, which then needn't be written first.
    """
    started = time.time()
    load_id = new_load_id()
    summary = LoadSummary(status="success", seconds=0.0, load_id=load_id)
    try:
        raw = source if isinstance(source, RawTables) else read_exports(spark, source, fmt=fmt)
        summary.missing_exports = list(raw.missing)
        _check_exports(spark, source, fmt, raw)
        load_dimensions(spark, raw, wh, load_id)
        # Calendar, fact, held lines and report all read the lines; they are joined once.
        received = written(without_stored_values(received_rows(spark, with_held_lines(spark, raw, wh), wh)),
                           partition_by="place")
        fact, lacking = received.where("place != 'lacking'"), written(only_lacking(received.where("place = 'lacking'")))
        load_calendar(spark, fact, wh, load_id, calendar_start, calendar_end)
        correct_orders(spark, fact.where("may_differ"), wh, load_id)
        # Lines stay held until the fact has them, so a stopped load loses none.
        held = held_lines(spark, wh)
        if held is not None:
            due = held.join(lacking, factmod.LINE_KEY, "left_anti").select(*factmod.LINE_COLUMNS)
            hold_lines(spark, lacking.unionByName(due.withColumn("missing", F.array().cast("array<string>"))),
                       wh, f"{load_id}-due")
        else:
            hold_lines(spark, lacking, wh, load_id)
        append_fact(spark, conformed_fact(received.where("place = 'new'")), wh, load_id, is_written=True)
        hold_lines(spark, lacking, wh, load_id)
        nested = quality.nested_quality_report(quality.quality_report(raw, fact))
        run_concurrently(
            lambda: dropped_lines(lacking).write.mode("overwrite").parquet(
                table_path(wh, f"reports/dropped_lines/load_id={load_id}")),
            lambda: write_conflicts(raw, wh, load_id),
            lambda: nested.coalesce(1).write.mode("overwrite").json(
                table_path(wh, f"reports/quality/load_id={load_id}")),
        )
        summary.quality_score = spark.read.json(table_path(wh, f"reports/quality/load_id={load_id}")) \
            .first()["data_quality_score"]
        loads = {name: finished_loads(spark, table_path(wh, name)) for name in ("dim_customer", "dim_product", "fact_sales")}
        summary.total_customers, summary.total_products, summary.total_orders = (
            sum(mark["rows"] for mark in marks) for marks in loads.values())
        summary.lines_added = sum(mark["rows"] for mark in loads["fact_sales"] if mark["load_id"] == load_id)
    except Exception as exc:  # the summary reports the failure; the caller decides what to do
        log.exception("load failed")
        summary.status = "failed"
        summary.error = str(exc) or type(exc).__name__
    summary.seconds = time.time() - started
    _log_run(spark, summary, wh, started)
    return summary


def write_conflicts(raw: RawTables, wh: str, load_id: str) -> None:
    """Store the ids that the exports send with differing rows beside the dimensions."""
    conflicting_members(raw).write.parquet(table_path(wh, f"reports/conflicting_ids/load_id={load_id}"))


RUN = """load_id string, started_at double, status string, total_customers long, total_products long, total_orders long,
    lines_added long, quality_score double, error string, processing_time_seconds double"""


def _log_run(spark: SparkSession, summary: LoadSummary, wh: str, started: float) -> None:
    row = (summary.load_id, started, summary.status, summary.total_customers, summary.total_products,
           summary.total_orders, summary.lines_added, summary.quality_score, summary.error, summary.seconds)
    spark.createDataFrame([row], RUN).coalesce(1).write.mode("append").json(table_path(wh, "load_runs"))


def load_runs(spark: SparkSession, wh: str) -> DataFrame:
    """The log of a warehouse: one row per run, numbered from 1, with counts of what was stored after it."""
    runs = spark.read.schema(RUN).json(table_path(wh, "load_runs"))
    # One small row per run ever made.
    number = F.row_number().over(Window.orderBy("started_at"))
    return runs.select(number.alias("run_number"), "load_id", *runs.columns[2:])


def stored_fact(spark: SparkSession, wh: str) -> DataFrame:
    """The fact table as stored, with the columns of a fact line."""
    stored = read_table(spark, table_path(wh, "fact_sales"))
    return (spark.createDataFrame([], schemas.FACT_SALES) if stored is None else stored).select(*FACT_COLUMNS)


def stored_sales(spark: SparkSession, wh: str) -> DataFrame:
    """Stored fact lines, with ids read from the dimensions through their keys, and the load that added each."""
    lines = read_table(spark, table_path(wh, "fact_sales")).drop("customer_id", "product_id", "seller_id")
    for name in ("customer", "product", "seller"):
        members = read_table(spark, table_path(wh, f"dim_{name}")).select(f"{name}_key", f"{name}_id")
        lines = lines.join(members, f"{name}_key", "left")
    return lines.select("order_id", "order_item_id", "customer_id", "product_id", "seller_id", "total_value",
                        F.coalesce("added_by", "load_id").alias("load_id"))


def corrected_orders(spark: SparkSession, wh: str) -> DataFrame:
    """Stored orders that a later load corrected, as they stand now, with their number of lines."""
    lines = read_table(spark, table_path(wh, "fact_sales")).where(F.col("corrected_by").isNotNull())
    return lines.groupBy("order_id", "order_status", "delivered_time", "delivery_delay_days").agg(
        F.count("*").alias("updated_lines"))


def received_lines(spark: SparkSession, wh: str) -> DataFrame:
    """Every order line that is stored or held: what it lacked when it first came and lacks now, and its load.

    ``load_number`` is the number of the run that stored the line, NULL while it is held.
    """
    runs = load_runs(spark, wh).select(F.col("load_id").alias("run_id"), F.col("run_number").alias("load_number"))
    stored = read_table(spark, table_path(wh, "fact_sales")).select(
        *factmod.LINE_KEY, F.coalesce("added_by", "load_id").alias("run_id"))
    stored = stored.join(F.broadcast(runs), "run_id", "left").drop("run_id")
    nothing = F.array().cast("array<string>")
    held = held_lines(spark, wh)
    if held is None:
        return stored.select(*factmod.LINE_KEY, nothing.alias("missing_first"), nothing.alias("missing_now"), "load_number")
    # Earlier states of the held lines stay readable.
    first = read_table(spark, table_path(wh, "held_lines")).groupBy(*factmod.LINE_KEY).agg(
        F.min_by("missing", "loaded_at").alias("missing_first"))
    now = held.select(*factmod.LINE_KEY, F.col("missing").alias("missing_now"))
    return stored.join(now, factmod.LINE_KEY, "full").join(first, factmod.LINE_KEY, "left").select(
        *factmod.LINE_KEY, F.coalesce("missing_first", nothing).alias("missing_first"),
        F.coalesce("missing_now", nothing).alias("missing_now"), "load_number")


# DuckDB oracle of the stored fact lines after one load.
ETL_LOAD_SQL = factmod.FACT_LINES_SQL + """
, pay AS (SELECT order_id, coalesce(sum(payment_installments), 0) AS payment_installments
          FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
, d AS (SELECT *, CAST(floor(date_diff('microsecond', estimated_time, delivered_time) / 86400000000.0) AS INTEGER)
            AS delay FROM fact)
SELECT d.order_id, d.order_item_id, d.customer_id, d.product_id, d.seller_id, d.order_status,
    d.price, d.freight_value, d.total_value, d.purchase_time, d.approved_time, d.delivered_time,
    d.estimated_time, CAST(strftime(d.purchase_time, '%Y%m%d') AS INTEGER) AS order_date_key,
    d.delay AS delivery_delay_days,
    CASE WHEN d.delay <= 0 THEN 1 ELSE 0 END AS is_delivered_ontime,
    CASE WHEN d.delay < 0 THEN 1 ELSE 0 END AS is_fast_delivery,
    p.payment_installments
FROM d LEFT JOIN pay p USING (order_id)"""

FACT_INCREMENTAL_LOAD_SQL = factmod.FACT_LINES_SQL + """
SELECT order_id, order_item_id, price, total_value FROM fact
WHERE order_id NOT IN (SELECT order_id FROM fact WHERE purchase_time < TIMESTAMP '2024-01-01 00:00:00')"""

DROPPED_LINES_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT 'unknown_order' AS reason, count(*) AS lines FROM l
    WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL SELECT 'unknown_product', count(*) FROM l
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'unknown_seller', count(*) FROM l
    WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'unknown_customer', count(*) FROM l WHERE order_id IN (
    SELECT order_id FROM order_headers WHERE customer_id IS NULL
        OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))"""
