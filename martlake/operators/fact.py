"""Fact lines: the order lines that a load keeps, joined with their order.

A fact line is a distinct ``order_items`` row whose order exists in ``order_headers``
(repeated headers count once) and whose product, seller and the order's customer all
exist in their exports. Lines failing any of these are orphans: a warehouse with foreign
keys would reject them.

Plan shape: lines and headers are both hash-partitioned on ``order_id`` once; the
de-duplication of each side and their join reuse that partitioning, so the largest table
is shuffled a single time. Only the columns a caller names go through it: a distinct needs all
of its input, so unused columns must be left out before it. Product, seller and customer checks are semi joins whose
broadcast is size-checked (see ``joins.keep_known``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import parse_time
from martlake.operators.joins import DEFAULT_BROADCAST_ROWS, keep_known, row_count_at_most
from martlake.sources.raw import RawTables

LINE_KEY = ["order_id", "order_item_id"]


LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]


# Where each column of a fact line comes from.
LINE_SOURCES = {
    "product_id": ["product_id"], "seller_id": ["seller_id"], "price": ["price"], "freight_value": ["freight_value"],
    "total_value": ["price", "freight_value"],
}
TIME_SOURCES = {
    "purchase_time": "order_purchase_timestamp", "approved_time": "order_approved_at",
    "carrier_time": "order_delivered_carrier_date", "delivered_time": "order_delivered_customer_date",
    "estimated_time": "order_estimated_delivery_date",
}
FACT_COLUMNS = [*LINE_SOURCES, "customer_id", "order_status", *TIME_SOURCES]


def distinct_lines(order_items: DataFrame, columns: list[str] = LINE_COLUMNS) -> DataFrame:
    """One row per (order_id, order_item_id); repeated export rows count once.

    Rows equal in the key are copies, so a whole-row distinct over the needed columns
    equals a key de-duplication but runs as a hash aggregate. Partitioning on
    ``order_id`` alone lets the later join with headers reuse this shuffle.
    """
    return order_items.select(*columns).repartition("order_id").distinct()


def distinct_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order_id; repeated header rows are copies (whole-row distinct).

    Partitioned on ``order_id`` first (ids are unique per order, so no skew) so that a
    sort-merge join with the lines needs no further shuffle of either side.
    """
    return order_headers.repartition("order_id").distinct()


def _order_column(name: str) -> Column:
    return parse_time(TIME_SOURCES[name]).alias(name) if name in TIME_SOURCES else F.col(name)


def order_lines(
    raw: RawTables,
    columns: Sequence[str] = FACT_COLUMNS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact lines with order attributes and parsed times.

    Columns: order_id, order_item_id and those named of product_id, seller_id, price,
    freight_value, total_value (price + freight, NULL if either is NULL), customer_id,
    order_status, purchase_time, approved_time, carrier_time, delivered_time,
    estimated_time (default: all).
    """
    if unknown := set(columns) - set(FACT_COLUMNS):
        raise ValueError(f"fact lines have no columns {sorted(unknown)}")
    wanted = [c for c in FACT_COLUMNS if c in columns]
    line_columns = {source for c in wanted for source in LINE_SOURCES.get(c, ())}
    headers = keep_known(
        raw["order_headers"], "customer_id", raw["customers"], max_broadcast_rows=max_broadcast_rows
    )
    # Times are parsed before the shuffle: once per order, and in less than half the bytes of their text.
    orders = distinct_orders(headers.select("order_id", *(_order_column(c) for c in wanted if c not in LINE_SOURCES)))
    # Product and seller checks come first: when a dimension is too large to broadcast,
    # each check shuffles the lines by its own key, and the order_id shuffle of the
    # de-duplication is then the last one, shared by the header join and order-level
    # aggregates downstream.
    items = keep_known(raw["order_items"], "product_id", raw["products"], max_broadcast_rows=max_broadcast_rows)
    items = keep_known(items, "seller_id", raw["sellers"], max_broadcast_rows=max_broadcast_rows)
    lines = distinct_lines(items, [c for c in LINE_COLUMNS if c in (*LINE_KEY, *line_columns)])
    return lines.join(orders, "order_id", "inner").select(*LINE_KEY, *(
        (F.col("price") + F.col("freight_value")).alias(c) if c == "total_value" else F.col(c) for c in wanted))


def checked_lines(raw: RawTables, members: dict[str, DataFrame]) -> DataFrame:
    """Every distinct order line with all columns of a fact line, and ``missing``: what is unknown, in alphabetical order.

    ``members`` holds the known customers, products and sellers under ``customer``, ``product`` and
    ``seller``: one row per id, with a key such as ``customer_key`` and any further columns to add.
    Lines with nothing missing are those of ``order_lines``. Checks and keys share their joins, so
    lines move once per large dimension and once to their order, whatever is asked of them.
    """
    def looked_up(rows: DataFrame, what: str) -> DataFrame:
        known = members[what]
        if row_count_at_most(raw[f"{what}s"], DEFAULT_BROADCAST_ROWS):
            known = F.broadcast(known)
        return rows.join(known, f"{what}_id", "left")

    headers = raw["order_headers"].select("order_id", *(_order_column(c) for c in FACT_COLUMNS if c not in LINE_SOURCES))
    orders = distinct_orders(looked_up(headers, "customer")).withColumn("__order", F.lit(True))
    items = looked_up(looked_up(raw["order_items"].select(*LINE_COLUMNS), "product"), "seller")
    unknown = {
        "customer": F.col("__order").isNotNull() & F.col("customer_key").isNull(), "order": F.col("__order").isNull(),
        "product": F.col("product_key").isNull(), "seller": F.col("seller_key").isNull(),
    }
    return distinct_lines(items, items.columns).join(orders, "order_id", "left").withColumns({
        "total_value": F.col("price") + F.col("freight_value"),
        "missing": F.array_compact(F.array(*(F.when(is_unknown, what) for what, is_unknown in unknown.items()))),
    }).drop("__order")


# DuckDB form of the same fact-line rule, used by the tests as an independent oracle.
FACT_LINES_SQL = r"""
WITH parsed_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    FROM order_headers
    WHERE customer_id IN (SELECT customer_id FROM customers)
), fact AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
        i.price + i.freight_value AS total_value,
        o.customer_id, o.order_status,
        CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_time,
        CASE WHEN regexp_full_match(o.order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(o.order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved_time,
        CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_time,
        CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_time
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN parsed_orders o ON i.order_id = o.order_id
    WHERE i.product_id IN (SELECT product_id FROM products)
      AND i.seller_id IN (SELECT seller_id FROM sellers)
)
"""
