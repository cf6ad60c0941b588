"""Recency, frequency and monetary (RFM) measures and quintile scores per buyer.

Quintile edges are exact interpolated quantiles found with distributed running counts
(``keys.exact_quantiles``); only the four edges per measure reach the driver. The
frequency score comes from a global rank computed with range buckets instead of a
single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import elapsed_days
from martlake.operators.fact import FACT_LINES_SQL
from martlake.operators.keys import exact_quantiles, ordered_running_total
from martlake.operators.views import customer_purchases

QUINTILES = [0.2, 0.4, 0.6, 0.8]
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def rfm_measures(fact: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: recency (floored days since the last purchase), frequency (orders), monetary (revenue)."""
    purchases = customer_purchases(fact)
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return purchases.select(
        "customer_id",
        elapsed_days("last_order_date", as_of_ts).alias("recency"),
        F.col("total_orders").cast("bigint").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )


def bin_by_edges(value: Column, edges: Sequence[float | None]) -> Column:
    """1 + number of edges strictly below ``value``; NULL for a NULL value."""
    count = F.lit(0)
    for e in edges:
        if e is not None:
            count = count + F.when(F.lit(float(e)) < value.cast("double"), 1).otherwise(0)
    return F.when(value.isNotNull(), count + 1)


def rank_score(rank: Column, n: int, bins: int = 5) -> Column:
    """greatest(1, ceil(bins * (r - 1) / (n - 1))) for rank r of n; 1 when n = 1."""
    if n <= 1:
        return F.lit(1)
    return F.greatest(F.lit(1), F.ceil(F.lit(bins) * (rank - 1) / F.lit(n - 1))).cast("int")


def frequency_rank(measures: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Unique rank 1..n of buyers by (frequency, customer_id)."""
    return ordered_running_total(measures, ["frequency", "customer_id"], "frequency_rank", num_rows=num_rows)


def few_value_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> list:
    """Exact interpolated quantiles with Spark's ``percentile``, for columns with few distinct values.

    The aggregate keeps one (value, count) entry per distinct value, so it is used only
    where the domain is small (recency in days is bounded by the calendar span).
    """
    row = df.agg(F.percentile(F.col(column), list(probabilities)).alias("q")).first()
    return [None if v is None else float(v) for v in (row["q"] or [None] * len(probabilities))]


def rfm_scores(measures: DataFrame, monetary_edges: Sequence[float] | None = None) -> DataFrame:
    """Quintile scores: recency 5..1 (recent is 5), frequency by rank, monetary 1..5; their sum.

    ``measures`` should be materialised (it is scanned several times). Pass
    ``monetary_edges`` to use precomputed (for example approximate) monetary edges.
    """
    recency_edges = few_value_quantiles(measures, "recency", QUINTILES)
    if monetary_edges is None:
        monetary_edges = exact_quantiles(measures, "monetary", QUINTILES)
    n = measures.count()
    ranked = frequency_rank(measures, num_rows=n)
    recency_score = (F.lit(6) - bin_by_edges(F.col("recency"), recency_edges)).cast("int")
    scored = ranked.select(
        "customer_id", "recency", "frequency", "monetary",
        recency_score.alias("recency_score"),
        rank_score(F.col("frequency_rank"), n).cast("int").alias("frequency_score"),
        bin_by_edges(F.col("monetary"), monetary_edges).cast("int").alias("monetary_score"),
    )
    return scored.withColumn(
        "rfm_score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    )


def approximate_monetary_edges(measures: DataFrame, accuracy: int = 10_000) -> list[float]:
    """Monetary quintile edges from ``percentile_approx`` (rank error about n / accuracy)."""
    row = measures.agg(
        F.percentile_approx("monetary", QUINTILES, accuracy).alias("edges")
    ).first()
    edges = row["edges"] or []
    return [float(e) for e in edges]


def rfm_ranges(measures: DataFrame) -> DataFrame:
    """Minimum and maximum of each measure."""
    return measures.agg(
        F.min("recency").alias("min_recency"), F.max("recency").alias("max_recency"),
        F.min("frequency").alias("min_frequency"), F.max("frequency").alias("max_frequency"),
        F.min("monetary").alias("min_monetary"), F.max("monetary").alias("max_monetary"),
    )


# ---------------------------------------------------------------- DuckDB oracles
RFM_MEASURES_SQL = FACT_LINES_SQL + """
, m AS (
    SELECT customer_id,
        CAST(floor(date_diff('microsecond', max(purchase_time), TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0)
             AS INTEGER) AS recency,
        count(DISTINCT order_id) AS frequency,
        CAST(sum(total_value) AS DECIMAL(23,2)) AS monetary
    FROM fact GROUP BY customer_id
)
"""

FREQUENCY_RANK_SQL = RFM_MEASURES_SQL + """
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank FROM m"""

RFM_RANGES_SQL = RFM_MEASURES_SQL + """
SELECT min(recency) AS min_recency, max(recency) AS max_recency, min(frequency) AS min_frequency,
    max(frequency) AS max_frequency, min(monetary) AS min_monetary, max(monetary) AS max_monetary FROM m"""

RFM_SCORES_SQL = RFM_MEASURES_SQL + """
, e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
               quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me,
               count(*) AS n FROM m)
, r AS (SELECT m.*, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM m)
, s AS (
    SELECT r.customer_id, r.recency, r.frequency, r.monetary,
        CASE WHEN r.recency IS NULL THEN NULL ELSE 6 - (1 + (re[1] < r.recency)::INT + (re[2] < r.recency)::INT
             + (re[3] < r.recency)::INT + (re[4] < r.recency)::INT) END AS recency_score,
        CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (rk - 1) / (n - 1)) AS INTEGER)) END AS frequency_score,
        CASE WHEN r.monetary IS NULL THEN NULL ELSE 1 + (me[1] < r.monetary)::INT + (me[2] < r.monetary)::INT
             + (me[3] < r.monetary)::INT + (me[4] < r.monetary)::INT END AS monetary_score
    FROM r, e)
SELECT customer_id, recency, frequency, monetary, CAST(recency_score AS INTEGER) AS recency_score,
    CAST(frequency_score AS INTEGER) AS frequency_score, CAST(monetary_score AS INTEGER) AS monetary_score,
    CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score
FROM s"""
