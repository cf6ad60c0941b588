"""Customer segments: k-means over RFM score triples, named by their centroids.

Scores are integers 1..5, so there are at most 125 distinct (recency, frequency,
monetary) triples whatever the number of buyers. Buyers are first counted per
triple (a distributed aggregate); k-means then runs on these weighted triples, which
gives the same objective as clustering every buyer. Each k is clustered in its own
task with ``applyInPandas`` (many restarts, Lloyd iterations to convergence), and
buyers get their cluster through a broadcast of the bounded triple -> cluster map.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = ["recency_score", "frequency_score", "monetary_score"]
# Names of the four customer segments.
SEGMENT_NAMES = {
    "vip": "VIP Customers",
    "at_risk": "At Risk Customers",
    "new": "New Customers",
    "loyal": "Loyal Customers",
}
# At most 5 ** 3 score triples exist, which bounds every table derived from them.
MAX_TRIPLES = 125

CLUSTER_SCHEMA = (
    "k int, recency_score int, frequency_score int, monetary_score int, weight bigint, "
    "cluster int, cost double"
)


def weighted_triples(scores: DataFrame) -> DataFrame:
    """Buyers with all three scores, counted per distinct score triple."""
    complete = scores.where(F.col("recency_score").isNotNull() & F.col("frequency_score").isNotNull()
                            & F.col("monetary_score").isNotNull())
    return complete.groupBy(*SCORE_COLUMNS).agg(F.count("*").alias("weight"))


def _lloyd(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator, max_iter: int = 300):
    m = len(points)
    # Weighted k-means++ seeding.
    centers = [points[rng.choice(m, p=weights / weights.sum())]]
    for _ in range(1, k):
        d2 = np.min(((points[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(-1), axis=1)
        prob = weights * d2
        if prob.sum() <= 0:
            break
        centers.append(points[rng.choice(m, p=prob / prob.sum())])
    centers = np.array(centers, dtype=float)
    labels = np.zeros(m, dtype=int)
    for _ in range(max_iter):
        d2 = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
        labels = d2.argmin(axis=1)
        new = centers.copy()
        for j in range(len(centers)):
            mask = labels == j
            if weights[mask].sum() > 0:
                new[j] = (points[mask] * weights[mask, None]).sum(0) / weights[mask].sum()
            else:
                # Re-seed an empty cluster at the point that costs most.
                far = (weights * d2[np.arange(m), labels]).argmax()
                new[j] = points[far]
        if np.array_equal(new, centers):
            break
        centers = new
    d2 = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    labels = d2.argmin(axis=1)
    cost = float((weights * d2[np.arange(m), labels]).sum())
    return labels, cost


def _cluster_group(pdf: pd.DataFrame, restarts: int, seed: int) -> pd.DataFrame:
    # The random starts pick rows by position, so the rows need an order of their own.
    pdf = pdf.sort_values(SCORE_COLUMNS, ignore_index=True)
    k = int(pdf["k"].iloc[0])
    pts = pdf[SCORE_COLUMNS].to_numpy(dtype=float)
    w = pdf["weight"].to_numpy(dtype=float)
    m = len(pts)
    if k >= m:
        labels, cost = np.arange(m), 0.0
    else:
        rng = np.random.default_rng(seed + k)
        best = None
        for _ in range(restarts):
            labels, cost = _lloyd(pts, w, k, rng)
            if len(set(labels.tolist())) < k:
                continue
            if best is None or cost < best[1] - 1e-9:
                best = (labels, cost)
        if best is None:
            best = _lloyd(pts, w, k, rng)
        labels, cost = best
    out = pdf[["k", *SCORE_COLUMNS, "weight"]].copy()
    out["cluster"] = labels.astype("int32")
    out["cost"] = cost
    return out


def cluster_triples(triples: DataFrame, ks: list[int], restarts: int = 50, seed: int = 42) -> DataFrame:
    """Cluster the weighted triples for every k in ``ks``; one task per k.

    Returns one row per (k, triple) with its cluster and the total cost of that k.
    """
    per_k = triples.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    return per_k.groupBy("k").applyInPandas(
        lambda pdf: _cluster_group(pdf, restarts, seed), schema=CLUSTER_SCHEMA
    )


def elbow(clustered: DataFrame) -> DataFrame:
    """(k, inertia) per k."""
    return clustered.groupBy("k").agg(F.first("cost").alias("inertia")).orderBy("k")


def name_clusters(clustered_k: DataFrame) -> DataFrame:
    """Map the four clusters of one k to names by their mean scores.

    VIP has the highest mean score sum; of the rest, At Risk has the lowest mean recency
    score; of the remaining two, New has the lower mean frequency score; the other is Loyal.
    """
    w = F.col("weight")
    means = clustered_k.groupBy("cluster").agg(
        *[(F.sum(F.col(c) * w) / F.sum(w)).alias(f"mean_{c}") for c in SCORE_COLUMNS]
    )
    total = F.col("mean_recency_score") + F.col("mean_frequency_score") + F.col("mean_monetary_score")
    # At most four rows (one per cluster): global windows over them are cheap.
    ranked = means.withColumn("vip_rank", F.row_number().over(Window.orderBy(total.desc(), "cluster")))
    rest = ranked.where("vip_rank > 1").withColumn(
        "risk_rank", F.row_number().over(Window.orderBy("mean_recency_score", "cluster")))
    last = rest.where("risk_rank > 1").withColumn(
        "new_rank", F.row_number().over(Window.orderBy("mean_frequency_score", "cluster")))
    names = (
        ranked.where("vip_rank = 1").select("cluster", F.lit(SEGMENT_NAMES["vip"]).alias("segment_name"))
        .unionByName(rest.where("risk_rank = 1").select("cluster", F.lit(SEGMENT_NAMES["at_risk"]).alias("segment_name")))
        .unionByName(last.select("cluster", F.when(F.col("new_rank") == 1, SEGMENT_NAMES["new"])
                                 .otherwise(SEGMENT_NAMES["loyal"]).alias("segment_name")))
    )
    return clustered_k.join(names, "cluster").select(*SCORE_COLUMNS, "cluster", "segment_name")


def assign_segments(scores: DataFrame, triple_names: DataFrame) -> DataFrame:
    """Give each scored buyer the segment of its triple (a broadcast of at most 125 rows)."""
    return scores.join(F.broadcast(triple_names), SCORE_COLUMNS, "inner")


def segment_buyers(scores: DataFrame, k: int = 4, restarts: int = 50, seed: int = 42) -> DataFrame:
    """Buyers with scores and their named segment."""
    clustered = cluster_triples(weighted_triples(scores), [k], restarts, seed)
    return assign_segments(scores, name_clusters(clustered))


def round_half_even_2(c):
    """NumPy-style rounding to 2 decimals: rint(x * 100) / 100 on the double value."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def cluster_profile(segmented: DataFrame) -> DataFrame:
    """Per segment: mean and median of each measure and the score, rounded to 2 decimals, and size.

    Medians of recency, frequency and score use Spark's exact ``median`` (its buffer
    holds one entry per distinct value, and these have few). Monetary values are nearly
    all distinct, so their medians come from distributed running counts instead.
    """
    bounded = ["recency", "frequency", "rfm_score"]
    aggs = []
    for m in ["recency", "frequency", "monetary", "rfm_score"]:
        aggs.append(round_half_even_2(F.avg(F.col(m).cast("double"))).alias(f"{m}_mean"))
    for m in bounded:
        aggs.append(round_half_even_2(F.median(F.col(m).cast("double"))).alias(f"{m}_median"))
    profile = segmented.groupBy("segment_name").agg(*aggs, F.count("*").alias("customer_count"))
    medians = grouped_exact_quantile(segmented, "segment_name", "monetary", 0.5)
    spark = segmented.sparkSession
    med_df = spark.createDataFrame(
        [(g, v) for g, v in medians.items()], "segment_name string, monetary_median double"
    )
    joined = profile.join(F.broadcast(med_df), "segment_name", "left")
    return joined.select(
        "segment_name", "recency_mean", "recency_median", "frequency_mean", "frequency_median",
        "monetary_mean", round_half_even_2(F.col("monetary_median")).alias("monetary_median"),
        "rfm_score_mean", "rfm_score_median", "customer_count",
    )


def grouped_exact_quantile(df: DataFrame, group_column: str, value_column: str, p: float) -> dict:
    """Exact interpolated quantile ``p`` of ``value_column`` within each group (few groups).

    Running counts over (group, value) pairs locate, for every group, the one or two
    values at its quantile position; only those rows are collected.
    """
    import math
    from fractions import Fraction

    from martlake.operators.keys import ordered_running_total

    counted = (
        df.where(F.col(value_column).isNotNull() & F.col(group_column).isNotNull())
        .groupBy(group_column, value_column).agg(F.count("*").alias("__c"))
    )
    sizes = {r[0]: int(r[1]) for r in counted.groupBy(group_column).agg(F.sum("__c")).collect()}
    if not sizes:
        return {}
    starts, acc = {}, 0
    for g in sorted(sizes):
        starts[g] = acc
        acc += sizes[g]
    wanted = {}
    for g, n in sizes.items():
        pos = (n - 1) * Fraction(str(p))
        wanted[g] = (pos, starts[g] + math.floor(pos), starts[g] + math.ceil(pos))
    cum = ordered_running_total(counted, [group_column, value_column], "__cum", "__c")
    cond = None
    for _, lo, hi in wanted.values():
        for i in (lo, hi):
            c = (F.col("__cum") - F.col("__c") <= F.lit(i)) & (F.col("__cum") > F.lit(i))
            cond = c if cond is None else cond | c
    rows = cum.where(cond).select(value_column, "__c", "__cum").collect()

    def value_at(i):
        for r in rows:
            if r["__cum"] - r["__c"] <= i < r["__cum"]:
                return float(r[value_column])
        raise RuntimeError(f"position {i} not found")

    out = {}
    for g, (pos, lo, hi) in wanted.items():
        a, b = value_at(lo), value_at(hi)
        out[g] = a + (b - a) * float(pos - math.floor(pos))
    return out


def segment_distribution(segmented: DataFrame) -> DataFrame:
    counts = segmented.groupBy("segment_name").agg(F.count("*").alias("customer_count"))
    # One row per segment (four rows): a global window is cheap.
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select("segment_name", "customer_count",
                         (F.lit(100.0) * F.col("customer_count") / total).alias("share_pct"))


def segment_rfm_means(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment_name").agg(
        *[F.avg(c).alias(f"{c}_mean") for c in SCORE_COLUMNS]
    )
