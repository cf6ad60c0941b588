"""RFM scores against DuckDB, quantile edge cases, and the laws of the segmentation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import keys, rfm, segments
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (jobs.frequency_rank, rfm.FREQUENCY_RANK_SQL),
    (jobs.rfm_ranges, rfm.RFM_RANGES_SQL),
    (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
], ids=["frequency_rank", "rfm_ranges", "rfm_scores"])
def test_matches_oracle(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_quintile_cases(spark):
    df = spark.createDataFrame([(float(v),) for v in range(10, 80, 10)], "x double")
    edges = keys.exact_quantiles(df, "x", rfm.QUINTILES)
    assert edges == pytest.approx([22, 34, 46, 58])
    bins = [r[0] for r in df.orderBy("x").select(rfm.bin_by_edges(F.col("x"), edges)).collect()]
    assert bins == [1, 1, 2, 3, 4, 5, 5]
    tied = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "x double")
    e2 = keys.exact_quantiles(tied, "x", rfm.QUINTILES)
    assert [r[0] for r in tied.orderBy("x").select(rfm.bin_by_edges(F.col("x"), e2)).collect()] == [1, 1, 1, 1, 5]


def test_ordered_running_total_matches_sort(spark):
    # Made-up ranking input with a heavily repeated first key.
    data = [(i % 3 if i % 2 else 0, f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(data, "f int, cid string")
    ranked = keys.ordered_running_total(df, ["f", "cid"], "rk", buckets=7).collect()
    expected = {k: i + 1 for i, k in enumerate(sorted(data))}
    assert {(r["f"], r["cid"]): r["rk"] for r in ranked} == expected


def test_approx_scores_close(spark, sf_dir):
    exact = {r["customer_id"]: r["monetary_score"] for r in jobs.rfm_scores(spark, sf_dir).collect()}
    approx = {r["customer_id"]: r["monetary_score"] for r in jobs.rfm_scores_approx(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    same = sum(exact[k] == approx[k] for k in exact)
    assert same >= 0.96 * len(exact)


def _brute_best_cost(points, weights, k, restarts=200):
    rng = np.random.default_rng(0)
    return min(segments._lloyd(points, weights, k, rng)[1] for _ in range(restarts))


def test_segmentation_laws(spark, sf_dir):
    seg = jobs.segmentation_run(spark, sf_dir)
    rows = seg.collect()
    scored = jobs.rfm_scores(spark, sf_dir).where("rfm_score IS NOT NULL").count()
    assert len(rows) == scored
    names = {r["segment_name"] for r in rows}
    assert names == set(segments.SEGMENT_NAMES.values())
    pts = {}
    for r in rows:
        pts.setdefault(r["segment_name"], []).append(
            (r["recency_score"], r["frequency_score"], r["monetary_score"]))
    means = {n: np.mean(np.array(v, dtype=float), axis=0) for n, v in pts.items()}
    for n, v in pts.items():
        for p in v:
            own = ((np.array(p) - means[n]) ** 2).sum()
            assert all(own <= ((np.array(p) - m) ** 2).sum() + 1e-9 for m in means.values())
    sums = {n: m.sum() for n, m in means.items()}
    assert max(sums, key=sums.get) == "VIP Customers"
    rest = {n: m for n, m in means.items() if n != "VIP Customers"}
    assert min(rest, key=lambda n: rest[n][0]) == "At Risk Customers"
    last = {n: m for n, m in rest.items() if n != "At Risk Customers"}
    assert min(last, key=lambda n: last[n][1]) == "New Customers"
    cost = sum(((np.array(p) - means[n]) ** 2).sum() for n, v in pts.items() for p in v)
    trip = segments.weighted_triples(jobs.rfm_scores(spark, sf_dir)).collect()
    P = np.array([[t[0], t[1], t[2]] for t in trip], dtype=float)
    W = np.array([t[3] for t in trip], dtype=float)
    assert cost <= 1.02 * _brute_best_cost(P, W, 4)


def test_elbow_and_profiles(spark, sf_dir):
    el = {r["k"]: r["inertia"] for r in jobs.kmeans_elbow(spark, sf_dir).collect()}
    assert sorted(el) == list(range(2, 11))
    assert all(el[k] >= el[k + 1] - 1e-6 for k in range(2, 10))
    dist = jobs.segment_distribution(spark, sf_dir).collect()
    assert sum(r["share_pct"] for r in dist) == pytest.approx(100.0)
    prof = {r["segment_name"]: r for r in jobs.cluster_profile(spark, sf_dir).collect()}
    seg = jobs.segmentation_run(spark, sf_dir).join(
        jobs.rfm_scores(spark, sf_dir).select("customer_id", "recency", "frequency", "monetary"), "customer_id")
    pdf = seg.toPandas()
    for name, g in pdf.groupby("segment_name"):
        assert prof[name]["customer_count"] == len(g)
        assert prof[name]["monetary_median"] == pytest.approx(
            np.round(np.median(g["monetary"].astype(float)), 2), abs=1e-9)
        assert prof[name]["recency_median"] == pytest.approx(np.round(np.median(g["recency"]), 2), abs=1e-9)
    wb = jobs.segment_writeback(spark, sf_dir)
    assert wb.count() == jobs.load(spark, sf_dir)["customers"].select("customer_id").distinct().count()
