"""Churn and lifetime-value models, metrics and basket rules."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import baskets, predict
from tests.compare import assert_same_rows, plan


def test_churn_training_set_matches_oracle(spark, sf_dir, duck):
    assert_same_rows(jobs.churn_training_set(spark, sf_dir), duck, predict.CHURN_TRAINING_SET_SQL)


def test_churn_quality_beats_frequency_baseline(spark, sf_dir):
    training, _, pred = jobs._churn(spark, sf_dir)
    rows = pred.collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert {r["churn_risk_level"] for r in rows} <= {"Low", "Medium", "High", "Critical"}
    test = pred.where("split = 'test'").join(training.select("customer_id", "churned", "frequency"), "customer_id")
    model_auc = predict.auc(test, "churn_probability", "churned")
    base_auc = predict.auc(test.withColumn("neg_freq", -F.col("frequency").cast("double")), "neg_freq", "churned")
    assert model_auc >= base_auc - 0.02, (model_auc, base_auc)


def test_clv_quality_and_invariants(spark, sf_dir):
    pred = jobs._clv(spark, sf_dir)
    rows = pred.collect()
    assert all(r["predicted_clv_12m"] >= 0 and r["predicted_clv_24m"] >= r["predicted_clv_12m"] for r in rows)
    train = [r for r in rows if r["split"] == "train"]
    ratio = sum(r["target"] for r in train) / sum(r["current_d"] for r in train)
    test = [r for r in rows if r["split"] == "test"]
    mse = sum((r["predicted_clv_12m"] - r["target"]) ** 2 for r in test) / len(test)
    base = sum((r["current_d"] * ratio - r["target"]) ** 2 for r in test) / len(test)
    assert mse <= base * (1 + 1e-9), (mse, base)


def test_model_metrics_follow_formulas(spark, sf_dir):
    metrics = {(r["model"], r["metric"]): r["value"] for r in jobs.model_metrics(spark, sf_dir).collect()}
    training, _, pred = jobs._churn(spark, sf_dir)
    test = pred.where("split = 'test'").join(training.select("customer_id", "churned"), "customer_id").collect()
    tp = sum(1 for r in test if r["churn_probability"] >= 0.5 and r["churned"] == 1)
    tn = sum(1 for r in test if r["churn_probability"] < 0.5 and r["churned"] == 0)
    assert metrics[("churn", "accuracy")] == pytest.approx((tp + tn) / len(test))
    assert ("clv", "mse") in metrics and ("clv", "r2") in metrics


def _brute_rules(basket_sets, min_support, min_count, min_conf):
    n = len(basket_sets)
    counts = {}
    for b in basket_sets:
        for size in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), size):
                counts[combo] = counts.get(combo, 0) + 1
    out = {}
    for s, c in counts.items():
        if len(s) < 2 or c < min_count or c < min_support * n:
            continue
        for size in range(1, len(s)):
            for x in itertools.combinations(s, size):
                y = tuple(i for i in s if i not in x)
                conf = c / counts[x]
                if conf >= min_conf:
                    out[(x, y)] = (c / n, conf, conf / (counts[y] / n))
    return out


def test_rules_small_case(spark):
    # Made-up baskets: {a,b}, {a,b}, {a}, {c}.
    df = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["a"],), (["c"],)], "items array<string>")
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r
             for r in baskets.association_rules(df, 0.0, 0.0, 1).collect()}
    ab = rules[(("a",), ("b",))]
    assert (ab["support"], ab["confidence"], ab["lift"], ab["conviction"]) == pytest.approx((0.5, 2 / 3, 4 / 3, 1.5))
    assert rules[(("b",), ("a",))]["conviction"] is None


def test_rules_match_brute_force_with_multi_item_sides(spark):
    # Made-up baskets with frequent triples so rules have two-item sides.
    import random

    rnd = random.Random(3)
    sets = [sorted(set(rnd.sample("abcdefg", rnd.randint(1, 5)))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in sets], "items array<string>")
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
           for r in baskets.association_rules(df, 0.05, 0.3, 5).collect()}
    want = _brute_rules(sets, 0.05, 5, 0.3)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_pair_rules_equal_single_item_rules(spark):
    # Made-up baskets.
    import random

    rnd = random.Random(5)
    df = spark.createDataFrame([(sorted(rnd.sample("abcdefg", rnd.randint(1, 5))),) for _ in range(200)], "items array<string>")
    every = baskets.association_rules(df, 0.05, 0.3, 5).where("size(antecedent) = 1 AND size(consequent) = 1")
    want = {(r["antecedent"][0], r["consequent"][0]): r["confidence"] for r in every.collect()}
    got = {(r["antecedent"][0], r["consequent"][0]): r["confidence"] for r in baskets.pair_rules(df, 0.05, 0.3, 5).collect()}
    assert got == want and got
    assert baskets.pair_rules(df.limit(0), 0.05, 0.3, 5).count() == 0


def test_pair_rules_of_repeated_large_baskets(spark):
    # Made-up baskets: five equal ones of 60 products have 2^60 common subsets, but only 60 * 59 rules of pairs.
    df = spark.createDataFrame([([f"p{i:02}" for i in range(60)],)] * 5, "items array<string>")
    got = baskets.pair_rules(df, 0.00005, 0.05, 5).collect()
    assert len(got) == 60 * 59 and {r["confidence"] for r in got} == {1.0}


def test_category_rules_match_pairs_oracle(spark, sf_dir, duck):
    rules = jobs.category_basket_rules(spark, sf_dir)
    pairs = rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))
    assert_same_rows(pairs, duck, baskets.CATEGORY_BASKET_PAIR_RULES_SQL)


def test_product_rules_match_pairs_oracle(spark, sf_dir, duck):
    rules = jobs.market_basket_rules(spark, sf_dir)
    pairs = rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))
    assert_same_rows(pairs, duck, baskets.MARKET_BASKET_PAIR_RULES_SQL)


def test_customer_insights(spark, sf_dir):
    row = jobs.customer_insights(spark, sf_dir).first()
    seg = jobs.segmentation_run(spark, sf_dir)
    assert row["vip_customers"] == seg.where("segment_name = 'VIP Customers'").count()
    assert row["total_revenue"] is not None and row["revenue_per_customer"] > 0


def test_models_read_only_needed_order_columns(spark, small_dir):
    text = plan(jobs.churn_training_set(spark, small_dir))
    assert "order_purchase_timestamp" in text
    assert "order_status" not in text and "order_approved_at" not in text


def test_value_view_reads_only_needed_order_columns(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "_members", lambda *_: spark.createDataFrame([], "customer_id string, customer_key long"))
    monkeypatch.setattr(jobs, "_stored", lambda *_: None)
    text = plan(jobs._value_view(spark, small_dir, predict_missing=False))
    assert "order_purchase_timestamp" in text
    assert "order_status" not in text and "order_approved_at" not in text
