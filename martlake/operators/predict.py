"""Churn and customer-lifetime-value models on per-buyer features (Spark MLlib).

Features are computed in one pass of conditional aggregates over order-level rows,
using only purchases before the cutoff; labels come from the window after it. The
train/test split is a seeded hash of the customer id, so it is the same on any cluster.
Only model-level figures (feature importances, quartile edges, chosen model) reach the
driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import elapsed_days, uniform_draw
from martlake.operators.fact import FACT_LINES_SQL
from martlake.operators.keys import exact_quantiles, ordered_running_total
from martlake.operators.rfm import bin_by_edges

CHURN_FEATURES = ["frequency", "monetary_d", "recency_days", "tenure_days"]
# Churn risk levels by upper probability bound (Critical above 0.75) and lifetime-value tiers by quartile.
RISK_LEVELS = [(0.25, "Low"), (0.5, "Medium"), (0.75, "High")]
CLV_TIERS = ["Low", "Medium", "High", "Top"]


def split_column(customer_id: str = "customer_id", seed: int = 42, train_share: float = 0.8) -> Column:
    return F.when(uniform_draw(seed, "split", customer_id) < F.lit(train_share), "train").otherwise("test")


def _orders(fact: DataFrame) -> DataFrame:
    """One row per (customer, order) with its purchase time and revenue; NULL purchases dropped."""
    return (
        fact.where(F.col("purchase_time").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min("purchase_time").alias("p"), F.sum("total_value").alias("rev"))
    )


def churn_training_set(fact: DataFrame, cutoff: str = "2024-06-01 00:00:00", horizon_days: int = 180,
                       seed: int = 42) -> DataFrame:
    """Buyers before the cutoff with features from before it and a churn label from after it."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    end = c + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    before = F.col("p") < c
    per_customer = _orders(fact).groupBy("customer_id").agg(
        F.count_if(before).alias("frequency"),
        F.sum(F.when(before, F.col("rev"))).cast("decimal(23,2)").alias("monetary"),
        F.max(F.when(before, F.col("p"))).alias("last_p"),
        F.min(F.when(before, F.col("p"))).alias("first_p"),
        F.max(((F.col("p") >= c) & (F.col("p") < end)).cast("int")).alias("bought_after"),
    )
    return per_customer.where(F.col("frequency") > 0).select(
        "customer_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        elapsed_days("last_p", c).alias("recency_days"),
        elapsed_days("first_p", c).alias("tenure_days"),
        (F.lit(1) - F.col("bought_after")).cast("int").alias("churned"),
        split_column("customer_id", seed).alias("split"),
    )


def _assembled(df: DataFrame) -> DataFrame:
    with_d = df.withColumn("monetary_d", F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)))
    return VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features", handleInvalid="keep").transform(with_d)


def risk_level(p: Column) -> Column:
    expr = None
    for bound, label in RISK_LEVELS:
        expr = F.when(p < bound, label) if expr is None else expr.when(p < bound, label)
    return expr.otherwise("Critical")


FIT_PARTITIONS = 32  # fixed, so that the same rows give the same forest on any cluster


def fit_churn(training: DataFrame, seed: int = 42, trees: int = 60, depth: int = 6):
    """Random forest fitted on the 'train' rows."""
    data = _assembled(training)
    rf = RandomForestClassifier(labelCol="churned", featuresCol="features", numTrees=trees, maxDepth=depth,
                                seed=seed, probabilityCol="prob")
    # Bootstrap samples depend on where rows lie, so place and order them by customer.
    train = data.where(F.col("split") == "train").repartition(FIT_PARTITIONS, "customer_id")
    return rf.fit(train.sortWithinPartitions("customer_id"))


def churn_predictions(training: DataFrame, model) -> DataFrame:
    """Probability of churn and risk level for every row of the training set."""
    scored = model.transform(_assembled(training))
    p = vector_to_array("prob")[1]
    return scored.select("customer_id", p.alias("churn_probability"),
                         risk_level(p).alias("churn_risk_level"), "split")


def feature_importance(model) -> dict[str, float]:
    imp = model.featureImportances.toArray().tolist()
    return {name: float(v) for name, v in zip(["frequency", "monetary", "recency_days", "tenure_days"], imp)}


def auc(scored: DataFrame, score: str, label: str) -> float | None:
    """ROC AUC (ties count half) from rank sums: one sort-free pass over score groups."""
    per_score = scored.groupBy(score).agg(
        F.sum(F.col(label)).alias("pos"), F.sum(F.lit(1) - F.col(label)).alias("neg"))
    # Running count of negatives below each score, without a single-partition window.
    cum = ordered_running_total(per_score, [score], "__neg_upto", "neg").withColumn(
        "neg_below", F.col("__neg_upto") - F.col("neg"))
    row = cum.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("num"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
    ).first()
    if not row["p"] or not row["n"]:
        return None
    return float(row["num"]) / (float(row["p"]) * float(row["n"]))


# ---------------------------------------------------------------- lifetime value
def clv_training_set(fact: DataFrame, cutoff: str = "2024-01-01 00:00:00", horizon_months: int = 12,
                     seed: int = 42) -> DataFrame:
    """Buyers before the cutoff: current value, features before it and next-12-month revenue."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    end = F.add_months(c, horizon_months).cast("timestamp_ntz")
    before = F.col("p") < c
    per_customer = _orders(fact).groupBy("customer_id").agg(
        F.count_if(before).alias("frequency"),
        F.sum(F.when(before, F.col("rev"))).cast("decimal(23,2)").alias("current_clv"),
        F.max(F.when(before, F.col("p"))).alias("last_p"),
        F.min(F.when(before, F.col("p"))).alias("first_p"),
        F.sum(F.when((F.col("p") >= c) & (F.col("p") < end), F.col("rev"))).alias("future"),
    )
    return per_customer.where(F.col("frequency") > 0).select(
        "customer_id", "current_clv",
        F.col("frequency").cast("double").alias("frequency"),
        elapsed_days("last_p", c).cast("double").alias("recency_days"),
        elapsed_days("first_p", c).cast("double").alias("tenure_days"),
        F.coalesce(F.col("future").cast("double"), F.lit(0.0)).alias("target"),
        split_column("customer_id", seed).alias("split"),
    ).withColumn("current_d", F.coalesce(F.col("current_clv").cast("double"), F.lit(0.0)))


CLV_FEATURES = ["current_d", "frequency", "recency_days", "tenure_days"]


def _mse(df: DataFrame, pred: str) -> float:
    return df.agg(F.avg((F.col(pred) - F.col("target")) ** 2)).first()[0]


def fit_clv(training: DataFrame, seed: int = 42):
    """Choose among a gradient-boosted model, a linear model and the scaled current value.

    Candidates are compared on a held-out part of the train rows (by id hash); the
    winner is refitted on all train rows. Returns a function DataFrame -> prediction.
    """
    assembler = VectorAssembler(inputCols=CLV_FEATURES, outputCol="features", handleInvalid="keep")
    train = training.where(F.col("split") == "train")
    inner = uniform_draw(seed, "clv-validation", "customer_id") < F.lit(0.75)
    fit_part, val_part = train.where(inner), train.where(~inner)

    def ratio_of(df):
        row = df.agg(F.sum("target").alias("t"), F.sum("current_d").alias("c")).first()
        return (row["t"] or 0.0) / row["c"] if row["c"] else 0.0

    def make(kind, data):
        if kind == "ratio":
            r = ratio_of(data)
            return lambda df: df.withColumn("raw", F.col("current_d") * F.lit(r))
        est = (GBTRegressor(labelCol="target", featuresCol="features", maxIter=12, maxDepth=3, seed=seed,
                            predictionCol="raw")
               if kind == "gbt" else
               LinearRegression(labelCol="target", featuresCol="features", predictionCol="raw", regParam=0.0))
        model = Pipeline(stages=[assembler, est]).fit(data)
        return lambda df: model.transform(df).drop("features")

    def score(kind):
        predict = make(kind, fit_part)
        return _mse(predict(val_part).withColumn("p", F.greatest(F.col("raw"), F.lit(0.0))), "p")

    kinds = ("ratio", "linear", "gbt")
    # The candidates are independent, so they are fitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        scores = dict(zip(kinds, pool.map(score, kinds)))
    best = min(scores, key=lambda k: (scores[k], k != "ratio"))
    return make(best, train), best, scores


def clv_predictions(training: DataFrame, predict, retention: float) -> DataFrame:
    """12- and 24-month predictions (24 >= 12 >= 0) and quartile tiers of the 12-month value."""
    pred = predict(training).withColumn("predicted_clv_12m", F.greatest(F.col("raw"), F.lit(0.0)))
    pred = pred.withColumn("predicted_clv_24m", F.col("predicted_clv_12m") * F.lit(1.0 + max(0.0, retention)))
    edges = exact_quantiles(pred, "predicted_clv_12m", [0.25, 0.5, 0.75])
    tier_idx = bin_by_edges(F.col("predicted_clv_12m"), edges)
    tiers = F.element_at(F.array(*[F.lit(t) for t in CLV_TIERS]), tier_idx)
    return pred.select("customer_id", "current_clv", "predicted_clv_12m", "predicted_clv_24m",
                       tiers.alias("clv_tier"), "target", "split", "current_d")


def retention_rate(training: DataFrame) -> float:
    """Share of train buyers who bought again in the 12 months after the cutoff."""
    row = training.where(F.col("split") == "train").agg(
        F.avg((F.col("target") > 0).cast("double"))).first()
    return float(row[0] or 0.0)


# ---------------------------------------------------------------- metrics
def classification_metrics(pred: DataFrame, labels: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of probability >= 0.5 on 'test' rows."""
    joined = pred.where(F.col("split") == "test").join(labels.select("customer_id", "churned"), "customer_id")
    yhat = (F.col("churn_probability") >= 0.5).cast("int")
    c = joined.agg(
        F.count("*").alias("n"),
        F.sum(((yhat == 1) & (F.col("churned") == 1)).cast("int")).alias("tp"),
        F.sum(((yhat == 1) & (F.col("churned") == 0)).cast("int")).alias("fp"),
        F.sum(((yhat == 0) & (F.col("churned") == 1)).cast("int")).alias("fn"),
        F.sum(((yhat == 0) & (F.col("churned") == 0)).cast("int")).alias("tn"),
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    m = c.select(
        F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
    ).withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                              2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
                      for k in ("accuracy", "precision", "recall", "f1")])
    return m.select(F.lit("churn").alias("model"), F.inline(pairs))


def regression_metrics(pred: DataFrame) -> DataFrame:
    """MSE and R² of the 12-month prediction against actual 12-month revenue on 'test' buyers."""
    test = pred.where(F.col("split") == "test")
    m = test.agg(
        F.avg((F.col("predicted_clv_12m") - F.col("target")) ** 2).alias("mse"),
        F.sum((F.col("predicted_clv_12m") - F.col("target")) ** 2).alias("sse"),
        F.var_pop("target").alias("var"), F.count("*").alias("n"),
    ).select("mse", F.when(F.col("var") > 0, 1 - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in ("mse", "r2")])
    return m.select(F.lit("clv").alias("model"), F.inline(pairs))


CHURN_TRAINING_SET_SQL = FACT_LINES_SQL + """
, o AS (SELECT customer_id, order_id, min(purchase_time) AS p FROM fact WHERE purchase_time IS NOT NULL GROUP BY 1, 2)
, rev AS (SELECT customer_id, CAST(sum(total_value) AS DECIMAL(23,2)) AS monetary FROM fact
          WHERE purchase_time < TIMESTAMP '2024-06-01 00:00:00' GROUP BY 1)
SELECT o.customer_id,
    count(*) FILTER (WHERE p < TIMESTAMP '2024-06-01') AS frequency,
    any_value(rev.monetary) AS monetary,
    CAST(floor(date_diff('microsecond', max(p) FILTER (WHERE p < TIMESTAMP '2024-06-01'), TIMESTAMP '2024-06-01') / 86400000000.0) AS INTEGER) AS recency_days,
    CAST(floor(date_diff('microsecond', min(p) FILTER (WHERE p < TIMESTAMP '2024-06-01'), TIMESTAMP '2024-06-01') / 86400000000.0) AS INTEGER) AS tenure_days,
    CASE WHEN count(*) FILTER (WHERE p >= TIMESTAMP '2024-06-01' AND p < TIMESTAMP '2024-06-01' + INTERVAL 180 DAY) > 0
         THEN 0 ELSE 1 END AS churned,
    CASE WHEN ('0x' || substr(md5('42:split:' || o.customer_id), 1, 8))::UBIGINT / 4294967296.0 < 0.8
         THEN 'train' ELSE 'test' END AS split
FROM o LEFT JOIN rev USING (customer_id)
GROUP BY o.customer_id
HAVING count(*) FILTER (WHERE p < TIMESTAMP '2024-06-01') > 0"""
