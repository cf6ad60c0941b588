"""Association rules between items bought together in delivered orders.

Frequent itemsets come from Spark MLlib's parallel FP-growth. Rules are generated in
Spark from the itemsets: every non-empty proper subset X of a frequent itemset S gives
X -> S \\ X, and both sides' supports are looked up by joining on the sorted itemset
(subsets of frequent itemsets are frequent, so every lookup succeeds). This yields
rules with multi-item consequents too, which MLlib's own rule generator omits.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.explore import delivered
from martlake.operators.fact import FACT_LINES_SQL


def baskets(fact: DataFrame, items: DataFrame | None, item_column: str) -> DataFrame:
    """Distinct non-NULL items per delivered order: ``item_column`` of the lines or of ``items``."""
    lines = delivered(fact)
    if items is not None:
        lines = lines.join(items.select("product_id", item_column).distinct(), "product_id", "left")
    return (
        lines.where(F.col(item_column).isNotNull())
        .groupBy("order_id").agg(F.array_sort(F.collect_set(item_column)).alias("items"))
    )


def association_rules(
    basket_df: DataFrame,
    min_support: float,
    min_confidence: float,
    min_count: int = 1,
) -> DataFrame:
    """Every rule with support >= min_support, joint count >= min_count and confidence >= min_confidence.

    support = baskets with X and Y / baskets; confidence = support / support(X);
    lift = confidence / support(Y); conviction = (1 - support(Y)) / (1 - confidence),
    NULL at confidence 1. Strength: Strong at lift >= 2, Moderate at >= 1.2, else Weak.
    """
    n = basket_df.count()
    if n == 0:
        return basket_df.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent array<string>, support double, confidence double, "
                "lift double, conviction double, rule_strength string")
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); ask for slightly less
    # and apply the exact thresholds on integer counts below.
    need = max(min_count, math.ceil(min_support * n - 1e-9))
    fp = FPGrowth(itemsCol="items", minSupport=max(0.0, (need - 0.5) / n), minConfidence=0.0)
    itemsets = fp.fit(basket_df).freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    itemsets = itemsets.where(F.col("freq") >= need).cache()
    multi = itemsets.where(F.size("items") >= 2)
    # Each subset of an itemset of size m is one bit mask 1 .. 2^m - 2.
    masks = multi.select(
        "items", "freq",
        F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size(items)) - 2"))).alias("mask"),
    )
    split = masks.select(
        "freq",
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 0)").alias("consequent"),
    )
    lhs = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    rhs = itemsets.select(F.col("items").alias("consequent"), F.col("freq").alias("freq_y"))
    rules = split.join(lhs, "antecedent").join(rhs, "consequent")
    total = F.lit(float(n))
    support = F.col("freq") / total
    confidence = F.col("freq") / F.col("freq_x")
    lift = confidence / (F.col("freq_y") / total)
    conviction = F.when(F.col("freq") != F.col("freq_x"),
                        (F.lit(1.0) - F.col("freq_y") / total) / (F.lit(1.0) - confidence))
    out = rules.select(
        "antecedent", "consequent",
        support.alias("support"), confidence.alias("confidence"), lift.alias("lift"),
        conviction.alias("conviction"), "freq",
    ).where((F.col("freq") >= need) & (F.col("confidence") >= F.lit(min_confidence)))
    strength = F.when(F.col("lift") >= 2, "Strong").when(F.col("lift") >= 1.2, "Moderate").otherwise("Weak")
    return out.select("antecedent", "consequent", "support", "confidence", "lift", "conviction",
                      strength.alias("rule_strength"))


def pair_rules(basket_df: DataFrame, min_support: float, min_confidence: float, min_count: int = 1) -> DataFrame:
    """Rules with one item on each side, by counting pairs: antecedent, consequent, confidence.

    Equal to the rules of ``association_rules`` with single items, but the work grows with the
    pairs in a basket and not with its subsets, so repeated large baskets stay cheap. Each pair
    is counted once, in item order, and turned both ways after the count.
    """
    baskets_held = basket_df.agg(F.count("*").alias("baskets"))
    need = F.greatest(F.lit(min_count), F.ceil(F.lit(min_support) * F.col("baskets") - 1e-9))
    singles = basket_df.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq_x"))
    pairs = (
        basket_df.where(F.size("items") >= 2).select("items", F.posexplode("items").alias("at", "item"))
        .select("item", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("other"))
        .groupBy("item", "other").agg(F.count("*").alias("freq"))
        .join(F.broadcast(baskets_held), F.col("freq") >= need)
    )
    both = pairs.select("freq", F.explode(F.array(
        F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))).alias("way"))
    confidence = F.col("freq") / F.col("freq_x")
    return both.select("freq", "way.*").join(singles, "item").where(confidence >= min_confidence).select(
        F.array("item").alias("antecedent"), F.array("other").alias("consequent"), confidence.alias("confidence"))


def recommend(fact: DataFrame, rules: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` products per buyer that follow from bought ones by rule, best confidence first.

    Rules with one product on each side count. Products the buyer already has are left out.
    """
    owned = fact.select("customer_id", "product_id").distinct()
    pairs = rules.where("size(antecedent) = 1 AND size(consequent) = 1").select(
        F.col("antecedent")[0].alias("product_id"), F.col("consequent")[0].alias("other"), "confidence")
    found = (owned.join(pairs, "product_id").groupBy("customer_id", F.col("other").alias("product_id"))
             .agg(F.max("confidence").alias("score")).join(owned, ["customer_id", "product_id"], "left_anti"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "customer_id", "rank", "product_id", "score")


def rules_table(rules: DataFrame) -> DataFrame:
    """Rules shaped for the stored rule table, stamped with the creation time."""
    now = F.current_timestamp().cast("timestamp_ntz")
    return rules.select(
        F.col("antecedent").alias("antecedent_products"), F.col("consequent").alias("consequent_products"),
        F.col("support").cast("decimal(8,6)").alias("support_value"),
        F.col("confidence").cast("decimal(8,6)").alias("confidence_value"),
        F.col("lift").cast("double").alias("lift_value"),
        F.col("conviction").cast("double").alias("conviction_value"),
        "rule_strength", now.alias("created_date"), now.alias("last_updated"),
    )


# DuckDB oracle for rules with one item on each side (all rules when no itemset of three
# or more is frequent).
def pair_rules_sql(item_sql: str, min_support: float, min_count: int, min_confidence: float) -> str:
    return FACT_LINES_SQL + f"""
, b AS (SELECT DISTINCT f.order_id, {item_sql} AS item FROM fact f
        LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
        WHERE f.order_status = 'delivered' AND {item_sql} IS NOT NULL)
, n AS (SELECT count(DISTINCT order_id) AS n FROM b)
, s AS (SELECT item, count(*) AS c FROM b GROUP BY item)
, pr AS (SELECT x.item AS a, y.item AS c2, count(*) AS c FROM b x JOIN b y
         ON x.order_id = y.order_id AND x.item <> y.item GROUP BY 1, 2)
SELECT [pr.a] AS antecedent, [pr.c2] AS consequent, pr.c / n AS support, pr.c / sa.c AS confidence,
    (pr.c / sa.c) / (sc.c / n) AS lift,
    CASE WHEN pr.c = sa.c THEN NULL ELSE (1 - sc.c / n) / (1 - pr.c / sa.c) END AS conviction,
    CASE WHEN (pr.c / sa.c) / (sc.c / n) >= 2 THEN 'Strong' WHEN (pr.c / sa.c) / (sc.c / n) >= 1.2
         THEN 'Moderate' ELSE 'Weak' END AS rule_strength
FROM pr, n, s sa, s sc
WHERE sa.item = pr.a AND sc.item = pr.c2 AND pr.c >= {min_count} AND pr.c >= {min_support} * n
  AND pr.c / sa.c >= {min_confidence}"""


def recommendations_sql(min_support: float, min_count: int, min_confidence: float, most: int) -> str:
    return FACT_LINES_SQL + f"""
, b AS (SELECT DISTINCT order_id, product_id FROM fact WHERE order_status = 'delivered')
, s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1)
, pr AS (SELECT x.product_id, y.product_id AS other, count(*) AS c FROM b x JOIN b y
         ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
, r AS (SELECT product_id, other, pr.c / s.c AS confidence FROM pr JOIN s USING (product_id)
        WHERE pr.c >= {min_count} AND pr.c >= {min_support} * (SELECT count(DISTINCT order_id) FROM b)
          AND pr.c / s.c >= {min_confidence})
, own AS (SELECT DISTINCT customer_id, product_id FROM fact)
, found AS (SELECT customer_id, other AS product_id, max(confidence) AS score FROM own JOIN r USING (product_id) GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
    product_id, score
FROM found ANTI JOIN own USING (customer_id, product_id) QUALIFY rank <= {most}"""


PRODUCT_RECOMMENDATIONS_SQL = recommendations_sql(0.00005, 5, 0.05, 5)
MARKET_BASKET_PAIR_RULES_SQL = pair_rules_sql("f.product_id", 0.00005, 5, 0.05)
CATEGORY_BASKET_PAIR_RULES_SQL = pair_rules_sql("p.product_category_name", 0.001, 5, 0.01)
