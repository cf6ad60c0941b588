"""Document quality from two kinds of evidence: the text, and the site it comes from.

A logistic classifier over hashed words and word shapes gives each document's own evidence
of being poor or toxic. Sites are judged at two levels, host and path: every document's
evidence is summed per site, and the site's rate of rejected documents is shrunk toward the
rate of the level above (path toward host, host toward the whole corpus) in proportion to
how little the site has shown. The shrunk rate replaces the corpus rate as prior of the
site's documents (hierarchical empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.blocks import Block, mix, packed_rows, text_blocks, word_shapes
from martlake.session import materialize

BUCKETS = 1 << 18
TRAIN_STEPS, TRAIN_RATE, PENALTY = 80, 0.3, 2e-5


def block_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of every row (words and word shapes), and each row's bounds."""
    _, _, bounds = block.words()
    rows = np.repeat(np.arange(len(block)), np.diff(bounds))
    words, shapes = Block(0, block.data, block.offsets, lower=True).word_hashes(), word_shapes(block)
    buckets = np.concatenate([words, mix(shapes + np.uint64(1))]) >> np.uint64(64 - 18)
    keys = np.unique(np.concatenate([rows, rows]) * BUCKETS + buckets.astype(np.int64))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(block) + 1) * BUCKETS)


def fit_classifier(features: np.ndarray, bounds: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression over binary features; the last one is the constant."""
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    if not len(target):
        weights[-1] = -30  # nothing is known to be wrong with anything
    rows = np.repeat(np.arange(len(target)), np.diff(bounds))
    for _ in range(TRAIN_STEPS if len(target) else 0):
        score = np.bincount(rows, weights[features], len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(features, error[rows], BUCKETS), error.sum()) / len(target)
        slope[:-1] += PENALTY * weights[:-1]
        squares += slope ** 2
        weights -= TRAIN_RATE * slope / np.sqrt(squares)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_labels: int) -> np.ndarray:
    """One row of weights for each reason to reject: poor quality, toxic content.

    Learns from at most ``sample_labels`` labelled documents, chosen by a hash of the id.
    """
    chosen = (labels.where("doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(sample_labels))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found, bounds = block_features(block)
                part = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [packed_rows(found.astype(np.int32), bounds), part.column(2), part.column(3), part.column(0)],
                    ["features", "quality", "toxic", "doc_id"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(features, "features binary, quality int, toxic int, doc_id long").toArrow().sort_by("doc_id"))
    each = [np.frombuffer(x, np.int32) for x in rows["features"].to_pylist()]
    bounds = np.cumsum([0, *map(len, each)])
    found = np.concatenate([np.zeros(0, np.int32), *each])
    poor = np.array([x == 0 for x in rows["quality"].to_pylist()], float)
    toxic = np.array([x == 1 for x in rows["toxic"].to_pylist()], float)
    return np.stack([fit_classifier(found, bounds, y) for y in (poor, toxic)])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
    sample_labels: int = 20_000, strength: float = 200.0, limit: float = 0.5, keep: tuple[str, ...] = (),
) -> DataFrame:
    """Posterior probability that a document is poor or toxic, and whether to keep it.

    ``docs`` has doc_id, text and the columns named by ``host`` and ``path`` (NULL is a site
    of its own); ``labels`` has doc_id, quality (0 poor, 1 good) and toxic (0/1).
    ``strength`` is the number of documents that a parent level's rate is worth. Returns one
    row per input row: doc_id, text_poor and text_toxic (the text's own evidence),
    site_rate (the shrunk share of rejected documents at the document's path), posterior,
    kept (posterior below ``limit``) and the columns in ``keep``. NULL and empty texts have
    no evidence of their own and follow the prior; without labels everything is kept.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample_labels).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros((2, 0))]
            for block in text_blocks(batch.column(3)):
                found, bounds = block_features(block)
                rows = np.repeat(np.arange(len(block)), np.diff(bounds))
                scores.append(np.stack([np.bincount(rows, w[found], len(block)) + w[-1] for w in weights.value]))
            poor, toxic = 1 / (1 + np.exp(-np.clip(np.concatenate(scores, axis=1), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(poor), pa.array(toxic), *batch.columns[4:]], names)

    names = ["doc_id", "host", "path", "text_poor", "text_toxic", *(f"kept_{c}" for c in keep)]
    chosen = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"),
                         "text", *(F.col(c).alias(f"kept_{c}") for c in keep))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, path string, text_poor double, "
              "text_toxic double" + "".join(f", `kept_{c}` {docs.schema[c].dataType.simpleString()}" for c in keep))
    scored = materialize(chosen.mapInArrow(score, schema).withColumn(
        "evidence", F.least(F.lit(1 - 1e-9), 1 - (1 - F.col("text_poor")) * (1 - F.col("text_toxic")))))
    paths = scored.groupBy("host", "path").agg(F.sum("evidence").alias("bad"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n"))
    total = hosts.agg(F.sum("host_bad"), F.sum("host_n")).first()
    overall = min(max((total[0] or 0) / (total[1] or 1), 1e-6), 1 - 1e-6)
    rates = (paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])
             .withColumn("host_rate", (F.col("host_bad") + strength * overall) / (F.col("host_n") + strength))
             .select(F.col("host").alias("site"), F.col("path").alias("part"),
                     ((F.col("bad") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("site_rate")))
    odds = (_logit(F.greatest(F.col("evidence"), F.lit(1e-9))) + _logit(F.col("site_rate")) - float(np.log(overall / (1 - overall))))
    return (scored.join(rates, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
            .withColumn("posterior", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "text_poor", "text_toxic", "site_rate", "posterior",
                    (F.col("posterior") < limit).alias("kept"), *(F.col(f"kept_{c}").alias(c) for c in keep)))
