"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared scratch folder and read again.

    Unlike a checkpoint, the table has its true size and no more partitions than that calls
    for, so small tables are joined by broadcast and shuffled from few tasks.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "links")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Every node with the smallest of itself and its neighbours, beside each neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def _is_settled(links: DataFrame) -> bool:
    """True if every node is either the centre of a star or a leaf with one link."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))).alias("x"))
    roles = ends.groupBy("x.node").agg(F.sum("x.leaf").alias("leaf"), F.max("x.centre").alias("centre"))
    return roles.where("leaf + centre > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every node (``node``) in links ``a`` - ``b``.

    Alternates two steps until only stars are left: link a node's larger neighbours to the least
    of its neighbourhood, then its smaller ones. The number of rounds grows with the
    logarithm of a component's width, and no step gathers a node's neighbours in one place.
    """
    links = links.select("a", "b").where("a != b")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _to_least_neighbour(large.where("a != b").distinct())
        small = near.select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
        links = stored(small.select(F.col("x.a"), F.col("x.least").alias("b")).where("a != b").distinct())
        if _is_settled(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
