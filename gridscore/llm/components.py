"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its larger
neighbours (large star), then its smaller ones (small star), to the smallest
node it knows.  The links end as stars around each component's smallest
node, after a number of steps that grows with the logarithm of the graph.
Each step is one shuffle of the links; none is ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridscore.sources.scratch import fresh_folder, remove_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = F.least(F.min("b").over(Window.partitionBy("a")), F.col("a"))
    return both.select("a", "b", least.alias("m")).where("b > a").select(
        F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")


def _small_star(links: DataFrame) -> DataFrame:
    """Takes links whose `a` is the larger node."""
    starred = links.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("m"))
    return starred.select(F.explode(F.array(
        F.struct(F.col("a"), F.col("m").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.a", "x.b").where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of `links` (two columns of one ordered type) that is not the
    smallest of its component: `node` and the `smallest` node reachable from it.

    Links may repeat, run either way or lead to the node itself; links with a
    null end are left out.  Without links the result is empty.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    before, old = None, None
    while True:
        path = fresh_folder(spark, "components")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        if old:
            remove_folder(spark, old)
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        before, old = state, path
        links = _small_star(_large_star(links))
