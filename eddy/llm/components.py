"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has long columns ``a`` and ``b``; direction and repeats don't matter, and links
    of a node with itself or with null are ignored.  Each pass points every node's larger
    neighbours, then every node's smaller neighbours, at its smallest one, which at least
    halves long chains.  Every pass is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        # A forest of stars: no node is both a child and a parent, and no child has two parents.
        split = small.groupBy("a").count().where("count > 1").select("a")
        chained = small.select("a").intersect(small.select(F.col("b").alias("a")))
        if split.union(chained).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                small.select("b", "b").distinct())
        edges = small
