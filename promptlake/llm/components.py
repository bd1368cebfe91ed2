"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlake.runtime import fresh_dir, write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b), with the least node of its component as root.

    Links are rewired towards smaller nodes, alternately from the larger and
    the smaller neighbours of each node (large star and small star), until
    every component is one star around its least node.  A round moves each
    link once and never gathers a node's neighbours in one place.  Self-links
    and repeated links change nothing; no links give an empty result.
    """
    spark = links.sparkSession
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    star = write_and_read(ordered.distinct(), fresh_dir(spark, "components"))
    before = None
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Read back from a table, the roots get a shuffle of their own, and Spark can split a hot node in the join.
        least = write_and_read(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")),
                               fresh_dir(spark, "components"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
                              F.struct("a", F.col("root").alias("b")))).alias("link")).select("link.*")
        star = write_and_read(small.where("a <> b").distinct(), fresh_dir(spark, "components"))
        # The links are a set, so equal counts and hash sums mean that a round changed nothing.
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = star.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return star.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = state
