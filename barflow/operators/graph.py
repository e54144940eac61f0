"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import shared_root

LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    ``links`` has the two columns ``a`` and ``b`` of any type that can be
    ordered; direction, repetition and links of a node to itself don't
    matter. Two steps alternate until all links lead to a smallest node: every node tells its
    larger neighbours, then its smaller ones, the smallest node it knows. The
    number of rounds grows with the logarithm of the longest chain, and each
    node's neighbours are reduced to a minimum before they are shuffled.
    """
    shared_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    while True:
        # Done when every node has one link to a smaller node, and that node has none.
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
        size, unfinished = (ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("links"))
                            .agg(F.sum("up"), F.max(F.expr("up > 0 AND links > 1"))).first())
        if not unfinished:
            break
        # No step makes more links than twice what there are; few links need few tasks.
        tasks = -(-size // LINKS_PER_TASK)
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        outward = (both.where("b > a").join(smallest, "a")
                   .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        # Now each link leads from a node to a smaller one.
        outward = outward.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        smallest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = (inward.unionByName(smallest.withColumnRenamed("low", "b")).where("a <> b")
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .coalesce(tasks).distinct().coalesce(tasks).checkpoint())
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
