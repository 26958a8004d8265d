"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.stages import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every linked node.

    ``links`` has two columns of nodes, in any direction. Each round hangs the larger
    neighbours of every node, then its smaller ones, under its smallest neighbour, until every
    component is a star; the number of rounds grows with the logarithm of the longest chain.
    Smallest neighbours are found by an aggregation that starts before the shuffle, so a node
    with very many links isn't gathered in one task. Each round starts from a stored table.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct()
    edges, size = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (
            both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(smallest, "high").select(
            F.explode(F.array(F.struct(F.col("high").alias("high"), F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e")
        )
        edges = stored(small.select("e.high", "e.low").filter("high > low").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == size:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        size = now
