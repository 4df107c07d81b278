"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``edges (a, b)`` can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each round
    about halves the longest path, keeps no more edges than before and never
    gathers a node's neighbours in one row.  Each node's smallest neighbour is
    written to the shared scratch folder before it is joined, so Spark can broadcast
    that table or split the edges of a node that has very many.  A lost executor
    costs one step at most.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        larger = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "larger")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                 F.col("low").alias("b"))
        links = stored(smaller.where("a != b").distinct(), "components")
        for table in (low, larger, least):
            discard(table)
        # A sum over hashes tells whether the set of edges is still the same.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
