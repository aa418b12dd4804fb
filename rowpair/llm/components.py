"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); a component is its smallest node.

    Alternates the large-star and small-star steps: each node hands its
    larger, then its smaller neighbours to the smallest one it knows, until
    every component is a star. No step gathers a node's neighbours in one
    value, so hubs are safe. Edges from a node to itself and nulls are ignored.
    """
    links = checkpointed(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("to").alias("component")).union(
                links.select("to", "to").distinct()
            )
        before = state
        both = links.union(links.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        large = both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        smallest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(smallest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = checkpointed(small.union(smallest).distinct())
