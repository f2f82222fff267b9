"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Up to so many links, a round runs in a few tasks and sends what it joins to each.
FEW_LINKS = 200_000
FEW_TASKS = 8


def _state(edges: DataFrame) -> Row:
    """Tells whether two tables hold the same links."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all linked nodes.

    Two steps alternate until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then its smaller neighbours to the
    smallest. The graph turns into stars in a number of rounds that grows
    with the logarithm of its size squared; no component is ever gathered in
    one task. Each round is written to the checkpoint folder.
    """
    pairs = links.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
    edges = pairs.filter("low < high").distinct().checkpoint()
    before = _state(edges)  # links that are stars already take one round
    while True:
        few = before[0] <= FEW_LINKS
        edges, sent = (edges.coalesce(FEW_TASKS), F.broadcast) if few else (edges, lambda side: side)
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = both.filter("near > node").join(sent(least), "node").select(F.col("least").alias("low"), F.col("near").alias("high"))
        large = large.distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(sent(smallest), "high").select("least", F.explode(F.array("low", "high")).alias("node"))
        edges = small.filter("least < node").select(F.col("least").alias("low"), F.col("node").alias("high")).distinct().checkpoint()
        now = _state(edges)
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
