"""Connected components of a graph given as links, by alternating star operations.

Each round hangs neighbours under the smallest node they know, first those above a node, then those below
it; long chains shrink by half or more each time.  Work is joins and ``min`` aggregates over links.  The
aggregates are written before they are joined, as Spark can then split the join of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every greater neighbour of a node under the smallest node among itself and its neighbours."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = staged(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least-neighbours")
    return (both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
            .filter("high != low").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of these."""
    least = staged(links.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).filter("high != low").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every linked node, for links in two integer columns.

    Links may repeat, point either way or join a node to itself; links with a null end are ignored.  Nodes
    without a link to another node, and so every node of an empty table, have no row.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    links = staged(links, "links")
    before, now = None, _state(links)
    while now != before:
        links = staged(_small_star(staged(_large_star(links), "links")), "links")
        before, now = now, _state(links)
    return links.toDF("node", "root")
