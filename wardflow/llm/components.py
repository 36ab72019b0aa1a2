"""Connected components of a link table by alternating star contraction.

Each round re-points every node at the smallest node it knows of, first over
larger and then over smaller neighbours, so chains shrink by a constant factor
a round.  Rounds are joins and minimum aggregations; a node that holds a large
share of the links is absorbed by partial aggregation, and the join side that
repeats it can be split because the other side has one row a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import saved


def _star(pairs: DataFrame) -> DataFrame:
    """For rows (a, b) link every b, and a itself, to the smallest node among them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    near = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return near.unionByName(own).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) of one orderable type to (node, component), component being its smallest node.

    Only nodes with a link to another node are returned.  NULL ends, self links
    and repeated links are ignored.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest node in reach, then each node's smaller ones do.
        larger = _star(both).where("a > b").distinct()
        links = saved(_star(larger).where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
