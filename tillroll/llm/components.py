"""Connected components of a link table, as repeated joins.

Every node hangs under the smallest neighbour it knows; alternately larger and
smaller neighbours are moved there until all links of a component lead to its
smallest node.  Links stay distributed, and each step is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def _hang(links: DataFrame, owner: DataFrame) -> DataFrame:
    """For links ``node, other``: link each ``other`` and the node itself to the node's smallest known node."""
    least = owner.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("top"))
    moved = links.join(least, "node")
    return moved.select(F.col("other").alias("node"), F.col("top").alias("other"))


def connected(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``pairs`` (``a, b``); a component is named by its smallest node."""
    links = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).filter("node > other")
    before = None
    while True:
        back = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        both = links.unionByName(back)
        larger = stored(_hang(both.filter("other > node"), both).filter("node > other").distinct(), "components")
        tops = larger.groupBy("node").agg(F.min("other").alias("top"))
        others = larger.join(tops, "node").filter("other > top").select(F.col("other").alias("node"), F.col("top").alias("other"))
        links = stored(others.unionByName(tops.withColumnRenamed("top", "other")).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
