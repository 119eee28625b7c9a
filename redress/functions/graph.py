"""Connected components of a link table, by alternating stars.

Every round points all neighbours of a node at the smallest of them, first
for the larger neighbours and then for the smaller ones, until nothing
changes. Only grouped minima and equi-joins are used, so no component and no
hub is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.session import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Point each ``v`` linked from ``u`` at the smallest node around ``u``."""
    low = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(low, "u")


def components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (columns ``u``, ``v``, numbers or strings): ``node``, ``component``.

    ``component`` is the smallest node reachable. Nodes without links have no
    row; self-links and repeated links do no harm; an empty table gives none.
    """
    links = cut_lineage(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        around = _star(large)
        small = around.select(F.col("v").alias("u"), F.col("m").alias("v")).union(around.select("u", F.col("m").alias("v")))
        links = cut_lineage(small.where("u != v").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
