"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldbrew.llm.common import stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node;
    the component is named by its smallest node.

    ``links`` holds two long columns ``a`` and ``b``; direction, repeats, loops
    and NULLs do not matter.  Every round hangs the neighbours of a node on the
    smallest of them, first for the larger and then for the smaller neighbours,
    until each component is a star around its smallest node.  The smallest
    neighbour is a partial aggregate and the joins back to the links can be
    split, so a node with very many links stays spread over tasks.
    """
    links = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before, now = None, _state(links)
    while now != before:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(links.select("lo", "hi"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.join(smallest, "node")
            .where("other > node")
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo"))
            .distinct()
        )
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(smallest, "hi").where("lo <> least").select(F.col("lo").alias("hi"), "least")
        links = stage(smallest.select("hi", F.col("least").alias("lo")).union(smaller).distinct(), "links")
        before, now = now, _state(links)
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )
