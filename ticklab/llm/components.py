"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm.tables import written


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round of large-star and small-star: links (a, b) with a > b move to smaller ends."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("a", F.col("m").alias("b"))).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node: columns node, component (its smallest node).

    links has two 64-bit columns, in any order and direction; repeated links and links of a
    node with itself do no harm, and links with a null end are ignored. Nodes that are the
    smallest of their component, and nodes without links, have no row. The number of rounds
    grows with the logarithm of the longest path, and each round's links are a written table.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = written(links.distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        links = written(_toward_smallest(links), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
