"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.exact_dedup import join_groups
from cartflow.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Each pass hangs the neighbours of a node under the smallest of them, first
    the larger ones, then the smaller ones, until every component is a star.
    The number of passes grows with the logarithm of the graph's size.
    """
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        larger = _under_smallest(both, F.col("b") > F.col("a"))
        stars = written(_under_smallest(larger, F.lit(True)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _under_smallest(links: DataFrame, moved: Column) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that are ``moved``, and ``a`` itself, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("smallest"))
    joined = join_groups(links, smallest, "a", F.xxhash64("b"))
    neighbours = joined.where(moved).select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    own = smallest.select("a", F.col("smallest").alias("b"))
    return neighbours.union(own).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
