"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the smallest node it
    reaches.

    Each round hangs the larger neighbours of every node on the smallest one, then does the same
    with the smaller neighbours, until all links are stars (Kiveris et al., 2014). The rounds
    grow with the logarithm of the longest path. Links of a node to itself and repeated links
    are allowed.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = materialize(pairs)
    while not _are_stars(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, F.col("b") > F.col("a"))
        pairs = materialize(_hang(larger, F.lit(True)))
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def _hang(pairs: DataFrame, moved: F.Column) -> DataFrame:
    """Link the ``moved`` neighbours ``b`` of each ``a``, and ``a`` itself, to the smallest of them all."""
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    onto = pairs.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return onto.union(smallest.select("a", F.col("root").alias("b"))).where("a <> b").distinct()


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` that itself hangs on nothing."""
    ends = pairs.select("a", F.lit(1).alias("up")).union(pairs.select("b", F.lit(0).alias("up")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return nodes.where("up > 0 and links > 1").isEmpty()


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each row's component."""
    root = np.full(len(linked), -1)
    for row in range(len(linked)):
        if root[row] >= 0:
            continue
        root[row] = row
        reached = np.array([row])
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
            root[reached] = row
    return root
