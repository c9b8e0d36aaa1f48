"""Connected components.

Links are pairs of nodes, or memberships ``(node, group)`` where all nodes of
one group are linked; a group is never expanded into pairs.

Components are found by alternating star contraction: every node first hangs
its larger neighbours, then its smaller ones, onto the smallest node it sees.
The number of rounds grows with the logarithm of a component's size, so long
chains settle quickly, and the loop ends when nothing changes.  The minima are
aggregations with a map-side partial step, so a group or a node that holds a
third of all links is reduced before its shuffle.  Each round is checkpointed,
which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(edges: DataFrame) -> DataFrame:
    """For directed edges ``(u, v)`` the same edges with ``low``, the smallest of u and its v."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(low, "u")


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)`` that is linked
    to another one; the component is its smallest node."""
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = pairs.distinct().checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        hung = _hang(large)
        small = hung.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.unionByName(hung.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        # The edges are settled when they are a set of stars: no node hangs twice or holds others.
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``node, component, component_size`` for every node of ``memberships``;
    a node that shares no group is its own component of size 1."""
    members = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).distinct().checkpoint()
    first = members.groupBy("group").agg(F.min("node").alias("b"))
    found = link_components(members.join(first, "group").select(F.col("node").alias("a"), "b"))
    labelled = (
        members.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    )
    size = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(size, "component").select("node", "component", "component_size")
