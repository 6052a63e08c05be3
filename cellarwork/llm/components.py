"""Connected components: inside one task with NumPy, and across the cluster with joins."""

from collections.abc import Callable
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.execution import ScratchDir, scratch_per_pass, stage
from cellarwork.llm.joins import salted_join


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each ``left`` and ``right`` item, in place.

    ``roots`` holds the smallest item of each item's set, and starts out as ``arange(n)``.
    """
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def min_per_component(nodes: DataFrame, links: DataFrame, value: str) -> DataFrame:
    """For each ``node`` of ``nodes``, the ``minimum`` of ``value`` over all nodes it can reach.

    ``links`` has two columns of nodes. ``nodes`` is read more than once.
    """
    with scratch_per_pass(nodes.sparkSession) as next_scratch:
        rooted = nodes.select("node", value).join(
            _find_connected_components(links, next_scratch), "node", "left"
        )
        rooted = stage(
            rooted.withColumn("parent", F.coalesce("parent", "node")), "rooted"
        )
    minima = rooted.groupBy("parent").agg(F.min(value).alias("minimum"))
    return salted_join(rooted.drop(value), minima, "parent", "node").select(
        "node", "minimum"
    )


def _find_connected_components(
    links: DataFrame, next_scratch: Callable[[], ScratchDir]
) -> DataFrame:
    """Rewire the links until every ``node`` has its component's smallest node as ``parent``.

    This alternates the small-star and large-star steps of Kiveris et al. (2014), which never add
    edges and shorten paths geometrically. The edges of a hub are never gathered: its smallest
    parent is a partial aggregate, and both sides of the join are stored tables, which lets
    adaptive execution split the hub's partition.
    """
    ends = links.toDF("left", "right").filter("left != right")
    edges = ends.select(F.greatest("left", "right"), F.least("left", "right"))
    for step in cycle((_small_star, _large_star)):
        scratch = next_scratch()
        edges = scratch.stage(edges.toDF("node", "parent").distinct(), "edges")
        nodes = scratch.stage(_summarize_neighborhoods(edges), "neighborhoods")
        if nodes.filter("parents > 1 OR has_children").isEmpty():
            return edges
        edges = step(edges, nodes.select("node", "smallest"))


def _summarize_neighborhoods(edges: DataFrame) -> DataFrame:
    """For each node with a parent: how many it has, the smallest, and whether it is one itself."""
    as_parent = edges.select(F.col("parent").alias("node"))
    return (
        edges.unionByName(as_parent, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count("parent").alias("parents"),
            F.min("parent").alias("smallest"),
            F.bool_or(F.isnull("parent")).alias("has_children"),
        )
        .filter("parents > 0")
    )


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Each node keeps its smallest parent and hangs its other parents under that one."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(smallest, "node").select(child.alias("node"), "smallest")


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Each node hands its children to its smallest parent."""
    joined = edges.join(smallest.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))
