"""Cluster duplicates into connected components: within a tile using NumPy, and across tiles using Spark."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.graphs import connected_components


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find over (left, right) edges in place. `roots` maps each index to the lowest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_duplicate_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the (node, first_id, copies) rows with duplicates or `(a, b)` edges, adding `component` and `class_id`.

    `class_id` is the smallest `first_id` of the component.
    """
    members = (
        nodes.join(connected_components(edges), "node", "left")
        .filter(F.isnotnull("component") | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    return skew_join(
        members,
        members.groupBy("component").agg(F.min("first_id").alias("class_id")),
        "component",
    )
