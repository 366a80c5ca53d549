"""Graph algorithms implemented as iterative joins. Both contract long chains instead of traversing them hop by hop."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.frames import semi_join, skew_join, union_all
from tallyhouse.plans.scratch import (
    materialize,
    materialize_with_metric,
    union_materialized,
)

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected `(a, b)` edges, labelling each component with one of its nodes.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then rewrites
    the edges between those representatives. Ranking nodes by value contracts stars and cliques
    immediately. Every third iteration ranks them by a new hash, which shrinks the graph geometrically
    for any topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Nodes without an edge to another node are excluded.
    """
    mappings = []
    edges, edge_count = materialize_with_metric(edges.filter(F.col("a") != F.col("b")))
    for seed in count():
        if edge_count == 0:
            break
        num_partitions = math.ceil(
            edge_count / EDGES_PER_TASK
        )  # Write fewer files as the graph shrinks.
        ranks = {
            endpoint: F.xxhash64(endpoint, F.lit(seed)) if seed % 3 == 2 else F.lit(0)
            for endpoint in "ab"
        }
        min_endpoint = F.least(
            *[
                F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
                for endpoint, rank in ranks.items()
            ]
        )
        mapping = materialize(
            edges.select(
                F.explode(F.array("a", "b")).alias("node"),
                min_endpoint.alias("lower_end"),
            )
            .groupBy("node")
            .agg(F.min("lower_end")["node"].alias("component"))
            .coalesce(num_partitions)
        )
        mappings.append(mapping)
        edges, edge_count = materialize_with_metric(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
            .coalesce(num_partitions)
        )

    # Compose the mappings in reverse order to keep all but the final join small.
    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, components.toDF("component", "onward"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("onward", "component").alias("component")
        )
    return components


def _find_upstream_junctions(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, junction, steps), where `junction` is the nearest upstream source or node with in-degree > 1.

    A node with a single predecessor is reachable only through it. Such chains are resolved by pointer
    doubling; nodes with no upstream junction are unreachable and are excluded.
    """
    incoming = union_all(
        [edges.toDF("junction", "node"), sources.withColumn("is_source", F.lit(True))]
    )
    is_junction = F.count("is_source").cast("boolean") | (F.count("*") > 1)
    pointers, unresolved_count = materialize_with_metric(
        incoming.groupBy("node").agg(
            F.when(is_junction, F.col("node"))
            .otherwise(F.min("junction"))
            .alias("junction"),
            F.when(is_junction, 0).otherwise(1).alias("steps"),
            is_junction.alias("settled"),
        ),
        F.count_if(~F.col("settled")),
    )
    while unresolved_count:
        upstream = pointers.toDF(
            "junction", "further", "further_steps", "further_settled"
        )
        doubled = (
            pointers.filter(~F.col("settled"))
            .join(upstream, "junction")
            .select(
                "node",
                "further",
                F.col("steps") + F.col("further_steps"),
                "further_settled",
            )
        )
        previous_count = unresolved_count
        pointers, unresolved_count = materialize_with_metric(
            pointers.filter("settled").union(doubled), F.count_if(~F.col("settled"))
        )
        if unresolved_count == previous_count:
            break  # The remaining nodes are on, or downstream of, cycles with no entry point.
    return pointers.filter("settled").drop("settled")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, hops, source) for each node reachable from `sources.node` over distinct `(origin, target)` edges.

    `hops` is the shortest path length and `source` is the smallest source at that distance.
    Distances propagate only between junctions, over shortcut edges weighted by the length of the chains
    they replace. Each iteration writes only the junctions whose path improved.
    """
    edges = edges.filter(F.col("origin") != F.col("target"))
    junctions = _find_upstream_junctions(edges, sources)
    shortcuts = materialize(
        edges.join(
            junctions.filter(F.col("steps") == 0).select(F.col("node").alias("target")),
            "target",
            "left_semi",
        )
        .join(junctions.withColumnRenamed("node", "origin"), "origin")
        .groupBy(F.col("junction").alias("node"), "target")
        .agg((F.min("steps") + 1).alias("steps"))
    )

    extended_path = F.struct(
        (F.col("path.hops") + F.col("steps")).alias("hops"), "path.source"
    ).alias("path")
    initial_path = F.struct(F.lit(0).alias("hops"), F.col("node").alias("source"))
    frontier, frontier_size = materialize_with_metric(
        sources.distinct().withColumn("path", initial_path)
    )
    frontiers = [frontier]
    shortest_path = F.min("path").alias("path")
    while frontier_size:
        candidates = skew_join(shortcuts, frontier, "node").select(
            F.col("target").alias("node"), extended_path
        )
        known_paths = semi_join(
            union_materialized(frontiers), candidates, "node"
        ).withColumn("known", F.col("path"))
        frontier, frontier_size = materialize_with_metric(
            union_all([known_paths, candidates])
            .groupBy("node")
            .agg(shortest_path, F.min("known").alias("known"))
            .filter(~F.col("path").eqNullSafe(F.col("known")))
            .drop("known")
        )
        frontiers.append(frontier)
    best_paths = union_materialized(frontiers).groupBy("node").agg(shortest_path)
    reachable = skew_join(
        junctions, best_paths.withColumnRenamed("node", "junction"), "junction"
    )
    return reachable.select("node", extended_path).select("node", "path.*")
