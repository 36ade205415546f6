"""Single-source shortest paths that avoid one iteration per edge on long chains.

Nodes of degree at most three are contracted: shortcut edges connect their neighbours, preserving
all distances without increasing the edge count. Chains and trees shrink by a constant fraction per
round. The remaining graph is searched, and contracted nodes get distances from their neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.plans.components import TASK_ROWS
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage, stage_counted, staging_loop

# Contraction continues as long as each round leaves at most this fraction of the edges.
_MAX_REMAINING_RATIO = 0.95


def shortest_distances_from(
    source: str, edges: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return each `node` reachable from `source` and its shortest `distance`.

    `edges` is undirected, with columns `a`, `b` and `length`.
    """
    reversed_edges = edges.selectExpr("b AS a", "a AS b", "length")
    return _compute_distances(
        source, *stage_counted(edges.unionByName(reversed_edges)), task_rows
    )


def _compute_distances(
    source: str, edges: DataFrame, size: int, task_rows: int
) -> DataFrame:
    if size <= task_rows:
        schema = "node string, distance bigint"
        return edges.groupBy().applyInArrow(
            lambda table: _dijkstra(source, table), schema
        )
    # When two candidates are adjacent, only the one with the lower hash can be contracted.
    candidates = (
        edges.groupBy("a")
        .count()
        .filter((F.col("count") <= 3) & (F.col("a") != source))
    )
    candidate_edges = lookup_join(
        lookup_join(edges, candidates, "a", "semi"),
        candidates.toDF("b", "rival"),
        "b",
        "left",
    )
    contracted = stage(
        candidate_edges.groupBy("a")
        .agg(
            F.expr("collect_list(struct(b, length)) AS ends"),
            F.expr(
                f"every(rival IS NULL OR xxhash64({size}, a) < xxhash64({size}, b)) AS goes"
            ),
        )
        .filter("goes")
    )
    shortcuts = (
        contracted.selectExpr("explode(ends) AS x", "ends")
        .selectExpr("x", "explode(ends) AS y")
        .filter("x.b != y.b")
        .selectExpr("x.b AS a", "y.b AS b", "x.length + y.length AS length")
    )
    contracted_nodes = contracted.select("a")
    retained_edges = lookup_join(
        lookup_join(edges, contracted_nodes, "a", "anti"),
        contracted_nodes.toDF("b"),
        "b",
        "anti",
    )
    shortest_edges = (
        retained_edges.unionByName(shortcuts)
        .groupBy("a", "b")
        .agg(F.expr("min(length) AS length"))
    )
    remaining_edges, remaining_count = stage_counted(shortest_edges)
    should_recurse = remaining_count <= max(_MAX_REMAINING_RATIO * size, task_rows)
    distances = stage(
        _compute_distances(source, remaining_edges, remaining_count, task_rows)
        if should_recurse
        else _bellman_ford(source, remaining_edges)
    )
    return distances.unionByName(
        _offers(contracted.selectExpr("a", "inline(ends)"), distances)
    )


def _offers(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Relax edges: return the minimum distance to each `a` via a `b` with a known distance."""
    reachable_edges = lookup_join(
        edges, distances.selectExpr("node AS b", "distance"), "b"
    )
    return reachable_edges.groupBy(F.expr("a AS node")).agg(
        F.expr("min(distance + length) AS distance")
    )


def _bellman_ford(source: str, edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford with joins, relaxing only from nodes improved in the previous iteration."""
    source_columns = (
        F.lit(source).alias("node"),
        F.expr("0L AS distance"),
        F.expr("true AS nearer"),
    )
    distances = edges.sparkSession.range(1).select(*source_columns)
    updated_count = 1
    with staging_loop() as keep_only_latest:
        while updated_count:
            candidate_distances = _offers(edges, distances.filter("nearer")).toDF(
                "node", "offer"
            )
            merged = distances.join(candidate_distances, "node", "full").selectExpr(
                "node",
                "least(distance, offer) AS distance",
                "distance IS NULL OR offer < distance AS nearer",
            )
            distances, updated_count = stage_counted(merged, "count_if(nearer)")
            keep_only_latest()
    return distances.drop("nearer")


def _dijkstra(source: str, edges: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for a, b, length in zip(
        *(edges[name].to_pylist() for name in ("a", "b", "length"))
    ):
        neighbours[a].append((b, length))
    queue, distances = [(0, source)], {}
    while queue:
        distance, node = heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, length in neighbours[node]:
                heappush(queue, (distance + length, neighbour))
    return pa.table({"node": list(distances), "distance": list(distances.values())})
