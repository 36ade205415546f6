"""Connected components of members who share groups, such as actors who share movies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage, stage_counted

# Maximum number of rows passed to a single Python task. Row counts are checked beforehand.
TASK_ROWS = 500_000


def connected_components(
    memberships: DataFrame, member_col: str, group_col: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return one row per member, with the label of its connected component as `component`.

    Each group forms a star graph around its lowest member, so the edge count is linear in the input.
    """
    hubs = memberships.groupBy(group_col).agg(F.min(member_col).alias("b"))
    links = lookup_join(memberships, hubs, group_col).selectExpr(
        f"{member_col} AS a", "b"
    )
    return _contract_graph(stage(links), 0, task_rows).withColumnRenamed(
        "node", member_col
    )


def components_from_edges(links: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return `node` and `component` for every node in a staged edge list with columns `a` and `b`.

    Each component is labelled with the id of one of its nodes.
    """
    return _contract_graph(links.select("a", "b"), 0, task_rows)


def partition_by_component(
    df: DataFrame,
    row_count: int,
    links: DataFrame,
    member_col: str,
    group_col: str,
    task_rows: int,
) -> tuple[DataFrame, bool]:
    """Assign rows to partitions so that members connected by `links` share a partition.

    Returns `df` with the partition id as `lane`, and whether every partition fits in one task.
    """
    if row_count <= task_rows:
        return df.withColumn("lane", F.lit(0).cast("bigint")), True
    num_partitions = 4 * row_count // task_rows
    labelled = lookup_join(
        df, connected_components(links, member_col, group_col, task_rows), member_col
    )
    partitioned = stage(
        labelled.selectExpr(
            *df.columns, f"pmod(xxhash64(component), {num_partitions}) AS lane"
        )
    )
    return (
        partitioned,
        partitioned.groupBy("lane").count().filter(f"count > {task_rows}").isEmpty(),
    )


def _contract_graph(links: DataFrame, depth: int, task_rows: int) -> DataFrame:
    """Label the nodes of `links` by randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each node merges into its lowest-hash neighbour, itself included. This shrinks any graph by a
    constant fraction, even long chains, so the recursion depth is logarithmic.
    """
    symmetric_edges = links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    leaders = stage(
        symmetric_edges.groupBy("a")
        .agg(F.expr(f"min_by(b, xxhash64({depth}, b)) AS b"))
        .selectExpr(
            "a AS node",
            f"if(xxhash64({depth}, a) < xxhash64({depth}, b), a, b) AS leader",
        )
    )
    contracted_edges = lookup_join(
        lookup_join(links, leaders.toDF("a", "x"), "a"), leaders.toDF("b", "y"), "b"
    )
    remaining_edges, edge_count = stage_counted(
        contracted_edges.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
    if edge_count > task_rows:
        labels = _contract_graph(remaining_edges, depth + 1, task_rows)
    else:
        labels = remaining_edges.groupBy().applyInArrow(
            _label_nodes, "node bigint, component bigint"
        )
    labelled = lookup_join(
        leaders, labels.toDF("leader", "component"), "leader", "left"
    )
    return labelled.selectExpr("node", "coalesce(component, leader) AS component")


def _label_nodes(links: pa.Table) -> pa.Table:
    """Label components by running union-find on the edges that remain after contraction."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
