"""Connected components of large graphs, using per-partition edge contraction.

Each task reduces its edges to local components. Nodes shared between tasks link those components, forming a much
smaller graph that is solved recursively. A long path therefore takes only a few iterations, whereas label propagation
would need one iteration per hop.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.arrays import group_indices_by_key, to_numpy
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_count

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``graph, node, component`` for each node linked to another. A component's id is its minimum node id.

    ``edges`` has an integer ``graph`` id for processing several graphs at once, endpoints ``a`` and ``b``, and a sort
    key ``place``. Giving adjacent edges similar ``place`` values reduces iterations without affecting the result.
    """
    edges, n_edges = checkpoint_with_count(
        edges.filter("a != b").select("graph", "place", "a", "b").distinct()
    )
    n_tasks = max(1, math.ceil(n_edges / EDGES_PER_TASK))
    partitioned_edges = (
        edges.repartition(1)
        if n_tasks == 1
        else edges.repartitionByRange(n_tasks, *edges.columns)
    )
    contracted_edges = partitioned_edges.mapInArrow(_contract_edges, edges.schema)
    local_roots = checkpoint(contracted_edges.toDF("graph", "place", "node", "root"))
    if n_tasks == 1:
        return local_roots.selectExpr("graph", "node", "root component")

    # A node has at most one row per task, so window partitions stay small even for high-degree nodes.
    local_roots = local_roots.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node", "graph"))
    )
    root_components = connected_components(
        local_roots.selectExpr("graph", "place", "root a", "lowest b")
    )
    nodes = local_roots.select("graph", "node", "lowest").distinct()
    labelled_nodes = lookup_join(
        nodes,
        root_components.withColumnRenamed("node", "lowest"),
        ["lowest", "graph"],
        "left",
    )
    return checkpoint(
        labelled_nodes.selectExpr(
            "graph", "node", "coalesce(component, lowest) component"
        )
    )


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given zero-based edge endpoints ``a`` and ``b``."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[a] != parent[b]).any():
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the minimum node of its local component."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    for indices in group_indices_by_key(to_numpy(table["graph"])):
        edges = table.take(indices)
        endpoints = np.concatenate([to_numpy(edges["a"]), to_numpy(edges["b"])])
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        roots = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        first_edges = edges.take(first_indices % edges.num_rows)
        yield from pa.table(
            [first_edges["graph"], first_edges["place"], nodes, roots],
            schema=table.schema,
        ).to_batches()
