"""Connected components labelled by minimum node id, for graphs with many small, dense components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.batches import ship_library
from carehouse.operators.components import connected_components
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize


def smallest_reachable(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Given (`node`, `neighbor`) edges, return each `node` with its smallest reachable node as `component`.

    Each task computes local components for a bounded partition of the edges, so the iterations of
    `connected_components` only have to merge components across partitions.
    """
    ship_library(edges.sparkSession)
    edges = materialize(edges.select("node", "neighbor"))
    num_partitions = edges.count() // edges_per_task + 1
    partitioned_edges = edges.withColumn(
        "share", F.pmod(F.xxhash64("node", "neighbor"), F.lit(num_partitions))
    )
    local_components = materialize(
        partitioned_edges.groupBy("share").applyInArrow(
            _partition_components, "node long, component long"
        )
    )
    if num_partitions == 1:
        return local_components

    node_roots = local_components.groupBy("node").agg(F.min("component").alias("root"))
    root_components = connected_components(
        lookup_join(local_components, node_roots, "node").selectExpr(
            "component AS node", "root AS neighbor"
        )
    )
    component_labels = root_components.groupBy("component").agg(
        F.min("node").alias("smallest")
    )
    root_labels = lookup_join(
        root_components, component_labels, "component"
    ).selectExpr("node AS root", "smallest")
    return materialize(
        lookup_join(node_roots, root_labels, "root").selectExpr(
            "node", "coalesce(smallest, root) AS component"
        )
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the (`src`, `dst`) edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _partition_components(share: pa.Table) -> pa.Table:
    return pa.table(
        list(
            local_connected_components(
                share["node"].to_numpy(), share["neighbor"].to_numpy()
            )
        ),
        ["node", "component"],
    )
