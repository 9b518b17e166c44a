"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each connected `node`, given undirected (`node`, `neighbor`) edges.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbors. The graph
    shrinks by a constant factor on average, so even long chains converge in O(log n) iterations and the total
    cost is close to that of the first iteration. Each label is the ID of a node in the component.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    edges = materialize(_normalize_edges(input_edges))
    contractions = []
    while not edges.isEmpty():
        representatives = _select_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        edges = materialize(
            _normalize_edges(
                _relabel_and_reverse_edges(
                    _relabel_and_reverse_edges(edges, representatives), representatives
                )
            )
        )

    labels = edges.select("node", F.col("node").alias("component"))
    for representatives in reversed(contractions):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = lookup_join(representatives, final_labels, "component").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbor")
    ordered = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbor")
    )
    return ordered.filter("node < neighbor").distinct()


def _relabel_and_reverse_edges(
    edges: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Replace `node` with its representative and reverse each edge, so a second call relabels the other endpoint."""
    return lookup_join(edges, representatives, "node").selectExpr(
        "neighbor AS node", "component AS neighbor"
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node):
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(
        hash_node("node") < hash_node("neighbor"), F.col("node")
    ).otherwise(F.col("neighbor"))
    candidates = edges.select(
        min_hash_node.alias("offer"),
        F.explode(F.array("node", "neighbor")).alias("node"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )
