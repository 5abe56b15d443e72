"""Join-based connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import drop_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Each edge points from `node` to a smaller `parent`. Each iteration links a node's other parents
    to its smallest parent (hooking), then redirects every edge to its grandparent (pointer jumping).
    The edge count never grows, path lengths halve on each iteration, and no task has to collect a
    node's adjacency list.
    """
    edges = materialize(_run_iteration(edges))
    while edges.where("moved").count():
        previous_edges = edges
        edges = materialize(_run_iteration(edges))
        drop_materialized(previous_edges)
    return edges.selectExpr("node", "parent AS root")


def _run_iteration(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    hooked_edges = lookup_join(edges, min_parents, "node").selectExpr(
        "if(parent = smallest, node, parent) AS child",
        "smallest AS node",
        "parent != smallest AS moved",
    )
    shortcut_edges = lookup_join(hooked_edges, min_parents, "node").selectExpr(
        "child AS node",
        "coalesce(smallest, node) AS parent",
        "moved OR smallest IS NOT NULL AS moved",
    )
    return shortcut_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
