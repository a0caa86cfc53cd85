"""Connected components by randomised contraction, in the style of Boruvka's algorithm.

In each iteration, every vertex takes the neighbour with the smallest hash as its parent and is
merged into its parent or grandparent. This removes most vertices regardless of graph shape, so
even a long chain needs only O(log n) iterations, each on a smaller graph than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import Scratch, spill


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (vertex, label) for undirected (src, dst) edges, with one label per component.

    The edges are read twice. A self-loop declares a vertex without connecting it to any other.
    """
    with Scratch(edges.sparkSession) as scratch:
        label_mappings: list[DataFrame] = []
        edge_count = None
        while edge_count != 0:
            pointers = scratch.spill(
                _build_parent_pointers(edges, seed=len(label_mappings))
            )
            label_mappings.append(scratch.spill(_follow_pointers(pointers)))
            contracted, edge_count = scratch.spill_and_count(
                _contract_edges(edges, label_mappings[-1])
            )
            scratch.release(edges, pointers)
            edges = contracted

        # Resolve labels in reverse so each mapping is joined only to the smaller one after it.
        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            joined = lookup_join(
                mapping, labels.toDF("label", "final"), ["label"], "left"
            )
            labels = joined.select("vertex", coalesce("final", "label").alias("label"))
        return spill(labels)


def summarize_components(labels: DataFrame) -> DataFrame:
    """Return each vertex in stored `labels` with its component's `smallest` vertex and `size`."""
    component_stats = labels.groupBy("label").agg(
        F.min("vertex").alias("smallest"), count("*").alias("size")
    )
    return lookup_join(labels, spill(component_stats), ["label"]).select(
        "vertex", "smallest", "size"
    )


def _build_parent_pointers(edges: DataFrame, seed: int) -> DataFrame:
    """Return (vertex, target) parent pointers. Only an isolated vertex points to itself."""
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex, neighbour)"
    )
    priority_sql = f"if(vertex = neighbour, {2**63 - 1}, shiftright(xxhash64({seed}, neighbour), 1))"
    return symmetric_edges.groupBy("vertex").agg(
        expr(f"min_by(neighbour, {priority_sql}) AS target")
    )


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Label each vertex with the smaller of its parent and grandparent, which merges 2-cycles."""
    two_hops = lookup_join(pointers, pointers.toDF("target", "beyond"), ["target"])
    return two_hops.selectExpr("vertex", "least(target, beyond) AS label")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and duplicate edges."""
    relabelled = stored_edges = edges.filter("src != dst").select("src", "dst")
    for endpoint in ("src", "dst"):
        relabelled = lookup_join(
            relabelled,
            labels.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            keys_from=stored_edges,
        )
    cross_edges = relabelled.filter("new_src != new_dst")
    return cross_edges.selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    ).distinct()
