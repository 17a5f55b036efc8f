"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours. This shrinks
the graph by a constant factor regardless of topology, so even a long chain is fully contracted in
a logarithmic number of iterations, each on a smaller graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import checkpoint, run_with_row_count, materialize


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return run_with_row_count(
        materialize, canonical_edges.filter(F.col("a") != F.col("b")).distinct()
    )


def _assign_contraction_groups(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("component"),
        )

    return (
        edges.select(
            F.least(hash_sort_key("a"), hash_sort_key("b")).alias("ticket"),
            F.explode(F.array("a", "b")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["component"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its group label, leaving unmapped nodes unchanged."""
    lookup = mapping.toDF(node_col, "_group")
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_group", node_col)).select(
        *df.columns
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each ``node_col`` value.

    ``edges`` must have columns ``a`` and ``b``. Nodes may be of any orderable type.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        mapping = checkpoint(_assign_contraction_groups(edges, seed=len(mappings)))
        edges, edge_count = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
        mappings.append(mapping)

    labelled = df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings from smallest to largest so that the large ones are joined only once.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = _relabel_nodes(mapping, "component", final_mapping)
    return _relabel_nodes(labelled, "component", final_mapping)
