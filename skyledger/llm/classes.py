"""Bucketing and connected-component helpers shared by the near-duplicate searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize
from skyledger.spatial.components import with_component


def filter_shared_buckets(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once and add their ``bucket_size``."""
    df = materialize(df)
    sizes = df.groupBy("key").agg(F.count("*").alias("bucket_size"))
    return materialize(
        df.join(materialize(sizes.filter(F.col("bucket_size") > 1)), "key")
    )


def with_component_min_id(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's connected ``component`` and its minimum ``doc_id`` as ``output_col``."""
    nodes = df.groupBy(node_col).agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize(with_component(nodes, node_col, edges))
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("doc_id").alias(output_col))
    )
    return df.join(
        materialize(nodes.drop("doc_id").join(min_ids, "component")), node_col
    )
