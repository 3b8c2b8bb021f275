"""Connected components by alternating star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves
the length of a path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.skew import lookup_join
from windrow.sources.scratch import checkpoint


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``node, root`` for every non-root node. A root is its component's smallest node."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = _deduplicate_edges(edges)
    while not _is_forest_of_stars(edges):
        edges = _deduplicate_edges(
            _merge_roots(_deduplicate_edges(_compress_paths(edges)))
        )
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.where(F.col("node") != F.col("root")).distinct())


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, grandparents, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Link each node, and all of its other roots, to its smallest root."""
    min_roots = _min_root_per_node(edges)
    root_edges = lookup_join(edges, min_roots, ["node"]).select("root", "least")
    return min_roots.union(root_edges).toDF("node", "root")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    sources = edges.select("node", F.lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", F.lit(False)))
    has_extra_edges = (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).where("tangled").isEmpty()
