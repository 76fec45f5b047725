"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chronomart.operators.skew import skew_join
from chronomart.sources.scratch import materialize, scratch_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("_least")
    )
    joined = skew_join(edges, min_parents, "parent", "left")
    return joined.selectExpr("node", "coalesce(_least, parent) as parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("_least"))
    joined = skew_join(edges, min_parents, "node")
    return joined.selectExpr(
        "if(parent = _least, node, parent) as node", "_least as parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) as (id, is_child)")
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("ends")
    )
    return degrees.filter("is_child = 1 and ends > 1").isEmpty()


def find_component_roots(edges: DataFrame, scratch: str | None = None) -> DataFrame:
    """Map each node to its component's smallest node, given edges `(node, parent)` with `node > parent`.

    The roots themselves have no row. The result is materialized under `scratch`, if provided.
    """
    with scratch_folder(edges.sparkSession) as checkpoint_dir:
        edges = materialize(edges.distinct(), checkpoint_dir)
        while not _is_star_forest(edges):
            edges = materialize(
                _small_star(_large_star(edges)).distinct(), checkpoint_dir
            )
        return materialize(edges, scratch)
