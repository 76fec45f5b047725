"""Connected components for edge lists with integer node IDs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import Batches, map_batches
from chronomart.operators.components import find_component_roots

EDGE_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1_000_000


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `0 .. size - 1` with the lowest node ID in its connected component."""
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _contract_edges(batches: Batches) -> Batches:
    """Contract a partition's edges into one star graph per connected component."""
    if edges := [
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.concatenate(edges).ravel(), return_inverse=True
        )
        parents = nodes[
            label_components(len(nodes), node_indices[::2], node_indices[1::2])
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def find_connected_components(links: DataFrame, scratch: str) -> MaterializedTable:
    """Given `(node, parent)` edges, return each non-root node with its component's lowest node ID as `parent`.

    Each task first contracts about `LINKS_PER_TASK` edges locally. Components that span partitions
    are then merged with large-star and small-star passes.
    """
    staged = MaterializedTable(links, scratch)
    num_partitions = math.ceil(staged.count / LINKS_PER_TASK)
    if num_partitions <= 1:
        return MaterializedTable(
            map_batches(staged.rows.coalesce(1), _contract_edges, EDGE_SCHEMA), scratch
        )
    partitioned = staged.rows.repartitionByRange(num_partitions, "parent", "node")
    return MaterializedTable(
        find_component_roots(
            map_batches(partitioned, _contract_edges, EDGE_SCHEMA), scratch
        ),
        scratch,
    )
