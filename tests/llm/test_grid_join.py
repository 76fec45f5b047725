import math

import numpy as np
import pyarrow as pa
import pytest

from chronomart.llm import grid_join
from chronomart.llm.grid_join import GridJoin
from tests.support import rows


def embeddings(spark, records, element_type=pa.float32()):
    ids, vectors = zip(*records, strict=True) if records else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(
        pa.table({**columns, "id": columns["vec_id"], "weight": columns["vec_id"]})
    )


def brute_force_similarity_groups(vectors, threshold):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, labels = unit_vectors @ unit_vectors.T >= threshold, np.arange(
        len(unit_vectors)
    )
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(unit_vectors)).min(axis=1), labels
    ):
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize(
    "size, threshold, block_rows", [(3, 0.995, 40), (12, 0.8, 700), (4, 0.99, 1)]
)
def test_near_duplicates_match_brute_force(spark, size, threshold, block_rows):
    vectors = np.random.default_rng(0).normal(size=(1_500, size)).astype(np.float32)
    vectors[::5], vectors[1::5] = vectors[0], vectors[0] + 0.1 * vectors[1::5]
    result = GridJoin(threshold, block_rows=block_rows).near_duplicates(
        embeddings(spark, list(enumerate(vectors)))
    )
    assert rows(result) == brute_force_similarity_groups(vectors, threshold)


def test_block_size_scales_with_row_count_up_to_limit():
    sizes = [
        GridJoin().rows_per_block(row_count, 64)
        for row_count in (10, 250_000, 640_000, 10**9)
    ]
    assert (
        sizes == [4_096, 4_096, 10_000, 32_768]
        and GridJoin().rows_per_block(10**9, 1_024) == 4_096
    )


def test_distant_intervals_are_never_paired(spark):
    bounding_boxes = spark.range(300).selectExpr(
        "id as interval", "id * 0.3D as low0", "id * 0.3D + 0.1D as high0"
    )
    pairs = grid_join._Grid(np.ones((1, 1)), 0.9).close_intervals(bounding_boxes, 300)
    assert rows(pairs) == [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
    ]
    records = [
        (None, [1, 0, 0, 0]),
        *[(1, [1, 0, 0, 0])] * 2,
        (2, [9, 3, 3, 1]),
        (3, [1, 0]),
        (4, [1e300, 1e-300]),
    ]
    records += enumerate(invalid_vectors * 2, 5)
    assert rows(
        GridJoin().near_duplicates(embeddings(spark, records, pa.float64()))
    ) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(5, 17)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert GridJoin().near_duplicates(embeddings(spark, [])).collect() == []
