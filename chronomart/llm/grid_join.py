"""Near-duplicate detection for embeddings using an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least `t` are at most `epsilon = sqrt(2 - 2 t)` apart, and
projecting them onto the leading principal axes cannot increase that distance. Vectors are sorted by
their grid cell on those axes. Intervals of the sorted sequence are joined recursively, pruning pairs
whose bounding boxes are more than epsilon apart, so no match is missed. The recursion runs as Spark
joins down to the block level and continues within each task.

Pruning depends on how much variance the leading axes explain. For isotropic vectors, few interval
pairs can be pruned and the cost approaches that of comparing all pairs of blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, struct

from chronomart.llm.grouping import label_components, find_connected_components
from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import Batches, map_batches, map_groups, map_values
from chronomart.operators.numbering import with_row_number
from chronomart.operators.rows import union_by_name
from chronomart.operators.skew import skew_join
from chronomart.sources.scratch import scratch_folder

_FAN_OUT = 16
_LEAF_ROWS = 256
# Once this block count is reached, increase the block size instead, up to _BLOCK_COMPONENTS vector components.
_TARGET_BLOCKS = 64
_BLOCK_COMPONENTS = 2**21
_EPSILON = 1e-9
_VALID_VECTOR_FILTER = (
    "vec_id is not null and exists(embedding, x -> x != 0) "
    "and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale to roughly unit length in float64 so squares stay finite. Powers of two avoid rounding errors."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Block:
    """Consecutive distinct vectors in grid order, with the occurrence count of each in `weights`."""

    def __init__(self, serialized: pa.StructScalar, axes: np.ndarray):
        self.ids, self.weights = (
            np.frombuffer(serialized[name].as_py(), np.int64)
            for name in ("ids", "weights")
        )
        vector_bytes = serialized["vectors"].as_py()
        itemsize = len(vector_bytes) // len(self.ids) // len(axes)
        self.vectors = np.frombuffer(vector_bytes, f"f{itemsize}").reshape(
            len(self.ids), -1
        )
        self.units = _units(self.vectors)
        self.points = self.units @ axes


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _EPSILON)

    @property
    def bounds(self) -> list[tuple[str, str]]:
        return [(f"low{axis}", f"high{axis}") for axis in range(self.axes.shape[1])]

    def sort_keys(self, embeddings: pa.Array) -> pa.ListArray:
        """Build sort keys from the grid cell, then the first coordinate to keep bounding boxes narrow in dense cells."""
        points = _units(_to_matrix(embeddings)) @ self.axes
        keys = np.column_stack(
            [np.floor(points / self.epsilon), points[:, 0] * 2**30]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    def block(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.sort_by("rank")
        vectors = _to_matrix(rows["embedding"])
        points = _units(vectors) @ self.axes
        arrays = {
            "ids": rows["id"].to_numpy(),
            "vectors": vectors,
            "weights": rows["weight"].to_numpy(),
        }
        block = {
            "interval": rows["interval"][0].as_py(),
            "block": {k: v.tobytes() for k, v in arrays.items()},
        }
        for (low, high), coordinates in zip(self.bounds, points.T, strict=True):
            block |= {low: coordinates.min(), high: coordinates.max()}
        return pa.RecordBatch.from_pylist([block])

    def close_intervals(self, boxes: DataFrame, num_intervals: int) -> DataFrame:
        """Return candidate interval pairs (`left <= right`) by recursively expanding candidate parent pairs."""
        if num_intervals == 1:
            return boxes.selectExpr("interval as left", "interval as right")
        parents = boxes.groupBy(
            expr(f"`interval` div {_FAN_OUT}").alias("interval")
        ).agg(
            *(
                bound
                for low, high in self.bounds
                for bound in (F.min(low).alias(low), F.max(high).alias(high))
            )
        )
        pairs = self.close_intervals(parents, math.ceil(num_intervals / _FAN_OUT))
        for side in ("left", "right"):
            children = expr(
                f"explode(sequence(`{side}` * {_FAN_OUT}, (`{side}` + 1) * {_FAN_OUT} - 1))"
            )
            side_boxes = boxes.select(
                col("interval").alias(side), struct("*").alias(f"{side}_box")
            )
            pairs = pairs.withColumn(side, children).join(side_boxes, side)
        squared_distance = " + ".join(
            f"pow(greatest(0, left_box.{low} - right_box.{high}, right_box.{low} - left_box.{high}), 2)"
            for low, high in self.bounds
        )
        return pairs.filter(
            f"`left` <= `right` and {squared_distance} <= {self.epsilon**2}D"
        ).select("left", "right")

    def _leaves(
        self, left: _Block, right: _Block, left_slice: slice, right_slice: slice
    ) -> Iterator[tuple[slice, slice]]:
        left_points = left.points[left_slice]
        right_points = right.points[right_slice]
        gaps = np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > self.epsilon:
            return
        if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
            yield left_slice, right_slice
            return
        for left_child in _split_interval(left_slice):
            for right_child in _split_interval(right_slice):
                if left is not right or left_child.start <= right_child.start:
                    yield from self._leaves(left, right, left_child, right_child)

    def _links(
        self, left: _Block, right: _Block, left_slice: slice, right_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = left.units[left_slice] @ right.units[right_slice].T
        candidates = np.flatnonzero(cosines >= self.threshold - _EPSILON)
        rows, columns = np.divmod(candidates, cosines.shape[1])
        rows = rows + left_slice.start
        columns = columns + right_slice.start
        cosines = cosines.ravel()[candidates]
        # Recompute borderline cosines from the original vectors so normalisation error cannot affect the match.
        for index in np.flatnonzero(cosines < self.threshold + _EPSILON):
            left_vec, right_vec = _rescale_vectors(
                np.stack([left.vectors[rows[index]], right.vectors[columns[index]]])
            )
            cosines[index] = (
                left_vec
                @ right_vec
                / math.sqrt((left_vec @ left_vec) * (right_vec @ right_vec))
            )
        is_match = (cosines >= self.threshold) & (
            (left is not right) | (rows < columns)
        )
        return rows[is_match], columns[is_match]

    def join_blocks(self, batches: Batches) -> Batches:
        """Join each pair of blocks and emit every matched vector's match count and local component root."""
        for pair in (pair for batch in batches for pair in batch.to_struct_array()):
            left = _Block(pair["left_block"], self.axes)
            right = (
                left
                if pair["left"] == pair["right"]
                else _Block(pair["right_block"], self.axes)
            )
            ids = np.concatenate([left.ids, right.ids])
            right_offset = 0 if left is right else len(left.ids)
            counts = np.zeros(len(ids), np.int64)
            labels = np.arange(len(ids))
            for leaf in self._leaves(
                left, right, slice(0, len(left.ids)), slice(0, len(right.ids))
            ):
                rows, columns = self._links(left, right, *leaf)
                if len(rows):
                    np.add.at(counts, rows, right.weights[columns])
                    np.add.at(counts, columns + right_offset, left.weights[rows])
                    labels = label_components(
                        len(ids), labels[rows], labels[columns + right_offset]
                    )[labels]
            yield pa.record_batch(
                {"id": ids, "links": counts, "parent": ids[labels]}
            ).filter(counts > 0)


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_ROWS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


@dataclass(frozen=True)
class GridJoin:
    """Self-join that matches vectors with a cosine similarity of at least `threshold`.

    The grid uses `dimensions` principal axes, fitted on about `sample_rows` vectors. These settings
    and `block_rows`, the minimum block size, affect only how the work is partitioned, never the result.
    """

    threshold: float = 0.9
    dimensions: int = 8
    block_rows: int = 4096
    sample_rows: int = 4096

    def _grid(self, vectors: DataFrame, num_vectors: int) -> _Grid:
        fraction = min(1.0, 1.25 * self.sample_rows / num_vectors)
        sample = (
            vectors.select("embedding")
            .sample(fraction, seed=0)
            .limit(self.sample_rows)
            .toArrow()
        )
        sample = (
            sample if len(sample) else vectors.select("embedding").limit(1).toArrow()
        )
        unit_vectors = _units(_to_matrix(sample["embedding"].combine_chunks()))
        axes = np.linalg.svd(
            unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
        ).Vh[: self.dimensions]
        return _Grid(np.ascontiguousarray(axes.T), self.threshold)

    def rows_per_block(self, num_vectors: int, embedding_dim: int) -> int:
        """Choose the block size. Blocks are shuffled once per pair, so doubling their size halves the shuffle."""
        return max(
            self.block_rows,
            min(
                math.ceil(num_vectors / _TARGET_BLOCKS),
                _BLOCK_COMPONENTS // embedding_dim,
            ),
        )

    def _linked(self, vectors: DataFrame, num_vectors: int, scratch: str) -> DataFrame:
        """Return `(id, links, parent)` rows per block pair for distinct vectors of the same dimension."""
        grid = self._grid(vectors, num_vectors)
        block_rows = self.rows_per_block(num_vectors, len(grid.axes))
        keyed = vectors.withColumn(
            "cell", map_values(vectors, col("embedding"), grid.sort_keys, "array<int>")
        )
        ranked = with_row_number(
            keyed, ["cell", "id"], "rank", start=0, within=scratch
        ).drop("cell")
        ranked = ranked.withColumn("interval", expr(f"rank div {block_rows}"))
        box_schema = ", ".join(
            f"{low} double, {high} double" for low, high in grid.bounds
        )
        schema = f"interval long, block struct<ids: binary, vectors: binary, weights: binary>, {box_schema}"
        blocks = MaterializedTable(
            map_groups(ranked, ["interval"], grid.block, schema), scratch
        ).rows
        pairs = MaterializedTable(
            grid.close_intervals(
                blocks.drop("block"), math.ceil(num_vectors / block_rows)
            ),
            scratch,
        ).rows
        for side in ("left", "right"):
            pairs = pairs.join(
                blocks.select("interval", "block").toDF(side, f"{side}_block"), side
            )
        return map_batches(pairs, grid.join_blocks, "id long, links long, parent long")

    def near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Return `n_links`, `component_id` and `kept` for each `vec_id` in `embeddings (vec_id, embedding)`.

        Cosine similarity is computed in double precision and the threshold is inclusive. `component_id`
        is the lowest `vec_id` in the connected component, and that vector is kept. Vectors that are null,
        empty or zero, or contain a null or non-finite value, never match; neither do vectors of different
        dimensions. Rows that share a `vec_id` are deduplicated to their maximum embedding. Null IDs produce
        one row with no matches or component. Other columns are ignored. Empty input returns an empty result.
        """
        is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
        embedding = col("embedding").cast(
            "array<float>" if is_float32 else "array<double>"
        )
        vectors = embeddings.groupBy(expr("bigint(vec_id) as vec_id")).agg(
            F.max(embedding).alias("embedding")
        )
        vectors = vectors.selectExpr(
            "vec_id", f"if({_VALID_VECTOR_FILTER}, embedding, null) as embedding"
        )
        with scratch_folder(embeddings.sparkSession) as scratch:
            vectors = MaterializedTable(vectors, scratch).rows
            by_embedding = vectors.dropna().groupBy("embedding")
            distinct = MaterializedTable(
                by_embedding.agg(
                    F.min("vec_id").alias("id"), count("*").alias("weight")
                ),
                scratch,
            ).rows
            exact_duplicates = distinct.filter("weight > 1")
            match_dfs = [
                exact_duplicates.selectExpr("id", "weight - 1 as links", "id as parent")
            ]
            for embedding_dim, num_vectors in (
                distinct.groupBy(size("embedding"))
                .count()
                .filter("count > 1")
                .collect()
            ):
                match_dfs.append(
                    self._linked(
                        distinct.filter(size("embedding") == embedding_dim),
                        num_vectors,
                        scratch,
                    )
                )
            matches = MaterializedTable(
                union_by_name(match_dfs)
                .groupBy("id", "parent")
                .agg(F.sum("links").alias("links")),
                scratch,
            ).rows
            components = find_connected_components(
                matches.filter("id != parent").selectExpr("id as node", "parent"),
                scratch,
            ).rows
            match_summary = matches.groupBy("id").agg(F.sum("links").alias("links"))
            match_summary = match_summary.join(
                components.toDF("id", "root"), "id", "left"
            )
            members = vectors.join(exact_duplicates, "embedding", "left").selectExpr(
                "vec_id", "coalesce(id, vec_id) as id"
            )
            result = skew_join(members, match_summary, "id", "left").selectExpr(
                "vec_id",
                "zeroifnull(links) as n_links",
                "coalesce(root, id) as component_id",
                "vec_id <=> coalesce(root, id) as kept",
            )
            return MaterializedTable(result).rows
