"""Run NumPy and Arrow code in Spark tasks on size-bounded slices of data."""

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.scratch import new_scratch_path

# Intermediate arrays are about 20x the size of the input text, so Arrow batches are split into smaller slices.
SLICE_SIZE = 2**21

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-worker cache shared across tasks, keyed by stage ID and then by (builder, argument).
_stage_cache: dict[int, dict] = {}


def _get_stage_cache() -> dict:
    """Return the current stage's cache. Workers are reused across stages, so evict any other stage's entries."""
    stage_id = TaskContext.get().stageId()
    if stage_id not in _stage_cache and _stage_cache and _stage_cache.popitem()[1]:
        gc.collect()
    return _stage_cache.setdefault(stage_id, {})


def get_or_build_cached(
    builder: Callable[[Hashable], Built], argument: Hashable
) -> Built:
    """Return `builder(argument)`, cached across a worker's tasks in the same stage."""
    cache = _get_stage_cache()
    if (builder, argument) not in cache:
        cache[builder, argument] = builder(argument)
    return cache[builder, argument]


@lru_cache(maxsize=1)
def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size unless it is already configured.

    Executors hold several off-heap copies of each batch, and those buffers are never released.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    root = Path(__file__).parents[1]
    if not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{root.name}_{uuid4().hex}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))


def spans(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return slices of about `slice_size` string bytes or list elements each. Individual values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1) // slice_size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds) if start < end)


def iter_text_slices(
    batches: Batches, slice_size: int = SLICE_SIZE
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield each batch slice with its `text` array, in which nulls are replaced with empty strings."""
    for batch in batches:
        for span in spans(batch["text"], slice_size):
            yield batch[span], batch["text"][span].cast(pa.string()).fill_null("")


def as_rows(batches: Batches, large_column: str) -> Iterator[dict]:
    for batch in batches:
        for span in spans(batch[large_column]):
            yield from batch[span].to_pylist()


def as_batches(rows: Iterable[dict], schema: pa.Schema, large_column: str) -> Batches:
    """Convert row dicts to record batches (the inverse of `as_rows`). Missing keys become null."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row.get(large_column) or b"") + 256
        if buffer_size >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable], schema: str | pa.Schema
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        _get_stage_cache()
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(
        process_partition,
        schema if isinstance(schema, str) else from_arrow_schema(schema),
    )


def map_values(
    rows: DataFrame,
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    dtype: str,
    slice_size=SLICE_SIZE,
) -> Column:
    """Apply `function` to `column` of `rows` and return a column of type `dtype`. No other column leaves the JVM."""

    def map_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(values[span]) for span in spans(values, slice_size)]
        )

    _prepare_session(rows.sparkSession)
    # Mark the UDF as nondeterministic so that a downstream filter does not evaluate it a second time.
    return arrow_udf(map_slices, dtype).asNondeterministic()(column)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.Array], pa.Array],
    dtype: str,
    slice_size=SLICE_SIZE,
) -> Column:
    """Apply `map_values` to the `text` column, treating nulls as empty strings."""
    texts = coalesce(col("text").cast("string"), lit(""))
    return map_values(
        rows,
        texts,
        lambda values: function(values.cast(pa.string())),
        dtype,
        slice_size,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by the integer columns `keys` and apply `function` to each group. The caller must bound group sizes.

    Unlike `applyInArrow`, this transfers many small groups in a single Arrow batch.
    """

    def process_groups(batches: Batches) -> Batches:
        pending_group = []
        for batch in batches:
            batch = pa.concat_batches([*pending_group, batch])
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            bounds = [
                0,
                *(
                    np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
                ).tolist(),
            ]
            if results := [
                function(batch[start:end]) for start, end in pairwise(bounds)
            ]:
                yield pa.concat_batches(results)
            pending_group = [batch[bounds[-1] :]]
        yield from map(function, pending_group)

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )
