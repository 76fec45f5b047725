"""Shuffle many small rows as a few compressed blocks, since Spark's per-row overhead would exceed the data."""

from collections.abc import Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronomart.llm.tasks import SLICE_SIZE, Batches
from chronomart.llm.words import mix64, sizes_to_offsets

SHUFFLE_BLOCK_SCHEMA = "share long, rows long, size long, content binary"
_MAX_BUFFER_BYTES = 8 * SLICE_SIZE


def _is_integer_type(data_type: pa.DataType) -> bool:
    return pa.types.is_integer(data_type)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and per-row byte offsets of an array of binary values or lists of longs."""
    if pa.types.is_nested(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return values.flatten().to_numpy().view(np.uint8), 8 * sizes_to_offsets(lengths)
    return np.frombuffer(values.buffers()[2], np.uint8), sizes_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy()
    )


def _pack_shuffle_blocks(
    batch: pa.RecordBatch, keys: Sequence[str], num_buckets: int
) -> pa.RecordBatch:
    hashes = np.zeros(len(batch), np.uint64)
    for key in keys:
        hashes = mix64(hashes ^ batch[key].to_numpy().astype(np.uint64))
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    columns = batch.take(np.argsort(bucket_ids, kind="stable")).columns
    varlen_buffers = [
        _get_bytes_and_offsets(column)
        for column in columns
        if not _is_integer_type(column.type)
    ]
    int_arrays = [
        column.to_numpy().astype(np.int64)
        for column in columns
        if _is_integer_type(column.type)
    ]
    # Group bytes by significance (byte stream split) so that the many zero bytes compress well.
    byte_planes = (
        np.column_stack(
            [*int_arrays, *(np.diff(offsets) for _, offsets in varlen_buffers)]
        )
        .view(np.uint8)
        .T
    )
    blocks = []
    for bucket_id, (start, end) in enumerate(
        pairwise(sizes_to_offsets(np.bincount(bucket_ids)).tolist())
    ):
        if start < end:
            parts = [
                byte_planes[:, start:end],
                *(
                    data[offsets[start] : offsets[end]]
                    for data, offsets in varlen_buffers
                ),
            ]
            content = b"".join(
                pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts
            )
            uncompressed_size = sum(part.size for part in parts)
            blocks.append(
                {
                    "share": bucket_id,
                    "rows": end - start,
                    "size": uncompressed_size,
                    "content": content,
                }
            )
    return pa.RecordBatch.from_pylist(blocks)


def pack(
    schema: pa.Schema, keys: Sequence[str], num_buckets: int, batches: Batches
) -> Batches:
    """Serialise the columns of `schema` into `SHUFFLE_BLOCK_SCHEMA` rows, hash-bucketed by the integer `keys`.

    Rows with equal keys get the same bucket id, stored in `share`. Columns must be non-null integers,
    binary values or lists of longs. Null binary values and lists are unpacked as empty.
    """
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch.select(schema.names))
        if sum(buffered.nbytes for buffered in buffered_batches) >= _MAX_BUFFER_BYTES:
            yield _pack_shuffle_blocks(
                pa.concat_batches(buffered_batches), keys, num_buckets
            )
            buffered_batches = []
    if any(map(len, buffered_batches)):
        yield _pack_shuffle_blocks(
            pa.concat_batches(buffered_batches), keys, num_buckets
        )


def _opened(blocks: Sequence[dict], schema: pa.Schema) -> pa.RecordBatch:
    int_cols = [field.name for field in schema if _is_integer_type(field.type)]
    int_chunks = []
    varlen_chunks = {name: [] for name in schema.names if name not in int_cols}
    for block in blocks:
        content = np.frombuffer(
            pa.decompress(block["content"], block["size"], "zstd"), np.uint8
        )
        start = 8 * len(schema) * block["rows"]
        int_chunks.append(
            content[:start].reshape(-1, block["rows"]).T.copy().view(np.int64)
        )
        for chunks, size in zip(
            varlen_chunks.values(),
            int_chunks[-1][:, len(int_cols) :].sum(axis=0).tolist(),
        ):
            chunks.append(content[start : (start := start + size)])
    columns = dict(zip([*int_cols, *varlen_chunks], np.concatenate(int_chunks).T))
    for name, chunks in varlen_chunks.items():
        data = np.concatenate(chunks)
        offsets = sizes_to_offsets(columns[name])
        if pa.types.is_nested(schema.field(name).type):
            columns[name] = pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))
        else:
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            columns[name] = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            )
    return pa.record_batch({name: columns[name] for name in schema.names})


def unpack_shuffle_blocks(schema: pa.Schema, batches: Batches) -> Batches:
    """Deserialise `SHUFFLE_BLOCK_SCHEMA` rows into one batch per bucket. Input must be sorted by `share`."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, bucket_blocks in groupby(blocks, lambda block: block["share"]):
        yield _opened(list(bucket_blocks), schema)
