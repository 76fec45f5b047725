"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are hashed to a vector and projected to a few dimensions. Documents are
range-partitioned and sorted by their Hilbert curve index in that space, then concatenated and split
into fixed-length sequences. Only the final sequence can need padding.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import (
    Batches,
    map_batches,
    get_or_build_cached,
    spans,
    iter_text_slices,
)
from chronomart.llm.words import (
    WordEncoder,
    as_binary,
    generate_hash_constants,
    expand_words,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from chronomart.sources.scratch import scratch_folder

DIMENSIONS = 6
_BITS_PER_DIMENSION = 63 // DIMENSIONS

# If word-by-word encoding gives the same ids for this text, the tokenizer ignores whitespace and initial capitals.
_PROBE_TEXT = " The  qUick, Brown\tfox's 42.\n\nÉtés!, ok.\r\nA b́ ́c end "


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of `bits`-bit coordinates.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _compute_document_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Sum each document's random token projections and return the Hilbert index of the normalised vector."""
    sums = np.column_stack(
        [
            np.add.reduceat(axis.take(ids), offsets[:-1], dtype=np.int64)
            for axis in projection
        ]
    )
    unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1)
    return hilbert_keys(
        np.rint((unit_vectors + 1) / 2 * (2**_BITS_PER_DIMENSION - 1)),
        _BITS_PER_DIMENSION,
    )


def _normalise_words(words: pa.Array) -> pa.ListArray:
    """Lowercase ASCII alphabetic words, and split a trailing comma or period off any alphabetic word."""
    stripped = pc.ascii_rtrim(words, ".,")
    should_split = pc.and_(
        pc.utf8_is_alpha(stripped),
        pc.equal(stripped, pc.utf8_slice_codeunits(words, 0, -1)),
    )
    spaced = pc.if_else(
        should_split,
        pc.binary_join_element_wise(stripped, pc.utf8_slice_codeunits(words, -1), " "),
        words,
    )
    return pc.split_pattern(
        pc.if_else(pc.ascii_is_alpha(stripped), pc.ascii_lower(spaced), spaced), " "
    )


def _load(definition: str) -> tuple[Callable[[pa.Array], pa.ListArray], int]:
    """Load a tokenizer from its JSON definition and return a batch encoder and the vocabulary size."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str, tokenize=tokenizer.model.tokenize) -> list[int]:
        """Skip normalisation and pre-tokenization for ASCII alphabetic words; they cost more than the merges."""
        return (
            [token.id for token in tokenize(word)]
            if word.isascii() and word.isalpha()
            else encode(word)
        )

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))

    def encode_by_word(
        texts: pa.Array, word_encoder=WordEncoder(encode_word)
    ) -> pa.ListArray:
        return expand_words(
            pc.ascii_split_whitespace(texts),
            lambda words: expand_words(_normalise_words(words), word_encoder),
        )

    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_full_texts(probe)
        else encode_full_texts
    ), tokenizer.get_vocab_size()


def _tokenise(definition: str, end_id: int, batches: Batches) -> Batches:
    encode, vocab_size = get_or_build_cached(_load, definition)
    vocab_size = max(vocab_size, end_id + 1)
    projection = (
        generate_hash_constants(vocab_size)
        .view(np.int8)
        .reshape(vocab_size, 8)
        .T[:DIMENSIONS]
        .astype(np.int64)
    )
    for docs, texts in iter_text_slices(batches):
        encoded = encode(texts)
        offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
        ids = np.insert(
            encoded.flatten()
            .to_numpy()
            .astype("<u2" if vocab_size <= 2**16 else "<u4"),
            offsets[1:],
            end_id,
        )
        offsets += np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "curve_key": _compute_document_keys(ids, offsets, projection),
                "doc_tokens": np.diff(offsets),
                "ids": as_binary(ids, offsets),
            }
        )


def _add_running_total(batches: Batches) -> Batches:
    running_total = 0
    for batch in batches:
        end_offsets = running_total + np.cumsum(batch["doc_tokens"].to_numpy())
        yield batch.append_column("end", pa.array(end_offsets))
        running_total = end_offsets[-1]


def _compute_token_offsets(tokens: DataFrame) -> MaterializedTable:
    """Return `(row, position)`, each document's token offset in Hilbert order. The sort excludes `ids`."""
    sort_cols = ["curve_key", "doc_id", "row"]
    sorted_docs = (
        tokens.select(*sort_cols, "doc_tokens")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    running_totals = map_batches(
        sorted_docs.select("row", "doc_tokens"),
        _add_running_total,
        "row long, doc_tokens long, end long",
    )
    with scratch_folder(tokens.sparkSession) as scratch:
        running_totals = MaterializedTable(
            running_totals.withColumn("range", spark_partition_id()), scratch
        ).rows
        totals = dict(running_totals.groupBy("range").max("end").collect())
        partition_offsets = sizes_to_offsets(
            np.array([totals.get(index, 0) for index in range(max(totals, default=0))])
        )
        offset_expr = (
            f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[range]"
        )
        return MaterializedTable(
            running_totals.selectExpr(
                "row", f"{offset_expr} + end - doc_tokens as position"
            )
        )


def _split_at_sequence_boundaries(length: int, batches: Batches) -> Batches:
    for docs in (batch[span] for batch in batches for span in spans(batch["ids"])):
        positions = docs["position"].to_numpy()
        sizes = docs["doc_tokens"].to_numpy()
        piece_offsets = sizes_to_offsets(
            (positions + sizes - 1) // length - positions // length + 1
        )
        doc_indices = offsets_to_row_indices(piece_offsets)
        sequence_ids = (
            positions[doc_indices] // length
            + np.arange(len(doc_indices))
            - piece_offsets[doc_indices]
        )
        starts = np.maximum(sequence_ids * length, positions[doc_indices])
        lengths = (
            np.minimum((sequence_ids + 1) * length, (positions + sizes)[doc_indices])
            - starts
        )
        id_bytes = b"".join(docs["ids"].to_pylist())
        ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // sizes.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts - positions[doc_indices],
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "sequence_id": sequence_ids,
                "offset": starts % length,
                "curve_key": docs["curve_key"].take(doc_indices),
                "ids": as_binary(ids, sizes_to_offsets(lengths)),
            }
        )


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Pack `docs (doc_id, text)` into sequences of `length` tokens and return one row per document piece.

    Each text is encoded in full with the `tokenizers` file, terminated with `end_id` and split into
    pieces at sequence boundaries. A piece has `doc_id`, `start` and `length` within the document,
    `doc_tokens`, `sequence_id`, `offset` within the sequence, `curve_key`, and `ids` as little-endian
    unsigned 32-bit integers.

    Null and empty texts encode to just `end_id`, and long texts span multiple sequences. Ties on the
    curve key are broken by `doc_id`, which also avoids partition skew from heavily duplicated texts.
    Every row is packed, including duplicates and rows with a null `doc_id`. Other columns are
    ignored, and empty input returns an empty result.
    """
    tokenised = map_batches(
        docs.selectExpr("bigint(doc_id) as doc_id", "string(text) as text"),
        partial(_tokenise, Path(tokenizer_file).read_text("utf-8"), end_id),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )
    tokens = MaterializedTable(
        tokenised.withColumn("row", monotonically_increasing_id())
    ).rows
    return map_batches(
        tokens.join(_compute_token_offsets(tokens).for_lookup(), "row"),
        partial(_split_at_sequence_boundaries, length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "curve_key long, ids binary",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Concatenate the pieces from `pack` into rows of `sequence_id`, `ids`, `n_tokens`, `doc_ids` and `offsets`.

    A short sequence is padded to `length`, unless its own length is a power of two.
    """
    grouped_pieces = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length).cast("int")
    )
    return grouped_pieces.select(
        "sequence_id",
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
