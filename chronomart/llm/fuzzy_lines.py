"""Exact and fuzzy line-level deduplication across a corpus.

Each line is normalised to lower-case words and fingerprinted with a SimHash of its word set. The
fingerprint is split into blocks; by the pigeonhole principle, two fingerprints whose Hamming distance
is less than the number of blocks share at least one block (Manku et al., "Detecting Near-Duplicates
for Web Crawling", 2007). Blocks alone miss short or heavily edited lines, so each line also gets
MinHash keys from its character shingles. Candidate pairs that share a block or a MinHash key are
verified by edit distance, and the first occurrence in each connected component is kept.

The SimHash weights are heavy-tailed, as in Li et al., "Sign Cauchy Projections and Chi-Square Kernel"
(2013). A small edit then flips about half as many bits as it would with weights of +1 or -1.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    transform,
    when,
)

from chronomart.llm.banding import BAND_BITS, MAX_BANDS
from chronomart.llm.edit_distances import edit_distance
from chronomart.llm.line_groups import KeyFunction, cluster_similar_lines
from chronomart.llm.tables import (
    MaterializedTable,
    shuffles_released,
    make_temp_column_name,
)
from chronomart.llm.tasks import Batches, map_batches, iter_text_slices
from chronomart.llm.words import (
    ALPHANUMERIC,
    Words,
    generate_hash_constants,
    distinct_per_row,
    fold_case,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from chronomart.operators.skew import skew_join
from chronomart.sources.scratch import scratch_folder

_PUNCTUATION_TO_SPACES = bytes(
    code if ALPHANUMERIC[code] or code == ord("\n") else ord(" ") for code in range(256)
)
_PROJECTION_ROWS = 2**18
_MAX_WEIGHT = 511
_MAX_INT16_TERMS = 2**15 // (_MAX_WEIGHT + 1)
_MAX_SHINGLE_LENGTH = 20
_EMPTY_BIN = np.uint64(2**64 - 1)


@lru_cache(maxsize=2)
def _build_projection_table(bits: int, seed: int) -> np.ndarray:
    """Build a table of randomly signed Pareto weights. Rows are overlapping windows so that it fits in cache."""
    draws = generate_hash_constants(_PROJECTION_ROWS + bits, seed)
    magnitudes = np.ceil((((draws >> 11) + 1) / 2**53) ** (-1 / 0.7)).clip(
        max=_MAX_WEIGHT
    )
    return np.lib.stride_tricks.sliding_window_view(
        np.where(draws & 1, magnitudes, -magnitudes).astype(np.int16), bits
    )


def _group_rows_by_length(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and element indices (one column per row) for each distinct row length."""
    sizes = np.diff(offsets)
    order = np.argsort(sizes)
    sizes, starts, positions = (
        sizes[order],
        offsets[order],
        np.arange(sizes.max())[:, None],
    )
    for start, end in pairwise(
        np.flatnonzero(np.diff(sizes, prepend=-1, append=-1)).tolist()
    ):
        yield order[start:end], positions[: sizes[start]] + starts[start:end]


def _compute_shingle_minhashes(
    chars: np.ndarray, offsets: np.ndarray, length: int, num_bins: int, salt: np.uint64
) -> np.ndarray:
    """Hash each row's shingles of `length` characters into bins and return the minimum hash per bin.

    See Li et al., "One Permutation Hashing" (2012).
    """
    start, size = offsets[0], offsets[-1] - offsets[0]
    # Read an eight-character window at every position.
    windows = np.ndarray(size + length, "<u8", chars, start, strides=1).copy()
    hashes = salt
    for offset in range(0, length, 8):
        window = windows[offset : offset + size]
        excess = offset + 8 - length
        hashes = mix64(hashes ^ (window << 8 * excess if excess > 0 else window))
    bin_indices = (hashes >> 32).view(np.int64)
    bin_indices *= num_bins
    bin_indices >>= 32
    bin_indices += np.repeat(np.arange(len(offsets) - 1) * num_bins, np.diff(offsets))
    hashes[
        np.maximum(offsets[1:, None] - np.arange(1, length), offsets[:-1, None]) - start
    ] = _EMPTY_BIN
    minhashes = np.full((len(offsets) - 1) * num_bins, _EMPTY_BIN)
    np.minimum.at(minhashes, bin_indices, hashes)
    return minhashes.reshape(-1, num_bins)


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both strings, which preserves their edit distance."""
    prefix_length = _common_prefix_length(left, right)
    suffix_length = _common_prefix_length(
        left[prefix_length:][::-1], right[prefix_length:][::-1]
    )
    return (
        left[prefix_length : len(left) - suffix_length],
        right[prefix_length : len(right) - suffix_length],
    )


def _edit_distance_upper_bound(
    left: str, right: str, anchor_length: int = 8, lookahead: int = 64
) -> int:
    """Return an upper bound on edit distance by realigning at the nearest shared anchor after each mismatch."""
    edits = 0
    while True:
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:]
        right = right[prefix_length:]
        for left_pos in range(min(lookahead, len(left) - anchor_length + 1)):
            if (
                right_pos := right.find(
                    left[left_pos : left_pos + anchor_length],
                    0,
                    lookahead + anchor_length,
                )
            ) >= 0:
                break
        else:
            return edits + max(len(left), len(right))
        edits += max(left_pos, right_pos)
        left, right = left[left_pos:], right[right_pos:]


def _passes_segment_filter(
    left: str, right: str, max_edits: int, segment_length: int = 4
) -> bool:
    """Check a cheap necessary condition for an edit distance of at most `max_edits`.

    Each edit changes at most one segment of `left` and shifts the others by at most one position.
    """
    misses = 0
    for start in range(0, len(left) - segment_length + 1, segment_length):
        misses += (
            right.find(
                left[start : start + segment_length],
                max(0, start - max_edits),
                start + segment_length + max_edits,
            )
            < 0
        )
        if misses > max_edits:
            return False
    return True


@dataclass(frozen=True)
class FuzzyLineSimilarity:
    """Match lines that share a SimHash block or MinHash key and have an edit similarity of at least `threshold`.

    Edit similarity is `1 - edit distance / length of the longer line`. Every pair that shares a key
    is compared, but candidate generation is probabilistic. Recall is near perfect for word-level
    substitutions, insertions and deletions. Character edits spread across a line leave few or no
    shingles intact, so such pairs can be missed. `runs` is the size of each of a line's two MinHash
    signatures.
    """

    threshold: float = 0.85
    blocks: int = 12
    block_bits: int = 28
    seed: int = 0
    runs: int = 26

    def __post_init__(self):
        if not (
            0 < self.blocks <= MAX_BANDS
            and 0 < self.block_bits <= BAND_BITS
            and 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"at most {MAX_BANDS} blocks of at most {BAND_BITS} bits, and a threshold in (0, 1]"
            )
        if not 0 < 2 * self.runs <= MAX_BANDS - self.blocks:
            raise ValueError(
                f"at least one run, and at most {MAX_BANDS} keys from the blocks and both samples"
            )

    @property
    def max_distance(self) -> int:
        """The Hamming distance limit. It covers all key bits because a few edits can change every word of a line."""
        return self.blocks * self.block_bits + 2 * self.runs * BAND_BITS

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return the signed weight that each hashed feature contributes to each SimHash bit."""
        return _build_projection_table(self.blocks * self.block_bits, self.seed)[
            (features % _PROJECTION_ROWS).view(np.int64)
        ]

    def fingerprints(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each row's SimHash blocks. Each bit is the sign of the summed feature weights."""
        signs = np.empty((len(offsets) - 1, self.blocks * self.block_bits), bool)
        for rows, feature_indices in _group_rows_by_length(offsets):
            row_features = features[feature_indices]
            weight_sums = np.add.reduce(
                self.votes(row_features[:_MAX_INT16_TERMS]), dtype=np.int16
            )
            for start in range(_MAX_INT16_TERMS, len(row_features), _MAX_INT16_TERMS):
                chunk_sums = np.add.reduce(
                    self.votes(row_features[start : start + _MAX_INT16_TERMS]),
                    dtype=np.int16,
                )
                weight_sums = np.add(weight_sums, chunk_sums, dtype=np.int32)
            signs[rows] = weight_sums > 0
        bits = np.zeros((len(signs), self.blocks, 64), bool)
        bits[:, :, : self.block_bits] = signs.reshape(len(signs), self.blocks, -1)
        return np.packbits(bits, bitorder="little").view("<u8").reshape(-1, self.blocks)

    def run_length(self, line_length: float) -> int:
        """Choose a shingle length somewhat below the expected length of the longest unedited substring.

        The estimate assumes that the allowed edits occur at random positions.
        """
        unedited_length = math.log1p((1 - self.threshold) * line_length) / -math.log(
            self.threshold
        )
        return min(
            round(max(1, unedited_length * 2 / 3, unedited_length - 3)),
            _MAX_SHINGLE_LENGTH,
        )

    def run_keys(
        self,
        lines: list[str],
        digests: np.ndarray,
        signature_ids: Sequence[int] = (0, 1),
    ) -> np.ndarray:
        """Compute one or both MinHash signatures of each normalised line, filling empty bins with its digest.

        Only lines in the same length bucket share keys. The two signatures use staggered buckets, wide
        enough that any two matching lines fall in the same bucket for at least one signature.
        """
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        order = np.argsort(sizes)
        encoded = np.frombuffer(
            f" {'  '.join([lines[row] for row in order.tolist()])} ".encode(
                "utf-32-le"
            ),
            np.uint8,
        )
        # Use one byte per character so that shingles have the same length in every Unicode script.
        chars = np.pad(encoded[::4] ^ encoded[1::4], (0, _MAX_SHINGLE_LENGTH + 7))
        offsets = sizes_to_offsets(sizes[order] + 2)
        base = max(math.sqrt(2), 1 / self.threshold)
        levels = (np.log(sizes[order]) / math.log(base)).astype(np.int64)
        keys = np.full((len(lines), 2, self.runs), _EMPTY_BIN)
        for level, salt in enumerate(
            generate_hash_constants(levels[-1] + 2, self.seed)
        ):
            start, end = np.searchsorted(levels, [level - 1, level + 1])
            # Skip buckets whose lines are too short to allow an edit: they can only match exactly.
            if (
                start < end
                and level % 2 in signature_ids
                and (1 - self.threshold) * base ** (level + 1) >= 1
            ):
                shingle_length = self.run_length(base**level)
                bucket_offsets = offsets[start : end + 1]
                keys[order[start:end], level % 2] = _compute_shingle_minhashes(
                    chars, bucket_offsets, shingle_length, self.runs, salt
                )
        keys = keys[:, signature_ids].reshape(len(lines), -1)
        return np.where(keys == _EMPTY_BIN, digests[:, None], keys) & 2**BAND_BITS - 1

    def _block_keys(self, lines: pa.Array, digests: np.ndarray) -> np.ndarray:
        words = Words(lines, ALPHANUMERIC)
        return self.fingerprints(
            *distinct_per_row(mix64(words.hashes()), words.offsets)
        )

    def _sample_keys(
        self, signature_ids: Sequence[int], lines: pa.Array, digests: np.ndarray
    ) -> np.ndarray:
        return self.run_keys(
            lines.to_numpy(zero_copy_only=False).tolist(), digests, signature_ids
        )

    def keys(self, lines: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return the SimHash blocks and MinHash keys of each normalised line."""
        return np.hstack(
            [
                self._block_keys(lines, digests),
                self._sample_keys((0, 1), lines, digests),
            ]
        )

    def key_sets(self) -> dict[int, KeyFunction]:
        """Return the key functions for the SimHash blocks and each MinHash signature, by column offset in `keys`."""
        minhash_functions = {
            self.blocks + i * self.runs: partial(self._sample_keys, [i]) for i in (0, 1)
        }
        return {0: self._block_keys} | minhash_functions

    def allowed_edits(self, lengths: np.ndarray | int) -> np.ndarray | float:
        """Return the maximum edit distance for a match, given the length of the longer line."""
        return ((1 - self.threshold) * lengths + 1e-9) // 1

    def matches(self, left: str, right: str) -> bool:
        max_edits = int(self.allowed_edits(max(len(left), len(right))))
        if abs(len(left) - len(right)) > max_edits:
            return False
        if _edit_distance_upper_bound(left, right) <= max_edits:
            return True
        left, right = _strip_common_affixes(left, right)
        # Trimming equal-length suffixes never increases edit distance, so prefixes can reject unrelated lines early.
        suffix_length = min(len(left), len(right)) - (
            2 * max_edits - abs(len(left) - len(right))
        )
        return _passes_segment_filter(left, right, max_edits) and all(
            edit_distance(left[: len(left) - trim], right[: len(right) - trim])
            <= max_edits
            for trim in ((suffix_length, 0) if suffix_length > 0 else (0,))
        )


def _split_and_normalize_lines(batches: Batches) -> Batches:
    """Emit one row per line that contains words, normalised to lower-case words separated by single spaces."""
    for docs, texts in iter_text_slices(batches, 2**19):
        terminated_texts = (
            pc.binary_join_element_wise(fold_case(texts), "", "\n")
            .cast(pa.binary())
            .to_pylist()
        )
        doc_offsets = sizes_to_offsets([text.count(b"\n") for text in terminated_texts])
        encoded = np.frombuffer(
            b"".join(terminated_texts).translate(_PUNCTUATION_TO_SPACES), np.uint8
        )
        encoded = encoded[(encoded != ord(" ")) | np.roll(encoded > ord(" "), 1)]
        lines = pc.ascii_rtrim(
            pa.array(encoded.tobytes().split(b"\n"), pa.binary()).view(pa.string()), " "
        )
        sizes = pc.utf8_length(lines).to_numpy()
        nonempty_indices = np.flatnonzero(sizes)
        doc_indices = offsets_to_row_indices(doc_offsets)[nonempty_indices]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "text_hash": docs["text_hash"].take(doc_indices),
                "line": (nonempty_indices - doc_offsets[doc_indices]).astype(np.int32),
                "size": sizes[nonempty_indices],
                "text": lines.take(nonempty_indices),
            }
        )


def _match_duplicate_lines(
    docs: DataFrame, similarity: FuzzyLineSimilarity, scratch: str
) -> DataFrame:
    # The text hash distinguishes rows that share a doc_id.
    texts = docs.selectExpr(
        "bigint(doc_id) as doc_id", "hash(text) as text_hash", "string(text) as text"
    )
    schema = "doc_id long, text_hash int, line int, size int, text string"
    normalized = map_batches(
        texts.filter("doc_id is not null"), _split_and_normalize_lines, schema
    )
    lines = MaterializedTable(
        normalized.withColumn("id", monotonically_increasing_id()), scratch
    )
    locations = lines.rows.select("id", "doc_id", "text_hash", "line")
    duplicates = cluster_similar_lines(lines, similarity, scratch)
    members = duplicates.union(
        duplicates.selectExpr("group_id as id", "group_id").distinct()
    )
    grouped = MaterializedTable(
        locations.join(MaterializedTable(members, scratch).for_lookup(), "id"), scratch
    ).rows
    location = struct("doc_id", "text_hash", "line")
    first_occurrences = grouped.groupBy("group_id").agg(F.min(location).alias("kept"))
    return skew_join(grouped, first_occurrences, "group_id").filter(
        location != col("kept")
    )


def find_duplicate_lines(
    docs: DataFrame, similarity: FuzzyLineSimilarity = FuzzyLineSimilarity()
) -> DataFrame:
    """Return the lines that `dedup_lines` removes: `doc_id`, `line` (zero-based), `kept_doc_id` and `kept_line`."""
    with scratch_folder(docs.sparkSession) as scratch, shuffles_released(
        docs.sparkSession
    ):
        duplicates = _match_duplicate_lines(docs, similarity, scratch)
        return MaterializedTable(
            duplicates.selectExpr(
                "doc_id", "line", "kept.doc_id as kept_doc_id", "kept.line as kept_line"
            )
        ).rows


def dedup_lines(
    docs: DataFrame,
    similarity: FuzzyLineSimilarity = FuzzyLineSimilarity(),
    count_column: str = "n_removed",
) -> DataFrame:
    """Return all rows of `docs` with duplicate lines removed from `text` and counted in `count_column`.

    Lines are split on line feeds and compared in full, regardless of length. Each duplicate group keeps
    its first occurrence in the document with the lowest `doc_id`. Lines without letters or digits are
    always kept. Null or empty texts and rows with a null `doc_id` are returned unchanged. Rows with the
    same `doc_id` and `text` are treated as one document and get the same result. Other columns pass
    through, except `count_column`, which is overwritten. Empty input returns an empty result.
    """
    doc_id_col = make_temp_column_name()
    text_hash_col = make_temp_column_name()
    removed_col = make_temp_column_name()
    with scratch_folder(docs.sparkSession) as scratch, shuffles_released(
        docs.sparkSession
    ):
        by_document = _match_duplicate_lines(docs, similarity, scratch).groupBy(
            "doc_id", "text_hash"
        )
        removed = MaterializedTable(
            by_document.agg(collect_set("line")).toDF(
                doc_id_col, text_hash_col, removed_col
            )
        )
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        F.hash("text") == col(text_hash_col)
    )

    def join_remaining_lines(lines):
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_col
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Pass the lines through `transform` so the text is split once rather than once per line.
    deduplicated_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    output_columns = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        count_column: coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return (
        docs.join(removed.for_lookup(), join_condition, "left")
        .withColumns(output_columns)
        .drop(doc_id_col, text_hash_col, removed_col)
    )
