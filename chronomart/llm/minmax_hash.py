"""Detect near-duplicate documents by min-max hashing of word shingles.

Each permutation gives two values: its minimum and its maximum over a document's shingles. Each value
matches between two documents with probability equal to their Jaccard similarity, and the two are
slightly anticorrelated, so half as many permutations give a signature with lower variance (Ji et al.,
"Min-Max Hash for Jaccard Similarity", 2013). One byte of each value is kept.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, unhex

from chronomart.llm.banding import (
    BAND_BITS,
    MAX_BANDS,
    pack_buckets,
    cluster_similar_items,
)
from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import map_texts
from chronomart.llm.words import (
    NOT_SPACE,
    Words,
    generate_hash_constants,
    distinct_per_row,
    mix64,
    sizes_to_offsets,
)
from chronomart.sources.scratch import scratch_folder

HashedText = tuple[np.ndarray, str]


@dataclass(frozen=True)
class MinMaxHash:
    """Match texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words; a text with fewer words is a single shingle. Words
    are split on ASCII whitespace, with A to Z lowercased. The default bands miss about one in a
    million pairs at a similarity of 0.8, and fewer above that.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    permutations_per_band: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.bands <= MAX_BANDS
            and 0 < 16 * self.permutations_per_band <= BAND_BITS
        ):
            raise ValueError(
                f"at most {MAX_BANDS} bands of at most {BAND_BITS // 16} permutations"
            )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(pc.ascii_lower(texts), NOT_SPACE)
        word_hashes = np.pad(words.hashes(), (0, self.shingle_words))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        offsets = sizes_to_offsets(shingle_counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            words.offsets[:-1] - offsets[:-1], shingle_counts
        )
        shingles = np.zeros(len(starts), np.uint64)
        for position in range(self.shingle_words):
            next_hashes = word_hashes[starts + position]
            next_hashes[offsets[:-1][(word_counts > 0) & (word_counts <= position)]] = 0
            shingles = mix64(shingles + next_hashes)
        return distinct_per_row(shingles, offsets)

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature: a (min, max) byte pair per permutation."""
        shingles, offsets = self._shingle_hashes(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hashes = shingles.astype(np.uint32)
        permutations = (
            generate_hash_constants(self.bands * self.permutations_per_band, self.seed)
            .view("<u4")
            .reshape(-1, 2)
        )
        extrema = np.zeros((len(permutations), 2, len(starts)), np.uint32)
        for (min_hashes, max_hashes), (multiplier, mask) in zip(
            extrema, permutations, strict=True
        ):
            permuted = hashes ^ mask
            permuted *= multiplier | 1
            min_hashes[:], max_hashes[:] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        signatures = np.zeros((len(texts), len(permutations), 2), np.uint8)
        signatures[sizes > 0] = (
            mix64(extrema.astype(np.uint64)).astype(np.uint8).transpose(2, 0, 1)
        )
        return sizes, signatures

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        sizes, signatures = self.signatures(texts)
        bands = np.zeros((len(texts), self.bands, 8), np.uint8)
        bands[:, :, : 2 * self.permutations_per_band] = signatures.reshape(
            len(texts), self.bands, -1
        )
        return pa.StructArray.from_arrays(
            [sizes, pack_buckets(bands.view("<u8")[:, :, 0])], ["n_shingles", "buckets"]
        )

    @cached_property
    def max_distance(self) -> int:
        """Hamming distance cutoff: five standard deviations above the mean for a pair at the threshold.

        Bytes of unequal values differ in 4 bits on average, with a variance of 2.
        """
        num_values = 2 * self.bands * self.permutations_per_band
        mismatch_rate = 1 - self.threshold
        variance = num_values * mismatch_rate * (2 + 16 * self.threshold)
        return math.ceil(4 * num_values * mismatch_rate + 5 * math.sqrt(variance))

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[position:]
                    for position in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def prepare(self, text: str) -> HashedText:
        return np.sort(np.fromiter(map(hash, self.shingles(text)), np.int64)), text

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def matches(self, left: HashedText, right: HashedText) -> bool:
        """Return whether two texts meet the Jaccard threshold.

        Hashes can only overestimate the overlap, so they act as a fast prefilter. The exact shingle
        sets confirm the match.
        """
        (left_hashes, left_text), (right_hashes, right_text) = left, right
        numerator, denominator = self._ratio
        min_overlap = -(
            -numerator
            * (len(left_hashes) + len(right_hashes))
            // (numerator + denominator)
        )
        return (
            min(len(left_hashes), len(right_hashes)) >= min_overlap
            and int(
                np.count_nonzero(
                    right_hashes.take(
                        right_hashes.searchsorted(left_hashes), mode="clip"
                    )
                    == left_hashes
                )
            )
            >= min_overlap
            and len(self.shingles(left_text) & self.shingles(right_text)) >= min_overlap
        )


def near_duplicates(
    docs: DataFrame, similarity: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the minimum `doc_id` reachable through verified matches, and that document is
    kept. Null texts, empty texts and texts without words have no shingles and match nothing. Texts are
    never truncated. Rows with the same `doc_id` are treated as one document and get the same result.
    A row with a null `doc_id` matches nothing, has a null component and is kept. Columns other than
    `doc_id` and `text` are ignored, and empty input gives an empty result.
    """
    sketch = map_texts(docs, similarity.sketch, "n_shingles long, buckets binary")
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    sketched = texts.select(
        "id", unhex(sha2("text", 256)).alias("digest"), sketch.alias("sketch")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        items = MaterializedTable(
            sketched.select("id", "digest", "sketch.*"), scratch
        ).rows

        def get_texts(ids: DataFrame) -> DataFrame:
            return texts.join(ids, "id", "left_semi").filter("text is not null")

        groups = cluster_similar_items(
            items.filter("n_shingles > 0 and id is not null"),
            get_texts,
            similarity,
            scratch,
        )
        results = items.join(groups, "id", "left").selectExpr(
            "id as doc_id",
            "n_shingles",
            "coalesce(group_id, id) as component_id",
            "group_id is null as kept",
        )
        return MaterializedTable(results).rows


def drop_near_duplicates(
    docs: DataFrame, similarity: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns."""
    duplicate_ids = MaterializedTable(
        near_duplicates(docs, similarity).filter("not kept").select("doc_id")
    ).for_lookup()
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
