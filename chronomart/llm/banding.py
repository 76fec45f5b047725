"""Cluster verified near duplicates using LSH banding, without enumerating every pair in a bucket.

Two items are candidates if they share a band and their signatures are close. The groups are the same
as those from verifying every candidate pair, but are computed in four cheaper steps:

1. Deduplicate exact copies, keeping one representative.
2. Compare each bucket member with the bucket's leader (its minimum id). This takes linear time and
   resolves the typical large bucket, whose members are all near duplicates.
3. Split buckets that still span multiple groups into bounded-size tiles, distributed across tasks.
   Tiles first compare signatures only, and consider each pair only in its first shared band.
4. Join the unresolved members with their texts and verify them within their tiles. Each tile skips
   pairs it has already connected and returns a spanning forest.
"""

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import islice
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    sqrt,
    struct,
    xxhash64,
)

from chronomart.llm.grouping import EDGE_SCHEMA, find_connected_components
from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import Batches, map_batches, map_groups, spans
from chronomart.llm.words import as_binary, mix64
from chronomart.operators.skew import skew_join

# A bucket key holds the band value in its low bits and the band index in the bits above.
BAND_BITS = 56
MAX_BANDS = 2 ** (63 - BAND_BITS)
TILE_SIDE = 256
_ITEMS_PER_PARTITION = 25_000
_ENTRY_DTYPE = np.dtype([("bucket", "i8"), ("leader", "i8"), ("is_shared", "?")])


class Similarity(Protocol):
    """Exact similarity check used to verify candidates found by signature."""

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""

    def prepare(self, text: str) -> Any:
        """Convert a text to the representation that `matches` expects."""

    def matches(self, left: Any, right: Any) -> bool: ...


def pack_buckets(bands: np.ndarray) -> pa.Array:
    """Pack each row of unsigned band values into a binary value of 64-bit bucket keys."""
    num_rows, num_bands = bands.shape
    buckets = bands | (np.arange(num_bands, dtype=np.uint64) << BAND_BITS)
    return as_binary(buckets.ravel(), np.arange(num_rows + 1) * num_bands)


def _unpack_buckets(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), np.int64
    ).reshape(len(packed), -1)


def _explode_buckets(items: pa.RecordBatch) -> pa.RecordBatch:
    buckets = _unpack_buckets(items["buckets"])
    return pa.record_batch(
        {"bucket": buckets.ravel(), "id": np.repeat(items["id"], buckets.shape[1])}
    )


def cluster_similar_items(
    items: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    scratch: str,
) -> DataFrame:
    """Return `(id, group_id)` for each item except its group's minimum id, which is used as `group_id`.

    `items` is a materialized table of `id`, `digest` and `buckets`; rows with the same `digest` and
    `buckets` are exact duplicates. `load_texts` maps a DataFrame of distinct `id` values to one of
    `id` and `text`. The returned DataFrame reads from `scratch`.
    """
    copy_counts = items.groupBy("digest", "buckets").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    deduplicated = MaterializedTable(copy_counts, scratch)
    followers = MaterializedTable(_get_bucket_followers(deduplicated, scratch), scratch)
    colliding_items = deduplicated.rows.join(
        followers.ids_for_lookup("id", "leader"), "id"
    )
    signatures = MaterializedTable(
        colliding_items.select("id", "buckets"), scratch
    ).rows

    pairs = MaterializedTable(
        _filter_leader_candidates(followers.rows, signatures, similarity), scratch
    )
    texts = MaterializedTable(
        load_texts(pairs.ids_for_lookup("id", "leader")).distinct(), scratch
    ).rows
    groups = find_connected_components(
        _get_exact_duplicate_edges(items, deduplicated.rows).union(
            _build_leader_edges(pairs.rows, texts, similarity)
        ),
        scratch,
    )

    tiles = build_unresolved_tiles(followers.rows, groups, signatures)
    candidates = map_groups(
        tiles,
        TILE_KEYS,
        partial(_select_candidate_rows, similarity),
        tiles.schema.toDDL(),
    )
    unresolved = MaterializedTable(candidates, scratch)
    if unresolved.count:
        tiles = unresolved.rows.join(
            load_texts(unresolved.ids_for_lookup("id")).distinct(), "id"
        )
        spanning_edges = map_groups(
            tiles, TILE_KEYS, partial(_build_spanning_edges, similarity), EDGE_SCHEMA
        )
        groups = find_connected_components(groups.rows.union(spanning_edges), scratch)
    return groups.rows.toDF("id", "group_id")


def _get_exact_duplicate_edges(items: DataFrame, deduplicated: DataFrame) -> DataFrame:
    join_keys = ["digest", xxhash64("buckets").alias("signature")]
    representatives = deduplicated.filter("copies > 1").select(
        *join_keys, col("id").alias("parent")
    )
    duplicates = items.select(*join_keys, col("id").alias("node")).join(
        representatives, ["digest", "signature"]
    )
    return duplicates.filter("node != parent").select("node", "parent")


def _merge_bucket_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge entries by bucket and return them with their bucket hashes, sorted by hash."""
    hashes = mix64(entries["bucket"].view(np.uint64))
    order = np.argsort(hashes)
    hashes = hashes[order]
    entries = entries.take(order)
    bucket_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    merged = entries.take(bucket_starts)
    merged["leader"] = np.minimum.reduceat(entries["leader"], bucket_starts)
    merged["is_shared"] |= np.diff(bucket_starts, append=len(entries)) > 1
    return merged, hashes[bucket_starts]


def _partition_entries(shares: int, batches: Batches) -> Batches:
    """Hash-partition bucket entries into `shares` partitions.

    Most buckets have a single member, so entries are shuffled as packed binary instead of one row each.
    """
    while chunk := list(islice(batches, 4)):
        members = _explode_buckets(pa.concat_batches(chunk))
        entries = np.zeros(len(members), _ENTRY_DTYPE)
        entries["bucket"], entries["leader"] = members["bucket"], members["id"]
        entries, hashes = _merge_bucket_entries(entries)
        partition_ids, starts = np.unique(
            (hashes >> 32).view(np.int64) * shares >> 32, return_index=True
        )
        yield pa.record_batch(
            {
                "share": partition_ids,
                "entries": [p.tobytes() for p in np.split(entries, starts[1:])],
            }
        )


def _get_bucket_leaders(share: pa.RecordBatch) -> pa.RecordBatch:
    entries, _ = _merge_bucket_entries(
        np.frombuffer(b"".join(share["entries"].to_pylist()), _ENTRY_DTYPE)
    )
    return pa.record_batch(
        {name: entries[name][entries["is_shared"]] for name in ("bucket", "leader")}
    )


def _get_bucket_followers(deduplicated: MaterializedTable, scratch: str) -> DataFrame:
    """Return `(bucket, id, leader)` for every bucket member except the leader (the minimum id)."""
    signatures = deduplicated.rows.select("id", "buckets")
    partitioner = partial(
        _partition_entries, 1 + deduplicated.count // _ITEMS_PER_PARTITION
    )
    packed = map_batches(signatures, partitioner, "share long, entries binary")
    leaders = MaterializedTable(
        map_groups(packed, ["share"], _get_bucket_leaders, "bucket long, leader long"),
        scratch,
    )
    members = map_batches(
        signatures, partial(map, _explode_buckets), "bucket long, id long"
    )
    return members.join(leaders.for_lookup(), "bucket").filter("id != leader")


def _filter_leader_candidates(
    followers: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    def filter_by_hamming_distance(batches: Batches) -> Batches:
        for batch in batches:
            bit_diffs = np.bitwise_count(
                _unpack_buckets(batch["buckets"])
                ^ _unpack_buckets(batch["leader_buckets"])
            )
            yield batch.select(["id", "leader"]).filter(
                bit_diffs.sum(axis=1) <= similarity.max_distance
            )

    pairs = (
        followers.select("id", "leader")
        .distinct()
        .join(signatures.toDF("leader", "leader_buckets"), "leader")
    )
    return map_batches(
        pairs.join(signatures, "id"), filter_by_hamming_distance, "id long, leader long"
    )


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `text` and `leader_text`, salting the join with about sqrt(n) values for a leader with n followers.

    An unsalted join would make one task write the leader's text n times, and adaptive query execution
    would not split that partition because it only sees the small input size of the pairs.
    """
    salt_counts = pairs.groupBy("leader").agg(floor(sqrt(count("*"))).alias("lanes"))
    salted = skew_join(pairs, salt_counts, "leader").selectExpr(
        "id", "leader", "pmod(xxhash64(id), lanes) as lane"
    )
    leaders = salt_counts.join(texts.toDF("leader", "leader_text"), "leader")
    leaders = leaders.selectExpr(
        "leader", "leader_text", "explode(sequence(0, lanes - 1)) as lane"
    )
    return salted.join(texts, "id").join(leaders, ["leader", "lane"])


def _build_leader_edges(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        prepare = lru_cache(maxsize=32)(similarity.prepare)
        for batch in batches:
            for span in spans(batch["text"]):
                text_pairs = zip(
                    batch["text"][span].to_pylist(),
                    batch["leader_text"][span].to_pylist(),
                    strict=True,
                )
                is_match = [
                    similarity.matches(prepare(text), prepare(leader_text))
                    for text, leader_text in text_pairs
                ]
                yield pa.record_batch(
                    {"node": batch["id"][span], "parent": batch["leader"][span]}
                ).filter(is_match)

    return map_batches(_join_pair_texts(pairs, texts), verify_pairs, EDGE_SCHEMA)


TILE_KEYS = ("bucket", "row", "column")


def build_unresolved_tiles(
    followers: DataFrame,
    groups: MaterializedTable,
    signatures: DataFrame | None = None,
    side: int | None = None,
) -> DataFrame:
    """Replicate the followers of buckets that span multiple groups to each tile that compares them.

    A bucket's followers are hash-partitioned into strips of about `side` rows, and a tile is a pair of
    strips. The largest group gets its own strips, which do not need to be compared with each other.
    """
    side = side or TILE_SIDE
    labelled = followers.join(
        groups.for_lookup().toDF("id", "root"), "id", "left"
    ).selectExpr("bucket", "id", "coalesce(root, id) as group_id")
    group_sizes = labelled.groupBy("bucket", "group_id").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group_id")).alias("largest"),
        F.sum("count").alias("members"),
    )
    layouts = bucket_stats.filter("members > largest.count").selectExpr(
        "bucket",
        "largest.group_id as largest",
        f"ceil((members - largest.count) / {side}) as mixed",
        f"ceil(largest.count / {side}) as pure",
    )
    members = skew_join(labelled, layouts, "bucket")
    passthrough_cols = ["bucket", "id", "group_id"]
    if signatures is not None:
        members = members.join(signatures, "id")
        passthrough_cols = [*passthrough_cols, "buckets"]
    strips = members.selectExpr(
        *passthrough_cols,
        "if(group_id = largest, mixed + pmod(xxhash64(id), pure), pmod(xxhash64(id), mixed)) as strip",
        "explode(sequence(0, if(group_id = largest, mixed, mixed + pure) - 1)) as other",
    )
    return strips.withColumns(
        {"row": least("strip", "other"), "column": greatest("strip", "other")}
    )


def _find_candidate_pairs(
    similarity: Similarity, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of unconnected candidate pairs assigned to this tile, by ascending Hamming distance."""
    buckets = _unpack_buckets(tile["buckets"])
    strips = tile["strip"].to_numpy()
    groups = tile["group_id"].to_numpy()
    bucket, row, column = (tile[key][0].as_py() for key in TILE_KEYS)
    left = np.flatnonzero(strips == row)
    right = np.flatnonzero(strips == column)
    bit_diffs = np.bitwise_count(buckets[left, None] ^ buckets[right])
    distance = bit_diffs.sum(axis=2, dtype=np.int32)
    is_cross_group = (
        groups[left, None] < groups[right]
        if row == column
        else groups[left, None] != groups[right]
    )
    is_first_band = bit_diffs[:, :, : bucket >> BAND_BITS].all(axis=2)
    left_idx, right_idx = np.nonzero(
        is_cross_group & is_first_band & (distance <= similarity.max_distance)
    )
    order = np.argsort(distance[left_idx, right_idx], kind="stable")
    return left[left_idx[order]], right[right_idx[order]]


def _select_candidate_rows(
    similarity: Similarity, tile: pa.RecordBatch
) -> pa.RecordBatch:
    return tile.take(np.union1d(*_find_candidate_pairs(similarity, tile)))


def _build_spanning_edges(
    similarity: Similarity, tile: pa.RecordBatch
) -> pa.RecordBatch:
    groups, texts = tile["group_id"].to_pylist(), tile["text"]
    get_prepared_text = lru_cache(maxsize=None)(
        lambda index: similarity.prepare(texts[index].as_py())
    )
    edges = []
    for left, right in np.column_stack(
        _find_candidate_pairs(similarity, tile)
    ).tolist():
        left_group, right_group = groups[left], groups[right]
        if left_group != right_group and similarity.matches(
            get_prepared_text(left), get_prepared_text(right)
        ):
            edges.append((left_group, right_group))
            groups = [right_group if group == left_group else group for group in groups]
    nodes, parents = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "parent": parents})
