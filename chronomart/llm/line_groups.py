"""Cluster verified near duplicates among texts that are smaller than their own band keys, such as lines.

The result is the same as verifying every pair with a common key. Unlike in `banding`, signatures are
never stored or shuffled with their text:

1. The keys are shuffled once, packed into about five bytes each. Only buckets shared by texts of
   similar length are kept. Key sets are processed sequentially, so only one is on disk at a time.
2. Each text is compared with its leader, the member that most often has the minimum id in its
   buckets. This resolves clusters of nearly identical texts.
3. The prefixes of a bucket's texts are co-located, at half a byte per character, and rule out nearly
   all unrelated pairs. A bucket is one tile, unless it has thousands of members. Chance bucket
   collisions increase with corpus size, so the tiles of a large corpus are processed in several passes.
4. The remaining candidate pairs form connected components (`part`) within a tile. Each distinct
   component is shuffled again and verified on its full texts.

The number of comparisons in step 3 is quadratic in a bucket's unrelated members.
"""

import math
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    when,
    xxhash64,
)

from chronomart.llm import banding, parcels
from chronomart.llm.banding import (
    BAND_BITS,
    MAX_BANDS,
    TILE_KEYS,
    build_unresolved_tiles,
)
from chronomart.llm.edit_distances import TextPrefixes, half_bytes
from chronomart.llm.grouping import (
    EDGE_SCHEMA,
    label_components,
    find_connected_components,
)
from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import (
    SLICE_SIZE,
    Batches,
    map_batches,
    map_groups,
    map_values,
    spans,
    iter_text_slices,
)
from chronomart.llm.words import mix64, sizes_to_offsets, offsets_to_row_indices
from chronomart.operators.rows import union_by_name
from chronomart.operators.skew import skew_join

# Buckets above this size are large. Those above `_HOT_BUCKET_SIZE` within one task are not collected into one group.
LARGE_BUCKET_SIZE = 16
_HOT_BUCKET_SIZE = 16 * LARGE_BUCKET_SIZE
_TEXTS_PER_SHARE = 16_000
_KEYS_PER_BATCH = 2**20
_PACKED_HEADER = struct.Struct("<qB")
_FOLLOWERS_PER_SALT = 64
# Texts that share fewer keys are mostly chance collisions, which the tile comparison rejects more cheaply.
_MIN_LEADER_VOTES = 8
_PAIRS_PER_BATCH = 2**15
_DISTANCES_PER_BATCH = 2**18
# Above this length, the shortcuts in a single-pair comparison are faster than full distance matrices.
_MAX_VECTORIZED_LENGTH = 2_000
# Each key carries its text's length as a logarithmic bin that wraps around. Matches are within the maximum gap.
_LENGTH_BIN_BITS = 6
_MAX_LENGTH_BIN_GAP = 8
# A small tile sets only a negative `bucket` or a `part`; its other keys are zero.
_TILE_PART_KEYS = [*TILE_KEYS, "part"]
_ASSIGNMENT_COLUMNS = [*_TILE_PART_KEYS, "strip", "id"]
_ASSIGNMENT_SORT_KEYS = ["part", *TILE_KEYS, "strip", "group_id"]
_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys([*_ASSIGNMENT_COLUMNS, "size", "group_id"], pa.int64())
    | {"text": pa.binary(), "crowds": pa.list_(pa.int64())}
)
_PARTITION_BYTES = 6 * SLICE_SIZE
# Each pass over the tiles handles at most about this many assignments per line, which bounds shuffle file size.
_ASSIGNMENTS_PER_LINE = 2

KeyFunction = Callable[[pa.Array, np.ndarray], np.ndarray]


class EditSimilarity(Protocol):
    threshold: float

    def keys(self, texts: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return one row of unsigned band values per text."""

    def key_sets(self) -> dict[int, KeyFunction]:
        """Return functions that each compute a subset of `keys`, keyed by their first band."""

    def allowed_edits(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for a match, given the length of the longer text."""

    def matches(self, left: str, right: str) -> bool: ...


def cluster_similar_lines(
    lines: MaterializedTable, similarity: EditSimilarity, scratch: str
) -> DataFrame:
    """Return `(id, group_id)` for each line whose id is not its group's minimum; `group_id` is that minimum.

    `lines` holds `id`, `text` and its `size`. The result is backed by files in `scratch`.
    """
    duplicates = _find_exact_duplicates(lines.rows, scratch)
    distinct_lines = lines.rows.join(duplicates.for_lookup(), "id", "left_anti")
    members = _build_bucket_members(
        distinct_lines, lines.count - duplicates.count, similarity, scratch
    )
    edges = _build_leader_edges(members.rows, lines.rows, similarity, scratch)
    groups = find_connected_components(edges.union(duplicates.rows), scratch)

    large_assignments = MaterializedTable(
        _assign_large_bucket_tiles(
            _get_large_bucket_members(members.rows), groups, scratch
        ),
        scratch,
    ).rows
    small_assignments = members.rows.filter("size(ids) > 1").selectExpr(
        "~bucket as bucket", "explode(ids) as id"
    )
    assignments = union_by_name([large_assignments, small_assignments]).fillna(0)
    # A bucket's first tile is at row and column zero. Only large buckets split into strips have extra tiles.
    assignment_count, extra_count = assignments.selectExpr(
        "count(*)", "count_if(column > 0)"
    ).first()
    prefixes = MaterializedTable(
        _with_group_ids(
            _get_assigned_prefixes(distinct_lines, assignments, similarity), groups
        ),
        scratch,
    )
    members.discard()

    avg_bytes_expr = "zeroifnull(try_divide(sum(bigint(length(text)) * size(buckets)), sum(size(buckets))))"
    avg_prefix_bytes = prefixes.rows.selectExpr(avg_bytes_expr).first()[0]
    num_passes = 1 + assignment_count // (_ASSIGNMENTS_PER_LINE * lines.count + 1)
    num_partitions = math.ceil(
        assignment_count
        / num_passes
        * (8 * len(_MEMBER_SCHEMA) + avg_prefix_bytes)
        / _PARTITION_BYTES
    )
    num_partitions = max(
        num_partitions, 4 * assignments.sparkSession.sparkContext.defaultParallelism
    )

    def find_candidates(pass_index: int) -> MaterializedTable:
        buckets = F.filter(
            "buckets", lambda bucket: pmod(xxhash64(bucket), num_passes) == pass_index
        )
        tile_members = prefixes.rows.withColumns(
            dict.fromkeys(["row", "column", "strip"], lit(0)) | {"buckets": buckets}
        )
        if extra_count:
            extra_assignments = large_assignments.filter("column > 0").filter(
                pmod(xxhash64(*TILE_KEYS), num_passes) == pass_index
            )
            extra_assignments = extra_assignments.selectExpr(
                "id", "row", "column", "strip", "array(bucket) as buckets"
            )
            tile_members = tile_members.unionByName(
                prefixes.rows.drop("buckets").join(
                    extra_assignments.hint("merge"), "id"
                )
            )
        return MaterializedTable(
            _find_candidate_assignments(
                tile_members, similarity, num_partitions
            ).distinct(),
            scratch,
        )

    pass_results = [find_candidates(pass_index) for pass_index in range(num_passes)]
    candidates = (
        pass_results[0]
        if num_passes == 1
        else MaterializedTable(
            union_by_name(result.rows for result in pass_results).distinct(), scratch
        )
    )
    if candidates.count:
        ids = candidates.ids_for_lookup("id")
        texts = lines.rows.select("id", "size", "text").join(ids, "id", "left_semi")
        memberships = prefixes.rows.select("id", "group_id", "crowds").join(
            ids, "id", "left_semi"
        )
        # Force sort-merge joins: assignments and `crowds` compress so well that their size on disk
        # does not show whether they are small enough to broadcast.
        tile_members = texts.join(memberships.hint("merge"), "id").join(
            candidates.rows.hint("merge"), "id"
        )
        tile_members = tile_members.withColumn(
            "crowds", expr("if(array_min(crowds) < bucket, crowds, null)")
        )
        tile_members = tile_members.repartition(*_TILE_PART_KEYS).sortWithinPartitions(
            *_ASSIGNMENT_SORT_KEYS
        )
        edges = map_batches(
            tile_members,
            lambda rows: map(
                partial(_build_spanning_edges, similarity), _rebatch_by_tile(rows)
            ),
            EDGE_SCHEMA,
        )
        groups = find_connected_components(groups.rows.union(edges), scratch)
    prefixes.discard()
    return groups.rows.toDF("id", "group_id")


def _find_exact_duplicates(lines: DataFrame, scratch: str) -> MaterializedTable:
    """Return `(id, parent)` for each line whose two hashes match a lower id's; `parent` is the lowest such id."""
    hash_columns = ["digest", "checksum"]
    hashed = MaterializedTable(
        lines.selectExpr("id", "xxhash64(text) as digest", "crc32(text) as checksum"),
        scratch,
    )
    originals = hashed.rows.groupBy(*hash_columns).agg(
        F.min("id").alias("parent"), F.count("*").alias("copies")
    )
    duplicates = skew_join(
        hashed.rows, originals.filter("copies > 1"), hash_columns
    ).filter("id != parent")
    duplicates = MaterializedTable(duplicates.select("id", "parent"), scratch)
    hashed.discard()
    return duplicates


def _get_assigned_prefixes(
    texts: DataFrame, assignments: DataFrame, similarity: EditSimilarity
) -> DataFrame:
    """Return each assigned text's prefix, its large buckets (`crowds`) and the `buckets` whose first tile contains it."""
    # Unrelated texts differ in over 60% of their characters, so a prefix this long usually exhausts the edit budget.
    prefix_length = 2 * (col("size") * (1 - similarity.threshold) * 5 / 6 + 5).cast(
        "int"
    )
    prefix = map_values(
        texts,
        rpad(F.left("text", prefix_length), prefix_length, " "),
        half_bytes,
        "binary",
    )
    one_per_bucket = assignments.filter("row = 0 and column = strip").selectExpr(
        "id", "bucket", "strip = 0 as is_first"
    )
    memberships = (
        one_per_bucket.repartition("id")
        .groupBy("id")
        .agg(
            collect_list(when(col("is_first"), col("bucket"))).alias("buckets"),
            collect_list(when(col("bucket") >= 0, col("bucket"))).alias("crowds"),
        )
    )
    return texts.select("id", "size", prefix.alias("text")).join(
        memberships.hint("merge"), "id"
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each element and the flattened elements."""
    return (
        offsets_to_row_indices(
            sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        ),
        lists.flatten().to_numpy(),
    )


def _explode_assignments(batches: Batches) -> Batches:
    """Explode `buckets` into one row per bucket, keeping only the large buckets (`crowds`) that precede it."""
    for texts in (
        batch[span]
        for batch in batches
        for span in spans(batch["text"], SLICE_SIZE // 16)
    ):
        for span in spans(texts["buckets"], 2**13):
            text_indices, buckets = _flatten_lists(texts["buckets"][span])
            assignments = texts[span].drop_columns("buckets").take(text_indices)
            rows, large_buckets = _flatten_lists(assignments["crowds"])
            is_earlier = large_buckets < buckets[rows]
            offsets = sizes_to_offsets(
                np.bincount(rows[is_earlier], minlength=len(assignments))
            )
            earlier_buckets = pa.ListArray.from_arrays(
                offsets, large_buckets[is_earlier]
            )
            columns = dict(zip(assignments.column_names, assignments.columns))
            yield pa.record_batch(
                columns
                | {
                    "bucket": buckets,
                    "part": np.zeros_like(buckets),
                    "crowds": earlier_buckets,
                }
            )


def _find_candidate_assignments(
    tile_members: DataFrame, similarity: EditSimilarity, shares: int
) -> DataFrame:
    """Shuffle the prefixes to their tiles in packed blocks and apply `_reassign_candidates`."""

    def compare_prefixes(batches: Batches) -> Batches:
        for members in parcels.unpack_shuffle_blocks(_MEMBER_SCHEMA, batches):
            yield _reassign_candidates(
                similarity,
                members.sort_by(
                    [(name, "ascending") for name in _ASSIGNMENT_SORT_KEYS]
                ),
            )

    packed = map_batches(
        tile_members,
        lambda rows: parcels.pack(
            _MEMBER_SCHEMA, _TILE_PART_KEYS, shares, _explode_assignments(rows)
        ),
        parcels.SHUFFLE_BLOCK_SCHEMA,
    )
    schema = ", ".join(f"{name} long" for name in _ASSIGNMENT_COLUMNS)
    return map_batches(
        packed.repartition("share").sortWithinPartitions("share"),
        compare_prefixes,
        schema,
    )


def _delta_encode(places: np.ndarray) -> bytes:
    """Encode ascending integers as the first value plus deltas, split into byte planes and compressed."""
    deltas = np.diff(places).view(np.uint64)
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    planes = deltas.view(np.uint8).reshape(-1, deltas.itemsize).T.ravel()
    return _PACKED_HEADER.pack(places[0], deltas.itemsize) + pa.compress(
        planes, "zstd", asbytes=True
    )


def _delta_decode(packed: bytes, count: int) -> np.ndarray:
    first, width = _PACKED_HEADER.unpack_from(packed)
    planes = np.frombuffer(
        pa.decompress(packed[_PACKED_HEADER.size :], width * (count - 1), "zstd"),
        np.uint8,
    )
    deltas = np.column_stack(planes.reshape(width, -1)).view(f"u{width}").ravel()
    return np.cumsum(np.concatenate([[first], deltas.astype(np.int64)]))


def _find_excess_entries(hashes: np.ndarray) -> np.ndarray:
    """Flag the entries of hot buckets, leaving enough unflagged to form a large bucket with other tasks' entries."""
    sorted_hashes = np.sort(hashes)
    hot_hashes = np.unique(
        sorted_hashes[_HOT_BUCKET_SIZE:][
            sorted_hashes[_HOT_BUCKET_SIZE:] == sorted_hashes[:-_HOT_BUCKET_SIZE]
        ]
    )
    entries = np.flatnonzero(np.isin(hashes, hot_hashes))
    entries = entries[np.argsort(hashes[entries])]
    is_excess = np.zeros(len(hashes), bool)
    is_excess[entries[LARGE_BUCKET_SIZE + 1 :]] = (
        hashes[entries[LARGE_BUCKET_SIZE + 1 :]]
        == hashes[entries[: -LARGE_BUCKET_SIZE - 1]]
    )
    return is_excess


def _dealt(
    places: list[np.ndarray],
    length_bins: list[np.ndarray],
    hashes: list[np.ndarray],
    shares: int,
) -> Batches:
    """Split the entries into `shares` partitions by bucket hash.

    Each tag packs the hash's low bits, which identify the bucket within its partition, and a length bin.
    """
    places = (np.concatenate(places)[:, None] + np.arange(hashes[0].shape[1])).ravel()
    hashes = np.concatenate(hashes).ravel()
    slots = ((hashes >> 32) * shares >> 32).astype(
        np.min_scalar_type(2 * shares)
    ) * 2 + _find_excess_entries(hashes)
    order = np.argsort(slots, kind="stable")
    length_bins = np.concatenate(length_bins)[:, None]
    tags = (
        hashes.astype(np.uint32).reshape(len(length_bins), -1) << _LENGTH_BIN_BITS
        | length_bins
    )
    places, tags = places[order], tags.ravel()[order]
    yield pa.RecordBatch.from_pylist(
        [
            {
                "share": slot // 2,
                "lane": int(places[0]) if slot % 2 else -1,
                "tags": tags[start:end].tobytes(),
                "places": _delta_encode(places[start:end]),
            }
            for slot, (start, end) in enumerate(
                pairwise(sizes_to_offsets(np.bincount(slots)).tolist())
            )
            if start < end
        ]
    )


def _compute_length_bins(sizes: np.ndarray, threshold: float) -> np.ndarray:
    # Leave a tenth of a bin as a margin for rounding error.
    bin_width = -math.log(min(threshold, 0.99)) / (_MAX_LENGTH_BIN_GAP - 0.1)
    return (np.log(sizes) / bin_width).astype(np.uint32) % 2**_LENGTH_BIN_BITS


def _partition_keys(
    keys_of: KeyFunction,
    first_band: int,
    threshold: float,
    shares: int,
    batches: Batches,
) -> Batches:
    positions, length_bins, hashes = [], [], []
    for lines, texts in iter_text_slices(batches, 2**19):
        keys = keys_of(texts, lines["digest"].to_numpy().view(np.uint64))
        positions.append(lines["id"].to_numpy() * MAX_BANDS + first_band)
        length_bins.append(_compute_length_bins(lines["size"].to_numpy(), threshold))
        hashes.append(
            mix64(
                keys
                | (first_band + np.arange(keys.shape[1], dtype=np.uint64)) << BAND_BITS
            )
        )
        if sum(chunk.size for chunk in hashes) >= _KEYS_PER_BATCH:
            yield from _dealt(positions, length_bins, hashes, shares)
            positions, length_bins, hashes = [], [], []
    if positions:
        yield from _dealt(positions, length_bins, hashes, shares)


def _is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    equals_next = np.zeros(len(sorted_values), bool)
    equals_next[:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_next | np.roll(equals_next, 1)


def _may_have_match(buckets: np.ndarray, length_bins: np.ndarray) -> np.ndarray:
    """Flag entries that are in a large bucket or share a bucket with an entry of similar length.

    The input must be sorted by bucket and length bin.
    """
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    next_indices = np.arange(1, len(buckets) + 1)
    next_indices[starts + sizes - 1] = starts
    has_similar_length = (
        length_bins[next_indices] - length_bins
    ) % 2**_LENGTH_BIN_BITS <= _MAX_LENGTH_BIN_GAP
    has_similar_length[next_indices[has_similar_length]] = True
    return np.repeat(sizes, sizes) > np.where(has_similar_length, 1, LARGE_BUCKET_SIZE)


def _find_shared_buckets(share: pa.RecordBatch) -> pa.RecordBatch:
    """Return the sorted `ids` of each bucket with multiple members. Large buckets get one row per member.

    Buckets whose tags collide are merged, which only adds pairs to verify.
    """
    tags = [np.frombuffer(packed, np.uint32) for packed in share["tags"].to_pylist()]
    positions = np.concatenate(
        list(map(_delta_decode, share["places"].to_pylist(), map(len, tags)))
    )
    entries = np.sort(
        np.concatenate(tags).astype(np.int64) << 31 | np.arange(len(positions))
    )
    tags, shared_indices = np.divmod(
        entries[_is_repeated(entries >> (31 + _LENGTH_BIN_BITS))], 2**31
    )
    tags, length_bins = np.divmod(tags, 2**_LENGTH_BIN_BITS)
    ids, bands = np.divmod(positions[shared_indices], MAX_BANDS)
    buckets = bands << BAND_BITS | share["share"][0].as_py() << 32 | tags
    order = np.argsort(buckets, kind="stable")
    order = order[_may_have_match(buckets[order], length_bins[order])]
    order = order[np.lexsort((ids[order], buckets[order]))]
    _, starts, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    is_row_start = np.repeat(sizes > LARGE_BUCKET_SIZE, sizes)
    is_row_start[starts] = True
    id_lists = pa.ListArray.from_arrays(
        np.flatnonzero(np.append(is_row_start, True)), ids[order]
    )
    return pa.record_batch({"bucket": buckets[order[is_row_start]], "ids": id_lists})


def _build_bucket_members(
    distinct_lines: DataFrame, count: int, similarity: EditSimilarity, scratch: str
) -> MaterializedTable:
    """Materialize the output of `_find_shared_buckets`.

    Small buckets with identical members are deduplicated, with their count stored as `votes`.
    """
    texts = distinct_lines.selectExpr("id", "xxhash64(text) as digest", "size", "text")
    num_partitions = 1 + count // _TEXTS_PER_SHARE

    def build_key_set_buckets(
        first_band: int, keys_of: KeyFunction
    ) -> MaterializedTable:
        partition_keys = partial(
            _partition_keys, keys_of, first_band, similarity.threshold, num_partitions
        )
        partitioned = map_batches(
            texts, partition_keys, "share long, lane long, tags binary, places binary"
        )
        return MaterializedTable(
            map_groups(
                partitioned,
                ["share", "lane"],
                _find_shared_buckets,
                "bucket long, ids array<long>",
            ),
            scratch,
        )

    key_sets = similarity.key_sets() if num_partitions > 1 else {0: similarity.keys}
    bucket_tables = [build_key_set_buckets(*key_set) for key_set in key_sets.items()]
    shared_buckets = union_by_name(table.rows for table in bucket_tables)
    grouped_by_ids = shared_buckets.filter("size(ids) > 1").groupBy("ids")
    small_buckets = grouped_by_ids.agg(
        F.min("bucket").alias("bucket"), F.count("*").alias("votes")
    )
    members = MaterializedTable(
        small_buckets.unionByName(
            shared_buckets.filter("size(ids) = 1").withColumn("votes", lit(1))
        ),
        scratch,
    )
    for table in bucket_tables:
        table.discard()
    return members


def _get_large_bucket_members(members: DataFrame) -> DataFrame:
    return members.filter("size(ids) = 1").selectExpr("bucket", "ids[0] as id")


def _build_leader_edges(
    members: DataFrame, lines: DataFrame, similarity: EditSimilarity, scratch: str
) -> DataFrame:
    """Return verified edges from lines to their most likely leader. Other pairs are left to the tile comparison."""
    large_members = _get_large_bucket_members(members)
    # Very large buckets are so expensive to tile that sharing two of them justifies a leader comparison.
    weight = when(
        F.count("*") > 4 * banding.TILE_SIDE, _MIN_LEADER_VOTES // 2
    ).otherwise(1)
    bucket_leaders = large_members.groupBy("bucket").agg(
        F.min("id").alias("leader"), weight.alias("votes")
    )
    followers = members.selectExpr(
        "explode(slice(ids, 2, size(ids))) as id", "ids[0] as leader", "votes"
    )
    votes = union_by_name(
        [followers, skew_join(large_members, bucket_leaders, "bucket")]
    ).filter("id != leader")
    vote_totals = (
        votes.groupBy("id", "leader")
        .agg(F.sum("votes").alias("votes"))
        .filter(f"votes >= {_MIN_LEADER_VOTES}")
    )
    leader_pairs = vote_totals.groupBy("id").agg(
        F.min(F.struct(-col("votes"), "leader"))["leader"].alias("leader")
    )
    leader_pairs = MaterializedTable(leader_pairs, scratch).rows
    salt_counts = leader_pairs.groupBy("leader").agg(
        ceil(F.count("*") / _FOLLOWERS_PER_SALT).alias("lanes")
    )
    assignments = skew_join(leader_pairs, salt_counts, "leader").selectExpr(
        "id", "leader", "pmod(xxhash64(id), lanes) as lane"
    )
    replicated_leaders = salt_counts.selectExpr(
        "leader as id", "leader", "explode(sequence(0, lanes - 1))"
    )
    assignments = MaterializedTable(assignments.union(replicated_leaders), scratch)

    def verify_against_leader(batches: Batches) -> Batches:
        leader_text = ""
        for batch in batches:
            is_match = []
            for is_leader, text in zip(
                pc.equal(batch["id"], batch["leader"]).to_pylist(),
                batch["text"].to_pylist(),
            ):
                leader_text = text if is_leader else leader_text
                is_match.append(not is_leader and similarity.matches(text, leader_text))
            yield pa.record_batch(
                {"node": batch["id"], "parent": batch["leader"]}
            ).filter(is_match)

    # A leader has the minimum id, so it sorts first within each of its salts (`lane`).
    salted_texts = (
        lines.select("id", "text")
        .join(assignments.for_lookup(), "id")
        .repartition("leader", "lane")
    )
    return map_batches(
        salted_texts.sortWithinPartitions("leader", "lane", "id"),
        verify_against_leader,
        EDGE_SCHEMA,
    )


def _with_group_ids(rows: DataFrame, groups: MaterializedTable) -> DataFrame:
    labelled = rows.join(groups.for_lookup().toDF("id", "group_id"), "id", "left")
    return labelled.withColumn("group_id", coalesce("group_id", "id"))


def _assign_large_bucket_tiles(
    crowds: DataFrame, groups: MaterializedTable, scratch: str
) -> DataFrame:
    """Assign tiles to the members of large buckets that span multiple groups.

    Each member gets one row, or one row per tile if its bucket does not fit in two strips.
    """
    side = 4 * banding.TILE_SIDE
    is_unresolved = (F.min("group_id") < F.max("group_id")).alias("is_open")
    buckets = (
        _with_group_ids(crowds, groups)
        .groupBy("bucket")
        .agg(is_unresolved, (F.count("*") > 2 * side).alias("is_cut"))
    )
    buckets = MaterializedTable(buckets.filter("is_open"), scratch)
    members = crowds.join(buckets.for_lookup(), "bucket")
    unsplit = members.filter("not is_cut").selectExpr(
        "bucket", "0L as row", "0L as column", "0L as strip", "id"
    )
    if buckets.rows.filter("is_cut").isEmpty():
        return unsplit
    return unsplit.union(
        build_unresolved_tiles(members.filter("is_cut"), groups, side=side).select(
            *unsplit.columns
        )
    )


def _tile_bounds(members: pa.RecordBatch, *within: str) -> np.ndarray:
    labels = np.column_stack(
        [members[key].to_numpy() for key in (*_TILE_PART_KEYS, *within)]
    )
    return np.flatnonzero(
        np.concatenate([[True], (labels[1:] != labels[:-1]).any(axis=1), [True]])
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup the rows into multi-tile batches that end on tile boundaries."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= 2 * SLICE_SIZE:
            members = pa.concat_batches(buffer)
            if last_tile_start := int(_tile_bounds(members)[-2]):
                yield members[:last_tile_start]
            buffer = [members[last_tile_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _make_earlier_bucket_check(
    members: pa.RecordBatch,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a predicate that flags pairs sharing an earlier large bucket, where they are compared instead."""
    rows, large_buckets = _flatten_lists(members["crowds"])
    is_earlier = large_buckets < members["bucket"].to_numpy()[rows]
    rows = rows[is_earlier]
    large_buckets = large_buckets[is_earlier]
    bands = large_buckets >> BAND_BITS
    bucket_codes = pa.array(large_buckets).dictionary_encode().indices.to_numpy() + 1
    band_masks = np.zeros(len(members), np.uint64)
    np.bitwise_or.at(band_masks, rows, 1 << bands.view(np.uint64) % 64)
    earlier_codes = np.zeros(
        (len(members), 1 + bands.max(initial=0)),
        np.min_scalar_type(bucket_codes.max(initial=0)),
    )
    earlier_codes[rows, bands] = bucket_codes

    def shares_earlier_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_shared = (band_masks[left] & band_masks[right]) > 0
        pair_indices = np.flatnonzero(is_shared)
        left_codes = earlier_codes.take(left[pair_indices], axis=0)
        right_codes = earlier_codes.take(right[pair_indices], axis=0)
        is_shared[pair_indices] = ((left_codes == right_codes) & (left_codes > 0)).any(
            axis=1
        )
        return is_shared

    return shares_earlier_bucket


def _iter_unresolved_pairs(
    members: pa.RecordBatch, max_edits: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of each tile's similar-length pairs that differ in group and label, shorter text first."""
    sizes, groups, strips, rows, columns = (
        members[name].to_numpy().astype(np.int64)
        for name in ("size", "group_id", "strip", "row", "column")
    )
    bounds = _tile_bounds(members)
    group_bounds = _tile_bounds(members, "group_id")
    tiles = offsets_to_row_indices(bounds)
    shares_earlier_bucket = _make_earlier_bucket_check(members)
    min_sizes = sizes - max_edits
    tile_ends = bounds[1:][tiles]
    # Each member is paired with a suffix of its tile: either the rows after its group or the second strip.
    after_group_counts = (
        tile_ends - group_bounds[1:][offsets_to_row_indices(group_bounds)]
    )
    second_strip_counts = np.add.reduceat(strips != rows, bounds[:-1])[tiles]
    pair_offsets = sizes_to_offsets(
        np.where(
            rows == columns, after_group_counts, second_strip_counts * (strips == rows)
        )
    )
    batch_starts, buffer = (
        np.flatnonzero(np.diff(pair_offsets[:-1] // _PAIRS_PER_BATCH, prepend=-1)),
        [],
    )
    for start, end in pairwise([*batch_starts.tolist(), len(members)]):
        left = start + offsets_to_row_indices(pair_offsets[start : end + 1])
        right = (
            tile_ends[left]
            - pair_offsets[left + 1]
            + np.arange(pair_offsets[start], pair_offsets[end])
        )
        similar_length = np.flatnonzero(
            (min_sizes[left] <= sizes[right]) & (min_sizes[right] <= sizes[left])
        )
        left = left[similar_length]
        right = right[similar_length]
        unresolved = np.flatnonzero(
            (groups[left] != groups[right]) & (labels[left] != labels[right])
        )
        unresolved = unresolved[
            ~shares_earlier_bucket(left[unresolved], right[unresolved])
        ]
        left, right = left[unresolved], right[unresolved]
        buffer.append(
            np.where(sizes[left] <= sizes[right], (left, right), (right, left))
        )
        if (
            end == len(members)
            or sum(chunk.shape[1] for chunk in buffer) >= _DISTANCES_PER_BATCH
        ):
            yield np.hstack(buffer)
            buffer = []


def _iter_candidate_pairs(
    similarity: EditSimilarity,
    members: pa.RecordBatch,
    prefixes: TextPrefixes,
    prefix_lengths: np.ndarray,
    labels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs from `_iter_unresolved_pairs` whose first `prefix_lengths` characters still allow a match.

    The caller merges `labels` in place as it connects members, so connected members are not compared again.
    """
    sizes = members["size"].to_numpy().astype(np.int64)
    max_edits = similarity.allowed_edits(sizes).astype(np.int64)
    suffix_lengths = np.maximum(sizes - prefix_lengths, 0)
    for left, right in _iter_unresolved_pairs(members, max_edits, labels):
        # Trimming the same number of characters from the end of both texts never increases their edit distance.
        trim_lengths = np.maximum(suffix_lengths[left], suffix_lengths[right])
        limits = max_edits[right]
        is_candidate = (
            prefixes.least_distances(
                left,
                right,
                sizes[left] - trim_lengths,
                sizes[right] - trim_lengths,
                limits,
            )
            <= limits
        )
        yield left[is_candidate], right[is_candidate]


def _reassign_candidates(
    similarity: EditSimilarity, members: pa.RecordBatch
) -> pa.RecordBatch:
    """Reassign the members of candidate pairs by connected component (`part`).

    A small component is keyed only by its member ids, so it is verified only once.
    """
    prefixes = TextPrefixes(members["text"].to_numpy(zero_copy_only=False).tolist())
    components = np.arange(len(members))
    for left, right in _iter_candidate_pairs(
        similarity, members, prefixes, prefixes.sizes, components
    ):
        components[:] = label_components(
            len(components), components[left], components[right]
        )[components]
    sizes = np.bincount(components)[components]
    component_hashes = np.zeros(len(components), np.uint64)
    np.add.at(
        component_hashes,
        components,
        mix64(members["id"].to_numpy().astype(np.uint64) + 1),
    )
    assignments = {
        name: members[name].to_numpy() * (sizes > LARGE_BUCKET_SIZE)
        for name in _ASSIGNMENT_COLUMNS
    }
    return pa.record_batch(
        assignments
        | {"part": component_hashes[components].view(np.int64), "id": members["id"]}
    ).filter(sizes > 1)


def _build_spanning_edges(
    similarity: EditSimilarity, members: pa.RecordBatch
) -> pa.RecordBatch:
    groups = members["group_id"].to_pylist()
    texts = members["text"].to_pylist()
    full_texts, parents = TextPrefixes(texts), {}

    def find_root(group: int) -> int:
        while (parent := parents.get(group)) is not None:
            parents[group] = parents.get(parent, parent)
            group = parents[group]
        return group

    max_edits = similarity.allowed_edits(full_texts.sizes).astype(np.int64)
    labels = np.array(groups)
    for left_indices, right_indices in _iter_candidate_pairs(
        similarity, members, full_texts, max_edits * 5 // 2 + 16, labels
    ):
        pairs_by_size = np.column_stack([left_indices, right_indices])[
            np.argsort(full_texts.sizes[right_indices], kind="stable")
        ]
        for pairs in np.array_split(pairs_by_size, 1 + len(left_indices) // 2**12):
            pairs = pairs[
                [
                    find_root(groups[left]) != find_root(groups[right])
                    for left, right in pairs.tolist()
                ]
            ]
            sizes = full_texts.sizes[pairs]
            limits = max_edits[pairs[:, 1]]
            distances = np.zeros(len(pairs), np.int64)
            is_short = sizes[:, 1] <= _MAX_VECTORIZED_LENGTH
            distances[is_short] = full_texts.least_distances(
                *pairs[is_short].T, *sizes[is_short].T, limits[is_short]
            )
            for left, right in pairs[distances <= limits].tolist():
                left_root = find_root(groups[left])
                right_root = find_root(groups[right])
                if left_root != right_root and similarity.matches(
                    texts[left], texts[right]
                ):
                    parents[left_root] = right_root
        labels[:] = list(map(find_root, groups))
    node_ids, parent_ids = np.array(list(parents.items()), np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": node_ids, "parent": parent_ids})
