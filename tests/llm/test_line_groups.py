"""All lines in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronomart.llm import banding, fuzzy_lines, line_groups, parcels, tables
from chronomart.llm.edit_distances import TextPrefixes, edit_distance, half_bytes
from chronomart.llm.fuzzy_lines import FuzzyLineSimilarity, find_duplicate_lines
from chronomart.sources.files import HadoopFileSystem
from tests.llm.support import (
    brute_force_components,
    documents,
    generate_text,
    replace_words,
)
from tests.support import rows, rows_moved

LONGS = st.integers(-(2**63), 2**63 - 1)


def test_batched_edit_distances_match_pairwise_reference():
    texts = [
        "",
        "é日",
        "a" * 64,
        "a" * 128,
        *(generate_text(n % 9, n) for n in range(50)),
    ]
    rng = np.random.default_rng(0)
    prefixes, (left, right) = TextPrefixes(texts), rng.integers(
        len(texts), size=(2, 4_000)
    )
    left_lengths, right_lengths = (
        rng.integers(prefixes.sizes[side] + 1) for side in (left, right)
    )
    exact = np.array(
        [
            edit_distance(texts[a][:m], texts[b][:n])
            for a, b, m, n in zip(left, right, left_lengths, right_lengths)
        ]
    )
    actual = prefixes.least_distances(left, right, left_lengths, right_lengths)
    is_ascii = (left != 1) & (right != 1)
    assert (actual <= exact).all() and np.array_equal(actual[is_ascii], exact[is_ascii])


@settings(deadline=None)
@given(st.lists(st.text("aB É日“-\n\r\t\0", max_size=30), min_size=1, max_size=5))
def test_lines_are_normalized_to_lowercase_words(texts):
    docs = pa.record_batch(
        {"doc_id": range(len(texts)), "text_hash": [0] * len(texts), "text": texts}
    )
    actual = pa.Table.from_batches(
        fuzzy_lines._split_and_normalize_lines([docs])
    ).to_pylist()
    assert [
        (row["doc_id"], row["line"], row["text"], row["size"]) for row in actual
    ] == [
        (doc_id, line_number, normalized, len(normalized))
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.lower().split("\n"))
        if (
            normalized := " ".join(
                "".join(char if char.isalnum() else " " for char in line).split()
            )
        )
    ]


def test_intermediate_tables_stay_under_twice_the_input_size(spark, monkeypatch):
    sizes = []
    original_init = tables.MaterializedTable.__init__

    def init_and_record_size(table, *args):
        original_init(table, *args)
        sizes.append(HadoopFileSystem(spark, table.path).size(table.path))

    monkeypatch.setattr(tables.MaterializedTable, "__init__", init_and_record_size)
    texts = [
        "\n".join(generate_text(f"{doc} {line}", 25) for line in range(20))
        for doc in range(300)
    ]
    assert (
        len(rows(find_duplicate_lines(documents(spark, enumerate([*texts, texts[0]])))))
        == 20
    )
    assert sum(sizes) < 2 * sum(map(len, texts))


def test_grouping_is_exact_with_shared_prefix_and_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(banding, "TILE_SIDE", 16)
    rng = random.Random(3)
    prefix = generate_text("opening", 15)
    lines = [
        replace_words(
            f"{prefix} {generate_text(n % 20, 15)}", rng.sample(range(30), n % 4), n
        )
        for n in range(90)
    ]
    component_ids = brute_force_components(
        range(len(lines)),
        lambda a, b: FuzzyLineSimilarity().matches(lines[a], lines[b]),
    )
    cluster = [f"{generate_text('family', 30)} {n}" for n in range(900)]
    component_ids |= dict.fromkeys(
        range(len(lines), len(lines) + len(cluster)), len(lines)
    )
    expected = [
        (doc_id, 0, root, 0) for doc_id, root in component_ids.items() if doc_id != root
    ]
    assert (
        rows(find_duplicate_lines(documents(spark, enumerate(lines + cluster))))
        == expected
    )


def test_half_byte_distances_match_reference_and_are_lower_bounds():
    texts = ["", "é日😀x", *(2 * generate_text(n % 9, n) for n in range(25))]
    rng = np.random.default_rng(1)
    prefixes = TextPrefixes(half_bytes(pa.array(texts)).to_pylist())
    left, right = rng.integers(len(texts), size=(2, 1_000))
    actual = prefixes.least_distances(
        left, right, prefixes.sizes[left], prefixes.sizes[right]
    )
    nibbles = [bytes(ord(char) % 16 for char in text) for text in texts]
    assert actual.tolist() == [
        edit_distance(nibbles[a], nibbles[b]) for a, b in zip(left, right)
    ]
    assert (
        actual <= [edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    ).all()


@pytest.mark.parametrize("threshold", [0.3, 0.85, 0.9, 1.0])
def test_length_filter_keeps_possible_matches(threshold):
    longer = np.arange(1, 20_000)
    shorter = longer - FuzzyLineSimilarity(threshold).allowed_edits(longer)
    length_bins = np.sort(
        line_groups._compute_length_bins(np.column_stack([shorter, longer]), threshold)
    ).astype(np.int64)
    assert line_groups._may_have_match(np.repeat(longer, 2), length_bins.ravel()).all()


class ConstantKeySimilarity(FuzzyLineSimilarity):
    def keys(self, lines, digests):
        return np.ones((len(lines), 1), np.uint64)


def test_large_bucket_members_are_shuffled_once(spark, monkeypatch):
    assignment_counts = []
    original_map_batches = line_groups.map_batches

    def map_batches_spy(members_df, *args):
        if "strip" in members_df.columns:
            assignment_counts.append(members_df.count())
        return original_map_batches(members_df, *args)

    monkeypatch.setattr(line_groups, "map_batches", map_batches_spy)
    lines = [*(generate_text(n, 20) for n in range(1_500)), f"{generate_text(7, 20)} x"]
    assert rows(
        find_duplicate_lines(
            documents(spark, enumerate(lines)), ConstantKeySimilarity()
        )
    ) == [(1_500, 0, 7, 0)]
    assert assignment_counts[0] == len(lines)


def test_splitting_large_bucket_into_strips_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(banding, "TILE_SIDE", 4)
    rng = random.Random(4)
    prefix = generate_text("opening", 15)
    lines = [
        f"{prefix} {replace_words(generate_text(n % 40, 15), rng.sample(range(15), 2), n)}"
        for n in range(120)
    ]
    component_ids = brute_force_components(
        range(len(lines)),
        lambda a, b: FuzzyLineSimilarity().matches(lines[a], lines[b]),
    )
    expected = [
        (doc_id, 0, root, 0) for doc_id, root in component_ids.items() if doc_id != root
    ]
    assert (
        len(expected) > 20
        and rows(
            find_duplicate_lines(
                documents(spark, enumerate(lines)), ConstantKeySimilarity()
            )
        )
        == expected
    )


def test_tile_assignments_are_not_reshuffled_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(banding, "TILE_SIDE", 2)
    lines = [*(generate_text(n, 20) for n in range(799)), f"{generate_text(7, 20)} x"]
    with rows_moved(spark) as metrics:
        assert rows(
            find_duplicate_lines(
                documents(spark, enumerate(lines)), ConstantKeySimilarity()
            )
        ) == [(799, 0, 7, 0)]
    assignment_count = len(lines) // 8 * len(lines)
    assert metrics["shuffled"] < 2 * assignment_count


def test_tiles_run_in_multiple_passes_when_lines_have_many_assignments(
    spark, monkeypatch
):
    assignment_counts = []
    original_map_batches = line_groups.map_batches

    def map_batches_spy(members_df, *args):
        if "strip" in members_df.columns:
            assignment_counts.append(members_df.count())
        return original_map_batches(members_df, *args)

    monkeypatch.setattr(line_groups, "map_batches", map_batches_spy)
    monkeypatch.setattr(banding, "TILE_SIDE", 5)
    lines = [generate_text(n % 100, 20) + " x" * (n // 100) for n in range(200)]
    duplicates_df = find_duplicate_lines(
        documents(spark, enumerate(lines)), ConstantKeySimilarity()
    )
    assert rows(duplicates_df) == [(100 + n, 0, n, 0) for n in range(100)]
    assert sum(assignment_counts) >= 10 * len(lines) and max(
        assignment_counts
    ) < 6 * len(lines)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), LONGS, st.binary(), st.none() | st.lists(LONGS)),
        max_size=30,
    )
)
def test_shuffle_blocks_preserve_rows_and_colocate_keys(input_rows):
    schema = pa.schema(
        {
            "key": pa.int32(),
            "id": pa.int64(),
            "text": pa.binary(),
            "others": pa.list_(pa.int64()),
        }
    )
    batch = pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in input_rows], schema
    )
    blocks = [
        block
        for task_batch in (batch[:3], batch[3:])
        for block in parcels.pack(schema, ["key"], 3, [task_batch])
    ]
    partitions = list(
        parcels.unpack_shuffle_blocks(
            schema, [pa.concat_batches(blocks).sort_by("share")] if blocks else []
        )
    )
    output_rows = [
        tuple(row.values()) for partition in partitions for row in partition.to_pylist()
    ]
    assert sorted(output_rows) == sorted((*row[:3], row[3] or []) for row in input_rows)
    assert sum(len(partition["key"].unique()) for partition in partitions) == len(
        {row[0] for row in input_rows}
    )


@pytest.mark.parametrize("limit", [0, 1, 7, 40, 150])
def test_edit_distances_are_exact_up_to_limit(limit):
    rng, texts = random.Random(limit), []
    for seed in range(300):
        text = edited = generate_text(seed, 150)[
            : rng.choice([1, 63, 64, 65, 128, 300, 640, 700])
        ]
        # A few long runs of edits push the optimal alignment to the edge of the diagonal band.
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, rng.randint(0, len(edited)), len(edited)])
            size = limit // 2 + rng.randint(0, 1)
            insertions, deletions = rng.choice([(size, 0), (0, size), (1, 1)])
            edited = (
                edited[:position] + "x" * insertions + edited[position + deletions :]
            )
        texts += [text, edited]
    prefixes, (left, right) = (
        TextPrefixes(texts),
        np.arange(len(texts)).reshape(-1, 2).T,
    )
    sizes = prefixes.sizes
    limits = np.full(len(left), limit)
    actual = prefixes.least_distances(left, right, sizes[left], sizes[right], limits)
    assert actual.tolist() == [
        min(edit_distance(texts[a], texts[b]), limit + 1) for a, b in zip(left, right)
    ]


@given(st.sets(st.integers(0, 2**62) | st.integers(0, 70_000), min_size=1))
def test_delta_encoding_round_trip(positions):
    encoded = line_groups._delta_encode(np.array(sorted(positions)))
    assert line_groups._delta_decode(encoded, len(positions)).tolist() == sorted(
        positions
    )


def test_key_sets_cover_all_band_keys():
    lines = pa.array(["é日", *(generate_text(n, n) for n in range(1, 80))])
    digests = np.arange(80, dtype=np.uint64)
    key_sets = {
        first_band: key_fn(lines, digests)
        for first_band, key_fn in FuzzyLineSimilarity().key_sets().items()
    }
    keys_by_band = {
        first_band + offset: keys
        for first_band, key_set in key_sets.items()
        for offset, keys in enumerate(key_set.T.tolist())
    }
    assert keys_by_band == dict(
        enumerate(FuzzyLineSimilarity().keys(lines, digests).T.tolist())
    )


def test_large_input_shuffles_under_half_of_band_keys_per_pass(spark, monkeypatch):
    key_counts = []
    original_map_groups = line_groups.map_groups

    def map_groups_spy(keys_df, *args):
        key_counts.append(keys_df.selectExpr("sum(length(tags)) div 4").first()[0])
        return original_map_groups(keys_df, *args)

    monkeypatch.setattr(line_groups, "map_groups", map_groups_spy)
    monkeypatch.setattr(line_groups, "_TEXTS_PER_SHARE", 50)
    lines = [
        generate_text(n % 100, 5 + n % 100) + " x" * (n // 100) for n in range(200)
    ]
    assert rows(find_duplicate_lines(documents(spark, enumerate(lines)))) == [
        (100 + n, 0, n, 0) for n in range(100)
    ]
    assert sum(key_counts) == 64 * len(lines) and max(key_counts) < sum(key_counts) / 2


def test_skips_comparisons_between_connected_tile_members(monkeypatch):
    comparison_counts = []
    original_least_distances = TextPrefixes.least_distances

    def least_distances_spy(prefixes, left, *args):
        comparison_counts.append(len(left))
        return original_least_distances(prefixes, left, *args)

    monkeypatch.setattr(TextPrefixes, "least_distances", least_distances_spy)
    ids = np.arange(2_000)
    text_columns = {
        "text": half_bytes(pa.array([f"page {n:04} of the manual " for n in ids])),
        "size": np.full_like(ids, 24),
    }
    assignments = dict.fromkeys(line_groups._ASSIGNMENT_COLUMNS, np.zeros_like(ids)) | {
        "id": ids,
        "group_id": ids,
    }
    members = pa.record_batch(
        assignments
        | text_columns
        | {"crowds": pa.nulls(len(ids), pa.list_(pa.int64()))}
    )
    candidates = line_groups._reassign_candidates(FuzzyLineSimilarity(), members)
    assert len(candidates) == len(ids) and len(candidates["part"].unique()) == 1
    assert sum(comparison_counts) < len(ids) ** 2 / 8
