import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chronomart.llm import banding, tables
from chronomart.llm.fuzzy_lines import (
    FuzzyLineSimilarity,
    dedup_lines,
    edit_distance,
    find_duplicate_lines,
)
from chronomart.llm.words import (
    ALPHANUMERIC,
    Words,
    generate_hash_constants,
    distinct_per_row,
    mix64,
)
from tests.llm.support import (
    brute_force_components,
    documents,
    generate_text,
    replace_words,
)
from tests.support import rows

LETTERS = st.text("ab é", max_size=70)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def compute_blocking_keys(similarity, lines):
    words = Words(pa.array(lines), ALPHANUMERIC)
    return similarity.fingerprints(
        *distinct_per_row(mix64(words.hashes()), words.offsets)
    )


@given(LETTERS, LETTERS, LETTERS)
def test_edit_similarity_matches_reference_implementation(affix, left, right):
    left = affix + left + affix
    right = affix + right + affix
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert FuzzyLineSimilarity(0.75).matches(left, right) == (
        4 * distance <= max(len(left), len(right))
    )


def test_simhash_bits_match_sign_of_summed_votes():
    similarity = FuzzyLineSimilarity()
    features = generate_hash_constants(900)
    blocks = similarity.fingerprints(features, np.array([0, 1, 900]))
    bits = (
        blocks[:, :, None] >> np.arange(similarity.block_bits, dtype=np.uint64) & 1
    ).reshape(2, -1)
    assert np.array_equal(
        bits,
        [
            similarity.votes(part).sum(axis=0) > 0
            for part in (features[:1], features[1:])
        ],
    )


def test_most_lines_with_one_changed_word_become_candidates():
    for num_words, min_recall in ((20, 0.8), (50, 0.98)):
        lines = [generate_text(seed, num_words) for seed in range(1_000)]
        original, edited = (
            compute_blocking_keys(
                FuzzyLineSimilarity(),
                [replace_words(line, positions) for line in lines],
            )
            for positions in ([], [3])
        )
        assert (original == edited).any(axis=1).mean() > min_recall


def test_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(banding, "TILE_SIDE", 4)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    similarity = FuzzyLineSimilarity(threshold=0.9, block_bits=7)
    lines = [
        replace_words(
            generate_text(n % 4, 40), rng.sample(range(40), rng.randint(0, 4)), n
        )
        for n in range(150)
    ]
    blocks = compute_blocking_keys(similarity, lines)

    def is_near_duplicate(left, right):
        hamming_distances = np.bitwise_count(blocks[left] ^ blocks[right])
        is_candidate = (
            not hamming_distances.all()
            and hamming_distances.sum() <= similarity.max_distance
        )
        return is_candidate and similarity.matches(lines[left], lines[right])

    roots = brute_force_components(range(len(lines)), is_near_duplicate)
    expected = [
        (*divmod(line_id, 3), *divmod(root, 3))
        for line_id, root in roots.items()
        if line_id != root
    ]
    docs = documents(
        spark, [(n, "\n".join(lines[3 * n : 3 * n + 3])) for n in range(50)]
    )
    assert (
        50 < len(expected) < 140
        and rows(find_duplicate_lines(docs, similarity)) == expected
    )


def test_default_settings_match_brute_force_edit_distance(spark):
    rng, lines = random.Random(2), []
    for seed, num_words in enumerate([2, 3, 5, 8, 12, 20, 35, 60] * 6):
        line = generate_text(seed, num_words)
        typo_positions = rng.sample(range(len(line)), max(1, len(line) // 16))
        lines += [
            line,
            replace_words(line, rng.sample(range(num_words), max(1, num_words // 8))),
            " ".join(
                "".join(
                    "q" if i in typo_positions else char for i, char in enumerate(line)
                ).split()
            ),
            line[len(line) * 3 // 20 :].strip(),
        ]

    def is_near_duplicate(left, right):
        shorter, longer = sorted((lines[left], lines[right]), key=len)
        max_edits = len(longer) * 3 // 20
        return (
            len(longer) - len(shorter) <= max_edits
            and edit_distance(shorter, longer) <= max_edits
        )

    roots = brute_force_components(range(len(lines)), is_near_duplicate)
    expected = [
        (line_id, 0, root, 0) for line_id, root in roots.items() if line_id != root
    ]
    assert (
        len(expected) > 100
        and rows(find_duplicate_lines(documents(spark, enumerate(lines)))) == expected
    )


@given(st.lists(st.text("ab é日", min_size=1, max_size=300), min_size=1, max_size=8))
def test_run_keys_do_not_depend_on_neighbouring_lines(lines):
    similarity = FuzzyLineSimilarity()
    digests = generate_hash_constants(len(lines))
    per_line_keys = [
        similarity.run_keys([line], digests[i : i + 1])[0]
        for i, line in enumerate(lines)
    ]
    assert np.array_equal(similarity.run_keys(lines, digests), per_line_keys)


def test_dedup_keeps_first_occurrences_and_lines_without_words(spark):
    long_line = generate_text(5, 40_000)
    records = [
        (None, "Share this!"),
        (1, f"Share this!\n\n---\n{long_line}\nSHARE  “this”\n---"),
        *[(2, f"Own words\n{replace_words(long_line, [7, 39_990])}\n")] * 2,
        (2, "Other words\nunder the same id"),
        (3, "share this"),
        (4, ""),
        (5, None),
    ]
    result = dedup_lines(
        documents(spark, records, "line", "id", "text_hash", "n_removed")
    )
    assert rows(result, "doc_id", "text", "n_removed") == [
        (None, "Share this!", 0),
        (1, f"Share this!\n\n---\n{long_line}\n---", 1),
        (2, "Other words\nunder the same id", 0),
        *[(2, "Own words\n", 1)] * 2,
        (3, "", 1),
        (4, "", 0),
        (5, None, 0),
    ]
    assert set(rows(result, "line", "id", "text_hash")) == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
