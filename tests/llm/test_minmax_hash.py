import random

import numpy as np
import pyarrow as pa

from chronomart.llm import banding, grouping, tables
from chronomart.llm.minmax_hash import MinMaxHash, drop_near_duplicates, near_duplicates
from tests.llm.support import (
    brute_force_components,
    documents,
    generate_text,
    replace_words,
)
from tests.support import rows


def shingles(text, size=5):
    words = text.split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    }


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_same_size_minhash():
    def make_text(pair_id, start, stop):
        return " ".join(f"w{pair_id}x{index}" for index in range(start, stop))

    texts = [
        make_text(pair_id, *span)
        for pair_id in range(2_000)
        for span in ((0, 6), (2, 8))
    ]
    _, signatures = MinMaxHash(shingle_words=1).signatures(pa.array(texts))
    estimates = ((signatures[::2] == signatures[1::2]).mean(axis=(1, 2)) - 1 / 256) / (
        1 - 1 / 256
    )
    assert (
        abs(estimates.mean() - 0.5) < 0.004
        and np.var(estimates) < 0.25 / signatures[0].size
    )


def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(banding, "TILE_SIDE", 8)
    monkeypatch.setattr(grouping, "LINKS_PER_TASK", 60)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    cluster = [
        replace_words(
            generate_text(0, 150), rng.sample(range(150), rng.randint(1, 4)), n
        )
        for n in range(90)
    ]
    chain = [
        replace_words(generate_text(1, 150), range(0, 12 * step, 6))
        for step in range(12)
    ]
    texts = [
        *cluster,
        *chain,
        *[cluster[0]] * 60,
        *(f"{generate_text(2, 60)} {generate_text(n, 40)}" for n in range(10, 40)),
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    component_ids = brute_force_components(
        range(len(shingle_sets)),
        lambda a, b: 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b]),
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    ]
    assert rows(near_duplicates(documents(spark, enumerate(texts)))) == expected


def test_pair_text_join_salts_skewed_leader_key(spark):
    texts_df = spark.range(3_000).selectExpr("id", "string(id) as text")
    pairs_df = texts_df.filter("id between 1 and 2500 or id = 2999").selectExpr(
        "id", "if(id < 2999, 0L, 2998L) as leader"
    )
    joined_df = banding._join_pair_texts(pairs_df, texts_df)
    assert rows(joined_df, "id", "text", "leader_text") == [
        (member_id, str(member_id), str(leader_id))
        for member_id, leader_id in rows(pairs_df)
    ]
    group_sizes = [
        size for (size,) in rows(joined_df.groupBy("leader", "lane").count(), "count")
    ]
    assert len(group_sizes) == 51 and max(group_sizes) < 100


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(3, 60_000)
    input_rows = [
        (None, "a b"),
        *[(1, "a b")] * 2,
        (2, " A\tB\n"),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "É b"),
        (7, "é b"),
        (8, "a b c d e f g h"),
        (9, "a b c d e f g h i"),
        (10, long_text),
        (11, f"{generate_text(4, 2_000)} {long_text}"),
    ]
    docs_df = documents(spark, input_rows, "id", "kept", "digest")
    assert rows(near_duplicates(docs_df), "doc_id", "component_id", "kept") == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        (2, 1, False),
        *((doc_id, doc_id, True) for doc_id in range(3, 9)),
        (9, 8, False),
        (10, 10, True),
        (11, 10, False),
    ]
    assert MinMaxHash().signatures(pa.array(["", " ", "a", "a a a a a a a"]))[
        0
    ].tolist() == [0, 0, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [], "kept")).collect() == []
