"""Small synthetic test corpora and brute-force reference implementations."""

import os
import random
from itertools import combinations

import pyarrow as pa

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, positions, seed=0) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(spark, records, *extra_columns: str, partitions: int = 2):
    """Build a DataFrame from `(doc_id, text)` records, adding string `extra_columns` to test name collisions."""
    records = list(records)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
        "text": pa.array([text for _, text in records], pa.string()),
        **{
            name: pa.array(["mine"] * len(records), pa.string())
            for name in extra_columns
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Edge-case inputs for tokenizers.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a" + " " * 37 + "b  \t\r\n\n c ",
    "It's 2024, isn't it?! Wait... 3.14, x., y!, 'S. ,.",
    "ÉCOLE école J̌ İstanbul ΟΔΟΣ, Straße. ́x   y\x1fz\x00",
    "日本語のテキスト。🙂👩‍👩‍👧 \U00010348",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s></s><0x41>",
    "a" * 700 + "=" * 333 + "ab" * 100,
]
