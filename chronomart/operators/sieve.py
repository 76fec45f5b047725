"""Bloom filter pre-filtering to avoid shuffling rows that cannot match a join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from chronomart.operators.skew import skew_join

# Up to this many keys, Spark broadcasts them automatically.
FEW_KEYS = 250_000
# Cap on the filter size. Additional keys raise the false positive rate but do not affect results.
_MAX_BLOOM_WORDS = 2**20
_KEYS_PER_BLOOM_WORD = 6


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows that may match `keys`, and a possibly empty list of DataFrames that cannot.

    `count` is the approximate number of keys. Large key sets are summarized in a Bloom filter:
    a broadcast table of 64-bit words, in which each key sets three bits of one word.
    """
    if count <= FEW_KEYS:
        return rows, []
    hash_sql = f"xxhash64({', '.join(f'cast({name} as {dtype})' for name, dtype in rows.select(*keys.columns).dtypes)})"
    word_index = expr(
        f"pmod(shiftright({hash_sql}, 18), {min(_MAX_BLOOM_WORDS, 1 + count // _KEYS_PER_BLOOM_WORD)})"
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask_sql}) as _bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = expr(f"(({mask_sql}) & ~zeroifnull(_bits)) = 0")
    return probed.filter(might_match).drop(*bloom_filter.columns), [
        probed.filter(~might_match).drop(*bloom_filter.columns)
    ]


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Anti-join `rows` with the materialized `keys`. Of the returned parts, only the first may be shuffled."""
    candidates, unmatched_parts = split_by_bloom_filter(rows, keys, keys.count())
    return [
        skew_join(candidates, keys, keys.columns, "left_anti").select(*rows.columns),
        *unmatched_parts,
    ]
