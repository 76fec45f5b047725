"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A key is hot if it exceeds either this row count or this fraction of all rows.
HOT_KEY_ROWS = 100_000
HOT_KEY_FRACTION = 0.05
SAMPLE_FRACTION = 0.01


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Check a sample of the key column for a hot key. This affects only the query plan, never results."""
    counts = rows.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    max_count, total_count = counts.selectExpr(
        "zeroifnull(max(count))", "zeroifnull(sum(count))"
    ).first()
    return max_count > min(
        HOT_KEY_ROWS * SAMPLE_FRACTION, HOT_KEY_FRACTION * total_count
    )


def mask_partitioning(key: str) -> str:
    """Return a SQL expression that equals `key` but hides its partitioning from the planner.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and no later step relies on the join's partitioning. An input that was just
    aggregated by the join key retains its partitioning, which would silently prevent the split.
    """
    return f"greatest({key}, {key})"


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that AQE can convert to a broadcast join or split on skewed partitions."""
    keys = [on] if isinstance(on, str) else list(on)
    masked_key = expr(mask_partitioning(keys[0]))
    return left.join(right.withColumn(keys[0], masked_key), keys, how).withColumn(
        keys[0], masked_key
    )
