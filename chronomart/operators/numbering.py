"""Assign surrogate keys, row numbers and ranks without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from chronomart.operators.skew import skew_join
from chronomart.sources.scratch import materialize

# Use far more buckets than any cluster has tasks, so that each bucket stays small.
NUM_KEY_BUCKETS = 2**18


def with_surrogate_keys(
    df: DataFrame, unique_key: Sequence[str], above: int
) -> DataFrame:
    """Add a unique `surrogate_key` greater than `above`; the keys may have gaps.

    Rows must be unique on `unique_key`. They are hashed into buckets, and each bucket assigns keys
    from its own residue class. Keys depend only on the input rows, so they are deterministic across
    task retries and reruns. This takes one shuffle and no extra pass.
    """
    bucket = pmod(xxhash64(*unique_key), lit(NUM_KEY_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        "surrogate_key", index_in_bucket * NUM_KEY_BUCKETS + bucket + (above + 1)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    within: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from `start` as column `name`; `order_by` must be a total order.

    Rows are range-partitioned, numbered within each partition and materialized once, so positions
    stay stable even if an executor is lost later. Each partition is then offset by the row counts
    of the preceding ones; there is one offset per shuffle partition.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(partitioned.withColumns(position_columns), within)
    offsets = {}
    for index, min_serial, size in sorted(
        numbered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    ):
        offsets[index] = start - min_serial
        start += size
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return numbered.selectExpr(
        *df.columns, f"_serial + array({offsets_sql})[_range] as {name}"
    )


def with_rank(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Add a rank by descending `measure`, with gaps after ties. `measure` must be non-null and `key` unique."""
    numbered = with_row_number(df, [desc(measure), key], name)
    ranks = numbered.groupBy(measure).agg(F.min(name).alias(name))
    return skew_join(numbered.drop(name), ranks, measure).select(*numbered.columns)
