"""Deduplication, union and ranking helpers for DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from chronomart.model import SOURCE_TABLES, LINES, SourceTable


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def transform_where(
    rows: DataFrame,
    condition: Column | bool,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to matching rows and pass the rest through. `condition` must never be null."""
    if isinstance(condition, bool):
        return transform(rows) if condition else rows
    return union_by_name([transform(rows.filter(condition)), rows.filter(~condition)])


def union_table_reports(
    build_report: Callable[[SourceTable], DataFrame],
    tables: Iterable[SourceTable] = SOURCE_TABLES,
) -> DataFrame:
    """Build a report for each table and union the results, with `table_name` as the first column."""
    return union_by_name(
        build_report(table).select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def primary_key_columns(table: SourceTable) -> list[Column]:
    """Return the table's primary key as `id` and `line_product_id` (null except for order lines)."""
    product_id = col("product_id") if table is LINES else lit(None).cast("bigint")
    return [col(table.id_column).alias("id"), product_id.alias("line_product_id")]


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep one row per key: the greatest by `order_by`, then by the remaining columns left to right.

    Nulls sort lowest. The ordering is total, so the result does not depend on input order or
    partitioning. Using an aggregate lets each task deduplicate map-side before the shuffle.
    `aggregates` adds columns computed over all rows of each key.
    """
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    aggregated = rows.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = [
        name if name in keys else f"_winner.{name}" for name in rows.columns
    ]
    return aggregated.selectExpr(*output_columns, *aggregates)


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in every map task (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so only those candidates are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
