"""Validate and deduplicate staged rows before loading."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from chronomart.model import LINES, ORDERS, SourceTable, to_ddl
from chronomart.operators.facts import get_latest_lines
from chronomart.operators.rows import union_by_name
from chronomart.session import run_concurrently
from chronomart.sources.scratch import write_and_read_back

ACCEPTED = "ok"


def verdict(table: SourceTable) -> Column:
    """Return the first validation rule a staged row fails, or 'ok'. Text and foreign keys are not validated."""
    rules = []
    if table.checks_time:
        rules.append(("no_time", f"{table.check_column} is null"))
    if table is ORDERS:
        rules.append(("no_customer", "customer_id is null"))
    if table is LINES:
        rules.append(("bad_quantity", "quantity is null or quantity < 1"))
    if amount_col := table.amount_column:
        rules.append(("bad_amount", f"{amount_col} is null or {amount_col} < 0"))
    return coalesce(
        *(when(expr(failure_expr), name) for name, failure_expr in rules), lit(ACCEPTED)
    )


def validate(
    staged_tables: Mapping[SourceTable, DataFrame], output_dir: str
) -> DataFrame:
    """Split staged rows into `<output_dir>/accepted/<table>` and `<output_dir>/quarantine/<table>`.

    Nothing is written if any table has a schema mismatch. Returns row counts per table, load
    date and validation result, computed from the written output.
    """
    for table, df in staged_tables.items():
        if df.dtypes != list(table.staging_schema.items()):
            actual_ddl = to_ddl(dict(df.dtypes))
            expected_ddl = to_ddl(table.staging_schema)
            raise ValueError(
                f"staging_{table.name} has ({actual_ddl}) instead of ({expected_ddl})"
            )

    def validate_and_write(table: SourceTable, df: DataFrame) -> DataFrame:
        checked_df = df.withColumn("verdict", verdict(table))
        is_valid = col("verdict") == ACCEPTED
        accepted_df = write_and_read_back(
            checked_df.filter(is_valid).drop("verdict"),
            f"{output_dir}/accepted/{table.name}",
        )
        rejected_df = write_and_read_back(
            checked_df.filter(~is_valid), f"{output_dir}/quarantine/{table.name}"
        )
        written_df = union_by_name(
            [accepted_df.withColumn("verdict", lit(ACCEPTED)), rejected_df]
        )
        return written_df.select(
            lit(table.name).alias("table_name"), "load_date", "verdict"
        )

    spark = next(iter(staged_tables.values())).sparkSession
    results = union_by_name(
        run_concurrently(
            spark,
            (partial(validate_and_write, *item) for item in staged_tables.items()),
        )
    )
    return results.groupBy(*results.columns).agg(count("*").alias("row_count"))


def compact_lines(staged_lines: DataFrame, path: str) -> DataFrame:
    """Deduplicate order lines and write the latest row per key to `path`, with the key's original row count."""
    deduplicated_lines = get_latest_lines(
        staged_lines, first_load_date=F.min("load_date"), copies=count("*")
    )
    # Range partitioning spreads a full load across many tasks but keeps a small daily batch in one or two files.
    return write_and_read_back(
        deduplicated_lines.repartitionByRange("load_date", *LINES.key),
        path,
        "load_date",
    )
