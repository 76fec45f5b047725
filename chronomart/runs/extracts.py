"""Runners for the jobs that extract, register and validate source data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, isnull, lit

from chronomart.defaults import FIRST_LOAD, NEXT_LOAD
from chronomart.functions.money import AMOUNT, round_to_cents
from chronomart.model import SOURCE_TABLES, LINES, ORDERS, TRACKING_SCHEMA, SourceTable
from chronomart.operators.rows import union_table_reports, primary_key_columns
from chronomart.plans import extract, staging
from chronomart.runs.outage import outage
from chronomart.session import run_concurrently
from chronomart.sources.catalog import Catalog
from chronomart.sources.dataset import Dataset, read_staged_rows
from chronomart.sources.marks import format_mark, read_marks
from chronomart.sources.scratch import new_scratch_path
from chronomart.sources.warehouse import TRACKING_TABLE, Warehouse


def create_tracked_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse that resumes from the dataset's watermarks and staged rows."""
    warehouse = Warehouse.fresh(dataset.spark)
    extract.take_over(warehouse, dataset.tracking(), dataset)
    return warehouse


def _id_range(table: SourceTable) -> list[Column]:
    return [
        F.min(table.id_column).alias("min_id"),
        F.max(table.id_column).alias("max_id"),
    ]


def _compute_control_totals(catalog: Catalog, load_date: str) -> DataFrame:
    """Compute per-table control totals of one day's landed files for reconciliation with the source."""

    def compute_table_totals(table: SourceTable) -> DataFrame:
        null_count = sum(count_if(isnull(name)) for name in table.landed_schema)
        amount_sum = (
            F.sum(round_to_cents(table.amount_column))
            if table.amount_column
            else lit(None)
        )
        return read_staged_rows(catalog, table, load_date).agg(
            count("*").alias("row_count"),
            *_id_range(table),
            F.max(table.check_column).alias("max_check"),
            null_count.alias("null_cells"),
            amount_sum.cast(AMOUNT).alias("amount_sum"),
        )

    return union_table_reports(compute_table_totals)


def initial_extract(
    spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD
) -> DataFrame:
    """Run a full extract of the four source tables and return control totals for the landed files."""
    catalog = Catalog.beside(Warehouse.fresh(spark))
    extract.extract_full(Dataset(spark, data_dir), catalog.landing, load_date)
    for table in SOURCE_TABLES:
        catalog.register(table)
    return _compute_control_totals(catalog, load_date)


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD
) -> DataFrame:
    """Create all tables over the first landed partitions and return initial watermarks and row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    catalog = Catalog.beside(warehouse)

    def land_table(table: SourceTable) -> None:
        catalog.landing.land(
            table, read_staged_rows(dataset, table, load_date), load_date
        )

    run_concurrently(spark, (partial(land_table, table) for table in SOURCE_TABLES))
    extract.bootstrap(catalog, warehouse, load_date)
    row_counts = union_table_reports(
        lambda table: catalog.staged(table).agg(count("*").alias("staged_rows"))
    )
    watermarks = spark.table(f"{catalog.database}.{TRACKING_TABLE}")
    return watermarks.join(row_counts, "table_name").select(
        *TRACKING_SCHEMA, "staged_rows"
    )


def incremental_extract(
    spark: SparkSession, data_dir: str, load_date: str = NEXT_LOAD
) -> DataFrame:
    """Run a daily extract and return each table's old and new watermarks and landed row statistics."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_tracked_warehouse(dataset)
    catalog = Catalog.beside(warehouse)
    old_watermarks = read_marks(warehouse.tracking.read())
    extract.extract_changes(dataset, catalog, warehouse, load_date)

    def summarize_extract(table: SourceTable) -> DataFrame:
        return read_staged_rows(catalog, table, load_date).agg(
            lit(format_mark(table, old_watermarks[table])).alias("old_mark"),
            count("*").alias("rows_landed"),
            *_id_range(table),
        )

    new_watermarks = warehouse.tracking.read().withColumnRenamed(
        "last_value", "new_mark"
    )
    return union_table_reports(summarize_extract).join(new_watermarks, "table_name")


def incremental_extract_restart(
    spark: SparkSession, data_dir: str, load_date: str = NEXT_LOAD
) -> DataFrame:
    """Simulate a daily extract failing on its last table, retry it, and return the landed rows' keys."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_tracked_warehouse(dataset)
    catalog = Catalog.beside(warehouse)
    initial_tracking_state = warehouse.tracking.state()
    with outage(dataset, LINES) as failing_dataset:
        extract.extract_changes(failing_dataset, catalog, warehouse, load_date)
    if warehouse.tracking.state() != initial_tracking_state:
        raise RuntimeError("the failed extract moved the marks")
    extract.extract_changes(dataset, catalog, warehouse, load_date)
    return union_table_reports(
        lambda table: read_staged_rows(catalog, table, load_date).select(
            *primary_key_columns(table), col(table.check_column).alias("check_value")
        )
    )


def register_landed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged rows by load date, register the partitions, and return per-partition statistics."""
    dataset = Dataset(spark, data_dir)
    catalog = Catalog.beside(Warehouse.fresh(spark))

    def land_and_register(table: SourceTable) -> None:
        catalog.landing.land_history(table, dataset.staged(table))
        catalog.register(table)

    run_concurrently(
        spark, (partial(land_and_register, table) for table in SOURCE_TABLES)
    )
    return union_table_reports(
        lambda table: catalog.staged(table)
        .groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            countDistinct(table.id_column).alias("distinct_ids"),
            *_id_range(table),
        )
    )


def missed_orders_extract(
    spark: SparkSession, data_dir: str, load_date: str = NEXT_LOAD
) -> DataFrame:
    """Extract orders skipped by the order-date watermark and return each with the reason it was missed."""
    dataset = Dataset(spark, data_dir)
    catalog = Catalog.beside(Warehouse.fresh(spark))
    extract.extract_missed_orders(
        dataset, dataset, dataset.tracking(), catalog, load_date
    )
    return extract.explain_missed(read_staged_rows(catalog, ORDERS, load_date), dataset)


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows into accepted and quarantined sets and return row counts by date and result."""
    dataset = Dataset(spark, data_dir)
    staged = {table: dataset.staged_as_found(table) for table in SOURCE_TABLES}
    return staging.validate(staged, new_scratch_path(spark, "validation"))


def staging_line_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the staged order lines, deduplicated by key, and return the compacted table."""
    return staging.compact_lines(
        Dataset(spark, data_dir).staged(LINES), new_scratch_path(spark, "lines")
    )
