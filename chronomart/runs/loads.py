"""Runners for the jobs that load the full star schema."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from chronomart.audits.histories import audit_fact_references
from chronomart.defaults import (
    CLOSED_YEAR,
    FIRST_LOAD,
    LAST_CLOSE,
    LATEST_LOAD,
    NEXT_LOAD,
)
from chronomart.functions.money import units_and_revenue
from chronomart.functions.times import shift_days
from chronomart.model import (
    CUSTOMER,
    DIMENSIONS,
    SOURCE_TABLES,
    LINES,
    PRODUCT,
    PRODUCTS,
    SALE_SCHEMA,
    Dimension,
    SourceTable,
)
from chronomart.operators.facts import UnmatchedPolicy
from chronomart.operators.merge import get_versions_changed_on
from chronomart.operators.rows import union_by_name
from chronomart.plans import extract, loads, repairs
from chronomart.plans.dimensions import DimensionLoader
from chronomart.plans.late_keys import LateKeyAnalyzer
from chronomart.runs.extracts import create_tracked_warehouse
from chronomart.runs.outage import outage
from chronomart.session import run_concurrently, create_literal_df
from chronomart.sources.catalog import Catalog
from chronomart.sources.dataset import Dataset
from chronomart.sources.scratch import scratch_folder
from chronomart.sources.sizing import needs_rebalance
from chronomart.sources.warehouse import FACT_TABLE, TRACKING_TABLE, Warehouse


def _build_dimensions_before(dataset: Dataset, load_date: str) -> Warehouse:
    """Create a warehouse with all daily dimension merges before `load_date` applied."""
    warehouse = Warehouse.fresh(dataset.spark)
    is_prior_load = col("load_date") < load_date
    loads.for_each_dimension(
        dataset,
        warehouse,
        lambda loader, staged: loader.merge_backlog(staged.filter(is_prior_load)),
    )
    loads.set_first_load_date(warehouse, load_date)
    return warehouse


def _build_loaded_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.fresh(dataset.spark)
    loads.catch_up(dataset, warehouse)
    return warehouse


def _rebuild_facts(
    spark: SparkSession, data_dir: str, unmatched_policy: UnmatchedPolicy
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    loads.rebuild(Dataset(spark, data_dir), warehouse, unmatched_policy)
    return warehouse.fact.read()


def initial_warehouse_load(
    spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD
) -> DataFrame:
    """Build both dimensions and the fact table from the initial snapshot and return the fact table."""
    warehouse = Warehouse.fresh(spark)
    loads.load_day(Dataset(spark, data_dir), warehouse, load_date)
    return warehouse.fact.read().select(*SALE_SCHEMA)


def daily_warehouse_load(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Run one daily load on dimensions built from all earlier days and return the new fact rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_dimensions_before(dataset, load_date)
    loads.load_day(dataset, warehouse, load_date)
    return (
        warehouse.fact.read().filter(col("load_date") == load_date).select(*SALE_SCHEMA)
    )


def daily_load_restart(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Simulate a daily load failing after the customer dimension is published, then retry it.

    Returns row counts for each dimension and the fact table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _build_dimensions_before(dataset, load_date)
    with outage(dataset, PRODUCTS) as failing_dataset:
        loads.load_day(failing_dataset, warehouse, load_date)
    loads.load_day(dataset, warehouse, load_date)

    rows_added = count_if(col("load_date") == load_date).alias("rows_added")

    def summarize_dimension(dimension: Dimension) -> DataFrame:
        history = warehouse.dimension(dimension).read()
        closed_versions = get_versions_changed_on(history, dimension, load_date).filter(
            "action = 'closed'"
        )
        return union_by_name([history, closed_versions.select("action")]).agg(
            lit(dimension.name).alias("table_name"),
            rows_added,
            count("action").alias("rows_closed"),
            count("surrogate_key").alias("total_rows"),
            count_if("is_active").alias("active_rows"),
            countDistinct("surrogate_key").alias("distinct_keys"),
        )

    fact_summary = warehouse.fact.read().agg(
        lit(FACT_TABLE).alias("table_name"), rows_added
    )
    return union_by_name([*map(summarize_dimension, DIMENSIONS), fact_summary])


def daily_cycle_from_source(
    spark: SparkSession, data_dir: str, load_date: str = NEXT_LOAD
) -> DataFrame:
    """Run the daily ETL from the source tables to the star schema and return the new fact rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_tracked_warehouse(dataset)
    loads.for_each_dimension(dataset, warehouse, DimensionLoader.rebuild)
    loads.run_daily_etl(dataset, Catalog.beside(warehouse), warehouse, load_date)
    return warehouse.fact.read().select(*SALE_SCHEMA)


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all landed dates into an empty warehouse and return the fact table.

    The result is the same as running each daily load in sequence.
    """
    return (
        _build_loaded_warehouse(Dataset(spark, data_dir))
        .fact.read()
        .select(*SALE_SCHEMA, "load_date")
    )


def warehouse_rollback(
    spark: SparkSession, data_dir: str, back_to: str = LAST_CLOSE
) -> DataFrame:
    """Load all dates, roll back the entire star schema to `back_to`, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_loaded_warehouse(dataset)
    loads.roll_back(dataset, warehouse, back_to)
    return warehouse.fact.read().select(*SALE_SCHEMA, "load_date")


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dates and count the fact rows that reference a missing or expired dimension version."""
    warehouse = _build_loaded_warehouse(Dataset(spark, data_dir))
    facts = warehouse.fact.read()
    histories = warehouse.histories()
    return union_by_name(
        audit_fact_references(facts, history, dimension)
        for dimension, history in histories.items()
    )


def warehouse_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the full staging history and return the fact table."""
    return _rebuild_facts(spark, data_dir, UnmatchedPolicy.DROP).select(
        *SALE_SCHEMA, "line_amount"
    )


def fact_with_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table, mapping unmatched lines to the unknown member so no revenue is lost."""
    facts = _rebuild_facts(spark, data_dir, UnmatchedPolicy.UNKNOWN_MEMBER)
    return facts.select(*SALE_SCHEMA, "line_amount")


def fact_with_open_first_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table, falling back to the first dimension version for orders that predate it.

    The `assumed` column flags the rows that used this fallback.
    """
    return _rebuild_facts(spark, data_dir, UnmatchedPolicy.FIRST_VERSION).selectExpr(
        *SALE_SCHEMA,
        "greatest(customer_effective, product_effective) > order_date as assumed",
    )


def fact_partition_publish(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Publish all facts by order year and load date, republish one day, and return per-partition totals."""
    warehouse = Warehouse.fresh(spark)
    loads.rebuild(Dataset(spark, data_dir), warehouse)
    loads.publish_daily_facts(warehouse, warehouse.fact.read(), load_date)
    partitions = warehouse.fact.read().groupBy("order_year", "load_date")
    return partitions.agg(
        count("*").alias("line_count"),
        countDistinct("order_id").alias("order_count"),
        *units_and_revenue(),
    )


def fact_rekey_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the fact rows affected by late-arriving dimension versions and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    loads.for_each_dimension(dataset, warehouse, DimensionLoader.rebuild)
    with scratch_folder(spark) as scratch_dir:
        analyzer = LateKeyAnalyzer(dataset, warehouse, scratch_dir)
        warehouse.fact.replace(
            analyzer.facts_as_first_keyed(), needs_rebalance(dataset.staged(LINES))
        )
        warehouse.fact.upsert(analyzer.corrected_facts(), LINES.key)
    return analyzer.changes()


def warehouse_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dates, apply late-arriving changes, and return each fact row with its repair action."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_loaded_warehouse(dataset)
    value_columns = [name for name in SALE_SCHEMA if name not in LINES.key]
    before = warehouse.fact.read().select(
        *LINES.key, struct(*value_columns).alias("old")
    )
    repairs.repair_late_changes(dataset, warehouse)
    after = warehouse.fact.read().select(
        *LINES.key, struct(*value_columns).alias("new")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("restated")
    )
    output_columns = [
        coalesce("new", "old")[name].alias(name) for name in value_columns
    ]
    old_keys = [
        col("old")[dimension.fact_key].alias(f"old_{dimension.role}_key")
        for dimension in DIMENSIONS
    ]
    insert_at = value_columns.index(PRODUCT.fact_key) + 1
    return before.join(after, list(LINES.key), "full").select(
        *LINES.key,
        action.alias("action"),
        *output_columns[:insert_at],
        *old_keys,
        *output_columns[insert_at:],
    )


def legacy_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import earlier legacy customer versions and their sales, and return each version's sale count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    loads.rebuild(dataset, warehouse)
    last_staged_key = DimensionLoader(warehouse, CUSTOMER).last_key()
    repairs.import_customer_history(dataset, warehouse, dataset.legacy(CUSTOMER))
    sale_counts = (
        warehouse.fact.read()
        .groupBy(col(CUSTOMER.fact_key).alias("surrogate_key"))
        .count()
    )
    return (
        warehouse.dimension(CUSTOMER)
        .read()
        .join(sale_counts, "surrogate_key", "left")
        .selectExpr(
            *(name for name in CUSTOMER.schema if name != "load_date"),
            f"if(surrogate_key > {last_staged_key}, 'legacy', 'staging') as origin",
            "zeroifnull(count) as sale_count",
        )
    )


def fact_year_read(
    spark: SparkSession, location: str, year: str = CLOSED_YEAR, size: int = 10
) -> DataFrame:
    """Read one order year from the fact table and flag its first `size` lines.

    Partitions for other years are pruned. If `location` is a dataset directory, a warehouse is
    built from it first.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.fact.state().number:
        warehouse = Warehouse.fresh(spark)
        loads.rebuild(Dataset(spark, location), warehouse)
    sales = warehouse.fact.read(
        lambda partition: partition["order_year"] == str(year)
    ).select(*SALE_SCHEMA)
    preview = (
        sales.select(*LINES.key, lit(True).alias("in_preview"))
        .orderBy(*LINES.key)
        .limit(size)
    )
    return sales.join(broadcast(preview), list(LINES.key), "left").fillna(
        {"in_preview": False}
    )


class _EmptySource(Dataset):
    """A dataset whose source tables are all empty."""

    def source(self, table: SourceTable) -> DataFrame:
        return create_literal_df(self.spark, [], table.source_schema)


def _snapshot_sql_tables(catalog: Catalog, stage: str) -> list[Row]:
    """Query current row counts for the staging, dimension and fact tables, plus staging watermarks."""
    database = catalog.database
    watermark_queries = {
        f"staging_{table.name}": f"(SELECT max(last_value) FROM {database}.{TRACKING_TABLE} WHERE table_name = '{table.name}')"
        for table in SOURCE_TABLES
    }
    count_queries = (
        f"SELECT '{stage}', '{name}', row_count, {watermark_queries.get(name, 'null')}"
        f" FROM (SELECT count(*) AS row_count FROM {database}.{name})"
        for name in (
            *watermark_queries,
            *(dimension.name for dimension in DIMENSIONS),
            FACT_TABLE,
        )
    )
    return catalog.spark.sql(" UNION ALL ".join(count_queries)).collect()


def warehouse_sql_tables(
    spark: SparkSession, data_dir: str, first_load: str = FIRST_LOAD
) -> DataFrame:
    """Query the catalog tables after the initial load, after all loads, and after a day with no new data.

    The watermarks are cleared before that last day, and its regular ETL run restores them.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    catalog = Catalog.beside(warehouse)
    last_load = max([first_load, *loads.landed_dates(dataset)])

    def land_and_register(table: SourceTable, end_date: str) -> None:
        catalog.landing.land_history(
            table, dataset.staged(table).filter(col("load_date") <= end_date)
        )
        catalog.register(table)

    snapshot_rows = []
    stages = [
        ("initial", first_load, extract.bootstrap),
        ("daily", last_load, extract.advance_marks),
    ]
    for stage, end_date, update_watermarks in stages:
        run_concurrently(
            spark,
            (partial(land_and_register, table, end_date) for table in SOURCE_TABLES),
        )
        update_watermarks(catalog, warehouse, end_date)
        loads.catch_up(catalog, warehouse)
        snapshot_rows += _snapshot_sql_tables(catalog, stage)
    warehouse.tracking.replace(
        warehouse.tracking.read().withColumn("last_value", lit(None))
    )
    loads.run_daily_etl(
        _EmptySource(spark, data_dir), catalog, warehouse, shift_days(last_load, 1)
    )
    schema = {
        "stage": "string",
        "table_name": "string",
        "row_count": "bigint",
        "last_value": "string",
    }
    return create_literal_df(
        spark, snapshot_rows + _snapshot_sql_tables(catalog, "idle"), schema
    )
