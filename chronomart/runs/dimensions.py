"""Runners for the jobs that build, merge, repair and roll back a dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, isnull, lit, when

from chronomart.defaults import FIRST_LOAD, LAST_CLOSE, LATEST_LOAD, NEXT_LOAD
from chronomart.functions.times import shift_days
from chronomart.model import CUSTOMER, CUSTOMERS, PRODUCT, PRODUCTS, Dimension
from chronomart.operators import merge
from chronomart.operators.history import select_dated_rows, get_first_landed_states
from chronomart.operators.numbering import with_row_number
from chronomart.operators.rows import union_by_name
from chronomart.operators.skew import skew_join
from chronomart.plans.dimensions import (
    CurrentStateLoader,
    DimensionLoader,
    greatest_key,
)
from chronomart.sources.dataset import (
    Dataset,
    landed_before,
    read_staged_rows,
    landed_since,
)
from chronomart.sources.warehouse import Warehouse


def _build_dimension_before(
    dataset: Dataset, dimension: Dimension, load_date: str
) -> DimensionLoader:
    """Build a new dimension with all daily merges before `load_date` applied and return its loader."""
    loader = DimensionLoader(Warehouse.fresh(dataset.spark), dimension)
    loader.merge_backlog(landed_before(dataset, dimension.feed, load_date))
    return loader


def customer_dim_initial_load(
    spark: SparkSession, data_dir: str, load_date: str = FIRST_LOAD
) -> DataFrame:
    """Create an active version for each customer in the initial snapshot and return the dimension."""
    loader = DimensionLoader(Warehouse.fresh(spark), CUSTOMER)
    loader.merge_day(Dataset(spark, data_dir).staged(CUSTOMERS), load_date)
    return loader.read()


def customer_dim_daily_merge(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Merge one day of customer changes and return the full updated dimension."""
    dataset = Dataset(spark, data_dir)
    loader = _build_dimension_before(dataset, CUSTOMER, load_date)
    loader.merge_day(dataset.staged(CUSTOMERS), load_date)
    return loader.read()


def product_dim_daily_merge(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Merge one day of product changes and return the versions that the merge closed or opened."""
    dataset = Dataset(spark, data_dir)
    loader = _build_dimension_before(dataset, PRODUCT, load_date)
    loader.merge_day(dataset.staged(PRODUCTS), load_date)
    return merge.get_versions_changed_on(loader.read(), PRODUCT, load_date).select(
        "action", *PRODUCT.schema
    )


def product_dim_merge_on_change(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Merge one day of product rows into the full history, skipping no-op updates."""
    dataset = Dataset(spark, data_dir)
    loader = DimensionLoader(Warehouse.fresh(spark), PRODUCT)
    loader.rebuild(landed_before(dataset, PRODUCTS, load_date))
    loader.merge_day(dataset.staged(PRODUCTS), load_date, on_change=True)
    return loader.read()


def customer_batch_classify(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Dry-run a merge by classifying each customer row staged on `load_date`. Writes nothing."""
    dataset = Dataset(spark, data_dir)
    prior_rows = select_dated_rows(
        landed_before(dataset, CUSTOMERS, load_date), CUSTOMER
    )
    current = get_first_landed_states(prior_rows, [CUSTOMER.key])
    classified = merge.classify_staged_rows(
        current, read_staged_rows(dataset, CUSTOMERS, load_date), CUSTOMER
    )
    return classified.select(
        "customer_id", "last_updated", "current_effective", "verdict"
    )


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer history from all landed changes in one batch, dropping unchanged versions."""
    loader = DimensionLoader(Warehouse.fresh(spark), CUSTOMER)
    loader.rebuild(Dataset(spark, data_dir).staged(CUSTOMERS), drop_unchanged=True)
    return loader.read()


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to staged customer versions that are missing from the legacy dimension.

    New keys start after the legacy dimension's maximum key.
    """
    dataset = Dataset(spark, data_dir)
    version_key = [CUSTOMER.key, "effective_date"]
    legacy = dataset.legacy(CUSTOMER)
    staged = (
        select_dated_rows(dataset.staged(CUSTOMERS), CUSTOMER)
        .select(*version_key)
        .distinct()
    )
    new_versions = staged.join(
        legacy.select(*version_key).distinct(), version_key, "left_anti"
    )
    return with_row_number(
        new_versions, version_key, "surrogate_key", start=greatest_key(legacy) + 1
    )


def late_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert late-arriving customer versions skipped by daily loads and return the affected versions."""
    staged = Dataset(spark, data_dir).staged(CUSTOMERS)
    loader = DimensionLoader(Warehouse.fresh(spark), CUSTOMER)
    loader.merge_backlog(staged)
    before = loader.read().selectExpr("surrogate_key", "expiry_date as old_expiry")
    loader.splice_skipped(staged)
    return (
        loader.read()
        .join(before, "surrogate_key", "left")
        .filter("not (old_expiry <=> expiry_date)")
        .selectExpr(
            "customer_id",
            "effective_date",
            "if(old_expiry is null, 'inserted', 'shortened') as action",
            "load_date as arrived_on",
            "old_expiry",
            "expiry_date as new_expiry",
            "address",
            "membership_tier",
        )
    )


def customer_dim_snapshot_sync(
    spark: SparkSession, data_dir: str, taken_on: str = NEXT_LOAD
) -> DataFrame:
    """Reconcile the staged customer history with an end-of-day source snapshot.

    Detects hard deletes and updates that did not change `last_updated`, both of which
    timestamp-based extracts miss. Returns each version with the action applied to it.
    """
    dataset = Dataset(spark, data_dir)
    loader = DimensionLoader(Warehouse.fresh(spark), CUSTOMER)
    loader.rebuild(dataset.staged(CUSTOMERS))
    before = loader.read().selectExpr("surrogate_key", "is_active as was_active")
    loader.sync(dataset.source(CUSTOMERS), shift_days(taken_on, 1))
    active_customers = (
        loader.read().filter("is_active").selectExpr("customer_id", "true as lives_on")
    )
    action = (
        when(isnull("was_active"), "opened")
        .when(col("was_active") == col("is_active"), "kept")
        .when(col("lives_on"), "closed")
        .otherwise("deleted")
    )
    joined = skew_join(
        loader.read().join(before, "surrogate_key", "left"),
        active_customers,
        "customer_id",
        "left",
    )
    return joined.select(*CUSTOMER.schema, action.alias("action")).drop("load_date")


def legacy_dim_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the corrupt legacy customer dimension and return it with its old keys."""
    loader = DimensionLoader(Warehouse.fresh(spark), CUSTOMER)
    return loader.adopt(Dataset(spark, data_dir).legacy(CUSTOMER))


def current_customers_upsert(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Upsert the rows landed since `load_date` into the current customers table and return it."""
    dataset = Dataset(spark, data_dir)
    loader = CurrentStateLoader(Warehouse.fresh(spark), CUSTOMER)
    loader.upsert(landed_before(dataset, CUSTOMERS, load_date))
    loader.upsert(landed_since(dataset, CUSTOMERS, load_date))
    return loader.read()


def dimension_load_rollback(
    spark: SparkSession, data_dir: str, back_to: str = LAST_CLOSE
) -> DataFrame:
    """Roll back product loads after `back_to` and return the dimension with reopened versions flagged."""
    loader = DimensionLoader(Warehouse.fresh(spark), PRODUCT)
    loader.merge_backlog(Dataset(spark, data_dir).staged(PRODUCTS))
    before = loader.read().selectExpr("surrogate_key", "is_active as was_active")
    loader.roll_back(back_to)
    joined = loader.read().join(before, "surrogate_key")
    return joined.selectExpr(
        *PRODUCT.schema, "is_active and not was_active as reopened"
    )


def dimension_partition_preview(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD, size: int = 10
) -> DataFrame:
    """Load the customer dimension and return the first `size` versions inserted on `load_date`."""
    loader = DimensionLoader(Warehouse.fresh(spark), CUSTOMER)
    loader.merge_backlog(Dataset(spark, data_dir).staged(CUSTOMERS))
    return (
        loader.read()
        .filter(col("load_date") == load_date)
        .orderBy(CUSTOMER.key)
        .limit(size)
    )


def dimension_atomic_publish(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Write a product merge without committing it, then retry the merge.

    Returns the dimension statistics visible to a reader at each stage.
    """
    dataset = Dataset(spark, data_dir)
    loader = _build_dimension_before(dataset, PRODUCT, load_date)

    def get_visible_stats(stage: str) -> DataFrame:
        reader = Warehouse(spark, loader.warehouse.root).dimension(PRODUCT)
        return reader.read().agg(
            lit(stage).alias("stage"),
            count("*").alias("versions"),
            count_if("is_active").alias("active_versions"),
            countDistinct("product_id").alias("products"),
            F.max("effective_date").alias("max_effective"),
        )

    before = get_visible_stats("before")
    loader.draft_merge(read_staged_rows(dataset, PRODUCTS, load_date))
    interrupted = get_visible_stats("interrupted")
    loader.merge_day(dataset.staged(PRODUCTS), load_date)
    return union_by_name([before, interrupted, get_visible_stats("after")])
