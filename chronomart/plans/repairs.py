"""Jobs that backfill dimension versions into a loaded warehouse and restate the affected orders.

Each job publishes the dimension and fact tables atomically and preserves existing surrogate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, some, to_date, when

from chronomart.model import CUSTOMER, FACT_SCHEMA, LINES, ORDERS, PRODUCT, Dimension
from chronomart.operators.facts import UnmatchedPolicy, build_facts, latest_orders
from chronomart.operators.history import spans
from chronomart.operators.rows import union_by_name
from chronomart.operators.sieve import split_by_bloom_filter
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.plans.dimensions import DimensionLoader
from chronomart.plans.loads import (
    Rules,
    for_each_dimension,
    is_outstanding,
    landed_dates,
    get_loaded_dates,
)
from chronomart.sources.dataset import Staging
from chronomart.sources.published import semi_join_keys
from chronomart.sources.scratch import materialize, scratch_folder
from chronomart.sources.warehouse import Warehouse

_MAX_DATE = "9999-12-31"


def _in_loaded_date_range(warehouse: Warehouse) -> Column:
    first_date = warehouse.fact.state().notes.get("first_date", "")
    return col("load_date").between(
        first_date, max(get_loaded_dates(warehouse), default="")
    )


def _get_new_version_intervals(
    loader: DimensionLoader, last_key: int, since: str, scratch: str
) -> DataFrame:
    """Return validity intervals and first-seen load dates for versions above `last_key` or loaded after `since`."""
    history, key = loader.read(), loader.dimension.key
    is_inserted = col("surrogate_key") > last_key
    versions = history.filter(is_inserted | (col("load_date") > since))
    intervals = spans(
        versions,
        key,
        when(is_inserted, _MAX_DATE).otherwise(col("load_date")).alias("seen_on"),
    )
    if Rules.of(loader.warehouse).unmatched is UnmatchedPolicy.FIRST_VERSION:
        first_dates = history.groupBy(key).agg(F.min("effective_date").alias("first"))
        intervals = (
            skew_join(intervals, first_dates, key)
            .withColumn("valid_from", expr("nullif(valid_from, first)"))
            .drop("first")
        )
    return materialize(intervals, scratch)


def _overtaken(
    df: DataFrame, intervals: DataFrame, dimension: Dimension, scratch: str
) -> DataFrame:
    """Return the order IDs of rows loaded before their matching dimension version was available."""
    candidates, _ = split_by_bloom_filter(
        df, intervals.select(dimension.key), intervals.count()
    )
    matched_df = Timelines.measured(intervals, dimension.key, scratch).look_up(
        candidates, intervals, "order_date"
    )
    return matched_df.filter("seen_on > load_date").select("order_id")


def _restate(
    staging: Staging, warehouse: Warehouse, order_ids: DataFrame, scratch: str
) -> None:
    """Recompute the facts for `order_ids` to match a full rebuild, skipping writes for unchanged rows."""
    order_ids = materialize(order_ids.distinct(), scratch)
    orders, lines = (
        semi_join_keys(
            staging.staged(table).filter(_in_loaded_date_range(warehouse)), order_ids
        )
        for table in (ORDERS, LINES)
    )
    expected_facts = build_facts(
        orders, lines, warehouse.histories(), Rules.of(warehouse).unmatched, scratch
    )
    combined_facts = union_by_name(
        [
            expected_facts.withColumn("is_due", lit(True)),
            semi_join_keys(warehouse.fact.read(), order_ids),
        ]
    )
    row_counts = combined_facts.groupBy(*FACT_SCHEMA).agg(
        count("*").alias("sides"), F.max("is_due").alias("is_due")
    )
    diff_df = materialize(row_counts.filter("sides = 1"), scratch)
    warehouse.fact.publish(
        warehouse.fact.draft_upsert(
            diff_df.filter("is_due"), diff_df.select(*LINES.key)
        )
    )


def _find_orders_split_across_loads(
    staging: Staging, warehouse: Warehouse, since: str, scratch: str
) -> DataFrame:
    """Return the IDs of orders with missed rows, or with multiple load dates including one after `since`."""
    arrivals = union_by_name(
        staging.staged(table).select("order_id", "load_date")
        for table in (ORDERS, LINES)
    )
    arrivals = arrivals.filter(_in_loaded_date_range(warehouse))
    is_missed = is_outstanding(warehouse)
    candidate_ids = materialize(
        arrivals.filter((col("load_date") > since) | is_missed)
        .select("order_id")
        .distinct(),
        scratch,
    )
    is_split_or_missed = (
        F.min(to_date("load_date")) < F.max(to_date("load_date"))
    ) | some(is_missed)
    return (
        semi_join_keys(arrivals, candidate_ids)
        .groupBy("order_id")
        .agg(is_split_or_missed.alias("apart"))
        .filter("apart")
        .drop("apart")
    )


def repair_late_changes(staging: Staging, warehouse: Warehouse) -> None:
    """Backfill dimension versions skipped by daily loads and restate the facts to match a full rebuild.

    Surrogate key lookups are rerun only for orders split across load dates and orders with a
    late-arriving dimension version. Data handled by an earlier repair or rebuild is skipped.
    Late-arriving batches dated before the latest loaded date are also processed.
    """
    with warehouse.all_at_once() as txn, scratch_folder(warehouse.spark) as scratch:
        last_repaired_date = txn.fact.state().notes.get("repaired", "")
        loaded_dates = get_loaded_dates(txn)
        last_loaded_date = max(loaded_dates, default="")

        def backfill_dimension(
            loader: DimensionLoader, staged_df: DataFrame
        ) -> DataFrame:
            last_key = loader.last_key()
            loader.splice_skipped(
                staged_df.filter(col("load_date") <= last_loaded_date),
                Rules.of(txn).on_change,
            )
            return _get_new_version_intervals(
                loader,
                last_key,
                max(last_repaired_date, min(loaded_dates, default="")),
                scratch,
            )

        customer_intervals, product_intervals = for_each_dimension(
            staging, txn, backfill_dimension
        )
        min_valid_from = (
            union_by_name([customer_intervals, product_intervals])
            .selectExpr(f"min(nvl(valid_from, {-(2**63)}))")
            .first()[0]
        )
        in_repair_range = _in_loaded_date_range(txn) & (
            col("order_date") >= lit(min_valid_from)
        )
        orders = materialize(
            latest_orders(staging.staged(ORDERS).filter(in_repair_range)), scratch
        )
        lines = skew_join(staging.staged(LINES).select(*LINES.key), orders, "order_id")
        affected_order_dfs = [
            _find_orders_split_across_loads(
                staging,
                txn,
                max(last_repaired_date, min(loaded_dates, default="")),
                scratch,
            ),
            _overtaken(orders, customer_intervals, CUSTOMER, scratch),
            _overtaken(lines, product_intervals, PRODUCT, scratch),
        ]
        _restate(staging, txn, union_by_name(affected_order_dfs), scratch)
        missed_dates = landed_dates(
            staging, _in_loaded_date_range(txn) & is_outstanding(txn)
        )
        txn.fact.note(
            loaded=sorted(loaded_dates + missed_dates), repaired=last_loaded_date
        )


def import_customer_history(
    staging: Staging, warehouse: Warehouse, legacy_history: DataFrame
) -> None:
    """Backfill earlier customer history from a legacy loader and load the sales for those periods."""
    with warehouse.all_at_once() as txn, scratch_folder(warehouse.spark) as scratch:
        loader = DimensionLoader(txn, CUSTOMER)
        last_key = loader.last_key()
        loader.import_earlier(legacy_history)
        imported_intervals = _get_new_version_intervals(
            loader, last_key, _MAX_DATE, scratch
        )
        _restate(
            staging,
            txn,
            _overtaken(staging.staged(ORDERS), imported_intervals, CUSTOMER, scratch),
            scratch,
        )
