"""Jobs that load the whole star schema. An interrupted job can be completed by rerunning it.

Daily loads only add versions, so they publish the dimensions first and then the facts that reference
them. Jobs that move or remove versions publish all three tables atomically.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chronomart.functions.times import checked_date, shift_days
from chronomart.model import (
    DIMENSIONS,
    SOURCE_TABLES,
    LINES,
    ORDERS,
    PRODUCTS,
    Dimension,
)
from chronomart.operators.facts import (
    UnmatchedPolicy,
    find_hot_products,
    build_facts,
    rekey_facts,
    replay_facts,
)
from chronomart.operators.rows import union_by_name
from chronomart.plans.dimensions import DimensionLoader
from chronomart.plans.extract import extract_changes
from chronomart.session import run_concurrently, create_literal_df
from chronomart.sources.catalog import Catalog
from chronomart.sources.dataset import Source, Staging, read_staged_rows, landed_since
from chronomart.sources.published import semi_join_keys
from chronomart.sources.scratch import materialize, scratch_folder
from chronomart.sources.sizing import needs_rebalance
from chronomart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Rules:
    """Load settings that are stored in the warehouse metadata and used by every job.

    `unmatched` is the policy for order lines with no matching dimension version. With `on_change`,
    a record creates a new version only if it changes an attribute.
    """

    unmatched: UnmatchedPolicy = UnmatchedPolicy.DROP
    on_change: bool = False

    @classmethod
    def of(cls, warehouse: Warehouse, **overrides) -> "Rules":
        """Return the warehouse's rules after applying and saving any `overrides` that are not None."""
        metadata = warehouse.fact.state().notes
        stored_rules = cls(
            UnmatchedPolicy(metadata.get("unmatched", cls.unmatched)),
            metadata.get("on_change", cls.on_change),
        )
        rules = replace(
            stored_rules,
            **{name: value for name, value in overrides.items() if value is not None},
        )
        if rules != stored_rules:
            warehouse.fact.note(
                unmatched=rules.unmatched.value, on_change=rules.on_change
            )
        return rules


def for_each_dimension(
    staging: Staging,
    warehouse: Warehouse,
    job: Callable[[DimensionLoader, DataFrame], object],
) -> list:
    """Run `job` on both dimensions concurrently, passing each one's loader and staged rows."""

    def run_job(dimension: Dimension) -> object:
        return job(
            DimensionLoader(warehouse, dimension), staging.staged(dimension.feed)
        )

    return run_concurrently(
        warehouse.spark, (partial(run_job, dimension) for dimension in DIMENSIONS)
    )


def get_loaded_dates(warehouse: Warehouse) -> list[str]:
    """Return the load dates whose facts are published. The dates are committed atomically with the facts."""
    return warehouse.fact.state().notes.get("loaded", [])


def landed_dates(staging: Staging, among: Column | str = "true") -> list[str]:
    """Return the sorted load dates with staged rows in any table. Only one row per date is collected."""
    dates = union_by_name(
        staging.staged(table).select("load_date") for table in SOURCE_TABLES
    )
    return sorted(row.load_date for row in dates.filter(among).distinct().collect())


def set_first_load_date(warehouse: Warehouse, load_date: str) -> None:
    """Record that sales landed before `load_date` are intentionally excluded."""
    warehouse.fact.note(first_date=checked_date(load_date))


def is_outstanding(warehouse: Warehouse) -> Column:
    """Return a predicate for staged rows whose load date is in scope but not yet loaded."""
    metadata = warehouse.fact.state().notes
    load_date = col("load_date")
    return (load_date >= metadata.get("first_date", "")) & ~load_date.isin(
        metadata.get("loaded", [])
    )


def _validate_load_order(
    staging: Staging, warehouse: Warehouse, load_date: str
) -> None:
    loaded_dates = get_loaded_dates(warehouse)
    if checked_date(load_date) < max(loaded_dates, default=""):
        raise ValueError(
            f"{load_date} lies before {max(loaded_dates)}, which is loaded already"
        )
    next_date = (
        shift_days(max(loaded_dates), 1)
        if loaded_dates
        else warehouse.fact.state().notes.get("first_date", "")
    )
    in_gap = (col("load_date") >= next_date) & (col("load_date") < load_date)
    if next_date < load_date and (skipped_dates := landed_dates(staging, in_gap)):
        raise ValueError(
            f"{load_date} would skip {len(skipped_dates)} landed dates from {skipped_dates[0]} on; catch up instead"
        )


def load_day(
    staging: Staging,
    warehouse: Warehouse,
    load_date: str,
    on_change: bool | None = None,
) -> None:
    """Merge one day's customer and product changes, then upsert its sales.

    On an empty warehouse this is the initial load. Previously loaded order lines are replaced.
    Landed dates must be loaded in order without skipping any; to reload an earlier one, roll back first.
    """
    _validate_load_order(staging, warehouse, load_date)
    rules = Rules.of(warehouse, on_change=on_change)
    for_each_dimension(
        staging,
        warehouse,
        lambda loader, rows: loader.merge_day(rows, load_date, rules.on_change),
    )
    orders, lines = (
        read_staged_rows(staging, table, load_date) for table in (ORDERS, LINES)
    )
    histories = warehouse.histories()
    if rules.unmatched is not UnmatchedPolicy.FIRST_VERSION:
        # File statistics let the scan skip versions that expired before the batch's earliest order.
        min_order_date = orders.agg(F.min("order_date")).first()[0]
        might_match = col("is_active") | (col("expiry_date") > lit(min_order_date))
        histories = {
            dimension: rows.filter(might_match) for dimension, rows in histories.items()
        }
    with scratch_folder(warehouse.spark) as scratch:
        facts = build_facts(orders, lines, histories, rules.unmatched, scratch)
        warehouse.fact.upsert(
            facts,
            LINES.key,
            gather=False,
            loaded=sorted({*get_loaded_dates(warehouse), load_date}),
        )


def catch_up(staging: Staging, warehouse: Warehouse) -> list[str]:
    """Load all pending landed dates and return them.

    The result matches running one daily load per date, but the backlog is processed in one pass
    regardless of its length. Missing dates, or dates missing some tables, need no special handling.
    Raises ValueError if a pending date is earlier than the latest loaded date.
    """
    loaded_dates = get_loaded_dates(warehouse)
    rules = Rules.of(warehouse)
    pending_dates = landed_dates(staging, is_outstanding(warehouse))
    if late_dates := [
        day for day in pending_dates if day < max(loaded_dates, default="")
    ]:
        raise ValueError(
            f"{', '.join(late_dates)} landed behind {max(loaded_dates)}; repair the warehouse or roll it back"
        )
    if not pending_dates:
        return []
    start_date = pending_dates[0]

    def merge_backlog(loader: DimensionLoader, staged: DataFrame) -> None:
        if not rules.on_change:
            return loader.merge_backlog(
                staged.filter(col("load_date") >= start_date), start_date
            )
        # Merge sequentially, because change detection depends on the versions created by earlier dates.
        for day in pending_dates:
            loader.merge_day(staged, day, on_change=True)

    for_each_dimension(staging, warehouse, merge_backlog)
    orders, lines = (
        landed_since(staging, table, start_date) for table in (ORDERS, LINES)
    )
    with scratch_folder(warehouse.spark) as scratch:
        facts = replay_facts(
            orders, lines, warehouse.histories(), start_date, rules.unmatched, scratch
        )
        warehouse.fact.upsert(
            facts,
            LINES.key,
            gather=needs_rebalance(lines),
            loaded=loaded_dates + pending_dates,
        )
    return pending_dates


def rebuild(
    staging: Staging,
    warehouse: Warehouse,
    unmatched: UnmatchedPolicy | None = None,
    on_change: bool | None = None,
) -> None:
    """Rebuild both dimensions and the fact table from all staged rows, including late arrivals."""
    with warehouse.all_at_once() as txn, scratch_folder(warehouse.spark) as scratch:
        rules = Rules.of(txn, unmatched=unmatched, on_change=on_change)

        def rebuild_dimension(loader: DimensionLoader, staged: DataFrame) -> None:
            loader.rebuild(
                staged,
                rules.on_change,
                unknown_member=rules.unmatched is UnmatchedPolicy.UNKNOWN_MEMBER,
            )

        tasks = [
            partial(landed_dates, staging),
            partial(for_each_dimension, staging, txn, rebuild_dimension),
            lambda: needs_rebalance(staging.staged(LINES)),
            lambda: find_hot_products(
                staging.staged(LINES), staging.staged(PRODUCTS), scratch
            ),
        ]
        dates, _, rebalance, hot_products = run_concurrently(warehouse.spark, tasks)
        orders = staging.staged(ORDERS)
        lines = staging.staged(LINES)
        facts = build_facts(
            orders, lines, txn.histories(), rules.unmatched, scratch, hot_products
        )
        txn.fact.replace(
            facts,
            rebalance,
            loaded=dates,
            first_date="",
            repaired=max(dates, default=""),
        )


def publish_daily_facts(warehouse: Warehouse, facts: DataFrame, load_date: str) -> None:
    """Overwrite the facts for `load_date` in every year partition that has old or new rows for it."""
    daily_facts = facts.filter(col("load_date") == load_date)
    replaced_keys = create_literal_df(
        warehouse.spark, [(load_date,)], {"load_date": "string"}
    )
    warehouse.fact.upsert(daily_facts, ["load_date"], replacing=replaced_keys)


def roll_back(staging: Staging, warehouse: Warehouse, load_date: str) -> None:
    """Roll back the daily loads after `load_date` so that they can be rerun.

    Order lines overwritten by those loads are restored. Older facts that a repair or rebuild linked
    to a rolled-back dimension version are rekeyed, or deleted if no matching version remains.
    """
    is_retained = col("load_date") <= checked_date(load_date)
    unmatched = Rules.of(warehouse).unmatched
    with warehouse.all_at_once() as txn, scratch_folder(warehouse.spark) as scratch:
        facts = txn.fact.read()
        metadata = txn.fact.state().notes
        rolled_back_keys = materialize(
            facts.filter(~is_retained).select(*LINES.key), scratch
        )
        orphaned_facts = union_by_name(
            semi_join_keys(
                facts.filter(is_retained),
                history.filter(~is_retained).selectExpr(f"surrogate_key as {key}"),
            )
            for key, history in (
                (dimension.fact_key, rows)
                for dimension, rows in txn.histories().items()
            )
        )
        orphaned_facts = materialize(orphaned_facts.distinct(), scratch)
        for_each_dimension(staging, txn, lambda loader, _: loader.roll_back(load_date))

        loaded_dates = [day for day in get_loaded_dates(txn) if day <= load_date]
        histories = txn.histories()
        orders = semi_join_keys(
            read_staged_rows(staging, ORDERS, *loaded_dates),
            rolled_back_keys.select("order_id"),
        )
        lines = semi_join_keys(
            read_staged_rows(staging, LINES, *loaded_dates), rolled_back_keys
        )
        restored_facts = replay_facts(orders, lines, histories, "", unmatched, scratch)
        txn.fact.upsert(
            union_by_name(
                [
                    restored_facts,
                    rekey_facts(orphaned_facts, histories, unmatched, scratch),
                ]
            ),
            LINES.key,
            replacing=union_by_name([rolled_back_keys, orphaned_facts]),
            loaded=loaded_dates,
            repaired=min(load_date, metadata.get("repaired", "")),
        )


def run_daily_etl(
    source: Source, catalog: Catalog, warehouse: Warehouse, load_date: str
) -> None:
    """Run the extract and load stages for one load date. A failed stage stops the later ones."""
    extract_changes(source, catalog, warehouse, load_date)
    load_day(catalog, warehouse, load_date)
