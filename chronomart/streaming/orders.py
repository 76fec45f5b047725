"""Streaming consumers for order headers and order lines."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    every,
    explode,
    floor,
    lit,
    sequence,
    to_date,
)

from chronomart.functions.money import AMOUNT, round_to_cents
from chronomart.functions.text import label
from chronomart.functions.times import day_number, shift_days, utc_date
from chronomart.model import LINES, ORDERS, SourceTable
from chronomart.operators.facts import latest_orders
from chronomart.operators.history import spans
from chronomart.operators.rows import union_table_reports, union_by_name
from chronomart.operators.sieve import split_by_bloom_filter
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.plans.summary import apply_aggregate_deltas
from chronomart.session import run_concurrently
from chronomart.sources.published import Layout, semi_join_keys
from chronomart.sources.scratch import materialize
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.landed import Batch


class PairingStream:
    """Joins order headers to lines loaded at most `max_days` apart and appends every matching pair.

    Each table must arrive in load-date order, but either may run ahead. Exact duplicates count
    once. A row is evicted from the buffer when both tables have advanced more than `max_days` past it.
    """

    feeds = (ORDERS, LINES)
    PAIR_SCHEMA = {
        "order_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "order_date": "bigint",
        "quantity": "int",
        "unit_price": "float",
        "total_amount": "float",
        "header_on": "string",
        "line_on": "string",
    }

    def __init__(self, warehouse: Warehouse, max_days: int = 7):
        self.max_days = max_days
        buffer_schema = {
            "table_name": "string",
            **ORDERS.staging_schema,
            **LINES.staging_schema,
        }
        self._held = warehouse.table("pairing_window", buffer_schema)
        self._pairs = warehouse.table("order_line_pairs", self.PAIR_SCHEMA)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def consume(self, batch: Batch) -> None:
        buffered = self._held_for(batch)

        def deduplicate(feed: SourceTable) -> DataFrame:
            """Deduplicate per table, so tasks skip the other table's columns and need no sort to split the output."""
            seen = buffered.filter(col("table_name") == feed.name).selectExpr(
                *feed.staging_schema, "false as is_new"
            )
            combined = union_by_name(
                [seen, batch.staged(feed).withColumn("is_new", lit(True))]
            )
            deduplicated = combined.groupBy(*feed.staging_schema).agg(
                every("is_new").alias("is_new")
            )
            return materialize(deduplicated, batch.scratch)

        materialized = run_concurrently(
            self._held.spark, (partial(deduplicate, feed) for feed in self.feeds)
        )
        tables = {
            feed.name: df for feed, df in zip(self.feeds, materialized, strict=True)
        }

        def select_join_side(feed: SourceTable, side: str) -> DataFrame:
            return tables[feed.name].selectExpr(
                *feed.landed_schema, f"load_date as {side}_on", f"is_new as new_{side}"
            )

        # Write pairs first: once the rows are buffered, a retry of the batch would find no new rows.
        if not batch.is_in(self._pairs):
            # Bin the range join: a header's window spans at most two periods, so distant rows are never joined.
            bin_days = 2 * self.max_days + 1
            header_day = day_number("header_on")
            first, last = (
                floor((header_day + offset) / bin_days)
                for offset in (-self.max_days, self.max_days)
            )
            headers = select_join_side(ORDERS, "header").withColumn(
                "period", explode(sequence(first, last))
            )
            lines = select_join_side(LINES, "line").withColumn(
                "period", floor(day_number("line_on") / bin_days)
            )
            joined = lines.join(headers, ["order_id", "period"])
            within_window = F.abs(datediff("line_on", "header_on")) <= self.max_days
            self._pairs.append(
                joined.filter(within_window).filter("new_line or new_header"),
                **batch.receipt,
            )
        self._hold(
            union_table_reports(
                lambda feed: tables[feed.name].filter("is_new"), self.feeds
            )
        )

    def _held_for(self, batch: Batch) -> DataFrame:
        """Return the buffered rows for the batch's orders, shuffling very few unrelated rows."""
        buffered = self._held.read()
        if not self._held.state().folders:
            return buffered
        order_ids = materialize(batch.rows.select("order_id").distinct(), batch.scratch)
        candidates, non_matches = split_by_bloom_filter(
            buffered, order_ids, order_ids.count()
        )
        # Hint the join strategy: IDs compress so well that millions of them could look small enough to broadcast.
        return skew_join(
            candidates,
            order_ids.hint("merge" if non_matches else "broadcast"),
            "order_id",
            "left_semi",
        )

    def _hold(self, new_rows: DataFrame) -> None:
        """Buffer `new_rows` and evict rows more than `max_days` behind the slower table's watermark."""
        watermarks = self._held.state().notes.get("reached", {})
        for table_name, max_load_date in (
            new_rows.groupBy("table_name").agg(F.max(to_date("load_date"))).collect()
        ):
            watermarks[table_name] = max(
                watermarks.get(table_name, ""), max_load_date.isoformat()
            )
        buffered = union_by_name([self._held.read(), new_rows])
        if len(watermarks) == len(self.feeds):
            buffered = buffered.filter(
                col("load_date") >= shift_days(min(watermarks.values()), -self.max_days)
            )
        self._held.replace(buffered, reached=watermarks)


class OrderTotalsStream:
    """Maintains order count and spend per order day and tier, handling corrections and backdated orders.

    Each order's grouping key is stored with its header, so a correction retracts the order from
    its previous group before it is aggregated again.
    """

    feeds = (ORDERS,)
    CELL = {"order_day": "date", "tier": "string"}

    def __init__(self, warehouse: Warehouse, customer_history: DataFrame):
        self._tiers = spans(customer_history, "customer_id", "membership_tier")
        self._timelines = Timelines.measured(customer_history, "customer_id")
        counted_schema = {**ORDERS.staging_schema, **self.CELL}
        self._counted = warehouse.table(
            "counted_orders", counted_schema, Layout.by_id_range("order_id")
        )
        totals_schema = {**self.CELL, "order_count": "bigint", "spend": AMOUNT}
        self._totals = warehouse.table("daily_order_totals", totals_schema)

    def read(self) -> DataFrame:
        return self._totals.read()

    def consume(self, batch: Batch) -> None:
        updates = batch.staged(ORDERS)
        order_ids = materialize(updates.select("order_id").distinct(), batch.scratch)
        before = semi_join_keys(self._counted.read(), order_ids)
        headers = latest_orders(
            union_by_name([before.select(*ORDERS.staging_schema), updates])
        )
        enriched = replace(self._timelines, scratch=batch.scratch).look_up(
            headers, self._tiers, "order_date", "left"
        )
        group_by = {
            "order_day": utc_date("order_date"),
            "tier": label("membership_tier"),
        }
        after = materialize(enriched.withColumns(group_by), batch.scratch)

        def add_measures(orders: DataFrame) -> DataFrame:
            measures = {"order_count": lit(1), "spend": round_to_cents("total_amount")}
            return orders.filter("order_day is not null").withColumns(measures)

        # Write totals first: once the headers are stored, a retry of the batch would produce no deltas.
        if not batch.is_in(self._totals):
            apply_aggregate_deltas(
                self._totals,
                list(group_by),
                add_measures(after),
                add_measures(before),
                batch.scratch,
                **batch.receipt,
            )
        self._counted.publish(self._counted.draft_upsert(after, order_ids))
