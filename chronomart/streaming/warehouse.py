"""The end-to-end warehouse load as a single stream over the four source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chronomart.functions.times import DAY_MS
from chronomart.model import DIMENSIONS, SOURCE_TABLES, LINES, ORDERS
from chronomart.operators.facts import (
    UnmatchedPolicy,
    rekey_facts,
    get_latest_lines,
    latest_orders,
    join_order_headers,
)
from chronomart.operators.history import select_dated_rows
from chronomart.operators.rows import union_by_name
from chronomart.operators.sieve import anti_join_keys
from chronomart.operators.skew import skew_join
from chronomart.plans.dimensions import DimensionLoader
from chronomart.plans.loads import Rules, for_each_dimension
from chronomart.session import run_concurrently
from chronomart.sources.landing import LandingZone
from chronomart.sources.published import Layout, semi_join_keys
from chronomart.sources.scratch import materialize
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.landed import Batch, start_landing_stream

_MONTH_MS = 30 * DAY_MS


class WarehouseStream:
    """Incrementally updates both dimensions and the fact table to match a full rebuild from the landed data.

    The latest record of every header and line is stored, so a line can wait indefinitely for its header
    and dimension versions. The facts to restate are derived from the batch's input rows, not from the
    changes they caused, so a batch that crashed between two table writes can safely be replayed.
    """

    feeds = SOURCE_TABLES

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._rules = Rules.of(warehouse)
        if self._rules.on_change:
            raise ValueError(
                "the stream opens a version for every state, but this warehouse does so only on change"
            )
        self._headers = warehouse.table(
            "latest_orders", ORDERS.staging_schema, Layout.by_id_range("order_id")
        )
        line_schema = {
            **LINES.staging_schema,
            **ORDERS.landed_schema,
            "header_on": "string",
        }
        monthly_layout = Layout(
            {"order_month": f"floor(order_date / {_MONTH_MS})"}, ["order_id"]
        )
        self._lines = warehouse.table("latest_order_lines", line_schema, monthly_layout)

    def read(self) -> DataFrame:
        return self._warehouse.fact.read()

    def consume(self, batch: Batch) -> None:
        warehouse, batch = self._warehouse, batch.stored()
        steps = [partial(self._splice, batch), partial(self._concerned_lines, batch)]
        _, affected_lines = run_concurrently(warehouse.spark, steps)
        refreshed_lines = affected_lines.filter("is_refreshed")
        steps = [
            partial(self._restate, affected_lines, batch.scratch),
            partial(
                self._lines.draft_upsert,
                refreshed_lines,
                refreshed_lines.select(*LINES.key),
            ),
        ]
        self._lines.publish(run_concurrently(warehouse.spark, steps)[1])

    def _splice(self, batch: Batch) -> None:
        def merge_updates(loader: DimensionLoader, updates: DataFrame) -> None:
            if not updates.isEmpty():
                loader.splice(updates, batch.name)

        for_each_dimension(batch, self._warehouse, merge_updates)

    def _restate(self, lines: DataFrame, scratch: str) -> None:
        matched_lines = lines.filter("header_on is not null")
        facts = rekey_facts(
            matched_lines, self._warehouse.histories(), self._rules.unmatched, scratch
        )
        self._warehouse.fact.upsert(facts, LINES.key, replacing=lines)

    def _concerned_lines(self, batch: Batch) -> DataFrame:
        """Return the lines whose fact rows the batch may insert, update or delete, joined to their headers."""
        staged_ids = union_by_name(
            batch.staged(feed).select("order_id") for feed in (ORDERS, LINES)
        )
        order_ids = materialize(staged_ids.distinct(), batch.scratch)
        lines = self._refreshed(batch, order_ids).withColumn("is_refreshed", lit(True))
        earliest_change_ms = batch.rows.agg(F.min("last_updated")).first()[0]
        if earliest_change_ms is not None:
            lines = union_by_name(
                [lines, self._overtaken(batch, earliest_change_ms, order_ids)]
            )
        return materialize(lines, batch.scratch)

    def _refreshed(self, batch: Batch, order_ids: DataFrame) -> DataFrame:
        """Upsert the batch's headers and return the latest lines for `order_ids`, joined to their headers."""
        headers = latest_orders(
            union_by_name(
                [semi_join_keys(self._headers.read(), order_ids), batch.staged(ORDERS)]
            )
        )
        headers = materialize(headers, batch.scratch)
        self._headers.publish(self._headers.draft_upsert(headers, order_ids))
        lines = union_by_name(
            [
                semi_join_keys(self._lines.read(), order_ids).select(
                    *LINES.staging_schema
                ),
                batch.staged(LINES),
            ]
        )
        return join_order_headers(get_latest_lines(lines), headers, "left")

    def _overtaken(
        self, batch: Batch, earliest_change_ms: int, order_ids: DataFrame
    ) -> DataFrame:
        """Return stored lines outside `order_ids` that the batch's dimension changes may affect.

        `earliest_change_ms` is the timestamp of the earliest of those changes.
        """
        uses_first_version = self._rules.unmatched is UnmatchedPolicy.FIRST_VERSION

        def should_scan(partition: dict) -> bool:
            month = partition["order_month"]
            return month is not None and (
                uses_first_version or int(month) >= earliest_change_ms // _MONTH_MS
            )

        lines = union_by_name(anti_join_keys(self._lines.read(should_scan), order_ids))
        conditions = []
        if not uses_first_version:
            lines = lines.filter(col("order_date") >= earliest_change_ms)
        for dimension in DIMENSIONS:
            change_col = f"{dimension.role}_changed"
            versions = select_dated_rows(batch.staged(dimension.feed), dimension)
            changes = versions.groupBy(dimension.key).agg(
                F.min("effective_date").alias(change_col)
            )
            lines = skew_join(lines, changes, dimension.key, "left")
            conditions.append(
                f"{change_col} is not null"
                if uses_first_version
                else f"order_date >= {change_col}"
            )
        return lines.filter(" or ".join(conditions)).select(*self._lines.schema)


def start_warehouse_stream(
    spark: SparkSession,
    landing_path: str,
    warehouse: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that loads files from `landing_path` into the warehouse at path `warehouse`."""
    return start_landing_stream(
        LandingZone(spark, landing_path),
        WarehouseStream(Warehouse(spark, warehouse)),
        checkpoint_path,
        trigger_interval,
    )
