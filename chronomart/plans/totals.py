"""Populate the total amounts of stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronomart.functions.money import AMOUNT
from chronomart.model import ORDERS
from chronomart.operators.totals import recompute_order_totals
from chronomart.sources.published import Layout, PublishedTable
from chronomart.sources.scratch import materialize
from chronomart.sources.warehouse import Warehouse


def orders_table(warehouse: Warehouse) -> PublishedTable:
    """Return the warehouse copy of the source orders, with `total_amount` widened to avoid overflow."""
    return warehouse.table(
        "orders",
        {**ORDERS.source_schema, "total_amount": AMOUNT},
        Layout.by_id_range("order_id"),
    )


def fill_new_totals(
    table: PublishedTable, lines: DataFrame, last_order_id: int
) -> DataFrame:
    """Update totals for stored orders above `last_order_id` that have lines, and return those orders."""
    is_new = col("order_id") > last_order_id
    totals = recompute_order_totals(table.read().filter(is_new), lines.filter(is_new))
    orders_with_lines = materialize(totals.filter("line_count > 0"))
    table.upsert(orders_with_lines.filter("changed"), ORDERS.key)
    return orders_with_lines
