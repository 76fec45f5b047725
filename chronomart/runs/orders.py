"""Runners for the jobs that maintain order-line pairings, order totals and sales summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronomart.defaults import LATEST_LOAD
from chronomart.functions.times import shift_days
from chronomart.model import LINES, MONEY, ORDERS
from chronomart.operators.totals import recompute_order_totals
from chronomart.plans import totals
from chronomart.plans.pairing import LinePairingLoader
from chronomart.plans.summary import DailySalesSummary
from chronomart.sources.dataset import Dataset, landed_before, landed_since
from chronomart.sources.marks import read_marks
from chronomart.sources.scratch import new_scratch_path, write_and_read_back
from chronomart.sources.warehouse import Warehouse


def pending_line_pairing(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Pair the order headers and lines landed since `load_date` with previously stored rows.

    Returns both paired and pending rows.
    """
    dataset = Dataset(spark, data_dir)
    loader = LinePairingLoader(Warehouse.fresh(spark))
    for read_batch in (landed_before, landed_since):
        loader.pair(
            read_batch(dataset, ORDERS, load_date),
            read_batch(dataset, LINES, load_date),
        )
    return loader.read()


def order_totals_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each source order's total from its lines, then write and return the orders."""
    dataset = Dataset(spark, data_dir)
    orders = recompute_order_totals(dataset.source(ORDERS), dataset.source(LINES))
    return write_and_read_back(orders, new_scratch_path(spark, "orders"))


def order_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for orders added since the last extract and return the updated orders.

    Updates are applied to a stored copy of the source orders.
    """
    dataset = Dataset(spark, data_dir)
    orders_table = totals.orders_table(Warehouse.fresh(spark))
    orders_table.replace(dataset.source(ORDERS))
    watermark = read_marks(dataset.tracking())[LINES]
    updated = totals.fill_new_totals(orders_table, dataset.source(LINES), watermark)
    return updated.select(
        "order_id", col("old_total").cast(MONEY), "total_amount", "line_count"
    )


def daily_sales_summary_refresh(
    spark: SparkSession, data_dir: str, load_date: str = LATEST_LOAD
) -> DataFrame:
    """Refresh the daily product sales summary with rows landed since `load_date` and return the changes."""
    dataset = Dataset(spark, data_dir)
    summary = DailySalesSummary(Warehouse.fresh(spark))
    summary.build(dataset, through=shift_days(load_date, -1))
    return summary.refresh(dataset)
