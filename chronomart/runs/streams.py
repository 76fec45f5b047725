"""Runners for the streaming jobs. Staged rows are replayed in batches, stopping the stream after each."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chronomart.defaults import FIRST_LOAD, LAST_CLOSE
from chronomart.model import CUSTOMER, PRODUCT, SALE_SCHEMA, SourceTable
from chronomart.session import run_concurrently
from chronomart.sources.dataset import Dataset
from chronomart.sources.landing import LandingZone
from chronomart.sources.scratch import materialize, scratch_folder
from chronomart.sources.star import StagedStarSchema
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.dimensions import (
    CurrentStateStream,
    HistoryStream,
    PriceAlertStream,
)
from chronomart.streaming.landed import BatchConsumer, start_landing_stream
from chronomart.streaming.orders import OrderTotalsStream, PairingStream
from chronomart.streaming.warehouse import WarehouseStream


def replay_staged_rows(
    dataset: Dataset,
    consumer: BatchConsumer,
    cutoff_dates: Sequence[str] = (FIRST_LOAD, LAST_CLOSE),
) -> DataFrame:
    """Stream all staged rows to `consumer` and return its output table.

    Rows are split into batches by load date. Each of `cutoff_dates` is the inclusive end of one
    batch, and the remaining rows form the last. The stream is started once per batch and resumes
    from its checkpoint.
    """
    batch_index_col = sum(
        (col("load_date") > cutoff).cast("int") for cutoff in cutoff_dates
    ) + lit(0)
    with scratch_folder(dataset.spark) as scratch_dir:
        landing = LandingZone(dataset.spark, f"{scratch_dir}/landing")

        def write_batches(table: SourceTable) -> None:
            df = dataset.staged(table).withColumn("delivery", batch_index_col)
            df.write.partitionBy("delivery").parquet(f"{scratch_dir}/due/{table.name}")

        run_concurrently(
            dataset.spark, (partial(write_batches, table) for table in consumer.feeds)
        )
        for batch_index in range(len(cutoff_dates) + 1):
            for table in consumer.feeds:
                batch_path = f"{scratch_dir}/due/{table.name}/delivery={batch_index}"
                if landing.files.exists(batch_path):
                    landing.files.move(
                        batch_path, f"{landing.table_folder(table)}/bulk_{batch_index}"
                    )
            start_landing_stream(
                landing, consumer, f"{scratch_dir}/progress"
            ).awaitTermination()
    return consumer.read()


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream customer changes into the SCD Type 2 dimension and return it."""
    return replay_staged_rows(
        Dataset(spark, data_dir), HistoryStream(Warehouse.fresh(spark), CUSTOMER)
    )


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product changes into the current products table and return it."""
    return replay_staged_rows(
        Dataset(spark, data_dir), CurrentStateStream(Warehouse.fresh(spark), PRODUCT)
    )


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product changes and return alerts for price changes of 20% or more."""
    return replay_staged_rows(
        Dataset(spark, data_dir), PriceAlertStream(Warehouse.fresh(spark))
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four source tables into the star schema and return the fact table."""
    facts = replay_staged_rows(
        Dataset(spark, data_dir), WarehouseStream(Warehouse.fresh(spark))
    )
    return facts.select(*SALE_SCHEMA)


def stream_order_line_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order headers and lines and return the pairs that landed at most a week apart."""
    return replay_staged_rows(
        Dataset(spark, data_dir), PairingStream(Warehouse.fresh(spark))
    )


def stream_daily_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed order headers to the customer history and return totals by order day and tier."""
    dataset = Dataset(spark, data_dir)
    history = StagedStarSchema(dataset).history(CUSTOMER)
    tier_history = materialize(
        history.drop("first_name", "last_name", "email", "address")
    )
    return replay_staged_rows(
        dataset, OrderTotalsStream(Warehouse.fresh(spark), tier_history)
    )
