"""Input interfaces for jobs, and a basic implementation backed by a directory of Parquet tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronomart.model import TRACKING_SCHEMA, Dimension, SourceTable, Schema, to_ddl
from chronomart.sources.landing import LandingZone
from chronomart.sources.sizing import tune_partitions_for


class Source(Protocol):
    """Provides the current snapshot of the operational tables."""

    def source(self, feed: SourceTable) -> DataFrame: ...


class Staging(Protocol):
    """Provides all extracted rows, each with its `load_date`."""

    def staged(self, feed: SourceTable) -> DataFrame: ...


def read_staged_rows(
    staging: Staging, feed: SourceTable, *load_dates: str
) -> DataFrame:
    """Return a table's staged rows for the given load dates."""
    return staging.staged(feed).filter(col("load_date").isin(list(load_dates)))


def landed_before(staging: Staging, feed: SourceTable, load_date: str) -> DataFrame:
    """Return a table's rows staged before `load_date`."""
    return staging.staged(feed).filter(col("load_date") < load_date)


def landed_since(staging: Staging, feed: SourceTable, load_date: str) -> DataFrame:
    """Return a table's rows staged on or after `load_date`."""
    return staging.staged(feed).filter(col("load_date") >= load_date)


class Dataset:
    """Implements `Source` and `Staging` over `<folder>/source_<table>.parquet` and `staging_<table>.parquet`.

    If the directory contains a landing zone, as a warehouse does, staged rows are read from it instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        landing = LandingZone(spark, f"{folder}/landing")
        self._landing = landing if landing.files.exists(landing.root) else None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def source(self, feed: SourceTable) -> DataFrame:
        return self._read(f"source_{feed.name}", feed.source_schema)

    def staged(self, feed: SourceTable) -> DataFrame:
        if self._landing:
            tune_partitions_for(self.spark, self._landing.table_folder(feed))
            return self._landing.read(feed)
        return self._read(f"staging_{feed.name}", feed.staging_schema)

    def staged_as_found(self, feed: SourceTable) -> DataFrame:
        """Read a staging table with the schema inferred from its files instead of the declared one."""
        if self._landing:
            return self._landing.read(feed, declared=False)
        return self.spark.read.parquet(
            self.path(f"staging_{feed.name}"), mergeSchema=True
        )

    def tracking(self) -> DataFrame:
        return self._read("import_tracking", TRACKING_SCHEMA)

    def legacy(self, dimension: Dimension) -> DataFrame:
        """Read the dimension table written by a legacy loader."""
        return self._read(f"legacy_{dimension.name}", dimension.schema)

    def _read(self, name: str, schema: Schema) -> DataFrame:
        tune_partitions_for(self.spark, self.path(name))
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path(name))
