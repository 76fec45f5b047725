"""Materialize intermediate tables to shared storage to truncate lineage and measure their size."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode

from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.scratch import new_scratch_path

# A table is broadcast only if it is within both thresholds.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MaterializedTable:
    """A DataFrame computed once and written to a new Parquet directory, under `within` if provided."""

    def __init__(self, rows: DataFrame, within: str | None = None):
        spark = rows.sparkSession
        self.path = (
            f"{within}/{uuid4().hex}" if within else new_scratch_path(spark, "step")
        )
        rows.write.option("parquet.block.size", 2**24).parquet(
            self.path, compression="zstd"
        )
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @cached_property
    def is_small(self) -> bool:
        size_bytes = HadoopFileSystem(self.rows.sparkSession, self.path).size(self.path)
        return size_bytes <= BROADCAST_BYTES and self.count <= BROADCAST_ROWS

    def for_lookup(self) -> DataFrame:
        """Return the rows for use in a join, with a broadcast hint to avoid a shuffle if the table is small."""
        return broadcast(self.rows) if self.is_small else self.rows

    def ids_for_lookup(self, *columns: str) -> DataFrame:
        """Return the distinct values across `columns` as `id`, with a broadcast hint if the table is small."""
        ids = self.rows.select(explode(array(*columns)).alias("id")).distinct()
        return broadcast(ids) if self.is_small else ids

    def discard(self) -> None:
        """Delete the table's directory. Its rows cannot be read afterwards."""
        HadoopFileSystem(self.rows.sparkSession, self.path).remove(self.path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each query instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def make_temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = make_temp_column_name()
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)
