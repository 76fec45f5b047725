"""The landing zone: one Parquet directory per table and load date, `<root>/<table>/<yyyy-MM-dd>`."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from chronomart.functions.times import checked_date, epoch_ms
from chronomart.model import MONEY, TIME, SourceTable, to_ddl
from chronomart.operators.rows import transform_where, union_by_name
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.sizing import needs_rebalance

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_FOLDER_NAME_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)
# Minimum write parallelism for a load date read by many tasks; Spark adds tasks based on data size.
WRITERS_PER_DATE = 8


def to_landing_schema(rows: DataFrame, feed: SourceTable) -> DataFrame:
    """Convert source timestamps to epoch milliseconds and monetary values to the nearest float."""
    return rows.withColumns(
        {
            name: epoch_ms(name) if dtype == TIME else col(name).cast("float")
            for name, dtype in feed.source_schema.items()
            if dtype in (TIME, MONEY)
        }
    )


def _rebalance_by_date(rows: DataFrame) -> DataFrame:
    salted_df = rows.withColumn(
        "_writer", pmod(spark_partition_id(), lit(WRITERS_PER_DATE))
    )
    return salted_df.hint("rebalance", "load_date", "_writer").drop("_writer")


class LandingZone:
    """Daily directories under `root`. `load_date` comes from the directory name, not from the files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)

    def table_folder(self, feed: SourceTable) -> str:
        return f"{self.root}/{feed.name}"

    def folder(self, feed: SourceTable, load_date: str) -> str:
        return f"{self.table_folder(feed)}/{checked_date(load_date)}"

    def dates(self, feed: SourceTable) -> list[str]:
        """List the load dates for which the table has a directory."""
        paths = self.files.glob(f"{self.table_folder(feed)}/{_DATE_GLOB}")
        return [path.rpartition("/")[2] for path in paths]

    def read(self, feed: SourceTable, declared: bool = True) -> DataFrame:
        """Read a table's landed files by path, using the `declared` staging schema or an inferred one.

        For daily directories, `load_date` is derived from the path alone, so filtering on it prunes
        other days' files. Multi-day bulk deliveries store the column in their files.
        """
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        if declared:
            reader = reader.schema(to_ddl(feed.staging_schema))
        daily_paths = [self.folder(feed, load_date) for load_date in self.dates(feed)]
        bulk_paths = sorted(
            set(self.files.glob(f"{self.table_folder(feed)}/[!_.]*")).difference(
                daily_paths
            )
        )
        dfs = (
            [
                reader.parquet(*daily_paths).withColumn(
                    "load_date", expr(_FOLDER_NAME_EXPR)
                )
            ]
            if daily_paths
            else []
        )
        return union_by_name(
            [*dfs, reader.parquet(*bulk_paths)]
            if bulk_paths or not daily_paths
            else dfs
        )

    def read_stream(self, feed: SourceTable) -> DataFrame:
        """Return the same rows as `read` as a streaming DataFrame."""
        reader = self.spark.readStream.schema(to_ddl(feed.staging_schema)).option(
            "recursiveFileLookup", True
        )
        stream_df = reader.parquet(self.table_folder(feed))
        return stream_df.withColumn(
            "load_date", expr(f"nvl(load_date, {_FOLDER_NAME_EXPR})")
        )

    def land(
        self, feed: SourceTable, rows: DataFrame, load_date: str, append: bool = False
    ) -> None:
        """Write one load date's directory. Unless `append` is set, retries overwrite it and are idempotent."""
        writer = rows.selectExpr(*feed.landed_schema).write.mode(
            "append" if append else "overwrite"
        )
        writer.parquet(self.folder(feed, load_date))

    def land_history(self, feed: SourceTable, staged_df: DataFrame) -> None:
        """Backfill multiple load dates in one pass, skipping dates that already have a directory."""
        temp_dir = f"{self.root}/_incoming_{uuid4().hex}"
        missing_df = staged_df.filter(~col("load_date").isin(self.dates(feed)))
        rebalanced_df = transform_where(
            missing_df, needs_rebalance(missing_df), _rebalance_by_date
        )
        rebalanced_df.write.partitionBy("load_date").parquet(
            temp_dir, compression="zstd"
        )
        for path in self.files.glob(f"{temp_dir}/load_date=*"):
            self.files.move(path, self.folder(feed, path.rpartition("=")[2]))
        self.files.remove(temp_dir)
