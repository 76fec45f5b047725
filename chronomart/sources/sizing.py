"""Partition tuning to keep task sizes bounded as tables grow."""

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chronomart.sources.files import HadoopFileSystem

# Spark's default partitioning is sufficient for tables up to this size.
SMALL_TABLE_BYTES = 32 * 2**20
STORED_BYTES_PER_PARTITION = 2 * 2**20
# A load date is a bulk load if it exceeds both this row count and this fraction of all rows.
BULK_ROWS = 1_000_000
BULK_LOAD_FRACTION = 0.1
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 6 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 * 2**20,
}
_sizing_lock = Lock()


def tune_partitions_for(spark: SparkSession, path: str) -> None:
    """Scale the session's partition count with the size of the table at `path` to keep tasks small.

    An order line takes about six bytes in Parquet but over a hundred in a sort, so Spark's defaults
    would give a task tens of millions of rows. Sizes already set on the session are preserved, and the
    partition count only increases; AQE coalesces partitions when a shuffle turns out to be small.
    """
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path) or (size_bytes := fs.size(path)) <= SMALL_TABLE_BYTES:
        return
    for key, value in _TASK_BYTES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    with _sizing_lock:
        current_partitions = spark.conf.get(
            _INITIAL_PARTITIONS_KEY, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set(
            _INITIAL_PARTITIONS_KEY,
            max(int(current_partitions), size_bytes // STORED_BYTES_PER_PARTITION),
        )


def needs_rebalance(staged_df: DataFrame) -> Column | bool:
    """Return a condition for which rows derived from `staged_df` to rebalance by partition before writing.

    Bulk loads skip the shuffle because they produce well-sized files with their existing partitioning.
    """
    counts = staged_df.groupBy("load_date").count().collect()
    bulk_threshold = max(
        BULK_ROWS, BULK_LOAD_FRACTION * sum(count for _, count in counts)
    )
    bulk_dates = [load_date for load_date, count in counts if count > bulk_threshold]
    if len(bulk_dates) in (0, len(counts)):
        return not bulk_dates
    return coalesce(~col("load_date").isin(bulk_dates), lit(True))
