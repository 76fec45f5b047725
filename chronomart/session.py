"""SparkSession configuration and helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from chronomart.model import Schema

# These settings do not affect results. Shuffle joins rely on adaptive query execution (AQE) to
# split skewed partitions.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "chronomart", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with `DEFAULT_SPARK_CONF`, extended or overridden by `extra_conf`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently and return their results.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals without starting a Python worker."""

    def to_struct(values: Sequence):
        fields = zip(values, schema.items(), strict=True)
        return struct(
            *(
                lit(value).cast(data_type).alias(name)
                for value, (name, data_type) in fields
            )
        )

    structs = [to_struct(row) for row in rows or [[None] * len(schema)]]
    df = spark.range(1, numPartitions=1).select(inline(array(*structs)))
    return df if rows else df.limit(0)
