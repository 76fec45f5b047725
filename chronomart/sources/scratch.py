"""Working folders below `spark.checkpoint.dir`, which all executors share and which outlives any."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chronomart.sources.files import HadoopFileSystem


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronomart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{_get_scratch_root(spark)}/{prefix}_{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path and delete the directory on exit."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        HadoopFileSystem(spark, path).remove(path)


def write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite `path` with `df` as a plain Parquet table and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize `df` to Parquet for reuse. Truncates lineage and gives Spark accurate size statistics."""
    return write_and_read_back(
        df,
        (
            f"{scratch_dir}/step_{uuid4().hex}"
            if scratch_dir
            else new_scratch_path(df.sparkSession, "step")
        ),
    )
