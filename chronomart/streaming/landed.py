"""Structured Streaming ingestion of files from the landing zone."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chronomart.model import SourceTable
from chronomart.operators.rows import union_table_reports
from chronomart.sources.landing import LandingZone
from chronomart.sources.published import PublishedTable
from chronomart.sources.scratch import scratch_folder, write_and_read_back
from chronomart.sources.sizing import tune_partitions_for


class Batch:
    """A micro-batch of newly landed `rows`, tagged with their source `table_name`. Implements `Staging`.

    After a crash the batch is replayed with the same `name`. Intermediate results can be written
    under the `scratch` directory, which is deleted after the batch.
    """

    def __init__(self, rows: DataFrame, name: str, scratch: str):
        self.rows = rows
        self.name = name
        self.scratch = scratch

    @property
    def receipt(self) -> dict[str, str]:
        """Commit metadata identifying this batch, for writes that must not be applied twice."""
        return {"batch": self.name}

    def is_in(self, table: PublishedTable) -> bool:
        """Return whether the metadata of `table` shows that an earlier attempt committed this batch."""
        return table.state().notes.get("batch") == self.name

    def stored(self) -> "Batch":
        """Return the batch materialized and partitioned by table, to avoid a full scan on every use."""
        return Batch(
            write_and_read_back(self.rows, f"{self.scratch}/batch", "table_name"),
            self.name,
            self.scratch,
        )

    def staged(self, feed: SourceTable) -> DataFrame:
        return self.rows.filter(col("table_name") == feed.name).selectExpr(
            *feed.staging_schema
        )


class BatchConsumer(Protocol):
    """A job that processes micro-batches from `feeds`. Replaying the latest batch must be idempotent."""

    feeds: Sequence[SourceTable]

    def consume(self, batch: Batch) -> None: ...

    def read(self) -> DataFrame: ...


def start_landing_stream(
    landing: LandingZone,
    consumer: BatchConsumer,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream to `consumer` the files not yet recorded in the checkpoint at `checkpoint_path`.

    With a `trigger_interval`, such as "10 minutes", the query keeps running; otherwise it stops after
    processing the available files. All tables share one stream, so each batch is consistent across them.
    """
    spark = landing.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_folder(spark) as scratch:
            consumer.consume(Batch(batch_df, f"{query_id}_{batch_id}", scratch))

    for feed in consumer.feeds:
        landing.files.make_folder(landing.table_folder(feed))
        tune_partitions_for(spark, landing.table_folder(feed))
    stream_df = union_table_reports(landing.read_stream, consumer.feeds)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()
