import pytest

from chronomart.model import LINES
from chronomart.sources import sizing
from chronomart.sources.dataset import Dataset
from tests.support import DAY_1


@pytest.fixture
def own_session(spark, monkeypatch):
    """Return an isolated session in which a table of a few kilobytes is treated as large."""
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 10_000)
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_PARTITION", 4_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(own_session, make_dataset, size):
    dataset_dir = make_dataset(
        staging_order_details=[(order, 1, 1, 1.0, DAY_1) for order in range(size)]
    ).folder
    line_counts_df = (
        Dataset(own_session, dataset_dir).staged(LINES).groupBy("order_id").count()
    )
    partition_ids = [
        partition_id
        for (partition_id,) in line_counts_df.selectExpr(
            "spark_partition_id()"
        ).collect()
    ]
    assert (
        len(partition_ids) == size
        and max(map(partition_ids.count, set(partition_ids))) < 1_000
    )
    assert (
        own_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1k"
    )


def test_skew_threshold_is_at_most_twice_the_advisory_partition_size(
    spark, make_dataset, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    session = spark.newSession()
    Dataset(session, make_dataset().folder).staged(LINES)
    advisory_size, skew_threshold = (
        session.conf.get(f"spark.sql.adaptive.{name}", None)
        for name in (
            "advisoryPartitionSizeInBytes",
            "skewJoin.skewedPartitionThresholdInBytes",
        )
    )
    assert skew_threshold is not None and int(advisory_size) < int(
        skew_threshold
    ) <= 2 * int(advisory_size)
