"""Test the physical plan properties that the jobs rely on to scale."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chronomart.model import CUSTOMER, LINES, ORDERS
from chronomart.operators.facts import latest_orders, build_order_lines
from chronomart.operators.rows import top_n_per_group
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.plans import loads
from chronomart.plans.dimensions import DimensionLoader
from chronomart.reports.sales import fact_partition_preview
from chronomart.reports.tiers import revenue_by_tier_then
from chronomart.runs.loads import (
    fact_rekey_late_changes,
    fact_year_read,
    warehouse_late_repair,
)
from chronomart.runs.streams import stream_current_catalog
from chronomart.sources.dataset import Dataset, read_staged_rows
from chronomart.sources.landing import LandingZone
from chronomart.sources.scratch import new_scratch_path
from tests.support import (
    DAY_1,
    DAY_2,
    customer,
    get_executed_plan,
    count_scanned_files,
    create_df,
    rows_moved,
)


@pytest.fixture
def large_tables(settings):
    """Disable auto-broadcast and lower the AQE skew thresholds so small inputs are planned like large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.shuffle.partitions": "40",
        }
    )


@pytest.fixture
def events(spark):
    ids_df = spark.range(30_000, numPartitions=4)
    return ids_df.selectExpr("if(id % 3 = 0, 0, id) as id", "xxhash64(id) as at")


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    large_tables, events
):
    first_events_df = events.groupBy("id").agg(F.min("at").alias("first"))
    assert "skew=true" in get_executed_plan(
        skew_join(events, first_events_df, "id").groupBy("id").max("at", "first")
    )


@pytest.mark.parametrize("short", [True, False])
def test_lookup_splits_hot_key(large_tables, events, short):
    intervals_df = events.groupBy("id").agg(
        F.min("at").alias("valid_from"), F.max("at").alias("valid_to")
    )
    matched_df = Timelines("id", short).look_up(events, intervals_df, "at")
    assert "skew=true" in get_executed_plan(matched_df.groupBy("id").count())


def test_top_n_limit_is_applied_before_shuffle(events):
    plan = get_executed_plan(
        top_n_per_group(events, ["id"], ["at"], 10, "place").filter("id = 0")
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_order_lines_are_shuffled_once_without_skew(spark, large_tables, data_root):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    plan = get_executed_plan(
        build_order_lines(dataset.staged(LINES), latest_orders(dataset.staged(ORDERS)))
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_single_row_merge_does_not_shuffle_unaffected_members(
    spark, data_root, warehouse
):
    staged_df = Dataset(spark, f"{data_root}/sf0.01").staged(CUSTOMER.feed)
    loader = DimensionLoader(warehouse, CUSTOMER)
    loader.merge_day(staged_df, DAY_1)
    initial_count = loader.read().count()
    change = customer(loader.read().first().customer_id, 2 * 10**12, DAY_2)
    with rows_moved(spark) as metrics:
        loader.merge_day(
            create_df(spark, [change], **CUSTOMER.feed.staging_schema), DAY_2
        )
    assert (
        initial_count > 1_000
        and metrics["shuffled"] < 20
        and loader.read().count() == initial_count + 1
    )


def test_long_timeline_adds_no_shuffle_for_other_keys(spark):
    def count_shuffled_rows(hot_key_rows):
        events_df = spark.range(20_000).selectExpr(
            f"if(id < {hot_key_rows}, -1, id div 4) as key", "id as at"
        )
        timelines = Timelines.measured(events_df, "key")
        with rows_moved(spark) as metrics:
            timelines.neighbours(events_df, "at", following={"next": "at"}).collect()
        return metrics["shuffled"]

    assert count_shuffled_rows(0) == 20_000 and count_shuffled_rows(500) <= 20_500


def test_landing_zone_and_fact_reads_prune_partitions(spark, small_dir, warehouse):
    dataset = Dataset(spark, small_dir)
    landing = LandingZone(spark, f"{warehouse.root}/landing")
    landing.land_history(LINES, dataset.staged(LINES))
    assert (
        len(landing.dates(LINES)) > 50
        and count_scanned_files(
            read_staged_rows(Dataset(spark, warehouse.root), LINES, DAY_1)
        )
        == 1
    )

    loads.rebuild(dataset, warehouse)
    files_2024 = [
        file for file in warehouse.fact.read().inputFiles() if "order_year=2024" in file
    ]
    assert (
        count_scanned_files(fact_partition_preview(spark, warehouse.root, year="2024"))
        == len(files_2024)
        > 0
    )
    assert sorted(fact_year_read(spark, warehouse.root, "2024").inputFiles()) == sorted(
        files_2024
    )


@pytest.mark.parametrize(
    "run", [fact_rekey_late_changes, warehouse_late_repair, stream_current_catalog]
)
def test_run_cleans_up_scratch_dirs_except_warehouse_and_result_inputs(
    spark, awkward_dir, run
):
    scratch_root = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    existing_dirs = set(scratch_root.iterdir())
    input_paths = "".join(run(spark, awkward_dir).inputFiles())
    new_dir_names = [
        folder.name for folder in set(scratch_root.iterdir()) - existing_dirs
    ]
    assert [
        name
        for name in new_dir_names
        if not name.startswith("warehouse_") and name not in input_paths
    ] == []


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_sales_report_stays_distributed_and_in_jvm(request, spark, folder):
    plan = get_executed_plan(
        revenue_by_tier_then(spark, request.getfixturevalue(folder))
    )
    assert not any(
        node in plan
        for node in ("Python", "NestedLoop", "Cartesian", "SinglePartition")
    )
