"""End-to-end tests of the README quick start, from generating sample data to reporting on the warehouse."""

import shutil

import pytest

from chronomart.audits.landings import (
    load_calendar_audit,
    staging_duplicate_keys,
    staging_orphans,
)
from chronomart.cli import main
from chronomart.model import CUSTOMER, PRODUCT
from chronomart.reports.sales import dashboard_export
from chronomart.reports.tiers import revenue_by_tier_now
from chronomart.sources.warehouse import Warehouse
from tests.support import DAY_1, DAY_2, assert_keys_resolve, rows


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("quick_start")
    for command in (
        f"sample {root}/first --date {DAY_1}",
        f"init --source {root}/first --warehouse {root}/home --date {DAY_1}",
        f"sample {root}/second --after {root}/first --date {DAY_2}",
        f"daily --source {root}/second --warehouse {root}/home --date {DAY_2}",
    ):
        main(command.split())
    return f"{root}/home"


def test_daily_load_expires_changed_versions_and_is_visible_in_sql(spark, home):
    warehouse = Warehouse(spark, home)
    assert_keys_resolve(warehouse)
    assert (
        spark.sql(
            "SELECT * FROM sales.fact_sales WHERE order_year = '2025' LIMIT 10"
        ).count()
        == 10
    )
    assert (
        rows(spark.table("sales.import_tracking"), "last_load_date") == [(DAY_2,)] * 4
    )
    history_df = warehouse.dimension(CUSTOMER).read()
    assert rows(spark.table("sales.dim_customers"), *history_df.columns) == rows(
        history_df
    )
    assert (
        history_df.filter("not is_active").count()
        == history_df.filter(f"load_date = '{DAY_2}'").count()
        > 0
    )


def test_maintenance_commands_reproduce_fact_table(spark, home, tmp_path):
    warehouse = Warehouse(spark, str(shutil.copytree(home, tmp_path / "copy")))

    def run_and_read_facts(*commands):
        for command in commands:
            main(
                [
                    *command.split(),
                    "--warehouse",
                    warehouse.root,
                    "--database",
                    "upkeep",
                ]
            )
        return rows(warehouse.fact.read().drop(CUSTOMER.fact_key, PRODUCT.fact_key))

    original_facts = run_and_read_facts()
    assert set(run_and_read_facts(f"roll-back --date {DAY_1}")) < set(original_facts)
    assert run_and_read_facts("catch-up", "repair", "compact") == original_facts
    rebuilt_facts = run_and_read_facts("rebuild --unmatched unknown")
    assert (
        set(rebuilt_facts) > set(original_facts)
        and run_and_read_facts(f"stream --progress {tmp_path}/progress")
        == rebuilt_facts
    )
    assert run_and_read_facts("rebuild --unmatched drop") == original_facts
    assert (
        spark.table("upkeep.fact_sales").count()
        == spark.table("sales.fact_sales").count()
        == len(original_facts)
    )
    assert_keys_resolve(warehouse)


def test_query_writes_result_to_output_path(spark, home, tmp_path):
    main(["query", "revenue_by_tier_now", home, "--output", str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(
        revenue_by_tier_now(spark, home)
    )


def test_export_overwrites_previous_output(spark, home, awkward_dir, tmp_path):
    dashboard_export(spark, awkward_dir, str(tmp_path))
    assert (
        dashboard_export(spark, home, str(tmp_path)).count()
        == Warehouse(spark, home).fact.read().count()
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("*=*")} == {
        "order_year=2024",
        "order_year=2025",
    }


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert "revenue_by_tier_then: Monthly sales" in capsys.readouterr().out
