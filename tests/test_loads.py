from decimal import Decimal

import pytest
from pyspark.sql.functions import year

from chronomart.model import CUSTOMER, LINES, ORDERS, PRODUCT, PRODUCTS
from chronomart.operators.facts import UnmatchedPolicy
from chronomart.plans import loads, repairs, totals
from chronomart.plans.pairing import LinePairingLoader
from chronomart.plans.summary import DailySalesSummary
from chronomart.reports.tiers import revenue_by_tier_then
from chronomart.runs.outage import outage
from chronomart.sources.published import PublishedTable
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_keys_resolve,
    customer,
    create_df,
    product,
    rows,
)

NEW_YEAR_MS = 1735689600000
FACT_COLUMNS = (
    "order_id",
    "customer_effective",
    "product_effective",
    "quantity",
    "order_year",
    "load_date",
)
EXPECTED_AFTER_DAY_1 = [
    (1, 100, 100, 1, "1970", DAY_1),
    (2, 100, 100, 1, "1970", DAY_1),
]
EXPECTED_AFTER_DAY_2 = [
    EXPECTED_AFTER_DAY_1[0],
    (2, 200, 300, 7, "2025", DAY_2),
    (3, 100, 100, 1, "1970", DAY_2),
]


@pytest.fixture
def shop(make_dataset):
    """Build a dataset where a correction moves order 2 to another year, 3 is backdated, and 4 predates its customer.

    Day 3 contains only late-arriving customer updates.
    """
    return make_dataset(
        staging_customers=[
            customer(1, 100, DAY_1),
            customer(1, 200, DAY_2),
            customer(1, 140, DAY_3),
            customer(1, 10, DAY_3),
        ],
        staging_products=[product(1, 100, DAY_1), product(1, 300, DAY_2)],
        staging_orders=[
            (1, 1, 250, 10.0, DAY_1),
            (2, 1, 100, 10.0, DAY_1),
            (4, 1, 99, 10.0, DAY_1),
            (2, 1, NEW_YEAR_MS, 70.0, DAY_2),
            (3, 1, 150, 10.0, DAY_2),
        ],
        staging_order_details=[
            *((order_id, 1, 1, 10.0, DAY_1) for order_id in (1, 2, 4, 5)),
            (2, 1, 7, 10.0, DAY_2),
            (3, 1, 1, 10.0, DAY_2),
        ],
    )


def test_daily_load_upserts_lines_and_is_idempotent_after_failure(shop, warehouse):
    loads.load_day(shop, warehouse, DAY_1)
    with outage(shop, PRODUCTS) as failing_dataset:
        loads.load_day(failing_dataset, warehouse, DAY_2)
    customer_rows = rows(warehouse.dimension(CUSTOMER).read())
    assert len(customer_rows) == 2 and warehouse.dimension(PRODUCT).read().count() == 1
    assert rows(warehouse.fact.read(), *FACT_COLUMNS) == EXPECTED_AFTER_DAY_1

    for _ in range(2):
        loads.load_day(shop, warehouse, DAY_2)
        assert rows(warehouse.fact.read(), *FACT_COLUMNS) == EXPECTED_AFTER_DAY_2
    assert rows(warehouse.dimension(CUSTOMER).read()) == customer_rows
    assert_keys_resolve(warehouse)
    with pytest.raises(ValueError, match="loaded already"):
        loads.load_day(shop, warehouse, DAY_1)


def test_catch_up_resumes_after_last_loaded_date_and_can_be_rolled_back(
    shop, warehouse
):
    loads.load_day(shop, warehouse, DAY_1)
    initial_rows = rows(warehouse.fact.read())
    assert loads.catch_up(shop, warehouse) == [DAY_2, DAY_3]
    assert loads.catch_up(shop, warehouse) == []
    assert rows(warehouse.fact.read(), *FACT_COLUMNS) == EXPECTED_AFTER_DAY_2

    loads.roll_back(shop, warehouse, DAY_1)
    assert rows(warehouse.fact.read()) == initial_rows and loads.get_loaded_dates(
        warehouse
    ) == [DAY_1]
    assert_keys_resolve(warehouse)


def test_repair_rekeys_only_facts_affected_by_late_changes(shop, warehouse):
    loads.catch_up(shop, warehouse)
    unaffected_rows = rows(warehouse.fact.read().filter("order_id = 2"))
    repairs.repair_late_changes(shop, warehouse)
    assert rows(warehouse.fact.read(), "order_id", "customer_effective") == [
        (1, 200),
        (2, 200),
        (3, 140),
    ]
    assert rows(warehouse.fact.read().filter("order_id = 2")) == unaffected_rows
    assert_keys_resolve(warehouse)


def test_rebuild_replaces_all_data_and_single_day_can_be_republished(shop, warehouse):
    loads.load_day(shop, warehouse, DAY_1)
    loads.rebuild(shop, warehouse)
    assert rows(warehouse.fact.read(), "order_id", "customer_effective") == [
        (1, 200),
        (2, 200),
        (3, 140),
    ]
    assert_keys_resolve(warehouse)

    day_1_partitions = {
        folder for folder in warehouse.fact.state().folders if folder.endswith(DAY_1)
    }
    loads.publish_daily_facts(
        warehouse, warehouse.fact.read().filter("order_year = '2025'"), DAY_2
    )
    assert rows(warehouse.fact.read(), "order_id") == [(1,), (2,)]
    assert day_1_partitions and day_1_partitions < set(warehouse.fact.state().folders)


@pytest.mark.parametrize("job", [repairs.repair_late_changes, loads.rebuild])
def test_rollback_rekeys_older_facts_that_reference_removed_versions(
    shop, warehouse, job
):
    loads.catch_up(shop, warehouse)
    job(shop, warehouse)
    expected_facts = rows(warehouse.fact.read(), *FACT_COLUMNS)
    loads.roll_back(shop, warehouse, DAY_1)
    assert rows(warehouse.fact.read(), *FACT_COLUMNS) == EXPECTED_AFTER_DAY_1
    assert_keys_resolve(warehouse)

    loads.catch_up(shop, warehouse)
    repairs.repair_late_changes(shop, warehouse)
    folders = [table.state().folders for table in warehouse.tables().values()]
    repairs.repair_late_changes(shop, warehouse)
    assert rows(warehouse.fact.read(), *FACT_COLUMNS) == expected_facts
    assert [table.state().folders for table in warehouse.tables().values()] == list(
        map(sorted, folders)
    )


@pytest.mark.parametrize("job", [repairs.repair_late_changes, loads.rebuild])
def test_star_schema_update_is_atomic_when_job_fails(
    spark, shop, warehouse, monkeypatch, job
):
    def run_with_publish_failure(table_name, original_publish=PublishedTable.publish):
        def failing_publish(table, state):
            if table.path.endswith(table_name):
                raise OSError("rehearsed crash")
            original_publish(table, state)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="rehearsed"):
            patch.setattr(PublishedTable, "publish", failing_publish)
            job(shop, warehouse)
        assert_keys_resolve(warehouse)
        return rows(
            warehouse.dimension(CUSTOMER).read(), "effective_date", "surrogate_key"
        )

    loads.catch_up(shop, warehouse)
    report = rows(revenue_by_tier_then(spark, warehouse.root))
    old_keys = run_with_publish_failure("fact_sales")
    assert (
        len(old_keys) == 2
        and rows(revenue_by_tier_then(spark, warehouse.root)) == report
    )
    assert set(run_with_publish_failure("dim_customers")) > set(old_keys)
    assert rows(warehouse.fact.read(), "order_id", "customer_effective") == [
        (1, 200),
        (2, 200),
        (3, 140),
    ]


def test_landed_dates_are_never_silently_skipped(make_dataset, shop, warehouse):
    with pytest.raises(ValueError, match=f"skip 2 landed dates from {DAY_1}"):
        loads.load_day(shop, warehouse, DAY_3)
    loads.load_day(shop, warehouse, DAY_1)
    with pytest.raises(ValueError, match=f"from {DAY_2}"):
        loads.load_day(shop, warehouse, DAY_3)

    loads.load_day(make_dataset(), warehouse, DAY_3)
    with pytest.raises(ValueError, match=f"{DAY_2} landed behind {DAY_3}"):
        loads.catch_up(shop, warehouse)
    repairs.repair_late_changes(shop, warehouse)
    assert loads.catch_up(shop, warehouse) == []
    assert rows(warehouse.fact.read(), "order_id", "customer_effective") == [
        (1, 200),
        (2, 200),
        (3, 140),
    ]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (
            UnmatchedPolicy.UNKNOWN_MEMBER,
            [(1, None, 100), (2, 10, None), (3, 100, 100)],
        ),
        (UnmatchedPolicy.FIRST_VERSION, [(2, 10, 70), (3, 100, 100)]),
    ],
)
def test_all_jobs_apply_stored_load_policies(make_dataset, warehouse, rule, expected):
    """Order 1 has no customer ID and order 2 predates all versions known when it is loaded. The day 2 update is a no-op."""
    dataset = make_dataset(
        staging_customers=[
            customer(1, 100, DAY_1),
            customer(1, 200, DAY_2),
            customer(1, 10, DAY_3, "late"),
        ],
        staging_products=[product(1, 100, DAY_1), product(1, 70, DAY_3, 5.0)],
        staging_orders=[
            (1, None, 150, 1.0, DAY_1),
            (2, 1, 50, 1.0, DAY_2),
            (3, 1, 250, 1.0, DAY_2),
        ],
        staging_order_details=[
            (1, 1, 1, 1.0, DAY_1),
            (2, 1, 1, 1.0, DAY_2),
            (3, 1, 1, 1.0, DAY_2),
        ],
    )
    loads.rebuild(make_dataset(), warehouse, rule)
    loads.load_day(dataset, warehouse, DAY_1, on_change=True)
    loads.catch_up(dataset, warehouse)
    assert warehouse.fact.read().count() == len(expected)
    repairs.repair_late_changes(dataset, warehouse)
    assert rows(warehouse.fact.read(), *FACT_COLUMNS[:3]) == expected
    assert rows(warehouse.dimension(CUSTOMER).read().dropna(), "effective_date") == [
        (10,),
        (100,),
    ]


def test_legacy_history_import_is_idempotent_and_backfills_earlier_sales(
    spark, make_dataset, warehouse
):
    dataset = make_dataset(
        staging_customers=[customer(1, 100, DAY_1)],
        staging_products=[product(1, 0, DAY_1)],
        staging_orders=[
            (order_id, 1, order_id, 1.0, DAY_1) for order_id in (5, 50, 150)
        ],
        staging_order_details=[
            (order_id, 1, 1, 1.0, DAY_1) for order_id in (5, 50, 150)
        ],
    )
    versions = [
        (7, *customer(1, start, None)[:-1], 999, True, "2024-01-01")
        for start in (None, 20, 100, 120)
    ]
    loads.rebuild(dataset, warehouse)
    stored_facts = rows(warehouse.fact.read())
    for _ in range(2):
        repairs.import_customer_history(
            dataset, warehouse, create_df(spark, versions, **CUSTOMER.schema)
        )
        assert rows(warehouse.fact.read(), *FACT_COLUMNS[:2]) == [(50, 20), (150, 100)]
        assert set(stored_facts) <= set(stored_facts := rows(warehouse.fact.read()))
    assert_keys_resolve(warehouse)
    assert warehouse.quarantined("dim_customers").count() == 1


def test_summary_refresh_moves_corrected_orders_without_double_counting(
    shop, warehouse
):
    summary = DailySalesSummary(warehouse)
    summary.build(shop, through=DAY_3)
    full_build_rows = rows(summary.read())
    summary.build(shop, through=DAY_1)

    assert rows(summary.refresh(shop), "old_lines", "new_lines", "new_units") == [
        (0, 1, 7)
    ]
    assert summary.refresh(shop).isEmpty() and rows(summary.read()) == full_build_rows


def test_summary_refresh_deletes_groups_with_no_remaining_orders(
    make_dataset, warehouse
):
    dataset = make_dataset(
        staging_orders=[(1, 1, 0, 5.0, DAY_1), (1, 1, NEW_YEAR_MS, 5.0, DAY_2)],
        staging_order_details=[(1, 1, None, 5.0, DAY_1)],
    )
    summary = DailySalesSummary(warehouse)
    summary.build(dataset, through=DAY_1)
    summary.refresh(dataset)
    assert rows(summary.read(), year("order_day"), "lines", "units", "revenue") == [
        (2025, 1, 0, 0)
    ]


def test_lines_stay_pending_until_order_header_arrives(shop, warehouse):
    orders_df = shop.staged(ORDERS)
    lines_df = shop.staged(LINES)
    loader = LinePairingLoader(warehouse)
    loader.pair(orders_df.filter("order_id = 1"), lines_df.filter("order_id > 2"))
    assert rows(loader.pending(), "order_id", "product_id") == [
        (1, None),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    loader.pair(orders_df.filter("order_id = 3"), lines_df.filter("order_id = 1"))
    assert (
        rows(loader.pending(), "order_id") == [(4,), (5,)]
        and loader.read().count() == 4
    )


def test_totals_are_updated_only_for_new_orders_with_lines(make_dataset, warehouse):
    dataset = make_dataset(
        source_orders=[(order_id, 1, None, Decimal(9)) for order_id in (1, 2, 3, 4)],
        source_order_details=[
            (1, 1, 2, Decimal(1)),
            (2, 1, 2, Decimal(1)),
            (3, 1, None, Decimal(1)),
        ],
    )
    orders_table = totals.orders_table(warehouse)
    orders_table.replace(dataset.source(ORDERS))
    for _ in range(2):
        totals.fill_new_totals(orders_table, dataset.source(LINES), last_order_id=1)
        assert rows(orders_table.read(), "order_id", "total_amount") == [
            (1, 9),
            (2, 2),
            (3, None),
            (4, 9),
        ]
