"""Tests for the shuffle volume of loads and audits when no table is small enough to broadcast."""

import pytest

from chronomart.audits.landings import find_duplicate_keys
from chronomart.model import CUSTOMER, LINES, ORDERS
from chronomart.operators import sieve
from chronomart.operators.facts import UnmatchedPolicy
from chronomart.plans import loads, repairs
from chronomart.plans.pairing import LinePairingLoader, pair_arrivals
from chronomart.runs.loads import fact_rekey_late_changes
from chronomart.sources import sizing
from chronomart.sources.landing import LandingZone
from tests.support import (
    DAY_1,
    DAY_2,
    customer,
    get_executed_plan,
    product,
    rows,
    rows_moved,
)

LINE_COUNT = 20_000
ORDER_COUNT = 10_000


@pytest.fixture(autouse=True)
def large_tables(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "BULK_ROWS", 1_000)


@pytest.fixture
def bulk_then_day(make_dataset):
    return make_dataset(
        staging_customers=[customer(1, 0, DAY_1)],
        staging_products=[product(key, 0, DAY_1) for key in range(40)],
        staging_orders=[(order, 1, 5, 1.0, DAY_1) for order in range(500)],
        staging_order_details=[
            (*divmod(n, 40), 1, 1.0, DAY_2 if n < 80 else DAY_1)
            for n in range(LINE_COUNT)
        ],
    )


@pytest.fixture
def many_headers(make_dataset):
    """Order 0 is corrected to predate its customer's first version, and order 1 has two rows on one load date."""
    orders = [(order, 1, 5, 1.0, DAY_1) for order in range(ORDER_COUNT)]
    return make_dataset(
        staging_customers=[customer(1, 3, DAY_1)],
        staging_products=[product(1, 0, DAY_1)],
        staging_orders=[*orders, (0, 1, 2, 1.0, DAY_2), (1, 1, 6, 1.0, DAY_1)],
        staging_order_details=[
            (order, 1, 1, 1.0, DAY_1) for order in range(ORDER_COUNT)
        ],
    )


def test_rebuild_repartitions_only_facts_from_small_loads(
    spark, bulk_then_day, warehouse
):
    with rows_moved(spark) as metrics:
        loads.rebuild(bulk_then_day, warehouse)
    assert metrics["shuffled"] < 2.3 * LINE_COUNT
    assert rows(warehouse.fact.read().groupBy("load_date").count()) == [
        (DAY_1, LINE_COUNT - 80),
        (DAY_2, 80),
    ]
    assert (
        sum(f"load_date={DAY_2}" in file for file in warehouse.fact.read().inputFiles())
        == 1
    )


@pytest.mark.parametrize(
    "unmatched, corrected",
    [
        (UnmatchedPolicy.UNKNOWN_MEMBER, [(0, 2, None)]),
        (UnmatchedPolicy.DROP, []),
        (UnmatchedPolicy.FIRST_VERSION, [(0, 2, 3)]),
    ],
)
def test_rebuild_shuffles_headers_and_lines_twice_each(
    spark, many_headers, warehouse, unmatched, corrected
):
    with rows_moved(spark) as metrics:
        loads.rebuild(many_headers, warehouse, unmatched)
    assert metrics["shuffled"] < 4.3 * ORDER_COUNT
    actual = rows(
        warehouse.fact.read().filter("order_id < 3"),
        "order_id",
        "order_date",
        "customer_effective",
    )
    assert actual == [*corrected, (1, 6, 3), (2, 5, 3)]


def test_catch_up_deduplicates_only_headers_with_duplicate_keys(
    spark, many_headers, warehouse
):
    with rows_moved(spark) as metrics:
        loads.catch_up(many_headers, warehouse)
    assert metrics["shuffled"] < 5.3 * ORDER_COUNT
    expected = [(order, 6 if order == 1 else 5) for order in range(ORDER_COUNT)]
    assert rows(warehouse.fact.read(), "order_id", "order_date") == expected


def test_orders_of_customers_without_new_versions_are_not_shuffled(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sieve, "FEW_KEYS", 10)
    orders_df = spark.range(ORDER_COUNT).selectExpr(
        "id as order_id",
        "id as customer_id",
        "5L as order_date",
        f"'{DAY_1}' as load_date",
    )
    new_versions_df = spark.range(100).selectExpr(
        "id as customer_id", "0 as valid_from", "9 as valid_to", f"'{DAY_2}' as seen_on"
    )
    with rows_moved(spark) as metrics:
        assert rows(
            repairs._overtaken(orders_df, new_versions_df, CUSTOMER, str(tmp_path))
        ) == [(n,) for n in range(100)]
    assert metrics["shuffled"] < ORDER_COUNT / 5


def test_bulk_load_lands_without_a_shuffle(spark, bulk_then_day, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    lines_df = bulk_then_day.staged(LINES)
    with rows_moved(spark) as metrics:
        landing.land_history(LINES, lines_df)
    assert metrics["shuffled"] < 100 and rows(
        landing.read(LINES), *lines_df.columns
    ) == rows(lines_df)


def test_rekeying_shuffles_headers_and_lines_twice_each(spark, many_headers):
    with rows_moved(spark) as metrics:
        assert rows(fact_rekey_late_changes(spark, many_headers.folder)) == []
    assert metrics["shuffled"] < 4.3 * ORDER_COUNT


def test_full_row_comparison_is_limited_to_duplicate_keys(
    spark, bulk_then_day, monkeypatch
):
    monkeypatch.setattr(sieve, "FEW_KEYS", 10)
    lines_df = bulk_then_day.staged(LINES)
    with rows_moved(spark) as metrics:
        duplicates = rows(
            find_duplicate_keys(lines_df.union(lines_df.filter("order_id = 9")), LINES)
        )
    assert (
        duplicates == [(DAY_1, 9, key, 2, 1) for key in range(40)]
        and metrics["shuffled"] < 1.2 * LINE_COUNT
    )


def test_pairing_avoids_hash_aggregate_over_all_lines(many_headers, warehouse):
    pairs_df = pair_arrivals(
        LinePairingLoader(warehouse).read(),
        many_headers.staged(ORDERS),
        many_headers.staged(LINES),
    )
    plan_nodes = get_executed_plan(pairs_df).splitlines()
    assert not [
        node for node in plan_nodes if "HashAggregate" in node and "product_id" in node
    ]
    assert rows(pairs_df.groupBy("line_on", "status").count()) == [
        (DAY_1, "same_day", ORDER_COUNT)
    ]


@pytest.mark.parametrize(
    "unmatched, early, unstaged",
    [
        (UnmatchedPolicy.FIRST_VERSION, [3], []),
        (UnmatchedPolicy.DROP, [], []),
        (UnmatchedPolicy.UNKNOWN_MEMBER, [None], [None]),
    ],
)
def test_rebuild_shuffles_lines_with_hot_product_keys_once(
    spark, make_dataset, warehouse, monkeypatch, unmatched, early, unstaged
):
    """Products 0 to 9 are in every order, and the others in three. Product 40 was never staged."""
    monkeypatch.setattr(sieve, "FEW_KEYS", 25)
    line_keys = [
        (order, key) for order in range(1_000) for key in range(41 if order < 3 else 10)
    ]
    dataset = make_dataset(
        staging_customers=[customer(1, 0, DAY_1)],
        staging_products=[
            product(key, start, DAY_1) for key in range(40) for start in (3, 6)
        ],
        staging_orders=[
            (order, 1, order % 3 * 3, 1.0, DAY_1) for order in range(1_000)
        ],
        staging_order_details=[(*line_key, 1, 1.0, DAY_1) for line_key in line_keys],
    )
    with rows_moved(spark) as metrics:
        loads.rebuild(dataset, warehouse, unmatched)
    version_starts = [early, [3], [6]]
    expected = [
        (order, key, start)
        for order, key in line_keys
        for start in (unstaged if key == 40 else version_starts[order % 3])
    ]
    assert (
        rows(warehouse.fact.read(), "order_id", "product_id", "product_effective")
        == expected
    )
    assert metrics["shuffled"] < 1.6 * len(line_keys)
