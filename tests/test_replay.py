import pytest

from chronomart.model import LINES, OPEN_END, ORDERS, PRODUCT
from chronomart.operators import facts
from chronomart.operators.facts import UnmatchedPolicy
from chronomart.plans import loads
from chronomart.plans.dimensions import DimensionLoader
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    customer,
    create_df,
    product,
    rows,
    rows_moved,
)


@pytest.mark.parametrize("unmatched", UnmatchedPolicy)
def test_single_join_lookup_resolves_versions_as_of_each_load_date(
    spark, tmp_path, unmatched
):
    in_order = [(1, 10, 20, DAY_1), (1, 20, 30, DAY_2), (1, 30, OPEN_END, DAY_3)]
    with_gap = [(2, 10, 15, DAY_2), (2, 30, 35, DAY_3)]
    out_of_order = [(3, 10, 20, DAY_1), (3, 20, 30, DAY_3), (3, 30, OPEN_END, DAY_2)]
    versions = [
        (
            surrogate_key,
            product_id,
            "Lamp",
            "Home",
            1.0,
            start,
            end,
            end == OPEN_END,
            day,
        )
        for surrogate_key, (product_id, start, end, day) in enumerate(
            in_order + with_gap + out_of_order
        )
    ]
    event_times = [None, 5, 10, 14, 15, 19, 20, 29, 30, 35]
    load_dates = (DAY_1, DAY_2, DAY_3)
    events = [
        (key, time, day)
        for key in (None, 1, 2, 3, 4)
        for time in event_times
        for day in load_dates
    ]
    events = create_df(
        spark, events, product_id="bigint", order_date="bigint", load_date="string"
    )
    lookup_args = (
        create_df(spark, versions, **PRODUCT.schema),
        PRODUCT,
        DAY_1,
        unmatched,
        str(tmp_path),
    )
    expected_df = facts._with_version_as_loaded(events, *lookup_args)
    assert rows(
        facts._make_as_loaded_lookup(*lookup_args)(events), *expected_df.columns
    ) == rows(expected_df)


def test_backlog_replay_shuffles_lines_twice(
    spark, settings, make_dataset, warehouse, tmp_path
):
    dataset = make_dataset(
        staging_customers=[customer(1, 0, DAY_1)],
        staging_products=[
            product(key, time, day)
            for key in range(20)
            for time, day in ((0, DAY_1), (9, DAY_2))
        ],
        staging_orders=[
            *((order, 1, 5, 1.0, DAY_1) for order in range(1_000)),
            (0, 1, 5, 1.0, DAY_2),
        ],
        staging_order_details=[
            *((*divmod(n, 20), 1, 1.0, DAY_1) for n in range(20_000)),
            (0, 0, 7, 1.0, DAY_2),
        ],
    )
    loads.for_each_dimension(dataset, warehouse, DimensionLoader.merge_backlog)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged_dfs = dataset.staged(ORDERS), dataset.staged(LINES)
    with rows_moved(spark) as metrics:
        sales_df = facts.replay_facts(
            *staged_dfs,
            warehouse.histories(),
            DAY_1,
            UnmatchedPolicy.DROP,
            str(tmp_path),
        )
        assert rows(sales_df, "quantity") == [(1,)] * 19_999 + [(7,)]
    assert metrics["shuffled"] < 50_000
