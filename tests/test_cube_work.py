"""Test the sales cube's shuffle volume on skewed data where one product appears in every order."""

from chronomart.reports.sales import sales_cube
from tests.support import DAY_1, customer, product, rows, rows_moved

ORDER_COUNT = 5_000


def test_cube_avoids_expanding_and_shuffling_lines_by_order(
    spark, make_dataset, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataset = make_dataset(
        staging_customers=[customer(customer_id, 0, DAY_1) for customer_id in (0, 1)],
        staging_products=[
            product(0, 0, DAY_1),
            product(1, 0, DAY_1),
            (2, "Ball", "Toys", 1.0, 0, DAY_1),
        ],
        staging_orders=[
            (order_id, order_id % 2, 5, 1.0, DAY_1) for order_id in range(ORDER_COUNT)
        ],
        staging_order_details=[
            (order_id, product_id, 1, 1.0, DAY_1)
            for product_id, num_orders in enumerate((ORDER_COUNT, 10, 1))
            for order_id in range(num_orders)
        ],
    )
    with rows_moved(spark) as metrics:
        cube_df = sales_cube(spark, dataset.folder)
    counts = [
        ("ALL", ORDER_COUNT + 11, ORDER_COUNT, 2),
        ("home", ORDER_COUNT + 10, ORDER_COUNT, 2),
        ("toys", 1, 1, 1),
    ]
    expected = [
        (year, tier, *cell)
        for year in ("1970", "ALL")
        for tier in ("ALL", "basic")
        for cell in counts
    ]
    assert rows(cube_df.drop("units", "revenue")) == expected
    assert metrics["shuffled"] < 6.5 * ORDER_COUNT
