from chronomart.operators import sieve
from chronomart.plans import loads
from tests.support import DAY_1, DAY_2, customer, product, rows_moved


def test_rollback_does_not_shuffle_retained_facts(
    spark, settings, monkeypatch, make_dataset, warehouse
):
    dataset = make_dataset(
        staging_customers=[customer(1, 0, DAY_1), customer(1, 9, DAY_2)],
        staging_products=[product(1, 0, DAY_1), product(1, 9, DAY_2)],
        staging_orders=[(order, 1, 5, 1.0, DAY_1) for order in range(5_000)],
        staging_order_details=[(order, 1, 1, 1.0, DAY_1) for order in range(5_000)],
    )
    loads.rebuild(dataset, warehouse)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    with rows_moved(spark) as metrics:
        loads.roll_back(dataset, warehouse, DAY_1)
    assert metrics["shuffled"] < 500 and warehouse.fact.read().count() == 5_000
