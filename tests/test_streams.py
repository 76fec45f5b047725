"""Tests for streams over daily landing partitions, covering crash recovery and out-of-order arrival."""

import pytest
from pyspark.errors import StreamingQueryException

from chronomart.functions.times import DAY_MS
from chronomart.model import CUSTOMER, CUSTOMERS, LINES, OPEN_END, ORDERS, PRODUCTS
from chronomart.sources.landing import LandingZone
from chronomart.sources.published import PublishedTable
from chronomart.streaming.dimensions import HistoryStream, PriceAlertStream
from chronomart.streaming.landed import start_landing_stream
from chronomart.streaming.orders import OrderTotalsStream, PairingStream
from chronomart.streaming.warehouse import WarehouseStream
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_keys_resolve,
    customer,
    create_df,
    product,
    rows,
    rows_moved,
)


class StreamHarness:
    def __init__(self, warehouse, monkeypatch):
        self.landing = LandingZone(warehouse.spark, f"{warehouse.root}/landing")
        self.progress = f"{warehouse.root}/progress"
        self.monkeypatch = monkeypatch

    def land(self, feed, *staged_rows):
        for load_date in {row[-1] for row in staged_rows}:
            batch = [row for row in staged_rows if row[-1] == load_date]
            self.landing.land(
                feed,
                create_df(self.landing.spark, batch, **feed.staging_schema),
                load_date,
                append=True,
            )

    def run(self, consumer):
        start_landing_stream(self.landing, consumer, self.progress).awaitTermination()

    def crash_and_resume(self, consumer, table_name, once_published=False):
        """Inject a failure just before or after `table_name` is published, then restart the stream."""
        original_publish = PublishedTable.publish

        def publish_with_failure(table, state):
            should_fail = table.path.endswith(table_name)
            if once_published or not should_fail:
                original_publish(table, state)
            if should_fail:
                raise OSError("rehearsed crash")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="rehearsed"
        ):
            patch.setattr(PublishedTable, "publish", publish_with_failure)
            self.run(consumer)
        self.run(consumer)


@pytest.fixture
def site(warehouse, monkeypatch):
    return StreamHarness(warehouse, monkeypatch)


def test_late_changes_split_intervals_and_preserve_surrogate_keys(site, warehouse):
    stream = HistoryStream(warehouse, CUSTOMER)
    site.land(CUSTOMERS, customer(1, 100, DAY_2), customer(1, 300, DAY_2))
    site.run(stream)
    original_keys = rows(stream.read(), "effective_date", "surrogate_key")

    site.land(
        CUSTOMERS, customer(1, 200, DAY_1, "late"), customer(1, 300, DAY_1, "outdated")
    )
    site.land(CUSTOMERS, customer(1, 100, DAY_3, "corrected"), customer(1, None, DAY_3))
    site.crash_and_resume(stream, "dim_customers", once_published=True)

    assert rows(
        stream.read(), "effective_date", "expiry_date", "membership_tier", "load_date"
    ) == [
        (100, 200, "corrected", DAY_3),
        (200, 300, "late", DAY_1),
        (300, OPEN_END, "Basic", DAY_2),
    ]
    assert set(original_keys) < set(
        rows(stream.read(), "effective_date", "surrogate_key")
    )
    assert warehouse.quarantined("customers").count() == 1


def test_unmatched_lines_are_buffered_and_facts_are_updated_or_deleted(site, warehouse):
    stream = WarehouseStream(warehouse)
    site.land(CUSTOMERS, customer(1, 100, DAY_1), customer(2, 100, DAY_1))
    site.land(PRODUCTS, product(1, 100, DAY_1))
    site.land(
        ORDERS,
        (1, 1, 500, 1.0, DAY_1),
        (2, 2, 500, 1.0, DAY_1),
        (4, 2, 500, 1.0, DAY_1),
    )
    site.land(
        LINES,
        *((order, 1, 1, 1.0, DAY_1) for order in (1, 2, 3)),
        (4, 2, 1, 1.0, DAY_1),
    )
    site.run(stream)
    assert rows(stream.read(), "order_id", "customer_effective") == [(1, 100), (2, 100)]

    site.land(CUSTOMERS, customer(1, 400, DAY_2))
    site.land(PRODUCTS, product(2, 100, DAY_2))
    site.land(ORDERS, (2, None, 500, 1.0, DAY_2), (3, 2, 200, 1.0, DAY_2))
    site.crash_and_resume(stream, "fact_sales")
    assert rows(stream.read(), "order_id", "customer_effective") == [
        (1, 400),
        (3, 100),
        (4, 100),
    ]
    assert_keys_resolve(warehouse)


def test_batch_of_new_orders_and_changes_does_not_scan_historical_lines(
    site, warehouse
):
    stream = WarehouseStream(warehouse)
    today = 400 * DAY_MS
    site.land(CUSTOMERS, customer(1, 0, DAY_1))
    site.land(PRODUCTS, product(1, 0, DAY_1))
    site.land(
        ORDERS, *((order, 1, order % 90 * DAY_MS, 1.0, DAY_1) for order in range(3_000))
    )
    site.land(LINES, *((order, 1, 1, 1.0, DAY_1) for order in range(3_000)))
    site.run(stream)

    site.land(PRODUCTS, product(1, today, DAY_2))
    site.land(ORDERS, (5_000, 1, today, 1.0, DAY_2))
    site.land(LINES, (5_000, 1, 1, 1.0, DAY_2))
    with rows_moved(warehouse.spark) as metrics:
        site.run(stream)
    assert 0 < metrics["read"] < 200 and stream.read().count() == 3_001


def test_price_alert_is_emitted_once_using_price_from_before_restart(site, warehouse):
    stream = PriceAlertStream(warehouse)
    site.land(PRODUCTS, product(1, 100, DAY_1, 10.0), product(2, 100, DAY_1, 10.0))
    site.run(stream)
    site.land(PRODUCTS, product(1, 200, DAY_2, 12.0), product(2, 200, DAY_2, 11.99))
    site.land(PRODUCTS, product(1, 150, DAY_3, 1.0))
    site.crash_and_resume(stream, "watched_prices")
    assert rows(stream.read()) == [(1, 200, DAY_2, 10, 12, "up")]


def test_corrected_order_is_retracted_from_previous_aggregate_exactly_once(
    spark, site, warehouse
):
    stream = OrderTotalsStream(warehouse, create_df(spark, [], **CUSTOMER.schema))
    site.land(ORDERS, (1, 1, 0, 5.0, DAY_1), (2, 1, 86_400_000, 1.0, DAY_1))
    site.run(stream)
    site.land(ORDERS, (1, 1, 86_400_000, 7.0, DAY_2))
    site.crash_and_resume(stream, "counted_orders")
    assert rows(stream.read(), "tier", "order_count", "spend") == [("unknown", 2, 8)]


def test_early_headers_are_buffered_until_lines_feed_passes_their_window(
    site, warehouse
):
    stream = PairingStream(warehouse)
    site.land(ORDERS, (1, 1, 1, 1.0, DAY_1), (2, 1, 1, 1.0, "2025-04-01"))
    site.land(LINES, (1, 1, 1, 1.0, DAY_1))
    site.run(stream)
    site.land(
        LINES,
        (1, 1, 1, 1.0, DAY_1),
        (1, 2, 1, 1.0, "2025-03-08"),
        (1, 3, 1, 1.0, "2025-03-09"),
    )
    site.crash_and_resume(stream, "pairing_window")

    assert rows(stream.read(), "order_id", "product_id") == [(1, 1), (1, 2)]
    buffered_df = warehouse.table("pairing_window", {"load_date": "string"}).read()
    assert (DAY_1,) not in rows(buffered_df)


def test_pairing_shuffles_only_buffered_rows_matching_batch_keys(
    spark, site, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stream = PairingStream(warehouse)
    buffered_count = 5_000
    site.land(LINES, *((order, 1, 1, 2.0, DAY_1) for order in range(buffered_count)))
    site.run(stream)
    site.land(LINES, (7, 1, 1, 2.0, DAY_1))
    site.land(ORDERS, *[(7, None, 5, 2.0, DAY_2)] * 2)
    with rows_moved(spark) as metrics:
        site.run(stream)
    assert rows(stream.read()) == [(7, 1, None, 5, 1, 2.0, 2.0, DAY_2, DAY_1)]
    assert metrics["shuffled"] < buffered_count / 50
