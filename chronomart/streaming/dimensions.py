"""Streaming consumers that maintain SCD Type 2 history, current-state tables and price alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from chronomart.functions.money import round_to_cents
from chronomart.model import PRODUCT, PRODUCTS, Dimension
from chronomart.operators.merge import filter_accepted_states, get_latest_daily_states
from chronomart.plans.dimensions import CurrentStateLoader, DimensionLoader
from chronomart.sources.published import Layout, semi_join_keys
from chronomart.sources.scratch import materialize
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.landed import Batch


class HistoryStream:
    """Maintains an SCD Type 2 dimension. A change, however late, splits the validity interval it falls in."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.feeds = [dimension.feed]
        self._loader = DimensionLoader(warehouse, dimension)

    def read(self) -> DataFrame:
        return self._loader.read()

    def consume(self, batch: Batch) -> None:
        self._loader.splice(batch.staged(self.feeds[0]), batch.name)


class CurrentStateStream:
    """Upserts each dimension member's latest state into the current-state table."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.feeds = [dimension.feed]
        self._current = CurrentStateLoader(warehouse, dimension)

    def read(self) -> DataFrame:
        return self._current.read()

    def consume(self, batch: Batch) -> None:
        self._current.upsert(batch.staged(self.feeds[0]))


class PriceAlertStream:
    """Emits an alert when the relative change in a product's current price is at least `threshold`.

    Load dates must arrive in order and must not be split across batches.
    """

    feeds = (PRODUCTS,)
    PRICE_SCHEMA = {
        "product_id": "bigint",
        "effective_date": "bigint",
        "price": "decimal(12,2)",
    }
    ALERT_SCHEMA = {
        "product_id": "bigint",
        "changed_at": "bigint",
        "load_date": "string",
        "old_price": "decimal(12,2)",
        "new_price": "decimal(12,2)",
        "direction": "string",
    }

    def __init__(self, warehouse: Warehouse, threshold: Decimal = Decimal("0.2")):
        self.threshold = threshold
        self._prices = warehouse.table(
            "watched_prices", self.PRICE_SCHEMA, Layout.by_id_range("product_id")
        )
        self._alerts = warehouse.table("price_alerts", self.ALERT_SCHEMA)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def consume(self, batch: Batch) -> None:
        updates = get_latest_daily_states(batch.staged(PRODUCTS), PRODUCT).select(
            "product_id",
            "effective_date",
            round_to_cents("price").alias("price"),
            "load_date",
        )
        updates = materialize(updates, batch.scratch)
        stored_prices = semi_join_keys(
            self._prices.read(), updates.select("product_id")
        )
        product_window = Window.partitionBy("product_id").orderBy("effective_date")
        window_columns = {
            "old_price": lag("price").over(product_window),
            "is_current": lead("effective_date").over(product_window).isNull(),
        }
        changes = filter_accepted_states(
            stored_prices, updates, "product_id"
        ).withColumns(window_columns)
        changes = materialize(changes, batch.scratch)

        old, new = col("old_price"), col("price")
        alerts = changes.filter(
            (old > 0) & (F.abs(new - old) >= old * self.threshold)
        ).selectExpr(
            "*",
            "effective_date as changed_at",
            "price as new_price",
            "if(price > old_price, 'up', 'down') as direction",
        )
        # Write alerts first: once the prices are updated, a retry of the batch would produce no alerts.
        if not batch.is_in(self._alerts):
            self._alerts.append(alerts, **batch.receipt)
        self._prices.publish(
            self._prices.draft_upsert(
                changes.filter("is_current"), updates.select("product_id")
            )
        )
