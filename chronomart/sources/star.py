"""Star schema interface for reports, backed by a stored warehouse or derived from staged rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chronomart.functions.times import epoch_ms
from chronomart.model import CUSTOMER, LINES, ORDERS, PRODUCT, Dimension
from chronomart.operators.facts import latest_orders, build_order_lines
from chronomart.operators.history import (
    get_current_states,
    select_dated_rows,
    build_full_history,
    spans,
)
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.sources.dataset import Dataset, Staging
from chronomart.sources.warehouse import Warehouse

Columns = Sequence[Column | str]


class StarSchema(ABC):
    """Provides dimension versions, orders and sales.

    A sale is an order line with both a customer and a product version valid at order time.
    """

    def __init__(self, staging: Staging):
        self.staging = staging
        self._timelines: dict[Dimension, Timelines] = {}

    @abstractmethod
    def _changes(self, dimension: Dimension) -> DataFrame:
        """Return the stored rows from which the dimension's versions are derived."""

    @abstractmethod
    def history(self, dimension: Dimension) -> DataFrame:
        """Return one row per dimension version. End dates are computed only if used downstream."""

    @abstractmethod
    def current(self, dimension: Dimension) -> DataFrame:
        """Return the latest version of each dimension member."""

    @abstractmethod
    def sales(self, customer: Columns = (), product: Columns = ()) -> DataFrame:
        """Return sales with order line and header columns, plus the given dimension columns at order time."""

    def orders(self) -> DataFrame:
        """Return one header per staged order, whether or not any of its lines qualifies as a sale."""
        return latest_orders(self.staging.staged(ORDERS))

    def timelines(self, dimension: Dimension) -> Timelines:
        if dimension not in self._timelines:
            self._timelines[dimension] = Timelines.measured(
                self._changes(dimension), dimension.key
            )
        return self._timelines[dimension]

    def with_version(
        self,
        df: DataFrame,
        dimension: Dimension,
        *columns: Column | str,
        at: str = "order_date",
        how: str = "inner",
    ) -> DataFrame:
        """Add dimension `columns` with a point-in-time join on the epoch milliseconds column `at`."""
        versions_df = spans(self.history(dimension), dimension.key, *columns)
        return self.timelines(dimension).look_up(df, versions_df, at, how)

    def as_ordered(
        self,
        df: DataFrame,
        dimension: Dimension,
        *columns: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Apply `with_version` to operational rows, whose `order_date` is a timestamp."""
        with_epoch_df = df.withColumn("_ordered", epoch_ms("order_date"))
        return self.with_version(
            with_epoch_df, dimension, *columns, at="_ordered", how=how
        ).drop("_ordered")

    def with_current(
        self, df: DataFrame, dimension: Dimension, *columns: Column | str
    ) -> DataFrame:
        """Add `columns` from the dimension member's latest version. Best applied after aggregation."""
        current_df = self.current(dimension).select(dimension.key, *columns)
        return skew_join(df, current_df, dimension.key, "left")


class StagedStarSchema(StarSchema):
    """A star schema computed on the fly from staged rows, equivalent to a full rebuild."""

    def _changes(self, dimension: Dimension) -> DataFrame:
        return self.staging.staged(dimension.feed)

    def history(self, dimension: Dimension) -> DataFrame:
        return build_full_history(
            self._changes(dimension), dimension, self.timelines(dimension)
        )

    def current(self, dimension: Dimension) -> DataFrame:
        return get_current_states(self._changes(dimension), dimension)

    def sales(self, customer: Columns = (), product: Columns = ()) -> DataFrame:
        orders_df = self._at_order_time(self.orders(), CUSTOMER, customer)
        return self._at_order_time(
            build_order_lines(self.staging.staged(LINES), orders_df), PRODUCT, product
        )

    def with_first_start(
        self, df: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Add `<role>_since`, the dimension member's earliest effective date."""
        dated_df = select_dated_rows(self._changes(dimension), dimension)
        first_effective_date = F.min("effective_date").alias(f"{dimension.role}_since")
        return skew_join(
            df,
            dated_df.groupBy(dimension.key).agg(first_effective_date),
            dimension.key,
            how,
        )

    def _at_order_time(
        self, df: DataFrame, dimension: Dimension, columns: Columns
    ) -> DataFrame:
        if columns:
            return self.with_version(df, dimension, *columns)
        # Histories have no gaps, so a valid version exists if and only if the first one has taken effect.
        return self.with_first_start(df, dimension).filter(
            f"{dimension.role}_since <= order_date"
        )


class StoredStarSchema(StarSchema):
    """The star schema of a loaded warehouse, where facts join to dimension versions by surrogate key."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(Dataset(warehouse.spark, warehouse.root))
        # Read the fact table first: dimension versions are committed no later than facts that reference them.
        self._fact = warehouse.fact.read()
        self._histories = warehouse.histories()

    def _changes(self, dimension: Dimension) -> DataFrame:
        return self._histories[dimension]

    def history(self, dimension: Dimension) -> DataFrame:
        return self._changes(dimension).filter(f"{dimension.key} is not null")

    def current(self, dimension: Dimension) -> DataFrame:
        return self.history(dimension).filter("is_active")

    def sales(self, customer: Columns = (), product: Columns = ()) -> DataFrame:
        sales_df = self._fact
        for dimension, columns in ((CUSTOMER, customer), (PRODUCT, product)):
            if columns:
                join_key = col("surrogate_key").alias(dimension.fact_key)
                sales_df = sales_df.join(
                    self._changes(dimension).select(join_key, *columns),
                    dimension.fact_key,
                )
        return sales_df


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open the stored star schema at `location`, falling back to one derived from its staging tables."""
    warehouse = Warehouse(spark, location)
    if warehouse.fact.state().number:
        return StoredStarSchema(warehouse)
    return StagedStarSchema(Dataset(spark, location))
