"""Identify facts whose surrogate keys are affected by late-arriving dimension versions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from chronomart.functions.times import day_number
from chronomart.model import CUSTOMER, DIMENSIONS, LINES, ORDERS, PRODUCT, Dimension
from chronomart.operators.facts import (
    as_facts,
    get_latest_keyed_orders,
    build_order_lines,
)
from chronomart.operators.hindsight import look_up_bitemporal
from chronomart.operators.history import select_dated_rows, spans
from chronomart.operators.rows import union_by_name
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.session import run_concurrently
from chronomart.sources.dataset import Staging
from chronomart.sources.scratch import materialize
from chronomart.sources.warehouse import Warehouse


def _late_arrival_condition(*dimensions: Dimension) -> str:
    return " or ".join(
        f"{dimension.role}_arrival_day > known_day" for dimension in dimensions
    )


def _old_effective_column(dimension: Dimension) -> str:
    return f"old_{dimension.fact_effective}"


class LateKeyAnalyzer:
    """Compares the dimension versions each sale matches now with those known when it was first keyed.

    `keyed_on` is the first date by which both the order line and its header had landed. The warehouse's
    dimensions must contain every staged version. Only `changes` remains usable once `scratch` is deleted.
    """

    def __init__(self, staging: Staging, warehouse: Warehouse, scratch: str):
        self._scratch = scratch
        self._staging = staging
        self._warehouse = warehouse
        self._versions = self._per_dimension(self._with_arrivals)
        self._sales = materialize(self._keyed_today(), scratch)
        self._late = materialize(self._with_old_versions())

    def corrected_facts(self) -> DataFrame:
        """Return the facts with late-arriving versions, keyed against the full dimension history."""
        return as_facts(self._late)

    def facts_as_first_keyed(self) -> DataFrame:
        """Return all facts with their original keys, excluding lines that matched no version at the time."""
        original_sales = self._late
        for dimension, versions in self._versions.items():
            key_lookup = versions.selectExpr(
                dimension.key,
                f"effective_date as {_old_effective_column(dimension)}",
                f"effective_date as {dimension.fact_effective}",
                f"surrogate_key as {dimension.fact_key}",
            )
            unkeyed = original_sales.drop(dimension.fact_key, dimension.fact_effective)
            original_sales = unkeyed.join(
                key_lookup, [dimension.key, _old_effective_column(dimension)]
            )
        on_time_sales = self._sales.filter(
            f"not ({_late_arrival_condition(*DIMENSIONS)})"
        )
        return union_by_name([as_facts(on_time_sales), as_facts(original_sales)])

    def changes(self) -> DataFrame:
        """Return lines whose versions differ, with action 'insert' if originally dropped, otherwise 'rekey'."""
        return self._late.selectExpr(
            *LINES.key,
            "keyed_on",
            _old_effective_column(CUSTOMER),
            "customer_effective as new_customer_effective",
            _old_effective_column(PRODUCT),
            "product_effective as new_product_effective",
            f"if({_old_effective_column(CUSTOMER)} is null or {_old_effective_column(PRODUCT)} is null, 'insert', 'rekey') as action",
        )

    def _per_dimension(self, build_df) -> dict[Dimension, DataFrame]:
        tasks = (partial(build_df, dimension) for dimension in DIMENSIONS)
        return dict(zip(DIMENSIONS, run_concurrently(self._warehouse.spark, tasks)))

    def _with_arrivals(self, dimension: Dimension) -> DataFrame:
        version_key = [dimension.key, "effective_date"]
        staged_versions = select_dated_rows(
            self._staging.staged(dimension.feed), dimension
        )
        first_arrivals = staged_versions.groupBy(*version_key).agg(
            F.min(day_number("load_date")).alias("arrival_day")
        )
        history = (
            self._warehouse.dimension(dimension).read().drop(*dimension.attributes)
        )
        return materialize(history.join(first_arrivals, version_key), self._scratch)

    def _with_version(
        self, rows: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        history = self._versions[dimension]
        versions = spans(
            history,
            dimension.key,
            col("surrogate_key").alias(dimension.fact_key),
            col("effective_date").alias(dimension.fact_effective),
            col("arrival_day").alias(f"{dimension.role}_arrival_day"),
        )
        return Timelines.measured(history, dimension.key, self._scratch).look_up(
            rows, versions, "order_date", how
        )

    def _keyed_today(self) -> DataFrame:
        read_staged = self._staging.staged
        first_load_date = F.min("load_date")
        orders = get_latest_keyed_orders(
            self._with_version(read_staged(ORDERS), CUSTOMER, "left"),
            order_arrival=first_load_date,
        )
        lines = build_order_lines(
            read_staged(LINES), orders, line_arrival=first_load_date
        )
        return (
            self._with_version(lines, PRODUCT)
            .withColumn("keyed_on", greatest("order_arrival", "line_arrival"))
            .withColumn("known_day", day_number("keyed_on"))
            .drop("order_arrival", "line_arrival")
        )

    def _known_then(self, dimension: Dimension) -> DataFrame:
        """Look up the versions known when sales were first keyed.

        Only sales whose matching version arrived late can have had a different one, so the rest are skipped.
        """
        late_sales = self._sales.filter(_late_arrival_condition(dimension))
        lookup_keys = late_sales.selectExpr(
            dimension.key, "order_date as at", "known_day"
        )
        business_keys = late_sales.select(dimension.key).distinct()
        candidates = skew_join(
            self._versions[dimension], business_keys, dimension.key, "left_semi"
        )
        known_versions = look_up_bitemporal(lookup_keys, candidates, dimension.key)
        return materialize(
            known_versions.withColumnRenamed("at", "order_date"), self._scratch
        )

    def _with_old_versions(self) -> DataFrame:
        late_sales = self._sales.filter(_late_arrival_condition(*DIMENSIONS))
        for dimension, known_versions in self._per_dimension(self._known_then).items():
            old_effective_sql = f"if({_late_arrival_condition(dimension)}, effective_date, {dimension.fact_effective})"
            joined = skew_join(
                late_sales,
                known_versions,
                [dimension.key, "order_date", "known_day"],
                "left",
            )
            late_sales = joined.withColumn(
                _old_effective_column(dimension), expr(old_effective_sql)
            ).drop("effective_date")
        return late_sales
