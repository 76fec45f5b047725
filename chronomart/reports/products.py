"""Product history reports: catalog snapshots, list prices and the impact of changes on sales."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from chronomart.defaults import MONTH_STARTS
from chronomart.functions.money import (
    AMOUNT,
    round_to_cents,
    count_sum,
    line_amount,
    money_sum,
    units_and_revenue,
)
from chronomart.functions.text import category
from chronomart.functions.times import midnight_ms, month_label, utc_month, utc_year
from chronomart.model import PRODUCT
from chronomart.operators.history import (
    as_of,
    drop_unchanged_versions,
    spans,
    with_validity,
)
from chronomart.operators.rows import top_n_per_group
from chronomart.sources.scratch import materialize
from chronomart.sources.star import StarSchema, open_star_schema


def _aggregate_by_price_interval(
    star: StarSchema, events: DataFrame, time_col: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per product price interval, with `agg_exprs` computed over the `events` in it."""
    timelines = star.timelines(PRODUCT)
    prices = star.history(PRODUCT).select(
        "product_id", "effective_date", round_to_cents("price").alias("price")
    )
    price_changes = drop_unchanged_versions(prices, timelines, ["price"]).selectExpr(
        "product_id", "price", "previous.price as previous_price", "effective_date"
    )
    price_intervals = materialize(with_validity(price_changes, timelines))
    matched_events = timelines.look_up(
        events, spans(price_intervals, "product_id", "effective_date"), time_col
    )
    join_keys = ["product_id", "effective_date"]
    return price_intervals.join(
        matched_events.groupBy(*join_keys).agg(*agg_exprs), join_keys, "left"
    )


def catalog_as_of(
    spark: SparkSession, location: str, as_of_dates: Sequence[str] = MONTH_STARTS
) -> DataFrame:
    """Return a snapshot of the product catalog at the start of each date in `as_of_dates`."""
    catalog = as_of(open_star_schema(spark, location).history(PRODUCT), as_of_dates)
    return catalog.select(
        "as_of", "product_id", *PRODUCT.attributes, "effective_date", "expiry_date"
    )


def product_price_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's price intervals, with the number of product versions in each."""
    star = open_star_schema(spark, location)
    version_starts = star.history(PRODUCT).selectExpr(
        "product_id", "effective_date as started"
    )
    return _aggregate_by_price_interval(
        star, version_starts, "started", count("*").alias("versions")
    ).select(
        "product_id",
        "price",
        "previous_price",
        "effective_date",
        "expiry_date",
        "is_active",
        "versions",
    )


def price_change_impact(spark: SparkSession, location: str) -> DataFrame:
    """Compare units and revenue under the old and new price for each price change."""
    star = open_star_schema(spark, location)
    price_intervals = _aggregate_by_price_interval(
        star, star.sales(), "order_date", *units_and_revenue()
    ).withColumns(
        {"units": zeroifnull("units"), "revenue": zeroifnull("revenue").cast(AMOUNT)}
    )
    lag_cols = {"old": struct("effective_date", "units", "revenue")}
    price_changes = star.timelines(PRODUCT).neighbours(
        price_intervals, "effective_date", previous=lag_cols
    )
    return price_changes.filter("old is not null").selectExpr(
        "product_id",
        "effective_date as changed_at",
        "old.effective_date as old_since",
        "if(is_active, null, expiry_date) as new_until",
        "previous_price as old_price",
        "price as new_price",
        "old.units as old_units",
        "units as new_units",
        "old.revenue as old_revenue",
        "revenue as new_revenue",
    )


def time_weighted_list_price(
    spark: SparkSession, location: str, month_starts: Sequence[str] = MONTH_STARTS
) -> DataFrame:
    """Compute each product's time-weighted average list price for the months between `month_starts`."""

    def compute_month_overlap(start: str, end: str) -> Column:
        overlap_expr = f"least(expiry_date, {midnight_ms(end)}) - greatest(effective_date, {midnight_ms(start)})"
        return struct(
            lit(start[:7]).alias("price_month"), expr(overlap_expr).alias("covered_ms")
        )

    month_overlaps = inline(
        array(*(compute_month_overlap(*bounds) for bounds in pairwise(month_starts)))
    )
    priced_versions = (
        open_star_schema(spark, location).history(PRODUCT).filter("price is not null")
    )
    return (
        priced_versions.select(
            "product_id", round_to_cents("price").alias("price"), month_overlaps
        )
        .filter("covered_ms > 0")
        .groupBy("product_id", "price_month")
        .agg(
            F.sum("covered_ms").alias("covered_ms"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            expr("double(sum(price * covered_ms)) / sum(covered_ms) as mean_price"),
        )
    )


def category_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate yearly sales by category at order time and current category."""
    star = open_star_schema(spark, location)
    product_totals = (
        star.sales(product=[category("category_then")])
        .groupBy(
            utc_year("order_date").alias("order_year"), "category_then", "product_id"
        )
        .agg(count("*").alias("line_count"), *units_and_revenue())
    )
    return (
        star.with_current(product_totals, PRODUCT, category("category_now"))
        .groupBy("order_year", "category_then", "category_now")
        .agg(
            count_sum("line_count").alias("line_count"),
            count("*").alias("product_count"),
            count_sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
    )


def revenue_at_current_prices(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly revenue at the charged price, the list price at order time and the current list price.

    All three totals include only lines with a non-null quantity and all three prices.
    """
    star = open_star_schema(spark, location)
    has_quantity_and_prices = expr(
        "quantity is not null and unit_price is not null and price is not null"
    )
    product_totals = (
        star.sales(product=["price"])
        .groupBy(utc_month("order_date").alias("order_month"), "product_id")
        .agg(
            count("*").alias("line_count"),
            count_if(has_quantity_and_prices).alias("priced_lines"),
            count_sum(when(has_quantity_and_prices, col("quantity"))).alias("quantity"),
            money_sum(when(has_quantity_and_prices, line_amount())).alias("charged"),
            money_sum(when(has_quantity_and_prices, line_amount("price"))).alias(
                "at_list_then"
            ),
        )
    )
    has_current_price = isnotnull("price_now")
    return (
        star.with_current(product_totals, PRODUCT, col("price").alias("price_now"))
        .groupBy(month_label("order_month").alias("order_month"))
        .agg(
            count_sum("line_count").alias("line_count"),
            count_sum(when(has_current_price, col("priced_lines"))).alias(
                "comparable_lines"
            ),
            money_sum(when(has_current_price, col("charged"))).alias("charged"),
            money_sum(when(has_current_price, col("at_list_then"))).alias(
                "at_list_then"
            ),
            money_sum(line_amount("price_now")).alias("at_list_now"),
        )
    )


def top_products_by_category(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the top `limit` products by revenue per month and category at order time, with current names."""
    star = open_star_schema(spark, location)
    sales = star.sales(product=[category()]).withColumn(
        "order_month", utc_month("order_date")
    )
    group_cols = ["order_month", "category"]
    product_totals = sales.groupBy(*group_cols, "product_id").agg(*units_and_revenue())
    top_products = top_n_per_group(
        product_totals, group_cols, [desc("revenue"), "product_id"], limit, "place"
    )
    return (
        star.with_current(top_products, PRODUCT, "product_name")
        .select(*group_cols, "place", "product_id", "product_name", "units", "revenue")
        .withColumn("order_month", month_label("order_month"))
    )
