"""Membership tier reports: tier history, transitions and sales by tier."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    expr,
    greatest,
    lag,
    lit,
    struct,
    to_date,
)

from chronomart.defaults import FIRST_LOAD, LATEST_LOAD
from chronomart.functions.money import (
    round_to_cents,
    count_sum,
    line_amount,
    money_sum,
    units_and_revenue,
)
from chronomart.functions.text import tier
from chronomart.functions.times import (
    DAY_MS,
    explode_date_range,
    midnight_ms,
    month_label,
    shift_days,
    utc_date,
    utc_month,
)
from chronomart.model import CUSTOMER
from chronomart.operators.history import drop_unchanged_versions, spans
from chronomart.operators.rows import deduplicate_by_key, union_by_name
from chronomart.sources.scratch import materialize
from chronomart.sources.star import StarSchema, open_star_schema


def _get_tier_versions(star: StarSchema) -> DataFrame:
    return star.history(CUSTOMER).select("customer_id", "effective_date", tier())


def _get_tier_entries(star: StarSchema) -> DataFrame:
    """Return the versions where a customer entered a tier, with the prior tier in `previous.tier`."""
    return drop_unchanged_versions(
        _get_tier_versions(star), star.timelines(CUSTOMER), ["tier"]
    )


def revenue_by_tier_then(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate monthly sales by the customer's tier as of the order date."""
    sales = open_star_schema(spark, location).sales(customer=[tier()])
    orders = sales.groupBy("order_id", "customer_id", "order_date", "tier").agg(
        count("*").alias("line_count"), *units_and_revenue()
    )
    monthly_sales = orders.groupBy(
        utc_month("order_date").alias("order_month"), "tier"
    ).agg(
        count_sum("line_count").alias("line_count"),
        count("*").alias("order_count"),
        countDistinct("customer_id").alias("customer_count"),
        count_sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    return monthly_sales.withColumn("order_month", month_label("order_month"))


def revenue_by_tier_now(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate monthly sales by the customer's current tier.

    `moved_revenue` is the revenue from orders placed while the customer was in a different tier.
    """
    star = open_star_schema(spark, location)
    customer_sales = (
        star.sales(customer=[tier("tier_then")])
        .groupBy(
            utc_month("order_date").alias("order_month"), "tier_then", "customer_id"
        )
        .agg(count("*").alias("line_count"), money_sum(line_amount()).alias("revenue"))
    )
    return (
        star.with_current(customer_sales, CUSTOMER, tier())
        .groupBy("order_month", "tier")
        .agg(
            count_sum("line_count").alias("line_count"),
            countDistinct("customer_id").alias("customer_count"),
            money_sum("revenue").alias("revenue"),
            money_sum(expr("if(tier != tier_then, revenue, null)")).alias(
                "moved_revenue"
            ),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def tier_transition_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Count tier transitions per month, with the mean number of days spent in the previous tier."""
    star = open_star_schema(spark, location)
    lag_columns = {"since": "effective_date"}
    entries = star.timelines(CUSTOMER).neighbours(
        _get_tier_entries(star), "effective_date", previous=lag_columns
    )
    return (
        entries.filter("since is not null")
        .groupBy(
            month_label(utc_month("effective_date")).alias("change_month"),
            col("previous.tier").alias("from_tier"),
            col("tier").alias("to_tier"),
        )
        .agg(
            count("*").alias("moves"),
            countDistinct("customer_id").alias("customer_count"),
            (expr("avg(effective_date - since)") / DAY_MS).alias("mean_days_held"),
        )
    )


def tier_change_spend_impact(
    spark: SparkSession, location: str, days: int = 30
) -> DataFrame:
    """Return the customer's order count and spend in the `days` before and after each tier change.

    A customer's windows can overlap, so joining orders directly to tier changes would fan out.
    Instead, the start, midpoint and end of every window split the customer's timeline into
    disjoint intervals. Each order is counted in one interval, and a window's total is the
    difference between the running totals at its boundaries.
    """
    star = open_star_schema(spark, location)
    timelines = star.timelines(CUSTOMER)
    window_ms = days * DAY_MS
    tier_changes = (
        _get_tier_entries(star)
        .filter("previous is not null")
        .selectExpr(
            "customer_id",
            "effective_date as changed_at",
            "previous.tier as from_tier",
            "tier as to_tier",
        )
    )
    # Each list holds at most three boundaries: one window start, one midpoint and one window end.
    boundaries = (
        tier_changes.selectExpr("*", "explode(array(-1, 0, 1)) as side")
        .groupBy(
            "customer_id", expr(f"changed_at + side * {window_ms}L").alias("valid_from")
        )
        .agg(
            collect_list(struct("changed_at", "from_tier", "to_tier", "side")).alias(
                "borders"
            )
        )
    )
    intervals = materialize(
        timelines.neighbours(
            boundaries, "valid_from", following={"valid_to": "valid_from"}
        )
    ).withColumn("start", col("valid_from"))

    interval_key = ["customer_id", "start"]
    interval_totals = (
        timelines.look_up(star.orders(), intervals.drop("borders"), "order_date")
        .groupBy(*interval_key)
        .agg(
            count("*").alias("count"),
            F.sum(round_to_cents("total_amount")).alias("amount"),
        )
    )
    running_totals = timelines.running_before(
        intervals.join(interval_totals, interval_key, "left"),
        "start",
        sums={"orders": "count", "spend": "amount"},
    )

    def signed_total(column: str, start_side: int) -> Column:
        return expr(
            f"case side when {start_side + 1} then {column} when {start_side} then -{column} end"
        )

    return (
        running_totals.selectExpr("customer_id", "orders", "spend", "inline(borders)")
        .groupBy(*tier_changes.columns)
        .agg(
            count_sum(signed_total("orders", -1)).alias("orders_before"),
            count_sum(signed_total("orders", 0)).alias("orders_after"),
            money_sum(signed_total("spend", -1)).alias("spend_before"),
            money_sum(signed_total("spend", 0)).alias("spend_after"),
        )
    )


def daily_tier_headcount(
    spark: SparkSession,
    location: str,
    first_day: str = FIRST_LOAD,
    last_day: str = LATEST_LOAD,
) -> DataFrame:
    """Return each tier's end-of-day member count, with daily entries and exits.

    The count is a running sum of entries minus exits, which avoids exploding each customer into
    one row per day.
    """
    baseline_day = shift_days(first_day, -1)
    versions = _get_tier_versions(open_star_schema(spark, location))
    dated = versions.withColumn(
        "snapshot_day", greatest(utc_date("effective_date"), to_date(lit(baseline_day)))
    )
    end_of_day_versions = deduplicate_by_key(
        dated.filter(col("snapshot_day") <= last_day),
        ["customer_id", "snapshot_day"],
        ["effective_date"],
    )
    previous_tier = lag("tier").over(
        Window.partitionBy("customer_id").orderBy("snapshot_day")
    )
    membership_changes = (
        end_of_day_versions.withColumn("left_tier", previous_tier)
        .filter("not (tier <=> left_tier)")
        .selectExpr(
            "snapshot_day",
            "stack(2, tier, 1, 0, left_tier, 0, 1) as (tier, entered, exited)",
        )
        .filter("tier is not null")
    )
    date_spine = (
        versions.select("tier")
        .distinct()
        .withColumn("snapshot_day", explode_date_range(baseline_day, last_day))
    )
    daily_changes = (
        union_by_name([membership_changes, date_spine])
        .groupBy("snapshot_day", "tier")
        .agg(count_sum("entered").alias("entered"), count_sum("exited").alias("exited"))
    )
    member_count = F.sum(expr("entered - exited")).over(
        Window.partitionBy("tier").orderBy("snapshot_day")
    )
    headcounts = daily_changes.select(
        "snapshot_day", "tier", member_count.alias("members"), "entered", "exited"
    )
    return headcounts.filter(col("snapshot_day") > baseline_day)


def tier_order_rates(
    spark: SparkSession,
    location: str,
    first_day: str = FIRST_LOAD,
    last_day: str = LATEST_LOAD,
) -> DataFrame:
    """Return orders and spend per member-day, based on the actual time in each tier during the period."""
    star = open_star_schema(spark, location)
    start_ms = midnight_ms(first_day)
    end_ms = midnight_ms(last_day) + DAY_MS
    overlap_ms = expr(
        f"least(expiry_date, {end_ms}) - greatest(effective_date, {start_ms})"
    ).alias("held_ms")
    tier_intervals = spans(star.history(CUSTOMER), "customer_id", tier(), overlap_ms)
    tier_intervals = materialize(tier_intervals.filter("held_ms > 0"))

    orders = star.orders().filter(f"order_date >= {start_ms} and order_date < {end_ms}")
    tier_orders = star.timelines(CUSTOMER).look_up(
        orders, tier_intervals.drop("held_ms"), "order_date"
    )
    totals = (
        union_by_name(
            [
                tier_intervals.select("tier", "held_ms"),
                tier_orders.select("tier", "order_id", "total_amount"),
            ]
        )
        .groupBy("tier")
        .agg(
            (F.sum(col("held_ms").cast("decimal(20,0)")).cast("double") / DAY_MS).alias(
                "member_days"
            ),
            count("order_id").alias("order_count"),
            money_sum(round_to_cents("total_amount")).alias("spend"),
        )
    )
    return totals.selectExpr(
        "*",
        "order_count / member_days as orders_per_day",
        "spend / member_days as spend_per_day",
    )
