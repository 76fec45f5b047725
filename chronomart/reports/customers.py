"""Customer history reports: attribute changes, migration, retention and lifetime value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    months_between,
    struct,
    when,
)

from chronomart.functions.money import round_to_cents, count_sum, line_amount, money_sum
from chronomart.functions.text import UNKNOWN, label, town
from chronomart.functions.times import DAY_MS, month_label, utc_month
from chronomart.model import CUSTOMER
from chronomart.operators.numbering import with_rank
from chronomart.sources.star import open_star_schema


def customer_change_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return version counts, attribute change counts and version durations per customer."""
    star = open_star_schema(spark, location)
    lag_cols = {"previous": struct("effective_date", *CUSTOMER.attributes)}
    versions_with_previous = star.timelines(CUSTOMER).neighbours(
        star.history(CUSTOMER), "effective_date", lag_cols
    )

    def is_unchanged(*attributes: str) -> Column:
        return expr(" and ".join(f"{name} <=> previous.{name}" for name in attributes))

    def count_transitions(condition: Column) -> Column:
        return count_if(isnotnull("previous") & condition)

    duration_ms = expr("effective_date - previous.effective_date")
    return versions_with_previous.groupBy("customer_id").agg(
        count("*").alias("versions"),
        F.min("effective_date").alias("first_effective"),
        F.max("effective_date").alias("last_effective"),
        count_transitions(~is_unchanged("first_name", "last_name")).alias(
            "name_changes"
        ),
        count_transitions(~is_unchanged("email")).alias("email_changes"),
        count_transitions(~is_unchanged("address")).alias("address_changes"),
        count_transitions(~is_unchanged("membership_tier")).alias("tier_changes"),
        count_transitions(is_unchanged(*CUSTOMER.attributes)).alias("empty_changes"),
        (avg(duration_ms) / DAY_MS).alias("mean_days"),
        (F.max(duration_ms) / DAY_MS).alias("max_days"),
    )


def town_migration_flows(spark: SparkSession, location: str) -> DataFrame:
    """Count customer moves between known towns; `net_moves` subtracts moves in the opposite direction."""
    star = open_star_schema(spark, location)
    towns = star.history(CUSTOMER).select(
        "customer_id", "effective_date", town("to_town")
    )
    town_cols = ["from_town", "to_town"]
    flows = (
        star.timelines(CUSTOMER)
        .neighbours(towns, "effective_date", previous={"from_town": "to_town"})
        .filter(f"from_town != to_town and '{UNKNOWN}' not in (from_town, to_town)")
        .groupBy(*town_cols)
        .agg(
            count("*").alias("moves"),
            countDistinct("customer_id").alias("customer_count"),
        )
    )
    gross_moves = F.sum("moves").over(
        Window.partitionBy(least(*town_cols), greatest(*town_cols))
    )
    return flows.withColumn("net_moves", 2 * col("moves") - gross_moves)


def spend_by_town_then_and_now(spark: SparkSession, location: str) -> DataFrame:
    """Return order counts and spend per town, by address at order time and by current address."""
    star = open_star_schema(spark, location)
    customer_totals = (
        star.with_version(star.orders(), CUSTOMER, town("town_then"))
        .groupBy("customer_id", "town_then")
        .agg(
            count("*").alias("orders"),
            money_sum(round_to_cents("total_amount")).alias("spend"),
        )
    )
    unpivoted_df = star.with_current(
        customer_totals, CUSTOMER, town("town_now")
    ).selectExpr(
        "orders",
        "spend",
        "stack(2, town_then, false, town_now, true) as (town, is_now)",
    )
    is_current = col("is_now")
    return unpivoted_df.groupBy("town").agg(
        count_sum(when(~is_current, col("orders"))).alias("orders_then"),
        count_sum(when(is_current, col("orders"))).alias("orders_now"),
        money_sum(when(~is_current, col("spend"))).alias("spend_then"),
        money_sum(when(is_current, col("spend"))).alias("spend_now"),
    )


def cohort_retention_by_tier(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention rates by first-order month and membership tier at the first order."""
    star = open_star_schema(spark, location)
    active_months = (
        star.orders()
        .filter("customer_id is not null and order_date is not null")
        .groupBy("customer_id", utc_month("order_date").alias("month"))
        .agg(F.min("order_date").alias("first_order"))
        .withColumn(
            "first_order", F.min("first_order").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_month = utc_month("first_order")
    buyer_counts = (
        star.with_version(
            active_months, CUSTOMER, "membership_tier", at="first_order", how="left"
        )
        .groupBy(
            month_label(cohort_month).alias("cohort_month"),
            label("membership_tier").alias("tier"),
            months_between("month", cohort_month).cast("int").alias("months_since"),
        )
        .agg(count("*").alias("buyers"))
    )
    cohort_window = Window.partitionBy("cohort_month", "tier").orderBy("months_since")
    cohort_counts = buyer_counts.withColumn(
        "cohort_size", first("buyers").over(cohort_window)
    )
    return cohort_counts.withColumn("retention", col("buyers") / col("cohort_size"))


def customer_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each buyer's purchases across all their versions, with current tier and revenue rank."""
    star = open_star_schema(spark, location)
    lifetime_totals = (
        star.sales(customer=["effective_date"])
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            countDistinct("order_id").alias("order_count"),
            countDistinct("product_id").alias("product_count"),
            countDistinct("effective_date").alias("versions_used"),
            money_sum(line_amount()).alias("revenue"),
        )
    )
    ranked_df = with_rank(lifetime_totals, "customer_id", "revenue", "revenue_rank")
    summary = star.with_current(
        ranked_df, CUSTOMER, col("membership_tier").alias("current_tier")
    )
    return summary.select("customer_id", "current_tier", *ranked_df.columns[1:])
