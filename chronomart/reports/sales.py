"""Sales reports across customers and products: previews, dashboards and month-over-month changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from chronomart.functions.money import (
    AMOUNT,
    count_sum,
    line_amount,
    money_sum,
    units_and_revenue,
)
from chronomart.functions.text import ALL, category, tier
from chronomart.functions.times import (
    explode_date_range,
    month_label,
    utc_date,
    utc_month,
    utc_time,
    utc_year,
)
from chronomart.model import CUSTOMER, LINES, PRODUCT
from chronomart.operators.rows import top_n_per_group
from chronomart.sources.scratch import (
    materialize,
    new_scratch_path,
    write_and_read_back,
)
from chronomart.sources.star import open_star_schema


def fact_partition_preview(
    spark: SparkSession, location: str, limit: int = 10, year: str | None = None
) -> DataFrame:
    """Return the first `limit` sales of each order year to spot-check a load.

    If `year` is set, return only that year; for a stored warehouse, other years' partitions are pruned.
    """
    sales = open_star_schema(spark, location).sales()
    if "order_year" not in sales.columns:
        sales = sales.withColumn("order_year", utc_year("order_date"))
    if year is not None:
        sales = sales.filter(col("order_year") == str(year))
    preview_df = top_n_per_group(sales, ["order_year"], LINES.key, limit, "row_no")
    value_cols = ["order_date", "quantity", "unit_price", "total_amount"]
    return preview_df.select(
        "order_year", "row_no", *LINES.key, "customer_id", *value_cols
    )


def dashboard_export(
    spark: SparkSession, location: str, output_path: str | None = None
) -> DataFrame:
    """Write one denormalized row per sale, with order-time and current attributes, partitioned by order year.

    The export uses Parquet to preserve arbitrary text and distinguish nulls from empty strings.
    Overwrites `output_path` and returns the data read back from it.
    """
    star = open_star_schema(spark, location)
    sales = star.sales(
        customer=["membership_tier", "address"], product=["product_name", "category"]
    )
    sales = star.with_current(sales, PRODUCT, col("category").alias("category_now"))
    sales = star.with_current(sales, CUSTOMER, col("membership_tier").alias("tier_now"))
    export_df = sales.select(
        *LINES.key,
        "customer_id",
        utc_time("order_date").alias("order_time"),
        utc_year("order_date").alias("order_year"),
        col("membership_tier").alias("tier_then"),
        "tier_now",
        col("address").alias("address_then"),
        col("product_name").alias("product_name_then"),
        col("category").alias("category_then"),
        "category_now",
        "quantity",
        line_amount().alias("line_amount"),
    )
    return write_and_read_back(
        export_df, output_path or new_scratch_path(spark, "export"), "order_year"
    )


def sales_cube(
    spark: SparkSession, location: str, output_path: str | None = None
) -> DataFrame:
    """Write a sales cube by year, tier and category at order time, with subtotals marked 'ALL'.

    An order has one year, tier and customer, so order counts are additive across those and only need
    deduplicating per category. Rolling up in that order expands the lines 2x, compared with 24x for a
    plain cube with two distinct counts. Each order is counted at its first line, found by sorting:
    grouping by order would force the task joining a hot product key to hold all its orders in memory.
    """
    sales = open_star_schema(spark, location).sales(
        customer=[tier()], product=[category()]
    )
    order_window = Window.partitionBy(
        "order_id", "customer_id", "order_year", "tier"
    ).orderBy("category")
    lines = (
        sales.withColumn("order_year", utc_year("order_date"))
        .withColumn("previous", lag("category").over(order_window))
        .withColumn("category", explode(array("category", lit(ALL))))
    )
    is_first_line = isnull("previous") | ~col("category").isin(
        lit(ALL), col("previous")
    )
    group_cols = ["order_year", "tier", "category"]
    line_count = count_sum("line_count").alias("line_count")
    measure_exprs = [
        count_sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    ]
    customer_totals = lines.groupBy(*group_cols, "customer_id").agg(
        count("*").alias("line_count"),
        count_if(is_first_line).alias("order_count"),
        *units_and_revenue(),
    )
    for group_col in ("order_year", "tier"):
        customer_totals = customer_totals.withColumn(
            group_col, explode(array(group_col, lit(ALL)))
        )
    cube = customer_totals.groupBy(*group_cols).agg(
        line_count,
        count_sum("order_count").alias("order_count"),
        countDistinct("customer_id").alias("customer_count"),
        *measure_exprs,
    )
    return write_and_read_back(cube, output_path or new_scratch_path(spark, "cube"))


def rolling_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Compute revenue per category and calendar day, with rolling 7-day, 28-day and year-to-date totals."""
    sales = open_star_schema(spark, location).sales(product=[category()])
    group_cols = ["category", utc_date("order_date").alias("order_day")]
    daily_revenue = materialize(
        sales.groupBy(*group_cols).agg(money_sum(line_amount()).alias("revenue"))
    )
    start_date, end_date = daily_revenue.agg(
        F.min("order_day"), F.max("order_day")
    ).first()
    date_spine = (
        daily_revenue.select("category")
        .distinct()
        .withColumn("order_day", explode_date_range(start_date, end_date))
    )

    category_window = Window.partitionBy("category").orderBy("order_day")
    year_window = Window.partitionBy("category", F.year("order_day")).orderBy(
        "order_day"
    )
    frames = {
        "revenue": category_window.rowsBetween(0, 0),
        "revenue_7d": category_window.rowsBetween(-6, 0),
        "revenue_28d": category_window.rowsBetween(-27, 0),
        "revenue_ytd": year_window.rowsBetween(Window.unboundedPreceding, 0),
    }
    return date_spine.join(daily_revenue, date_spine.columns, "left").withColumns(
        {
            name: zeroifnull(F.sum("revenue").over(frame)).cast(AMOUNT)
            for name, frame in frames.items()
        }
    )


def price_volume_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Decompose the month-over-month revenue change into volume, price and assortment effects.

    For a product sold in both months, the volume effect is its change in units at the previous month's
    average price, and the price effect is the remainder. All other products make up the assortment effect.
    """
    sales = open_star_schema(spark, location).sales()
    month = utc_month("order_date").alias("month")
    monthly_sales = sales.groupBy("product_id", month).agg(*units_and_revenue())
    # Emit each row twice: as the current period for its month and as the prior period for the next month.
    stacked_df = monthly_sales.selectExpr(
        "product_id",
        "units",
        "revenue",
        "stack(2, month, true, add_months(month, 1), false) as (month, is_own)",
    )
    product_totals = stacked_df.groupBy("product_id", "month").agg(
        expr("sum(units) filter (where is_own) as units"),
        expr("sum(units) filter (where not is_own) as previous_units"),
        money_sum(expr("if(is_own, revenue, null)")).alias("revenue"),
        money_sum(expr("if(is_own, null, revenue)")).alias("previous_revenue"),
    )

    # Use integer division to round exactly once; decimal division would round twice.
    numerator = (
        "cast(previous_revenue * 100 as decimal(28,0)) * (units - previous_units)"
    )
    volume_cents = expr(
        f"if({numerator} < 0, -1, 1) * ((2 * abs({numerator}) + previous_units) div (2 * previous_units))"
    )
    sold_in_both_months = expr("units > 0 and previous_units > 0")
    monthly_totals = product_totals.groupBy("month").agg(
        money_sum("previous_revenue").alias("previous_revenue"),
        money_sum("revenue").alias("revenue"),
        money_sum(when(sold_in_both_months, volume_cents * expr("0.01"))).alias(
            "volume_effect"
        ),
        money_sum(when(sold_in_both_months, expr("revenue - previous_revenue"))).alias(
            "continued"
        ),
        expr("count(units) > 0 and count(previous_units) > 0 as both_sold"),
    )
    return monthly_totals.filter("both_sold").select(
        month_label("month").alias("order_month"),
        "previous_revenue",
        "revenue",
        "volume_effect",
        expr("continued - volume_effect").cast(AMOUNT).alias("price_effect"),
        expr("revenue - previous_revenue - continued")
        .cast(AMOUNT)
        .alias("assortment_effect"),
    )
