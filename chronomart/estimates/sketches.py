"""Approximate aggregations using fixed-size, mergeable sketches, with no row shuffle for counting or sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
)

from chronomart.functions.text import ALL, label, tier
from chronomart.functions.times import month_label
from chronomart.model import CUSTOMER, LINES, ORDERS, PRODUCT
from chronomart.operators.rows import union_by_name
from chronomart.sources.dataset import Dataset
from chronomart.sources.scratch import new_scratch_path, write_and_read_back
from chronomart.sources.star import StagedStarSchema

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent-items sketch has an error below 0.1% of the row count.
TRACKED_KEYS = 5_000
# Each scan task builds one sketch. They are merged in two stages so that no task receives them all.
SUMMARIES_PER_MERGE = 1_000


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month and category at order time, with 'ALL' totals.

    One HyperLogLog sketch per month and category is written to `target`; all results derive from that table.
    """
    dataset = Dataset(spark, data_dir)
    orders = dataset.source(ORDERS).dropna(subset=["customer_id", "order_date"])
    orders = orders.withColumn("order_month", month_label(to_date("order_date")))
    lines = dataset.source(LINES).join(orders, "order_id")
    group_cols = ["order_month", "category"]
    sketches = (
        StagedStarSchema(dataset)
        .as_ordered(lines, PRODUCT, "category", how="left")
        .withColumn("category", label("category"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyer_sketch"),
        )
    )
    stored_sketches = write_and_read_back(
        sketches, target or new_scratch_path(spark, "buyer_sketches")
    )
    totals = stored_sketches.cube(*group_cols).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
    )
    return totals.fillna(ALL, group_cols)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per month and tier at order time."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.source(ORDERS).dropna(subset=["order_date", "total_amount"])
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "total_amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        StagedStarSchema(dataset)
        .as_ordered(orders, CUSTOMER, "membership_tier", how="left")
        .groupBy(
            month_label(to_date("order_date")).alias("order_month"),
            tier(),
        )
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": col("quantiles")[index] for index, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer keys that occur in at least 1% of landed rows, with estimated row counts.

    The reporting threshold is 0.75% to allow for sketch error.
    """
    dataset = Dataset(spark, data_dir)
    min_row_fraction = 0.0075
    max_keys = int(1 / min_row_fraction) * 2

    def find_heavy_hitters(df: DataFrame, kind: str, key_col: str) -> DataFrame:
        partial_sketches = (
            df.filter(f"{key_col} is not null")
            .groupBy(floor(spark_partition_id() / SUMMARIES_PER_MERGE))
            .agg(
                expr(f"approx_top_k_accumulate({key_col}, {TRACKED_KEYS}) as summary"),
                count("*").alias("rows"),
            )
        )
        merge_expr = f"approx_top_k_combine(summary, {TRACKED_KEYS})"
        top_k = partial_sketches.groupBy(lit(kind).alias("kind")).agg(
            expr(f"approx_top_k_estimate({merge_expr}, {max_keys}) as top"),
            F.sum("rows").alias("total_rows"),
        )
        key_counts = top_k.selectExpr(
            "kind", "inline(top) as (id, estimated_rows)", "total_rows"
        )
        return key_counts.filter(
            col("estimated_rows") >= col("total_rows") * min_row_fraction
        )

    return union_by_name(
        find_heavy_hitters(dataset.staged(feed), dimension.role, dimension.key)
        for feed, dimension in ((LINES, PRODUCT), (ORDERS, CUSTOMER))
    )
