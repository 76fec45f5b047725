"""Audits of a stored SCD Type 2 dimension that do not assume any of its invariants hold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from chronomart.functions.money import count_sum, money_sum
from chronomart.functions.times import epoch_ms, month_label
from chronomart.model import CUSTOMER, ORDERS, Dimension
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.sources.dataset import Dataset


def audit_history_integrity(history: DataFrame, key: str) -> DataFrame:
    """Count rows and violations per business key. A `sound` key has one active row and no violations.

    An interval overlaps if it starts before the latest end of all preceding intervals, and
    leaves a gap if it starts after. Undated and empty intervals are counted separately.
    """
    duplicate_keys = (
        history.groupBy("surrogate_key")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    is_non_empty = F.expr("effective_date < expiry_date")
    interval_starts = (
        skew_join(history, duplicate_keys, "surrogate_key", "left")
        .groupBy(key, "effective_date")
        .agg(
            count("*").alias("rows"),
            count_if("is_active").alias("active"),
            count("holders").alias("sharing"),
            count_if(is_non_empty).alias("intervals"),
            F.max(when(is_non_empty, col("expiry_date"))).alias("last_end"),
        )
    )
    timelines = Timelines.measured(history, key)
    with_prior_end = timelines.running_before(
        interval_starts, "effective_date", maxima={"reached": "last_end"}
    )
    # When intervals share a start time, all but the first count as overlaps.
    violations = {
        "undated_rows": "if(effective_date is null, rows, 0)",
        "empty_intervals": "if(effective_date is null, 0, rows - intervals)",
        "shared_key_rows": "sharing",
        "overlap_count": "if(intervals > 0, intervals - if(effective_date < reached, 0, 1), 0)",
        "gap_count": "if(intervals > 0 and effective_date > reached, 1, 0)",
    }
    metrics = {"row_count": "rows", "active_rows": "active", **violations}
    key_metrics = with_prior_end.groupBy(key).agg(
        *(count_sum(F.expr(expr)).alias(name) for name, expr in metrics.items())
    )
    return key_metrics.withColumn(
        "sound", (col("active_rows") == 1) & (greatest(*violations) == 0)
    )


def get_coverage_intervals(history: DataFrame, timelines: Timelines) -> DataFrame:
    """Return non-overlapping intervals per key, with the number of `history` rows valid in each."""
    boundaries = (
        timelines.gathered(history.filter("effective_date < expiry_date"))
        .selectExpr(
            timelines.key,
            "stack(2, effective_date, 1, expiry_date, -1) as (valid_from, step)",
        )
        .groupBy(timelines.key, "valid_from")
        .agg(F.sum("step").alias("step"))
    )
    open_counts = timelines.running_before(
        boundaries, "valid_from", sums={"open": "step"}
    )
    intervals = timelines.neighbours(
        open_counts, "valid_from", following={"valid_to": "valid_from"}
    )
    return intervals.withColumn("matches", F.expr("zeroifnull(open) + step")).drop(
        "open", "step"
    )


def audit_fact_references(
    facts: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count facts per order year whose dimension version is missing or had expired by the order date.

    The latter were assigned a surrogate key before a change arrived, and would be re-keyed by a repair.
    """
    versions = history.selectExpr(
        f"surrogate_key as {dimension.fact_key}", "expiry_date"
    )
    is_outdated = F.expr("order_date >= expiry_date")
    return (
        facts.join(versions, dimension.fact_key, "left")
        .groupBy(lit(dimension.name).alias("dimension"), "order_year")
        .agg(
            count("*").alias("fact_rows"),
            count_if(isnull("expiry_date")).alias("dangling_rows"),
            count_if(is_outdated).alias("outdated_rows"),
            money_sum(when(is_outdated, col("line_amount"))).alias("outdated_amount"),
        )
    )


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy customer dimension for overlaps, gaps, empty intervals, bad flags and reused keys."""
    return audit_history_integrity(
        Dataset(spark, data_dir).legacy(CUSTOMER), CUSTOMER.key
    )


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly orders and revenue that a join to the legacy dimension would drop or duplicate.

    Match counts come from `get_coverage_intervals`, so the audit's own join never fans out.
    """
    dataset = Dataset(spark, data_dir)
    orders = (
        dataset.source(ORDERS)
        .filter("order_date is not null")
        .withColumn("at", epoch_ms("order_date"))
    )
    history = dataset.legacy(CUSTOMER)
    timelines = Timelines.measured(history, CUSTOMER.key)
    match_count = zeroifnull("matches")
    amount = col("total_amount")
    return (
        timelines.look_up(
            orders, get_coverage_intervals(history, timelines), "at", "left"
        )
        .groupBy(month_label(to_date("order_date")).alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            count_if(match_count == 0).alias("unmatched"),
            count_if(match_count == 1).alias("single"),
            count_if(match_count > 1).alias("multiple"),
            money_sum(when(match_count == 0, amount)).alias("lost_amount"),
            money_sum(when(match_count > 1, amount * (match_count - 1))).alias(
                "excess_amount"
            ),
        )
    )
