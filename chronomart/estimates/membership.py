"""Membership tier mix projection and upgrade uplift estimation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from chronomart.defaults import MONTH_STARTS
from chronomart.functions.money import round_to_cents
from chronomart.functions.text import ALL, TIERS, label, tier_rank
from chronomart.functions.times import DAY_MS, midnight_ms
from chronomart.model import CUSTOMER, CUSTOMERS
from chronomart.operators.history import select_dated_rows, last_state_before
from chronomart.sources.dataset import Dataset
from chronomart.sources.scratch import materialize
from chronomart.sources.star import StagedStarSchema

# Lengths in days of the outcome window after the upgrade month and the matching window before it.
OUTCOME_DAYS = 30
MATCHING_DAYS = 180


def get_tiers_as_of(staged: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Return a `tiers` array per customer: their tier at the start of each date, null before they joined."""
    states = [last_state_before(midnight_ms(date), CUSTOMER) for date in dates]
    tiers = array(
        *(when(state.isNotNull(), label(state["membership_tier"])) for state in states)
    )
    return (
        select_dated_rows(staged, CUSTOMER)
        .groupBy("customer_id")
        .agg(tiers.alias("tiers"))
    )


def _compute_transition_rates(tiers: DataFrame) -> DataFrame:
    """Compute the monthly transition `rate` from each `tier` to each `next_tier`.

    Every tier has a self-transition row, which also holds its `members` count at the last snapshot.
    """
    transitions = (
        tiers.selectExpr("posexplode(tiers) as (month, tier)", "tiers")
        .filter("tier is not null")
        .selectExpr("tier", "get(tiers, month + 1) as next_tier")
        .selectExpr(
            "tier",
            "stack(2, next_tier, 1, 0, tier, 0, int(next_tier is null)) as (next_tier, moves, members)",
        )
        .filter("next_tier is not null")
        .groupBy("tier", "next_tier")
        .agg(F.sum("moves").alias("moves"), F.sum("members").alias("members"))
    )
    tier_total = F.sum("moves").over(Window.partitionBy("tier"))
    return transitions.withColumn(
        "rate", coalesce(try_divide("moves", tier_total), lit(1.0))
    )


def tier_mix_projection(
    spark: SparkSession,
    data_dir: str,
    month_starts: Sequence[str] = MONTH_STARTS,
    steps: int = 12,
) -> DataFrame:
    """Project members per tier for `steps` months, using the transition rates between `month_starts`."""
    tiers = get_tiers_as_of(Dataset(spark, data_dir).staged(CUSTOMERS), month_starts)
    rates = materialize(_compute_transition_rates(tiers))
    mix = rates.filter("tier = next_tier").selectExpr(
        "tier", "array(double(members)) as course"
    )
    # The self-transition row carries a tier's series forward; all inbound transitions sum to its next value.
    series_expr = "array_append(max(course) filter (where tier = next_tier), sum(element_at(course, -1) * rate))"
    for _ in range(steps):
        mix = (
            mix.join(rates, "tier")
            .groupBy("next_tier")
            .agg(expr(series_expr).alias("course"))
        )
        mix = mix.withColumnRenamed("next_tier", "tier")
    projected = mix.selectExpr("tier", "posexplode(course) as (step, expected_members)")
    return projected.select("step", "tier", "expected_members")


def estimate_upgrade_effect(observations: DataFrame) -> DataFrame:
    """Estimate the mean effect of `upgraded` on `spend` by exact matching, per `from_tier` and for 'ALL'.

    Upgraded customers are compared with non-upgraded controls in the same `from_tier` and `stratum`.
    This uses per-stratum aggregates and never builds customer pairs. `prior_gap` is the same difference
    in `prior_spend`, which an upgrade cannot have caused, so a value near 0 indicates balanced groups.
    """

    def build_group_stats(group: str, condition: str) -> list[Column]:
        filter_clause = f"filter (where {condition})"
        return [
            expr(f"count(*) {filter_clause} as {group}_count"),
            expr(f"avg(spend) {filter_clause} as {group}_mean"),
            expr(f"var_samp(spend) {filter_clause} as {group}_variance"),
            expr(f"avg(prior_spend) {filter_clause} as {group}_prior"),
        ]

    strata = observations.groupBy("from_tier", "stratum").agg(
        *build_group_stats("up", "upgraded"), *build_group_stats("stay", "not upgraded")
    )
    # A group with a single customer falls back to the other group's variance.
    variance = (
        "coalesce(up_variance, stay_variance, 0) * up_count"
        " + coalesce(stay_variance, up_variance, 0) * try_divide(up_count, stay_count) * up_count"
    )
    matched_filter = "filter (where stay_count > 0)"
    effects = (
        strata.filter("up_count > 0")
        .withColumn("from_tier", explode(array("from_tier", lit(ALL))))
        .groupBy("from_tier")
        .agg(
            expr("sum(up_count) as upgrades"),
            expr(f"zeroifnull(sum(up_count) {matched_filter}) as matched_upgrades"),
            expr("sum(stay_count) as controls"),
            expr(f"sum(up_count * up_mean) {matched_filter} as up_total"),
            expr("sum(up_count * stay_mean) as stay_total"),
            expr(f"sum({variance}) as variance"),
            expr("sum(up_count * (up_prior - stay_prior)) as prior_total"),
        )
    )
    return effects.selectExpr(
        "from_tier",
        "upgrades",
        "matched_upgrades",
        "controls",
        "try_divide(up_total, matched_upgrades) as upgraded_spend",
        "try_divide(stay_total, matched_upgrades) as control_spend",
        "try_divide(up_total - stay_total, matched_upgrades) as uplift",
        "try_divide(sqrt(variance), matched_upgrades) as standard_error",
        "try_divide(prior_total, matched_upgrades) as prior_gap",
    )


def tier_upgrade_uplift(
    spark: SparkSession, data_dir: str, month_starts: Sequence[str] = MONTH_STARTS[:-1]
) -> DataFrame:
    """Estimate the incremental spend per customer in the 30 days after the month of a tier upgrade.

    Frequent buyers are upgraded more often, so a naive comparison would overstate the uplift. Customers
    are matched on month, tier, and bucketed order count and spend in the 180 days before that month.
    The estimate assumes that no other confounder drives both upgrades and spend.
    """
    dataset = Dataset(spark, data_dir)
    starts_ms = [midnight_ms(date) for date in month_starts]

    def build_month_metrics(index: int) -> Column:
        start = starts_ms[index]
        end = starts_ms[index + 1]
        in_matching_window = col("order_date").between(
            start - MATCHING_DAYS * DAY_MS, start - 1
        )
        in_outcome_window = col("order_date").between(
            end, end + OUTCOME_DAYS * DAY_MS - 1
        )
        amount = round_to_cents("total_amount")
        return struct(
            count_if(in_matching_window).alias("prior_orders"),
            (
                F.sum(when(in_matching_window, amount)) * (OUTCOME_DAYS / MATCHING_DAYS)
            ).alias("prior_spend"),
            F.sum(when(in_outcome_window, amount)).cast("double").alias("spend"),
        )

    monthly_metrics = array(*map(build_month_metrics, range(len(starts_ms) - 1))).alias(
        "months"
    )
    order_stats = (
        StagedStarSchema(dataset).orders().groupBy("customer_id").agg(monthly_metrics)
    )
    customer_months = (
        get_tiers_as_of(dataset.staged(CUSTOMERS), month_starts)
        .join(order_stats, "customer_id", "left")
        .selectExpr("*", f"explode(sequence(0, {len(starts_ms) - 2})) as month")
        .selectExpr("*", "tiers[month] as from_tier", "tiers[month + 1] as to_tier")
        .withColumn("buying", expr("months[month]"))
        .select("month", "from_tier", "to_tier", "buying.*")
        .fillna(0)
    )
    tier_delta = tier_rank("to_tier") - tier_rank("from_tier")
    stratum_expr = "struct(month, floor(4 * log2(1 + prior_orders)), floor(log2(1 + greatest(prior_spend, 0))))"
    eligible = customer_months.filter(
        col("from_tier").isin(*TIERS[:-1]) & (tier_delta >= 0)
    )
    return estimate_upgrade_effect(
        eligible.withColumns(
            {"upgraded": tier_delta > 0, "stratum": expr(stratum_expr)}
        )
    )
