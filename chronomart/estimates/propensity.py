"""Propensity models for repeat purchases and tier upgrades in the month after a cutoff.

Both models train on the months before the cutoff. Features are computed as of the start of each
month, and labels come from activity during that month. Customers are then scored as of the
cutoff, so no data timestamped at or after it can leak into a score.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, expr, lit, log1p

from chronomart.defaults import SCORING_CUTOFF
from chronomart.estimates.membership import get_tiers_as_of
from chronomart.functions.text import TIERS, tier_rank
from chronomart.functions.times import DAY_MS, epoch_ms, midnight_ms, shift_months
from chronomart.model import CUSTOMERS, ORDERS
from chronomart.sources.dataset import Dataset
from chronomart.sources.scratch import materialize

RECENT_DAYS = 90


def _build_snapshots(dataset: Dataset, cutoff: str, training_months: int) -> DataFrame:
    """Build point-in-time features and outcomes per customer and month, `months_back` from the cutoff."""
    dates = {
        offset: shift_months(cutoff, -offset)
        for offset in range(-1, training_months + 1)
    }
    starts_ms = {offset: midnight_ms(date) for offset, date in dates.items()}
    month_offsets = range(training_months + 1)

    def build_order_metrics(offset: int) -> Column:
        start = starts_ms[offset]

        def count_recent_orders(days: int) -> str:
            return f"count_if(at < {start} and at >= {start - days * DAY_MS})"

        return expr(f"""struct(
                count_if(at < {start}) as all_orders,
                {count_recent_orders(RECENT_DAYS)} as recent_orders,
                {count_recent_orders(30)} as month_orders,
                ({start} - min(at) filter (where at < {start})) / {DAY_MS} as days_a_buyer,
                count_if(at >= {start} and at < {starts_ms[offset - 1]}) as next_orders
            ) as orders_{offset}""")

    orders = (
        dataset.source(ORDERS)
        .select("customer_id", epoch_ms("order_date").alias("at"))
        .dropna()
    )
    order_stats = orders.groupBy("customer_id").agg(
        *map(build_order_metrics, month_offsets)
    )
    tiers = get_tiers_as_of(dataset.staged(CUSTOMERS), list(dates.values()))
    # The `tiers` array is in reverse chronological order, starting at the end of the cutoff month.
    stack_args = ", ".join(
        f"{offset}, orders_{offset}, tiers[{offset + 1}], tiers[{offset}]"
        for offset in month_offsets
    )
    return (
        order_stats.join(tiers, "customer_id", "full")
        .selectExpr(
            "customer_id",
            f"stack({len(month_offsets)}, {stack_args}) as (months_back, orders, tier, next_tier)",
        )
        .select("customer_id", "months_back", "orders.*", "tier", "next_tier")
        .fillna(0)
    )


def _fit_and_score(
    snapshots: DataFrame, label_column: str, features: list[Column]
) -> DataFrame:
    """Fit a logistic regression on the earlier snapshots and return the cutoff snapshot with a `score`.

    Unless the training data contains both classes, every row gets the smoothed positive rate.
    """
    snapshots = materialize(snapshots)
    feature_names = [f"feature_{index}" for index in range(len(features))]
    training_df = snapshots.filter("months_back > 0").select(
        col(label_column).cast("double").alias("label"),
        *(
            feature.cast("double").alias(name)
            for name, feature in zip(feature_names, features)
        ),
    )
    row_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    score = lit((positive_count + 1) / (row_count + 2))
    if 0 < positive_count < row_count:
        features_df = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(training_df)
        # Regularization keeps coefficients finite on small or separable samples, and weakens with more data.
        penalty = 1 / min(positive_count, row_count - positive_count)
        model = GeneralizedLinearRegression(family="binomial", regParam=penalty).fit(
            features_df
        )
        # Round the coefficients, because their last digits depend on task completion order.
        intercept, *weights = (
            round(float(value), 6) for value in (model.intercept, *model.coefficients)
        )
        terms = (
            feature.cast("double") * weight
            for feature, weight in zip(features, weights)
        )
        score = 1 / (1 + exp(-sum(terms, lit(intercept))))
    return snapshots.filter("months_back = 0").withColumn("score", score)


def _is_tier(tier: str) -> Column:
    return col("tier").eqNullSafe(tier)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = SCORING_CUTOFF,
    training_months: int = 2,
) -> DataFrame:
    """Return each existing buyer's probability of ordering in the cutoff month, with the actual outcome.

    The model trains on all buyers at the start of each of the `training_months` months before the cutoff,
    which bounds the training set size. Features use the full prior order history.
    """
    snapshots = _build_snapshots(Dataset(spark, data_dir), cutoff, training_months)
    buyers = snapshots.filter("all_orders > 0").withColumn(
        "bought", col("next_orders") > 0
    )
    features = [
        *map(log1p, ("all_orders", "recent_orders", "month_orders", "days_a_buyer")),
        *map(_is_tier, TIERS[1:]),
    ]
    return _fit_and_score(buyers, "bought", features).select(
        "customer_id", "recent_orders", "bought", "score"
    )


def tier_upgrade_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = SCORING_CUTOFF,
    training_months: int = 2,
) -> DataFrame:
    """Return each lower-tier member's probability of a higher tier one month later, with the actual outcome.

    The model trains on all members at the start of each of the `training_months` months before the cutoff,
    which bounds the training set size. Features use the full prior order history.
    """
    snapshots = _build_snapshots(Dataset(spark, data_dir), cutoff, training_months)
    is_upgraded = tier_rank("next_tier") > tier_rank("tier")
    members = snapshots.filter(col("tier").isin(*TIERS[:-1])).withColumn(
        "upgraded", is_upgraded
    )
    features = [*map(log1p, ("all_orders", "recent_orders")), _is_tier(TIERS[1])]
    scored = _fit_and_score(members, "upgraded", features)
    return scored.select("customer_id", "tier", "recent_orders", "upgraded", "score")
