"""Price elasticity estimation and seasonal demand forecasting."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    expr,
    get,
    greatest,
    lit,
    to_date,
    when,
)

from chronomart.defaults import FORECAST_START
from chronomart.functions.money import count_sum
from chronomart.functions.text import category
from chronomart.model import LINES, ORDERS, PRODUCT, PRODUCTS
from chronomart.sources.dataset import Dataset
from chronomart.sources.scratch import materialize
from chronomart.sources.star import StagedStarSchema

# Half-lives in days of the sample weights: for weekly seasonality and growth, and for a category's level.
PATTERN_HALF_LIFE = 56
LEVEL_HALF_LIFE = 21
# Ridge penalty that shrinks growth towards zero, equivalent to four weeks of flat sales.
GROWTH_PENALTY = 28**3 / 12
BASELINE_DAYS = 28


def price_elasticity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-product slope of log quantity on log price, per category as of order time.

    With an intercept per product, the least-squares slope is the sum of the products' co-moments
    divided by the sum of their price moments, so two aggregations fit it exactly.
    """
    dataset = Dataset(spark, data_dir)
    lines = dataset.source(LINES).filter("quantity > 0 and unit_price > 0")
    order_lines = lines.join(dataset.source(ORDERS), "order_id")
    product_stats = (
        StagedStarSchema(dataset)
        .as_ordered(order_lines, PRODUCT, category())
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("lines"),
            expr("covar_pop(ln(unit_price), ln(quantity)) as covariance"),
            expr("var_pop(ln(unit_price)) as variance"),
            expr("min(unit_price) < max(unit_price) as price_varies"),
        )
    )
    return (
        product_stats.filter("price_varies")
        .groupBy("category")
        .agg(
            count_sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            expr("sum(lines * covariance) / sum(lines * variance) as elasticity"),
        )
    )


def _fit_demand_pattern(
    day_offsets: np.ndarray, units: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit log-scale weekday effects and daily growth to historical `units` by weighted least squares."""
    sqrt_weights = 0.5 ** (-day_offsets / PATTERN_HALF_LIFE / 2)
    log_units = np.log1p(np.maximum(units, 0))
    log_units -= np.average(log_units, weights=sqrt_weights**2)
    design = (
        np.column_stack([np.eye(7)[day_offsets % 7], day_offsets])
        * sqrt_weights[:, None]
    )
    penalty_row = np.eye(8)[-1] * GROWTH_PENALTY**0.5
    *weekday_effects, growth = np.linalg.lstsq(
        np.vstack([design, penalty_row]), np.append(log_units * sqrt_weights, 0)
    )[0]
    return np.array(weekday_effects), growth


def _compute_forecast_factors(units_by_day: dict[int, int], horizon: int) -> np.ndarray:
    """Return each forecast day's units as a ratio of the recency-weighted total since the first sale."""
    past_days = np.arange(min(units_by_day, default=-1), 0)
    future_days = np.arange(horizon)
    weekday_effects, growth = _fit_demand_pattern(
        past_days, np.array([units_by_day.get(day, 0) for day in past_days])
    )
    log_level = np.logaddexp.reduce(
        weekday_effects[past_days % 7]
        + past_days * (growth + np.log(2) / LEVEL_HALF_LIFE)
    )
    return np.exp(weekday_effects[future_days % 7] + future_days * growth - log_level)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: str = FORECAST_START, horizon: int = 14
) -> DataFrame:
    """Forecast daily units per category for `horizon` days from `start`, with actuals and a mean baseline.

    All categories share one weekly seasonality and growth rate, because a single category's sales are
    too noisy to estimate them. Each category scales that pattern to its own level. Both fits use all
    earlier days, with exponentially decaying weights.
    """
    dataset = Dataset(spark, data_dir)
    start_date = to_date(lit(start))
    orders = dataset.source(ORDERS).filter("order_date is not null")
    order_days = orders.select(
        "order_id", datediff(to_date("order_date"), start_date).alias("day")
    )
    daily_units = materialize(
        dataset.source(LINES)
        .join(order_days.filter(col("day") < horizon), "order_id")
        .join(dataset.source(PRODUCTS), "product_id", "left")
        .groupBy(category(), "day")
        .agg(count_sum("quantity").alias("units"))
    )

    def sum_units_between(first_day: int, last_day: int):
        return count_sum(when(col("day").between(first_day, last_day), col("units")))

    is_past = col("day") < 0
    factors = _compute_forecast_factors(
        dict(daily_units.filter(is_past).groupBy("day").agg(F.sum("units")).collect()),
        horizon,
    )
    level = F.sum(
        when(is_past, col("units") * F.pow(2.0, col("day") / LEVEL_HALF_LIFE))
    )

    category_stats = daily_units.groupBy("category").agg(
        F.min("day").alias("first_sale"),
        greatest(lit(0.0), F.round(level, 6)).alias("level"),
        (sum_units_between(-BASELINE_DAYS, -1) / BASELINE_DAYS).alias("baseline_units"),
        array(*(sum_units_between(day, day) for day in range(horizon))).alias(
            "actuals"
        ),
    )
    categories_with_history = category_stats.filter("first_sale < 0")
    forecasts = categories_with_history.selectExpr(
        "*", "posexplode(actuals) as (day, actual_units)"
    )
    return forecasts.select(
        "category",
        date_add(start_date, "day").alias("forecast_day"),
        "actual_units",
        "baseline_units",
        (col("level") * get(lit(factors.tolist()), "day")).alias("forecast_units"),
    )
