"""Test approximate queries against exact results, and models against held-out outcomes."""

import random
import shutil
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from chronomart.defaults import FORECAST_START, SCORING_CUTOFF
from chronomart.definitions import has_definition, prepend_shared_ctes
from chronomart.directory import discover_queries
from chronomart.estimates import demand, membership, propensity, segments, sketches
from chronomart.functions.times import DAY_MS, midnight_ms
from tests.support import DAY_1, customer, create_df, rows, run_sql


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, statement):
    return run_sql(data_dir, prepend_shared_ctes(statement))[1]


def table(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def copy_dataset_before(cutoff_date, source_dir, target_dir):
    """Copy the model input tables, keeping only orders and customer updates before `cutoff_date`."""
    for name in ("source_order_details", "source_products"):
        shutil.copy(f"{source_dir}/{name}.parquet", target_dir)
    predicates = {
        "source_orders": ("order_date", "<", datetime.fromisoformat(cutoff_date)),
        "staging_customers": ("last_updated", "<", midnight_ms(cutoff_date)),
    }
    for name, predicate in predicates.items():
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet", filters=[predicate]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_approx_distinct_buyers_are_within_five_percent(spark, folder):
    expected = exact(
        folder,
        """SELECT coalesce(month, 'ALL'), coalesce(category, 'ALL'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM source_sales)
        WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (month, category)""",
    )
    actual = rows(sketches.approx_distinct_buyers(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for row, exact_row in zip(actual, expected)
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    expected = exact(
        folder,
        """SELECT strftime(order_date, '%Y-%m'), coalesce(tier, 'unknown'), list_sort(list(total_amount))
        FROM source_orders o LEFT JOIN customer_history c ON c.customer_id = o.customer_id
            AND effective_date <= epoch_ms(order_date) AND epoch_ms(order_date) < expiry_date
        WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2""",
    )
    actual = rows(sketches.approx_order_value_quantiles(spark, folder))
    for row, (month, tier, values) in zip(actual, expected, strict=True):
        count = len(values)
        assert row[:3] == (month, tier, count)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sketches, "SUMMARIES_PER_MERGE", 2)
    buyers = [1] * 20_000 + [2] * 620 + [3] * 290 + list(range(10, 40_000))
    random.Random(4).shuffle(buyers)
    orders_df = create_df(
        spark, [(buyer,) for buyer in [*buyers, None]], customer_id="bigint"
    )
    orders_df.repartition(4).write.parquet(f"{tmp_path}/staging_orders.parquet")
    create_df(spark, [], product_id="bigint").write.parquet(
        f"{tmp_path}/staging_order_details.parquet"
    )

    actual = rows(sketches.approx_dominant_keys(spark, str(tmp_path)))
    exact_counts = Counter(buyers)
    assert [(row[0], row[1], row[3]) for row in actual] == [
        ("customer", key, len(buyers)) for key in (1, 2)
    ]
    assert all(
        abs(estimate - exact_counts[key]) <= 0.0025 * total
        for _, key, estimate, total in actual
    )


@pytest.mark.parametrize(
    "model, outcome",
    [
        (propensity.repeat_purchase_model, "bought"),
        (propensity.tier_upgrade_model, "upgraded"),
    ],
)
def test_scores_beat_recent_orders_baseline_without_data_leakage(
    spark, medium_dir, tmp_path, model, outcome
):
    scored_pdf = table(model(spark, medium_dir), "customer_id")
    labels = scored_pdf[outcome]
    assert area_under_curve(scored_pdf.score, labels) > area_under_curve(
        scored_pdf.recent_orders, labels
    )
    assert ((scored_pdf.score - labels) ** 2).mean() < labels.var(ddof=0)

    pre_cutoff_pdf = table(
        model(spark, copy_dataset_before(SCORING_CUTOFF, medium_dir, tmp_path)),
        "customer_id",
    )
    assert not pre_cutoff_pdf[outcome].any()
    pd.testing.assert_series_equal(
        pre_cutoff_pdf.score, scored_pdf.score, rtol=0, atol=1e-8
    )


def test_scored_populations_and_labels_match_reference_sql(spark, awkward_dir):
    recent_orders_sql = "count(*) FILTER (order_date >= DATE '2025-05-01' - 90 AND order_date < DATE '2025-05-01')"
    assert rows(
        propensity.repeat_purchase_model(spark, awkward_dir).drop("score")
    ) == exact(
        awkward_dir,
        f"""SELECT customer_id, {recent_orders_sql}, bool_or(strftime(order_date, '%Y-%m') = '2025-05')
        FROM source_orders WHERE customer_id IS NOT NULL
        GROUP BY 1 HAVING min(order_date) < DATE '2025-05-01'""",
    )
    assert rows(
        propensity.tier_upgrade_model(spark, awkward_dir).drop("score")
    ) == exact(
        awkward_dir,
        f"""SELECT customer_id, held, {recent_orders_sql}, later = 'platinum' OR (held, later) = ('basic', 'premium')
        FROM (
            SELECT customer_id,
                max_by(tier, effective_date) FILTER (effective_date < epoch_ms(DATE '2025-05-01')) AS held,
                max_by(tier, effective_date) FILTER (effective_date < epoch_ms(DATE '2025-06-01')) AS later
            FROM customer_history GROUP BY 1)
        LEFT JOIN source_orders USING (customer_id)
        WHERE held IN ('basic', 'premium') GROUP BY customer_id, held, later""",
    )


def test_segments_have_lower_inertia_than_spend_quintiles(spark, folder):
    segments_df = segments.customer_value_segments(spark, folder)
    assert rows(segments_df.drop("segment")) == exact(
        folder,
        """SELECT customer_id, membership_tier, max(max(order_date)::DATE) OVER () - max(order_date)::DATE,
            count(*), coalesce(sum(total_amount), 0)
        FROM source_orders LEFT JOIN source_customers USING (customer_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""",
    )

    buyers_pdf = table(segments_df, "spend", "customer_id").reset_index()
    spend = buyers_pdf.spend.astype(float).clip(lower=0)
    features = pd.concat(
        [
            np.log1p(buyers_pdf.recency_days),
            np.log(buyers_pdf.order_count),
            np.log1p(spend),
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(buyers_pdf.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (
        len(centroids) == 5 and (nearest_centroid == buyers_pdf.segment).mean() >= 0.95
    )
    assert compute_inertia(buyers_pdf.segment) <= 0.85 * compute_inertia(
        features.index * 5 // len(features)
    )


def test_each_buyer_gets_own_segment_when_fewer_buyers_than_segments(
    spark, make_dataset
):
    dataset = make_dataset(
        source_orders=[(key, key, datetime(2025, 1, key), None) for key in (1, 2)]
    )
    assert rows(segments.customer_value_segments(spark, dataset.folder), "segment") == [
        (0,),
        (1,),
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_dir, tmp_path):
    forecast_pdf = table(
        demand.category_demand_forecast(spark, medium_dir), "category", "forecast_day"
    )
    errors = (
        forecast_pdf[["forecast_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.baseline_units

    pre_cutoff_dir = copy_dataset_before(FORECAST_START, medium_dir, tmp_path)
    pre_cutoff_pdf = table(
        demand.category_demand_forecast(spark, pre_cutoff_dir),
        "category",
        "forecast_day",
    )
    pd.testing.assert_series_equal(
        pre_cutoff_pdf.forecast_units, forecast_pdf.forecast_units
    )


def test_forecast_actuals_and_baselines_match_reference_sql(spark, awkward_dir):
    forecast_rows = rows(demand.category_demand_forecast(spark, awkward_dir))
    assert all(0 <= row[4] < np.inf for row in forecast_rows)
    assert [row[:4] for row in forecast_rows] == exact(
        awkward_dir,
        """SELECT coalesce(nullif(lower(trim(category)), ''), 'unknown'), day::DATE,
            coalesce(sum(quantity) FILTER (order_date::DATE = day), 0),
            coalesce(sum(quantity) FILTER (order_date::DATE BETWEEN '2025-04-20' AND '2025-05-17'), 0) / 28
        FROM source_order_details JOIN source_orders USING (order_id)
            LEFT JOIN source_products USING (product_id),
            generate_series(DATE '2025-05-18', DATE '2025-05-31', INTERVAL 1 DAY) days (day)
        GROUP BY 1, 2 HAVING min(order_date) < DATE '2025-05-18'""",
    )


def test_uplift_recovers_simulated_effect_despite_selection_bias(spark, make_dataset):
    rng = random.Random(5)
    march_start_ms = midnight_ms("2025-03-01")
    customers, orders = [], []
    for key in range(2_000):
        is_high_spender = key % 2 == 0
        upgraded = rng.random() < (0.5 if is_high_spender else 0.05)
        customers.append(customer(key, 0, DAY_1))
        if upgraded:
            customers.append(
                customer(key, march_start_ms + 20 * DAY_MS, DAY_1, "Premium")
            )
        baseline_spend = 300.0 if is_high_spender else 20.0
        orders.append((2 * key, key, march_start_ms - DAY_MS, baseline_spend, DAY_1))
        post_period_spend = baseline_spend + 25 * upgraded + rng.gauss(0, 5)
        orders.append(
            (2 * key + 1, key, march_start_ms + 40 * DAY_MS, post_period_spend, DAY_1)
        )
    dataset = make_dataset(staging_customers=customers, staging_orders=orders)

    effect = table(
        membership.tier_upgrade_uplift(spark, dataset.folder), "from_tier"
    ).loc["ALL"]
    assert effect.matched_upgrades == effect.upgrades == len(customers) - 2_000
    assert (
        effect.standard_error < 1
        and abs(effect.uplift - 25) < 3 * effect.standard_error
    )


@pytest.mark.parametrize(
    "name",
    [name for name, query in discover_queries().items() if not has_definition(query)],
)
def test_empty_tables_produce_no_estimates(spark, make_dataset, name):
    assert discover_queries()[name](spark, make_dataset().folder).collect() == []
