"""Test the skew-resistant operators against brute-force reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from chronomart.functions.times import DAY_MS
from chronomart.model import LINES, OPEN_END, ORDERS
from chronomart.operators import facts, timeline
from chronomart.operators.hindsight import look_up_bitemporal
from chronomart.operators.numbering import (
    with_row_number,
    with_rank,
    with_surrogate_keys,
)
from chronomart.operators.rows import deduplicate_by_key
from chronomart.operators.skew import has_hot_key
from chronomart.operators.timeline import SHORT_TIMELINE, Timelines
from chronomart.plans import pairing
from chronomart.reports.accounts import link_accounts
from chronomart.sources.dataset import Dataset
from tests.support import create_df, rows


@pytest.fixture
def instants():
    """Return timestamps by key: a long, bursty timeline with outliers, a short one, and a single timestamp."""
    rng = random.Random(1)
    bursts = {rng.randint(-3, 9) * DAY_MS + rng.randint(-40, 40) for _ in range(400)}
    return {
        1: sorted(bursts | {-(10**12), 10**10}),
        2: [0, 5, DAY_MS, 9 * DAY_MS],
        3: [7],
    }


@pytest.fixture(params=["all short", "all long", "measured", "cut repeatedly"])
def timelines(request, spark, instants, monkeypatch):
    if request.param == "cut repeatedly":
        monkeypatch.setattr(timeline, "SHORT_TIMELINE", 8)
        monkeypatch.setattr(timeline, "CELLS_PER_CUT", 6)
    if request.param.startswith("all"):
        return Timelines("id", short=request.param == "all short")
    return Timelines.measured(
        create_df(
            spark, [(key,) for key in instants for _ in instants[key]], id="bigint"
        ),
        "id",
    )


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplication_keeps_entire_greatest_row_with_nulls_lowest(spark):
    records = [
        (1, 9, "z", 1),
        (1, None, "z", 2),
        (1, 3, None, 2),
        (1, 3, None, 2),
        (2, None, None, 1),
    ]
    df = create_df(spark, records, id="int", size="int", name="string", day="int")
    assert rows(deduplicate_by_key(df, ["id"], ["day"], copies=F.count("*"))) == [
        (1, 3, None, 2, 4),
        (2, None, None, 1, 1),
    ]


def test_neighbours_and_running_totals(spark, instants, timelines):
    def value_at(time):
        return time % 7 or None

    expected = []
    for key, times in instants.items():
        for index, time in enumerate(times):
            preceding = [
                value_at(prior_time)
                for prior_time in times[:index]
                if value_at(prior_time)
            ]
            prev_value = value_at(times[index - 1]) if index else None
            next_time = times[index + 1] if index + 1 < len(times) else None
            expected.append(
                (
                    key,
                    time,
                    prev_value,
                    next_time,
                    sum(preceding) or None,
                    max(preceding, default=None),
                )
            )

    events = [
        (key, time, value_at(time)) for key, times in instants.items() for time in times
    ]
    events_df = create_df(spark, events, id="bigint", at="bigint", value="int")
    neighbours_df = timelines.neighbours(
        events_df, "at", previous={"before": "value"}, following={"after": "at"}
    )
    totals_df = timelines.running_before(
        neighbours_df, "at", sums={"total": "value"}, maxima={"peak": "value"}
    )
    assert rows(totals_df.drop("value")) == expected


def test_lookup_matches_each_event_to_its_containing_interval(
    spark, instants, timelines
):
    intervals = [
        (key, start, end, index)
        for key, times in instants.items()
        for index, (start, end) in enumerate(zip([None, *times], [*times, None]))
        if index % 10 != 3
    ]
    events = [
        (key, time + offset)
        for key, times in instants.items()
        for time in times
        for offset in (-1, 0)
    ]
    events += [(1, 10**14), (1, -(10**14)), (1, None), (None, 5), (4, 5)]

    def find_interval(key, event_time):
        for interval_key, start, end, index in intervals:
            if interval_key != key or event_time is None:
                continue
            if (start is None or start <= event_time) and (
                end is None or event_time < end
            ):
                return index

    result_df = timelines.look_up(
        create_df(
            spark,
            [(i, *event) for i, event in enumerate(events)],
            no="int",
            id="bigint",
            at="bigint",
        ),
        create_df(
            spark,
            intervals,
            id="bigint",
            valid_from="bigint",
            valid_to="bigint",
            span="int",
        ),
        "at",
        "left",
    )
    assert rows(result_df, "no", "span") == [
        (i, find_interval(*event)) for i, event in enumerate(events)
    ]


def test_long_timeline_buckets_stay_small_despite_bursts_and_outliers(spark):
    burst_times = (20_000 * DAY_MS + second * 1_000 for second in range(3_600))
    starts = [
        0,
        *(day * DAY_MS for day in range(19_960, 20_000)),
        *burst_times,
        OPEN_END - 1,
    ]
    intervals = [(1, start, end) for start, end in zip(starts, [*starts[1:], None])]
    df = create_df(
        spark,
        [*intervals, (2, 0, 5), (2, 5, None)],
        id="bigint",
        valid_from="bigint",
        valid_to="bigint",
    )
    _, bucketed_df = Timelines.measured(df, "id").in_cells(df, df, "valid_from")
    bucket_sizes = [
        count
        for (count,) in rows(
            bucketed_df.filter("id = 1").groupBy("_span_cell").count(), "count"
        )
    ]
    assert max(bucket_sizes) <= 8 and sum(bucket_sizes) == len(starts)
    assert rows(bucketed_df.filter("id = 2"), "_span_cell") == [(0,), (0,)]


def test_bitemporal_lookup_ignores_versions_that_arrived_later(spark, instants):
    rng = random.Random(2)
    versions = [
        (key, time, rng.randint(100, 132))
        for key, times in instants.items()
        for time in times
    ]
    lookups = [
        (key, time + rng.randint(-1, 1), rng.randint(95, 140))
        for key, time, _ in versions * 2
    ]

    expected = set()
    for key, as_of, day in lookups:
        matches = [
            time
            for row_key, time, arrival in versions
            if row_key == key and time <= as_of and arrival <= day
        ]
        if matches:
            expected.add((key, as_of, day, max(matches)))
    result_df = look_up_bitemporal(
        create_df(spark, lookups, id="bigint", at="bigint", known_day="int"),
        create_df(
            spark, versions, id="bigint", effective_date="bigint", arrival_day="int"
        ),
        "id",
    )
    assert rows(result_df) == sorted(expected)


def test_detects_hot_keys_and_long_timelines(spark):
    uniform_df = spark.range(60_000).selectExpr(f"id div {SHORT_TIMELINE} as id")
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) as id")
    assert Timelines.measured(uniform_df, "id").short and not has_hot_key(
        uniform_df, "id"
    )
    assert not Timelines.measured(skewed_df, "id").short and has_hot_key(
        skewed_df, "id"
    )


def test_order_line_joins_match_with_and_without_skew_handling(
    spark, monkeypatch, awkward_dir
):
    orders_df, lines_df = map(Dataset(spark, awkward_dir).staged, (ORDERS, LINES))
    empty_state_df = create_df(spark, [], **pairing.PAIR_SCHEMA)

    def run_joins(hot):
        for module in (facts, pairing):
            monkeypatch.setattr(module, "has_hot_key", lambda *_: hot)
        order_lines_df = facts.build_order_lines(
            lines_df, facts.latest_orders(orders_df), "left"
        )
        return rows(order_lines_df), rows(
            pairing.pair_arrivals(empty_state_df, orders_df, lines_df)
        )

    assert run_joins(hot=True) == run_joins(hot=False)


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    ids_df = spark.range(50_000)
    keys = rows(with_surrogate_keys(ids_df, ["id"], above=77))
    assert keys == rows(with_surrogate_keys(ids_df.repartition(5), ["id"], above=77))
    assert len({key for _, key in keys}) == 50_000 and min(key for _, key in keys) > 77


def test_row_numbers_are_consecutive_across_partitions_and_within_hot_key(
    spark, instants, many_partitions
):
    events = [(key, time) for key, times in instants.items() for time in times]
    events_df = create_df(spark, events[::-1], id="bigint", at="bigint").repartition(3)
    expected = [(*event, row_number) for row_number, event in enumerate(events, 11)]
    assert (
        rows(with_row_number(events_df, ["id", "at"], "number", start=11)) == expected
    )


def test_ties_share_a_rank(spark, many_partitions):
    scores = [0] * 40 + [n % 30 - 5 for n in range(80)]
    ranked_df = with_rank(
        create_df(spark, list(enumerate(scores)), id="int", score="int"),
        "id",
        "score",
        "rank",
    )
    expected_ranks = [1 + sum(other > score for other in scores) for score in scores]
    assert rows(ranked_df, "id", "rank") == list(enumerate(expected_ranks))


def test_links_accounts_transitively_and_by_shared_placeholder_emails(spark):
    # The email addresses are synthetic test data.
    chain_ids = random.Random(3).sample(range(100, 200), 100)
    accounts = [
        (key, f"link{n + step}@shop.example")
        for n, key in enumerate(chain_ids)
        for step in (0, 1)
    ]
    accounts += [
        (key, " Nobody@shop.example" if key % 2 else "nobody@shop.example")
        for key in range(10, 60)
    ]
    accounts += [(1, None), (2, None), (3, " "), (4, " ")]
    groups_df = link_accounts(
        create_df(spark, accounts, customer_id="bigint", email="string")
    )
    assert rows(groups_df) == [
        *((key, key, 1) for key in range(1, 5)),
        *((key, 10, 50) for key in range(10, 60)),
        *((key, 100, 100) for key in range(100, 200)),
    ]
