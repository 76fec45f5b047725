"""Skew-tolerant window functions and point-in-time joins over per-key timelines."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    percentile_approx,
    row_number,
    when,
)

from chronomart.functions.times import DAY_MS
from chronomart.operators.skew import mask_partitioning, skew_join
from chronomart.sources.scratch import materialize

# Timelines with up to this many rows use a single window partition and are scanned linearly.
SHORT_TIMELINE = 128
# For lookups, longer timelines are recursively split into this many buckets until all are short.
CELLS_PER_CUT = 32

Values = Mapping[str, Column | str]


@dataclass(frozen=True)
class Timelines:
    """Operations on rows grouped by `key` and ordered by an epoch-millisecond column.

    Timestamps must be unique within a key. A `short` timeline uses a single window partition. Longer
    ones are windowed per day, followed by a pass across each day's first and last rows. Partition
    sizes are therefore bounded regardless of data volume: 86,400 rows for whole-second timestamps,
    and two boundary rows per day of history. If `long_keys` is given, all other keys are short.
    """

    key: str
    short: bool = False
    long_keys: DataFrame | None = None
    scratch: str | None = None

    @classmethod
    def measured(
        cls, rows: DataFrame, key: str, scratch: str | None = None
    ) -> "Timelines":
        """Build timelines for `rows`, or any subset, from the row count of each key.

        Scanning one column here can save several shuffles. Long keys are materialized, under
        `scratch` if given, so Spark plans joins with accurate size statistics.
        """
        long_keys = (
            rows.groupBy(key).count().filter(f"count > {SHORT_TIMELINE}").select(key)
        )
        if long_keys.isEmpty():
            return cls(key, short=True)
        return cls(key, long_keys=materialize(long_keys, scratch), scratch=scratch)

    def by_length(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Timelines"], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to short and long timelines separately, so only long ones use the costlier plan."""
        if self.long_keys is None:
            return transform(rows, self)
        short_rows, long_rows = (
            skew_join(rows, self.long_keys, self.key, how)
            for how in ("left_anti", "left_semi")
        )
        return transform(short_rows, Timelines(self.key, short=True)).unionByName(
            transform(long_rows, Timelines(self.key))
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if all timelines are short, so later per-key steps share one shuffle."""
        return rows.repartition(self.key) if self.short else rows

    def neighbours(
        self,
        rows: DataFrame,
        time_column: str,
        previous: Values | None = None,
        following: Values | None = None,
    ) -> DataFrame:
        """Add lag (`previous`) and lead (`following`) columns per key; null where no such row exists."""
        if self.long_keys is not None:
            return self.by_length(
                rows,
                lambda df, timelines: timelines.neighbours(
                    df, time_column, previous, following
                ),
            )
        offset_specs = [
            (name, lag(value), "_first") for name, value in (previous or {}).items()
        ]
        offset_specs += [
            (name, lead(value), "_last") for name, value in (following or {}).items()
        ]
        if self.short:
            key_window = Window.partitionBy(self.key).orderBy(time_column)
            return rows.withColumns(
                {
                    name: offset_expr.over(key_window)
                    for name, offset_expr, _ in offset_specs
                }
            )

        day_window = Window.partitionBy(self.key, "_slice").orderBy(time_column)
        with_daily_offsets = _with_day_bucket(rows, time_column).withColumns(
            {
                "_first": lag(time_column).over(day_window).isNull(),
                "_last": lead(time_column).over(day_window).isNull(),
                **{
                    name: offset_expr.over(day_window)
                    for name, offset_expr, _ in offset_specs
                },
            }
        )
        boundary_window = Window.partitionBy(self.key, "_inner_slice").orderBy(
            time_column
        )
        return (
            with_daily_offsets.withColumn(
                "_inner_slice", expr("if(_first or _last, null, _slice)")
            )
            .withColumns(
                {
                    name: when(
                        col(boundary_flag), offset_expr.over(boundary_window)
                    ).otherwise(col(name))
                    for name, offset_expr, boundary_flag in offset_specs
                }
            )
            .drop("_slice", "_inner_slice", "_first", "_last")
        )

    def running_before(
        self,
        rows: DataFrame,
        time_column: str,
        sums: Values | None = None,
        maxima: Values | None = None,
    ) -> DataFrame:
        """Add running `sums` and `maxima` over each key's strictly earlier rows; null where there are none."""
        if self.long_keys is not None:
            return self.by_length(
                rows,
                lambda df, timelines: timelines.running_before(
                    df, time_column, sums, maxima
                ),
            )
        agg_specs = [
            (name, value, F.sum, _null_safe_add) for name, value in (sums or {}).items()
        ]
        agg_specs += [
            (name, value, F.max, greatest) for name, value in (maxima or {}).items()
        ]

        def preceding_window(*partition_columns: str):
            window = Window.partitionBy(self.key, *partition_columns).orderBy(
                time_column
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if self.short:
            return rows.withColumns(
                {
                    name: agg_fn(value).over(preceding_window())
                    for name, value, agg_fn, _ in agg_specs
                }
            )

        # Accumulate daily totals across each day's first row, then propagate the result within the day.
        day_window = Window.partitionBy(self.key, "_slice").orderBy(time_column)
        full_day_window = day_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        day_totals = _with_day_bucket(rows, time_column).withColumns(
            {
                "_inner_slice": when(row_number().over(day_window) > 1, col("_slice")),
                **{
                    name: agg_fn(value).over(full_day_window)
                    for name, value, agg_fn, _ in agg_specs
                },
            }
        )
        prior_totals = day_totals.withColumns(
            {
                name: when(
                    isnull("_inner_slice"),
                    agg_fn(name).over(preceding_window("_inner_slice")),
                )
                for name, _, agg_fn, _ in agg_specs
            }
        )
        return prior_totals.withColumns(
            {
                name: combine_fn(
                    F.max(name).over(full_day_window),
                    agg_fn(value).over(preceding_window("_slice")),
                )
                for name, value, agg_fn, combine_fn in agg_specs
            }
        ).drop("_slice", "_inner_slice")

    def look_up(
        self, events: DataFrame, intervals: DataFrame, at: str, how: str = "inner"
    ) -> DataFrame:
        """Join each event to its key's validity interval where `valid_from <= at < valid_to`.

        `intervals` holds the key, `valid_from`, `valid_to` and the columns to add. A key's intervals
        must not overlap; a null bound is unbounded. `how` is "inner" or "left". A key with many events
        causes ordinary join skew, which adaptive query execution handles.
        """
        join_condition = (
            f"{self.key} = _key and (valid_from is null or valid_from <= {at})"
            f" and (valid_to is null or {at} < valid_to)"
        )
        if not self.short:
            events, intervals = self.in_cells(events, intervals, at)
            join_condition += " and _cell = _span_cell"
        intervals = intervals.selectExpr(
            f"* except ({self.key})", f"{mask_partitioning(self.key)} as _key"
        )
        joined = events.join(intervals, expr(join_condition), how).withColumn(
            self.key, expr(mask_partitioning(self.key))
        )
        return joined.drop("_key", "_cell", "_span_cell", "valid_from", "valid_to")

    def in_cells(
        self, events: DataFrame, intervals: DataFrame, at: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split long timelines into equal-frequency buckets and assign events and intervals to them.

        Each event is then compared with only a few intervals, and the key is spread over many tasks.
        Boundaries are quantiles of `valid_from`, so bursts and outlier dates do not skew the buckets
        and no interval crosses a boundary. The quantiles come from an aggregate, which avoids moving
        all of a key's rows to one task. Short timelines stay in bucket 0.
        """
        bucket_key = [self.key, "_cell"]
        quantiles = [step / CELLS_PER_CUT for step in range(1, CELLS_PER_CUT)]

        def assign_buckets(
            rows: DataFrame, boundaries: DataFrame, time_column: str, how: str = "left"
        ) -> DataFrame:
            offset_sql = " + ".join(
                f"int(_cuts[{index}] <= {time_column})"
                for index in range(len(quantiles))
            )
            bucket_id = expr(f"_cell * {CELLS_PER_CUT} + zeroifnull({offset_sql})")
            return (
                skew_join(rows, boundaries, bucket_key, how)
                .withColumn("_cell", bucket_id)
                .select(*rows.columns)
            )

        events, intervals = (
            rows.withColumn("_cell", expr("0L")) for rows in (events, intervals)
        )
        intervals_to_bucket = (
            intervals
            if self.long_keys is None
            else skew_join(intervals, self.long_keys, self.key, "left_semi")
        )
        while True:
            aggregates = [
                count("*").alias("_size"),
                percentile_approx("valid_from", quantiles, 1000).alias("_cuts"),
            ]
            boundaries = materialize(
                intervals_to_bucket.groupBy(*bucket_key)
                .agg(*aggregates)
                .filter(f"_size > {CELLS_PER_CUT}"),
                self.scratch,
            )
            events, intervals = assign_buckets(events, boundaries, at), assign_buckets(
                intervals, boundaries, "valid_from"
            )
            if boundaries.filter(
                f"_size > {SHORT_TIMELINE * CELLS_PER_CUT // 2}"
            ).isEmpty():
                return events, intervals.withColumnRenamed("_cell", "_span_cell")
            intervals_to_bucket = assign_buckets(
                intervals_to_bucket, boundaries, "valid_from", "inner"
            )


def _with_day_bucket(rows: DataFrame, time_column: str) -> DataFrame:
    return rows.withColumn("_slice", expr(f"floor({time_column} / {DAY_MS})"))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
