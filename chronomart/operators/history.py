"""Derive versions, validity intervals and point-in-time states from staged change rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from chronomart.functions.times import day_number, midnight_ms
from chronomart.model import OPEN_END, Dimension
from chronomart.operators.rows import deduplicate_by_key
from chronomart.operators.timeline import Timelines


def select_dated_rows(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the staged rows that have a change timestamp, renaming it to `effective_date`."""
    time_column = dimension.feed.check_column
    return staged.filter(f"{time_column} is not null").withColumnRenamed(
        time_column, "effective_date"
    )


def select_undated_rows(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the staged rows with a null change timestamp, which `select_dated_rows` excludes."""
    return staged.filter(f"{dimension.feed.check_column} is null")


def deduplicate_versions(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one version per member and effective date, keeping the most recently loaded."""
    return deduplicate_by_key(
        select_dated_rows(staged, dimension),
        [dimension.key, "effective_date"],
        ["load_date"],
    )


def get_first_landed_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest of the dated `states` per `keys`, breaking ties by earliest load date."""
    order_by = [name for name in ("effective_date", "_earliness") if name not in keys]
    ranked = states.withColumn("_earliness", -day_number("load_date"))
    return deduplicate_by_key(ranked, keys, order_by).drop("_earliness")


def get_current_states(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's latest version, breaking ties by latest load date."""
    return deduplicate_by_key(
        select_dated_rows(staged, dimension),
        [dimension.key],
        ["effective_date", "load_date"],
    )


def build_expiry_columns(next_start: Column) -> dict[str, Column]:
    """Build a version's `expiry_date` and `is_active` from the start of the next version, if any."""
    return {
        "expiry_date": coalesce(next_start, lit(OPEN_END)),
        "is_active": next_start.isNull(),
    }


def with_validity(versions: DataFrame, timelines: Timelines) -> DataFrame:
    """Expire each version at the member's next effective date; the last version stays active."""
    with_next = timelines.neighbours(
        versions, "effective_date", following={"_next": "effective_date"}
    )
    return with_next.withColumns(build_expiry_columns(col("_next"))).drop("_next")


def drop_unchanged_versions(
    versions: DataFrame, timelines: Timelines, tracked_columns: Sequence[str]
) -> DataFrame:
    """Drop versions whose `tracked_columns` all equal those of the previous version.

    Adds the struct `previous` with that version's tracked columns; it is null on a first version.
    """
    state = struct(*tracked_columns)
    with_previous = timelines.neighbours(
        versions, "effective_date", previous={"previous": state}
    )
    return with_previous.filter(~state.eqNullSafe(col("previous")))


def build_full_history(
    staged: DataFrame,
    dimension: Dimension,
    timelines: Timelines,
    drop_unchanged: bool = False,
) -> DataFrame:
    """Build all staged versions with their validity intervals. Short histories need only one shuffle."""

    def build(rows: DataFrame, subset_timelines: Timelines) -> DataFrame:
        versions = deduplicate_versions(subset_timelines.gathered(rows), dimension)
        if drop_unchanged:
            versions = drop_unchanged_versions(
                versions, subset_timelines, dimension.attributes
            ).drop("previous")
        return with_validity(versions, subset_timelines)

    return timelines.by_length(staged, build)


def spans(history: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Project a history to the `valid_from`/`valid_to` intervals used by lookups, plus `columns`."""
    return history.select(
        key,
        expr("effective_date as valid_from"),
        expr("if(is_active, null, expiry_date) as valid_to"),
        *columns,
    )


def as_of(history: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return the versions valid at 00:00 UTC on each of `days`, with that date in `as_of`."""

    def date_if_valid(day: str) -> Column:
        timestamp_ms = midnight_ms(day)
        is_valid = expr(
            f"effective_date <= {timestamp_ms} and {timestamp_ms} < expiry_date"
        )
        return when(is_valid, lit(day).cast("date"))

    return history.withColumn(
        "as_of", explode(array_compact(array(*map(date_if_valid, days))))
    )


def last_state_before(
    cutoff_ms: int, dimension: Dimension, landed_by: str | None = None
) -> Column:
    """Build an aggregate over a member's dated rows that returns its last version before `cutoff_ms` as a struct."""
    eligible = col("effective_date") < cutoff_ms
    if landed_by:
        eligible &= col("load_date") <= landed_by
    return F.max(
        when(eligible, struct("effective_date", "load_date", *dimension.attributes))
    )
