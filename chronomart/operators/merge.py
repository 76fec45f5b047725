"""Merge and maintenance transformations for SCD Type 2 dimensions. Nothing here reads or writes storage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from chronomart.functions.times import midnight_ms
from chronomart.model import Dimension
from chronomart.operators.history import (
    select_dated_rows,
    build_expiry_columns,
    with_validity,
)
from chronomart.operators.numbering import with_surrogate_keys
from chronomart.operators.rows import deduplicate_by_key, union_by_name
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines


def get_latest_daily_states(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest state per member and load date, the only one a daily load considers."""
    return deduplicate_by_key(
        select_dated_rows(staged, dimension),
        [dimension.key, "load_date"],
        ["effective_date"],
    )


def filter_accepted_states(
    current: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return each member's `current` state and the `incoming` states that are newer than all preceding ones.

    This is equivalent to applying the load dates sequentially, but takes a single pass. A member
    has one incoming state per load date, so the number of load dates bounds its window size.
    """
    states = union_by_name(
        [current, incoming.withColumn("_offered_on", col("load_date"))]
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(asc_nulls_first("_offered_on"), "effective_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        states.withColumn("_newest", F.max("effective_date").over(preceding_window))
        .filter("_newest is null or effective_date > _newest")
        .drop("_offered_on", "_newest")
    )


def get_deletion_markers(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return an `_is_deletion` marker at the expiry date of each version that closed without a successor.

    Markers take part in merges like regular versions, so that deleted members are not reopened.
    """
    expiries = history.filter("not is_active").selectExpr(
        dimension.key, "expiry_date as effective_date"
    )
    return expiries.join(history, expiries.columns, "left_anti").withColumn(
        "_is_deletion", lit(True)
    )


def _drop_deletion_markers(states: DataFrame) -> DataFrame:
    return (
        states.filter("_is_deletion is null")
        if "_is_deletion" in states.columns
        else states
    )


def _ended(
    versions: DataFrame, timelines: Timelines, deletions: DataFrame | None
) -> DataFrame:
    if deletions is not None:
        versions = union_by_name(
            [
                versions,
                deletions.join(
                    versions, [timelines.key, "effective_date"], "left_anti"
                ),
            ]
        )
    return _drop_deletion_markers(with_validity(versions, timelines))


def merge(
    current: DataFrame,
    staged: DataFrame,
    dimension: Dimension,
    last_key: int,
    on_change: bool = False,
) -> DataFrame:
    """Return the versions that the staged loads close and open, given the active ones and any deletion markers.

    A newer timestamp opens a version even if no attribute differs, unless `on_change` is set; that
    mode supports only one load date at a time. Closed versions are not considered.
    """
    key = dimension.key
    incoming = with_surrogate_keys(
        get_latest_daily_states(staged, dimension), [key, "load_date"], last_key
    )
    versions = filter_accepted_states(current, incoming, key)
    window = Window.partitionBy(key).orderBy("effective_date")
    if on_change:
        state = struct(*dimension.attributes)
        is_unchanged = state.eqNullSafe(lag(state).over(window))
        versions = versions.withColumn("_same", is_unchanged).filter("not _same")
    merged = _drop_deletion_markers(
        versions.withColumns(build_expiry_columns(lead("effective_date").over(window)))
    )
    return merged.filter(f"not is_active or surrogate_key > {last_key}").select(
        *dimension.schema
    )


def classify_staged_rows(
    current: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compare each staged row with the member's `current` version and add the change type as `verdict`."""
    state = struct(*dimension.attributes)
    updated_at = col(dimension.feed.check_column)
    stored = current.select(
        dimension.key,
        expr("effective_date as current_effective"),
        state.alias("_stored"),
    )
    change_type = (
        when(updated_at.isNull(), "invalid")
        .when(isnull("current_effective"), "new")
        .when(updated_at <= col("current_effective"), "stale")
        .when(state.eqNullSafe(col("_stored")), "unchanged")
        .otherwise("changed")
    )
    joined = skew_join(staged, stored, dimension.key, "left")
    return joined.withColumn("verdict", change_type).drop("_stored")


def get_versions_changed_on(
    history: DataFrame, dimension: Dimension, load_date: str
) -> DataFrame:
    """Return the versions that a load opened or closed, labelled by `action`."""
    opened = history.filter(col("load_date") == load_date)
    starts = opened.selectExpr(dimension.key, "effective_date as expiry_date")
    closed = history.filter("not is_active").join(starts, starts.columns, "left_semi")
    return union_by_name(
        [
            opened.selectExpr("'opened' as action", "*"),
            closed.selectExpr("'closed' as action", "*"),
        ]
    )


def splice(
    history: DataFrame,
    states: DataFrame,
    dimension: Dimension,
    timelines: Timelines,
    last_key: int,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to upsert after merging the dated `states` into `history` by effective date.

    A version splits the interval it falls into. If its effective date already exists, the most
    recently loaded row supplies the attributes and the existing surrogate key is preserved.
    """
    version_key = [dimension.key, "effective_date"]
    row_struct = struct(*dimension.schema)
    stored = history.withColumn("_stored", row_struct)
    versions = (
        timelines.gathered(union_by_name([stored, states]))
        .groupBy(*version_key)
        .agg(
            F.max(struct("load_date", *dimension.attributes)).alias("_copy"),
            F.max("_stored").alias("_stored"),
        )
        .select(*version_key, "_copy.*", "_stored.surrogate_key", "_stored")
    )
    changed = _ended(versions, timelines, deletions).filter(
        ~row_struct.eqNullSafe(col("_stored"))
    )
    return (
        with_surrogate_keys(changed, version_key, last_key)
        .withColumn("surrogate_key", coalesce("_stored.surrogate_key", "surrogate_key"))
        .select(*dimension.schema)
    )


def get_rollback_updates(
    history: DataFrame,
    load_date: str,
    timelines: Timelines,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Return the versions whose expiry date changes when those opened after `load_date` are removed."""
    remaining = history.filter(col("load_date") <= load_date).withColumn(
        "_old_end", col("expiry_date")
    )
    return (
        _ended(remaining, timelines, deletions)
        .filter("expiry_date != _old_end")
        .select(*history.columns)
    )


def sync(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    load_date: str,
    last_key: int,
) -> DataFrame:
    """Return the versions closed and opened by a full `snapshot` in the landed schema.

    A changed member's version starts at its change timestamp if that is after all its effective dates.
    Otherwise, and for deletions, the change takes effect at 00:00 UTC on `load_date`, or at the
    earliest available time after that.
    """
    key = dimension.key
    time_column = dimension.feed.check_column
    latest = deduplicate_by_key(
        history.filter(f"{key} is not null"), [key], ["effective_date"]
    )
    incoming = snapshot.select(
        key,
        col(time_column).alias("_time"),
        struct(*dimension.attributes).alias("_found"),
    )
    compared = (
        latest.join(incoming, key, "full")
        .withColumn(
            "_free_from", expr("if(is_active, effective_date + 1, expiry_date)")
        )
        .withColumn(
            "_at",
            when(expr("_time >= nvl(_free_from, _time)"), col("_time")).otherwise(
                greatest("_free_from", lit(midnight_ms(load_date)))
            ),
        )
    )
    changed = compared.filter(
        ~when(col("is_active"), struct(*dimension.attributes)).eqNullSafe(col("_found"))
    )
    closed = changed.filter("is_active").withColumns(build_expiry_columns(col("_at")))
    opened = changed.filter("_found is not null").selectExpr(
        key, "_found.*", "_at as effective_date"
    )
    opened = opened.withColumns(
        {**build_expiry_columns(lit(None).cast("bigint")), "load_date": lit(load_date)}
    )
    return union_by_name([closed, with_surrogate_keys(opened, [key], last_key)]).select(
        *dimension.schema
    )


def get_earlier_legacy_versions(
    history: DataFrame,
    legacy: DataFrame,
    dimension: Dimension,
    timelines: Timelines,
    last_key: int,
) -> DataFrame:
    """Return the `legacy` versions that predate a member's stored ones, with new keys and recomputed expiry dates."""
    key = dimension.key
    version_key = [dimension.key, "effective_date"]
    earliest = history.groupBy(key).agg(F.min("effective_date").alias("_first_stored"))
    versions = skew_join(
        deduplicate_by_key(legacy.filter("effective_date is not null"), version_key),
        earliest,
        key,
        "left",
    )
    earlier = versions.filter("_first_stored is null or effective_date < _first_stored")
    with_next = timelines.neighbours(
        earlier, "effective_date", following={"_next": "effective_date"}
    )
    with_expiry = with_next.withColumns(
        build_expiry_columns(coalesce("_next", "_first_stored"))
    )
    return with_surrogate_keys(with_expiry, version_key, last_key).select(
        *dimension.schema
    )


def repair(history: DataFrame, dimension: Dimension, last_key: int) -> DataFrame:
    """Rebuild a valid history from a corrupt one, adding `old_key` and `rekeyed`.

    Stored expiry dates and active flags are not trusted and are recomputed from the effective dates.
    A duplicated surrogate key stays with its first version, and the others get keys above `last_key`.
    """
    version_key = [dimension.key, "effective_date"]
    versions = deduplicate_by_key(
        history.filter("effective_date is not null"), version_key
    )
    versions = versions.withColumnRenamed("surrogate_key", "old_key")
    key_owners = versions.groupBy("old_key").agg(
        F.min(struct(*version_key)).alias("_owner")
    )
    keyed = (
        with_surrogate_keys(
            skew_join(versions, key_owners, "old_key"), version_key, last_key
        )
        .withColumn("rekeyed", struct(*version_key) != col("_owner"))
        .withColumn("surrogate_key", expr("if(rekeyed, surrogate_key, old_key)"))
    )
    repaired = with_validity(keyed, Timelines.measured(history, dimension.key))
    return repaired.select(*dimension.schema, "old_key", "rekeyed")
