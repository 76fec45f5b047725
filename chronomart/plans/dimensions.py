"""Jobs that update dimension tables. Each publishes its result atomically."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from chronomart.functions.times import checked_date
from chronomart.model import OPEN_END, UNKNOWN_KEY, Dimension
from chronomart.operators import merge
from chronomart.operators.history import (
    drop_unchanged_versions,
    select_dated_rows,
    get_first_landed_states,
    build_full_history,
    select_undated_rows,
)
from chronomart.operators.numbering import with_surrogate_keys
from chronomart.operators.rows import deduplicate_by_key, union_by_name
from chronomart.operators.skew import skew_join
from chronomart.operators.timeline import Timelines
from chronomart.session import run_concurrently, create_literal_df
from chronomart.sources.landing import to_landing_schema
from chronomart.sources.published import Layout, State, semi_join_keys
from chronomart.sources.scratch import materialize, scratch_folder
from chronomart.sources.warehouse import Warehouse

_UNKNOWN_MEMBER = {
    "surrogate_key": UNKNOWN_KEY,
    "expiry_date": OPEN_END,
    "is_active": False,
    "load_date": "0001-01-01",
}


def greatest_key(history: DataFrame) -> int:
    """Return the maximum surrogate key in `history`, or 0 if it is empty."""
    return history.agg(zeroifnull(F.max("surrogate_key"))).first()[0]


class DimensionLoader:
    """Maintains one SCD Type 2 dimension in a warehouse.

    Staged rows without a timestamp cannot be ordered in the history. Jobs write them to the
    warehouse's quarantine under the `run` name.
    """

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.warehouse = warehouse
        self.dimension = dimension
        self.table = warehouse.dimension(dimension)
        self._identity = [dimension.key, "effective_date"]
        self._measured: tuple[list[str], int] = [], 0

    def read(self) -> DataFrame:
        return self.table.read()

    def last_key(self) -> int:
        """Return the surrogate key high-water mark, which prevents reuse of keys referenced by facts.

        Merges record it in the table metadata. Stored keys are scanned only after other kinds of write.
        """
        state = self.table.state()
        recorded_key = state.notes.get("last_key", 0)
        is_current = (
            not state.folders or state.notes.get("last_key_as_of") == state.number
        )
        if not is_current and self._measured[0] != state.folders:
            self._measured = state.folders, greatest_key(self.read())
        return recorded_key if is_current else max(recorded_key, self._measured[1])

    def merged(
        self, staged: DataFrame, scratch: str, on_change: bool = False
    ) -> DataFrame:
        """Return the versions that merging `staged` expires or inserts. Only staged members are processed."""
        history = self._histories_of(staged, scratch)
        current = union_by_name(
            [history.filter("is_active"), *self._deletions(history)]
        )
        return merge.merge(current, staged, self.dimension, self.last_key(), on_change)

    def draft_merge(
        self, staged: DataFrame, on_change: bool = False, gather: bool = True
    ) -> State:
        """Write the merged table state without publishing it."""
        return self._draft(
            lambda scratch: self.merged(staged, scratch, on_change), gather=gather
        )

    def merge_day(
        self, staged: DataFrame, load_date: str, on_change: bool = False
    ) -> None:
        """Merge one load date. On an empty dimension this is the initial load."""
        batch = staged.filter(col("load_date") == load_date)
        self._load(
            batch, load_date, partial(self.draft_merge, batch, on_change, gather=False)
        )

    def merge_backlog(self, staged: DataFrame, run: str = "backlog") -> None:
        """Merge any number of load dates in one pass, as if they were merged sequentially."""
        self._load(staged, run, partial(self.draft_merge, staged))

    def rebuild(
        self,
        staged: DataFrame,
        drop_unchanged: bool = False,
        unknown_member: bool = False,
    ) -> None:
        """Rebuild the dimension from all staged rows. Existing versions keep their surrogate keys.

        The unknown member has no business key and is inactive, so later jobs do not modify it.
        """
        last_key = self.last_key()
        with scratch_folder(self.warehouse.spark) as scratch:
            timelines = Timelines.measured(staged, self.dimension.key, scratch)
            history = build_full_history(
                staged, self.dimension, timelines, drop_unchanged
            )
            history = with_surrogate_keys(history, self._identity, last_key)
            if self.table.state().folders:
                existing_keys = self.read().selectExpr(
                    *self._identity, "surrogate_key as stored_key"
                )
                history = history.join(existing_keys, self._identity, "left")
                history = history.withColumn(
                    "surrogate_key", coalesce("stored_key", "surrogate_key")
                )
            if unknown_member:
                values = [_UNKNOWN_MEMBER.get(name) for name in self.dimension.schema]
                history = union_by_name(
                    [
                        history,
                        create_literal_df(
                            self.warehouse.spark, [values], self.dimension.schema
                        ),
                    ]
                )
            notes = {
                "last_key": last_key,
                "last_key_as_of": None,
                "has_deletions": False,
            }
            self._load(staged, "rebuild", partial(self.table.draft, history, **notes))

    def splice(self, staged: DataFrame, run: str) -> None:
        """Insert staged versions into the history by effective date, including late-arriving ones."""
        build_changes = partial(
            self._spliced, select_dated_rows(staged, self.dimension)
        )
        # Match without `load_date`, because a redelivered version moves to a different load date.
        self._load(
            staged,
            run,
            partial(self._draft, build_changes, lambda rows: rows.drop("load_date")),
        )

    def splice_skipped(self, staged: DataFrame, on_change: bool = False) -> None:
        """Backfill versions skipped by daily merges. With `on_change`, only those that change an attribute."""

        def build_changes(scratch: str) -> DataFrame:
            first_arrivals = get_first_landed_states(
                select_dated_rows(staged, self.dimension), self._identity
            )
            skipped = materialize(
                first_arrivals.join(self.read(), self._identity, "left_anti"), scratch
            )
            if on_change:
                versions = union_by_name(
                    [self._histories_of(skipped, scratch), skipped]
                )
                timelines = Timelines.measured(versions, self.dimension.key, scratch)
                changed = drop_unchanged_versions(
                    versions, timelines, self.dimension.attributes
                ).filter("surrogate_key is null")
                skipped = materialize(
                    changed.select(*self.dimension.state_schema), scratch
                )
            return self._spliced(skipped, scratch)

        self.table.publish(self._draft(build_changes))

    def sync(self, snapshot: DataFrame, load_date: str) -> None:
        """Reconcile the history with a full source snapshot taken before the start of `load_date`.

        This captures what timestamp-based extracts miss: hard deletes, which expire the member's last
        version without a successor, and updates that did not change the timestamp.
        """
        staged = to_landing_schema(snapshot, self.dimension.feed)
        changed = merge.sync(
            self.read(),
            staged,
            self.dimension,
            checked_date(load_date),
            self.last_key(),
        )
        self.table.publish(self._draft(lambda scratch: changed, has_deletions=True))

    def import_earlier(self, legacy: DataFrame) -> None:
        """Import legacy versions that predate each member's first version. Existing versions are unchanged."""
        self.warehouse.quarantine(
            legacy.filter("effective_date is null"), self.dimension.name, "import"
        )

        def build_changes(scratch: str) -> DataFrame:
            timelines = Timelines.measured(legacy, self.dimension.key, scratch)
            return merge.get_earlier_legacy_versions(
                self.read(), legacy, self.dimension, timelines, self.last_key()
            )

        self.table.publish(self._draft(build_changes))

    def roll_back(self, load_date: str) -> None:
        """Roll back loads after `load_date`, deleting their versions and reopening those they expired."""
        versions_to_delete = self.read().filter(col("load_date") > load_date)

        def build_changes(scratch: str) -> DataFrame:
            history = self._histories_of(versions_to_delete, scratch)
            timelines = Timelines.measured(history, self.dimension.key, scratch)
            return merge.get_rollback_updates(
                history, load_date, timelines, *self._deletions(history)
            )

        self.table.publish(self._draft(build_changes, versions_to_delete.unionByName))

    def adopt(self, corrupt_history: DataFrame) -> DataFrame:
        """Repair a corrupt history from another loader and overwrite the dimension with it.

        Returns the repaired rows with `old_key` and `rekeyed`. They are also saved to the
        `<dimension>_repair` table, which can be used to correct facts that reference an old key.
        """
        name = self.dimension.name
        schema = {**self.dimension.schema, "old_key": "bigint", "rekeyed": "boolean"}
        repair_table = self.warehouse.table(f"{name}_repair", schema)
        last_key = max(greatest_key(corrupt_history), self.last_key())
        repair_table.replace(merge.repair(corrupt_history, self.dimension, last_key))
        self.warehouse.quarantine(
            corrupt_history.filter("effective_date is null"), name, "repair"
        )
        self.table.replace(repair_table.read(), last_key=last_key, last_key_as_of=None)
        return repair_table.read()

    def _histories_of(self, rows: DataFrame, scratch: str) -> DataFrame:
        """Return the stored versions of the members in `rows`.

        Their keys are materialized to give Spark accurate size statistics for the join.
        """
        if not self.table.state().folders:
            return self.read()
        business_keys = materialize(rows.select(self.dimension.key).distinct(), scratch)
        return skew_join(self.read(), business_keys, self.dimension.key, "left_semi")

    def _deletions(self, history: DataFrame) -> list[DataFrame]:
        """Return deletion markers, which can exist only after a snapshot sync."""
        return (
            [merge.get_deletion_markers(history, self.dimension)]
            if self.table.state().notes.get("has_deletions")
            else []
        )

    def _spliced(self, versions: DataFrame, scratch: str) -> DataFrame:
        history = self._histories_of(versions, scratch)
        key = self.dimension.key
        timelines = Timelines.measured(
            union_by_name([history.select(key), versions.select(key)]), key, scratch
        )
        return merge.splice(
            history,
            versions,
            self.dimension,
            timelines,
            self.last_key(),
            *self._deletions(history),
        )

    def _draft(
        self,
        build_changes: Callable[[str], DataFrame],
        get_replaced_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        gather: bool = True,
        **notes,
    ) -> State:
        """Write an unpublished table state that includes the versions from `build_changes(scratch)`.

        `get_replaced_rows` maps those to the stored versions to remove, with their `load_date` if known.
        """
        state = self.table.state()
        last_key = self.last_key()
        with scratch_folder(self.warehouse.spark) as scratch:
            if not state.folders:
                return self.table.draft(build_changes(scratch), gather, **notes)
            rows = materialize(build_changes(scratch), scratch)
            replaced_rows = get_replaced_rows(rows)
            keys = replaced_rows.select(
                *self._identity, *{"load_date"}.intersection(replaced_rows.columns)
            )
            tasks = [
                partial(self.table.draft_upsert, rows, keys, **notes),
                partial(greatest_key, rows),
            ]
            draft, max_key = run_concurrently(self.warehouse.spark, tasks)
        return replace(
            draft,
            notes=draft.notes
            | {"last_key": max(last_key, max_key), "last_key_as_of": draft.number},
        )

    def _load(
        self, staged: DataFrame, run: str, write_draft: Callable[[], State]
    ) -> None:
        quarantine_undated = partial(
            self.warehouse.quarantine,
            select_undated_rows(staged, self.dimension),
            self.dimension.feed.name,
            run,
        )
        _, state = run_concurrently(
            self.warehouse.spark, [quarantine_undated, write_draft]
        )
        self.table.publish(state)


class CurrentStateLoader:
    """Maintains an SCD Type 1 table with only the latest record for each dimension member."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.dimension = dimension
        layout = Layout.by_id_range(dimension.key)
        self.table = warehouse.table(
            f"current_{dimension.feed.name}", dimension.state_schema, layout
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, staged: DataFrame) -> None:
        """Upsert staged rows. An older record never overwrites a newer one, regardless of arrival order."""
        key_columns = [self.dimension.key]
        order_by = ["effective_date", "load_date"]
        with scratch_folder(self.table.spark) as scratch:
            incoming = materialize(
                deduplicate_by_key(
                    select_dated_rows(staged, self.dimension), key_columns, order_by
                ),
                scratch,
            )
            candidates = union_by_name(
                [semi_join_keys(self.read(), incoming.select(key_columns)), incoming]
            )
            self.table.upsert(
                deduplicate_by_key(candidates, key_columns, order_by), key_columns
            )
