"""Parquet tables with atomic commits and snapshot isolation.

Spark writes new partition directories alongside the existing ones, under `data/write=<id>/`. They
are committed by renaming a numbered manifest of directories into `states/`. Readers use the highest
version, so they never see a partial commit or the output of a failed job. Directories are never
modified or deleted, so a job can read the snapshot it is about to replace. Listing the files within
a directory is left to Spark.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace

from chronomart.model import Schema, to_ddl
from chronomart.operators.rows import transform_where, union_by_name
from chronomart.operators.sieve import split_by_bloom_filter, anti_join_keys
from chronomart.operators.skew import skew_join
from chronomart.session import create_literal_df
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.scratch import materialize, scratch_folder

Partition = dict[str, str | None]

# A partition that receives more rows than this may need multiple write tasks.
ROWS_PER_WRITER = 1_000_000
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order for all writes. `levels` maps partition columns to SQL expressions.

    With `whole` set, each partition is stored in a single directory, as a catalog requires. Otherwise
    new rows get their own directories. Files are sorted by `order` to enable Parquet page skipping.
    """

    levels: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    whole: bool = False

    @classmethod
    def by(cls, *columns: str, **options) -> "Layout":
        return cls({name: name for name in columns}, **options)

    @classmethod
    def by_id_range(cls, column: str) -> "Layout":
        """Partition by ranges of about a million IDs, with at most 1024 partitions even for sparse IDs."""
        return cls({"id_range": f"pmod(shiftright({column}, 20), 1024)"}, [column])


@dataclass(frozen=True)
class State:
    """A table snapshot: its version, data directories and the job metadata (`notes`) committed with it."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def followed_by(
        self, added_dirs: list[str], removed_dirs: Iterable[str], notes: dict
    ) -> "State":
        retained_dirs = sorted(set(self.folders) - set(removed_dirs))
        return State(
            self.number + 1, retained_dirs + added_dirs, {**self.notes, **notes}
        )


def parse_partition_path(folder: str) -> Partition:
    """Parse the partition column values from a snapshot's relative directory path."""
    pairs = (segment.split("=", 1) for segment in folder.split("/")[1:])
    return {
        name: None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def _relative_path(path: str) -> str:
    return path[path.rindex("/write=") + 1 :]


def semi_join_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `stored_df` with `keys_df`, which should also be materialized so that its size is known.

    A range filter on the leading key is pushed down to Parquet, so IDs outside the range are skipped.
    """
    leading_key = col(keys_df.columns[0])
    min_key, max_key, key_count = keys_df.agg(
        F.min(leading_key), F.max(leading_key), F.count("*")
    ).first()
    candidates_df, _ = split_by_bloom_filter(
        stored_df.filter(leading_key.between(lit(min_key), lit(max_key))),
        keys_df,
        key_count,
    )
    return skew_join(candidates_df, keys_df, keys_df.columns, "left_semi")


class PublishedTable:
    """A single-writer table with atomic commits."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, layout: Layout = Layout()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        self._files = HadoopFileSystem(spark, path)
        # Directories are immutable, so cache the scan to avoid listing their files again.
        self._listed = lru_cache(maxsize=1)(self._scan)

    def state(self) -> State:
        """Return the latest committed snapshot, or version 0 if there is none."""
        manifests = self._files.glob(f"{self.path}/states/*.json")
        return (
            State(**json.loads(self._files.read_text(manifests[-1])))
            if manifests
            else State()
        )

    def earlier_state(self, number: int) -> State:
        """Return the snapshot at version `number`, or an empty one if it was never committed."""
        path = f"{self.path}/states/{number:012d}.json"
        return (
            State(**json.loads(self._files.read_text(path)))
            if self._files.exists(path)
            else State()
        )

    def read(
        self, partition_filter: Callable[[Partition], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the current partitions that match `partition_filter`. Later commits do not affect the result."""
        return self._listed(
            tuple(
                sorted(
                    folder
                    for folder in self.state().folders
                    if partition_filter(parse_partition_path(folder))
                )
            )
        )

    def draft(self, rows: DataFrame, gather: Column | bool = True, **notes) -> State:
        """Write `rows` as a full overwrite and return the uncommitted snapshot.

        `gather` rebalances rows by partition first. Disable it to save a shuffle when they span only
        a few partitions, or pass a condition to rebalance only the matching rows.
        """
        state = self.state()
        output_df = transform_where(self._placed(rows), gather, self._gathered)
        return state.followed_by(self._write(output_df), state.folders, notes)

    def draft_upsert(self, rows: DataFrame, keys_df: DataFrame, **notes) -> State:
        """Write `rows` in place of the rows matching `keys_df` and return the uncommitted snapshot.

        Both inputs are evaluated several times. Only directories containing a matching row are rewritten,
        plus, in a `whole` layout, partitions that receive a row. Their unchanged rows are copied without
        a shuffle, except for Bloom filter false positives on large key sets. In a `whole` layout, keys
        that include the partition columns avoid the scan for affected directories.
        """
        state, change_counts = self.state(), {}
        if not self.layout.whole:
            affected_dirs = self._folders_holding(keys_df, state)
        elif set(self.layout.levels) <= set(keys_df.columns):
            affected_dirs, change_counts = set(), self._rows_by_partition(
                union_by_name([rows, keys_df])
            )
        else:
            affected_dirs, change_counts = self._folders_holding(
                keys_df, state
            ), self._rows_by_partition(rows)
        affected_dirs |= {
            folder
            for folder in state.folders
            if tuple(parse_partition_path(folder).values()) in change_counts
        }
        *shuffled_dfs, unshuffled_df = anti_join_keys(
            self._listed(tuple(sorted(affected_dirs))), keys_df
        )
        to_repartition_df = union_by_name([rows.select(*self.schema), *shuffled_dfs])
        written_dirs = self._write(
            union_by_name(
                [
                    self._dealt(
                        to_repartition_df,
                        () if shuffled_dfs else change_counts.values(),
                    ),
                    self._placed(unshuffled_df),
                ]
            )
        )
        return state.followed_by(written_dirs, affected_dirs, notes)

    def publish(self, state: State) -> None:
        """Commit a drafted snapshot. Fails if another was committed since the draft began."""
        pending_path = f"{self.path}/states/{uuid4().hex}.pending"
        self._files.write_text(pending_path, json.dumps(asdict(state)))
        self._files.move(pending_path, f"{self.path}/states/{state.number:012d}.json")

    def note(self, **notes) -> None:
        """Commit `notes` as a metadata-only change."""
        self.publish(self.state().followed_by([], [], notes))

    def replace(self, rows: DataFrame, gather: Column | bool = True, **notes) -> None:
        """Overwrite the table with `rows` and commit."""
        self.publish(self.draft(rows, gather, **notes))

    def append(self, rows: DataFrame, **notes) -> None:
        """Append `rows` in new directories. Not supported for a `whole` layout."""
        if self.layout.whole:
            raise ValueError(
                f"{self.path} keeps each partition in one folder; use upsert"
            )
        self.publish(
            self.state().followed_by(self._write(self._gathered(rows)), [], notes)
        )

    def upsert(
        self,
        rows: DataFrame,
        on: Sequence[str],
        replacing: DataFrame | None = None,
        gather: Column | bool = True,
        **notes,
    ) -> None:
        """Upsert `rows` by key. If `replacing` is given, its keys select the rows to replace instead."""
        if not self.state().folders:
            return self.replace(rows, gather, **notes)
        with scratch_folder(self.spark) as scratch_dir:
            rows = materialize(rows.select(*self.schema), scratch_dir)
            keys_df = (rows if replacing is None else replacing).select(*on)
            self.publish(self.draft_upsert(rows, keys_df, **notes))

    def compact(self) -> None:
        """Rewrite the table into well-sized files."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories not in the latest snapshot. Safe to delete once no reader or writer is running."""
        active_dirs = set(self.state().folders)
        return [
            path
            for path in self._folders_of("*")
            if _relative_path(path) not in active_dirs
        ]

    def _folders_holding(self, keys_df: DataFrame, state: State) -> set[str]:
        stored_df = self._scan(state.folders, "_metadata.file_path")
        matched_dirs_df = (
            semi_join_keys(stored_df, keys_df)
            .select(regexp_replace("file_path", "/[^/]*$", ""))
            .distinct()
        )
        return {
            _relative_path(unquote(folder)) for (folder,) in matched_dirs_df.collect()
        }

    def _rows_by_partition(self, rows: DataFrame) -> dict[tuple, int]:
        partition_exprs = (
            expr(f"string({sql})") for sql in self.layout.levels.values()
        )
        return {
            tuple(values): count
            for *values, count in rows.groupBy(*partition_exprs).count().collect()
            if count
        }

    def _placed(self, rows: DataFrame) -> DataFrame:
        typed_df = rows.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.schema.items()
            )
        )
        partition_exprs = (
            f"{sql} as {name}"
            for name, sql in self.layout.levels.items()
            if name not in self.schema
        )
        return typed_df.selectExpr("*", *partition_exprs)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition so that few tasks write to each directory; AQE splits large partitions."""
        output_df = self._placed(rows)
        return (
            output_df.hint("rebalance", *self.layout.levels)
            if self.layout.levels
            else output_df
        )

    def _dealt(self, rows: DataFrame, row_counts: Collection[int]) -> DataFrame:
        """Repartition like `_gathered`, given an upper bound on each partition's rows in `row_counts`.

        AQE coalesces by byte size, so it would leave a single task writing a few rows to every directory.
        """
        if len(row_counts) < 2 or max(row_counts) > ROWS_PER_WRITER:
            return self._gathered(rows)
        num_tasks = min(
            len(row_counts), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return self._placed(rows).repartition(num_tasks, *self.layout.levels)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        if self.layout.order:
            df = df.sortWithinPartitions(*self.layout.levels, *self.layout.order)
        df.write.partitionBy(*self.layout.levels).parquet(
            f"{self.path}/data/{write_dir}", compression="zstd"
        )
        return [_relative_path(path) for path in self._folders_of(write_dir)]

    def _folders_of(self, write_dir: str) -> list[str]:
        return self._files.glob(
            f"{self.path}/data/{write_dir}{'/*=*' * len(self.layout.levels)}"
        )

    def _scan(self, folders: Sequence[str], *extra_columns: str) -> DataFrame:
        if not folders and not extra_columns:
            return create_literal_df(self.spark, [], self.schema)
        base_path = f"{self.path}/data"
        reader = self.spark.read.schema(to_ddl(self.schema))
        if folders:
            reader = reader.option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*self.schema, *extra_columns)
