"""Warehouse storage for the star schema, extract watermarks and quarantined rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from chronomart.model import DIMENSIONS, FACT_SCHEMA, TRACKING_SCHEMA, Dimension, Schema
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.published import Layout, PublishedTable, State
from chronomart.sources.scratch import new_scratch_path
from chronomart.sources.sql_tables import sync_catalog_table

FACT_TABLE = "fact_sales"
TRACKING_TABLE = "import_tracking"


class _CatalogTable(PublishedTable):
    """A table that can be registered in the SQL catalog. Once registered, every commit syncs the catalog.

    Its next snapshot can also be embedded in the metadata of `coordinator`, committing both atomically.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        name: str,
        schema: Schema,
        layout: Layout,
        coordinator=None,
    ):
        super().__init__(
            warehouse.spark,
            f"{warehouse.root}/{name}",
            schema,
            replace(layout, whole=True),
        )
        self._name = name
        self._leader = coordinator

    def state(self) -> State:
        own_state = super().state()
        embedded_state = self._leader and self._leader.state().notes.get(
            "along", {}
        ).get(self._name)
        return (
            State(**embedded_state)
            if embedded_state and embedded_state["number"] > own_state.number
            else own_state
        )

    def publish(self, state: State) -> None:
        super().publish(state)
        # The metadata is keyed by path, so a copy of the warehouse cannot alter the original's catalog tables.
        database = state.notes.get("database", {}).get(self.path)
        if database and self.spark.catalog.databaseExists(database):
            sync_catalog_table(self, state, f"{database}.{self._name}")

    def show_in(self, database: str) -> None:
        state = self.state()
        if state.notes.get("database") == {self.path: database}:
            sync_catalog_table(self, state, f"{database}.{self._name}")
        else:
            self.note(database={self.path: database})


class _UncommittedTable(PublishedTable):
    """A table whose changes are visible only through this instance and accumulate into the next snapshot."""

    def __init__(self, table: PublishedTable):
        super().__init__(table.spark, table.path, table.schema, table.layout)
        self._state = table.state()
        self.next_number = self._state.number + 1

    def state(self) -> State:
        return self._state

    def publish(self, state: State) -> None:
        self._state = replace(state, number=self.next_number)


class Warehouse:
    """The published tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFileSystem(spark, root).absolute(root)
        fact = _CatalogTable(
            self, FACT_TABLE, FACT_SCHEMA, Layout.by("order_year", "load_date")
        )
        self._tables: dict[str, PublishedTable] = {}
        for dimension in DIMENSIONS:
            layout = Layout.by("load_date", order=["is_active", dimension.key])
            self._tables[dimension.name] = _CatalogTable(
                self, dimension.name, dimension.schema, layout, fact
            )
        self._tables |= {
            FACT_TABLE: fact,
            TRACKING_TABLE: _CatalogTable(
                self, TRACKING_TABLE, TRACKING_SCHEMA, Layout()
            ),
        }

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """An empty warehouse in a new folder below `spark.checkpoint.dir`."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def fact(self) -> PublishedTable:
        return self._tables[FACT_TABLE]

    @property
    def tracking(self) -> PublishedTable:
        return self._tables[TRACKING_TABLE]

    def dimension(self, dimension: Dimension) -> PublishedTable:
        return self._tables[dimension.name]

    def histories(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.dimension(dimension).read() for dimension in DIMENSIONS}

    def tables(self) -> dict[str, PublishedTable]:
        """Return the dimension, fact and tracking tables, keyed by name."""
        return dict(self._tables)

    def table(
        self, name: str, schema: Schema, layout: Layout = Layout()
    ) -> PublishedTable:
        """Return an auxiliary table owned by an individual job."""
        return PublishedTable(self.spark, f"{self.root}/{name}", schema, layout)

    def show_in(self, database: str) -> None:
        """Register any missing `tables` in the catalog `database` and keep them all in sync."""
        for table in self._tables.values():
            table.show_in(database)

    @contextmanager
    def all_at_once(self) -> Iterator["Warehouse"]:
        """Yield a transactional view whose star schema changes are committed atomically on success.

        The commit point is the fact table's new snapshot, which embeds the dimension snapshots.
        """
        uncommitted_tables = {
            name: _UncommittedTable(table)
            for name, table in self._tables.items()
            if name != TRACKING_TABLE
        }
        view = copy(self)
        view._tables = self._tables | uncommitted_tables
        yield view
        states = {
            name: replace(table.state(), number=table.next_number)
            for name, table in uncommitted_tables.items()
        }
        fact_state = states.pop(FACT_TABLE)
        embedded_states = {name: asdict(state) for name, state in states.items()}
        self.fact.publish(
            replace(fact_state, notes=fact_state.notes | {"along": embedded_states})
        )
        for name, state in states.items():
            self._tables[name].publish(state)

    def quarantine(self, df: DataFrame, table: str, run_id: str) -> None:
        """Write a run's rejected rows to quarantine. A rerun overwrites its own earlier output."""
        df.write.mode("overwrite").parquet(
            f"{self.root}/quarantine/{table}/run={run_id}"
        )

    def quarantined(self, table: str) -> DataFrame:
        """Read all quarantined rows for `table`, with the `run` that rejected them."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{table}")
