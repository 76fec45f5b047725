"""Command-line interface. The load date is always passed explicitly, so a run can safely cross midnight."""

import argparse
import json
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from chronomart.directory import discover_queries
from chronomart.functions.times import checked_date, shift_days
from chronomart.model import CUSTOMER
from chronomart.operators.facts import UnmatchedPolicy
from chronomart.plans import extract, loads, repairs
from chronomart.plans.dimensions import DimensionLoader
from chronomart.session import build_session
from chronomart.sources import sample
from chronomart.sources.catalog import Catalog
from chronomart.sources.database import Database
from chronomart.sources.dataset import Dataset
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.warehouse import start_warehouse_stream

ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "help": "folder of the warehouse and its landing zone",
    },
    "--database": {"default": "sales", "help": "catalog database (default: sales)"},
    "--source": {
        "required": True,
        "help": "JDBC URL, or folder of source_<table>.parquet",
    },
    "--connections": {
        "type": int,
        "default": 4,
        "help": "parallel JDBC reads per table",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "JSON file of JDBC options such as user and password",
    },
    "--date": {"required": True, "type": checked_date, "help": "yyyy-MM-dd"},
    "--on-change": {
        "action": argparse.BooleanOptionalAction,
        "help": "open no version if no attribute differs; later jobs keep to it",
    },
    "--unmatched": {
        "choices": [policy.value for policy in UnmatchedPolicy],
        "help": "drop lines without a version, or use the unknown member or first version; later jobs keep to it",
    },
    "--every": {
        "help": "trigger interval such as '10 minutes'; without it, stop when caught up"
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--scale": {
        "type": float,
        "default": 1.0,
        "help": "1 is 1,000 customers and 5,000 orders",
    },
    "--after": {
        "help": "folder of the shop on the day before; trade one day from there"
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, show the first rows"
    },
    "--year": {"help": "order year, for the queries that read one"},
    "statement": {
        "help": "SQL over staging_<table>, dim_<table>, fact_sales and import_tracking"
    },
    "name": {"help": "a name that the list command shows"},
    "folder": {"help": "dataset or warehouse folder"},
}
WAREHOUSE_ARGS = ("--warehouse", "--database")
EXTRACT_ARGS = (
    *WAREHOUSE_ARGS,
    "--source",
    "--connections",
    "--jdbc-options",
    "--date",
)


def _with_arguments(*arguments: str) -> Callable:
    def decorator(method: Callable) -> Callable:
        method.arguments = arguments
        return method

    return decorator


class Commands:
    """CLI subcommands, one per method. Each method's docstring is used as its help text."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.beside(self.warehouse, self.args.database)

    @cached_property
    def source(self) -> Database | Dataset:
        if not self.args.source.startswith("jdbc:"):
            return Dataset(self.spark, self.args.source)
        options = (
            json.loads(self.args.jdbc_options.read_text())
            if self.args.jdbc_options
            else {}
        )
        return Database(self.spark, self.args.source, self.args.connections, options)

    @_with_arguments(*EXTRACT_ARGS)
    def init(self) -> None:
        """Run a full extract, create the warehouse tables and perform the initial load."""
        if not self.warehouse.tracking.state().folders:
            if isinstance(self.source, Database):
                extract.extract_live(
                    self.source, self.catalog, self.warehouse, self.args.date
                )
            else:
                extract.extract_full(self.source, self.catalog.landing, self.args.date)
        extract.bootstrap(self.catalog, self.warehouse, self.args.date)
        loads.load_day(self.catalog, self.warehouse, self.args.date)

    @_with_arguments(*EXTRACT_ARGS)
    def daily(self) -> None:
        """Extract a day's changes and load them."""
        loads.run_daily_etl(self.source, self.catalog, self.warehouse, self.args.date)

    @_with_arguments(*EXTRACT_ARGS)
    def extract(self) -> None:
        """Extract rows above the watermarks to the landing zone, then advance the watermarks."""
        extract.extract_changes(
            self.source, self.catalog, self.warehouse, self.args.date
        )

    @_with_arguments(*EXTRACT_ARGS)
    def extract_missed(self) -> None:
        """Extract orders that are undated or behind the watermark. Run after the daily extract."""
        tracking = self.warehouse.tracking.read()
        extract.extract_missed_orders(
            self.source, self.catalog, tracking, self.catalog, self.args.date
        )

    @_with_arguments(*WAREHOUSE_ARGS, "--date", "--on-change")
    def load(self) -> None:
        """Load the staged data for one load date."""
        loads.load_day(
            self.catalog, self.warehouse, self.args.date, self.args.on_change
        )

    @_with_arguments(*WAREHOUSE_ARGS)
    def catch_up(self) -> None:
        """Load all daily batches staged since the last loaded date."""
        print(
            "loaded:",
            ", ".join(loads.catch_up(self.catalog, self.warehouse)) or "nothing",
        )

    @_with_arguments(*WAREHOUSE_ARGS, "--unmatched", "--on-change")
    def rebuild(self) -> None:
        """Rebuild the star schema from the full staging history."""
        unmatched_policy = self.args.unmatched and UnmatchedPolicy(self.args.unmatched)
        loads.rebuild(
            self.catalog, self.warehouse, unmatched_policy, self.args.on_change
        )

    @_with_arguments(*WAREHOUSE_ARGS)
    def repair(self) -> None:
        """Merge late-arriving changes, then re-key or insert the affected facts."""
        repairs.repair_late_changes(self.catalog, self.warehouse)

    @_with_arguments(*WAREHOUSE_ARGS, "--date")
    def roll_back(self) -> None:
        """Roll back the daily loads after the given date."""
        loads.roll_back(self.catalog, self.warehouse, self.args.date)

    @_with_arguments(*WAREHOUSE_ARGS, "--progress", "--every")
    def stream(self) -> None:
        """Stream new files from the landing zone into the star schema."""
        locations = self.catalog.landing.root, self.warehouse.root, self.args.progress
        start_warehouse_stream(
            self.spark, *locations, self.args.every
        ).awaitTermination()

    @_with_arguments(*EXTRACT_ARGS)
    def sync(self) -> None:
        """After a daily load, expire deleted customers and capture updates whose timestamp did not change."""
        loader = DimensionLoader(self.warehouse, CUSTOMER)
        loader.sync(self.source.source(CUSTOMER.feed), shift_days(self.args.date, 1))

    @_with_arguments(*WAREHOUSE_ARGS, "folder")
    def import_history(self) -> None:
        """Backfill earlier customer versions from a folder's legacy dimension, along with their sales."""
        legacy = Dataset(self.spark, self.args.folder).legacy(CUSTOMER)
        repairs.import_customer_history(self.catalog, self.warehouse, legacy)

    @_with_arguments(*WAREHOUSE_ARGS, "statement")
    def sql(self) -> None:
        """Run a SQL statement on the warehouse tables and show the first rows of the result."""
        self.spark.catalog.setCurrentDatabase(self.catalog.database)
        self.spark.sql(self.args.statement).show(truncate=False)

    @_with_arguments(*WAREHOUSE_ARGS)
    def compact(self) -> None:
        """Compact each table's files and print the folders that are no longer used."""
        for table in self.warehouse.tables().values():
            table.compact()
            print(*table.unused_folders(), sep="\n")

    @_with_arguments("name", "folder", "--output", "--year")
    def query(self) -> None:
        """Run a report, audit, estimate or dry run by name."""
        query = discover_queries().get(self.args.name)
        if query is None:
            raise SystemExit(f"unknown name {self.args.name!r}; see the list command")
        result = query(
            self.spark,
            self.args.folder,
            **({"year": self.args.year} if self.args.year else {}),
        )
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    @_with_arguments()
    def list(self) -> None:
        """List the names that the query command accepts."""
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")

    @_with_arguments("folder", "--date", "--scale", "--after")
    def sample(self) -> None:
        """Write synthetic source tables to a new folder."""
        if self.args.after:
            tables = sample.simulate_daily_changes(
                Dataset(self.spark, self.args.after), self.args.date
            )
        else:
            tables = sample.generate_initial_tables(
                self.spark, self.args.date, self.args.scale
            )
        target = Dataset(self.spark, self.args.folder)
        for table, df in tables.items():
            df.write.parquet(target.path(f"source_{table.name}"))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="chronomart", description="A type 2 sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "arguments"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(run=method)
            for argument in method.arguments:
                subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    args.run(Commands(args))
